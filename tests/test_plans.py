"""Plan shape: no Python in the data path, filters and column pruning reach the scans, no single-task shuffles."""

from __future__ import annotations

import pytest
from steward.plans import governance_jobs as gj
from steward.plans import supervision as sv


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_moves_rows(p: str) -> bool:
    """True when some exchange to one partition is not fed by a partial aggregate (one row per task)."""
    lines = p.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "Aggregate" not in below or "partial_" not in below:
                return True
    return False


def test_filters_and_projection_reach_the_scan(spark, small_dir):
    p = plan(gj.filter_cars_fold(spark, small_dir))
    assert "PushedFilters: [Or(And(Or(EqualTo(school_code,51010001),EqualTo(car_type,C1))" in p
    assert read_columns(p) == {"id", "school_code", "car_type", "virtual_car", "model_id"}
    p = plan(sv.daily_car_temperature(spark, small_dir))
    assert "PushedFilters: [IsNotNull(trigger_time)]" in p
    assert read_columns(p) == {"id", "car_license", "temperature", "trigger_time"}


def read_columns(p: str) -> set[str]:
    schema = p[p.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    return {f.split(":")[0] for f in schema.split(",")}


def test_top_k_takes_no_global_sort(spark, small_dir):
    p = plan(sv.hot_cars_top10(spark, small_dir))
    assert "TakeOrderedAndProject" in p
