"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from steward.operators import relational as rel
from steward.operators.ranking import dedup_by_date, keep_first, lag_difference
from steward.sources.readers import read_table
from steward.sources.sinks import upsert_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


OPS = {
    "keep_first": lambda t, c: keep_first(c, ["car_license"], [F.col("gmt_modify").desc(), F.col("id").desc()]),
    "dedup_by_date": lambda t, c: dedup_by_date(c, ["car_license"], "gmt_modify", "GREATER", [F.col("id")]),
    "group_stats": lambda t, c: rel.group_stats(c, ["school_code"], [rel.Stat("n", None, "count"),
                                                                     rel.Stat("u", "unavailable", "sum")]),
    "filter": lambda t, c: rel.filter_rows(c, [rel.FilterRule("car_type", "eq", "C1"),
                                               rel.FilterRule("virtual_car", "eq", 1, True)]),
    "bins": lambda t, c: rel.bin_ranges(t, "temperature", [(-40, 0, "cold"), (0, 60, "ok"), (60, 85, "hot")], "x"),
    "lag": lambda t, c: lag_difference(t, ["car_license"], ["trigger_time", "id"], [("temperature", "d", 1)],
                                       bucket=F.to_date("trigger_time")),
    "upsert": lambda t, c: upsert_rows(c.where("virtual_car = 0"), c.where("virtual_car = 1"), ["car_license"]),
    "integrate": lambda t, c: rel.integrate(t.select("id", "car_license"), "T",
                                            [rel.JoinSpec(c.select("id", "car_license"), "C", "car_license",
                                                          "car_license")]),
}


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return read_table(spark, odd_dir, "equipment_temperature"), read_table(spark, odd_dir, "coach_cars")


@pytest.mark.parametrize("name", sorted(OPS))
@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=17))
def test_same_rows_for_any_partitioning(spark, tables, name, parts):
    t, c = tables
    op = OPS[name]
    assert rows(op(t, c)) == rows(op(t.repartition(parts), c.repartition(parts)))
