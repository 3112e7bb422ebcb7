"""Comparing versions, follow-ups, profiles and loads that are repeated or fail. All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import re

import pytest
from pyspark.sql import functions as F
from steward.operators.versions import compare_versions
from steward.plans import governance_jobs, master_jobs, refresh_jobs
from steward.session import fresh_path
from steward.sources.readers import read_table
from steward.sources.sinks import Target, read_target, write_overwrite
from steward.streaming import jobs
from tests.conftest import duck
from tests.helpers import rows

UTC = dt.timezone.utc


def local(path: str) -> str:
    """The plain form of a path that Spark writes with its file system's name."""
    return path.removeprefix("file:")


def test_versions_differ_where_values_do(spark):
    before = spark.createDataFrame([(1, "a", 1, None), (2, None, 2, "x"), (3, "c", 3, "y"), (None, "n", 4, "z")], "k int, k2 string, a int, b string")
    after = spark.createDataFrame([(1, "a", 1, None), (2, None, 5, None), (4, "d", 1, None), (None, "n", 4, "w")], "k int, k2 string, a int, b string")
    got = {(r.k, r.k2): (r.change, r.changed_columns) for r in compare_versions(before, after, ["k", "k2"], ["b", "a"]).collect()}
    both = ["b", "a"]
    assert got == {(2, None): ("changed", both), (3, "c"): ("removed", both), (4, "d"): ("added", both), (None, "n"): ("changed", ["b"])}
    assert {r.change for r in compare_versions(before, after, ["k", "k2"], ["a"], removed=False).collect()} == {"added", "changed"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_roster_changes_equal_a_comparison_of_published_rows(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    publish = lambda df: {r.coach_id: tuple(r) for r in governance_jobs.publish_roster_rows(df).collect()}
    before = publish(read_table(spark, folder, "coaches"))
    newest = {}
    for r in sorted(read_table(spark, folder, "coach_updates").collect(), key=lambda r: (r.gmt_modify, r.update_id)):
        newest[r.coach_id] = r.update_id
    after = publish(read_table(spark, folder, "coach_updates").where(F.col("update_id").isin(list(newest.values()))))
    names = governance_jobs.ROSTER_COLUMNS
    want = {i: ("changed" if i in before else "added", [c for c, x, y in zip(names[1:], before.get(i, row)[1:], row[1:]) if i not in before or x != y])
            for i, row in after.items() if before.get(i) != row}
    assert {r.coach_id: (r.change, r.changed_columns) for r in governance_jobs.coach_roster_changes(spark, folder).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_installations_come_from_one_combination_each(spark, data_root, scale):
    got = master_jobs.terminal_installation_master(spark, f"{data_root}/{scale}").collect()
    combinations: dict[tuple, set] = {}
    for r in duck(f"{data_root}/{scale}").sql("""
            SELECT a.equipment_id, a.car_license, e.equipment_no, COALESCE(c.vin, f.vin), COALESCE(c.school_code, f.school_code, e.school_code), a.upload_interval
            FROM equipment_arguments a LEFT JOIN equipment e ON e.id = a.equipment_id LEFT JOIN coach_cars c ON c.car_license = a.car_license
            LEFT JOIN car_filings f ON f.car_license = a.car_license""").fetchall():
        combinations.setdefault(r[:2], set()).add(r)
    assert len(got) == len(combinations) and all(tuple(r) in combinations[tuple(r)[:2]] for r in got)
    again = Target(path=fresh_path(spark, "installations"))
    master_jobs.terminal_installation_master(spark, f"{data_root}/{scale}", again)
    assert master_jobs.terminal_installation_master(spark, f"{data_root}/{scale}", again, "upsert").count() == len(got)


def test_failed_overwrite_leaves_the_table_whole(spark):
    target = Target(path=fresh_path(spark, "table"))
    write_overwrite(spark, spark.range(5), target)
    bad = spark.range(100).repartition(4).select(F.when(F.col("id") == 77, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception):
        write_overwrite(spark, bad, target)
    assert read_target(spark, target).count() == 5 and not glob.glob(f"{local(target.path)}.new-*")
    assert write_overwrite(spark, spark.range(0), target).rows_after == 5
    assert write_overwrite(spark, spark.range(7), target).rows_before == 5 and read_target(spark, target).count() == 7


def test_loading_the_register_again_changes_nothing(spark, odd_dir):
    base = fresh_path(spark, "register")
    first = rows(refresh_jobs.car_register_incremental_load(spark, odd_dir, base).collect())
    assert rows(refresh_jobs.car_register_incremental_load(spark, odd_dir, base).collect()) == first
    audit = spark.read.parquet(f"{base}/audit").orderBy("table_name").collect()
    assert len(audit) == 4 and audit[3].rows_after == len(first) and audit[1].rows_before == audit[0].rows_after


def test_refreshing_a_month_rewrites_its_days_only(spark, small_dir):
    target = Target(path=fresh_path(spark, "daily"))
    whole = rows(refresh_jobs.daily_temperature_refresh(spark, small_dir, target).collect())
    files = lambda: {f: open(f, "rb").read() for f in glob.glob(f"{local(target.path)}/day=*/*.parquet")}
    before, month = files(), dt.date(2024, 3, 1)
    readings = read_table(spark, small_dir, "equipment_temperature")
    refresh_jobs.refresh_days(readings, dt.date(2024, 6, 1), target)
    assert rows(spark.read.schema(refresh_jobs.DAILY_SCHEMA).parquet(target.path).select("day", "readings", "cars", "mean_temp", "max_temp", "loads").collect()) == whole
    kept = [f for f in before if f in files()]
    assert any(f"day={month}" in f for f in kept) and not any("day=2024-06-15" in f for f in kept)


def _readings(spark):
    """Made-up readings of two days: copies that come again later, late ones, and missing or odd values."""
    at = lambda month, day, hour=0: dt.datetime(2024, month, day, hour, tzinfo=UTC)
    rows = [(1, "A", "40.0", at(3, 5), at(3, 5)), (1, "A", "40.0", at(3, 5), at(3, 5)), (1, "A", "40.0", at(3, 5), at(5, 1)),  # sent again in May
            (2, "A", " 50.0 ", at(3, 5, 23), at(3, 6)), (3, "B", "N/A", at(3, 5), at(4, 1)), (4, None, "60.0", at(3, 5), at(4, 2)),
            (4, None, "61.0", at(3, 5), at(4, 2)), (None, "C", None, at(4, 9), at(4, 9)), (5, "C", "", at(4, 9), at(4, 9)),
            (6, "D", "99.0", None, at(4, 9)), (7, "E", "99.0", at(4, 9), None), (8, "F", "99.0", at(4, 10), None), (9, "G", "1.0", None, at(6, 1))]
    return spark.createDataFrame(rows, "id long, car_license string, temperature string, trigger_time timestamp, gmt_create timestamp")


def _days(spark, target):
    days = spark.read.schema(refresh_jobs.DAILY_SCHEMA).parquet(target.path)
    return rows(days.select("day", "readings", "cars", "mean_temp", "max_temp", "loads").collect())


def test_months_loaded_together_equal_months_loaded_in_turn(spark):
    readings, months = _readings(spark), [None, *(dt.date(2024, m, 1) for m in (3, 4, 5, 6))]
    together, in_turn = [Target(path=fresh_path(spark, "daily")) for _ in range(2)]
    march, april = dt.date(2024, 3, 5), dt.date(2024, 4, 9)
    refresh_jobs.refresh_days(readings, months[:2], together)
    assert _days(spark, together) == [(march, 2, 1, 45.0, 50.0, 1)]
    refresh_jobs.refresh_days(readings, months, together)
    for month in months:
        refresh_jobs.refresh_days(readings, month, in_turn)
    assert _days(spark, together) == _days(spark, in_turn) == [(march, 5, 2, 52.75, 61.0, 3), (april, 2, 1, None, None, 1)]


def test_each_load_reads_the_readings_once(spark):
    readings, read = _readings(spark), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    months = [dt.date(2024, m, 1) for m in (3, 4, 5)]
    refresh_jobs.refresh_days(readings.mapInArrow(counted, readings.schema), months, Target(path=fresh_path(spark, "daily")))
    assert read.value == readings.count() * (1 + len(months))  # once more to list the days of all loads


def test_episodes_survive_a_restart_and_many_files(spark):
    start, source = dt.datetime(2024, 3, 1, tzinfo=UTC), fresh_path(spark, "alarms")
    target, state = fresh_path(spark, "episodes"), fresh_path(spark, "episodes_state")
    hours = [[0, 23, 46.9, 71], [94.9, 95, 300], [324, 700]]  # 71 follows after 24.1 hours, 94.9 continues it, 324 comes 24 hours after 300
    number = 0
    for i, some in enumerate(hours):
        data = [(number := number + 1, 1, "A", kind, i, start + dt.timedelta(hours=h), None, None) for h in some for kind in ("gps", None)]
        spark.createDataFrame(data, jobs.ALARM_SCHEMA).repartition(3).write.parquet(f"{source}/{i}")
        jobs.run_until_idle(jobs.alarm_episodes(jobs.read_stream(spark, source, jobs.ALARM_SCHEMA), target, state))
    written = spark.read.parquet(target)
    assert written.count() == 8  # the last alarm's episodes may still grow
    found = written.unionByName(jobs.open_episodes(spark, state)).where("alarm_type = 'gps'").orderBy("episode_start").collect()
    since = lambda t: round((t.astimezone(UTC) - start).total_seconds() / 3600, 1)
    assert [(since(r.episode_start), since(r.episode_end), r.alarms, r.top_level) for r in found] == [
        (0, 46.9, 3, 0), (71, 95, 3, 1), (300, 300, 1, 1), (324, 324, 1, 2), (700, 700, 1, 2)]
