"""Streaming jobs on small hand-built uploads: copies, late readings, restarts, open windows."""

from __future__ import annotations

import datetime as dt

from steward.session import fresh_path
from steward.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)


def reading(i, plate, minutes, temp, late_hours=0.0, eq=1):
    trigger = T0 + dt.timedelta(minutes=minutes)
    return (i, plate, eq, temp, trigger, "12.0", 1, "1", trigger + dt.timedelta(hours=late_hours, seconds=30))


def drop(spark, folder, name, rows):
    spark.createDataFrame(rows, jobs.TEMPERATURE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


BATCH_1 = [reading(1, "A", 0, "40.0"), reading(2, "A", 10, "70.5"), reading(2, "A", 10, "70.5"),
           reading(3, "B", 5, "N/A")]
BATCH_2 = [reading(4, "A", 70, " 66.0"), reading(1, "A", 0, "40.0"), reading(5, "B", 20, "80.0", late_hours=30),
           reading(6, "B", 65, None)]
BATCH_3 = [reading(7, "A", 60 * 30, "20.0"), reading(8, "A", 15, "50.0")]


def run_twice(spark, start):
    source = fresh_path(spark, "uploads")
    drop(spark, source, "b1", BATCH_1)
    jobs.run_until_idle(*start(source))
    drop(spark, source, "b2", BATCH_2)
    drop(spark, source, "b3", BATCH_3)
    jobs.run_until_idle(*start(source))


def test_dedup_load_keeps_each_id_once_across_restarts(spark):
    target, cp = fresh_path(spark, "loaded"), fresh_path(spark, "loaded_cp")
    run_twice(spark, lambda src: [jobs.dedup_load(jobs.read_stream(spark, src, jobs.TEMPERATURE_SCHEMA), target, cp)])
    ids = sorted(r.id for r in spark.read.parquet(target).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]


def test_alerts_once_per_reading(spark):
    target, cp = fresh_path(spark, "alerts"), fresh_path(spark, "alerts_cp")
    run_twice(spark, lambda src: [jobs.temperature_alerts(jobs.read_stream(spark, src, jobs.TEMPERATURE_SCHEMA),
                                                          target, cp)])
    assert sorted((r.id, r.temp_value) for r in spark.read.parquet(target).collect()) == \
        [(2, 70.5), (4, 66.0), (5, 80.0)]


def test_hourly_windows_late_side_table_and_open_windows(spark):
    target, late, cp = fresh_path(spark, "hourly"), fresh_path(spark, "late"), fresh_path(spark, "hourly_cp")

    started = []

    def start(src):
        queries = list(jobs.hourly_max(jobs.read_stream(spark, src, jobs.TEMPERATURE_SCHEMA), target, late, cp))
        started.append(queries[0])
        return queries

    run_twice(spark, start)
    assert sum(jobs.rows_dropped_by_watermark(q) for q in started) == 0
    emitted = spark.read.parquet(target)
    result = emitted.unionByName(jobs.open_windows(spark, cp))
    got = sorted((r.car_license, r.window_start.astimezone(UTC).hour, r.readings, r.max_temp) for r in result.collect())
    # Reading 5 arrived 30 hours late and is left out; 8 arrived on time and counts; 6 and the N/A have no number.
    assert got == [("A", 10, 3, 70.5), ("A", 11, 1, 66.0), ("A", 16, 1, 20.0), ("B", 10, 1, None), ("B", 11, 1, None)]
    assert [r.id for r in spark.read.parquet(late).collect()] == [5]
    # Only the window of reading 7 is still open: the watermark is 24 hours behind its event time.
    assert emitted.count() == 4


def test_alarm_counts_survive_a_restart(spark):
    target, cp = fresh_path(spark, "alarm_counts"), fresh_path(spark, "alarm_counts_cp")
    source = fresh_path(spark, "alarms")

    def alarms(rows, name):
        data = [(i, 1, "A", t, 1, T0 + dt.timedelta(days=d), None, None) for i, t, d in rows]
        spark.createDataFrame(data, jobs.ALARM_SCHEMA).coalesce(1).write.parquet(f"{source}/{name}")

    def start():
        q = jobs.alarm_counts(jobs.read_stream(spark, source, jobs.ALARM_SCHEMA), target, cp)
        jobs.run_until_idle(q)

    alarms([(1, "gps", 0), (2, "gps", 0), (3, None, 1)], "a1")
    start()
    alarms([(4, "gps", 0), (5, "power", 1)], "a2")
    start()
    got = sorted((r.alarm_type or "", str(r.day), r.alarms) for r in spark.read.parquet(target).collect())
    assert got == [("", "2024-03-02", 1), ("gps", "2024-03-01", 3), ("power", "2024-03-02", 1)]
