"""Loads: overwrite keeps the definition and skips empty batches, upsert and merge are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from steward.session import fresh_path
from steward.sources.readers import read_shards, select_declared
from steward.sources.sinks import Target, merge_rows, read_target, upsert_rows, write_append, write_overwrite, \
    write_partitioned, write_upsert


@pytest.fixture()
def target_rows(spark):
    return spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 20, "c")], "id long, k int, v string")


def test_overwrite_keeps_definition_and_skips_empty(spark, target_rows):
    t = Target(path=fresh_path(spark, "t"))
    target_rows.write.parquet(t.path)
    batch = spark.createDataFrame([("9", "40", "z", "extra")], "id string, k string, v string, e string")
    write_overwrite(spark, batch, t)
    assert read_target(spark, t).dtypes == target_rows.dtypes
    assert [tuple(r) for r in read_target(spark, t).collect()] == [(9, 40, "z")]
    report = write_overwrite(spark, batch.limit(0), t)
    assert report.rows_written == 0
    assert read_target(spark, t).count() == 1


def test_append(spark, target_rows):
    t = Target(path=fresh_path(spark, "t"))
    target_rows.write.parquet(t.path)
    report = write_append(spark, target_rows, t)
    assert report.rows_written == 3 and read_target(spark, t).count() == 6


def test_upsert_replaces_every_row_of_a_batch_key(spark, target_rows):
    batch = spark.createDataFrame([(7, 20, "n1"), (8, 20, "n2"), (9, 30, "n3")], "id long, k int, v string")
    once = upsert_rows(target_rows, batch, ["k"])
    assert sorted(r.id for r in once.collect()) == [1, 7, 8, 9]
    twice = upsert_rows(once, batch, ["k"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_writes_a_new_version_with_observed_counts(spark, target_rows):
    v1 = Target(path=fresh_path(spark, "v1"))
    target_rows.write.parquet(v1.path)
    batch = spark.createDataFrame([(7, 20, "n1")], "id long, k int, v string")
    v2 = Target(path=fresh_path(spark, "v2"))
    report = write_upsert(spark, read_target(spark, v1), batch, ["k"], v2)
    assert (report.rows_before, report.rows_written, report.rows_after) == (3, 1, 2)
    assert read_target(spark, v1).count() == 3


def test_merge_updates_contract_columns_and_inserts(spark):
    cur = spark.createDataFrame([(1, 10, "keep", 1.0), (2, 20, "keep", 2.0)], "id long, k int, name string, x double")
    batch = spark.createDataFrame([(5, 10, "new", None), (6, 10, "new", 9.0), (7, 30, "ins", 3.0)],
                                  "id long, k int, name string, x double")
    out = {r.id: r for r in merge_rows(cur, batch, ["k"], ["x"], ["id"]).collect()}
    assert (out[1].name, out[1].x) == ("keep", 9.0)
    assert out[2].x == 2.0 and out[7].name == "ins" and len(out) == 3


def test_partitioned_layout_prunes_folders(spark):
    import datetime as dt
    utc = dt.timezone.utc
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 23, tzinfo=utc)), (2, dt.datetime(2024, 1, 2, 1, tzinfo=utc)),
                                (3, None)], "id long, ts timestamp")
    path = fresh_path(spark, "parts")
    write_partitioned(df, path, "ts", "day")
    back = spark.read.schema("id long, ts timestamp, day string").parquet(path)
    assert sorted((r.id, r.day) for r in back.collect()) == [(1, "20240101"), (2, "20240102"), (3, None)]
    plan = back.where(F.col("day") == "20240102")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    week = fresh_path(spark, "weeks")
    write_partitioned(df, week, "ts", "week")
    assert sorted(r.week or "" for r in spark.read.schema("id long, ts timestamp, week string").parquet(week)
                  .collect()) == ["", "202401", "202401"]


def test_shards_and_declared_columns(spark, target_rows):
    base = fresh_path(spark, "shards")
    for k in range(2):
        target_rows.where(F.col("id") % 2 == k).write.parquet(f"{base}/{k}")
    back = read_shards(spark, [f"{base}/0", f"{base}/1"], schema=target_rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, target_rows.collect()))
    out = select_declared(target_rows, ["v", ("phone", "string"), "id"])
    assert out.dtypes == [("v", "string"), ("phone", "string"), ("id", "bigint")]
    assert select_declared(target_rows, []).columns == target_rows.columns


def test_document_round_trip_keeps_every_value(spark, odd_dir):
    from steward.plans.load_jobs import coaches_document_roundtrip

    back = coaches_document_roundtrip(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/coaches.parquet").select(*back.columns)
    assert [f.dataType.simpleString() for f in back.schema] == [f.dataType.simpleString() for f in src.schema]
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
