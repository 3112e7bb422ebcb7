"""Values at the edge of a rule: nearly rounded numbers, numbers with a suffix, NULL groups, late sources, composite keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from steward.columns import as_double
from steward.functions.formats import matches_format
from steward.functions.text import rescale
from steward.operators.conform import Contract, StandardRule, TargetColumn, coalesce_sources, conform_to_target, enforce_domains
from steward.operators.master import MasterField, build_master
from steward.operators.ranking import lag_difference
from steward.operators.relational import JoinSpec, UnionInput, bin_ranges, union_mapped
from steward.plans.governance_jobs import coach_roster_publish
from steward.plans.master_jobs import car_master_build
from steward.sources.sinks import Target, write_append, write_overwrite, write_partitioned


def test_numbers_in_text_are_read_whole_and_rounded_once(spark):
    df = spark.createDataFrame([("36.5d",), ("NaN",), ("36.44999999999",), ("85.00000000001",)], "v string")
    assert [r[0] for r in df.select(as_double("v")).collect()][:2] == [None, None]
    target = Contract([TargetColumn("v", "decimal", length=4, scale=1)])
    assert [str(r[0]) for r in conform_to_target(df, [("v", "v")], target).collect()][2] == "36.4"
    assert bin_ranges(df, "v", [(0, 60, "normal"), (60, 85, "hot")]).collect()[3][0] is None
    assert spark.range(1).select(rescale(F.lit("13.12499999999"), 1, 2)).first()[0] == "13.12"


def test_formats_match_the_whole_value(spark):
    df = spark.createDataFrame([("13812345678",), ("13812345678 ",), ("13812345678\n",)], "v string")  # made-up numbers
    assert [r[0] for r in df.select(matches_format("v", "mobile")).collect()] == [True, False, False]


def test_every_ranked_source_counts(spark):
    df = spark.createDataFrame([(None, None, None, "d")], "a string, b string, c string, d string")
    contract = Contract([TargetColumn("v", "varchar")])
    assert coalesce_sources(df, [("v", ["a", "b", "c", "d"])], contract).first()[0] == "d"


def test_master_keeps_every_record_of_a_composite_key(spark):
    main = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (2, 1, "z"), (2, 1, "z")], "a int, b int, v string")
    right = spark.createDataFrame([(1, "p"), (2, "q")], "a int, w string")
    fields = [MasterField("a", ["M^a"]), MasterField("v", ["M^v"]), MasterField("w", ["R^w"])]
    found = build_master(main, "M", [JoinSpec(right, "R", "a", "a")], fields, ["a", "b"])
    assert sorted(map(tuple, found.collect())) == [(1, "x", "p"), (1, "y", "p"), (2, "z", "q")]


def test_lag_by_day_treats_null_as_a_group(spark):
    rows = [(None, 1, "2024-01-01 10:00:00", "1"), (None, 2, "2024-01-02 10:00:00", "4"), ("k", 3, "2024-01-02 11:00:00", "9")]
    df = spark.createDataFrame(rows, "k string, id long, t string, v string").withColumn("t", F.col("t").cast("timestamp"))
    plain = lag_difference(df, ["k"], ["t", "id"], [("v", "d", 0)])
    by_day = lag_difference(df, ["k"], ["t", "id"], [("v", "d", 0)], bucket=F.to_date("t"))
    assert sorted(r["d"] or "" for r in by_day.collect()) == sorted(r["d"] or "" for r in plain.collect()) == ["", "", "3"]


def test_union_of_number_types_stays_a_number(spark):
    a, b = spark.range(1).select(F.lit(1).alias("n")), spark.range(1).select("id")
    out = union_mapped([UnionInput(a, [("n", "n")]), UnionInput(b, [("id", "n")]), UnionInput(b, [(None, "n")])])
    assert out.dtypes == [("n", "bigint")]


def test_unknown_standard_is_named(spark):
    standards = spark.createDataFrame([("colour", "1", False)], "standard_name string, code string, not_null boolean")
    with pytest.raises(ValueError, match="color"):
        enforce_domains(spark.range(1), [StandardRule("id", "color")], standards)


def test_loads_report_rows_before_and_after(spark, tmp_path):
    target = Target(path=str(tmp_path / "t"))
    loads = [write_overwrite(spark, spark.range(3), target), write_append(spark, spark.range(2), target),
             write_overwrite(spark, spark.range(0), target), write_overwrite(spark, spark.range(4), target)]
    assert [(r.rows_before, r.rows_written, r.rows_after) for r in loads] == [(0, 3, 3), (3, 2, 5), (5, 0, 5), (5, 4, 4)]


def test_master_upsert_twice_changes_nothing(spark, small_dir, tmp_path):
    target = Target(path=str(tmp_path / "cars"))
    first = car_master_build(spark, small_dir, target, mode="upsert")
    first.write.parquet(target.path)
    assert car_master_build(spark, small_dir, target, mode="upsert").count() == first.count()


def test_roster_keeps_coaches_that_the_load_lacks(spark, small_dir):
    now = coach_roster_publish(spark, small_dir)
    other = now.limit(1).withColumn("coach_id", F.lit(-1).cast(now.schema["coach_id"].dataType))
    after = coach_roster_publish(spark, small_dir, roster=now.union(other))
    assert after.count() == now.count() + 1


def test_rows_without_a_time_are_spread_over_files(spark, tmp_path):
    df = spark.range(20_000).select("id", F.lit(None).cast("timestamp").alias("t"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # would join parts as small as these
    try:
        write_partitioned(df, str(tmp_path / "days"), "t")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "days").glob("day=*/*.parquet"))) > 1
