"""A key holding a third of the rows is spread over several tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from steward.operators.ranking import lag_difference


def skewed(spark, n=6000):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "HOT" if i % 3 == 0 else f"car{i % 97}", base + dt.timedelta(hours=i % 2000), f"{i % 50}.5")
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, car string, ts timestamp, temp string").repartition(8)


def hot_tasks(out) -> int:
    # The lag column is kept in the rows, so the window that computes it stays in the plan; adaptive
    # coalescing is off so the tiny test partitions are not merged into one.
    spark = out.sparkSession
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = out.where(F.col("car") == "HOT").select(F.spark_partition_id().alias("p"), "d").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    return len({r.p for r in rows})


def test_hot_car_lag_runs_in_many_tasks(spark):
    out = lag_difference(skewed(spark), ["car"], ["ts", "id"], [("temp", "d", 1)], bucket=F.to_date("ts"))
    assert hot_tasks(out) > 1


def test_hot_car_lag_in_one_window_uses_one_task(spark):
    out = lag_difference(skewed(spark), ["car"], ["ts", "id"], [("temp", "d", 1)])
    assert hot_tasks(out) == 1
