"""Jobs over terminals, their operators on small rows, and analyses against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from steward.operators.learning import cluster_rows, standardise
from steward.plans.terminal_jobs import (MESSAGE_SCHEMA, MessageTables, load_messages, read_alarms, read_quarantine, terminal_clusters,
                                         terminal_message_load)
from steward.sources.readers import read_table
from steward.sources.sinks import Target
from tests.helpers import rows

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)


def tables(tmp_path) -> MessageTables:
    return MessageTables(Target(path=f"{tmp_path}/alarms"), Target(path=f"{tmp_path}/quarantine"))


def test_messages_are_read_and_bad_ones_set_aside(spark, odd_dir, tmp_path):
    messages = spark.createDataFrame([
        (1, 7, 1, "2024-01-01 08:15:00", [("GPS ", " 2", "08:15:00"), ("camera", "high", "08:15"), None]),
        (2, 7, 1, "2024-02-30 08:15:00", [("gps", "1", "08:15:00")]), (3, 8, None, "2024-01-01 24:00:00", [("gps", "1", "24:00:00")]),
        (4, 8, 1, "2024-01-01 08:15:00 ", [("gps", "1", None)]), (5, 8, 1, "2024-01-01T08:15:00", [("fire", "1", None)]),
        (6, 9, 1, "2024-01-01 23:59:59", [("　Power", "99999999999", "23:59:59")]), (7, 9, 1, None, []), (8, 9, 1, None, None)], MESSAGE_SCHEMA)
    own = tables(tmp_path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        load_messages(messages, read_table(spark, odd_dir, "code_standards"), own)
        got = {tuple(r) for r in read_alarms(spark, own).withColumn("sent_time", F.unix_seconds("sent_time")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    at = int(START.timestamp())
    assert got == {(1, 7, 1, 1, at + 29700, "081500", "gps", 2), (1, 7, 1, 2, at + 29700, None, "camera", None),
                   (6, 9, 1, 1, at + 86399, "235959", "power", None)}
    aside = {(r.message_id, r.alarm_no): r.failed_checks for r in read_quarantine(spark, own).collect()}
    assert aside == {(1, 3): ["alarm_type"], (2, 1): ["sent_time"], (3, 1): ["sent_time"], (4, 1): ["sent_time"], (5, 1): ["sent_time", "alarm_type"]}


def test_loading_a_batch_again_changes_nothing(spark, odd_dir, tmp_path):
    own = tables(tmp_path)
    first = rows(terminal_message_load(spark, odd_dir, own).collect())
    elements = read_table(spark, odd_dir, "terminal_messages").agg(F.sum(F.when(F.col("alarms").isNotNull(), F.size("alarms")))).first()[0]
    assert len(first) + read_quarantine(spark, own).count() == elements
    messages = read_table(spark, odd_dir, "terminal_messages")
    some = messages.where(F.col("batch_id") % 3 == 0).select(*[part.split()[0] for part in MESSAGE_SCHEMA.split("<")[0].split(", ")])
    load_messages(some, read_table(spark, odd_dir, "code_standards"), own)
    assert rows(read_alarms(spark, own).collect()) == first
    assert len(first) + read_quarantine(spark, own).count() == elements


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_clusters_are_settled(spark, data_root, scale):
    got = terminal_clusters(spark, f"{data_root}/{scale}").toPandas()
    raw = np.column_stack([np.log1p(got.readings), np.log1p(got.alarms), got.mean_temp.fillna(got.mean_temp.mean())])
    points = (raw - raw.mean(0)) / np.where(raw.std(0) > 0, raw.std(0), 1)
    own = got.cluster.to_numpy()
    present = np.unique(own)
    centres = np.array([points[own == c].mean(0) for c in present])
    far = ((points[:, None] - centres) ** 2).sum(2)
    assert len(present) == min(4, len(np.unique(points.round(9), axis=0)))
    assert (present[far.argmin(1)] == own).mean() >= 0.98
    assert far[np.arange(len(own)), np.searchsorted(present, own)].sum() <= 0.75 * (points ** 2).sum()


def test_clusters_of_few_distinct_rows(spark):
    df = spark.createDataFrame([(1.0, 5.0), (1.0, 5.0), (2.0, 5.0), (None, 5.0)], "x double, y double")
    scaled = standardise(df, ["x", "y"])
    got = sorted(tuple(r) for r in scaled.select(F.round("x", 6), "y").collect())
    assert [y for _, y in got] == [0.0] * 4 and abs(sum(x for x, _ in got)) < 1e-5
    labels = [r.cluster for r in cluster_rows(scaled, ["x", "y"], 4).orderBy("x").collect()]
    assert labels[0] == labels[1] and len(set(labels)) == 3
    assert cluster_rows(scaled.where("x > 100"), ["x", "y"], 4).count() == 0


def test_clustering_a_finely_cut_table_takes_few_tasks(spark):
    df = spark.range(400).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 11).cast("double").alias("y")).repartition(40)
    spark.sparkContext.setJobGroup("few-tasks", "clustering")
    try:
        cluster_rows(df, ["x", "y"], 4, starts=1)
        status = spark.sparkContext.statusTracker()
        jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup("few-tasks")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tasks = [s.numTasks for j in jobs for s in map(status.getStageInfo, j.stageIds) if s]
    assert len(tasks) > 10 and sum(t > 8 for t in tasks) <= 4  # only reading and counting the table take one for each part
