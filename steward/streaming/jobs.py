"""Streaming loads, windowed statistics, alerts and counts.

Deduplication by id keeps one state entry per id for the life of the stream, so copies
are caught however far apart they arrive; on a large stream run it with the RocksDB
state store, which keeps that state on local disk of the executors and in the
checkpoint. Windowed statistics keep state only for windows that can still change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from steward.columns import as_double, utc_date



def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TEMPERATURE_SCHEMA = _schema(
    ("id", LongType()), ("car_license", StringType()), ("equipment_id", LongType()), ("temperature", StringType()),
    ("trigger_time", TimestampType()), ("voltage_value", StringType()), ("whether_normal", IntegerType()),
    ("collection_type", StringType()), ("gmt_create", TimestampType()))
ALARM_SCHEMA = _schema(
    ("id", LongType()), ("equipment_id", LongType()), ("car_license", StringType()), ("alarm_type", StringType()),
    ("alarm_level", IntegerType()), ("trigger_time", TimestampType()), ("recover_time", TimestampType()),
    ("remark", StringType()))


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A stream of the files arriving in ``source_dir``, read with a declared schema.

    A batch takes all files that have arrived, so rows that arrived together are read together however
    they are stored. Give ``max_files_per_trigger`` only if each file's rows arrived before those of the
    next: a watermark moves on after each batch and would pass rows in files still to come.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


@dataclass(frozen=True)
class Trigger:
    """How a query runs: until all available input is processed, or every ``interval``."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval or "1 minute")


def _sink(df: DataFrame, target_dir: str, checkpoint_dir: str, trigger: Trigger, mode: str = "append"):
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", checkpoint_dir).option("path", target_dir))
    return trigger.apply(writer).start()


def dedup_load(stream: DataFrame, target_dir: str, checkpoint_dir: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append each reading once: a re-sent copy (equal id) is dropped however late it arrives."""
    return _sink(stream.dropDuplicates(["id"]), target_dir, checkpoint_dir, trigger)


LATENESS = "24 hours"
LATENESS_MICROS = 24 * 3_600_000_000


def _lateness_micros():
    return F.unix_micros("gmt_create") - F.unix_micros("trigger_time")


def hourly_max(stream: DataFrame, target_dir: str, late_dir: str, checkpoint_dir: str,
               trigger: Trigger = Trigger()) -> tuple[StreamingQuery, StreamingQuery]:
    """Per car and UTC clock hour of event time: distinct readings and the highest temperature.

    A reading counts when it has an event time and arrived at most 24 hours after it;
    later readings go to ``late_dir``. Each window is written once, when the event-time
    watermark (24 hours behind the latest event time seen) passes its end, so it can
    no longer change; copies are dropped under the same watermark. Readings are
    assumed not to arrive before their event time, so the watermark never passes a
    reading that still counts.
    """
    timed = stream.where(F.col("trigger_time").isNotNull())
    late = timed.where(_lateness_micros() > LATENESS_MICROS)
    counted = timed.where(_lateness_micros() <= LATENESS_MICROS)
    windows = (counted.withWatermark("trigger_time", LATENESS)
               .dropDuplicates(["id", "trigger_time"])
               .groupBy(F.window("trigger_time", "1 hour"), "car_license")
               .agg(F.count(F.lit(1)).alias("readings"), F.max(as_double("temperature")).alias("max_temp"))
               .select("car_license", F.col("window.start").alias("window_start"), "readings", "max_temp"))
    q_late = _sink(late, late_dir, f"{checkpoint_dir}/late", trigger)
    q_windows = _sink(windows, target_dir, f"{checkpoint_dir}/windows", trigger)
    return q_windows, q_late


def _open_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Groups that a query's aggregation still holds, with their key and value."""
    meta = spark.read.format("state-metadata").load(checkpoint_dir)
    ops = [r.operatorId for r in meta.where(F.col("operatorName").contains("Save")).select("operatorId").collect()]
    if len(ops) != 1:
        raise RuntimeError(f"expected one aggregation state operator, found {ops}")
    return spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint_dir)


def open_windows(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Windows still held in state (not yet emitted), read from the checkpoint of ``hourly_max``.

    At the end of a bounded input these are the windows the watermark has not passed;
    together with the emitted windows they give the complete result, each window once.
    """
    state = _open_state(spark, f"{checkpoint_dir}/windows")
    return state.select(F.col("key.car_license").alias("car_license"),
                        F.col("key.window.start").alias("window_start"),
                        F.col("value.count").alias("readings"), F.col("value.max").alias("max_temp"))


ALERT_THRESHOLD = 65.0


def temperature_alerts(stream: DataFrame, target_dir: str, checkpoint_dir: str, threshold: float = ALERT_THRESHOLD,
                       trigger: Trigger = Trigger()) -> StreamingQuery:
    """One alert per distinct reading hotter than ``threshold``; copies alert once."""
    hot = (stream.select("id", "car_license", "trigger_time", as_double("temperature").alias("temp_value"))
           .where(F.col("temp_value") > F.lit(threshold))
           .dropDuplicates(["id"]))
    return _sink(hot, target_dir, checkpoint_dir, trigger)


def alarm_counts(stream: DataFrame, target_dir: str, checkpoint_dir: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running count of alarms per type and UTC day of raising, the whole table rewritten each batch.

    The counts live in the query's state (one entry per type and day), so a restart
    continues from the last committed batch without counting anything twice; each
    batch overwrites the target with the complete current counts.
    """
    counts = stream.groupBy("alarm_type", utc_date("trigger_time").alias("day")).agg(
        F.count(F.lit(1)).alias("alarms"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    return trigger.apply(writer).start()


#: An alarm this long after the one before, or sooner, continues an episode: less than 24 hours.
EPISODE_GAP_MICROS = 24 * 3_600_000_000 - 1


def _episode(session: str) -> list[Column]:
    """First and last alarm of a session, which ends one gap after its last event."""
    last = F.timestamp_micros(F.unix_micros(f"{session}.end") - EPISODE_GAP_MICROS)
    return [F.col(f"{session}.start").alias("episode_start"), last.alias("episode_end")]


def alarm_episodes(stream: DataFrame, target_dir: str, checkpoint_dir: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Join a terminal's repeated alarms of one type into episodes, each written once it can no longer grow.

    An alarm less than 24 hours after the one before it continues the episode. The stream comes in order of
    ``trigger_time``. State holds one entry per open episode, however long it lasts.
    """
    episodes = (stream.withWatermark("trigger_time", "0 seconds")
                .groupBy(F.session_window("trigger_time", f"{EPISODE_GAP_MICROS} microseconds"), "equipment_id", "alarm_type")
                .agg(F.count(F.lit(1)).alias("alarms"), F.max("alarm_level").alias("top_level"))
                .select("equipment_id", "alarm_type", *_episode("session_window"), "alarms", "top_level"))
    return _sink(episodes, target_dir, checkpoint_dir, trigger)


def open_episodes(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Episodes of ``alarm_episodes`` that may still grow, read from its checkpoint.

    At the end of a bounded input they complete the result, each episode once.
    """
    state = _open_state(spark, checkpoint_dir)
    return state.select(F.col("key.equipment_id").alias("equipment_id"), F.col("key.alarm_type").alias("alarm_type"),
                        *_episode("value.session_window"), F.col("value.count").alias("alarms"), F.col("value.max").alias("top_level"))


def run_until_idle(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; raise if any failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful steps dropped as behind the watermark, over its recent progress reports.

    For ``hourly_max`` this is zero whenever readings do not arrive before their event
    time; anything else means some counted readings were lost, so check it after a run.
    """
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators:
            total += int(op.numRowsDroppedByWatermark or 0)
    return total
