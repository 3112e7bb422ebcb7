"""Jobs over the on-board terminals: their messages, settings, silences, and which of them stand out."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steward.columns import as_double
from steward.functions.datetime import parse_utc, reformat_time
from steward.operators.learning import cluster_rows, standardise
from steward.operators.relational import explode_arrays
from steward.operators.timelines import latest_state, running_total, silences
from steward.plans.supervision import readings
from steward.session import fresh_path
from steward.sources.readers import read_table
from steward.sources.sinks import Target, write_batches

# ---------------------------------------------------------------- loading the gateway's messages

MESSAGE_SCHEMA = ("message_id bigint, batch_id bigint, equipment_id bigint, sent_at string, "
                  "alarms array<struct<alarm_type: string, alarm_level: string, alarm_clock: string>>")
ALARM_SCHEMA = ("message_id bigint, batch_id bigint, equipment_id bigint, alarm_no int, sent_time timestamp, "
                "alarm_clock string, alarm_type string, alarm_level int")
QUARANTINE_SCHEMA = ("message_id bigint, batch_id bigint, equipment_id bigint, alarm_no int, sent_at string, "
                     "alarm struct<alarm_type: string, alarm_level: string, alarm_clock: string>, failed_checks array<string>")


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split("<")[0].split(", ")]


@dataclass(frozen=True)
class MessageTables:
    """The alarm table and its quarantine, each with one folder per batch."""

    alarms: Target
    quarantine: Target


def checked_alarms(messages: DataFrame, standards: DataFrame) -> DataFrame:
    """One row per alarm of a message: what was sent, what it reads as, and the names of the checks that it fails."""
    rows = explode_arrays(messages, ["alarms"], positions={"alarms": "alarm_no"})
    level = F.trim("alarms.alarm_level")
    read = rows.select(
        "message_id", "batch_id", "equipment_id", "alarm_no", "sent_at", F.col("alarms").alias("alarm"),
        parse_utc("sent_at", "yyyy-MM-dd HH:mm:ss").alias("sent_time"),
        F.when(F.col("alarms.alarm_clock").contains(":"), reformat_time(F.col("alarms.alarm_clock"), "HH:mm:ss", "HHmmss")).alias("alarm_clock"),
        F.lower(F.regexp_replace("alarms.alarm_type", r"^\p{javaWhitespace}+|\p{javaWhitespace}+$", "")).alias("alarm_type"),
        F.when(level.rlike(r"\A[0-9]+\z"), level.try_cast("int")).alias("alarm_level"))
    codes = standards.where("standard_name = 'alarm_type'").select(F.col("code").alias("__code")).distinct()
    failed = F.array_compact(F.array(F.when(F.col("sent_time").isNull(), F.lit("sent_time")),
                                     F.when(F.col("__code").isNull(), F.lit("alarm_type"))))
    return read.join(codes, F.col("alarm_type") == F.col("__code"), "left").withColumn("failed_checks", failed).drop("__code")


def load_messages(messages: DataFrame, standards: DataFrame, tables: MessageTables) -> None:
    """Load whole batches of messages: good alarms into the alarm table, the others into quarantine with their reasons.

    A batch replaces what both tables hold of it, so a load that failed half-way, or ran already, can be
    run again.
    """
    checked = checked_alarms(messages, standards)
    good = F.size("failed_checks") == 0
    write_batches(checked.where(~good).select(*_names(QUARANTINE_SCHEMA)[:6], "failed_checks"), tables.quarantine, "batch_id")
    write_batches(checked.where(good).select(*_names(ALARM_SCHEMA)), tables.alarms, "batch_id")


def read_alarms(spark: SparkSession, tables: MessageTables) -> DataFrame:
    return spark.read.schema(ALARM_SCHEMA).parquet(tables.alarms.path).select(*_names(ALARM_SCHEMA))


def read_quarantine(spark: SparkSession, tables: MessageTables) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(tables.quarantine.path)


def terminal_message_load(spark: SparkSession, data_dir: str, tables: MessageTables | None = None) -> DataFrame:
    """The alarm table after all stored messages were loaded; bad alarms are in the quarantine beside it."""
    tables = tables or MessageTables(Target(path=fresh_path(spark, "terminal_alarms")), Target(path=fresh_path(spark, "terminal_alarms_quarantine")))
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/terminal_messages.parquet")
    load_messages(messages, read_table(spark, data_dir, "code_standards"), tables)
    return read_alarms(spark, tables)


TERMINAL_MESSAGE_LOAD_SQL = r"""
WITH m AS (
  SELECT message_id, batch_id, equipment_id, sent_at, unnest(alarms) AS a, unnest(range(1, len(alarms) + 1)) AS alarm_no
  FROM terminal_messages WHERE len(alarms) > 0),
t AS (
  SELECT message_id, batch_id, equipment_id, CAST(alarm_no AS INT) AS alarm_no,
         CASE WHEN regexp_full_match(sent_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              THEN timezone('UTC', TRY_CAST(sent_at AS TIMESTAMP)) END AS sent_time,
         CASE WHEN regexp_full_match(a.alarm_clock, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN replace(a.alarm_clock, ':', '') END AS alarm_clock,
         lower(trim(a.alarm_type)) AS alarm_type,
         CASE WHEN regexp_full_match(trim(a.alarm_level), '[0-9]+') THEN TRY_CAST(trim(a.alarm_level) AS INT) END AS alarm_level
  FROM m)
SELECT * FROM t WHERE sent_time IS NOT NULL AND alarm_type IN (SELECT code FROM code_standards WHERE standard_name = 'alarm_type')
"""

# ---------------------------------------------------------------- settings over time


def settings_in_force_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each settings row was in force, the readings taken under it and those above its own threshold.

    Of rows for one terminal and instant the one with the highest id is in force. Every reading looks up
    the settings before it; readings are never compared with all settings of their terminal.
    """
    rows = read_table(spark, data_dir, "equipment_arguments", ["id", "equipment_id", "gmt_modify", "temp_threshold"])
    moments = rows.groupBy("equipment_id", "gmt_modify").agg(F.max_by(F.struct("id", "temp_threshold"), F.col("id")).alias("current"))
    own = readings(spark, data_dir, "equipment_id", "trigger_time", "temperature")
    taken = latest_state(own, moments, "equipment_id", "trigger_time", "gmt_modify", F.col("current"), "under")
    counts = (taken.where("under is not null").groupBy(F.col("under.id").alias("id"))
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_if(as_double("temperature") > F.col("under")["temp_threshold"]).alias("overheated")))
    following = F.lead("gmt_modify").over(Window.partitionBy("equipment_id").orderBy("gmt_modify"))
    periods = moments.select(F.col("current.id").alias("__current"), F.col("equipment_id").alias("__terminal"),
                             F.col("gmt_modify").alias("__from"), following.alias("__to"))
    same = (F.col("equipment_id") == F.col("__terminal")) & (F.col("gmt_modify") == F.col("__from"))
    return (rows.join(periods, same).join(counts, "id", "left")
            .select("id", "equipment_id", F.col("gmt_modify").alias("valid_from"),
                    F.when(F.col("id") == F.col("__current"), F.col("__to")).otherwise(F.col("gmt_modify")).alias("valid_to"),
                    F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("overheated", F.lit(0)).alias("overheated")))


SETTINGS_IN_FORCE_REPORT_SQL = """
WITH s AS (
  SELECT id, equipment_id, gmt_modify, temp_threshold,
         row_number() OVER (PARTITION BY equipment_id, gmt_modify ORDER BY id DESC) = 1 AS current,
         min(gmt_modify) OVER (PARTITION BY equipment_id ORDER BY epoch_us(gmt_modify)
                               RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM equipment_arguments),
r AS (SELECT DISTINCT id, equipment_id, trigger_time, temperature FROM equipment_temperature),
c AS (
  SELECT s.id, COUNT(*) AS readings, COUNT(*) FILTER (WHERE TRY_CAST(trim(r.temperature) AS DOUBLE) > s.temp_threshold) AS overheated
  FROM s JOIN r ON r.equipment_id = s.equipment_id AND r.trigger_time >= s.gmt_modify AND (s.later IS NULL OR r.trigger_time < s.later)
  WHERE s.current GROUP BY s.id)
SELECT s.id, s.equipment_id, s.gmt_modify AS valid_from, CASE WHEN s.current THEN s.later ELSE s.gmt_modify END AS valid_to,
       COALESCE(c.readings, 0) AS readings, COALESCE(c.overheated, 0) AS overheated
FROM s LEFT JOIN c ON c.id = s.id
"""

def alarm_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alarm the terminal's last reading before it, to judge whether heat was the cause."""
    own = (read_table(spark, data_dir, "equipment_temperature", ["id", "equipment_id", "trigger_time", "temperature"])
           .groupBy("equipment_id", "trigger_time").agg(F.max_by(F.struct("id", "temperature", "trigger_time"), F.col("id")).alias("reading")))
    alarms = read_table(spark, data_dir, "equipment_alarms", ["id", "equipment_id", "trigger_time"])
    found = latest_state(alarms, own, "equipment_id", "trigger_time", "trigger_time", F.col("reading"), "last")
    waited = F.unix_micros("trigger_time") - F.unix_micros("last.trigger_time")
    return found.select(F.col("id").alias("alarm_id"), "equipment_id", "trigger_time", F.col("last.id").alias("reading_id"), "last.temperature",
                        F.floor(waited / 60_000_000).alias("minutes_before"))


ALARM_LAST_READING_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY equipment_id, trigger_time ORDER BY id DESC) AS n FROM equipment_temperature
                          WHERE equipment_id IS NOT NULL AND trigger_time IS NOT NULL) WHERE n = 1)
SELECT a.id AS alarm_id, a.equipment_id, a.trigger_time, r.id AS reading_id, r.temperature,
       (epoch_us(a.trigger_time) - epoch_us(r.trigger_time)) // 60000000 AS minutes_before
FROM equipment_alarms a ASOF LEFT JOIN r ON r.equipment_id = a.equipment_id AND r.trigger_time <= a.trigger_time
"""

# ---------------------------------------------------------------- dead terminals

SILENT_FOR = dt.timedelta(days=7)
SILENT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def terminal_silences(spark: SparkSession, data_dir: str, as_of: dt.datetime = SILENT_AS_OF) -> DataFrame:
    """Stretches of more than seven days in which a terminal took no reading, the open one at ``as_of`` included."""
    taken = read_table(spark, data_dir, "equipment_temperature", ["equipment_id", "trigger_time"])
    return silences(taken, "equipment_id", "trigger_time", SILENT_FOR, as_of)


TERMINAL_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT equipment_id, trigger_time AS ts FROM equipment_temperature
           WHERE equipment_id IS NOT NULL AND trigger_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
g AS (SELECT equipment_id, ts, lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts) AS later FROM t),
l AS (SELECT *, epoch_us(COALESCE(later, TIMESTAMPTZ '2024-07-01 00:00:00+00')) - epoch_us(ts) AS length FROM g)
SELECT equipment_id, ts AS silent_from, later AS silent_to, length / 3600000000.0 AS silent_hours FROM l WHERE length > 604800000000
"""

# ---------------------------------------------------------------- terminals that stand out

#: Up to which share of all alarms a terminal's class reaches, in percent.
ABC_PERCENT = {"A": 80, "B": 95}


def terminal_alarm_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals by their alarms: class A causes the first 80% of them, B the next 15%, C the rest."""
    counts = read_table(spark, data_dir, "equipment_alarms", ["equipment_id"]).groupBy("equipment_id").agg(F.count(F.lit(1)).alias("alarms"))
    ranked = running_total(counts, [F.desc("alarms"), F.asc("equipment_id")], "alarms", "alarms_before")
    total = ranked.agg(F.sum("alarms").alias("__total"))
    label = F.lit("C")
    for name, percent in reversed(ABC_PERCENT.items()):
        label = F.when(100 * F.col("alarms_before") < percent * F.col("__total"), F.lit(name)).otherwise(label)
    return ranked.join(F.broadcast(total)).select("equipment_id", "alarms", "alarms_before", label.alias("abc_class"))  # total is one row


TERMINAL_ALARM_ABC_SQL = """
WITH c AS (SELECT equipment_id, COUNT(*) AS alarms FROM equipment_alarms GROUP BY 1),
r AS (SELECT *, CAST(COALESCE(SUM(alarms) OVER (ORDER BY alarms DESC, equipment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                     AS BIGINT) AS alarms_before, SUM(alarms) OVER () AS total FROM c)
SELECT equipment_id, alarms, alarms_before,
       CASE WHEN 100 * alarms_before < 80 * total THEN 'A' WHEN 100 * alarms_before < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

CLUSTERS = 4


def terminal_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal: distinct readings, alarms, and the mean of the temperatures that are numbers."""
    taken = (readings(spark, data_dir, "equipment_id", "temperature").where("equipment_id is not null").groupBy("equipment_id")
             .agg(F.count(F.lit(1)).alias("readings"), F.avg(as_double("temperature")).alias("mean_temp")))
    raised = read_table(spark, data_dir, "equipment_alarms", ["equipment_id"]).groupBy("equipment_id").agg(F.count(F.lit(1)).alias("alarms"))
    return (read_table(spark, data_dir, "equipment").select(F.col("id").alias("equipment_id"))
            .join(taken, "equipment_id", "left").join(raised, "equipment_id", "left")
            .select("equipment_id", F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("alarms", F.lit(0)).alias("alarms"), "mean_temp"))


def terminal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals in four groups of similar behaviour: how much they send, how often they alarm, how hot they run."""
    own = terminal_behaviour(spark, data_dir)
    features = own.withColumn("f_readings", F.log1p("readings")).withColumn("f_alarms", F.log1p("alarms")).withColumn("f_temp", F.col("mean_temp"))
    names = ["f_readings", "f_alarms", "f_temp"]
    return cluster_rows(standardise(features, names), names, CLUSTERS).select("equipment_id", "readings", "alarms", "mean_temp", "cluster")
