"""Tables kept up to date load by load, each load reading and rewriting only what changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.columns import MICROS_PER_DAY, as_double, col, utc_date
from steward.operators.ranking import keep_first
from steward.session import fresh_path, scratch
from steward.sources.readers import read_table
from steward.sources.sinks import LoadReport, Target, audit_frame, exists, read_target, upsert_rows, write_batches, write_new_version

# ---------------------------------------------------------------- rows changed since the load before

#: Reads the source's rows changed from one instant (included, None: the beginning) to another (excluded, None: now).
ChangeReader = Callable[[dt.datetime | None, dt.datetime | None], DataFrame]


def load_changes(spark: SparkSession, changes: ChangeReader, limits: Sequence[dt.datetime | None], base: str, key: str,
                 newest: Sequence) -> list[LoadReport]:
    """Bring a table to the last of ``limits``, one upsert per limit; loads that are complete already are skipped.

    Every load writes version ``<base>/load_<number>`` from the version before it. A version that is whole is
    the record that its limit was reached, so a load that failed can be run again from there, and running all
    of them again changes nothing. Of a load's rows for one ``key`` the first by ``newest`` counts. Columns
    ``last_load`` and ``loads`` tell which load wrote a row and how many held its key.
    """
    reports, current = [], None
    for number, (lower, upper) in enumerate(zip([None, *limits], limits), 1):
        version = Target(path=f"{base}/load_{number}")
        if not exists(spark, version):
            batch = keep_first(changes(lower, upper), [key], list(newest)).withColumn("last_load", F.lit(number))
            if current is None:
                rows = batch.withColumn("loads", F.lit(1))
                before = rows.limit(0)
            else:
                before = read_target(spark, current)
                held = before.select(col(key).alias("__key"), F.col("loads").alias("__loads"))
                batch = (batch.join(held, col(key).eqNullSafe(F.col("__key")), "left")
                         .withColumn("loads", F.coalesce(F.col("__loads"), F.lit(0)) + 1).drop("__key", "__loads"))
                rows = batch
            reports.append(write_new_version(before, rows, lambda old, new: upsert_rows(old, new, [key]), version, "upsert"))
        current = version
    return reports


REGISTER_LIMITS = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2022, 2023, 2024)] + [None]
REGISTER_COLUMNS = ["car_license", "id", "vin", "school_code", "model_id", "gmt_modify"]


def car_register_incremental_load(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The newest register row of every plate, loaded in four steps by time of change."""
    def changes(lower, upper):
        rows = read_table(spark, data_dir, "coach_cars", REGISTER_COLUMNS)  # the limits reach the scan
        rows = rows.where(F.col("gmt_modify") >= F.lit(lower)) if lower else rows
        return rows.where(F.col("gmt_modify") < F.lit(upper)) if upper else rows

    base = base or fresh_path(spark, "car_register")
    reports = load_changes(spark, changes, REGISTER_LIMITS, base, "car_license", [F.desc("gmt_modify"), F.desc("id")])
    if reports:
        audit_frame(spark, reports).write.mode("append").parquet(f"{base}/audit")
    return read_target(spark, Target(path=f"{base}/load_{len(REGISTER_LIMITS)}"))


CAR_REGISTER_INCREMENTAL_LOAD_SQL = """
WITH c AS (SELECT *, CASE WHEN gmt_modify < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 1 WHEN gmt_modify < TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN 2
                          WHEN gmt_modify < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 3 ELSE 4 END AS load,
                  row_number() OVER (PARTITION BY car_license ORDER BY gmt_modify DESC, id DESC) AS n FROM coach_cars)
SELECT car_license, c.id, vin, school_code, model_id, gmt_modify, load AS last_load, CAST(l.loads AS INT) AS loads
FROM c JOIN (SELECT car_license, COUNT(DISTINCT load) AS loads FROM c GROUP BY 1) l USING (car_license) WHERE n = 1
"""

# ---------------------------------------------------------------- days touched by late readings

DAILY_SCHEMA = "day date, readings bigint, cars bigint, mean_temp double, max_temp double, loads int"


def _month(ts: str):
    return F.trunc(utc_date(ts), "month")


def _midnight(day: Column) -> Column:
    """The instant at which a UTC date begins."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def refresh_days(readings: DataFrame, month: dt.date | Sequence[dt.date], target: Target) -> None:
    """Bring up to date the days for which the month of arrival ``month`` holds readings.

    Those days are computed anew from all their readings that have arrived by then, and each is swapped in as
    a whole; no other day is read into the result or rewritten. Running a month again changes nothing.
    Several months are loaded one after the other, in the order given. Each load reads the table once, with
    limits on both times that reach the scan: of a table stored in order of arrival, it skips what lies outside.
    """
    timed = readings.where("trigger_time is not null").withColumn("day", utc_date("trigger_time"))
    with scratch(readings.sparkSession, "days_by_month") as keep:
        arrivals = keep(timed.select("day", _month("gmt_create").alias("month")).distinct())  # a row per day and month: small
        for m in month if isinstance(month, Sequence) else [month]:
            touched = (arrivals.where(F.col("month") <= F.lit(m)).groupBy("day")
                       .agg(F.count(F.lit(1)).cast("int").alias("loads"), F.max("month").alias("month"))
                       .where(F.col("month") == F.lit(m)).drop("month"))
            earliest = touched.agg(_midnight(F.min("day"))).scalar()
            arrived = timed.where((F.col("gmt_create") < _midnight(F.add_months(F.lit(m), 1))) & (F.col("trigger_time") >= earliest))
            own = (arrived.join(touched, "day", "left_semi")
                   .select("day", "id", "car_license", as_double("temperature").alias("temp")).distinct())
            temps = own.groupBy("day").agg(F.avg("temp").alias("mean_temp"), F.max("temp").alias("max_temp"))
            cars = (own.groupBy("day", "car_license").agg(F.count(F.lit(1)).alias("readings"))  # needs all of own, so both share its shuffle
                    .groupBy("day").agg(F.sum("readings").alias("readings"), F.count("car_license").alias("cars")))
            write_batches(temps.join(cars, "day").join(touched, "day"), target, "day")


def daily_temperature_refresh(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Daily readings, cars and temperatures after loading every month of arrival, oldest first."""
    target = target or Target(path=fresh_path(spark, "daily_temperature"))
    readings = read_table(spark, data_dir, "equipment_temperature", ["id", "car_license", "temperature", "trigger_time", "gmt_create"])
    months = readings.select(_month("gmt_create").alias("month")).distinct().orderBy("month").collect()  # one row per month
    refresh_days(readings, [month for (month,) in months], target)
    return spark.read.schema(DAILY_SCHEMA).parquet(target.path).select(*[part.split()[0] for part in DAILY_SCHEMA.split(", ")])


DAILY_TEMPERATURE_REFRESH_SQL = """
WITH m AS (SELECT *, CAST(timezone('UTC', trigger_time) AS DATE) AS day, TRY_CAST(trim(temperature) AS DOUBLE) AS temp
           FROM equipment_temperature WHERE trigger_time IS NOT NULL),
d AS (SELECT day, id, car_license, temp FROM m GROUP BY ALL)
SELECT day, COUNT(DISTINCT id) AS readings, COUNT(DISTINCT car_license) AS cars, AVG(temp) AS mean_temp, MAX(temp) AS max_temp,
       (SELECT CAST(COUNT(DISTINCT date_trunc('month', timezone('UTC', gmt_create))) AS INT) FROM m WHERE m.day = d.day) AS loads
FROM d GROUP BY day
"""
