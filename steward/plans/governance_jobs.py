"""Governance jobs over the supervision tables: integration, publishing, profiles and single steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.columns import utc_date
from steward.functions import idcard, text
from steward.operators import relational as rel
from steward.operators.cleaning import apply_columns
from steward.operators.conform import Contract, StandardRule, TargetColumn, conform_to_target, enforce_domains, \
    enforce_not_null, require_rows
from steward.operators.masking import MaskRule, mask
from steward.operators.ranking import dedup_by_date, dedup_by_length, dedup_by_number, keep_first, lag_difference, \
    with_row_id
from steward.operators.versions import compare_versions
from steward.plans import governance as gov
from steward.session import fresh_path
from steward.sources.readers import read_table
from steward.sources.sinks import Target, audit_frame, read_target, write_overwrite, write_upsert

# ---------------------------------------------------------------- the sample integration job

CAR_COLUMNS = [("id", "bigint"), ("school_code", "int"), ("school_name", "string"), ("vin", "string"),
               ("car_license", "string"), ("plate_color_name", "string"), ("virtual_car", "int")]
READING_COLUMNS = [("id", "bigint"), ("car_license", "string"), ("temperature", "string"),
                   ("trigger_time", "timestamp"), ("voltage_value", "string"), ("whether_normal", "int"),
                   ("collection_type", "string")]

VEHICLE_TEMPERATURE_CONTRACT = Contract([
    TargetColumn("school_name", "varchar", 100),
    TargetColumn("school_code", "integer"),
    TargetColumn("PlateNumber", "varchar", 20),
    TargetColumn("PlateColor", "varchar", 20),
    TargetColumn("VINCode", "varchar", 32),
    TargetColumn("temperature", "varchar", 20),
    TargetColumn("trigger_time", "timestamp"),
    TargetColumn("voltage", "varchar", 20),
    TargetColumn("humidity", "decimal", 5, 1),
])


def _declared(spark, data_dir, table, columns):
    df = read_table(spark, data_dir, table)
    return df.select(*[F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in columns])


def integrate_car_temperatures(cars: DataFrame, readings: DataFrame) -> DataFrame:
    """Latest version of each (vin, plate) among real cars, left-joined to readings above '0' as text."""
    latest = keep_first(cars, ["vin", "car_license"], [F.col("id").desc()])
    real = rel.filter_rows(latest, [rel.FilterRule("virtual_car", "eq", 0)])
    hot = rel.filter_rows(readings, [rel.FilterRule("temperature", "gt", "0")])
    return rel.integrate(hot, "T0", [rel.JoinSpec(real, "T1", "car_license", "car_license")])


VEHICLE_TEMPERATURE_MAPPING = [
    ("T1^school_name", "school_name"), ("T1^school_code", "school_code"), ("T1^car_license", "PlateNumber"),
    ("T1^plate_color_name", "PlateColor"), ("T1^vin", "VINCode"), ("T0^temperature", "temperature"),
    ("T0^trigger_time", "trigger_time"), ("T0^humidity", "humidity"),
]


def car_temperature_integration(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """The sample governance job, loaded by truncating overwrite into a typed target, then read back.

    Both inputs are read with their declared columns and types. An empty result
    leaves the target untouched; rerunning writes the same rows.
    """
    cars = _declared(spark, data_dir, "coach_cars", CAR_COLUMNS)
    readings = _declared(spark, data_dir, "equipment_temperature", READING_COLUMNS)
    rows = conform_to_target(integrate_car_temperatures(cars, readings), VEHICLE_TEMPERATURE_MAPPING,
                             VEHICLE_TEMPERATURE_CONTRACT)
    target_exists = target is not None
    target = target or Target(path=fresh_path(spark, "vehicle_temperature"))
    write_overwrite(spark, rows, target, keep_definition=target_exists)
    return read_target(spark, target)


CAR_TEMPERATURE_INTEGRATION_SQL = """
WITH cars AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin, car_license ORDER BY id DESC) AS rn FROM coach_cars)
  WHERE rn = 1 AND virtual_car = 0),
r AS (SELECT * FROM equipment_temperature WHERE temperature > '0')
SELECT c.school_name, c.school_code, c.car_license AS PlateNumber, c.plate_color_name AS PlateColor, c.vin AS VINCode,
       r.temperature, r.trigger_time
FROM r LEFT JOIN cars c ON c.car_license = r.car_license
"""


# ---------------------------------------------------------------- the general job


def governance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A configured job over six inputs with three outputs; returns one audit row per load.

    Outputs: the integrated car temperatures (overwrite); cars meeting their data
    standards (overwrite, required plate and VIN); a master car list taking each
    field from the register first and the filings second (overwrite). Every output
    is conformed to its contract and checked before it is loaded.
    """
    standards = Contract([TargetColumn("id", "bigint"), TargetColumn("car_license", "varchar", not_null=True),
                          TargetColumn("vin", "varchar", not_null=True), TargetColumn("plate_color", "varchar"),
                          TargetColumn("car_type", "varchar"), TargetColumn("school_name", "varchar")])
    master = Contract([TargetColumn("car_license", "varchar", not_null=True, primary_key=True),
                       TargetColumn("vin", "varchar"), TargetColumn("school_code", "integer"),
                       TargetColumn("model_id", "varchar"), TargetColumn("terminals", "bigint")])
    job = gov.Job({
        "cars": gov.Input(lambda s: read_table(s, data_dir, "coach_cars")),
        "filings": gov.Input(lambda s: read_table(s, data_dir, "car_filings")),
        "equipment": gov.Input(lambda s: read_table(s, data_dir, "equipment")),
        "readings": gov.Input(lambda s: read_table(s, data_dir, "equipment_temperature")),
        "schools": gov.Input(lambda s: read_table(s, data_dir, "schools")),
        "integrated": gov.Transform(["cars", "readings"], integrate_car_temperatures),
        "named_cars": gov.Transform(["cars", "schools"], lambda c, s: c.drop("school_name").join(
            s.select("school_code", F.trim("school_name").alias("school_name")), "school_code", "left")),
        "latest_filing": gov.Transform(["filings"], lambda f: keep_first(
            f.withColumn("car_license", F.upper(F.trim("car_license"))), ["car_license"],
            [F.col("filed_at").desc(), F.col("filing_id").desc()])),
        "school_terminals": gov.Transform(["equipment"], lambda e: e.groupBy("school_code").agg(
            F.count(F.lit(1)).alias("terminals"))),
        "car_master": gov.Transform(["cars", "latest_filing", "school_terminals"], lambda c, f, t: rel.integrate(
            keep_first(c.withColumn("car_license", F.upper(F.trim("car_license"))), ["car_license"],
                       [F.col("gmt_modify").desc(), F.col("id").desc()]),
            "C", [rel.JoinSpec(f, "F", "car_license", "car_license"),
                  rel.JoinSpec(t, "T", "school_code", "school_code")])),
        "out_temperatures": gov.Output(
            "integrated", VEHICLE_TEMPERATURE_CONTRACT, Target(path=fresh_path(spark, "vehicle_temperature")),
            mappings=VEHICLE_TEMPERATURE_MAPPING, keep_definition=False),
        "out_standard_cars": gov.Output(
            "named_cars", standards, Target(path=fresh_path(spark, "standard_cars")),
            mappings=[(c, c) for c in ("id", "car_license", "vin", "plate_color", "car_type", "school_name")],
            standards=[StandardRule("plate_color", "plate_color"), StandardRule("car_type", "car_type")],
            standards_table=lambda s: read_table(s, data_dir, "code_standards"), keep_definition=False),
        "out_master": gov.Output(
            "car_master", master, Target(path=fresh_path(spark, "car_master")),
            fields=[("car_license", ["C^car_license"]), ("vin", ["C^vin", "F^vin"]),
                    ("school_code", ["C^school_code", "F^school_code"]), ("model_id", ["C^model_id", "F^model_id"]),
                    ("terminals", ["T^terminals"])], keep_definition=False),
    })
    return audit_frame(spark, gov.run(spark, job))


# ---------------------------------------------------------------- publishing the coach roster

ROSTER_COLUMNS = ["coach_id", "school_code", "name", "id_card", "phone", "position_name"]


def publish_roster_rows(coaches: DataFrame) -> DataFrame:
    """Whitespace removed from names, old IDs upgraded, then names, IDs (mode 1) and phones masked."""
    cleaned = apply_columns(coaches.select(*ROSTER_COLUMNS), {
        "name": text.strip_whitespace("name", text.ALL_WHITESPACE),
        "id_card": idcard.upgrade_national_id("id_card"),
    })
    return mask(cleaned, [MaskRule("name", "NAME"), MaskRule("id_card", "IDCARD", 1), MaskRule("phone", "PHONE")])


def coach_roster_publish(spark: SparkSession, data_dir: str, roster: DataFrame | None = None) -> DataFrame:
    """Publish the masked coach roster by upsert on coach_id, as a new table version, and read it back.

    ``roster`` is the roster as it is now, empty if not given; the load replaces any of its
    rows whose coach is in the batch. A bad masking rule raises before anything is written.
    """
    rows = publish_roster_rows(read_table(spark, data_dir, "coaches"))
    current = spark.createDataFrame([], rows.schema) if roster is None else roster
    version = Target(path=fresh_path(spark, "coach_roster"))
    write_upsert(spark, current, rows, ["coach_id"], version)
    return read_target(spark, version)


def coach_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coaches whose published roster row changes when the second load of the register is upserted.

    Of several rows for one coach in the second load the newest counts. Only published values are
    compared, so what cleaning and masking hide is no change, and nothing unmasked is kept.
    """
    before = coach_roster_publish(spark, data_dir)
    latest = keep_first(read_table(spark, data_dir, "coach_updates"), ["coach_id"], [F.desc("gmt_modify"), F.desc("update_id")])
    version = Target(path=fresh_path(spark, "coach_roster"))
    write_upsert(spark, before, publish_roster_rows(latest), ["coach_id"], version)
    touched = read_target(spark, version).join(latest.select("coach_id"), "coach_id", "left_semi")
    return compare_versions(before, touched, ["coach_id"], ROSTER_COLUMNS[1:], removed=False)


# ---------------------------------------------------------------- copying a document collection


def standards_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy standard_name, code and label of the data-standard collection over a relational target.

    The collection is written as JSON documents and read back with its declared
    schema; the chosen fields then replace the target's contents by truncating
    overwrite, keeping the target's definition.
    """
    from steward.sources.readers import read_documents
    from steward.sources.sinks import write_documents_overwrite

    schema = "standard_id int, standard_name string, code string, label string, not_null boolean"
    collection = fresh_path(spark, "code_standards_documents")
    write_documents_overwrite(read_table(spark, data_dir, "code_standards"), collection)
    docs = read_documents(spark, collection, fmt="json", schema=schema)
    target = Target(path=fresh_path(spark, "standards"))
    write_overwrite(spark, docs.select("standard_name", "code", "label"), target, keep_definition=False)
    return read_target(spark, target)


STANDARDS_COPY_SQL = "SELECT standard_name, code, label FROM code_standards"


# ---------------------------------------------------------------- terminal profile

PROFILE_AS_OF = dt.date(2024, 7, 1)


def equipment_vehicle_profile(spark: SparkSession, data_dir: str, as_of: dt.date = PROFILE_AS_OF) -> DataFrame:
    """Terminals with their settings and the car those settings name, with ages in days."""
    e = read_table(spark, data_dir, "equipment", ["id", "school_code", "school_name", "status", "equipment_no",
                                                  "equipment_type", "manufacturer", "soft_version", "gmt_create"])
    a = read_table(spark, data_dir, "equipment_arguments", ["equipment_id", "car_license"])
    c = read_table(spark, data_dir, "coach_cars", ["car_license", "plate_color", "model_id", "gmt_create"])
    chained = rel.enrich_chain(e, "E", [rel.ChainLink(a, "A", "E^id", "equipment_id"),
                                        rel.ChainLink(c, "C", "A^car_license", "car_license")],
                               ages=[("eq_days", "E^gmt_create"), ("car_days", "C^gmt_create")], as_of=as_of)
    names = {"E^school_code": "school_code", "E^school_name": "school_name", "E^status": "status",
             "E^equipment_no": "equipment_no", "E^equipment_type": "equipment_type",
             "E^manufacturer": "manufacturer", "E^soft_version": "soft_version", "eq_days": "eq_days",
             "C^car_license": "car_license", "C^plate_color": "plate_color", "C^model_id": "model_id",
             "car_days": "car_days"}
    return chained.select(*[F.col(f"`{k}`").alias(v) for k, v in names.items()])


EQUIPMENT_VEHICLE_PROFILE_SQL = """
SELECT e.school_code, e.school_name, e.status, e.equipment_no, e.equipment_type, e.manufacturer, e.soft_version,
       CAST(DATE '2024-07-01' - CAST(timezone('UTC', e.gmt_create) AS DATE) AS INTEGER) AS eq_days,
       c.car_license, c.plate_color, c.model_id,
       CAST(DATE '2024-07-01' - CAST(timezone('UTC', c.gmt_create) AS DATE) AS INTEGER) AS car_days
FROM equipment e
LEFT JOIN equipment_arguments a ON a.equipment_id = e.id
LEFT JOIN coach_cars c ON c.car_license = a.car_license
"""


# ---------------------------------------------------------------- SQL step


def run_sql_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL step over earlier results: readings per school and plate colour, with the coaches of each school."""
    sql = """
        SELECT c.school_code, c.plate_color, COUNT(*) AS readings,
               COUNT(DISTINCT r.car_license) AS cars, MAX(k.coaches) AS coaches, COUNT(DISTINCT q.id) AS terminals
        FROM readings r
        JOIN latest_cars c ON c.car_license = r.car_license
        LEFT JOIN (SELECT school_code, COUNT(*) AS coaches FROM coaches GROUP BY school_code) k
               ON k.school_code = c.school_code
        LEFT JOIN equipment q ON q.id = r.equipment_id AND q.school_code = c.school_code
        GROUP BY c.school_code, c.plate_color
    """
    cars = keep_first(read_table(spark, data_dir, "coach_cars"), ["car_license"],
                      [F.col("gmt_modify").desc(), F.col("id").desc()])
    tables = {
        "readings": read_table(spark, data_dir, "equipment_temperature").distinct(),
        "latest_cars": cars,
        "equipment": read_table(spark, data_dir, "equipment"),
        "coaches": read_table(spark, data_dir, "coaches"),
    }
    return rel.run_sql(spark, sql, tables)


RUN_SQL_STEP_SQL = """
WITH readings AS (SELECT DISTINCT * FROM equipment_temperature),
latest_cars AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY car_license ORDER BY gmt_modify DESC, id DESC) AS rn
                               FROM coach_cars) WHERE rn = 1)
SELECT c.school_code, c.plate_color, COUNT(*) AS readings,
       COUNT(DISTINCT r.car_license) AS cars, MAX(k.coaches) AS coaches, COUNT(DISTINCT q.id) AS terminals
FROM readings r
JOIN latest_cars c ON c.car_license = r.car_license
LEFT JOIN (SELECT school_code, COUNT(*) AS coaches FROM coaches GROUP BY school_code) k ON k.school_code = c.school_code
LEFT JOIN equipment q ON q.id = r.equipment_id AND q.school_code = c.school_code
GROUP BY c.school_code, c.plate_color
"""


# ---------------------------------------------------------------- single steps


def project_status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, average, maximum and minimum per (project, status) in one aggregation."""
    runs = read_table(spark, data_dir, "task_runs")
    return rel.group_stats(runs, ["project_id", "status"], [
        rel.Stat("runs", None, "count"), rel.Stat("recoveries", "recovery", "sum"),
        rel.Stat("recovery_avg", "recovery", "avg"), rel.Stat("last_exec", "exec_id", "max"),
        rel.Stat("first_exec", "exec_id", "min")])


PROJECT_STATUS_STATS_SQL = """
SELECT COUNT(*) AS runs, SUM(recovery) AS recoveries, AVG(recovery) AS recovery_avg,
       MAX(exec_id) AS last_exec, MIN(exec_id) AS first_exec, project_id, status
FROM task_runs GROUP BY project_id, status
"""

STAT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def stamped_school_car_stats(spark: SparkSession, data_dir: str, as_of: dt.datetime = STAT_AS_OF) -> DataFrame:
    """Cars and unavailable cars per school, stamped with the run time in epoch seconds and as yyyyMMdd."""
    cars = read_table(spark, data_dir, "coach_cars")
    stats = rel.group_stats(cars, ["school_code"], [rel.Stat("cars", None, "count"),
                                                    rel.Stat("unavailable_sum", "unavailable", "sum")])
    return rel.stamp_run_time(stats, as_of, "stat_time", "stat_date", "yyyyMMdd")


STAMPED_SCHOOL_CAR_STATS_SQL = """
SELECT COUNT(*) AS cars, SUM(unavailable) AS unavailable_sum, school_code,
       CAST(1719792000 AS BIGINT) AS stat_time, '20240701' AS stat_date
FROM coach_cars GROUP BY school_code
"""


def dedup_cars_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """One arbitrary whole row per (vin, plate)."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "vin", "car_license", "school_code"])
    return rel.dedup(cars, ["vin", "car_license"])


def temperature_lag_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, current minus previous temperature in event-time order, exact to one decimal place.

    Each car's readings are split by UTC day of event time, so a car with a large
    share of the readings is spread over many tasks.
    """
    t = read_table(spark, data_dir, "equipment_temperature", ["id", "car_license", "trigger_time", "temperature"])
    return lag_difference(t, ["car_license"], ["trigger_time", "id"], [("temperature", "temp_delta", 1)],
                          rule="BACK", bucket=utc_date("trigger_time"))


TEMPERATURE_LAG_DIFFERENCE_SQL = """
SELECT id, car_license, trigger_time, temperature,
       CAST(CAST(round(TRY_CAST(trim(temperature) AS DECIMAL(38, 10))
                       - lag(TRY_CAST(trim(temperature) AS DECIMAL(38, 10)))
                         OVER (PARTITION BY car_license ORDER BY trigger_time ASC NULLS FIRST, id), 1)
                 AS DECIMAL(38, 1)) AS VARCHAR) AS temp_delta
FROM equipment_temperature
"""


def longest_comment_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate, the version with the longest comment (NULL is length 0), ties to the highest id."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "car_license", "comments"])
    return dedup_by_length(cars, ["car_license"], "comments", "GREATER", [F.col("id").desc()])


LONGEST_COMMENT_PER_CAR_SQL = """
SELECT id, car_license, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY car_license ORDER BY COALESCE(length(comments), 0) DESC, id DESC) AS rn
  FROM coach_cars) WHERE rn = 1
"""


def latest_car_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate, the most recently modified version, ties to the highest id."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "car_license", "vin", "school_code", "gmt_modify"])
    return dedup_by_date(cars, ["car_license"], "gmt_modify", "LATEST", [F.col("id").desc()])


LATEST_CAR_VERSION_SQL = """
SELECT id, car_license, vin, school_code, gmt_modify FROM (
  SELECT *, row_number() OVER (PARTITION BY car_license ORDER BY gmt_modify DESC NULLS LAST, id DESC) AS rn
  FROM coach_cars) WHERE rn = 1
"""


def lowest_threshold_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, the settings row with the smallest threshold (NULL smallest), ties to the lowest id."""
    args = read_table(spark, data_dir, "equipment_arguments", ["id", "equipment_id", "temp_threshold"])
    return dedup_by_number(args, ["equipment_id"], "temp_threshold", "MIN", [F.col("id").asc()])


LOWEST_THRESHOLD_PER_TERMINAL_SQL = """
SELECT id, equipment_id, temp_threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY temp_threshold ASC NULLS FIRST, id ASC) AS rn
  FROM equipment_arguments) WHERE rn = 1
"""


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A distinct long row id for every reading, computed where the rows are (no shuffle)."""
    t = read_table(spark, data_dir, "equipment_temperature", ["id"])
    return with_row_id(t, "row_id")


def union_vehicle_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union-all of the car register, the filings and the terminal settings under common names."""
    return rel.union_mapped([
        rel.UnionInput(read_table(spark, data_dir, "coach_cars"),
                       [("car_license", "plate"), ("vin", "vin"), ("school_code", "school"), (None, "seen_at")]),
        rel.UnionInput(read_table(spark, data_dir, "car_filings"),
                       [("car_license", "plate"), ("vin", "vin"), ("school_code", "school"), ("filed_at", "seen_at")]),
        rel.UnionInput(read_table(spark, data_dir, "equipment_arguments"),
                       [("car_license", "plate"), (None, "vin"), (None, "school"), ("gmt_modify", "seen_at")]),
    ])


UNION_VEHICLE_SOURCES_SQL = """
SELECT car_license AS plate, vin, school_code AS school, CAST(NULL AS TIMESTAMPTZ) AS seen_at FROM coach_cars
UNION ALL SELECT car_license, vin, school_code, filed_at FROM car_filings
UNION ALL SELECT car_license, NULL, NULL, gmt_modify FROM equipment_arguments
"""


def vertical_split_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reserved columns that exist, in rule order (owner_phone does not exist)."""
    cars = read_table(spark, data_dir, "coach_cars")
    return rel.keep_columns(cars, ["car_license", "vin", "owner_phone", "school_code"])


VERTICAL_SPLIT_CARS_SQL = "SELECT car_license, vin, school_code FROM coach_cars"


def filter_cars_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where ((school_code = 51010001 OR car_type = 'C1') AND virtual_car = 0) OR model_id LIKE '%QL%'."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "school_code", "car_type", "virtual_car", "model_id"])
    return rel.filter_rows(cars, [
        rel.FilterRule("school_code", "eq", 51010001),
        rel.FilterRule("car_type", "eq", "C1", is_or=True),
        rel.FilterRule("virtual_car", "eq", 0),
        rel.FilterRule("model_id", "like", "%QL%", is_or=True),
    ])


FILTER_CARS_FOLD_SQL = """
SELECT id, school_code, car_type, virtual_car, model_id FROM coach_cars
WHERE COALESCE(((COALESCE(school_code = 51010001, false) OR COALESCE(car_type = 'C1', false))
                AND COALESCE(virtual_car = 0, false)) OR COALESCE(model_id LIKE '%QL%', false), false)
"""


def run_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed columns only: exec_id, 'project/flow' text and whether the run was restarted."""
    runs = read_table(spark, data_dir, "task_runs")
    return rel.compute_columns(runs, [
        ("exec_id", "exec_id"),
        ("project_flow", "concat(cast(project_id AS string), '/', flow_id)"),
        ("is_recovery", "recovery = 1"),
    ])


RUN_EXPRESSIONS_SQL = """
SELECT exec_id, CAST(project_id AS VARCHAR) || '/' || flow_id AS project_flow, recovery = 1 AS is_recovery FROM task_runs
"""


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run duration in whole seconds: floor(end) - floor(start) in epoch seconds."""
    runs = read_table(spark, data_dir, "task_runs")
    return rel.compute_time_delta(runs, [("duration_s", [("end_time", 1), ("start_time", -1)])], keep=["exec_id"])


RUN_DURATIONS_SQL = """
SELECT exec_id, CAST(floor(epoch_us(end_time) / 1000000) - floor(epoch_us(start_time) / 1000000) AS BIGINT) AS duration_s
FROM task_runs
"""


def map_plate_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate colour codes mapped to names in a new column, '其他' for anything unmapped."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "plate_color"])
    return rel.map_values(cars, "plate_color", [("1", "蓝色"), ("2", "黄色"), ("5", "绿色")], "其他",
                          new_column="plate_color_label")


MAP_PLATE_COLORS_SQL = """
SELECT id, plate_color, CASE plate_color WHEN '1' THEN '蓝色' WHEN '2' THEN '黄色' WHEN '5' THEN '绿色' ELSE '其他' END
       AS plate_color_label
FROM coach_cars
"""


def bin_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings binned into cold [-40, 0), normal [0, 60), hot [60, 85]; anything else 'other'."""
    t = read_table(spark, data_dir, "equipment_temperature", ["id", "temperature"])
    return rel.bin_ranges(t, "temperature", [(-40, 0, "cold"), (0, 60, "normal"), (60, 85, "hot")], "other",
                          new_column="band")


BIN_TEMPERATURES_SQL = """
SELECT id, temperature,
  CASE WHEN TRY_CAST(trim(temperature) AS DECIMAL(38, 10)) >= -40 AND TRY_CAST(trim(temperature) AS DECIMAL(38, 10)) < 0 THEN 'cold'
       WHEN TRY_CAST(trim(temperature) AS DECIMAL(38, 10)) >= 0 AND TRY_CAST(trim(temperature) AS DECIMAL(38, 10)) < 60 THEN 'normal'
       WHEN TRY_CAST(trim(temperature) AS DECIMAL(38, 10)) >= 60 AND TRY_CAST(trim(temperature) AS DECIMAL(38, 10)) <= 85 THEN 'hot'
       ELSE 'other' END AS band
FROM equipment_temperature
"""


def group_run_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statuses grouped by membership of their exact text in configured value sets."""
    runs = read_table(spark, data_dir, "task_runs", ["exec_id", "status"])
    return rel.map_value_sets(runs, "status", [("SUCCESS;success", "ok"), ("FAILURE;KILL", "failed"),
                                               ("RUNNING_EXECUTION", "running")], "unknown",
                              new_column="status_group")


GROUP_RUN_STATUSES_SQL = """
SELECT exec_id, status,
  CASE WHEN status IN ('SUCCESS', 'success') THEN 'ok' WHEN status IN ('FAILURE', 'KILL') THEN 'failed'
       WHEN status = 'RUNNING_EXECUTION' THEN 'running' ELSE 'unknown' END AS status_group
FROM task_runs
"""

READING_TARGET_CONTRACT = Contract([
    TargetColumn("reading_id", "bigint"), TargetColumn("plate", "varchar"),
    TargetColumn("temperature_c", "decimal", 5, 1), TargetColumn("event_time", "timestamp"),
    TargetColumn("normal", "tinyint"), TargetColumn("channel", "varchar"), TargetColumn("humidity_pct", "decimal", 5, 1),
])


def conform_temperature_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings renamed and leniently cast to the typed reading contract; absent sources left out."""
    t = read_table(spark, data_dir, "equipment_temperature")
    return conform_to_target(t, [("id", "reading_id"), ("car_license", "plate"), ("temperature", "temperature_c"),
                                 ("trigger_time", "event_time"), ("whether_normal", "normal"),
                                 ("collection_type", "channel"), ("humidity", "humidity_pct")],
                             READING_TARGET_CONTRACT)


CONFORM_TEMPERATURE_TARGET_SQL = """
SELECT id AS reading_id, car_license AS plate,
       TRY_CAST(TRY_CAST(trim(temperature) AS DECIMAL(38, 10)) AS DECIMAL(5, 1)) AS temperature_c,
       trigger_time AS event_time, CAST(whether_normal AS SMALLINT) AS normal, collection_type AS channel
FROM equipment_temperature
"""


def enforce_car_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars with plate and VIN present whose colour and type codes are allowed; raises if there is none."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "car_license", "vin", "plate_color", "car_type"])
    checked = enforce_not_null(cars, ["car_license", "vin"])
    rules = [StandardRule("plate_color", "plate_color"), StandardRule("car_type", "car_type")]
    allowed = enforce_domains(checked, rules, read_table(spark, data_dir, "code_standards"))
    require_rows(allowed, "load of car standards")
    return allowed


ENFORCE_CAR_STANDARDS_SQL = """
SELECT id, car_license, vin, plate_color, car_type FROM coach_cars
WHERE car_license IS NOT NULL AND vin IS NOT NULL
  AND plate_color IN (SELECT code FROM code_standards WHERE standard_name = 'plate_color')
  AND car_type IN (SELECT code FROM code_standards WHERE standard_name = 'car_type')
"""


def load_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car register narrowed to declared columns in order; the absent owner_phone is a typed NULL."""
    return read_table(spark, data_dir, "coach_cars",
                      [("car_license", "string"), ("vin", "string"), ("school_code", "int"), ("owner_phone", "string")])


LOAD_DECLARED_COLUMNS_SQL = "SELECT car_license, vin, school_code, CAST(NULL AS VARCHAR) AS owner_phone FROM coach_cars"


CODED_CAR_COLUMNS = (("plate_color", "plate_color"), ("car_type", "car_type"))


def standard_violations_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coded car column and value: register rows whose value is not an allowed code of the column's data
    standard (NULL counts when the standard forbids it), the rows a standards check would drop.

    Each column's values are counted first, then the counts meet the standard's code list in a null-safe anti
    join, so only one row per distinct value crosses the join.
    """
    cars = read_table(spark, data_dir, "coach_cars", [c for c, _ in CODED_CAR_COLUMNS])
    standards = read_table(spark, data_dir, "code_standards")
    out = None
    for column, standard in CODED_CAR_COLUMNS:
        listed = standards.where(F.col("standard_name") == standard)
        codes = listed.select(F.col("code").alias("__code")).distinct()
        null_ok = (listed.groupBy("standard_name").agg(F.bool_or("not_null").alias("__nn"))
                   .where(~F.coalesce(F.col("__nn"), F.lit(False)))
                   .select(F.lit(None).cast("string").alias("__code")))
        counts = cars.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        bad = counts.join(codes.unionByName(null_ok), F.col("value").eqNullSafe(F.col("__code")), "left_anti")
        part = bad.select(F.lit(column).alias("column_name"), F.lit(standard).alias("standard_name"), "value", "rows")
        out = part if out is None else out.unionByName(part)
    return out


STANDARD_VIOLATIONS_BY_COLUMN_SQL = """
SELECT 'plate_color' AS column_name, 'plate_color' AS standard_name, plate_color AS value, COUNT(*) AS rows
FROM coach_cars
WHERE plate_color IS NULL OR plate_color NOT IN (SELECT code FROM code_standards WHERE standard_name = 'plate_color')
GROUP BY plate_color
HAVING plate_color IS NOT NULL OR (SELECT bool_or(not_null) FROM code_standards WHERE standard_name = 'plate_color')
UNION ALL
SELECT 'car_type', 'car_type', car_type, COUNT(*) FROM coach_cars
WHERE car_type IS NULL OR car_type NOT IN (SELECT code FROM code_standards WHERE standard_name = 'car_type')
GROUP BY car_type
HAVING car_type IS NOT NULL OR (SELECT bool_or(not_null) FROM code_standards WHERE standard_name = 'car_type')
"""
