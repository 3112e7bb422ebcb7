"""Supervision reports over terminals, temperature uploads, alarms, coaches and scheduler runs.

Temperature uploads may be re-sent: rows with equal ``id`` are copies. Every report
that counts readings removes copies with a shuffle on ``id`` first; the per-group
aggregations after it run a partial step on each map task, so a car holding a large
share of all readings is reduced before its rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steward.columns import as_double, utc_date
from steward.functions.sql import register_sql_functions
from steward.operators.relational import run_sql
from steward.operators.timelines import running_total
from steward.sources.readers import read_table


def readings(spark: SparkSession, data_dir: str, *columns: str, where=None) -> DataFrame:
    """Temperature uploads with re-sent copies removed (one row per id).

    Uploads with equal ids are identical copies, so removing equal rows over the
    chosen columns (id among them) leaves one row per id. That is a hash aggregation
    reduced on each task before the shuffle, where keeping an arbitrary row per id
    would sort every row twice. A row filter ``where`` is applied first, so it reaches
    the scan.
    """
    df = read_table(spark, data_dir, "equipment_temperature")
    if columns:
        df = df.select("id", *[c for c in columns if c != "id"])
    if where is not None:
        df = df.where(where)
    return df.distinct()


def school_terminal_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: its terminals, the alarms those terminals raised, and alarms still open.

    Alarms are counted per terminal first, so the join to terminals carries one row
    per terminal, and terminals are counted per school before meeting the school list.
    """
    schools = read_table(spark, data_dir, "schools").select("school_code", "school_name")
    equipment = read_table(spark, data_dir, "equipment").select("id", "school_code")
    alarms = (read_table(spark, data_dir, "equipment_alarms")
              .groupBy("equipment_id")
              .agg(F.count(F.lit(1)).alias("alarms"), F.count_if(F.col("recover_time").isNull()).alias("open_alarms")))
    per_school = (equipment.join(alarms, equipment.id == alarms.equipment_id, "left")
                  .groupBy("school_code")
                  .agg(F.count(F.lit(1)).alias("terminals"),
                       F.coalesce(F.sum("alarms"), F.lit(0)).alias("alarms"),
                       F.coalesce(F.sum("open_alarms"), F.lit(0)).alias("open_alarms")))
    return (schools.join(per_school, "school_code", "left")
            .select("school_code", "school_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("terminals", "alarms", "open_alarms")]))


SCHOOL_TERMINAL_HEALTH_SQL = """
SELECT s.school_code, s.school_name,
       CAST(COALESCE(e.terminals, 0) AS BIGINT) AS terminals,
       CAST(COALESCE(e.alarms, 0) AS BIGINT) AS alarms,
       CAST(COALESCE(e.open_alarms, 0) AS BIGINT) AS open_alarms
FROM schools s
LEFT JOIN (
  SELECT q.school_code, COUNT(*) AS terminals, SUM(COALESCE(a.n, 0)) AS alarms, SUM(COALESCE(a.n_open, 0)) AS open_alarms
  FROM equipment q
  LEFT JOIN (SELECT equipment_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE recover_time IS NULL) AS n_open
             FROM equipment_alarms GROUP BY equipment_id) a ON a.equipment_id = q.id
  GROUP BY q.school_code) e ON e.school_code = s.school_code
"""


def daily_car_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature summary per car: distinct readings and min/max/mean of numeric values."""
    r = readings(spark, data_dir, "car_license", "trigger_time", "temperature",
                 where=F.col("trigger_time").isNotNull())
    value = as_double("temperature")
    return (r.groupBy("car_license", utc_date("trigger_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min(value).alias("min_temp"),
                 F.max(value).alias("max_temp"), F.avg(value).alias("avg_temp")))


DAILY_CAR_TEMPERATURE_SQL = """
WITH r AS (SELECT DISTINCT id, car_license, trigger_time, temperature FROM equipment_temperature
           WHERE trigger_time IS NOT NULL)
SELECT car_license, CAST(timezone('UTC', trigger_time) AS DATE) AS day, COUNT(*) AS readings,
       MIN(TRY_CAST(trim(temperature) AS DOUBLE)) AS min_temp, MAX(TRY_CAST(trim(temperature) AS DOUBLE)) AS max_temp,
       AVG(TRY_CAST(trim(temperature) AS DOUBLE)) AS avg_temp
FROM r GROUP BY 1, 2
"""


def alarm_duration_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm counts and mean minutes to recovery per alarm type (NULL type is its own group)."""
    a = read_table(spark, data_dir, "equipment_alarms").select("alarm_type", "trigger_time", "recover_time")
    minutes = (F.unix_micros("recover_time") - F.unix_micros("trigger_time")) / F.lit(60_000_000.0)
    ordered = F.col("recover_time") >= F.col("trigger_time")
    return (a.groupBy("alarm_type")
            .agg(F.count(F.lit(1)).alias("alarms"),
                 F.count_if(F.col("recover_time").isNull()).alias("open_alarms"),
                 F.count_if(F.col("recover_time") < F.col("trigger_time")).alias("bad_order"),
                 F.avg(F.when(ordered, minutes)).alias("avg_minutes")))


ALARM_DURATION_BY_TYPE_SQL = """
SELECT alarm_type, COUNT(*) AS alarms,
       COUNT(*) FILTER (WHERE recover_time IS NULL) AS open_alarms,
       COUNT(*) FILTER (WHERE recover_time < trigger_time) AS bad_order,
       AVG(CASE WHEN recover_time >= trigger_time
                THEN (epoch_us(recover_time) - epoch_us(trigger_time)) / 60000000.0 END) AS avg_minutes
FROM equipment_alarms GROUP BY alarm_type
"""


def terminals_without_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals with no settings row at all (a left-anti join on the terminal id)."""
    e = read_table(spark, data_dir, "equipment").select("id", "equipment_no", "school_code")
    a = read_table(spark, data_dir, "equipment_arguments").select("equipment_id")
    return e.join(a, e.id == a.equipment_id, "left_anti")


TERMINALS_WITHOUT_SETTINGS_SQL = """
SELECT id, equipment_no, school_code FROM equipment e
WHERE NOT EXISTS (SELECT 1 FROM equipment_arguments a WHERE a.equipment_id = e.id)
"""


def orphan_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings rows pointing at no known terminal."""
    a = read_table(spark, data_dir, "equipment_arguments").select("id", "equipment_id", "car_license")
    e = read_table(spark, data_dir, "equipment").select(F.col("id").alias("terminal_id"))
    return a.join(e, a.equipment_id == e.terminal_id, "left_anti")


ORPHAN_SETTINGS_SQL = """
SELECT id, equipment_id, car_license FROM equipment_arguments a
WHERE NOT EXISTS (SELECT 1 FROM equipment e WHERE e.id = a.equipment_id)
"""


def current_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's current settings row: latest gmt_modify, ties to the highest id."""
    a = read_table(spark, data_dir, "equipment_arguments")
    w = Window.partitionBy("equipment_id").orderBy(F.col("gmt_modify").desc(), F.col("id").desc())
    return a.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def overheated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings hotter than the threshold in their terminal's current settings."""
    s = (current_settings(spark, data_dir).where(F.col("temp_threshold").isNotNull())
         .select(F.col("equipment_id").alias("terminal"), F.col("temp_threshold").alias("threshold")))
    r = (read_table(spark, data_dir, "equipment_temperature", ["id", "car_license", "equipment_id", "temperature"])
         .withColumn("temp_value", as_double("temperature")))
    hot = r.join(s, r.equipment_id == s.terminal).where(F.col("temp_value") > F.col("threshold"))
    return hot.distinct().select("id", "car_license", "equipment_id", "temp_value", "threshold")  # copies are few by now


OVERHEATED_READINGS_SQL = """
WITH cur AS (
  SELECT equipment_id, temp_threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY gmt_modify DESC, id DESC) AS rn
    FROM equipment_arguments) WHERE rn = 1 AND temp_threshold IS NOT NULL),
r AS (SELECT DISTINCT id, car_license, equipment_id, temperature FROM equipment_temperature)
SELECT r.id, r.car_license, r.equipment_id, TRY_CAST(trim(r.temperature) AS DOUBLE) AS temp_value,
       cur.temp_threshold AS threshold
FROM r JOIN cur ON cur.equipment_id = r.equipment_id
WHERE TRY_CAST(trim(r.temperature) AS DOUBLE) > cur.temp_threshold
"""


def coach_certificates_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: coaches, coaches holding a certificate, and certificates held."""
    c = read_table(spark, data_dir, "coaches").select("school_code", "certificates")
    n = F.coalesce(F.size("certificates"), F.lit(0))
    n = F.when(F.col("certificates").isNull(), F.lit(0)).otherwise(n)
    return (c.groupBy("school_code")
            .agg(F.count(F.lit(1)).alias("coaches"), F.count_if(n > 0).alias("certified"),
                 F.sum(n).cast("bigint").alias("certificates")))


COACH_CERTIFICATES_BY_SCHOOL_SQL = """
SELECT school_code, COUNT(*) AS coaches,
       COUNT(*) FILTER (WHERE COALESCE(len(certificates), 0) > 0) AS certified,
       CAST(SUM(COALESCE(len(certificates), 0)) AS BIGINT) AS certificates
FROM coaches GROUP BY school_code
"""


FAILED_STATUSES = ("FAILURE", "KILL")


def flow_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow: runs, failed runs and failure rate; status text is trimmed and upper-cased first."""
    t = read_table(spark, data_dir, "task_runs").select("flow_id", "status")
    failed = F.coalesce(F.upper(F.trim("status")).isin(*FAILED_STATUSES), F.lit(False))
    return (t.groupBy("flow_id")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failures"))
            .select("flow_id", "runs", "failures", (F.col("failures") / F.col("runs")).alias("failure_rate")))


FLOW_FAILURE_RATE_SQL = """
SELECT flow_id, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE upper(trim(status)) IN ('FAILURE', 'KILL')) AS failures,
       (COUNT(*) FILTER (WHERE upper(trim(status)) IN ('FAILURE', 'KILL')))::DOUBLE / COUNT(*) AS failure_rate
FROM task_runs GROUP BY flow_id
"""


def hot_cars_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten plates with the most distinct readings, ranked 1 to 10 (ties by plate).

    The per-plate counts are reduced on each map task; the top k is taken per task
    and merged, so no global sort runs.
    """
    counts = (readings(spark, data_dir, "car_license").groupBy("car_license")
              .agg(F.count(F.lit(1)).alias("readings")))
    top = counts.orderBy(F.col("readings").desc(), F.col("car_license").asc()).limit(k)
    w = Window.orderBy(F.col("readings").desc(), F.col("car_license").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "car_license", "readings")


HOT_CARS_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, car_license) AS INTEGER) AS rank, car_license, readings
FROM (SELECT car_license, COUNT(DISTINCT id) AS readings FROM equipment_temperature GROUP BY car_license)
ORDER BY readings DESC, car_license LIMIT 10
"""


def approx_daily_active_cars(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cars uploading per UTC day (HyperLogLog++, 1% standard error)."""
    t = read_table(spark, data_dir, "equipment_temperature").select("car_license", "trigger_time")
    return (t.where(F.col("trigger_time").isNotNull())
            .groupBy(utc_date("trigger_time").alias("day"))
            .agg(F.approx_count_distinct("car_license", rsd).alias("est_cars")))


def temperature_quantiles_by_school(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of reading temperatures per school.

    ``percentile_approx`` keeps a bounded summary per school on each task (rank error
    at most n / accuracy), so no school's readings are gathered in one place.
    """
    r = readings(spark, data_dir, "equipment_id", "temperature").select("equipment_id", as_double("temperature").alias("v"))
    e = read_table(spark, data_dir, "equipment").select(F.col("id").alias("terminal"), "school_code")
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return (r.where(F.col("v").isNotNull()).join(e, r.equipment_id == e.terminal, "inner")
            .groupBy("school_code").agg(q.alias("q"))
            .select("school_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def alarm_recovery_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per alarm type and level: recovered alarms and approximate median and 95th percentile minutes to recovery.

    Only alarms recovered at or after they were raised count. The percentiles keep a
    bounded summary per group on each task (rank error at most n / accuracy).
    """
    a = read_table(spark, data_dir, "equipment_alarms").select("alarm_type", "alarm_level", "trigger_time",
                                                                "recover_time")
    minutes = (F.unix_micros("recover_time") - F.unix_micros("trigger_time")) / F.lit(60_000_000.0)
    q = F.percentile_approx("minutes", [0.5, 0.95], accuracy)
    return (a.where(F.col("recover_time") >= F.col("trigger_time"))
            .select("alarm_type", "alarm_level", minutes.alias("minutes"))
            .groupBy("alarm_type", "alarm_level")
            .agg(F.count(F.lit(1)).alias("recovered"), q.alias("q"))
            .select("alarm_type", "alarm_level", "recovered", F.col("q")[0].alias("p50_minutes"),
                    F.col("q")[1].alias("p95_minutes")))


LATE_AFTER_MICROS = 24 * 3_600_000_000


def late_upload_rate_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal: distinct readings with an event time, those arriving over 24 hours late, their share, and the
    largest lateness in hours.

    Copies count once. One aggregation per terminal, reduced on each task before the shuffle.
    """
    r = readings(spark, data_dir, "equipment_id", "trigger_time", "gmt_create",
                 where=F.col("trigger_time").isNotNull())
    lateness = F.unix_micros("gmt_create") - F.unix_micros("trigger_time")
    return (r.groupBy("equipment_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(lateness > F.lit(LATE_AFTER_MICROS)).alias("late"),
                 (F.max(lateness) / F.lit(3_600_000_000.0)).alias("max_late_hours"))
            .select("equipment_id", "readings", "late", (F.col("late") / F.col("readings")).alias("late_share"),
                    "max_late_hours"))


LATE_UPLOAD_RATE_BY_TERMINAL_SQL = """
WITH r AS (SELECT DISTINCT id, equipment_id, trigger_time, gmt_create FROM equipment_temperature
           WHERE trigger_time IS NOT NULL)
SELECT equipment_id, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE epoch_us(gmt_create) - epoch_us(trigger_time) > 86400000000) AS late,
       (COUNT(*) FILTER (WHERE epoch_us(gmt_create) - epoch_us(trigger_time) > 86400000000))::DOUBLE / COUNT(*)
         AS late_share,
       MAX(epoch_us(gmt_create) - epoch_us(trigger_time)) / 3600000000.0 AS max_late_hours
FROM r GROUP BY equipment_id
"""


ALARM_RESPONSE_REPORT = r"""
WITH per_terminal AS (
  SELECT equipment_id, gov_map_value_sets(alarm_type, array('camera;power;storage', 'gps'), array('hardware', 'signal'), 'other') AS fault_group,
         CASE WHEN gov_fails_time_order(trigger_time, '<', recover_time) THEN 'unconfirmed'
              ELSE gov_bin_ranges(CAST(gov_subtract(unix_micros(recover_time), unix_micros(trigger_time), 0) AS BIGINT) div 60000000,
                                  array(0, 60), array(60, 1440), array('hour', 'day'), 'late') END AS response,
         count(*) AS alarms
  FROM alarms GROUP BY ALL),
graded AS (
  SELECT school_code, CASE WHEN grade RLIKE '\\A[0-9]+\\z' THEN grade
                           ELSE gov_numerals_from_chinese(regexp_extract(grade, '\\A(.+)级\\z', 1), 1) END AS grade_num
  FROM schools)
SELECT grade_num, fault_group, response, sum(alarms) AS alarms
FROM per_terminal LEFT JOIN terminals ON terminals.id = equipment_id LEFT JOIN graded USING (school_code)
GROUP BY grade_num, fault_group, response
"""


def alarm_response_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast alarms are resolved, per grade of the terminal's school and kind of fault: a report in SQL.

    The SQL calls the cleaning and mapping rules as session functions.
    """
    register_sql_functions(spark)
    return run_sql(spark, ALARM_RESPONSE_REPORT, {
        "alarms": read_table(spark, data_dir, "equipment_alarms"), "terminals": read_table(spark, data_dir, "equipment", ["id", "school_code"]),
        "schools": read_table(spark, data_dir, "schools", ["school_code", "grade"])})


ALARM_RESPONSE_BY_GRADE_SQL = r"""
WITH a AS (
  SELECT equipment_id, CASE WHEN alarm_type IN ('camera', 'power', 'storage') THEN 'hardware' WHEN alarm_type = 'gps' THEN 'signal' ELSE 'other' END AS fault_group,
         (epoch_us(recover_time) - epoch_us(trigger_time)) // 60000000 AS minutes, recover_time > trigger_time AS resolved
  FROM equipment_alarms),
numerals AS (SELECT i, CASE WHEN i >= 10 THEN ['一', '二', '三', '四', '五', '六', '七', '八', '九'][i // 10] || '十' ELSE '' END
                       || COALESCE(['一', '二', '三', '四', '五', '六', '七', '八', '九'][i % 10], '') || '级' AS written FROM range(1, 100) t(i)),
g AS (SELECT school_code, CASE WHEN regexp_full_match(grade, '[0-9]+') THEN grade ELSE CAST(i AS VARCHAR) END AS grade_num
      FROM schools LEFT JOIN numerals ON written = grade)
SELECT grade_num, fault_group, CASE WHEN resolved IS NOT TRUE THEN 'unconfirmed' WHEN minutes < 60 THEN 'hour' WHEN minutes <= 1440 THEN 'day' ELSE 'late' END AS response,
       COUNT(*) AS alarms
FROM a LEFT JOIN equipment e ON e.id = a.equipment_id LEFT JOIN g USING (school_code) GROUP BY 1, 2, 3
"""


def project_run_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most scheduler runs in progress at the same time and the time with any, per project and for all together.

    Each instant at which runs start or end changes the number in progress. A group's changes add up to
    0, so one running total over all groups gives the number within each.
    """
    runs = read_table(spark, data_dir, "task_runs", ["project_id", "start_time", "end_time"])
    ran = runs.where("end_time > start_time")
    both = F.array(F.struct(F.lit(0).alias("overall"), "project_id"), F.struct(F.lit(1).alias("overall"), F.lit(None).cast("int").alias("project_id")))
    ends = F.array(F.struct(F.unix_micros("start_time").alias("ts"), F.lit(1).alias("change")), F.struct(F.unix_micros("end_time").alias("ts"), F.lit(-1).alias("change")))
    changes = (ran.select("start_time", "end_time", F.inline(both)).select("overall", "project_id", F.inline(ends))
               .groupBy("overall", "project_id", "ts").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started")))
    line = running_total(changes, [F.col("overall"), F.col("project_id"), F.col("ts")], "change", "before").withColumn("now", F.col("before") + F.col("change"))
    peak = F.max(F.struct(F.col("now").alias("runs"), (-F.col("ts")).alias("ts")))  # the earliest of equal peaks
    busy = F.sum(F.when(F.col("now") == 0, F.col("ts")).when(F.col("before") == 0, -F.col("ts")).otherwise(0))
    found = line.groupBy("overall", "project_id").agg(F.sum("started").alias("runs"), peak.alias("peak"), (busy / 1_000_000).alias("busy_seconds"))
    groups = runs.select(F.lit(0).alias("overall"), "project_id").distinct().union(spark.range(1).selectExpr("1", "CAST(NULL AS INT)"))
    same = (groups.overall == found.overall) & groups.project_id.eqNullSafe(found.project_id)
    return groups.join(found, same, "left").select(
        groups.project_id, F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("peak.runs", F.lit(0)).alias("peak_runs"),
        F.timestamp_micros(-F.col("peak.ts")).alias("peak_start"), F.coalesce("busy_seconds", F.lit(0.0)).alias("busy_seconds"))


PROJECT_RUN_PEAKS_SQL = """
WITH g AS (SELECT DISTINCT 0 AS overall, project_id FROM task_runs UNION ALL SELECT 1, NULL),
t AS (SELECT g.overall, g.project_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM g JOIN task_runs r ON (overall = 1 OR r.project_id = g.project_id)
      WHERE end_time > start_time),
c AS (SELECT overall, project_id, ts, SUM(d) AS d FROM (SELECT overall, project_id, s AS ts, 1 AS d FROM t UNION ALL SELECT overall, project_id, e, -1 FROM t) GROUP BY ALL),
l AS (SELECT *, SUM(d) OVER w AS n, lead(ts) OVER w AS later FROM c WINDOW w AS (PARTITION BY overall, project_id ORDER BY ts)),
p AS (SELECT overall, project_id, MAX(n) AS peak, arg_min(ts, (-n, ts)) AS at_us, SUM(CASE WHEN n > 0 THEN later - ts ELSE 0 END) / 1000000.0 AS busy FROM l GROUP BY ALL)
SELECT g.project_id, (SELECT COUNT(*) FROM t WHERE t.overall = g.overall AND t.project_id IS NOT DISTINCT FROM g.project_id) AS runs,
       CAST(COALESCE(peak, 0) AS BIGINT) AS peak_runs, make_timestamptz(at_us) AS peak_start, COALESCE(busy, 0) AS busy_seconds
FROM g LEFT JOIN p ON p.overall = g.overall AND p.project_id IS NOT DISTINCT FROM g.project_id
"""


def regional_supervision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools, coaches, terminals, alarms and exams per county, with subtotals per city, province and overall.

    Everything is counted per school first, so the subtotals add up one row per school. ``level`` is 3 for
    counties down to 0 for the whole.
    """
    def per_school(df: DataFrame, **counts) -> DataFrame:
        return df.groupBy("school_code").agg(*[c.alias(name) for name, c in counts.items()])

    alarms = read_table(spark, data_dir, "equipment_alarms", ["equipment_id"]).groupBy("equipment_id").agg(F.count(F.lit(1)).alias("raised"))
    terminals = read_table(spark, data_dir, "equipment", ["id", "school_code"]).join(alarms, F.col("id") == F.col("equipment_id"), "left")
    exams = read_table(spark, data_dir, "exam_results", ["school_code", "result"]).where("result is not null")
    names = ["schools", "coaches", "terminals", "alarms", "exams", "passed"]
    rows = (read_table(spark, data_dir, "schools", ["school_code", "province", "city", "county"]).withColumn("schools", F.lit(1))
            .join(per_school(read_table(spark, data_dir, "coaches", ["school_code"]), coaches=F.count(F.lit(1))), "school_code", "left")
            .join(per_school(terminals, terminals=F.count(F.lit(1)), alarms=F.sum("raised")), "school_code", "left")
            .join(per_school(exams, exams=F.count(F.lit(1)), passed=F.count_if(F.col("result") == 1)), "school_code", "left"))
    sums = rows.rollup("province", "city", "county").agg(F.grouping_id().alias("__folded"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    level = F.lit(3) - F.bit_count("__folded")
    return sums.select(level.cast("int").alias("level"), "province", "city", "county", *names[:-1],
                       F.when(F.col("exams") > 0, F.col("passed") / F.col("exams")).alias("pass_rate"))


REGIONAL_SUPERVISION_REPORT_SQL = """
WITH a AS (SELECT e.school_code, COUNT(*) AS alarms FROM equipment_alarms a JOIN equipment e ON e.id = a.equipment_id GROUP BY 1),
s AS (SELECT s.*, (SELECT COUNT(*) FROM coaches c WHERE c.school_code = s.school_code) AS coaches,
             (SELECT COUNT(*) FROM equipment e WHERE e.school_code = s.school_code) AS terminals, COALESCE(a.alarms, 0) AS alarms,
             (SELECT COUNT(result) FROM exam_results x WHERE x.school_code = s.school_code) AS exams,
             (SELECT COUNT(*) FROM exam_results x WHERE x.school_code = s.school_code AND result = 1) AS passed
      FROM schools s LEFT JOIN a ON a.school_code = s.school_code)
SELECT 3 - GROUPING(province) - GROUPING(city) - GROUPING(county) AS level, province, city, county, COUNT(*) AS schools,
       CAST(SUM(coaches) AS BIGINT) AS coaches, CAST(SUM(terminals) AS BIGINT) AS terminals, CAST(SUM(alarms) AS BIGINT) AS alarms,
       CAST(SUM(exams) AS BIGINT) AS exams, SUM(passed) / NULLIF(SUM(exams), 0) AS pass_rate
FROM s GROUP BY ROLLUP (province, city, county)
"""
