"""Cleaning and masking jobs over the coach, car, terminal, reading and school tables.

Each job reads one table, applies one or more column rules in a single projection
and returns the key with the rewritten columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.functions import datetime as dtf
from steward.functions import masking, numerals, text
from steward.operators.cleaning import CleanRule, clean
from steward.operators.masking import MaskRule, mask
from steward.sources.readers import read_table


def clean_coach_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several rules in order: phone loses '+86 ' then every '-'; names lose all whitespace; '无' IDs become NULL."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "name", "phone", "id_card"])
    return clean(coaches, [
        CleanRule("replace", ["phone"], {"source": "+86 ", "target": "", "where": text.FRONT}),
        CleanRule("delete_text", ["phone"], {"source": "-", "where": text.EVERYWHERE}),
        CleanRule("strip_whitespace", ["name"], {"mode": text.ALL_WHITESPACE}),
        CleanRule("value_to_null", ["id_card"], {"value": "无"}),
    ])


CLEAN_COACH_FIELDS_SQL = r"""
SELECT coach_id,
       regexp_replace(name, '[\s\x{3000}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{1C}-\x{1F}]', '', 'g') AS name,
       replace(CASE WHEN starts_with(phone, '+86 ') THEN substr(phone, 5) ELSE phone END, '-', '') AS phone,
       NULLIF(id_card, '无') AS id_card
FROM coaches
"""


def split_teach_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the car-type list on ',' or ';' into type1..type3, keeping the source column."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "teach_types"])
    return clean(coaches, [CleanRule("split", ["teach_types"], {"separator": "[,;]", "into": ["type1", "type2", "type3"]})])


SPLIT_TEACH_TYPES_SQL = r"""
SELECT coach_id, teach_types,
       list_extract(regexp_split_to_array(teach_types, '[,;]'), 1) AS type1,
       list_extract(regexp_split_to_array(teach_types, '[,;]'), 2) AS type2,
       list_extract(regexp_split_to_array(teach_types, '[,;]'), 3) AS type3
FROM coaches
"""


def merge_school_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """location = province '/' city '/' county '.'; NULL when any part is NULL."""
    schools = read_table(spark, data_dir, "schools", ["school_code", "province", "city", "county"])
    merged = clean(schools, [CleanRule("merge", ["location"],
                                       {"parts": [("province", "/"), ("city", "/"), ("county", ".")]})])
    return merged.select("school_code", "location")


MERGE_SCHOOL_LOCATION_SQL = """
SELECT school_code, province || '/' || city || '/' || county || '.' AS location FROM schools
"""


def pad_car_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """car_num padded with '0' at the front, or cut to its rightmost characters, to exactly 10."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "car_num"])
    return clean(cars, [CleanRule("pad", ["car_num"], {"fill": "0", "length": 10, "side": text.FRONT})])


PAD_CAR_NUMBERS_SQL = """
SELECT id, right(repeat('0', 10) || car_num, 10) AS car_num FROM coach_cars
"""


def replace_plate_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plate ending in '学' has exactly that character replaced by '(教)'."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "car_license"])
    return clean(cars, [CleanRule("replace", ["car_license"], {"source": "学", "target": "(教)", "where": text.BACK})])


REPLACE_PLATE_SUFFIX_SQL = """
SELECT id, CASE WHEN ends_with(car_license, '学') THEN left(car_license, length(car_license) - 1) || '(教)'
                ELSE car_license END AS car_license
FROM coach_cars
"""


def prefix_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """vin gets the prefix 'CN-'."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "vin"])
    return clean(cars, [CleanRule("affix", ["vin"], {"text": "CN-", "side": text.FRONT})])


PREFIX_VINS_SQL = "SELECT id, 'CN-' || vin AS vin FROM coach_cars"


def space_model_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A space is inserted after every '-' in the terminal model."""
    eq = read_table(spark, data_dir, "equipment", ["id", "model"])
    return clean(eq, [CleanRule("insert_at_marker", ["model"], {"text": " ", "marker": "-", "side": text.BACK})])


SPACE_MODEL_CODES_SQL = "SELECT id, replace(model, '-', '- ') AS model FROM equipment"


def strip_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to two characters after every 'ERR#' marker are deleted from alarm remarks; markers stay."""
    alarms = read_table(spark, data_dir, "equipment_alarms", ["id", "remark"])
    return clean(alarms, [CleanRule("delete_at_marker", ["remark"], {"marker": "ERR#", "length": 2, "side": text.BACK})])


STRIP_ERROR_CODES_SQL = """
SELECT id,
       array_to_string(list_transform(string_split(remark, 'ERR#'),
                                      lambda p, i: CASE WHEN i = 1 THEN p ELSE substr(p, 3) END), 'ERR#') AS remark
FROM equipment_alarms
"""


def drop_plate_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plate loses its last character; a value left empty becomes NULL."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "car_license"])
    return clean(cars, [CleanRule("delete_chars", ["car_license"], {"length": 1, "side": text.BACK})])


DROP_PLATE_SUFFIX_SQL = """
SELECT id, CASE WHEN length(car_license) > 1 THEN left(car_license, length(car_license) - 1) END AS car_license
FROM coach_cars
"""


def strip_phone_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A phone starting with '+86 ' loses those four characters."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "phone"])
    return clean(coaches, [CleanRule("delete_text", ["phone"], {"source": "+86 ", "where": text.FRONT})])


STRIP_PHONE_PREFIX_SQL = """
SELECT coach_id, CASE WHEN starts_with(phone, '+86 ') THEN substr(phone, 5) ELSE phone END AS phone FROM coaches
"""


def strip_name_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names trimmed of control and space characters at the ends, and with all whitespace deleted."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "name"])
    return coaches.select("coach_id",
                          text.strip_whitespace("name", text.TRIM_ENDS).alias("name_trimmed"),
                          text.strip_whitespace("name", text.ALL_WHITESPACE).alias("name_compact"))


STRIP_NAME_WHITESPACE_SQL = r"""
SELECT coach_id,
       regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_trimmed,
       regexp_replace(name, '[\s\x{3000}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{1C}-\x{1F}]', '', 'g') AS name_compact
FROM coaches
"""


def slice_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """plate_area: characters [0, 2) from the left; plate_serial: [1, 6) counted from the right."""
    cars = read_table(spark, data_dir, "coach_cars", ["id", "car_license"])
    out = clean(cars, [
        CleanRule("slice", ["car_license"], {"into": "plate_area", "start": 0, "end": 2, "origin": text.LEFT}),
        CleanRule("slice", ["car_license"], {"into": "plate_serial", "start": 1, "end": 6, "origin": text.RIGHT}),
    ])
    return out.select("id", "plate_area", "plate_serial")


SLICE_PLATES_SQL = """
SELECT id,
       CASE WHEN trim(car_license) = '' THEN car_license ELSE substr(car_license, 1, 2) END AS plate_area,
       CASE WHEN trim(car_license) = '' THEN car_license ELSE reverse(substr(reverse(car_license), 2, 5)) END AS plate_serial
FROM coach_cars
"""


def fill_sn_from_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """A blank serial number takes the terminal number."""
    eq = read_table(spark, data_dir, "equipment", ["id", "equipment_sn", "equipment_no"])
    out = clean(eq, [CleanRule("assign", ["equipment_sn"], {"source": "equipment_no", "mode": text.ISBLANK})])
    return out.select("id", "equipment_sn")


FILL_SN_FROM_NUMBER_SQL = r"""
SELECT id, CASE WHEN equipment_sn IS NULL OR regexp_full_match(equipment_sn,
                 '[\s\x{3000}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{1C}-\x{1F}]*')
                THEN equipment_no ELSE equipment_sn END AS equipment_sn
FROM equipment
"""


def na_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact text 'N/A' becomes NULL; copies are kept."""
    t = read_table(spark, data_dir, "equipment_temperature", ["id", "temperature"])
    return clean(t, [CleanRule("value_to_null", ["temperature"], {"value": "N/A"})])


NA_TO_NULL_SQL = "SELECT id, NULLIF(temperature, 'N/A') AS temperature FROM equipment_temperature"


def fill_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """A NULL status becomes 'unknown'."""
    eq = read_table(spark, data_dir, "equipment", ["id", "status"])
    return clean(eq, [CleanRule("fill_null", ["status"], {"value": "unknown"})])


FILL_MISSING_STATUS_SQL = "SELECT id, COALESCE(status, 'unknown') AS status FROM equipment"


def fill_empty_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A NULL or empty model becomes '未知'; whitespace is kept."""
    f = read_table(spark, data_dir, "car_filings", ["filing_id", "model_id"])
    return clean(f, [CleanRule("fill_empty", ["model_id"], {"value": "未知"})])


FILL_EMPTY_MODELS_SQL = """
SELECT filing_id, CASE WHEN model_id IS NULL OR model_id = '' THEN '未知' ELSE model_id END AS model_id FROM car_filings
"""


def rescale_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voltages divided by 1 and rounded half up to two places, as text; non-numbers become NULL."""
    t = read_table(spark, data_dir, "equipment_temperature", ["id", "voltage_value"])
    return clean(t, [CleanRule("rescale", ["voltage_value"], {"divisor": 1, "places": 2})])


RESCALE_VOLTAGES_SQL = """
SELECT id, CAST(CAST(round(TRY_CAST(trim(voltage_value) AS DECIMAL(30, 8)), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS voltage_value
FROM equipment_temperature
"""


def format_trigger_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times rendered in UTC as 'yyyyMMdd HH:mm:ss' and as time of day 'HHmmss'."""
    t = read_table(spark, data_dir, "equipment_temperature", ["id", "trigger_time"])
    return t.select("id", dtf.format_instant("trigger_time", "yyyyMMdd HH:mm:ss").alias("trigger_dt"),
                    dtf.format_instant("trigger_time", "HHmmss").alias("trigger_tod"))


FORMAT_TRIGGER_TIMES_SQL = """
SELECT id, strftime(timezone('UTC', trigger_time), '%Y%m%d %H:%M:%S') AS trigger_dt,
       strftime(timezone('UTC', trigger_time), '%H%M%S') AS trigger_tod
FROM equipment_temperature
"""


def normalize_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire dates re-written from yyyy-MM-dd to yyyyMMdd; failed shape checks or parses become NULL."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "hire_date"])
    return clean(coaches, [CleanRule("reformat_date", ["hire_date"],
                                     {"source_pattern": "yyyy-MM-dd", "target_pattern": "yyyyMMdd"})])


NORMALIZE_HIRE_DATES_SQL = """
SELECT coach_id,
       CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN strftime(TRY_CAST(hire_date AS DATE), '%Y%m%d') END AS hire_date
FROM coaches
"""


def upgrade_coach_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old 15-digit national IDs become 18 characters with a computed check character."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "id_card"])
    return clean(coaches, [CleanRule("upgrade_national_id", ["id_card"])])


UPGRADE_COACH_IDS_SQL = r"""
SELECT coach_id,
  CASE WHEN id_card IS NULL OR regexp_full_match(id_card,
              '[\s\x{3000}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{1C}-\x{1F}]*')
            OR length(id_card) = 18 THEN id_card
       WHEN regexp_full_match(id_card, '[0-9]{15}') AND TRY_STRPTIME(substr(body, 7, 8), '%Y%m%d') IS NOT NULL
       THEN body || substr('10X98765432', CAST(list_sum(list_transform(range(17), lambda i:
              CAST(substr(body, i + 1, 1) AS INTEGER) * [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2][i + 1]))
              % 11 AS INTEGER) + 1, 1) END AS id_card
FROM (SELECT *, left(id_card, 6) || CASE WHEN substr(id_card, 7, 2) = '00' THEN '20' ELSE '19' END
                || substr(id_card, 7) AS body FROM coaches)
"""


def definition_numerals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process definition ids written as positional Chinese numerals and digit by digit."""
    runs = read_table(spark, data_dir, "task_runs", ["exec_id", "process_definition_id"])
    return runs.select("exec_id", numerals.numerals_to_chinese("process_definition_id", 1).alias("cn_units"),
                       numerals.numerals_to_chinese("process_definition_id", 3).alias("cn_digits"))


def _duck_group_text(s: str, k: str) -> str:
    """DuckDB text of one four-digit group: digits with units, zero runs collapsed, trailing zeros dropped."""
    digits = "'0123456789', '零一二三四五六七八九'"
    parts = [f"(CASE WHEN substr({s}, {j + 1}, 1) = '0' THEN '零' "
             f"ELSE translate(substr({s}, {j + 1}, 1), {digits}) || '{unit}' END)"
             for j, unit in enumerate(("千", "百", "十", ""))]
    raw = f"regexp_replace(regexp_replace({' || '.join(parts)}, '零+', '零', 'g'), '零$', '')"
    return f"(CASE WHEN {k} = 0 THEN regexp_replace({raw}, '^零', '') ELSE {raw} END)"


_GROUP = _duck_group_text("substr(p, k * 4 + 1, 4)", "k")

DEFINITION_NUMERALS_SQL = f"""
WITH t AS (SELECT exec_id, CAST(process_definition_id AS VARCHAR) AS d FROM task_runs),
g AS (SELECT exec_id, d, CAST(ceil(length(d) / 4) AS INTEGER) AS n,
             lpad(d, CAST(ceil(length(d) / 4) AS INTEGER) * 4, '0') AS p FROM t)
SELECT exec_id,
  CASE WHEN d = '0' THEN '零' ELSE array_to_string(list_transform(range(n), lambda k:
    CASE WHEN {_GROUP} = '' THEN '' ELSE {_GROUP} || ['', '万', '亿', '兆', '京', '垓'][n - k] END), '') END AS cn_units,
  translate(d, '0123456789', '零一二三四五六七八九') AS cn_digits
FROM g
"""


def school_grade_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades written as a Chinese numeral and '级' read back as decimal text; anything else NULL."""
    schools = read_table(spark, data_dir, "schools", ["school_code", "grade"])
    numeral = F.regexp_extract(F.col("grade"), "^(.+)级$", 1)
    value = F.when(numeral != "", numerals.numerals_from_chinese(numeral, 1))
    return schools.select("school_code", "grade", value.alias("grade_num"))


SCHOOL_GRADE_NUMBERS_SQL = f"""
WITH r AS (
  SELECT d, CASE WHEN d = '0' THEN '零' ELSE array_to_string(list_transform(range(n), lambda k:
           CASE WHEN {_GROUP} = '' THEN '' ELSE {_GROUP} || ['', '万', '亿', '兆', '京', '垓'][n - k] END), '')
         END AS cn
  FROM (SELECT d, CAST(ceil(length(d) / 4) AS INTEGER) AS n, lpad(d, CAST(ceil(length(d) / 4) AS INTEGER) * 4, '0') AS p
        FROM (SELECT CAST(i AS VARCHAR) AS d FROM range(0, 10000) t(i))))
SELECT s.school_code, s.grade, r.d AS grade_num FROM schools s LEFT JOIN r ON s.grade = r.cn || '级'
"""


def imei_to_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """IMEI converted from base 10 to upper-case base 16 as imei_hex; the imei column is dropped."""
    eq = read_table(spark, data_dir, "equipment", ["id", "imei"])
    return clean(eq, [CleanRule("radix", ["imei"], {"into": "imei_hex", "from_base": 10, "to_base": 16})])


IMEI_TO_HEX_SQL = "SELECT id, upper(to_hex(TRY_CAST(trim(imei) AS UBIGINT))) AS imei_hex FROM equipment"


def normalize_teach_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-type lists split on spaced ',' or ';' and rejoined with ','; trailing empty parts dropped."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "teach_types"])
    return clean(coaches, [CleanRule("normalize_delimiter", ["teach_types"],
                                     {"separator_regex": r"\s*[,;]\s*", "limit": 0})])


NORMALIZE_TEACH_TYPES_SQL = r"""
SELECT coach_id, rtrim(array_to_string(regexp_split_to_array(teach_types, '\s*[,;]\s*'), ','), ',') AS teach_types
FROM coaches
"""


def mask_coach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coach names masked, keeping the first one or two characters."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "name"])
    return mask(coaches, [MaskRule("name", "NAME")])


MASK_COACH_NAMES_SQL = r"""
SELECT coach_id,
       CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x{3000}]*') THEN name
            ELSE rpad(left(name, CASE WHEN length(name) >= 4 THEN 2 ELSE 1 END), CAST(length(name) AS INTEGER), '*') END AS name
FROM coaches
"""


def mask_coach_id_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """National IDs masked in both modes, keeping the first six characters and a short tail."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "id_card"])
    return coaches.select("coach_id", masking.mask_national_id("id_card", 1).alias("id_mask1"),
                          masking.mask_national_id("id_card", 2).alias("id_mask2"))


MASK_COACH_ID_CARDS_SQL = r"""
SELECT coach_id,
  CASE WHEN id_card IS NULL OR NOT regexp_full_match(id_card, '[A-Za-z0-9_]+') THEN id_card
       WHEN length(id_card) >= 17 THEN left(id_card, 6) || '********' || right(id_card, 4)
       WHEN length(id_card) >= 9 THEN left(id_card, 6) || '******' || right(id_card, 3)
       ELSE id_card END AS id_mask1,
  CASE WHEN id_card IS NULL OR NOT regexp_full_match(id_card, '[A-Za-z0-9_]+') THEN id_card
       WHEN length(id_card) >= 17 THEN left(id_card, 6) || '*********' || right(id_card, 3)
       WHEN length(id_card) >= 8 THEN left(id_card, 6) || '*******' || right(id_card, 2)
       ELSE id_card END AS id_mask2
FROM coaches
"""


def mask_coach_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones of 11 or more characters become first 3, five stars, last 3."""
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "phone"])
    return mask(coaches, [MaskRule("phone", "PHONE")])


MASK_COACH_PHONES_SQL = r"""
SELECT coach_id,
       CASE WHEN phone IS NULL OR regexp_full_match(phone, '[\s\x{3000}]*') OR length(phone) < 11 THEN phone
            ELSE left(phone, 3) || '*****' || right(phone, 3) END AS phone
FROM coaches
"""


def sql_mask_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL query over coaches calling the registered name- and phone-masking functions."""
    from steward.functions.sql import register_sql_functions
    from steward.operators.relational import run_sql

    register_sql_functions(spark)
    coaches = read_table(spark, data_dir, "coaches", ["coach_id", "name", "phone"])
    return run_sql(spark, "SELECT coach_id, gov_mask_name(name) AS name, gov_mask_phone(phone) AS phone FROM coaches",
                   {"coaches": coaches})


SQL_MASK_FUNCTIONS_SQL = r"""
SELECT coach_id,
       CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x{3000}]*') THEN name
            ELSE rpad(left(name, CASE WHEN length(name) >= 4 THEN 2 ELSE 1 END), CAST(length(name) AS INTEGER), '*') END AS name,
       CASE WHEN phone IS NULL OR regexp_full_match(phone, '[\s\x{3000}]*') OR length(phone) < 11 THEN phone
            ELSE left(phone, 3) || '*****' || right(phone, 3) END AS phone
FROM coaches
"""
