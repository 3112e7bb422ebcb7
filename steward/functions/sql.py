"""The cleaning, masking and check rules as session SQL functions.

``register_sql_functions(spark)`` creates temporary SQL functions (``CREATE TEMPORARY
FUNCTION ... RETURN <expression>``). Their bodies are plain Spark SQL expressions, so
Catalyst inlines them into the calling query: a SQL step that calls them runs in
generated code like the Column forms in ``steward.functions``, and gives the same
results (the tests compare the two forms row by row).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from steward.columns import NUMBER
from steward.functions.datetime import LAYOUTS, LIMITS
from steward.functions.formats import CASE_FOLDED, EXTENSIONS, PATTERNS
from steward.functions.idcard import CHECK_CHARACTERS, CHECK_WEIGHTS, ID18_SHAPE
from steward.functions.masking import ID_MASK_SHAPES
from steward.functions.numerals import (ARABIC_DIGITS, EVERYDAY_DIGITS, EVERYDAY_UNITS, FINANCIAL_DIGITS,
                                        FINANCIAL_UNITS, GROUP_UNITS, MAX_DIGITS, MINUS, POINT, ZERO)
from steward.functions.text import _max_u64_in_base

PREFIX = "gov_"


def _lit(text: str) -> str:
    """A SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


BLANK = f"(v IS NULL OR v RLIKE {_lit(r'^\p{javaWhitespace}*$')})"


def _id_mask(mode: int) -> str:
    (h1, s1, t1), (h2, s2, t2) = ID_MASK_SHAPES[mode]["short"], ID_MASK_SHAPES[mode]["long"]
    return (f"CASE WHEN char_length(v) >= 17 THEN concat(left(v, {h2}), {_lit('*' * s2)}, right(v, {t2})) "
            f"WHEN char_length(v) >= {h1 + t1} THEN concat(left(v, {h1}), {_lit('*' * s1)}, right(v, {t1})) "
            f"ELSE v END")


def _id_body() -> str:
    century = "CASE WHEN substr(v, 7, 2) = '00' THEN '20' ELSE '19' END"
    body = f"concat(left(v, 6), {century}, substr(v, 7, 9))"
    total = " + ".join(f"CAST(substr({body}, {i + 1}, 1) AS INT) * {w}" for i, w in enumerate(CHECK_WEIGHTS))
    chars = ", ".join(_lit(c) for c in CHECK_CHARACTERS)
    birth_ok = f"to_date(try_to_timestamp(substr({body}, 7, 8), 'yyyyMMdd')) IS NOT NULL"
    return (f"CASE WHEN {BLANK} OR char_length(v) = 18 THEN v "
            f"WHEN v RLIKE {_lit(r'^\d{15}$')} THEN "
            f"CASE WHEN {birth_ok} THEN concat({body}, element_at(array({chars}), (({total}) % 11) + 1)) END END")


def _group_sql(group: str, digits: str, units) -> str:
    pieces = []
    for j, unit in enumerate((*units, "")):
        d = f"substr({group}, {j + 1}, 1)"
        spelled = f"concat(translate({d}, {_lit(ARABIC_DIGITS)}, {_lit(digits)}), {_lit(unit)})"
        pieces.append(f"CASE WHEN {d} = '0' THEN {_lit(ZERO)} ELSE {spelled} END")
    collapsed = f"regexp_replace(concat({', '.join(pieces)}), {_lit(ZERO + '+')}, {_lit(ZERO)})"
    return f"regexp_replace({collapsed}, {_lit(ZERO + '$')}, '')"


def _to_chinese_mode(mode: int) -> str:
    digits, units = (EVERYDAY_DIGITS, EVERYDAY_UNITS) if mode in (1, 3) else (FINANCIAL_DIGITS, FINANCIAL_UNITS)
    t = "trim(v)"
    ints = f"regexp_replace(regexp_extract({t}, {_lit('^-?([0-9]+)')}, 1), {_lit('^0+(?=.)')}, '')"
    frac = f"regexp_extract({t}, {_lit(r'\.([0-9]+)$')}, 1)"
    if mode in (1, 2):
        groups = f"CAST(ceil(char_length({ints}) / 4) AS INT)"
        padded = f"lpad({ints}, {groups} * 4, '0')"
        unit_array = "array(" + ", ".join(_lit(u) for u in GROUP_UNITS) + ")"
        text = _group_sql(f"substr({padded}, g * 4 + 1, 4)", digits, units)
        text = f"CASE WHEN g = 0 THEN regexp_replace({text}, {_lit('^' + ZERO)}, '') ELSE {text} END"
        one = f"CASE WHEN ({text}) = '' THEN '' ELSE concat({text}, element_at({unit_array}, {groups} - g)) END"
        whole = (f"CASE WHEN {ints} = '0' THEN {_lit(ZERO)} "
                 f"ELSE array_join(transform(sequence(0, {groups} - 1), g -> {one}), '') END")
    else:
        whole = f"translate({ints}, {_lit(ARABIC_DIGITS)}, {_lit(digits)})"
    tail = f"CASE WHEN {frac} = '' THEN '' ELSE concat({_lit(POINT)}, translate({frac}, {_lit(ARABIC_DIGITS)}, {_lit(digits)})) END"
    sign = f"CASE WHEN startswith({t}, '-') THEN {_lit(MINUS)} ELSE '' END"
    number = f"{t} RLIKE {_lit(r'^-?[0-9]+(\.[0-9]+)?$')} AND char_length({ints}) <= {MAX_DIGITS}"
    return f"CASE WHEN {number} THEN concat({sign}, {whole}, {tail}) ELSE v END"


def _radix_guard() -> str:
    limits = "array(" + ", ".join(_lit(_max_u64_in_base(b)) for b in range(2, 37)) + ")"
    digits = "substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', 1, from_base)"
    prefix = f"ltrim('0', regexp_extract(upper(trim(v)), concat('^[', {digits}, ']*'), 0))"
    limit = f"element_at({limits}, from_base - 1)"
    return (f"(char_length({prefix}) < char_length({limit}) OR "
            f"(char_length({prefix}) = char_length({limit}) AND {prefix} <= {limit}))")


def _rescale() -> str:
    value = "try_cast(trim(v) AS DECIMAL(38, 18)) / CAST(divisor AS DECIMAL(20, 8))"
    cases = " ".join(f"WHEN {p} THEN CAST(CAST(round({value}, {p}) AS DECIMAL(38, {p})) AS STRING)" for p in range(7))
    return (f"CASE WHEN divisor = 0 THEN raise_error('divisor must not be zero') "
            f"ELSE CASE places {cases} ELSE raise_error('places must be between 0 and 6') END END")


def _formats() -> str:
    tests = {name: _whole("v", pattern) for name, pattern in PATTERNS.items()}
    for name, extensions in EXTENSIONS.items():
        value = "lower(v)" if name in CASE_FOLDED else "v"
        tests[name] = f"contains(v, '.') AND substring_index({value}, '.', -1) IN ({', '.join(map(_lit, extensions))})"
    tests |= {kind: _time_text(kind) for kind in LAYOUTS} | {"email": _email(), "landline": _landline()}
    cases = " ".join(f"WHEN {_lit(name)} THEN coalesce({test}, false)" for name, test in tests.items())
    return (f"CASE name WHEN 'blank' THEN (trim(v) IS NULL OR trim(v) = '') {cases} "
            f"ELSE raise_error(concat('unknown format ', name)) END")


def _whole(value: str, pattern: str) -> str:
    return f"{value} RLIKE {_lit(rf'\A(?:{pattern})\z')}"


def _time_text(kind: str) -> str:
    digits = f"regexp_replace(v, {_lit(r'\D')}, '')"
    parts = [f"try_cast(substr({digits}, {-2 * i}, 2) AS INT) BETWEEN {least} AND {most}"
             for i, (least, most) in enumerate(LIMITS[kind], 1)]
    return f"({' AND '.join([_whole('v', LAYOUTS[kind]), *parts])})"


def _email() -> str:
    name, host = "get(split(v, '@'), 0)", "get(split(v, '@'), 1)"
    suffix = f"substring_index({host}, '.', -1)"
    return (f"size(split(v, '@')) = 2 AND {_whole(name, '[a-z0-9_.-]+')} AND {_whole(host, '[a-z0-9.-]+')} "
            f"AND char_length({host}) > char_length({suffix}) + 1 AND {_whole(suffix, '[a-z]{2,6}')}")


def _landline() -> str:
    area = _whole("split(v, '-')[0]", r"0\d{2,3}")
    rest = f"CASE WHEN {area} THEN slice(split(v, '-'), 2, 3) ELSE split(v, '-') END"
    number, extension = f"get({rest}, 0)", f"get({rest}, 1)"
    return (f"size({rest}) <= 2 AND {_whole(number, r'\d{7,8}')} AND {number} >= '2' "
            f"AND ({extension} IS NULL OR {_whole(extension, r'\d{1,4}')})")


def _delete_at_marker() -> str:
    parts = "split(v, concat('\\\\Q', marker, '\\\\E'))"
    back = f"transform({parts}, (p, i) -> CASE WHEN i = 0 THEN p ELSE substr(p, n + 1) END)"
    front = (f"transform({parts}, (p, i) -> CASE WHEN i = size({parts}) - 1 THEN p "
             f"ELSE left(p, greatest(char_length(p) - n, 0)) END)")
    return (f"CASE side WHEN 'back' THEN array_join({back}, marker) WHEN 'front' THEN array_join({front}, marker) "
            f"ELSE raise_error('side must be front or back') END")


def _normalize_delimiter() -> str:
    parts = "split(v, regex, -1)"
    pos = f"array_position(reverse(transform({parts}, p -> p != '')), true)"
    keep = f"CASE WHEN {pos} = 0 THEN 0 ELSE size({parts}) - {pos} + 1 END"
    return f"array_join(slice({parts}, 1, CAST({keep} AS INT)), ',')"


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _section_sql(section: str, digits: str, units) -> str:
    """Value of a section below 10^4 written positionally."""
    terms = []
    for unit, weight in zip(units, (1000, 100, 10)):
        digit = f"regexp_extract({section}, {_lit(f'([{digits[1:]}]?){unit}')}, 1)"
        value = f"CASE WHEN {digit} = '' THEN 1 ELSE CAST(translate({digit}, {_lit(digits)}, {_lit(ARABIC_DIGITS)}) AS BIGINT) END"
        terms.append(f"CASE WHEN contains({section}, {_lit(unit)}) THEN ({value}) * {weight} ELSE 0 END")
    ones = f"regexp_extract({section}, {_lit(f'([{digits[1:]}])$')}, 1)"
    terms.append(f"CASE WHEN {ones} = '' THEN 0 ELSE CAST(translate({ones}, {_lit(digits)}, {_lit(ARABIC_DIGITS)}) AS BIGINT) END")
    return " + ".join(f"({t})" for t in terms)


def _from_chinese_mode(mode: int) -> str:
    """Only text that writing the number again gives back is read."""
    digits, units = (EVERYDAY_DIGITS, EVERYDAY_UNITS) if mode in (1, 3) else (FINANCIAL_DIGITS, FINANCIAL_UNITS)
    whole, fraction = f"regexp_extract(t, {_lit(f'^{MINUS}?([^{POINT}]*)')}, 1)", f"regexp_extract(t, {_lit(f'{POINT}(.+)$')}, 1)"
    if mode in (1, 2):
        groups = _lit("^(?:(.*)亿)?(?:(.*)万)?(.*)$")
        number = " + ".join(f"{_let(f'regexp_extract({whole}, {groups}, {i})', 's', _section_sql('s', digits, units))} * {weight}"
                            for i, weight in ((1, 100_000_000), (2, 10_000), (3, 1)))
        number = f"CAST({number} AS STRING)"
        fits = "char_length(regexp_extract(v, '[0-9]+', 0)) <= 12"
    else:
        number = f"regexp_replace(translate({whole}, {_lit(digits)}, {_lit(ARABIC_DIGITS)}), {_lit('^0+(?=.)')}, '')"
        fits = "true"
    arabic = (f"concat(CASE WHEN startswith(t, {_lit(MINUS)}) THEN '-' ELSE '' END, {number}, CASE WHEN {fraction} = '' THEN '' "
              f"ELSE concat('.', translate({fraction}, {_lit(digits)}, {_lit(ARABIC_DIGITS)})) END)")
    again = f"CASE WHEN {fits} AND v RLIKE {_lit(r'^-?[0-9]+([.][0-9]+)?$')} AND ({_to_chinese_mode(mode)}) = t THEN v END"
    return _let("trim(v)", "t", _let(arabic, "v", again))


def _subtract() -> str:
    value = "try_cast(a AS DECIMAL(38, 18)) - try_cast(b AS DECIMAL(38, 18))"
    cases = " ".join(f"WHEN {p} THEN CAST(CAST(round({value}, {p}) AS DECIMAL(38, {p})) AS STRING)" for p in range(7))
    return f"CASE places {cases} ELSE raise_error('places must be between 0 and 6') END"


def _bin_ranges() -> str:
    inside = "x >= lows[i] AND (x < highs[i] OR (i = size(labels) - 1 AND x = highs[i]))"
    place = f"get(filter(sequence(0, size(labels) - 1), i -> {inside}), 0)"
    return _let("try_cast(v AS DECIMAL(38, 18))", "x", f"coalesce(get(labels, {place}), other)")


# name: (parameters, return type, body)
FUNCTIONS: dict[str, tuple[str, str, str]] = {
    # masking
    "mask_name": ("v STRING", "STRING",
                  f"CASE WHEN {BLANK} THEN v ELSE rpad(left(v, CASE WHEN char_length(v) >= 4 THEN 2 ELSE 1 END), "
                  f"char_length(v), '*') END"),
    "mask_phone": ("v STRING", "STRING",
                   f"CASE WHEN {BLANK} OR char_length(v) < 11 THEN v "
                   f"ELSE concat(left(v, 3), '*****', right(v, 3)) END"),
    "mask_national_id": ("v STRING, mode INT", "STRING",
                         f"CASE WHEN mode NOT IN (1, 2) THEN raise_error('ID masking mode must be 1 or 2') "
                         f"WHEN {BLANK} OR NOT v RLIKE {_lit(r'^\w+$')} THEN v "
                         f"WHEN mode = 1 THEN {_id_mask(1)} ELSE {_id_mask(2)} END"),
    # text cleaning
    "split_part": ("v STRING, regex STRING, i INT", "STRING", "get(split(v, regex), i)"),
    "pad": ("v STRING, fill STRING, len INT, side STRING", "STRING",
            "CASE side WHEN 'front' THEN right(concat(repeat(fill, len), v), len) "
            "WHEN 'back' THEN left(concat(v, repeat(fill, len)), len) ELSE raise_error('side must be front or back') END"),
    "replace_text": ("v STRING, source STRING, target STRING, place STRING", "STRING",
                     "CASE place WHEN 'front' THEN CASE WHEN startswith(v, source) "
                     "THEN concat(coalesce(target, ''), substr(v, char_length(source) + 1)) ELSE v END "
                     "WHEN 'back' THEN CASE WHEN endswith(v, source) "
                     "THEN concat(left(v, char_length(v) - char_length(source)), coalesce(target, '')) ELSE v END "
                     "ELSE replace(v, source, coalesce(target, '')) END"),
    "delete_text": ("v STRING, source STRING, place STRING", "STRING",
                    "CASE place WHEN 'front' THEN CASE WHEN startswith(v, source) "
                    "THEN substr(v, char_length(source) + 1) ELSE v END "
                    "WHEN 'back' THEN CASE WHEN endswith(v, source) "
                    "THEN left(v, char_length(v) - char_length(source)) ELSE v END "
                    "ELSE replace(v, source, '') END"),
    "add_affix": ("v STRING, text STRING, side STRING", "STRING",
                  "CASE side WHEN 'front' THEN concat(text, v) ELSE concat(v, text) END"),
    "insert_at_marker": ("v STRING, text STRING, marker STRING, side STRING", "STRING",
                         "replace(v, marker, CASE side WHEN 'front' THEN concat(text, marker) "
                         "ELSE concat(marker, text) END)"),
    "delete_at_marker": ("v STRING, marker STRING, n INT, side STRING", "STRING", _delete_at_marker()),
    "delete_chars": ("v STRING, n INT, side STRING", "STRING",
                     "CASE WHEN char_length(v) - n > 0 THEN CASE side WHEN 'front' THEN right(v, char_length(v) - n) "
                     "ELSE left(v, char_length(v) - n) END END"),
    "strip_whitespace": ("v STRING, mode STRING", "STRING",
                         f"CASE mode WHEN 'ends' THEN regexp_replace(v, {_lit(r'^[\x00-\x20]+|[\x00-\x20]+$')}, '') "
                         f"WHEN 'all' THEN regexp_replace(v, {_lit(r'\p{javaWhitespace}+')}, '') "
                         f"ELSE raise_error('mode must be ends or all') END"),
    "slice_text": ("v STRING, start INT, stop INT, origin STRING", "STRING",
                   "CASE WHEN trim(v) = '' THEN v WHEN origin = 'right' "
                   "THEN reverse(substr(reverse(v), start + 1, stop - start)) ELSE substr(v, start + 1, stop - start) END"),
    "assign_from": ("v STRING, source STRING, mode STRING", "STRING",
                    f"CASE mode WHEN 'ANYWAY' THEN source WHEN 'ISNULL' THEN coalesce(v, source) "
                    f"WHEN 'ISBLANK' THEN CASE WHEN {BLANK} THEN source ELSE v END "
                    f"ELSE raise_error('mode must be ANYWAY, ISBLANK or ISNULL') END"),
    "value_to_null": ("v STRING, value STRING", "STRING", "nullif(v, value)"),
    "fill_null": ("v STRING, value STRING", "STRING", "coalesce(v, value)"),
    "fill_empty": ("v STRING, value STRING", "STRING", "CASE WHEN v IS NULL OR v = '' THEN value ELSE v END"),
    "rescale": ("v STRING, divisor DOUBLE, places INT", "STRING", _rescale()),
    "convert_radix": ("v STRING, from_base INT, to_base INT", "STRING",
                      f"CASE WHEN {_radix_guard()} THEN upper(conv(trim(v), from_base, to_base)) END"),
    "normalize_delimiter": ("v STRING, regex STRING", "STRING", _normalize_delimiter()),
    "reformat_date": ("v STRING, source_pattern STRING, target_pattern STRING", "STRING",
                      f"CASE WHEN {_time_text('date')} THEN date_format(try_to_timestamp(v, source_pattern), "
                      f"target_pattern) END"),
    "reformat_time": ("v STRING, source_pattern STRING, target_pattern STRING", "STRING",
                      f"CASE WHEN {_time_text('time')} THEN date_format(try_to_timestamp(v, source_pattern), "
                      f"target_pattern) END"),
    "reformat_datetime": ("v STRING, source_pattern STRING, target_pattern STRING", "STRING",
                          f"CASE WHEN {_time_text('datetime')} THEN date_format(try_to_timestamp(v, source_pattern), "
                          f"target_pattern) END"),
    "upgrade_national_id": ("v STRING", "STRING", _id_body()),
    "numerals_to_chinese": ("v STRING, mode INT", "STRING",
                            f"CASE mode WHEN 1 THEN {_to_chinese_mode(1)} WHEN 2 THEN {_to_chinese_mode(2)} "
                            f"WHEN 3 THEN {_to_chinese_mode(3)} WHEN 4 THEN {_to_chinese_mode(4)} "
                            f"ELSE raise_error('numeral mode must be 1, 2, 3 or 4') END"),
    "numerals_from_chinese": ("v STRING, mode INT", "STRING",
                              f"CASE mode WHEN 1 THEN {_from_chinese_mode(1)} WHEN 2 THEN {_from_chinese_mode(2)} "
                              f"WHEN 3 THEN {_from_chinese_mode(3)} WHEN 4 THEN {_from_chinese_mode(4)} "
                              f"ELSE raise_error('numeral mode must be 1, 2, 3 or 4') END"),
    "merge_columns": ("parts ARRAY<STRING>, connectors ARRAY<STRING>", "STRING",
                      f"CASE WHEN NOT exists(parts, p -> p IS NULL) THEN array_join(zip_with(parts, connectors, "
                      f"(p, v) -> concat(p, CASE WHEN {BLANK} THEN '' ELSE v END)), '') END"),
    "subtract": ("a STRING, b STRING, places INT", "STRING", _subtract()),
    # mapping: the first set or range that holds the value gives its label
    "map_value_sets": ("v STRING, sets ARRAY<STRING>, labels ARRAY<STRING>, other STRING", "STRING",
                       "coalesce(get(labels, get(filter(sequence(0, size(sets) - 1), "
                       "i -> array_contains(split(sets[i], ';'), v)), 0)), other)"),
    "bin_ranges": ("v STRING, lows ARRAY<DECIMAL(38, 18)>, highs ARRAY<DECIMAL(38, 18)>, labels ARRAY<STRING>, other STRING",
                   "STRING", _bin_ranges()),
    # checks: true when the value fails
    "fails_complete": ("v STRING", "BOOLEAN", "v IS NULL OR char_length(v) = 0"),
    "fails_length": ("v STRING, min_len INT, max_len INT", "BOOLEAN",
                     "CASE WHEN coalesce(min_len, 0) = 0 AND coalesce(max_len, 0) = 0 THEN false "
                     "ELSE v IS NULL OR coalesce(char_length(v) < nullif(min_len, 0), false) "
                     "OR coalesce(char_length(v) > nullif(max_len, 0), false) END"),
    "fails_range": ("v STRING, min_value DOUBLE, max_value DOUBLE", "BOOLEAN",
                    "CASE WHEN coalesce(min_value, 0) = 0 AND coalesce(max_value, 0) = 0 THEN false ELSE " + _let(
                        f"CASE WHEN v RLIKE {_lit(NUMBER)} THEN try_cast(v AS DOUBLE) END", "x",
                        "x IS NULL OR coalesce(x < min_value, false) OR coalesce(x > max_value, false)") + " END"),
    "fails_pattern": ("v STRING, regex STRING", "BOOLEAN",
                      "CASE WHEN regex IS NULL OR regex = '' THEN false "
                      "ELSE v IS NULL OR NOT v RLIKE concat('\\\\A(?:', regex, ')\\\\z') END"),
    "fails_domain": ("v STRING, codes ARRAY<STRING>", "BOOLEAN",
                     "CASE WHEN size(codes) = 0 THEN false ELSE v IS NULL OR NOT array_contains(codes, v) END"),
    "fails_no_space": ("v STRING", "BOOLEAN", "coalesce(contains(v, ' '), false)"),
    "fails_national_id": ("v STRING", "BOOLEAN", f"NOT coalesce(v RLIKE {_lit(ID18_SHAPE)}, false)"),
    "fails_same_day": ("a TIMESTAMP, b TIMESTAMP", "BOOLEAN",
                       "a IS NULL OR b IS NULL OR "
                       "date_from_unix_date(CAST(floor((unix_micros(a) + 28800000000) / 86400000000) AS INT)) <> "
                       "date_from_unix_date(CAST(floor((unix_micros(b) + 28800000000) / 86400000000) AS INT))"),
    "fails_time_order": ("a TIMESTAMP, symbol STRING, b TIMESTAMP", "BOOLEAN",
                         "a IS NULL OR b IS NULL OR NOT CASE symbol WHEN '<' THEN a < b WHEN '>' THEN a > b "
                         "ELSE floor((unix_micros(a) + 28800000000) / 86400000000) "
                         "= floor((unix_micros(b) + 28800000000) / 86400000000) END"),
    "matches_format": ("v STRING, name STRING", "BOOLEAN", _formats()),
}


def register_sql_functions(spark: SparkSession, prefix: str = PREFIX) -> list[str]:
    """Create every rule as a temporary SQL function named ``<prefix><rule>``; returns the names."""
    names = []
    for name, (params, returns, body) in FUNCTIONS.items():
        full = f"{prefix}{name}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {full}({params}) RETURNS {returns} RETURN {body}")
        names.append(full)
    return names
