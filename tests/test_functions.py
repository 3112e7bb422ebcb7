"""Column rules on small hand-built rows, including NULL, empty, whitespace and CJK text.

The names, national ID numbers and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from steward.functions import datetime as dtf, formats, idcard, numerals, text


def one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_pad_front_keeps_rightmost(spark):
    assert one(spark, ["123", "12345", "", None], lambda c: text.pad(c, "0", 4)) == ["0123", "2345", "0000", None]
    assert one(spark, ["123"], lambda c: text.pad(c, "ab", 6)) == ["bab123"]
    assert one(spark, ["123"], lambda c: text.pad(c, "ab", 6, text.BACK)) == ["123aba"]
    assert one(spark, ["12345"], lambda c: text.pad(c, "0", 3)) == ["345"]


def test_pad_rejects_blank_fill(spark):
    with pytest.raises(ValueError):
        text.pad(F.col("v"), " ", 3)


def test_replace_suffix_exactly(spark):
    got = one(spark, ["abcd", "cd", "abc", None], lambda c: text.replace_text(c, "cd", "X", text.BACK))
    assert got == ["abX", "X", "abc", None]
    assert one(spark, ["川A1学"], lambda c: text.replace_text(c, "学", "(教)", text.BACK)) == ["川A1(教)"]


def test_delete_at_marker_both_sides(spark):
    v = "aKeyabKeycdefgKeyhijklmnKeyopq5555Key"
    assert one(spark, [v], lambda c: text.delete_at_marker(c, "Key", 2, text.BACK)) == ["aKeyKeyefgKeyjklmnKeyq5555Key"]
    assert one(spark, [v], lambda c: text.delete_at_marker(c, "Key", 2, text.FRONT)) == ["KeyKeycdeKeyhijklKeyopq55Key"]
    assert one(spark, ["ERR#17 ERR#21；", "none", None],
               lambda c: text.delete_at_marker(c, "ERR#", 2)) == ["ERR# ERR#；", "none", None]


def test_delete_at_marker_regex_characters_are_literal(spark):
    assert one(spark, ["a.b.c"], lambda c: text.delete_at_marker(c, ".", 1)) == ["a.."]


def test_delete_chars_empties_to_null(spark):
    assert one(spark, ["abc", "a", "", None], lambda c: text.delete_chars(c, 1)) == ["ab", None, None, None]
    assert one(spark, ["abc"], lambda c: text.delete_chars(c, 3)) == [None]


def test_strip_whitespace_modes(spark):
    vals = ["\t王伟 ", "　王 伟", None, "  "]
    assert one(spark, vals, lambda c: text.strip_whitespace(c, text.TRIM_ENDS)) == ["王伟", "　王 伟", None, ""]
    assert one(spark, vals, lambda c: text.strip_whitespace(c, text.ALL_WHITESPACE)) == ["王伟", "王伟", None, ""]


def test_slice_left_and_right(spark):
    assert one(spark, ["abcdef"], lambda c: text.slice_text(c, 1, 3, text.LEFT)) == ["bc"]
    assert one(spark, ["abcdef"], lambda c: text.slice_text(c, 1, 3, text.RIGHT)) == ["de"]
    assert one(spark, ["川A12345学"], lambda c: text.slice_text(c, 1, 6, text.RIGHT)) == ["12345"]
    assert one(spark, ["ab"], lambda c: text.slice_text(c, 5, 8)) == [""]


def test_assign_from_modes(spark):
    df = spark.createDataFrame([(None, "n1"), ("", "n2"), (" 　", "n3"), ("x", "n4")], "v string, s string")
    got = [r[0] for r in df.select(text.assign_from("v", "s", text.ISBLANK)).collect()]
    assert got == ["n1", "n2", "n3", "x"]
    got = [r[0] for r in df.select(text.assign_from("v", "s", text.ISNULL)).collect()]
    assert got == ["n1", "", " 　", "x"]


def test_null_rules(spark):
    assert one(spark, ["N/A", "n/a", "", None], lambda c: text.value_to_null(c, "N/A")) == [None, "n/a", "", None]
    assert one(spark, [None, ""], lambda c: text.fill_null(c, "unknown")) == ["unknown", ""]
    assert one(spark, [None, "", " "], lambda c: text.fill_empty(c, "未知")) == ["未知", "未知", " "]


def test_rescale_half_up_keeps_zeros(spark):
    assert one(spark, ["342"], lambda c: text.rescale(c, 10, 2)) == ["34.20"]
    assert one(spark, ["132.465", "-3.255", "13.8V", "", None],
               lambda c: text.rescale(c, 1, 2)) == ["132.47", "-3.26", None, None, None]


def test_convert_radix(spark):
    assert one(spark, ["11"], lambda c: text.convert_radix(c, 2, 10)) == ["3"]
    assert one(spark, ["25.33336"], lambda c: text.convert_radix(c, 10, 2)) == ["11001"]
    assert one(spark, ["255", "0", "18446744073709551615", "18446744073709551616", None],
               lambda c: text.convert_radix(c, 10, 16)) == ["FF", "0", "FFFFFFFFFFFFFFFF", None, None]


def test_normalize_delimiter_drops_trailing_empties(spark):
    got = one(spark, ["C1 , C2", "C1;C2", "A1,A2,B2", "A1,,", ",", None],
              lambda c: text.normalize_delimiter(c, r"\s*[,;]\s*"))
    assert got == ["C1,C2", "C1,C2", "A1,A2,B2", "A1", "", None]


def test_split_part_keeps_spaces(spark):
    df = spark.createDataFrame([("C1 , C2",), ("A1",), (None,)], "v string")
    got = df.select(*[text.split_part("v", "[,;]", i) for i in range(3)]).collect()
    assert [tuple(r) for r in got] == [("C1 ", " C2", None), ("A1", None, None), (None, None, None)]


def test_merge_any_null_gives_null(spark):
    df = spark.createDataFrame([("四川省", "成都市", "武侯区"), ("a", None, "c")], "p string, c string, d string")
    got = [r[0] for r in df.select(text.merge_columns([("p", "/"), ("c", "/"), ("d", ".")])).collect()]
    assert got == ["四川省/成都市/武侯区.", None]


def test_datetime_reformat(spark):
    assert one(spark, ["2021-10-01 10:15:36"],
               lambda c: dtf.reformat_datetime(c, "yyyy-MM-dd HH:mm:ss", "yyyyMMdd HH:mm:ss")) == ["20211001 10:15:36"]
    assert one(spark, ["2019-03-01", "2020/07/15", "20220105", "2018-6-1", "2023-02-30", None],
               lambda c: dtf.reformat_date(c, "yyyy-MM-dd", "yyyyMMdd")) == ["20190301", None, None, None, None, None]
    assert one(spark, ["10:25:36", "10:25"], lambda c: dtf.reformat_time(c, "HH:mm:ss", "HHmmss")) == ["102536", None]


def test_format_instant_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(1704067236,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = df.select(dtf.format_instant("ts", "yyyyMMdd HH:mm:ss")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "20240101 00:00:36"


def test_upgrade_national_id(spark):
    got = one(spark, ["110105491231002", "110105000101002", "11010519491231002X", "", "  ", None, "110105491331002",
                      "12345"], idcard.upgrade_national_id)
    assert got == ["11010519491231002X", "110105200001010024", "11010519491231002X", "", "  ", None, None, None]


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(1999, 12, 31)),
       st.integers(min_value=100000, max_value=999999), st.integers(min_value=0, max_value=999))
def test_upgraded_ids_have_the_18_character_shape(spark, birth, region, seq):
    old = f"{region}{birth:%y%m%d}{seq:03d}"
    new = one(spark, [old], idcard.upgrade_national_id)[0]
    if birth.year >= 1900 and birth.strftime("%y") != "00":
        assert new is not None and len(new) == 18
        assert one(spark, [new], idcard.has_id18_shape) == [True]


def test_numerals_to_chinese(spark):
    got = one(spark, ["10", "10001", "101000", "1101", "1010", "2100", "0", "123", "-12.5", "abc", None],
              lambda c: numerals.numerals_to_chinese(c, 1))
    assert got == ["一十", "一万零一", "一十万一千", "一千一百零一", "一千零一十", "二千一百", "零", "一百二十三",
                   "负一十二点五", "abc", None]
    assert one(spark, ["123"], lambda c: numerals.numerals_to_chinese(c, 2)) == ["壹佰贰拾叁"]
    assert one(spark, ["1101"], lambda c: numerals.numerals_to_chinese(c, 3)) == ["一一零一"]
    assert one(spark, ["123"], lambda c: numerals.numerals_to_chinese(c, 4)) == ["壹贰叁"]
    assert one(spark, ["100010000", "1000000001"], lambda c: numerals.numerals_to_chinese(c, 1)) == \
        ["一亿零一万", "一十亿零一"]


def test_numerals_from_chinese(spark):
    got = one(spark, ["一百二十三", "二十", "一十", "十", "零", "一万零一", "一", "abc", "一一", None],
              lambda c: numerals.numerals_from_chinese(c, 1))
    assert got == ["123", "20", "10", None, "0", "10001", "1", None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12 - 1), min_size=1, max_size=40), st.sampled_from([1, 2, 3, 4]))
def test_numerals_round_trip(spark, values, mode):
    df = spark.createDataFrame([(str(v),) for v in values], "v string")
    back = df.select(numerals.numerals_from_chinese(numerals.numerals_to_chinese("v", mode), mode)).collect()
    assert [r[0] for r in back] == [str(v) for v in values]


def test_formats(spark):
    assert one(spark, ["0023 02", "23:02"], lambda c: formats.matches_format(c, "time")) == [True, False]
    assert one(spark, ["2012-1212", "2018-6-1", None], lambda c: formats.matches_format(c, "date")) == [True, False, False]
    assert one(spark, ["20201212010245"], lambda c: formats.matches_format(c, "datetime")) == [True]
    assert one(spark, ["1x2", "12.5", "-3"], lambda c: formats.matches_format(c, "decimal")) == [False, True, True]
    assert one(spark, ["a1", "12", "012"], lambda c: formats.matches_format(c, "integer")) == [False, True, False]
    assert one(spark, ["REPORT.XLSX"], lambda c: formats.matches_format(c, "excel_file")) == [True]
    with pytest.raises(ValueError):
        formats.matches_format(F.col("v"), "nope")
