"""Table operators on hand-built rows: filters, mappings, grouping, dedup, union, lag, quality."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from steward.operators import relational as rel
from steward.operators.cleaning import CleanRule, clean
from steward.operators.conform import Contract, StandardRule, TargetColumn, coalesce_sources, conform_to_target, \
    enforce_domains, enforce_not_null
from steward.operators.masking import MaskRule, mask
from steward.operators.ranking import dedup_by_date, dedup_by_number, keep_first, lag_difference, with_row_id


@pytest.fixture()
def cars(spark):
    rows = [(1, 51010001, "C1", 0, "QL1"), (2, 51010002, "C1", 1, None), (3, 51010002, "c1", 0, "X"),
            (4, None, None, None, "aQLb"), (5, 51010001, "B2", 1, None)]
    return spark.createDataFrame(rows, "id long, school_code int, car_type string, virtual_car int, model_id string")


def ids(df):
    return sorted(r.id for r in df.collect())


def test_filter_folds_left_to_right(cars):
    rules = [rel.FilterRule("school_code", "eq", 51010001), rel.FilterRule("car_type", "eq", "C1", True),
             rel.FilterRule("virtual_car", "eq", 0), rel.FilterRule("model_id", "like", "%QL%", True)]
    assert ids(rel.filter_rows(cars, rules)) == [1, 4]


def test_filter_in_and_blank_rules(cars):
    assert ids(rel.filter_rows(cars, [rel.FilterRule("car_type", "in", ["C1", "B2"])])) == [1, 2, 5]
    assert ids(rel.filter_rows(cars, [rel.FilterRule("car_type", "eq", " ")])) == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        rel.filter_rows(cars, [rel.FilterRule("car_type", "regex", "x")])


def test_keep_columns(cars):
    assert rel.keep_columns(cars, ["model_id", "nope", "id"]).columns == ["model_id", "id"]
    assert rel.keep_columns(cars, ["nope"]).columns == cars.columns


def test_map_values_and_sets(spark):
    df = spark.createDataFrame([("1",), ("2",), ("9",), (None,)], "c string")
    got = [r[1] for r in rel.map_values(df, "c", [("1", "a"), ("1", "b"), ("2", "c")], "z", "out").collect()]
    assert got == ["a", "c", "z", "z"]
    got = [r[1] for r in rel.map_value_sets(df, "c", [("1;2", "low"), ("9", "high")], "none", "out").collect()]
    assert got == ["low", "low", "high", "none"]


def test_bin_ranges_last_range_closed(spark):
    df = spark.createDataFrame([("0",), ("10",), ("20",), ("21",), (None,), (" 5 ",), ("x",)], "v string")
    got = [r[1] for r in rel.bin_ranges(df, "v", [(0, 10, "a"), (10, 20, "b")], "other", "band").collect()]
    assert got == ["a", "b", "b", "other", "other", "a", "other"]


def test_group_stats_keeps_null_groups(spark):
    df = spark.createDataFrame([(1, None, 1), (1, None, 0), (1, "A", 1)], "p int, s string, r int")
    out = rel.group_stats(df, ["p", "s"], [rel.Stat("n", None, "count"), rel.Stat("total", "r", "sum")])
    assert out.columns == ["n", "total", "p", "s"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, 1, "A"), (2, 1, 1, None)]


def test_stamp_run_time(spark):
    df = spark.createDataFrame([(1,)], "a int")
    row = rel.stamp_run_time(df, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), "t", "d").first()
    assert (row.t, row.d) == (1719792000, "20240701")


def test_union_mapped_by_name_with_typed_nulls(spark):
    a = spark.createDataFrame([("x", 1)], "p string, n int")
    b = spark.createDataFrame([(2, "y")], "m int, q string")
    out = rel.union_mapped([rel.UnionInput(a, [("p", "name"), ("n", "num")]),
                            rel.UnionInput(b, [("q", "name"), (None, "num")])])
    assert dict(out.dtypes) == {"name": "string", "num": "int"}
    assert sorted(tuple(r) for r in out.collect()) == [("x", 1), ("y", None)]
    with pytest.raises(ValueError):
        rel.union_mapped([rel.UnionInput(a, [("p", "name")]), rel.UnionInput(b, [("q", "other")])])


def test_integrate_names_and_null_keys(spark):
    main = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    right = spark.createDataFrame([(1, "r1"), (1, "r2"), (None, "rn")], "k int, w string")
    out = rel.integrate(main, "M", [rel.JoinSpec(right, "R", "k", "k")])
    assert out.columns == ["M^k", "M^v", "R^k", "R^w"]
    assert sorted((r[1], r[3] or "") for r in out.collect()) == [("a", "r1"), ("a", "r2"), ("b", "")]


def test_dedup_modes_null_first(spark):
    df = spark.createDataFrame([(1, "k", None), (2, "k", 5.0), (3, "k", 1.0), (4, "j", 2.0)],
                               "id long, key string, x double")
    low = dedup_by_number(df, ["key"], "x", "MIN", [F.col("id")])
    assert sorted((r.key, r.id) for r in low.collect()) == [("j", 4), ("k", 1)]
    high = dedup_by_number(df, ["key"], "x", "MAX", [F.col("id")])
    assert sorted((r.key, r.id) for r in high.collect()) == [("j", 4), ("k", 2)]
    early = dedup_by_date(df, ["key"], "x", "GREATER", [F.col("id")])
    assert sorted((r.key, r.id) for r in early.collect()) == [("j", 4), ("k", 1)]
    assert "__steward_rank" not in low.columns


def test_keep_first_plans_a_partial_limit_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id"))
    plan = keep_first(df, ["k"], [F.col("id").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_bucketed_lag_equals_plain_lag(spark):
    utc = dt.timezone.utc
    base = dt.datetime(2024, 1, 1, tzinfo=utc)
    rows = []
    for i in range(300):
        car = "hot" if i % 3 else f"c{i % 7}"
        t = None if i % 41 == 0 else base + dt.timedelta(hours=(i * 7919) % 500)
        temp = None if i % 13 == 0 else ("N/A" if i % 17 == 0 else f" {(i * 37) % 90 - 20}.{i % 10}")
        rows.append((i, car, t, temp))
    rows.append((5, "hot", rows[5][2], rows[5][3]))
    df = spark.createDataFrame(rows, "id long, car string, ts timestamp, temp string").repartition(5)
    cols = [("temp", "delta", 1)]
    plain = lag_difference(df, ["car"], ["ts", "id"], cols)
    split = lag_difference(df, ["car"], ["ts", "id"], cols, bucket=F.to_date("ts"))
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_lag_difference_rounds_half_up(spark):
    df = spark.createDataFrame([(1, "a", "1.00"), (2, "a", "1.25"), (3, "a", "x"), (4, "a", "0.5")],
                               "id long, k string, v string")
    out = lag_difference(df, ["k"], ["id"], [("v", "d", 1)]).orderBy("id").collect()
    assert [r.d for r in out] == [None, "0.3", None, None]
    out = lag_difference(df, ["k"], ["id"], [("v", "d", 1)], rule="FORWARD").orderBy("id").collect()
    assert [r.d for r in out] == [None, "-0.3", None, None]


def test_row_ids_distinct_without_one_partition(spark):
    df = spark.range(1000).repartition(7)
    out = with_row_id(df, "row_id")
    assert out.select(F.countDistinct("row_id")).first()[0] == 1000
    assert "Exchange SinglePartition" not in out._jdf.queryExecution().executedPlan().toString()


def test_conform_lenient_casts(spark):
    df = spark.createDataFrame([("12.7", " 36.55", "x"), ("N/A", "", "1")], "a string, b string, c string")
    contract = Contract([TargetColumn("ai", "integer"), TargetColumn("bd", "decimal", 5, 1),
                         TargetColumn("cs", "tinyint"), TargetColumn("zz", "varchar")])
    out = conform_to_target(df, [("a", "ai"), ("b", "bd"), ("c", "cs"), ("missing", "zz")], contract)
    assert out.dtypes == [("ai", "int"), ("bd", "decimal(5,1)"), ("cs", "smallint")]
    assert [tuple(r) for r in out.collect()] == [(12, Decimal("36.6"), None), (None, None, 1)]


def test_coalesce_sources_mixed_types_and_empty_text(spark):
    df = spark.createDataFrame([(None, 5, ""), ("", 6, "z")], "`A^x` string, `B^x` int, `C^y` string")
    contract = Contract([TargetColumn("x", "varchar"), TargetColumn("y", "varchar"), TargetColumn("w", "varchar")])
    out = coalesce_sources(df, [("x", ["A^x", "B^x"]), ("y", ["C^y"]), ("w", ["nope"])], contract)
    assert out.columns == ["x", "y"]
    assert [tuple(r) for r in out.collect()] == [("5", ""), ("", "z")]


def test_not_null_and_standards(spark):
    cars = spark.createDataFrame([(1, "A", "1", "C1"), (2, None, "1", "C1"), (3, "B", "c", "C1"), (4, "C", None, "C1"),
                                  (5, "D", "2", None)], "id long, plate string, color string, type string")
    std = spark.createDataFrame([("color", "1", True), ("color", "2", True), ("type", "C1", False)],
                                "standard_name string, code string, not_null boolean")
    out = enforce_domains(enforce_not_null(cars, ["plate"]),
                          [StandardRule("color", "color"), StandardRule("type", "type")], std)
    assert ids(out) == [1, 5]
    with pytest.raises(ValueError):
        enforce_not_null(cars, ["vin"])


def test_clean_rules_chain_and_invalid_rules(spark):
    df = spark.createDataFrame([("+86 138-1234-5678",)], "phone string")
    out = clean(df, [CleanRule("replace", ["phone"], {"source": "+86 ", "target": "", "where": "front"}),
                     CleanRule("delete_text", ["phone"], {"source": "-"})])
    assert out.first().phone == "13812345678"
    with pytest.raises(ValueError):
        clean(df, [CleanRule("nope", ["phone"])])
    assert clean(df, [CleanRule("nope", ["phone"]), CleanRule("fill_null", ["missing"], {"value": 1})],
                 on_invalid="skip").first().phone == "+86 138-1234-5678"


def test_bad_mask_rule_raises(spark):
    df = spark.createDataFrame([("王伟",)], "name string")
    with pytest.raises(ValueError):
        mask(df, [MaskRule("name", "NAMES")])
    with pytest.raises(ValueError):
        mask(df, [MaskRule("nobody", "NAME")])
    with pytest.raises(ValueError):
        mask(df, [MaskRule("name", "IDCARD", 7)])


def test_governance_load_fails_when_no_row_survives(spark):
    from steward.operators.conform import Contract, StandardRule, TargetColumn
    from steward.plans import governance as gov
    from steward.session import fresh_path
    from steward.sources.sinks import Target

    cars = spark.createDataFrame([(1, "A", "7")], "id long, plate string, color string")
    std = spark.createDataFrame([("color", "1", True)], "standard_name string, code string, not_null boolean")
    contract = Contract([TargetColumn("plate", "varchar", not_null=True), TargetColumn("color", "varchar")])
    job = gov.Job({
        "cars": gov.Input(lambda s: cars),
        "out": gov.Output("cars", contract, Target(path=fresh_path(spark, "never")),
                          mappings=[("plate", "plate"), ("color", "color")],
                          standards=[StandardRule("color", "color")], standards_table=lambda s: std,
                          keep_definition=False),
    })
    with pytest.raises(ValueError, match="no row survives"):
        gov.run(spark, job)
    with pytest.raises(ValueError):
        gov.run(spark, gov.Job({"cars": gov.Input(lambda s: cars)}))
