"""JDBC reads and loads against an in-memory Derby database inside the test's own JVM, and nested data steps."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from steward.operators import relational as rel
from steward.plans.master_jobs import car_master_spec, master_data_job, master_records
from steward.sources.readers import read_jdbc
from steward.sources.sinks import Target, read_target, upsert_statements, write_append, write_overwrite, write_upsert_jdbc

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url() -> str:
    return f"jdbc:derby:memory:steward_{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_parallel_read_truncating_overwrite_and_append(spark):
    url = derby_url()
    rows = spark.createDataFrame([(i, f"p{i}", i * 1.5) for i in range(1, 101)], "ID long, PLATE string, X double")
    target = Target(jdbc_url=url, jdbc_table="CARS", options=DRIVER)
    rows.write.format("jdbc").option("url", url).option("dbtable", "CARS").options(**DRIVER).save()

    df = read_jdbc(spark, url, "CARS", properties=DRIVER, partition_column="ID", lower_bound=1, upper_bound=100,
                   num_partitions=4)
    assert df.rdd.getNumPartitions() == 4 and df.count() == 100

    batch = rows.where(F.col("ID") <= 10)
    report = write_overwrite(spark, batch, target)
    assert report.rows_written == 10
    back = read_target(spark, target)
    assert back.count() == 10 and back.dtypes == df.dtypes

    assert write_overwrite(spark, batch.limit(0), target).rows_written == 0
    assert read_target(spark, target).count() == 10

    write_append(spark, rows.where(F.col("ID") > 95), target)
    assert sorted(r.ID for r in read_target(spark, target).collect()) == list(range(1, 11)) + list(range(96, 101))

    q = read_jdbc(spark, url, query="SELECT PLATE FROM CARS WHERE ID > 98", properties=DRIVER)
    assert sorted(r.PLATE for r in q.collect()) == ["p100", "p99"]


def test_explode_and_flatten(spark):
    rows = [("a", [("t1", "g1", "1"), ("t2", None, "2")], (180, "x")),
            ("b", [], (170, "y")),
            ("c", None, None)]
    df = spark.createDataFrame(rows, "name string, certs array<struct<type_name:string,grade_name:string,grade:string>>, "
                                     "health struct<height:int,mode:string>")
    flat = rel.flatten_structs(df, ["health.height"])
    assert flat.columns[-1] == "health.height"
    assert [r["health.height"] for r in flat.collect()] == [180, 170, None]
    out = rel.explode_arrays(df, ["certs"], ["certs.type_name", "certs.grade"])
    assert sorted((r.name, r["certs.type_name"], r["certs.grade"]) for r in out.collect()) == \
        [("a", "t1", "1"), ("a", "t2", "2")]


def test_enrich_chain_keys_from_earlier_tables(spark):
    utc = dt.timezone.utc
    e = spark.createDataFrame([(1, dt.datetime(2024, 6, 30, 23, tzinfo=utc)), (2, dt.datetime(2024, 6, 1, tzinfo=utc))],
                              "id long, made timestamp")
    a = spark.createDataFrame([(1, "P1"), (1, "P2"), (9, "P3")], "eid long, plate string")
    c = spark.createDataFrame([("P1", dt.datetime(2024, 1, 1, tzinfo=utc))], "plate string, made timestamp")
    out = rel.enrich_chain(e, "E", [rel.ChainLink(a, "A", "E^id", "eid"), rel.ChainLink(c, "C", "A^plate", "plate")],
                           ages=[("e_days", "E^made"), ("c_days", "C^made")], as_of=dt.date(2024, 7, 1))
    got = sorted((r["E^id"], r["A^plate"], r.e_days, r.c_days) for r in out.collect())
    assert got == [(1, "P1", 1, 182), (1, "P2", 1, None), (2, None, 30, None)]


def test_jdbc_upsert_in_one_transaction(spark):
    url = derby_url()
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "b", 20), (4, "a", None), (5, "b", None)], "ID long, `Key` string, K2 int")
    types = {"createTableColumnTypes": "`Key` VARCHAR(20)"}
    base.write.format("jdbc").options(url=url, dbtable="T", **DRIVER, **types).save()
    batch = spark.createDataFrame([(7, "b", 20), (8, "c", 30), (9, "a", None)], "ID long, `Key` string, K2 int")
    target = Target(jdbc_url=url, jdbc_table="T", options=DRIVER)
    for before, after in [(5, 5), (5, 5)]:
        report = write_upsert_jdbc(spark, batch, target, ["Key", "K2"])
        assert (report.rows_before, report.rows_written, report.rows_after) == (before, 3, after)
        got = {tuple(r) for r in read_target(spark, target).collect()}
        assert got == {(1, "a", 10), (5, "b", None), (7, "b", 20), (8, "c", 30), (9, "a", None)}


def test_failed_jdbc_upsert_leaves_the_target(spark):
    url = derby_url()
    rows = spark.createDataFrame([(1, "short"), (2, "b")], "ID int, V string")
    rows.write.format("jdbc").options(url=url, dbtable="T", createTableColumnTypes="V VARCHAR(5)", **DRIVER).save()
    target = Target(jdbc_url=url, jdbc_table="T", options=DRIVER)
    for bad in (spark.createDataFrame([(1, "too long for it")], "ID int, V string"), spark.createDataFrame([(1, 2)], "ID int, NONE int")):
        with pytest.raises(Exception):
            write_upsert_jdbc(spark, bad, target, ["ID"])
        assert {tuple(r) for r in read_target(spark, target).collect()} == {(1, "short"), (2, "b")}
        tables = read_jdbc(spark, url, query="SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'", properties=DRIVER)
        assert [r[0] for r in tables.collect()] == ["T"]


def test_upsert_names_are_quoted_for_the_database(spark):
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get("jdbc:mysql://host/db").quoteIdentifier
    delete, insert = upsert_statements("cars", "cars_new", ["plate", "site"], ["plate", "site", "vin"], quote, nullable={"site"})
    assert delete == ("DELETE FROM cars WHERE EXISTS (SELECT 1 FROM cars_new WHERE cars_new.`plate` = cars.`plate` AND "
                      "(cars_new.`site` = cars.`site` OR (cars_new.`site` IS NULL AND cars.`site` IS NULL)))")
    assert insert == "INSERT INTO cars (`plate`, `site`, `vin`) SELECT `plate`, `site`, `vin` FROM cars_new"


def test_master_job_upserts_into_a_relational_table(spark, small_dir):
    url = derby_url()
    spec = car_master_spec(small_dir)
    fresh = master_records(spark, spec)
    seed = fresh.limit(5).withColumn("vin", F.lit("old")).union(fresh.limit(1).withColumn("car_license", F.lit("elsewhere")))
    seed.write.format("jdbc").options(url=url, dbtable="CAR_MASTER", createTableColumnTypes="car_license VARCHAR(64)", **DRIVER).save()
    target = Target(jdbc_url=url, jdbc_table="CAR_MASTER", options=DRIVER)
    reports = [master_data_job(spark, spec, target, "upsert") for _ in range(2)]
    assert [r.rows_after for r in reports] == [fresh.count() + 1] * 2 and reports[0].rows_before == 6
    loaded = {tuple(r) for r in read_target(spark, target).collect()}
    assert {r for r in loaded if r[0] != "elsewhere"} == {tuple(r) for r in fresh.collect()} and len(loaded) == fresh.count() + 1
