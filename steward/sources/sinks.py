"""Sinks for typed targets: overwrite, append, upsert, merge, partitioned layout, audit.

File targets are folders of Parquet (or JSON/ORC). An upsert or merge never rewrites
the folder it reads: it writes the combined rows as a new table version in a new
folder, so a failure leaves the old version whole and a rerun gives the same rows.
JDBC targets use Spark's JDBC writer; a truncating overwrite keeps the table's
definition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from steward.columns import col, quote as quote_name, require_columns
from steward.session import scratch

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Target:
    """Where a load goes: a folder in a file format, or a JDBC table."""

    path: str | None = None
    fmt: str = "parquet"
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.path is None) == (self.jdbc_url is None):
            raise ValueError("a target is either a path or a JDBC url")
        if self.jdbc_url is not None and not self.jdbc_table:
            raise ValueError("a JDBC target needs a table name")

    @property
    def name(self) -> str:
        return self.jdbc_table if self.jdbc_table else self.path.rstrip("/").rsplit("/", 1)[-1]


def _writer(df: DataFrame, target: Target, mode: str):
    if target.jdbc_url is not None:
        w = (df.write.format("jdbc").mode(mode).option("url", target.jdbc_url)
             .option("dbtable", target.jdbc_table).option("batchsize", "10000")
             .option("isolationLevel", "NONE"))
        if mode == "overwrite":
            w = w.option("truncate", "true")
    else:
        w = df.write.format(target.fmt).mode(mode)
        if target.fmt == "json":
            w = w.option("timestampFormat", TIMESTAMP_FORMAT)
    for key, value in target.options.items():
        w = w.option(key, value)
    return w


def _save(df: DataFrame, target: Target, mode: str) -> None:
    w = _writer(df, target, mode)
    if target.jdbc_url is not None:
        w.save()
    else:
        w.save(target.path)


def read_target(spark: SparkSession, target: Target, schema=None) -> DataFrame:
    """Read a target back, with a declared schema where one is given."""
    if target.jdbc_url is not None:
        reader = (spark.read.format("jdbc").option("url", target.jdbc_url)
                  .option("dbtable", target.jdbc_table))
        for key, value in target.options.items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.read.format(target.fmt)
    if target.fmt == "json":
        reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target.path)


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select the target's columns in its order, cast to its types (absent ones NULL)."""
    exprs = []
    for f in schema.fields:
        if f.name in df.columns:
            exprs.append(col(f.name).cast(f.dataType).alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*exprs)


@dataclass(frozen=True)
class LoadReport:
    """Row counts of one load, observed while it ran."""

    table_name: str
    load_mode: str
    rows_before: int | None
    rows_written: int
    rows_after: int | None


def _count(obs: Observation) -> int:
    return int(obs.get["rows"])


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(spark: SparkSession, target: Target) -> int | None:
    """Rows of a file target, 0 if there is none yet; None for a relational table, which isn't scanned for it."""
    if target.jdbc_url is not None:
        return None
    return read_target(spark, target).count() if exists(spark, target) else 0


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and a function that makes its path objects."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return paths(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), paths


def write_overwrite(spark: SparkSession, batch: DataFrame, target: Target,
                    keep_definition: bool = True) -> LoadReport:
    """Truncate and load. An empty batch leaves the target untouched.

    With ``keep_definition`` the batch is cast to the existing target's columns and
    types, so the target keeps its definition.

    A table of files is written once, to a new folder beside the target, which then takes the target's
    place by renaming: a batch that fails half-way leaves the target as it was. The version before stays
    as ``<target>.replaced-<id>`` for whoever keeps or clears old versions. A batch for a relational table
    is computed into the shared folder first and copied from there.
    """
    before = _rows(spark, target)
    if target.jdbc_url is not None:
        with scratch(spark, "batch") as keep:
            ready = keep(batch)
            n = ready.count()
            if n:
                _save(ready, target, "overwrite")
        return LoadReport(target.name, "overwrite", before, n, n or before)
    there = exists(spark, target)
    if keep_definition and there:
        batch = conform_to(batch, read_target(spark, target).schema)
    run, place = uuid.uuid4().hex[:12], target.path.rstrip("/")
    files, path = _files(spark, place)
    n = 0
    try:
        observed, written = _observed(batch, "written")
        _save(observed, replace(target, path=f"{place}.new-{run}"), "error")
        n = _count(written)
    finally:
        if not n:
            files.delete(path(f"{place}.new-{run}"), True)
    if not n:
        return LoadReport(target.name, "overwrite", before, 0, before)
    moves = [(place, f"{place}.replaced-{run}")] if files.exists(path(place)) else []
    for source, goal in [*moves, (f"{place}.new-{run}", place)]:
        if not files.rename(path(source), path(goal)):
            raise OSError(f"could not rename {source} to {goal}")
    return LoadReport(target.name, "overwrite", before, n, n)


def write_append(spark: SparkSession, batch: DataFrame, target: Target) -> LoadReport:
    """Append every batch row to the target."""
    before = _rows(spark, target)
    if target.jdbc_url is None and exists(spark, target):
        batch = conform_to(batch, read_target(spark, target).schema)
    batch, written = _observed(batch, "written")
    _save(batch, target, "append")
    n = _count(written)
    return LoadReport(target.name, "append", before, n, None if before is None else before + n)


def upsert_rows(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row. A NULL in a key equals NULL.

    A set-based replace: a left-anti join drops the replaced rows; no key list ever
    reaches the driver. Without keys this is an append.
    """
    if not keys:
        return current.unionByName(batch)
    require_columns(current, keys, "key column")
    require_columns(batch, keys, "key column")
    batch_keys = batch.select(*[col(k).alias(f"__key_{i}") for i, k in enumerate(keys)])
    same = reduce(and_, [col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)])
    return current.join(batch_keys, same, "left_anti").unionByName(conform_to(batch, current.schema))


def write_new_version(current: DataFrame, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
                      version: Target, mode: str) -> LoadReport:
    """Write what ``combine`` makes of the current rows and a batch, counting all three on the way."""
    current, before = _observed(current, "before")
    batch, written = _observed(batch, "written")
    result, after = _observed(combine(current, batch), "after")
    _save(result, version, "overwrite")
    return LoadReport(version.name, mode, _count(before), _count(written), _count(after))


def write_upsert(spark: SparkSession, current: DataFrame, batch: DataFrame, keys: Sequence[str],
                 new_version: Target) -> LoadReport:
    """Upsert as one new table version written to ``new_version``.

    ``current`` is the target as read now; it is not rewritten in place, so the load is
    atomic at the level of versions and a rerun with the same batch gives the same
    rows. Counts come from the load itself: rows read from the current version, batch
    rows and rows written.
    """
    return write_new_version(current, batch, lambda old, new: upsert_rows(old, new, keys), new_version, "upsert")


def merge_rows(current: DataFrame, batch: DataFrame, keys: Sequence[str], update_columns: Sequence[str],
               order_by: Sequence[str]) -> DataFrame:
    """Merge: matched target rows take ``update_columns`` from the batch, others survive.

    For each key the batch row used is the first by ``order_by`` (column names, each
    descending; the latest first). Its values overwrite, NULLs included. Batch rows
    whose key has no target row are all inserted unchanged.
    """
    require_columns(batch, list(keys) + list(update_columns) + list(order_by))
    require_columns(current, list(keys) + list(update_columns))
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*[col(c).desc() for c in order_by])
    chosen = (batch.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
              .select(*[col(k) for k in keys], F.lit(True).alias("__matched"),
                      *[col(c).alias(f"__new_{c}") for c in update_columns]))
    joined = current.join(chosen, on=list(keys), how="left")
    out = []
    for name in current.columns:
        if name in update_columns:
            out.append(F.when(F.col("__matched"), F.col(f"`__new_{name}`")).otherwise(col(name)).alias(name))
        else:
            out.append(col(name))
    updated = joined.select(*out)
    current_keys = current.select(*[col(k) for k in keys])
    inserted = batch.join(current_keys, on=list(keys), how="left_anti")
    return updated.unionByName(conform_to(inserted, current.schema))


def write_merge(spark: SparkSession, current: DataFrame, batch: DataFrame, keys: Sequence[str],
                update_columns: Sequence[str], order_by: Sequence[str], new_version: Target) -> LoadReport:
    """Merge written as one new table version, with counts observed during the load."""
    return write_new_version(current, batch, lambda old, new: merge_rows(old, new, keys, update_columns, order_by), new_version, "merge")


GRAINS = ("day", "week", "month")


def partition_value(ts_col: str, grain: str):
    """The folder value of an instant at a grain, in UTC.

    day ``yyyyMMdd``; week: ISO week-year and two-digit ISO week (``202401``); month
    ``yyyyMM``.
    """
    from steward.columns import format_utc, utc_date

    if grain == "day":
        return format_utc(ts_col, "yyyyMMdd")
    if grain == "month":
        return format_utc(ts_col, "yyyyMM")
    if grain == "week":
        d = utc_date(ts_col)
        week_year = F.extract(F.lit("YEAROFWEEK"), d)
        return F.when(d.isNotNull(), F.format_string("%04d%02d", week_year, F.weekofyear(d)))
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def write_partitioned(df: DataFrame, path: str, time_col: str, grain: str = "day",
                      partition_col: str | None = None, fmt: str = "parquet") -> None:
    """Lay a table out in one folder per day, ISO week or month of ``time_col``.

    Rows with a NULL time go to the default (NULL) partition. Readers filtering on the
    partition column read only the matching folders.

    Rows are range-partitioned on (folder, time, hash of the row) before writing. Each task then holds
    a contiguous stretch of time and writes one file for each of the few folders it
    covers, so the number of files stays near the number of tasks plus folders
    whatever the input order, and a busy day is split over several tasks instead of
    landing in one.
    """
    require_columns(df, [time_col])
    name = partition_col or grain
    (df.withColumn(name, partition_value(time_col, grain))
       .repartitionByRange(F.col(name), col(time_col), F.xxhash64(*[col(c) for c in df.columns]))
       .write.mode("overwrite").partitionBy(name).format(fmt).save(path))


def audit_frame(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    """One row per load: table, mode, rows before, rows written, rows after."""
    rows = [(r.table_name, r.load_mode, r.rows_before, r.rows_written, r.rows_after) for r in reports]
    schema = "table_name string, load_mode string, rows_before bigint, rows_written bigint, rows_after bigint"
    return spark.createDataFrame(rows, schema)


def exists(spark: SparkSession, target: Target) -> bool:
    try:
        read_target(spark, target).schema
        return True
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def write_documents_overwrite(df: DataFrame, path_or_collection: str, fmt: str = "json",
                              options: Mapping[str, str] | None = None) -> None:
    """Overwrite a document collection with nested rows (lists of documents stay nested).

    ``fmt`` is ``json`` or ``parquet`` for a folder, or a connector name such as
    ``mongodb`` whose options name the collection. JSON keeps microseconds in
    timestamps and leaves NULL fields out, so a declared schema reads them back as NULL.
    """
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        w = w.option("timestampFormat", TIMESTAMP_FORMAT)
    for key, value in (options or {}).items():
        w = w.option(key, value)
    if fmt in ("json", "parquet", "orc"):
        w.save(path_or_collection)
    else:
        w.save()


def write_batches(batch: DataFrame, target: Target, batch_column: str) -> None:
    """Load whole batches: each one replaces what the target holds of it, and other batches stay.

    The target has one folder per value of ``batch_column``, so loading a batch again changes nothing and
    rewrites that folder alone. A batch without any row leaves its folder as it was. Rows are spread over
    tasks by batch, large batches over several.
    """
    require_columns(batch, [batch_column])
    spread = batch.repartitionByRange(col(batch_column), F.xxhash64(*[col(c) for c in batch.columns]))
    _writer(spread, target, "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_column).save(target.path)


def upsert_statements(target_table: str, staging_table: str, keys: Sequence[str], columns: Sequence[str],
                      quote: Callable[[str], str], nullable: Collection[str] = ()) -> list[str]:
    """SQL that deletes target rows whose key is in the staging table, then inserts the staging rows.

    ``quote`` puts names in the database's own quotes. In a key column that is ``nullable``, NULL equals
    NULL; others are compared plainly, so that an index on them is used.
    """
    if not keys:
        raise ValueError("an upsert needs key columns")

    def same(k: str) -> str:
        new, old = f"{staging_table}.{quote(k)}", f"{target_table}.{quote(k)}"
        return f"({new} = {old} OR ({new} IS NULL AND {old} IS NULL))" if k in nullable else f"{new} = {old}"

    cols = ", ".join(map(quote, columns))
    return [f"DELETE FROM {target_table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {' AND '.join(map(same, keys))})",
            f"INSERT INTO {target_table} ({cols}) SELECT {cols} FROM {staging_table}"]


@contextmanager
def _connection(spark: SparkSession, target: Target):
    """A database connection of the driver, opened as Spark's own JDBC source opens its."""
    jvm = spark._jvm
    options = jvm.PythonUtils.toScalaMap(jvm.java.util.HashMap({**target.options, "url": target.jdbc_url, "dbtable": target.jdbc_table}))
    jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(options)
    connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.jdbc_url).createConnectionFactory(jdbc).apply(-1)
    try:
        yield connection
    finally:
        connection.close()


def _column_facts(connection, table: str) -> tuple[dict[str, str], set[str]]:
    """Text columns of a table with their type and length, and the columns that may be NULL."""
    statement = connection.createStatement()
    try:
        facts = statement.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0").getMetaData()
        numbers = range(1, facts.getColumnCount() + 1)
        return ({facts.getColumnName(i): f"VARCHAR({facts.getPrecision(i)})" for i in numbers
                 if facts.getColumnTypeName(i).upper() in ("CHAR", "VARCHAR") and facts.getPrecision(i) > 0},
                {facts.getColumnName(i) for i in numbers if facts.isNullable(i) != 0})
    finally:
        statement.close()


def write_upsert_jdbc(spark: SparkSession, batch: DataFrame, target: Target, keys: Sequence[str]) -> LoadReport:
    """Upsert into a relational table that exists, in one transaction. A rerun with the same batch changes nothing.

    Spark writes the batch to a new staging table beside the target, in parallel. One transaction of the
    database then deletes the target rows whose key is staged, inserts the staged rows and counts both; if
    it fails, the target stays as it was. The staging table goes in either case. No row passes through
    the driver. Names are quoted as the database wants them (MySQL: backticks).
    """
    if target.jdbc_url is None:
        raise ValueError("write_upsert_jdbc needs a JDBC target")
    require_columns(batch, keys, "key column")
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.jdbc_url).quoteIdentifier
    staging = replace(target, jdbc_table=f"{target.jdbc_table}_{uuid.uuid4().hex[:12]}")
    with _connection(spark, target) as connection:
        texts, nullable = _column_facts(connection, target.jdbc_table)
        statement = connection.createStatement()
        observed, written = _observed(batch, "written")
        types = ", ".join(f"{quote_name(c)} {t}" for c, t in texts.items() if c in batch.columns)
        try:
            _save(observed, replace(staging, options={**target.options, **({"createTableColumnTypes": types} if types else {})}), "error")
            connection.setAutoCommit(False)
            rows = statement.executeQuery(f"SELECT COUNT(*) FROM {target.jdbc_table}")
            rows.next()
            before = rows.getLong(1)
            rows.close()
            deleted, inserted = [statement.executeUpdate(sql) for sql in upsert_statements(
                target.jdbc_table, staging.jdbc_table, keys, batch.columns, quote, nullable)]
            connection.commit()
        except BaseException:
            if not connection.getAutoCommit():
                connection.rollback()
            raise
        finally:
            connection.setAutoCommit(True)
            if _has_table(statement, staging.jdbc_table):
                statement.executeUpdate(f"DROP TABLE {staging.jdbc_table}")
            statement.close()
    return LoadReport(target.name, "upsert", before, _count(written), before - deleted + inserted)


def _has_table(statement, table: str) -> bool:
    try:
        statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
        return True
    except Py4JJavaError:
        return False
