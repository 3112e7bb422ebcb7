"""Table readers.

A governance job names its inputs by store and table and may declare the columns it
needs. Narrowing happens in the plan (a ``select``), so Parquet and JDBC scans read
only those columns and filters added later still reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from steward.columns import col


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet dataset under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a Parquet table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return select_declared(df, columns) if columns else df


def select_declared(df: DataFrame, columns: Sequence[str | tuple[str, str | DataType]] | None) -> DataFrame:
    """Keep the declared columns in declared order.

    A declared column the source lacks becomes a typed NULL (give it as
    ``(name, type)``; a bare name defaults to string). An empty or missing list keeps
    every column.
    """
    if not columns:
        return df
    exprs = []
    for item in columns:
        name, dtype = (item, "string") if isinstance(item, str) else item
        if name in df.columns:
            exprs.append(col(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*exprs)


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, *, query: str | None = None,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan a relational table (or a query) over JDBC.

    Give ``partition_column`` with bounds and ``num_partitions`` to read in parallel
    ranges; without them the scan is one task, which does not scale.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned JDBC scan needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_documents(spark: SparkSession, path_or_collection: str, *, fmt: str = "json",
                   schema: StructType | str | None = None,
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a document collection with its nested schema.

    ``fmt`` is ``json`` or ``parquet`` for folders, or a connector name such as
    ``mongodb`` whose options name the collection. Declaring ``schema`` avoids an
    inference pass over the whole collection and pins nested types.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt in ("json", "parquet", "orc"):
        return reader.load(path_or_collection)
    return reader.load()


def read_shards(spark: SparkSession, shard_paths: Sequence[str], *, fmt: str = "parquet",
                schema: StructType | str | None = None) -> DataFrame:
    """Read a table split over several stores (one path per shard) as one table.

    Each shard is its own scan; ``unionByName`` concatenates them without a shuffle,
    keeping every row, copies included.
    """
    if not shard_paths:
        raise ValueError("no shard paths")
    frames = []
    for path in shard_paths:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        frames.append(reader.load(path))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
