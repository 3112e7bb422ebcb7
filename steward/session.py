"""Where jobs put the tables they write for themselves.

Jobs that materialise intermediate tables (sinks that are read back, lineage cuts,
saved models) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local folder on a cluster.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context). Only a
    local-mode session without one gets a fresh temporary folder; a cluster session
    without one is an error, since executors cannot see a driver's local disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="steward-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one table of one run."""
    return f"{shared_dir(spark)}/steward/{name}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back: later plans start from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes what a query has shuffled when the query ends, not when the driver next collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that settles tables in a new folder of their own, which goes when the block ends."""
    root, number = fresh_path(spark, name), itertools.count()
    try:
        yield lambda df: settle(df, f"{root}/{next(number)}")
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
