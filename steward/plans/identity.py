"""Car identity: plates that belong to one physical car, linked through shared VINs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.operators.graph import bipartite_components
from steward.sources.readers import read_table


def _normal(c: str):
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def car_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plates connected through any chain of plate–VIN links in either register.

    Plates and VINs are trimmed and upper-cased. Every plate with a non-empty value
    gets a row: the smallest plate of its cluster, the plates in the cluster and the
    VINs in it (0 for a plate with no link).
    """
    pairs = None
    for table in ("coach_cars", "car_filings"):
        t = read_table(spark, data_dir, table).select(_normal("car_license").alias("left"), _normal("vin").alias("right"))
        pairs = t if pairs is None else pairs.unionByName(t)
    plates = pairs.where(F.col("left").isNotNull() & (F.col("left") != "")).select("left")
    links = pairs.where(F.col("left").isNotNull() & (F.col("left") != "")
                        & F.col("right").isNotNull() & (F.col("right") != ""))
    plate_labels, vin_labels = bipartite_components(links, plates)
    plate_counts = plate_labels.groupBy("label").agg(F.count(F.lit(1)).alias("plates"))
    vin_counts = vin_labels.groupBy("label").agg(F.count(F.lit(1)).alias("vins"))
    return (plate_labels.join(plate_counts, "label").join(vin_counts, "label", "left")
            .select(F.col("left").alias("plate"), F.col("label").alias("cluster_plate"), "plates",
                    F.coalesce("vins", F.lit(0)).cast("bigint").alias("vins")))
