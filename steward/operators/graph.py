"""Connected components of a link table, by randomised contraction.

In each round every node moves to its first neighbour (or itself), and links between nodes
that moved together disappear. First means smallest in even rounds, which settles groups
round a common smallest node at once, and least by the round's hash in odd ones. Those
remove a constant share of the nodes on average whatever the shape of the graph, so the
rounds grow with the logarithm of the number of nodes, also for long chains. Links and labels
stay in Spark and are written to the shared folder every round, so a lost executor
recomputes one round, not the whole history; only the result stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steward.session import fresh_path, scratch, settle


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that its links reach.

    ``links`` has columns ``left`` and ``right`` of one orderable type. Links with a NULL
    end and links from a node to itself are ignored; repeated links count once. Returns
    ``(node, component)`` with one row per node that has a link to another node.
    """
    spark = links.sparkSession
    ends = links.select("left", "right").where(F.col("left") != F.col("right"))
    with scratch(spark, "contraction") as keep:
        edges = keep(ends.union(ends.select("right", "left")).distinct())
        moves: list[DataFrame] = []
        while not edges.isEmpty():
            turn = len(moves)
            ranked = {side: F.struct((F.xxhash64(side, F.lit(turn)) if turn % 2 else F.lit(0)).alias("rank"),
                                     F.col(side).alias("node")) for side in ("left", "right")}
            move = keep(edges.groupBy("left").agg(F.min(ranked["right"]).alias("least"))
                        .select(F.col("left").alias("node"), F.least("least", ranked["left"])["node"].alias("target")))
            moves.append(move)
            edges = keep(edges.join(move.select(F.col("node").alias("left"), F.col("target").alias("to_left")), "left")
                         .join(move.select(F.col("node").alias("right"), F.col("target").alias("to_right")), "right")
                         .where(F.col("to_left") != F.col("to_right"))
                         .select(F.col("to_left").alias("left"), F.col("to_right").alias("right")).distinct())
        if not moves:
            return spark.createDataFrame([], edges.select(F.col("left").alias("node"), F.col("left").alias("component")).schema)
        labels = moves[0]
        for move in moves[1:]:
            step = move.select(F.col("node").alias("target"), F.col("target").alias("next"))
            labels = labels.join(step, "target", "left").select("node", F.coalesce("next", "target").alias("target"))
        labels = keep(labels)
        least = labels.groupBy("target").agg(F.min("node").alias("component"))
        return settle(labels.join(least, "target").select("node", "component"), fresh_path(spark, "components"))


def bipartite_components(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every left node (and every linked right node) with the smallest left node of its component.

    ``links`` has columns ``left`` and ``right`` (one row per link, NULL-free);
    ``nodes`` has column ``left`` and lists every left node, linked or not. Returns
    ``(left_labels[left, label], right_labels[right, label])``.
    """
    def node(side: int, value: str):
        return F.struct(F.lit(side).alias("side"), F.col(value).alias("value"))

    labels = connected_components(links.select(node(0, "left").alias("left"), node(1, "right").alias("right")))
    labels = labels.select("node.side", "node.value", F.col("component.value").alias("label"))
    left = labels.where("side = 0").select(F.col("value").alias("left"), "label")
    right = labels.where("side = 1").select(F.col("value").alias("right"), "label")
    return (nodes.select("left").distinct().join(left, "left", "left")
            .select("left", F.coalesce("label", "left").alias("label"))), right
