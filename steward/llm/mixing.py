"""Mix sources to target weights: histograms of hashes give thresholds, so nothing is sorted.

A source's target is a share of all words by its weight. A source smaller than its target is taken
whole as often as fits; the rest is the documents whose hash lies under a threshold. To find it,
words are summed by source and leading bits of the hash. The bucket in which the sum passes the
rest is summed again by the next bits, and only that one. The decision on a document depends on
its id, the totals and the parameters alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steward.session import shared_dir

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that each histogram splits by: at most 4,096 sums per source.
BITS = 12


def share_out(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Target of each source: its weight's share of all words, at most ``most`` times its size.

    ``weights`` go to the sources by code point, NULL last, and repeat. What a source can't take is
    shared among the others by weight until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), order
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def _boundaries(docs: DataFrame, rest: dict[str | None, float]) -> dict[str | None, tuple[int, int, int]]:
    """Per source the bucket in which the running sum of sizes passes ``rest``: (bucket, sum before it, its sum)."""
    budgets = docs.sparkSession.createDataFrame(list(rest.items()), "budget_source string, budget double")
    sums = docs.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    running = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
    rows = (running.join(budgets, F.col("source").eqNullSafe(F.col("budget_source")))
            .where("upto > budget").groupBy("source").agg(F.min(F.struct("bucket", "upto", "size")).alias("at")).collect())
    return {r.source: (r["at"].bucket, r["at"].upto - r["at"].size, r["at"].size) for r in rows}


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document: ``(doc_id, size, source_size, target, copies)``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``size`` is the number of words, 0 for a NULL
    text; NULL is a source of its own; ``copies`` is 0 to ``most``. Rows with one id get one decision.
    The driver holds one number per source, never rows of documents.
    """
    shared_dir(docs.sparkSession)
    spot = F.xxhash64("doc_id")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.shiftrightunsigned(spot, 64 - 2 * BITS).alias("spot")).checkpoint()
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_out(sizes, weights, most)
    whole = {s: int(t // sizes[s]) if sizes[s] else 0 for s, t in targets.items()}
    rest = {s: t - whole[s] * sizes[s] for s, t in targets.items()}
    rules = []
    if sizes:
        first = _boundaries(sized.withColumn("bucket", F.shiftright("spot", BITS)), rest)
        inside = docs.sparkSession.createDataFrame([(s, b) for s, (b, _, _) in first.items()], "at_source string, at_bucket long")
        refined = sized.join(inside, F.col("source").eqNullSafe(F.col("at_source")) & (F.shiftright("spot", BITS) == F.col("at_bucket")))
        second = _boundaries(refined.withColumn("bucket", F.col("spot")), {s: rest[s] - before for s, (_, before, _) in first.items()})
        for s in sizes:
            spot_, before, size = second.get(s, (0, 0, 0))
            nearer = s in second and rest[s] - first[s][1] - before > size / 2
            rules.append((s, sizes[s], targets[s], whole[s], spot_ + nearer))
    rules = docs.sparkSession.createDataFrame(rules, "rule_source string, source_size long, target double, whole int, below long")
    return (sized.join(rules, F.col("source").eqNullSafe(F.col("rule_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") + (F.col("spot") < F.col("below")).cast("int")).alias("copies")))
