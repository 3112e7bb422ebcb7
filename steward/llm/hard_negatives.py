"""Find hard negatives: rows of another label that score close to, but clearly under, an anchor's positives.

Every anchor meets every row, in tiles of bounded size. Most scores are never computed: a vector is
summed up by the mean and the deviation of each of its segments, and the products of the means, plus
or minus those of the deviations, hold the score between two limits. Pairs that the limits don't rule
out are looked at again with more and shorter segments, and what is left is scored exactly. As better
rows turn up, less can still enter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steward.llm.integer_vectors import integer_vectors, matrix
from steward.session import shared_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Least and greatest score of a negative, in percent of the positive's.
RANGE_PERCENT = (30, 90)
#: Components in a segment, from coarse to fine.
SEGMENTS = (64, 16, 4)
#: Numbers in one side of a tile.
TILE_NUMBERS = 1 << 22
ANCHORS_AT_ONCE = 512
ROWS_AT_ONCE = 4096
#: Pairs are scored one by one if fewer than this share is left, else all at once.
FEW = 0.05
FOUND = ("anchor_id", "slot", "vec_id", "score")


class Vectors:
    """Points with the means and deviations of their segments, weighted so that plain products give the limits."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.longest = np.sqrt((points ** 2).sum(1).max(initial=0))
        self.levels = []
        for length in SEGMENTS:
            cut = np.pad(points, ((0, 0), (0, -points.shape[1] % length))).reshape(len(points), -1, length)
            self.levels.append((cut.mean(2) * np.sqrt(length), cut.std(2) * np.sqrt(length)))


def _scores(anchors: Vectors, rows: Vectors, some: slice, few: slice, open_pairs: np.ndarray, floor: np.ndarray,
            ceiling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and exact score of all open pairs that may score between the anchor's floor and ceiling."""
    slack = 1 + 1e-9 * anchors.longest * rows.longest
    for (mean, spread), (other_mean, other_spread) in zip(anchors.levels, rows.levels):
        column = np.flatnonzero(open_pairs.any(0))
        middle = mean[some] @ other_mean[few][column].T
        around = spread[some] @ other_spread[few][column].T + slack
        open_pairs[:, column] &= (middle + around >= floor[:, None]) & (middle - around <= ceiling[:, None])
    anchor, row = np.nonzero(open_pairs)
    left, right = anchors.points[some], rows.points[few]
    if len(anchor) < FEW * open_pairs.size:
        return anchor, row, np.einsum("ij,ij->i", left[anchor], right[row])
    return anchor, row, (left @ right.T)[anchor, row]


def _best(tile: pa.Table, size: int, wanted: int, same_label: bool) -> pa.Table:
    """The first ``wanted`` rows of the tile for each range of each anchor."""
    role, ids, labels = (tile.column(c).to_numpy() for c in ("role", "vec_id", "label"))
    member, asking = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
    if not len(member) or not len(asking):
        return pa.table({name: pa.array([], pa.int64()) for name in FOUND})
    points = matrix(tile.column("point"), size)
    rows, anchors = Vectors(points[member]), Vectors(points[asking])
    ranges = tile.column("ranges").take(pa.array(asking)).to_pylist()
    slots = max(map(len, ranges), default=0)
    low, high = np.full((len(asking), slots), np.inf), np.full((len(asking), slots), -np.inf)
    for i, own in enumerate(ranges):
        for k, limits in enumerate(own):
            low[i, k], high[i, k] = limits["low"], limits["high"]
    out = [np.zeros((0, 4), np.int64)]
    for begin in range(0, len(asking), ANCHORS_AT_ONCE):
        some = slice(begin, begin + ANCHORS_AT_ONCE)
        own, floor, ceiling = asking[some], low[some].copy(), high[some]
        best = [np.zeros((0, 3), np.int64) for _ in range(slots)]  # anchor, score, id
        start, step = 0, ROWS_AT_ONCE // 16
        while start < len(member) and slots:
            few = slice(start, start + step)
            start, step = start + step, min(2 * step, ROWS_AT_ONCE)
            alike = labels[own][:, None] == labels[member[few]]
            fit = (alike if same_label else ~alike) & (ids[own][:, None] != ids[member[few]])
            anchor, row, score = _scores(anchors, rows, some, few, fit, floor.min(1), ceiling.max(1))
            for k in range(slots):
                enter = (score >= floor[anchor, k]) & (score <= ceiling[anchor, k])
                if enter.any():
                    new = np.stack([anchor[enter], score[enter].astype(np.int64), ids[member[few][row[enter]]]], axis=1)
                    found = np.concatenate([best[k], new])
                    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
                    place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
                    best[k] = found[place < wanted]
                    last = found[place == wanted - 1]
                    floor[last[:, 0], k] = last[:, 1]
        out += [np.column_stack([ids[own][b[:, 0]], np.full(len(b), k), b[:, 2], b[:, 1]]) for k, b in enumerate(best)]
    return pa.table(dict(zip(FOUND, np.concatenate(out).T)))


def _search(rows: DataFrame, anchors: DataFrame, size: int, wanted: int, same_label: bool) -> DataFrame:
    """``(anchor_id, slot, vec_id, score, rank)``: the first ``wanted`` rows for each of an anchor's ``ranges`` of scores."""
    blocks = lambda df: -(-df.count() * max(size, 1) // TILE_NUMBERS) or 1
    row_blocks, anchor_blocks = blocks(rows), blocks(anchors)
    kept = [F.col("label").alias("zone") if same_label else F.lit(0).alias("zone"), "vec_id", "label", "point"]
    all_parts = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own_part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    member = rows.select(*kept, F.lit(None).cast(anchors.schema["ranges"].dataType).alias("ranges"), F.lit(0).alias("role"),
                         own_part(row_blocks).alias("row_block"), all_parts(anchor_blocks).alias("anchor_block"))
    asking = anchors.select(*kept, "ranges", F.lit(1).alias("role"),
                            all_parts(row_blocks).alias("row_block"), own_part(anchor_blocks).alias("anchor_block"))
    found = (member.unionByName(asking).groupBy("zone", "row_block", "anchor_block")
             .applyInArrow(lambda tile: _best(tile, size, wanted, same_label), ", ".join(f"{c} long" for c in FOUND)))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        range_percent: tuple[int, int] = RANGE_PERCENT, scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchor`` selects.

    A score is the inner product with the anchor, of components times ``scale`` rounded down; higher ones
    come first, equal ones by smaller ``vec_id``. An anchor's positives are its first ``positives`` other
    rows of the same label. Each gets the first ``negatives`` rows of other labels whose score lies within
    ``range_percent`` of the positive's. Rows take no part if label or vector is NULL or a component is NULL
    or not finite. Of rows that repeat a ``vec_id`` one counts, the least by label and components.
    """
    shared_dir(vectors.sparkSession)
    rows, size = integer_vectors(vectors.select("vec_id", "label", "embedding", anchor.alias("asks")).where("label is not null"), scale)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "point", "asks")).alias("row")).select("vec_id", "row.*").checkpoint()
    anchors = rows.where("asks")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = _search(rows, anchors.withColumn("ranges", everything), size, positives, same_label=True).checkpoint()
    least, most = range_percent
    limits = F.struct("rank", F.ceil(F.expr(f"({least} * score) / 100bd")).cast("double").alias("low"),
                      F.floor(F.expr(f"({most} * score) / 100bd")).cast("double").alias("high"))
    ranges = near.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(limits)), lambda r: F.struct(r["low"], r["high"])).alias("ranges"))
    asking = anchors.join(ranges.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    far = _search(rows, asking, size, negatives, same_label=False)
    pairs = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (far.select("anchor_id", "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(pairs, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
