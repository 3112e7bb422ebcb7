"""Compress vectors into one short code per part, with codebooks fitted to all of them.

Every part of a vector is replaced by the nearest entry of that part's codebook; each round assigns
all parts, then moves every entry to the mean of its own. Most distances needn't be computed again:
for each group of entries a vector remembers how near the group came and in which round that was
measured. All earlier codebooks are kept, so the bound shrinks only by how far the group's entries
really are from where they stood then, not by the sum of their moves since. Only groups whose bound
no longer rules them out are scanned, exactly.

Vectors stay in Spark. A round writes them with their codes and bounds to the shared folder and drops
the round before; the driver sees sums per entry only.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steward.llm.integer_vectors import integer_vectors, matrix
from steward.session import fresh_path, scratch, settle

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Entries that share one bound.
GROUP = 32
ROWS_AT_ONCE = 8192
#: More than rounding can add to a distance.
SLACK = 1e-6


def assign(points: np.ndarray, own: np.ndarray, bound: np.ndarray, stamp: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Nearest entry of each point in the last codebook of ``history``, ties to the lower index; returns squared distances.

    ``own`` (the entry before), ``bound`` (least distance to the other entries of each group) and ``stamp``
    (the codebook that a bound was measured against) are brought up to date in place.
    """
    now, turn = history[-1], len(history) - 1
    starts = np.arange(0, len(now), GROUP)
    every = np.arange(len(points))
    moved = np.maximum.reduceat(np.sqrt(((now - history) ** 2).sum(2)), starts, axis=1)
    before = own.copy()
    far = ((points - now[own]) ** 2).sum(1)
    scan = bound - moved[stamp, np.arange(len(starts))] <= np.sqrt(far)[:, None] + SLACK
    scanned = []
    for group, start in enumerate(starts):
        rows = np.flatnonzero(scan[:, group])
        entries = now[start:start + GROUP]
        apart = (points[rows] ** 2).sum(1)[:, None] - 2 * points[rows] @ entries.T + (entries ** 2).sum(1)
        first = apart.argmin(1)
        least = apart[np.arange(len(rows)), first]
        apart[np.arange(len(rows)), first] = np.inf
        scanned.append((group, rows, first + start, least, apart.min(1)))
        nearer = (least < far[rows]) | ((least == far[rows]) & (first + start < own[rows]))
        own[rows[nearer]], far[rows[nearer]] = first[nearer] + start, least[nearer]
    left = np.flatnonzero((own != before) & ~scan[every, before // GROUP])  # the entry left counts for its group again
    group, entry = before[left] // GROUP, before[left]
    there = np.sqrt(((points[left] - history[stamp[left, group], entry]) ** 2).sum(1))
    bound[left, group] = np.minimum(bound[left, group], there)
    for group, rows, first, least, second in scanned:
        bound[rows, group] = np.sqrt(np.where(own[rows] == first, second, least))
        stamp[rows, group] = turn
    return far


def _assigned(rows: DataFrame, size: int, histories: np.ndarray) -> DataFrame:
    """``rows`` with ``codes``, ``bounds`` and ``stamps`` as of the last codebooks, and the squared ``error`` of the codes.

    ``histories`` has the shape (parts, rounds so far, entries, components of a part).
    """
    parts, _, entries, _ = histories.shape
    groups = -(-entries // GROUP)
    sent = rows.sparkSession.sparkContext.broadcast(histories)

    def state(batch: pa.RecordBatch, column: str, kind: type, each: int) -> np.ndarray:
        if column not in batch.schema.names:
            return np.zeros((batch.num_rows, parts, each), kind)
        return np.frombuffer(b"".join(batch.column(column).to_pylist()), kind).reshape(-1, parts, each).copy()

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                points = np.split(matrix(batch.column("point"), size), parts, axis=1)
                codes, bounds, stamps = state(batch, "codes", np.uint8, 1), state(batch, "bounds", np.float64, groups), state(batch, "stamps", np.uint8, groups)
                error = np.zeros(batch.num_rows)
                for p in range(parts):
                    own = codes[:, p, 0].astype(np.int64)
                    error += assign(points[p], own, bounds[:, p], stamps[:, p], sent.value[p])
                    codes[:, p, 0] = own
                yield pa.RecordBatch.from_pydict({
                    **{c: batch.column(c) for c in ("vec_id", "label", "point")}, "error": error.astype(np.int64),
                    **{name: [row.tobytes() for row in made] for name, made in (("codes", codes), ("bounds", bounds), ("stamps", stamps))}})

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label", "point"))
    return rows.mapInArrow(run, f"{kinds}, error long, codes binary, bounds binary, stamps binary")


def _moved(coded: DataFrame, size: int, books: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def run(batches):
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            for p, points in enumerate(np.split(matrix(batch.column("point"), size), parts, axis=1)):
                count[p] += np.bincount(codes[:, p], minlength=entries)
                for i in range(width):
                    total[p, :, i] += np.bincount(codes[:, p], points[:, i], minlength=entries).astype(np.int64)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": count[part, entry],
                                          "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    sums = coded.select("point", "codes").mapInArrow(run, "part int, entry int, n long, total array<long>")
    books = books.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect():
        books[row[0], row[1]] = np.array(row[3:], np.int64) // row[2]
    return books


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, ``(vec_id, label, codes, error)``, and the codebooks: one matrix of entries per part.

    Components count as whole numbers, ``scale`` times their value rounded down. The codebooks start as the
    parts of the ``entries`` (256 at most) smallest ``vec_id``; an entry that no part is nearest to stays.
    ``codes`` has one byte per part, ``error`` is the squared distance to what the codes stand for. Vectors
    that are NULL or hold a NULL or non-finite component are left out; shorter ones are filled up with
    zeros. Rows that repeat a ``vec_id`` each count and each get their codes. No vector, no codebook entry.
    """
    spark = vectors.sparkSession
    rows, size = integer_vectors(vectors.select("vec_id", "label", "embedding"), scale, parts)
    first = rows.orderBy("vec_id", "point").limit(entries).select("point").toArrow()
    books = np.stack(np.split(matrix(first.column(0), size), parts, axis=1)).astype(np.int64)
    if not first.num_rows:
        return rows.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), books
    histories, coded = books[:, None], rows
    with ExitStack() as newest:
        for _ in range(rounds):
            following = ExitStack()
            coded = following.enter_context(scratch(spark, "vector-codes"))(_assigned(coded, size, histories.astype(np.float64)))
            newest.pop_all().close()
            newest.push(following)
            histories = np.concatenate([histories, _moved(coded, size, histories[:, -1])[:, None]], axis=1)
        last = _assigned(coded, size, histories.astype(np.float64)).select("vec_id", "label", "codes", "error")
        return settle(last, fresh_path(spark, "vector-codes")), histories[:, -1]
