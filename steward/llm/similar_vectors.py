"""Near-duplicate vectors by product quantisation: short codes rule pairs out, exact cosines decide the rest.

A sample gives coarse centres and, for what remains after subtracting the nearest centre, a small
codebook per subspace. Every vector lies in its centre's list as one code per subspace and as the
error that the codes make. Vectors are compared with their own list and with every other list that
can hold a neighbour. For a query, a table of its distances to all codes turns each comparison into
a few look-ups; a pair is dropped only if the distance exceeds the limit by more than the stored
error. All bounds are exact, so no neighbour is lost.

Equal vectors are one class from the start. Lists are dealt into blocks of bounded size, and a pair
of blocks returns counts and one link per vector, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steward.operators.graph import connected_components
from steward.session import shared_dir

COSINE = 0.93
SAMPLE = 8192
SUBSPACES = 8
CODES = 64
BLOCK = 512
QUERIES_AT_ONCE = 256


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest centre, and its squared distances to all."""
    far = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
    return far.argmin(1), far


def k_means(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centres of some points; the same for the same points."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)[0]
        count = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


class Quantiser:
    """Coarse centres and codebooks for unit vectors, learned from a sample."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = k_means(sample, lists)
        rest = sample - self.centres[_nearest(sample, self.centres)[0]]
        self.books = [k_means(part, CODES) for part in np.split(rest, SUBSPACES, axis=1)]
        self.apart = np.sqrt(np.maximum(_nearest(self.centres, self.centres)[1], 1e-12))

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and error of each vector, and its least possible distance to members of every list."""
        own, far = _nearest(points, self.centres)
        rest = np.split(points - self.centres[own], SUBSPACES, axis=1)
        codes = np.stack([_nearest(part, book)[0] for part, book in zip(rest, self.books)], axis=1)
        error = np.sqrt(sum(((part - book[c]) ** 2).sum(1) for part, book, c in zip(rest, self.books, codes.T)))
        away = (far - far[np.arange(len(own)), own][:, None]) / (2 * self.apart[own])
        return own, codes.astype(np.uint8), error, away

    def distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each query to each coded member of one list, by table look-up."""
        parts = np.split(queries - self.centres[centre], SUBSPACES, axis=1)
        total = sum(_nearest(part, book)[1][:, c] for part, book, c in zip(parts, self.books, codes.T))
        return np.sqrt(np.maximum(total, 0))


def _units(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of length 1 from lists of numbers, padded with zeros to ``size``."""
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        v = v.values.to_numpy(zero_copy_only=False)
        row[:len(v)] = v
    return out / np.linalg.norm(out, axis=1)[:, None]


def _least_labels(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Least id that links reach from each position; links are pairs of positions."""
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        if (label == before).all():
            return label


def _compare(table: pa.Table, quantiser: Quantiser, size: int, cosine: float) -> pa.Table:
    """Link counts and a common neighbour for the vectors of one pair of blocks.

    Rows with role 0 are members of the list's block, those with role 1 are queries. A query from
    the same block (``inner``) meets only members with a greater id.
    """
    role = table.column("role").to_numpy()
    member, query = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
    empty = pa.table({"vec_id": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "leader": pa.array([], pa.int64())})
    if not len(member) or not len(query):
        return empty
    ids, weight, inner = (table.column(c).to_numpy() for c in ("first", "copies", "inner"))
    units = _units(table.column("embedding").combine_chunks(), size)
    centre = table.column("list")[0].as_py()
    codes = np.frombuffer(b"".join(table.column("codes").take(pa.array(member)).to_pylist()), np.uint8).reshape(-1, SUBSPACES)
    reach = math.sqrt(2 - 2 * cosine) + table.column("error").to_numpy()[member] + 1e-6
    left, right = [], []
    for start in range(0, len(query), QUERIES_AT_ONCE):
        some = query[start:start + QUERIES_AT_ONCE]
        near = quantiser.distances(units[some], centre, codes) <= reach
        near &= ~inner[some][:, None].astype(bool) | (ids[some][:, None] < ids[member])
        q, m = np.nonzero(near)
        exact = np.einsum("ij,ij->i", units[some[q]], units[member[m]]) >= cosine
        left.append(some[q[exact]])
        right.append(member[m[exact]])
    left, right = np.concatenate(left), np.concatenate(right)
    if not len(left):
        return empty
    links = np.bincount(left, weight[right], len(ids)) + np.bincount(right, weight[left], len(ids))
    linked = np.flatnonzero(links)
    return pa.table({"vec_id": ids[linked], "n_links": links[linked].astype(np.int64), "leader": _least_labels(left, right, ids)[linked]})


def group_similar_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """Links and component of every vector: ``(vec_id, n_links, component_id)``.

    ``vectors`` needs ``vec_id``, unique, ``embedding`` and ``label``. Vectors link if their labels are
    equal and not NULL and their cosine is at least ``cosine``. ``n_links`` counts the other vectors
    linked directly; ``component_id`` is the smallest ``vec_id`` that links reach. A vector that is
    NULL or zero, or holds NULL or non-finite numbers, links with none, nor do vectors of different
    length. ``sample`` vectors at most teach the quantiser; the result doesn't depend on them.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    inf = F.lit(float("inf"))
    number = lambda v: v.isNotNull() & (F.abs(v) < inf)
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", number)
              & F.exists("embedding", lambda v: v != 0))
    rows = vectors.select("vec_id", "label", "embedding").where(usable)
    classes = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    count, size = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    every = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not count:
        return every
    size = -(-size // SUBSPACES) * SUBSPACES
    learn = classes.orderBy(F.xxhash64("first")).limit(sample).select("embedding").toArrow()
    made = spark.sparkContext.broadcast(Quantiser(_units(learn.column(0).combine_chunks(), size), max(1, round(math.sqrt(count) / 16))))
    reach = math.sqrt(2 - 2 * cosine) + 1e-6

    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                own, codes, error, away = made.value.encode(_units(batch.column("embedding"), size))
                after = np.arange(away.shape[1]) > own[:, None]  # of two lists, members of the first visit the second
                yield pa.RecordBatch.from_pydict({
                    **{c: batch.column(c) for c in batch.schema.names}, "list": own.astype(np.int32),
                    "codes": [c.tobytes() for c in codes], "error": error,
                    "visits": pa.array([np.flatnonzero(v).astype(np.int32) for v in (away <= reach) & after], pa.list_(pa.int32()))})

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    coded = classes.mapInArrow(encode, f"{kinds}, list int, codes binary, error double, visits array<int>")
    coded = coded.withColumn("width", F.size("embedding")).checkpoint()
    place = ["label", "width", "list"]
    blocks = lambda rows, name: rows.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    asking = coded.withColumn("home", F.col("list")).withColumn("list", F.explode(F.concat("visits", F.array("list"))))
    cut = blocks(coded, "members").join(blocks(asking, "queries"), place).checkpoint()
    kept = [*place, "first", "copies", "embedding"]
    own_block = F.pmod(F.xxhash64("first"), F.col("members")).cast("int")
    members = (coded.join(cut, place)
               .select(*kept, "codes", "error", F.lit(0).alias("role"), F.lit(0).alias("inner"), own_block.alias("block"),
                       F.explode(F.sequence(F.lit(0), F.col("queries") - 1)).alias("part")))
    queries = (asking.join(cut, place).withColumn("own", F.when(F.col("home") == F.col("list"), own_block))
               .select(*kept, F.lit(None).cast("binary").alias("codes"), F.lit(0.0).alias("error"), F.lit(1).alias("role"), "own",
                       F.explode(F.sequence(F.coalesce("own", F.lit(0)), F.col("members") - 1)).alias("block"),
                       F.pmod(F.xxhash64("first", F.lit(1)), F.col("queries")).cast("int").alias("part"))
               .withColumn("inner", F.coalesce((F.col("own") == F.col("block")).cast("int"), F.lit(0))).drop("own"))
    found = (members.unionByName(queries).groupBy(*place, "block", "part")
             .applyInArrow(lambda t: _compare(t, made.value, size, cosine), "vec_id long, n_links long, leader long")).checkpoint()
    components = connected_components(found.select(F.col("vec_id").alias("left"), F.col("leader").alias("right")))
    totals = (classes.select("label", "embedding", "first", "copies")
              .join(found.groupBy("vec_id").agg(F.sum("n_links").alias("others")).withColumnRenamed("vec_id", "first"), "first", "left")
              .join(components.withColumnRenamed("node", "first"), "first", "left")
              .select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "first").alias("component")))
    placed = rows.join(totals, ["label", "embedding"]).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    return placed.union(vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
