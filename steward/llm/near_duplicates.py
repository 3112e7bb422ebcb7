"""Near-duplicate documents by HyperMinHash: compressed registers propose pairs, full sets confirm them.

A document is the set of its word shingles. Hashing deals the shingles into buckets; each bucket
keeps the least hash as the count of its leading zeros and a few bits after them. Bands of
registers that agree propose pairs, and the share of equal registers, corrected for those that
agree by chance, drops most false ones. The rest are decided on the full sets.

Documents with equal sets are one class from the start, so copies never meet in pairs. Within a
band's group every member is compared with the group's leader. Members left in other components are
compared further only if the shingles they share with others leave room for a link; the
rest, however many, are ruled out one by one instead of in pairs. No link between components is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steward.llm.batches import map_texts
from steward.operators.graph import connected_components
from steward.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
#: A register: leading zeros (5 bits), then the bits that follow them (11).
MANTISSA_BITS = 11
BAND_REGISTERS = 6
BANDS = BUCKETS // BAND_REGISTERS
#: How far an estimate may lie under the limit before its pair is dropped: six standard errors and more.
SLACK = 0.25
#: A shingle with at most so many holders names pairs by itself.
RARE = 8

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX_2
    return (values ^ (values >> np.uint64(27))) * MIX


def shingle_sets(texts: list[str], words_each: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles, A-Z in lower case.

    A text with fewer words than a shingle has one shingle of all its words; one without words none.
    """
    words = [t.encode().lower().split() for t in texts]  # of bytes: ASCII letters and white space alone
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = [w for ws in words for w in ws]
    hashes = pd.util.hash_array(flat, categorize=True) if len(flat) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(hashes) - words_each + 1), np.uint64)
    for i in range(words_each):
        rolled = _mix(rolled + hashes[i:i + len(rolled)])
    sets, start = [], 0
    for ws in words:
        if len(ws) >= words_each:
            sets.append(np.unique(rolled[start:start + len(ws) - words_each + 1]))
        else:
            one = np.full(min(len(ws), 1), len(ws), np.uint64)
            for h in hashes[start:start + len(ws)]:
                one = _mix(one + h)
            sets.append(one)
        start += len(ws)
    return sets


#: For each bucket, all buckets in the order in which it borrows from them if it is empty.
LENDERS = np.argsort(np.random.default_rng(11).random((BUCKETS, BUCKETS)), axis=1)
LENDERS = np.concatenate([np.arange(BUCKETS)[:, None], LENDERS], axis=1)
EDGES = np.arange(BUCKETS + 1, dtype=np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed registers of one non-empty set, given as sorted hashes; the leading bits name the bucket."""
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    filled = np.zeros(BUCKETS, bool)
    filled[bucket[first]] = True
    least = np.zeros(BUCKETS, np.uint64)
    least[bucket[first]] = shingles[first] << np.uint64(BUCKET_BITS)
    if not filled.all():
        least = least[LENDERS[np.arange(BUCKETS), filled[LENDERS].argmax(axis=1)]]
    zeros = np.minimum(64 - np.frexp(least.astype(np.float64))[1], 31).astype(np.uint64)
    rest = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | rest).astype(np.uint16)


def band_keys(all_registers: np.ndarray) -> np.ndarray:
    """One hash per band for each row of registers."""
    bands = all_registers[:, :BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BAND_REGISTERS):
        keys = _mix(keys + bands[:, :, i])
    return keys.view(np.int64)


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of rows of registers, without what agrees by chance.

    Two unrelated minima have equal zeros about one time in three, and then equal bits one time in
    ``2 ** MANTISSA_BITS``.
    """
    chance = 1 / (3 << MANTISSA_BITS)
    return np.maximum(0, (left == right).mean(axis=1) - chance) / (1 - chance)


def _signatures(docs: DataFrame, words_each: int) -> DataFrame:
    def work(part: pa.RecordBatch) -> dict:
        sets = shingle_sets([t or "" for t in part.column("text").to_pylist()], words_each)
        own = np.zeros((len(sets), BUCKETS), np.uint16)
        for i, s in enumerate(sets):
            if len(s):
                own[i] = registers(s)
        prints = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (np.sum, lambda s: np.sum(_mix(s ^ MIX)))]
        keys = band_keys(own)
        return {"n_shingles": np.array([len(s) for s in sets], np.int64),
                "print_1": prints[0], "print_2": prints[1], "registers": [r.tobytes() for r in own],
                "bands": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel()))}

    return map_texts(docs, work, "n_shingles long, print_1 long, print_2 long, registers binary, bands array<long>")


def _sets(docs: DataFrame, words_each: int) -> DataFrame:
    def work(part: pa.RecordBatch) -> dict:
        return {"shingles": pa.array([s.view(np.int64) for s in shingle_sets([t or "" for t in part.column("text").to_pylist()], words_each)],
                                     pa.list_(pa.int64()))}

    return map_texts(docs, work, "shingles array<long>")


def _likely(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs whose registers don't rule out the similarity."""
    def run(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("l", "r"))
            yield batch.select(["left", "right"]).filter(pa.array(estimate(left, right) >= percent / 100 - SLACK))

    own = signatures.select("doc_id", "registers")
    both = (pairs.join(own.toDF("left", "l"), "left").join(own.toDF("right", "r"), "right").select("left", "right", "l", "r"))
    return both.mapInArrow(run, "left long, right long")


def _sets_of(ids: DataFrame, docs: DataFrame, words_each: int) -> DataFrame:
    """Full sets of some documents, checkpointed."""
    return _sets(docs.join(ids, "doc_id", "left_semi"), words_each).dropDuplicates(["doc_id"]).checkpoint()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough, checkpointed."""
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(sets.toDF("left", "a"), "left").join(sets.toDF("right", "b"), "right")
            .where(_enough(common, F.size("a") + F.size("b"), percent)).select("left", "right").checkpoint())


def _enough(common: Column, sizes: Column, percent: int) -> Column:
    """Whether so many common shingles make two sets similar, given the sum of their sizes."""
    return (100 + percent) * common >= percent * sizes


def _led(bands: DataFrame) -> DataFrame:
    """Members of every band's groups of two or more, each with its group's ``leader``, checkpointed.

    The member that shares most band keys with others leads: it lies nearest the middle of its near-copies, so most of them link with it.
    """
    groups = bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    banded = bands.join(groups, ["band", "key"]).checkpoint()
    fame = banded.groupBy("doc_id").agg(F.sum("size").alias("fame"))
    first = F.min(F.struct((-F.col("fame")).alias("rank"), F.col("doc_id").alias("leader")))["leader"]
    leaders = banded.join(fame, "doc_id").groupBy("band", "key").agg(first.alias("leader"))
    return banded.drop("size").join(leaders, ["band", "key"]).checkpoint()


def _across(apart: DataFrame, sets: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may link: ``(left, right)``, distinct.

    ``apart`` has members of groups as ``(band, key, doc_id, component, main)``, ``main`` being the leader's component.
    Two sets either share a shingle that at most ``RARE`` of them hold, and short lists of holders name such
    pairs; or all they share is frequent, and then each must hold enough frequent shingles. Near-copies that stray too
    far from the others owe that to shingles of their own, so few are left to be compared with their group.
    A pair that meets in several bands is made in the first of them alone.
    """
    held = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    counted = held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shingle").checkpoint()
    known = (sets.select("doc_id", F.size("shingles").alias("n"))
             .join(counted.groupBy("doc_id").agg(F.count(F.lit(1)).alias("shared"), F.count_if(F.col("holders") > RARE).alias("frequent")), "doc_id")
             .where(100 * F.col("shared") >= percent * F.col("n")).join(apart.select("doc_id", "component").distinct(), "doc_id").checkpoint())

    holder = F.struct("component", "doc_id", "n", "shared")
    lists = (counted.where(F.col("holders") <= RARE).join(known, "doc_id").groupBy("shingle")
             .agg(F.collect_list(holder).alias("all"), F.min("component").alias("a"), F.max("component").alias("b")).where("a < b"))
    rare = (lists.select("all", F.explode("all").alias("l")).select("l", F.explode("all").alias("r"))
            .where((F.col("l.component") < F.col("r.component")) & _enough(F.least("l.shared", "r.shared"), F.col("l.n") + F.col("r.n"), percent))
            .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")))

    least = apart.join(known.select("doc_id", "n"), "doc_id").groupBy("band", "key").agg(F.min("n").alias("least"))
    able = (apart.join(known.drop("component"), "doc_id").join(least, ["band", "key"])
            .where(_enough(F.col("frequent"), F.col("n") + F.greatest(F.col("least"), percent * F.col("n") / 100), percent))
            .join(signatures.select("doc_id", "bands"), "doc_id"))
    stray, other = (able.select("band", "key", F.struct("doc_id", "component", "n", "frequent", "bands").alias(side), "main") for side in ("l", "r"))
    first = F.array_position(F.zip_with("l.bands", "r.bands", lambda a, b: a == b), True) - 1
    frequent = (stray.where("l.component != main").drop("main").join(other.drop("main"), ["band", "key"])
                .where((F.col("l.component") != F.col("r.component")) & _enough(F.least("l.frequent", "r.frequent"), F.col("l.n") + F.col("r.n"), percent)
                       & (first == F.col("band")))
                .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")))
    return rare.union(frequent).select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")).distinct()


def group_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Component of every document: ``(doc_id, n_shingles, component_id)``.

    Documents link if ``percent`` of their common shingles' union is common. ``component_id`` is the
    smallest ``doc_id`` that links reach. A document with fewer words than a shingle links only with
    one of the same words; one without words (or a NULL text) with none. ``docs`` needs ``doc_id``,
    unique, and ``text``; rows that repeat an id stay, and share their component.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signatures = _signatures(docs, words_each).checkpoint()
    same = ["n_shingles", "print_1", "print_2"]
    classes = signatures.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first"))
    members = (signatures.select("doc_id", *same).join(classes, same, "left")
               .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")).checkpoint())
    firsts = signatures.join(members.where("first = doc_id and n_shingles > 0").select("doc_id").distinct(), "doc_id", "left_semi")
    bands = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    banded = _led(bands)
    pairs = (banded.where("leader != doc_id")
             .select(F.least("leader", "doc_id").alias("left"), F.greatest("leader", "doc_id").alias("right")).distinct())
    pairs = _likely(pairs, firsts, percent).checkpoint()
    ids = pairs.select(F.explode(F.array("left", "right")).alias("doc_id")).distinct()
    found = connected_components(_confirmed(pairs, _sets_of(ids, docs, words_each), percent))

    placed = (banded.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("band", "key", "doc_id", "leader", F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("band", "key")
             .agg(F.min("component").alias("a"), F.max("component").alias("b"), F.max(F.expr("if(doc_id = leader, component, null)")).alias("main"))
             .where("a < b"))
    apart = placed.drop("leader").join(mixed.select("band", "key", "main"), ["band", "key"]).checkpoint()
    sets = _sets_of(apart.select("doc_id").distinct(), docs, words_each)
    across = _across(apart, sets, firsts, percent).join(pairs, ["left", "right"], "left_anti")
    more = _confirmed(_likely(across, firsts, percent).checkpoint(), sets, percent)
    ends = placed.select("doc_id", "component").distinct()
    joined = connected_components(more.join(ends.toDF("left", "a"), "left").join(ends.toDF("right", "b"), "right")
                                  .select(F.col("a").alias("left"), F.col("b").alias("right")))
    return (members.join(found.toDF("first", "near"), "first", "left")
            .withColumn("near", F.coalesce("near", "first")).join(joined.toDF("near", "nearest"), "near", "left")
            .select("doc_id", "n_shingles", F.coalesce("nearest", "near").alias("component_id")))
