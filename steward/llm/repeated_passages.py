"""Remove long passages that occur anywhere else, exactly, by comparing sampled suffixes.

A passage is any string of ``LENGTH`` bytes, also one that overlaps its copy. To find those that
occur twice without sorting every suffix, each string is represented by one *anchor* inside it: the
start of its leftmost ``SEED``-byte piece with the least hash. Equal strings have their anchors at
the same offset, so only suffixes at anchors, about one in 70 bytes, need to be compared:

1. An anchor stands for the run of strings that share it. Where two runs are equal as a whole, all
   their strings are repeated. Most copies end here, whatever their number.
2. Where only the anchors' pieces are equal, such as at the edges of a copy, the strings of each
   distinct run are compared one by one.

Anchors, strings and texts are each shuffled once. Equal ones are counted as sorted runs of rows, which can
spill to disk; they are never gathered into one value or paired.
Strings are equal if their 64-bit hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steward.llm.batches import map_texts, slices
from steward.session import fresh_path, settle

LENGTH = 200
SEED = 64
SLICE = 2 << 20
PLACE_BITS = np.uint64(24)
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(31))) * MIX + b
    return (a ^ (a >> np.uint64(29))) * MIX_2


def _pieces(data: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Hashes of the pieces of 8, 64 and 128 bytes from each place, and of each string of ``LENGTH`` bytes."""
    at, size, kept = data.astype(np.uint64) + np.uint64(1), 1, {}
    while size < 128 and len(at) > size:
        at = _mix(at[:-size], at[size:])
        size *= 2
        if size in (8, 64, 128):
            kept[size] = at
    n = len(data) - LENGTH + 1
    return kept, _mix(_mix(kept[128][:n], kept[64][128:128 + n]), kept[8][192:192 + n])


def anchors(data: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of some joined texts, given their bytes and the text that each byte belongs to.

    ``first`` and ``last`` are the starts of the strings that an anchor stands for; ``seed`` is the
    hash of its piece, ``run`` that of the whole run and the anchor's place in it.
    """
    if len(data) < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("first", "last", "seed", "run")}
    kept, strings = _pieces(data)
    seeds = kept[SEED]
    least = (seeds >> PLACE_BITS << PLACE_BITS) | np.arange(len(seeds), dtype=np.uint64)  # of equals, the leftmost
    span, width = LENGTH - SEED + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(strings)], least[span - width:span - width + len(strings)])
    inside = text[:len(strings)] == text[LENGTH - 1:]
    begins = np.flatnonzero(np.diff(least, prepend=least[0] ^ np.uint64(1)).astype(bool) | np.diff(inside, prepend=False) | np.diff(text[:len(strings)], prepend=-1).astype(bool))
    ends = np.append(begins[1:], len(strings)) - 1
    begins, ends = begins[inside[begins]], ends[inside[begins]]
    place = (least[begins] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    shape = ((place - begins) << 8 | (ends - begins)).astype(np.uint64)
    return {"first": begins, "last": ends, "seed": seeds[place].view(np.int64),
            "run": _mix(_mix(strings[begins], strings[ends]), shape).view(np.int64)}


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some texts, the text of each byte, and where each text begins."""
    raw = [t.encode() if t else b"" for t in texts.to_pylist()]
    sizes = np.array([len(r) for r in raw], np.int64)
    return np.frombuffer(b"".join(raw), np.uint8), np.repeat(np.arange(len(raw)), sizes), np.cumsum(sizes) - sizes


def _parts(starts: int, size: int):
    """Bounds of parts of one long text such that every string lies whole in exactly one part's starts."""
    for begin in range(0, max(1, starts), size):
        yield begin, min(begin + size, starts) + LENGTH - 1


def _find_anchors(docs: DataFrame) -> DataFrame:
    def run(batches):
        for part in slices(batches, "text", SLICE):
            data, text, begins = _joined(part.column("text"))
            for low, high in _parts(len(data) - LENGTH + 1, 4 * SLICE):  # a single longer text is read in parts
                found = anchors(data[low:high], text[low:high])
                own = text[low:high][found["first"]]
                shift = low - begins[own]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(own)), "first": found["first"] + shift,
                    "last": found["last"] + shift, "seed": found["seed"], "run": found["run"]})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, first long, last long, seed long, run long")


def _strings(docs: DataFrame) -> DataFrame:
    """Hashes of the strings that start within the documents' ``runs``, if any: ``(doc_id, start, alone, string)``."""
    def run(batches):
        for part in slices((b.filter(b.column("runs").is_valid()) for b in batches), "text", SLICE):
            data, _, begins = _joined(part.column("text"))
            runs = part.column("runs")
            own, flat = pc.list_parent_indices(runs), runs.flatten()
            first, last, alone = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("first", "last", "alone"))
            sizes = last - first + LENGTH  # of the bytes that a run's strings cover
            upto = np.cumsum(sizes)
            within = np.arange(upto[-1]) - np.repeat(upto - sizes, sizes)
            bytes_ = data[np.repeat(begins[own.to_numpy()] + first, sizes) + within]
            strings = within[:len(bytes_) - LENGTH + 1] <= np.repeat(last - first, sizes)[:len(bytes_) - LENGTH + 1]
            run_of = np.repeat(np.arange(len(first)), last - first + 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(own).take(pa.array(run_of)), "start": (np.repeat(first, sizes) + within)[:len(strings)][strings],
                "alone": alone[run_of], "string": _pieces(bytes_)[1][strings].view(np.int64)})

    return docs.mapInArrow(run, "doc_id long, start long, alone boolean, string long")


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """Ranges of bytes to remove: ``(doc_id, start, end)``, overlapping and in no order."""
    same, alike = Window.partitionBy("seed", "run"), Window.partitionBy("seed")
    found = (_find_anchors(docs).repartition("seed")  # serves both windows
             .withColumn("times", F.count(F.lit(1)).over(same)).withColumn("home", F.min("doc_id").over(same))
             .withColumn("mixed", F.min("run").over(alike) < F.max("run").over(alike)))
    known = settle(found.where("times > 1 or mixed").select("doc_id", "first", "last", "times", "home", "mixed"),
                   fresh_path(docs.sparkSession, "anchors"))
    whole = known.where("times > 1").select("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    unsure = (known.where("mixed and doc_id = home").groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "last", (F.col("times") == 1).alias("alone"))).alias("runs")))
    # A left join, as for cutting the texts, so that both read one shuffle of them.
    strings = _strings(docs.select("doc_id", "text").join(unsure, "doc_id", "left").select("doc_id", "text", "runs"))
    single = (strings.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("string"))).where("alone and times > 1")
              .select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))
    return whole.union(single)


def _cut(text: str | None, ranges: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed stretches and the rest of one text."""
    raw = (text or "").encode()
    if not ranges:
        return len(raw), 0, 0, raw
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, [r["start"] for r in ranges], 1)
    np.add.at(change, [r["end"] for r in ranges], -1)
    gone = np.cumsum(change[:-1]) > 0
    return len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document: ``(doc_id, n_bytes, n_removed, n_spans, kept)``.

    Every byte goes that a string of ``LENGTH`` bytes covers which also starts anywhere else, in the
    same document or another; no occurrence is spared. ``kept`` joins the remaining bytes, which may
    cut a character in two; ``n_spans`` counts the stretches removed. ``docs`` needs ``doc_id``, unique
    and not NULL, and ``text``; a NULL text counts as empty. Other columns are ignored.
    """
    ranges = find_repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    joined = docs.select("doc_id", "text").join(ranges, "doc_id", "left")

    def work(part: pa.RecordBatch) -> dict:
        made = [_cut(t, r) for t, r in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist())]
        return {k: [m[i] for m in made] for i, k in enumerate(("n_bytes", "n_removed", "n_spans", "kept"))}

    return map_texts(joined, work, "n_bytes long, n_removed long, n_spans long, kept binary", ranges=F.col("ranges"))
