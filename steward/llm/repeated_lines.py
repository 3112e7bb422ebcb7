"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join in DataFrame steps.

A line is the set of its words in lower case. A hash deals the words into parts, ``SPARE`` more than the words in which
two similar lines of that length can differ. So similar lines have at least ``SPARE`` equal parts, and lines that share a
part are compared: first by length and small maps of their words, then by their whole sets. A line goes if an earlier one
(by document id, then line number) is similar.

A part of several words is seldom shared by chance. Where it is, because its words are common or it is empty, lines must
share ``SPARE`` such parts at once. Similar lines share either those or a part that few lines have, so none is missed.

Lines with equal sets are joined once, however often they occur. Each is first compared with the earliest line that shares
one of its parts, which settles most of a group of near-copies without pairing its members; only lines not yet found
similar meet the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steward.session import fresh_path, scratch, settle, shuffles_freed

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SIMILARITY_PERCENT = 80
#: Equal parts that similar lines have at least.
SPARE = 3
#: Lines not yet settled that may share a part before it counts as common.
CROWD = 16
#: Bits of a part's key: a hash, then the range of lengths it was made for. Short keys take less disk.
HASH_BITS, RANGE_BITS = 42, 7
#: Lines are paired in so many slices of the keys, one after the other, so that only one slice is on disk in full.
SLICES = 4
#: More lines than a document can have.
LINES = 1 << 31


def _split(docs: DataFrame, *keep: str) -> DataFrame:
    """Every line with a word as ``(doc_id, line, content)``, after the columns ``keep``."""
    return (docs.select(*keep, "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .where(F.col("content").rlike(NOT_SPACE)))


def _words(content: str) -> Column:
    """Hashes of a line's distinct words in order."""
    hashes = F.array_distinct(F.transform(F.split(F.lower(content), SPACES), lambda word: F.xxhash64(word)))
    return F.sort_array(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word as ``(doc_id, line, words)``: hashes of its distinct words in order."""
    return _split(docs).select("doc_id", "line", _words("content").alias("words"))


def _parity(high: int) -> Column:
    """Half of a map of 128 bits in which each word flips one bit: 64 bits as a long."""
    return F.expr(f"aggregate(words, 0L, (map, w) -> map ^ if((w & 64) = {64 * high}, shiftleft(1L, cast(w & 63 AS INT)), 0L))")


def _may_match(percent: int) -> Column:
    """Whether lines of ``n`` and ``m`` words may be similar, by their lengths and parity maps.

    A word in only one of two lines flips one bit, so the maps differ in no more bits than the lines in words.
    """
    differ = F.bit_count(F.col("low").bitwiseXOR(F.col("low_2"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("high_2")))
    return ((100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
            & ((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("m"))))


def length_ranges(percent: int) -> list[tuple[int, int, int]]:
    """Ranges of line lengths ``(shortest, longest, parts)``; any two lengths that similar lines can have share a range.

    Ranges in which only equal lines are similar are left out.
    """
    ranges, shortest = [], 1
    while shortest < LINES:
        longest = shortest * 128 // percent  # wide enough that most lengths are in one or two ranges
        differ = 2 * longest * (100 - percent) // (100 + percent)
        if differ:
            ranges.append((shortest, longest, differ + SPARE))
        while shortest * 100 // percent <= longest:
            shortest = max(shortest + 1, longest * percent // 100)
    return ranges


def _parts(docs: DataFrame, percent: int) -> DataFrame:
    """Parts of each distinct set of words as ``(key, set)``; equal parts of one range of lengths have equal keys."""
    short = F.transform("words", lambda word: word.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))  # enough to propose pairs
    sets = (_lines(docs).select(F.xxhash64("words").alias("set"), F.size("words").alias("n"), short.alias("words"))
            .repartition("set").distinct())
    ranges = F.array(*[F.struct(F.lit(i).alias("range"), F.lit(a).cast("long").alias("shortest"), F.lit(b).cast("long").alias("longest"),
                                F.lit(k).alias("parts")) for i, (a, b, k) in enumerate(length_ranges(percent))])
    dealt = (sets.select("*", F.inline(ranges)).where(F.col("n").between(F.col("shortest"), F.col("longest")))
             .select("set", "n", "words", "range", "parts", F.explode(F.sequence(F.lit(0), F.col("n") + F.col("parts") - 1)).alias("i")))
    word = F.get("words", F.col("i"))  # NULL after the last word: one for each part, so that empty parts have a key too
    return (dealt.select("set", "range", F.coalesce(word % F.col("parts"), F.col("i") - F.col("n")).alias("part"), F.xxhash64(word).alias("word"))
            .groupBy("set", "range", "part").agg(F.bit_xor("word").alias("words"))
            .select(F.shiftleft(F.shiftrightunsigned(F.xxhash64("part", "words"), 64 - HASH_BITS), RANGE_BITS)
                    .bitwiseOR(F.col("range").cast("long")).alias("key"), "set"))


def _shared(keys: DataFrame) -> DataFrame:
    """Those of some ``(key, at)`` whose key several lines have, each with the earliest of these as ``leader``."""
    group = Window.partitionBy("key")
    return keys.select("key", "at", F.min("at").over(group).alias("leader"), F.max("at").over(group).alias("last")).where("leader < last").drop("last")


def _together(keys: DataFrame) -> DataFrame:
    """The same lines under a key for every ``SPARE`` of their keys of one range."""
    sets = (keys.groupBy("at", F.col("key").bitwiseAND(F.lit((1 << RANGE_BITS) - 1)).alias("range"))
            .agg(F.sort_array(F.collect_set("key")).alias("rest")).withColumn("key", F.lit(0).cast("long")))
    for left in range(SPARE, 0, -1):
        sets = (sets.where(F.size("rest") >= left).select("at", "rest", F.col("key").alias("before"), F.posexplode("rest").alias("place", "next"))
                .select("at", F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"), F.xxhash64("before", "next").alias("key")))
    return sets.select("key", "at")


def _pairs(some: DataFrame, others: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(at, earlier)`` that share a key and may be similar, the first from ``some``, the other from ``others``."""
    maps = sets.select("at", "n", "low", "high")
    return (some.select("key", "at").join(maps, "at").join(others.select("key", "at").join(maps, "at").toDF("earlier", "key", "m", "low_2", "high_2"), "key")
            .where((F.col("earlier") < F.col("at")) & _may_match(percent)).select("at", "earlier").distinct())


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Those ``at`` of some pairs ``(at, earlier)`` whose lines' whole sets are similar to an earlier one's."""
    wanted = (sets.join(pairs.select(F.explode(F.array("at", "earlier")).alias("at")).distinct(), "at")
              .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("line", "at"))).alias("wanted")))
    full = keep(_split(docs.join(wanted, "doc_id"), "wanted").select(F.col("wanted")[F.col("line")].alias("at"), "content")
                .where("at IS NOT NULL").select("at", _words("content").alias("words")))
    common = F.size(F.array_intersect("a", "b"))
    return keep(pairs.join(full.toDF("at", "a"), "at").join(full.toDF("earlier", "b"), "earlier")
                .where((100 + percent) * common >= percent * (F.size("a") + F.size("b"))).select("at").distinct())


def find_repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Lines that repeat an earlier one: ``(doc_id, lines)``, line numbers from 0 in order.

    Two lines match if ``percent`` of the distinct words in either are in both. Lines without words
    never match. Only documents with such lines have a row.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    with shuffles_freed(spark), scratch(spark, "lines") as keep:
        lines = keep(_lines(docs).select("doc_id", "line", F.xxhash64("words").alias("set"), F.size("words").alias("n"),
                                         _parity(0).alias("low"), _parity(1).alias("high")))
        firsts = lines.groupBy("set", "n", "low", "high").agg(F.min(F.struct("doc_id", "line")).alias("first"))
        sets = keep(firsts.select("set", "n", "low", "high", "first.*").orderBy("doc_id", "line")
                    .withColumn("at", F.monotonically_increasing_id()))  # numbers in the order of the lines

        found = keep(_shared(_parts(docs, percent).join(sets.select("set", "at").hint("shuffle_hash"), "set").select("key", "at")))
        maps = sets.select("at", "n", "low", "high")
        led = keep(found.where("leader < at").select("at", F.col("leader").alias("earlier")).distinct()
                   .join(maps, "at").join(maps.toDF("earlier", "m", "low_2", "high_2"), "earlier").where(_may_match(percent)).select("at", "earlier"))
        settled = _similar(led, sets, docs, percent, keep)

        open_ = keep(found.select("key", "at").join(settled, "at", "left_anti"))
        common = keep(open_.groupBy("key").count().where(F.col("count") > CROWD).select("key"))
        few = open_.join(common, "key", "left_anti")
        together = keep(_shared(_together(found.join(common, "key", "left_semi"))))
        rest = []
        for i in range(SLICES):
            some, crowded, all_ = (t.where(F.pmod(F.shiftright("key", RANGE_BITS), F.lit(SLICES)) == i) for t in (few, together, found))
            rest.append(keep(_pairs(some, all_.join(some, "key", "left_semi"), sets, percent)
                             .union(_pairs(crowded.join(settled, "at", "left_anti"), crowded, sets, percent)).distinct()))
        more = _similar(keep(reduce(DataFrame.union, rest).distinct().join(led, ["at", "earlier"], "left_anti")), sets, docs, percent, keep)

        copies = (lines.join(sets.select("set", "n", F.struct("doc_id", "line").alias("first")), ["set", "n"])
                  .where(F.struct("doc_id", "line") > F.col("first")).select("doc_id", "line"))
        return settle(copies.union(sets.join(settled.union(more), "at").select("doc_id", "line"))
                      .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")), fresh_path(spark, "repeated-lines"))


def remove_repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Documents without their repeated lines: all columns of ``docs``, then ``n_lines`` and ``n_removed``.

    ``docs`` needs ``doc_id``, unique, not NULL and not negative, and ``text``. A NULL text has 0 lines and stays NULL; a
    document that loses all lines has an empty text. Columns of ``docs`` named like the new ones are replaced.
    """
    repeated = find_repeated_lines(docs, percent)
    own = docs.withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long"))
    gone, text = repeated["lines"], own["text"]
    lines = F.split(text, "\n")
    after = lambda line, i: F.slice(lines, line + 2, F.coalesce(F.get(gone, i), F.size(lines)) - line - 1)
    rest = F.array_join(F.flatten(F.transform(F.concat(F.array(F.lit(-1)), gone), after)), "\n")
    made = {"text": F.when(gone.isNull(), text).otherwise(rest), "n_removed": F.coalesce(F.size(gone), F.lit(0)).cast("long")}
    return (own.join(repeated, own["doc_id"] == repeated["doc_id"], "left")
            .select(*[made[c].alias(c) if c in made else own[f"`{c}`"] for c in dict.fromkeys([*own.columns, "n_removed"])]))
