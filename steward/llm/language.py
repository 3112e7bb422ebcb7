"""Identify languages by cross-parsing: how few phrases of a language's sample rebuild a text.

For each language a suffix automaton of a sample of labelled text recognises every string that
occurs in the sample. A text is read from the left into the longest phrases that the automaton
knows. The number of phrases times the logarithm of the sample's length estimates the text's
cross-entropy against the language; the language that needs least wins. Every sample counts as if
it also held a full alphabet, and the first phrase costs the same in all languages, so that a
sample of few characters doesn't win by its short length.

The automata are tables of transitions, so that numpy reads many stretches of text at once, one
character of each per step. A text is read in stretches of ``STRETCH`` characters; a phrase ends
where its stretch ends.
"""

from __future__ import annotations

import functools
import sys
from array import array
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steward.llm.batches import map_texts, segment_sums

UNKNOWN = "und"
STRETCH = 256
#: Bytes of text read at once; the numbers worked out for them take many times as much.
SLICE = 1 << 20
#: Documents sampled per language, and characters of each: at most 48 K characters a language.
SAMPLE_DOCS = 96
SAMPLE_CHARS = 512
#: Symbols of the automata: end of text, anything but a letter, other letters, then the frequent letters.
END, BREAK, OTHER, LETTERS = 0, 1, 2, 3
MOST_LETTERS = 125
ALPHABET = LETTERS + MOST_LETTERS
#: A letter, for Spark.
LETTER = r"\p{L}"


def learn_samples(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS,
                  chars_per_doc: int = SAMPLE_CHARS) -> dict[str, str]:
    """Sample text per language from ``(doc_id, text, lang)``; rows without a letter in their text or without a language don't count.

    A language's documents are dealt into ``docs_per_language`` groups by a hash of their id. The
    least hash of each group names its document, of which a stretch at a hashed place is taken, or
    from the first letter on if that stretch has none.
    The sample's size is bounded by the parameters, whatever the table's size.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).withColumn("pick", F.xxhash64("doc_id"))
    picks = (known.groupBy("lang", F.pmod("pick", F.lit(docs_per_language)).alias("part"))
             .agg(F.min("pick").alias("pick")))
    place = F.pmod("pick", F.greatest(F.length("text") - chars_per_doc, F.lit(1)).cast("long")).cast("int") + 1
    piece = F.substring("text", place, F.lit(chars_per_doc))
    lettered = F.when(piece.rlike(LETTER), piece).otherwise(F.regexp_extract("text", f"(?s){LETTER}.{{0,{chars_per_doc - 1}}}", 0))
    rows = (known.join(picks.select("lang", "pick"), ["lang", "pick"])
            .groupBy("lang", "pick").agg(F.min(lettered).alias("piece"))
            .collect())
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.pick)):
        samples.setdefault(r.lang, []).append(r.piece)
    return {lang: "\n".join(pieces) for lang, pieces in samples.items()}


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``, flat, ``width`` per state; 0 where there is none."""
    step = array("i", [0]) * (width * 2 * (len(codes) + 1))
    link, longest, last, states = [-1], [0], 0, 1
    for c in codes:
        new, states = states, states + 1
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and not step[at * width + c]:
            step[at * width + c] = new
            at = link[at]
        if at >= 0:
            known = step[at * width + c]
            if longest[known] == longest[at] + 1:
                link[new] = known
            else:
                copy, states = states, states + 1
                longest.append(longest[at] + 1)
                link.append(link[known])
                step[copy * width:(copy + 1) * width] = step[known * width:(known + 1) * width]
                while at >= 0 and step[at * width + c] == known:
                    step[at * width + c] = copy
                    at = link[at]
                link[known] = link[new] = copy
        last = new
    return np.frombuffer(step, np.int32, states * width)


class CrossParser:
    """Reads texts against the samples of all languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        texts = [text.lower() for _, text in samples]
        frequent = [c for c, _ in Counter(c for t in texts for c in t if c.isalpha()).most_common(MOST_LETTERS)]
        self.symbols = np.where(_letters(), OTHER, BREAK).astype(np.uint8)
        for i, c in enumerate(frequent):
            for same in {c, c.upper(), c.title()}:
                if len(same) == 1:
                    self.symbols[ord(same)] = LETTERS + i
        self.width = LETTERS + len(frequent)
        self.bits = [np.log2(len(t) + ALPHABET) for t in texts]
        self.tables = [self._table(t) for t in texts]

    def _table(self, text: str) -> np.ndarray:
        """Where each state goes on each symbol, as twice the next row's start, plus 1 if a new phrase begins.

        A symbol that the sample lacks is a phrase by itself: it leads to a last state from which nothing goes on.
        """
        step = _automaton(self.symbols[_code_points(text)].tolist(), self.width).reshape(-1, self.width)
        step = np.concatenate([step, np.zeros((1, self.width), np.int32)])
        known = step > 0
        table = np.where(known, step, np.where(known[0], step[0], len(step) - 1)) * (2 * self.width) + ~known
        table[:, END] = np.arange(len(step)) * (2 * self.width)
        return table.astype(np.int32).ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases of each text by language, the texts' lengths, and whether each has a letter."""
        codes = self.symbols[_code_points("".join(texts))]
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        lettered = segment_sums(codes >= OTHER, ends) > 0
        rows = -(-sizes // STRETCH)
        first = np.concatenate([[0], np.cumsum(rows)])
        grid = np.zeros(int(first[-1]) * STRETCH, np.uint8)
        grid[np.arange(len(codes)) + np.repeat(first[:-1] * STRETCH - (ends - sizes), sizes)] = codes
        columns = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
        found = np.zeros((len(self.languages), len(texts)), np.int64)
        for i, table in enumerate(self.tables):
            state = np.zeros(columns.shape[1], np.int32)
            begun = np.ones(columns.shape[1], np.int32)
            for column in columns:
                state = table[(state >> 1) + column]
                begun += state & 1
            found[i] = segment_sums(begun, first[1:])
        return found, sizes, lettered

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; see ``identify_languages``."""
        found, sizes, lettered = self.phrases(texts)
        each, stretches = np.array(self.bits)[:, None], -(-sizes // STRETCH)
        bits = found * each + stretches * (each.max() - each)
        best = bits.argmin(axis=0)
        ranked = np.sort(bits, axis=0)
        score = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(bits) > 1 else np.ones(len(texts))
        return ([self.languages[b] if known else UNKNOWN for b, known in zip(best, lettered)],
                np.where(lettered, np.clip(score, 0, 1), 0.0))


_parsers: dict[tuple[tuple[str, str], ...], CrossParser] = {}


def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser of some samples. The one before goes first, so that a process never holds the tables of two."""
    if samples not in _parsers:
        _parsers.clear()
        _parsers[samples] = CrossParser(samples)
    return _parsers[samples]


def identify_languages(docs: DataFrame, samples: dict[str, str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of every document's whole text: the columns ``keep``, then ``lang_pred`` and ``score``.

    ``samples`` has text per language, as from ``learn_samples``. ``lang_pred`` is one of its keys,
    the first by code point on a tie, or ``und`` (score 0) if the text is NULL or has no letter, or
    if there are no samples. ``score`` is the share of the second-best language's bits that the
    best one saves, from 0 to 1; 1 if only one language is known. Only ``text`` is read.
    """
    ordered = tuple(sorted(samples.items()))

    def work(part: pa.RecordBatch) -> dict:
        texts = [t or "" for t in part.column("text").to_pylist()]
        found, score = _parser(ordered).predict(texts) if ordered else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
        return {"lang_pred": pa.array(found, pa.string()), "score": score}

    return map_texts(docs, work, "lang_pred string, score double", keep, SLICE)
