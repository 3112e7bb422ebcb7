"""Quality rules from tokeniser fertility: how well a public vocabulary fits a text.

A vocabulary learned from good text cuts such text into few, varied tokens. Text that it cuts
into single characters or bytes, or into the same few tokens over and over, is seldom prose.
Each script has its own bands, since vocabularies hold longer pieces for some scripts than for
others. Simple counts of words, symbols and repetition come with the measures.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from steward.llm.batches import map_texts, segment_sums

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
FULL_BITS = 10


@dataclass(frozen=True)
class Band:
    """What a script's texts may measure: characters per token, share of byte tokens, entropy.

    Entropy is taken relative to the most that the text's length allows, or to ``FULL_BITS`` for
    longer texts, so that it depends little on length.
    """

    min_chars: float
    max_chars: float
    max_byte_share: float
    min_entropy: float


#: Scripts by ranges of their words' first letters, in order; the last also holds texts without letters.
SCRIPTS = {"latin": ((0x41, 0x2B0), (0x1E00, 0x1F00)), "greek": ((0x370, 0x400), (0x1F00, 0x2000)),
           "cyrillic": ((0x400, 0x530),), "other": ((0x530, 0x1E00), (0x2000, 0x110000))}
#: Letters and marks that only some languages in Latin script use, such as Vietnamese and Yoruba. Vocabularies cut
#: these languages as finely as random ASCII, so texts with this percentage of such words have a band of their own.
EXTENDED = re.compile("[\u0100-\u02AF\u0300-\u036F\u1E00-\u1EFF]")
EXTENDED_PERCENT = 15
#: Clean prose of 48 languages, also with its accents as separate marks, lies within these. The lowest characters per
#: token, in order: Icelandic 1.78, Yoruba 0.99, ancient Greek 0.75, Abkhaz 1.09, Korean in separate letters 0.32.
BANDS = {
    "latin": Band(1.4, 8.0, 0.10, 0.40),
    "latin_extended": Band(0.85, 8.0, 0.30, 0.40),
    "greek": Band(0.65, 8.0, 0.30, 0.40),
    "cyrillic": Band(0.95, 8.0, 0.25, 0.40),
    "other": Band(0.2, 4.0, 1.0, 0.30),
}

MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
            "script": "string", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double"}


@functools.lru_cache(maxsize=1)
def _vocabulary(model: bytes):
    """The processor, and which of its pieces stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    made = SentencePieceProcessor(model_proto=model)
    return made, np.array([made.is_byte(i) for i in range(made.get_piece_size())])


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each text in runs of ``WINDOW`` words that the text holds at least twice; ``words`` are codes."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.zeros(len(ends), np.int64)
    text = np.searchsorted(ends, np.arange(len(words)), side="right")
    key = text[:n].astype(np.uint64) + np.uint64(1)
    for i in range(WINDOW):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[i:i + n].astype(np.uint64)
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    _, same, times = np.unique(key[whole], return_inverse=True, return_counts=True)
    starts = whole[times[same] > 1]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return segment_sums(np.cumsum(change[:-1]) > 0, ends)


def _entropy(tokens: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Entropy of each text's tokens in bits, relative as ``Band`` says; 1 for a single token."""
    pairs, times = np.unique(text * (1 << 24) + tokens, return_counts=True)
    total = np.bincount(text, minlength=n_texts)
    within = np.bincount(pairs >> 24, times * np.log2(times), minlength=n_texts)
    bits = np.log2(np.maximum(total, 1)) - within / np.maximum(total, 1)
    return np.where(total > 1, bits / np.minimum(np.log2(np.maximum(total, 2)), FULL_BITS), 1.0)


def measure(texts: list[str], model: bytes) -> dict[str, np.ndarray]:
    """All measures of each text, by name."""
    processor, is_byte = _vocabulary(model)
    raw = [t.encode() for t in texts]
    words = [r.split() for r in raw]  # of bytes: splits at SPACES alone
    n_words = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(n_words)
    flat = np.empty(int(n_words.sum()), object)
    flat[:] = [w for ws in words for w in ws]
    codes, distinct = pd.factorize(flat)
    distinct = [w.decode() for w in distinct]
    pieces = processor.encode(distinct, num_threads=1) if distinct else []
    sizes = np.array([len(p) for p in pieces], np.int64)
    tokens = np.fromiter((i for p in pieces for i in p), np.int64, int(sizes.sum()))
    first = np.concatenate([[0], np.cumsum(sizes)])
    n_tokens = segment_sums(sizes[codes], ends)
    byte_tokens = segment_sums(segment_sums(is_byte[tokens], first[1:])[codes], ends)
    starts = np.cumsum(sizes[codes]) - sizes[codes]
    all_tokens = tokens[np.arange(int(n_tokens.sum())) + np.repeat(first[codes] - starts, sizes[codes])]
    letter = np.array([ord(next(filter(str.isalpha, w), "\0")) for w in distinct], np.int64)
    within = [np.any([(letter >= low) & (letter < high) for low, high in ranges], axis=0) for ranges in SCRIPTS.values()]
    votes = np.array([segment_sums(w[codes], ends) for w in within])
    script = np.array(list(SCRIPTS), object)[np.where(votes.max(axis=0) > 0, votes.argmax(axis=0), len(SCRIPTS) - 1)]
    extended = np.array([not w.isascii() and EXTENDED.search(w) is not None for w in distinct], bool)
    n_extended = segment_sums((within[0] & extended)[codes], ends)
    script[(script == "latin") & (100 * n_extended >= EXTENDED_PERCENT * votes[0])] = "latin_extended"
    spaces = np.array([len(r) - len(r.translate(None, SPACES)) for r in raw], np.int64)
    word_chars = np.array([len(t) for t in texts], np.int64) - spaces
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": np.array([len(r) - len(r.translate(None, SYMBOLS)) for r in raw], np.int64),
        "n_dup_lines": np.array([_repeated_lines(r) for r in raw], np.int64),
        "n_repeat_words": _repeated_words(codes, ends),
        "script": script,
        "chars_per_token": word_chars / np.maximum(n_tokens, 1),
        "byte_share": byte_tokens / np.maximum(n_tokens, 1),
        "token_entropy": _entropy(all_tokens, np.repeat(np.arange(len(texts)), n_tokens), len(texts)),
    }


def measure_quality(docs: DataFrame, vocabulary_file: str, bands: dict[str, Band] | None = None) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the columns of ``MEASURES``, ``base_failed``, ``kept``.

    ``vocabulary_file`` is a SentencePiece model with byte fallback, read on the driver. Words are
    runs of anything but ASCII white space. ``base_failed``: fewer than ``MIN_WORDS`` words, or over
    ``MAX_REPEATED_PERCENT`` percent of them in repeated runs. ``kept``: not ``base_failed`` and all
    measures within the band of the text's main script. A NULL text is one without words: it fails.
    """
    with open(vocabulary_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    bands = bands or BANDS

    def work(part: pa.RecordBatch) -> dict:
        found = measure([t or "" for t in part.column("text").to_pylist()], model.value)
        n, band = found["n_words"], [bands[s] for s in found["script"]]
        failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
        limit = {k: np.array([getattr(b, k) for b in band]) for k in Band.__dataclass_fields__}
        kept = (~failed & (found["chars_per_token"] >= limit["min_chars"]) & (found["chars_per_token"] <= limit["max_chars"])
                & (found["byte_share"] <= limit["max_byte_share"]) & (found["token_entropy"] >= limit["min_entropy"]))
        return {**found, "base_failed": failed, "kept": kept}

    schema = ", ".join(f"{k} {v}" for k, v in {**MEASURES, "base_failed": "boolean", "kept": "boolean"}.items())
    return map_texts(docs, work, schema)
