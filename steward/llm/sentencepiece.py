"""Encode texts into the pieces of a SentencePiece file and decode them, by Viterbi in numpy.

A text is cut into words, each with the spaces before it; no piece of such files joins two words.
Distinct words of equal length advance together, one character per step. Hashes of their substrings
probe the sorted hashes of all pieces, and a maximum over the pieces that end at a place gives the
best way to reach it. Characters without a piece become one piece per UTF-8 byte.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from steward.llm.batches import map_texts, map_token_ids, number_words

SPACE = "▁"
WORD = re.compile(r" +[^ ]*")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Spreads hashes of short strings over all leading bits.
SPREAD = np.uint64(0xD6E8FEB86659FD93)
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
BLOCK_CHARS = 1 << 16
SLICE_BYTES = 1 << 20
#: Leading bits of a hash that lead to its place among the sorted ones.
SLOT_BITS = 19


class Pieces:
    """The pieces of a file and the search for the likeliest split.

    Files of the unigram kind hold log-probabilities. Files made by merging pairs hold ranks; with
    ``ranked`` a piece's probability is taken to fall with its rank as word frequencies do (Zipf).
    """

    def __init__(self, model: bytes, ranked: bool = True):
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_proto=model)
        self.size = file.get_piece_size()
        names = [file.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i))]
        self.byte_ids = np.full(256, file.unk_id(), np.int32)
        self.bytes = np.full(self.size, b"", object)
        for i in range(self.size):
            if file.is_byte(i):
                self.bytes[i] = bytes([int(names[i][3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
        for i in plain:
            self.bytes[i] = names[i].replace(SPACE, " ").encode()
        score = np.array([file.get_score(i) for i in plain], np.float64)
        if ranked:
            score = -np.log(2 - score) - np.log(np.log(len(plain)) + 1)
        self.longest = max(len(names[i]) for i in plain)
        keys = np.array([self._hashes(names[i].replace(SPACE, " "))[-1] for i in plain], np.uint64) * SPREAD
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        self.scores = np.append(score[order], [-np.inf, score.min() - UNKNOWN_PENALTY])
        self.first = np.searchsorted(self.keys, np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)).astype(np.int32)
        self.crowd = int(np.diff(self.first, append=len(plain)).max())
        self.powers = FACTOR ** np.arange(self.longest + 1, dtype=np.uint64)

    @staticmethod
    def _hashes(words: str | np.ndarray) -> np.ndarray:
        """Hash of every beginning of each word (a row of code points), the empty one first."""
        codes = np.frombuffer(words.encode("utf-32-le"), np.uint32)[None] if isinstance(words, str) else words
        made = np.zeros((codes.shape[1] + 1, len(codes)), np.uint64)
        for i in range(codes.shape[1]):
            made[i + 1] = made[i] * FACTOR + codes[:, i] + np.uint64(1)
        return made[:, 0] if isinstance(words, str) else made

    def _find(self, probe: np.ndarray) -> np.ndarray:
        """Entry of each hash among the sorted ones; their number for one that isn't there."""
        start = self.first[probe >> np.uint64(64 - SLOT_BITS)]
        at = np.full(probe.shape, len(self.keys), np.int32)
        for i in range(self.crowd):
            near = np.minimum(start + i, len(self.keys) - 1)
            np.copyto(at, near, where=self.keys[near] == probe)
        return at

    def _split(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best pieces of words of one length, in order: the word, where the piece ends in it, and the piece's entry.

        Entry -1 is a character without a piece.
        Equal sums go to the split with the longest last piece.
        """
        n, length = words.shape
        hashes = self._hashes(words)
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        entry = np.zeros((length + 1, n), np.int32)
        taken = np.zeros((length + 1, n), np.int32)
        nothing, unknown = len(self.keys), len(self.keys) + 1
        for end in range(1, length + 1):
            first = max(0, end - self.longest)
            sizes = np.arange(end - first, 0, -1)
            probe = hashes[end] - hashes[first:end] * self.powers[sizes][:, None]
            at = self._find(probe * SPREAD)
            at[-1] = np.where(at[-1] == nothing, unknown, at[-1])
            total = best[first:end] + self.scores[at]
            pick = total.argmax(axis=0)
            column = np.arange(n)
            best[end], entry[end], taken[end] = total[pick, column], at[pick, column], sizes[pick]
        word, found, step = [], [], []
        place, active = np.full(n, length), np.arange(n)
        while len(active):
            here = place[active]
            word.append(active)
            found.append(np.where(entry[here, active] == unknown, -1, entry[here, active]))
            step.append(here)
            place[active] = here - taken[here, active]
            active = active[place[active] > 0]
        word, found, step = map(np.concatenate, (word, found, step))
        order = np.lexsort((step, word))
        return word[order], step[order], found[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all words in one array, where each word's begin in it, and how many it has."""
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        points = np.frombuffer("".join([words[i] for i in order.tolist()]).encode("utf-32-le"), np.uint32)
        found, counts, start, read = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64), 0, 0
        while start < len(order):
            length = int(lengths[order[start]])
            end = min(start + max(1, BLOCK_CHARS // length), int(np.searchsorted(lengths[order], length, side="right")))
            block = order[start:end]
            codes = points[read:read + len(block) * length].reshape(-1, length)
            read += codes.size
            word, last, entry = self._split(codes)
            ids = self.ids[np.maximum(entry, 0)]
            unknown = np.flatnonzero(entry < 0)
            if len(unknown):
                raw = [chr(c).encode() for c in codes[word[unknown], last[unknown] - 1].tolist()]
                sizes = np.ones(len(entry), np.int64)
                sizes[unknown] = [len(r) for r in raw]
                ids, word, as_bytes = np.repeat(ids, sizes), np.repeat(word, sizes), np.repeat(entry < 0, sizes)
                ids[as_bytes] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
            found.append(ids)
            counts[block] = np.bincount(word, minlength=len(block))
            start = end
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(found), starts, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text ends in it."""
        words = [WORD.findall(" " + t) if t else [] for t in texts]
        codes, distinct = number_words(w for ws in words for w in ws)
        ids, starts, counts = self.encode_words(distinct)
        sizes = counts[codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return (ids[np.arange(upto[-1]) + np.repeat(starts[codes] - upto[:-1], sizes)],
                upto[np.cumsum([len(w) for w in words], dtype=np.int64)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; the space that encoding puts first is dropped."""
        return b"".join(self.bytes[ids]).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=2)
def _pieces(model: bytes, ranked: bool) -> Pieces:
    return Pieces(model, ranked)


def _shared(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",), ranked: bool = True) -> DataFrame:
    """Piece ids of every document's whole text: the columns ``keep``, then ``token_ids``.

    ``model_file`` is a SentencePiece file with byte fallback that keeps texts as they are (no
    normalisation), read on the driver; ``ranked`` as in ``Pieces``. As the format asks, a space goes
    before the text. A NULL text has NULL ids, an empty one none. Other columns are ignored.
    """
    model = _shared(docs, model_file)

    def work(part: pa.RecordBatch) -> dict:
        texts = part.column("text")
        ids, ends = _pieces(model.value, ranked).encode([t or "" for t in texts.to_pylist()])
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()), mask=texts.is_null())}

    return map_texts(docs, work, "token_ids array<int>", keep, SLICE_BYTES)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Every row of ``encoded`` with the text of its ``token_ids`` as ``text``.

    Decoding what ``encode_texts`` made gives back every text exactly, NULL for NULL. Repeated rows
    are decoded each time.
    """
    model = _shared(encoded, model_file)
    return map_token_ids(encoded, lambda ids: _pieces(model.value, True).decode(ids), SLICE_BYTES)
