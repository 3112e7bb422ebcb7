"""Encode texts into the ids of a byte-level BPE file and decode them, fragment by fragment.

Two neighbouring bytes that stand together inside no token of the vocabulary mark a certain
boundary: no merge can ever cross it. Texts are cut at such places and each fragment is encoded by
itself; the ids of the fragments, one after the other, are those of the whole text. Repeated
fragments are encoded once, and a text without spaces falls into short fragments as well.

The first cuts fall where a word ends and white space follows, which pre-tokenisation never joins
either. Only the distinct words of a batch are pre-tokenised and cut at the other certain boundaries.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from steward.llm.batches import map_texts, map_token_ids, number_words

#: The characters that Unicode calls white space, as pre-tokenisation does; ``\s`` in Python has four more.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Pre-tokenisation of ASCII words, which needs no tables of letters and so runs several times faster than the library's.
ASCII_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^A-Za-z0-9\t-\r ]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Where a text may always be cut: a word ends and a space follows.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= )")
PART_CHARS = 1 << 16
WORDS_AT_ONCE = 1 << 18
SLICE_BYTES = 2 << 20
#: Words whose ids a worker remembers between batches.
REMEMBERED = 1 << 18
REMEMBERED_CHARS = 64


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters that end at safe boundaries; longer where there is none."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class BytePairs:
    """The vocabulary and merges of a ``tokenizers`` file, given its text; bytes are written as that library does."""

    def __init__(self, file_text: str):
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import ByteLevel

        spec = json.loads(file_text)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        unusual = spec["normalizer"] or before.get("add_prefix_space") or model.get("ignore_merges") or model.get("dropout")
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or unusual:
            raise ValueError("this encoder needs a plain byte-level BPE file without normaliser or prefix space")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = re.compile("(" + ("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)") + ")")
        self.ids = {piece: i for piece, i in model["vocab"].items() if piece not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merge = BPE(vocab=model["vocab"], merges=[tuple(m) for m in merges]).tokenize
        self.inside = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        symbols = byte_symbols()
        self.symbol_of = {b: c for c, b in symbols.items()}
        self.bytes = np.full(max([*self.ids.values(), *self.special.values()]) + 1, b"", object)
        for piece, i in self.ids.items():
            self.bytes[i] = bytes(symbols[c] for c in piece)
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        self.known: dict[str, list[int]] = {}

    def pieces(self, word: str) -> list[str]:
        """A word as pre-tokenisation divides it, with one symbol for each byte."""
        if word.isascii():
            return [piece.translate(self.symbol_of) for piece in ASCII_PIECE.findall(word)]
        return [piece for piece, _ in self.split(word)]

    def fragments(self, piece: str) -> list[str]:
        """A piece of pre-tokenised text cut at all certain boundaries."""
        cuts = [i for i, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self.inside]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])] if cuts else [piece]

    def word(self, text: str) -> list[int]:
        """Ids of one word with the white space before it."""
        found = self.known.get(text)
        if found is None:
            found = [t.id for piece in self.pieces(text) for f in self.fragments(piece) for t in self.merge(f)]
            if len(text) <= REMEMBERED_CHARS:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[text] = found
        return found

    def _words(self, texts: Sequence[str]) -> Iterator[tuple[int, list[str]]]:
        """Words of all texts in order, as ``(position of the text, some of its words)``; a special string is a word."""
        for owner, text in enumerate(texts):
            for i, rest in enumerate(self.special_text.split(text)):
                if i % 2:
                    yield owner, [rest]
                else:
                    yield from ((owner, WORD.findall(part)) for part in parts(rest))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        found, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        words, owners = [], []

        def encode_words() -> None:
            codes, distinct = number_words(words)
            each = [[self.special[w]] if w in self.special else self.word(w) for w in distinct]
            sizes = np.fromiter(map(len, each), np.int64, len(each))
            ids = np.fromiter(chain.from_iterable(each), np.int32, int(sizes.sum()))
            starts, sizes = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
            found.append(ids[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)])
            np.add.at(counts, np.array(owners, np.int64), sizes)
            words.clear()
            owners.clear()

        for owner, some in self._words(texts):
            words += some
            owners += [owner] * len(some)
            if len(words) >= WORDS_AT_ONCE:
                encode_words()
        encode_words()
        return np.concatenate(found), counts

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special strings included."""
        return b"".join(self.bytes[ids]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_pairs(file_text: str) -> BytePairs:
    return BytePairs(file_text)


def share_file(docs: DataFrame, tokenizer_file: str):
    """A tokeniser's file, read here and sent to every executor once."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_byte_pairs(docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Token ids of every document's whole text: the columns ``keep``, then ``token_ids``.

    The ids are those of the ``tokenizers`` library for the file, without added special tokens; special
    strings inside a text become their one id, that library's default. A NULL text has NULL ids, an
    empty one none. Repeated rows are encoded each time. Other columns are ignored.
    """
    model = share_file(docs, tokenizer_file)

    def work(part: pa.RecordBatch) -> dict:
        texts = part.column("text")
        ids, counts = load_pairs(model.value).encode([t or "" for t in texts.to_pylist()])
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=texts.is_null())}

    return map_texts(docs, work, "token_ids array<int>", keep, SLICE_BYTES)


def decode_byte_pairs(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every row of ``encoded`` with the text of its ``token_ids`` as ``text``, NULL for NULL.

    Ids may come from anywhere: bytes that are no valid UTF-8 become U+FFFD.
    """
    model = share_file(encoded, tokenizer_file)
    return map_token_ids(encoded, lambda ids: load_pairs(model.value).decode(ids), SLICE_BYTES)
