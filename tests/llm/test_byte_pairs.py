"""Byte-level BPE ids against the tokeniser's own library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from steward.llm import byte_pairs, queries
from steward.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs, load_pairs
from steward.llm.queries import tokenizer_file
from steward.llm.token_counts import count_tokens

ALPHABET = " \n\t\x1c\xa0　ab'stl1!?é日— \x85"
TEXTS = [None, "", " ", "one two  three", "don't ''s 's I'll", "<|endoftext|> a <|endoftext|><|endoftext|>x  <|endoftext|>", "日本語のテキスト、長い。" * 300,
         " " * 5000 + "a", "a\r\n b\t\tc", "🎈👩‍👩‍👧 x", "x" * 20000, "one two  three", "a word and more " * 9000,
         *["".join(random.Random(i).choices(ALPHABET, k=70)) for i in range(300)],
         *["".join(random.Random(i).choices([*map(chr, range(128)), *"'ssdt lvre  "], k=70)) for i in range(300)]]


@pytest.fixture(scope="module")
def file():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")


def test_ids_and_texts_equal_the_library(docs, file, library):
    got = {r.doc_id: r for r in decode_byte_pairs(encode_byte_pairs(docs, file), file).collect()}
    for i, text in enumerate(TEXTS):
        ids = None if text is None else library.encode(text, add_special_tokens=False).ids
        assert (got[i].token_ids, got[i].text) == (ids, text)
    assert encode_byte_pairs(docs.where("doc_id < 0"), file).count() == 0


def test_foreign_ids_decode_as_in_the_library(spark, file, library):
    rows = [(i, random.Random(i).choices(range(50257), k=i % 9)) for i in range(200)]
    for r in decode_byte_pairs(spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), file).collect():
        assert r.text == library.decode(r.token_ids, skip_special_tokens=False)


def test_fragments_end_where_no_token_goes_on(file):
    with open(file, encoding="utf-8") as f:
        pairs = load_pairs(f.read())
    piece = pairs.pieces("日本語のテキスト")[0]
    fragments = pairs.fragments(piece)
    assert "".join(fragments) == piece and len(fragments) > 3
    assert not any(a[-1] + b[0] in token for a, b in zip(fragments, fragments[1:]) for token in pairs.ids)


def test_forgetting_words_changes_nothing(file, monkeypatch):
    with open(file, encoding="utf-8") as f:
        text = f.read()
    texts = [t or "" for t in TEXTS]
    want = load_pairs(text).encode(texts)[0].tolist()
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    monkeypatch.setattr(byte_pairs, "WORDS_AT_ONCE", 10)
    assert byte_pairs.BytePairs(text).encode(texts)[0].tolist() == want


def test_query_digests(spark, docs, library, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = set()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.add((i, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert {tuple(r) for r in queries.document_byte_pairs(spark, str(tmp_path)).collect()} == want


def test_counts_of_a_million_spaces(spark, file, library):
    texts = ["a" + " " * 1_000_000 + "b", "a" + "\n" * 1_000_000 + "b", "x " + "長い文" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, file).collect()} == {i: len(library.encode(t).ids) for i, t in enumerate(texts)}
