"""Vector codes and hard negatives against plain versions that compute every distance and every score."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from steward.llm import hard_negatives, queries
from steward.llm.hard_negatives import mine_hard_negatives
from steward.llm.vector_codes import compress_vectors

ODD = [(9001, None, 1), (9002, [0.1, None] * 4, 1), (9003, [float("nan")] * 8, 2), (9004, [float("inf")] * 8, 2), (9005, [0.0] * 8, None),
       (9006, [0.5] * 8, None), (9007, [0.0] * 8, 3)]
SCHEMA = "vec_id long, embedding array<double>, label int, codes string, score double"


def table(spark, seed: int, n: int, repeat: int = 40):
    """Vectors round a few centres, some of them equal, with odd ones and columns named like new ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, 8))
    points = centres[rng.integers(0, 9, n)] + rng.normal(size=(n, 8)) * rng.choice([0.05, 0.6], (n, 1))
    points[-repeat:] = points[:repeat]
    rows = [(int(i), p.tolist(), int(rng.integers(0, 4))) for i, p in zip(rng.permutation(n), points)] + ODD
    return rows, spark.createDataFrame([(*r, "clash", 0.5) for r in rows], SCHEMA).repartition(5)


def usable(rows):
    return sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))


def plain_codes(rows, entries, rounds):
    rows = usable(rows)
    points = np.floor(np.array([v for _, v, _ in rows]) * 1024).astype(np.int64).reshape(len(rows), 4, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((points[:, :, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(2)
        for part in range(4) if turn < rounds else []:
            for entry in range(books.shape[1]):
                own = points[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return {i: (bytes(c.tolist()), int(d.min(1).sum())) for (i, _, _), c, d in zip(rows, codes, apart)}, books


@pytest.mark.parametrize("n,entries,rounds", [(900, 256, 4), (900, 50, 6), (60, 256, 4)])
def test_codes_equal_those_of_all_distances(spark, n, entries, rounds):
    rows, vectors = table(spark, n + entries, n)
    coded, books = compress_vectors(vectors, entries=entries, rounds=rounds)
    want, want_books = plain_codes(rows, entries, rounds)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == want
    assert np.array_equal(books, want_books)


def test_codes_of_nothing_and_of_repeated_rows(spark):
    _, vectors = table(spark, 1, 100)
    assert compress_vectors(vectors.where("vec_id < 0"))[0].count() == 0
    assert compress_vectors(vectors.where("embedding is null"))[0].count() == 0
    twice = compress_vectors(vectors.union(vectors), entries=16)[0]
    assert twice.count() == 2 * 103 and twice.distinct().count() == 103


def plain_negatives(rows, chosen):
    rows = [r for r in usable(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    out = set()
    for a in np.flatnonzero(chosen(ids)):
        score = points @ points[a]
        order = np.lexsort((ids, -score))
        near = [i for i in order if labels[i] == labels[a] and i != a][:5]
        for p in near:
            far = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {(int(ids[a]), int(ids[p]), rank, int(ids[i]), int(score[p]), int(score[i])) for rank, i in enumerate(far, 1)}
    return out


@pytest.mark.parametrize("numbers", [1 << 22, 1500])
def test_negatives_equal_those_of_all_scores(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "TILE_NUMBERS", numbers)  # one tile, then many
    rows, vectors = table(spark, 5, 1200)
    got = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect()]
    assert len(got) == len(set(got)) > 1000
    assert set(got) == plain_negatives(rows, lambda ids: ids % 4 == 0)


def test_negatives_of_nothing_and_of_repeated_rows(spark):
    rows, vectors = table(spark, 6, 80)
    assert mine_hard_negatives(vectors.where("vec_id < 0"), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0
    got = [tuple(r) for r in mine_hard_negatives(vectors.union(vectors), F.lit(True)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda ids: ids >= 0)


def test_code_query_digests(spark, tmp_path):
    rows, vectors = table(spark, 7, 300)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain_codes(rows, 256, 4)
    labels = {i: label for i, _, label in rows}
    total = {label: sum(e for i, (_, e) in want.items() if labels[i] == label) for label in labels.values()}
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    got = {tuple(r) for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    assert got == {(i, codes.hex(), e, total[labels[i]], digest) for i, (codes, e) in want.items()}
