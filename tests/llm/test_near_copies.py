"""Large groups of near-copies that mostly lie just under the limit, against all pairs. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from steward.llm.near_duplicates import group_near_duplicates


def family(rng: random.Random, base: list[str], copies: int, edits: range) -> list[list[str]]:
    """Copies of a text, each with some words replaced by new ones."""
    made = []
    for _ in range(copies):
        text = list(base)
        for at in rng.sample(range(len(text)), rng.choice(edits)):
            text[at] = f"new{rng.randrange(3000)}"
        made.append(text)
    return made


def smallest_reached(texts: list[list[str]], percent: int) -> list[int]:
    sets = [{tuple(t[i:i + 3]) for i in range(len(t) - 2)} for t in texts]
    label = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_just_under_the_limit(spark, seed):
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(150)]
    sibling = base[:128] + [f"s{i}" for i in range(22)]  # shares about three quarters with the base
    far = family(rng, base, 1, range(11, 12))[0]
    texts = (family(rng, base, 150, range(1, 13)) + family(rng, sibling, 80, range(1, 8))
             + family(rng, far, 12, range(1, 3))  # near each other by shingles that few hold
             + [base[:k] for k in range(100, 150, 7)])  # a chain of cuts, each near the next
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in group_near_duplicates(docs, 3, 85).collect()}
    want = dict(enumerate(smallest_reached(texts, 85)))
    assert len(set(want.values())) > 20
    assert got == want
