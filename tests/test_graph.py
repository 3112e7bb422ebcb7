"""Components by contraction equal those of union-find, also on long chains and hubs."""

from __future__ import annotations

import random

from steward.operators.graph import connected_components


def plain(links: list[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(2000)]
    hub = [(5000, 5000 + i) for i in range(1, 400)]
    mixed = [(rng.randrange(10000, 11000), rng.randrange(10000, 11000)) for _ in range(600)]
    links = [(a, b) for a, b in chain + hub + mixed + hub if a != b]
    got = connected_components(spark.createDataFrame(links + [(7, 7)], "left long, right long"))
    assert {r.node: r.component for r in got.collect()} == plain(links)


def test_no_links_give_no_rows(spark):
    links = spark.createDataFrame([(1, 1), (2, None)], "left long, right long")
    assert connected_components(links).collect() == []
