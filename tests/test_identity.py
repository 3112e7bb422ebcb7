"""Plate clusters from the link-propagation job equal those of a plain union-find on the same rows."""

from __future__ import annotations

import pyarrow.parquet as pq

from steward.plans.identity import car_identity_clusters


def brute_force(folder: str) -> dict[str, tuple[str, int, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    plates: set[str] = set()
    for table in ("coach_cars", "car_filings"):
        t = pq.read_table(f"{folder}/{table}.parquet", columns=["car_license", "vin"]).to_pylist()
        for r in t:
            p = (r["car_license"] or "").strip().upper()
            v = (r["vin"] or "").strip().upper()
            if p:
                plates.add(p)
                find("P" + p)
                if v:
                    parent[find("P" + p)] = find("V" + v)
    groups: dict[str, list[str]] = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        ps = sorted(m[1:] for m in members if m[0] == "P")
        vs = [m for m in members if m[0] == "V"]
        for p in ps:
            out[p] = (ps[0], len(ps), len(vs))
    return {p: out[p] for p in plates}


def test_clusters_match_union_find(spark, small_dir, odd_dir, mid_dir):
    for folder in (small_dir, odd_dir, mid_dir):
        got = {r.plate: (r.cluster_plate, r.plates, r.vins) for r in car_identity_clusters(spark, folder).collect()}
        assert got == brute_force(folder)
