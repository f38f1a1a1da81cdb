"""Connected components against a union-find brute force."""

from __future__ import annotations

import random

from sluice.operators import graph


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(45)] + [(100, 101), (101, 102), (103, 103)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == expected


def test_long_chain_and_hub(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, n) for n in range(1001, 1400)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(chain + star, "src long, dst long")).collect()}
    assert got == {n: 0 for n in range(601)} | {n: 1000 for n in range(1000, 1400)}
