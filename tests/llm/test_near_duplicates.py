"""Components equal those of a comparison of all pairs of full sets."""

from __future__ import annotations

import os
import random

from sluice.llm import near_duplicates


def plain(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    posted = {}
    for i, s in enumerate(sets):
        for shingle in s:
            posted.setdefault(shingle, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for shingle in s for j in posted[shingle] if j > i}:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                a, b = find(rows[i][0]), find(rows[j][0])
                root[max(a, b)] = min(a, b)
    return {(i, len(s), find(i)) for (i, _), s in zip(rows, sets)}


def test_made_up_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(500)}" for _ in range(150)]
    rows = [(i, " ".join(w if rnd.random() > 0.012 else f"x{i}" for w in base)) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \t"), (203, "One two"), (204, "one  TWO"), (205, "one two three"), (206, rows[7][1]), (207, "é " * 9)]
    docs = spark.createDataFrame([(*r, "z") for r in rows] + [(None, "one two", "z"), (203, "One two", "y")], "doc_id long, text string, same string")
    got = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    assert {tuple(r) for r in got if r.doc_id is not None} == plain(rows, 3, 85)
    assert [tuple(r) for r in got if r.doc_id is None] == [(None, 1, None)] and len(got) == len(rows) + 2


def test_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    got = near_duplicates.document_components(spark, base).collect()
    assert {tuple(r)[:3] for r in got} == plain(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
