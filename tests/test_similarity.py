"""Blocked similarity join against NumPy brute force, with ties, zeros and few items."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sluice.operators import similarity


def brute_topk(q, items, k):
    out = {}
    for qid, qv in q:
        qv = np.asarray(qv, float)
        if not np.any(qv):
            continue
        scored = []
        for iid, iv in items:
            iv = np.asarray(iv, float)
            if not np.any(iv) or len(iv) != len(qv):
                continue
            scored.append((round(float(qv @ iv / np.linalg.norm(qv) / np.linalg.norm(iv)), 12), iid))
        scored.sort(key=lambda t: (-t[0], t[1]))
        out[qid] = [iid for _, iid in scored[:k]]
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, vec array<double>")


def test_exact_topk_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    items = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    items += [(1000, items[3][1]), (1001, items[3][1])]  # exact duplicates tie
    items += [(2000, [0.0] * 8)]  # a zero vector never matches
    queries = [(i, rng.normal(size=8).round(1).tolist()) for i in range(40)] + [(99, items[3][1]), (98, [0.0] * 8)]
    got_df = similarity.topk_similar(similarity.usable_vectors(frame(spark, queries), "id", "vec"),
                                     similarity.usable_vectors(frame(spark, items), "id", "vec"), k=3, block_rows=64)
    got = {}
    for r in got_df.orderBy("q_id", "rank").collect():
        got.setdefault(r.q_id, []).append(r.i_id)
    assert got == brute_topk(queries, items, 3)
    assert got[99] == [3, 1000, 1001]


def test_small_inputs_give_every_core_a_share(spark, monkeypatch):
    rng, met, meeting = np.random.default_rng(6), [], similarity._meeting
    monkeypatch.setattr(similarity, "_meeting", lambda *a: met.append(meeting(*a)) or met[-1])
    queries, items = rng.normal(size=(2000, 4)), rng.normal(size=(4000, 4))
    got = similarity.topk_similar(*(frame(spark, list(enumerate(side.tolist()))) for side in (queries, items)), k=1).collect()
    unit = [side / np.linalg.norm(side, axis=1, keepdims=True) for side in (queries, items)]
    assert {r.q_id: r.i_id for r in got} == dict(enumerate((unit[0] @ unit[1].T).argmax(axis=1).tolist()))
    assert met[0].select("qb", "ib").distinct().count() >= spark.sparkContext.defaultParallelism


def test_fewer_items_than_k(spark):
    got = similarity.topk_similar(frame(spark, [(1, [1.0, 0.0])]), frame(spark, [(5, [1.0, 1.0])]), k=3).collect()
    assert [(r.q_id, r.rank, r.i_id) for r in got] == [(1, 1, 5)]


def test_pairs_above_threshold(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 6))
    rows = [(i, base[i].tolist()) for i in range(30)] + [(100 + i, (base[i] * 2).tolist()) for i in range(5)]
    got = {(r.a, r.b) for r in similarity.pairs_above(frame(spark, rows), 0.98, block_rows=8).collect()}
    expected = set()
    for x, xv in rows:
        for y, yv in rows:
            xv_, yv_ = np.asarray(xv), np.asarray(yv)
            if x < y and round(float(xv_ @ yv_ / np.linalg.norm(xv_) / np.linalg.norm(yv_)), 12) >= 0.98:
                expected.add((x, y))
    assert got == expected and len(got) >= 5


def test_approx_recall(spark, sf001):
    from sluice.plans import entity_jobs

    exact = {(r.unresolved_id, r.resolved_id) for r in entity_jobs.candidate_topk(spark, sf001).collect()}
    approx = entity_jobs.candidate_topk_approx(spark, sf001).collect()
    hits = sum((r.unresolved_id, r.resolved_id) in exact for r in approx)
    assert hits >= 0.9 * len(exact)


def test_pruned_pairs_equal_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(60, 6))
    rows = [(i, base[i].tolist()) for i in range(60)]
    rows += [(100 + i, (base[i] + rng.normal(scale=0.05, size=6)).tolist()) for i in range(20)]
    rows += [(200 + i, (base[i] * 3).tolist()) for i in range(10)]
    df = frame(spark, rows)
    full = {(r.a, r.b) for r in similarity.pairs_above(df, 0.98, block_rows=16).collect()}
    pruned = {(r.a, r.b) for r in similarity.pairs_above_pruned(df, 0.98, n_clusters=7, block_rows=16).collect()}
    assert pruned == full and len(full) >= 20


def group(queries, items, **more):
    """A block of queries beside a block of items, as a task gets them."""
    sides = np.repeat([0, 1], [len(queries), len(items)])
    vecs = pa.array([*queries, *items], pa.list_(pa.float64()))
    return pa.table({"side": sides, "id": np.arange(len(sides)), "vec": vecs} | more)


def peak_mb(run, table):
    tracemalloc.start()
    try:
        return run(table), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_approx_task_stays_small_with_many_clusters_and_ties(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(400, 4))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    clusters = pa.array([None] * 4000 + [n % 400 for n in range(4000)], pa.int32())
    table = group(np.ones((4000, 4)), np.ones((4000, 4)), cluster=clusters)
    found, mb = peak_mb(similarity._local_topk(3, 12, centers, 120), table)
    assert mb < 100
    visited = np.sort(np.argsort(-(centers @ np.ones(4)))[:120])
    assert found.num_rows == 3 * 4000 and found["i_id"].to_pylist()[:3] == [4000 + int(n) for n in visited[:3]]


def test_exact_task_stays_small_with_ties(spark):
    found, mb = peak_mb(similarity._local_topk(3, 12), group(np.ones((4000, 4)), np.ones((4000, 4))))
    assert mb < 100
    assert found["i_id"].to_pylist() == [4000, 4001, 4002] * 4000


def test_forest_connects_what_all_pairs_connect(spark):
    from sluice.operators import graph

    rng = np.random.default_rng(3)
    base = rng.normal(size=(6, 6))
    rows = [(i, (base[i % 6] + rng.normal(scale=0.02, size=6)).tolist()) for i in range(300)]
    df = frame(spark, rows)

    def groups(pairs):
        return sorted(map(tuple, graph.connected_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))).collect()))

    full = similarity.pairs_above(df, 0.98, block_rows=1000)
    assert full.count() > 6000
    for found, pieces in ((similarity.pairs_above(df, 0.98, block_rows=1000, forest=True), 1),
                          (similarity.pairs_above_pruned(df, 0.98, n_clusters=9, block_rows=100, forest=True), 15)):
        assert found.count() < 300 * pieces
        assert found.join(full, ["a", "b"]).count() == found.count()
        assert groups(found) == groups(full)
