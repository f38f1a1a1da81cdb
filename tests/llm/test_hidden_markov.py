"""Base scores against plain counting; likelihoods against the sum over all state paths; held-out texts fit better than by single words."""

from __future__ import annotations

import itertools
import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import hidden_markov as hm


def plain(rows, training):
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i in words if training(i) for w in words[i])
    total = sum(counts.values())
    return {i: (len(ws), sum(w in counts for w in ws), total, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws))
            for i, ws in words.items()}


def test_likelihood_sums_all_paths():
    model, classes = hm._initial(), np.array([3, 9, 3, hm.END, 5, hm.END])
    want = []
    for part in (classes[:4], classes[4:]):
        paths = itertools.product(range(hm.STATES), repeat=len(part))
        want.append(math.log10(sum(model.start[p[0]] * math.prod(model.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(
            model.emits[c, s] for c, s in zip(part, p)) for p in paths)))
    assert np.allclose(hm.log_likelihood(classes, np.array([4, 2]), model), want)


def test_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    want = plain(rows, lambda i: zlib.crc32(str(i).encode()) % 10 != 0)
    got = hm.document_scores(spark, base).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3] and math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark, scratch):
    # Made up for the test.
    rows = [(1, None), (2, ""), (3, "A a\tb"), (4, "x " * 30000), (5, "é É"), (5, "b"), (None, "b")]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, scan int").repartition(2).write.parquet(f"{scratch}/d")
    docs = spark.read.parquet(f"{scratch}/d")
    got = hm.score(docs, F.col("doc_id") <= 4).collect()
    assert len(got) == len(rows) and all(math.isfinite(r.score) for r in got)
    want = plain(rows[:4], lambda i: True)
    assert {r.doc_id: r.n_known for r in got if r.doc_id and r.doc_id < 5} == {i: w[1] for i, w in want.items()}
    assert all(math.isfinite(r.score) for r in hm.score(docs, F.lit(False)).collect())
    assert hm.score(docs.limit(0), F.lit(True)).count() == 0
