"""Entity and request reports against plain NumPy / Python versions."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from sluice.functions.records import ATTRIBUTES
from sluice.plans import entity_jobs, rest_jobs


def vectors(spark, base, side):
    rows = spark.read.parquet(os.path.join(base, "record_vectors.parquet")).collect()
    return {r.record_id: np.asarray(r.embedding, float) for r in rows if r.side == side and np.any(np.asarray(r.embedding))}


def top3(q, items):
    ids = sorted(items)
    m = np.vstack([items[i] for i in ids])
    out = {}
    for qid, v in q.items():
        sims = m @ v / (np.linalg.norm(m, axis=1) * np.linalg.norm(v))
        order = sorted(range(len(ids)), key=lambda j: (-round(float(sims[j]), 12), ids[j]))[:3]
        out[qid] = [ids[j] for j in order]
    return out


def clean_answers(spark, base):
    best = {}
    for r in spark.read.parquet(os.path.join(base, "match_labels.parquet")).collect():
        key = (r.labeled_at, r.resolved_id is None, -(r.resolved_id or 0))
        if r.unresolved_id not in best or key > best[r.unresolved_id][0]:
            best[r.unresolved_id] = (key, r.resolved_id)
    return {u: v for u, (_, v) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recall_report(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    cands = top3(vectors(spark, base, "unresolved"), vectors(spark, base, "resolved"))
    answers = {u: a for u, a in clean_answers(spark, base).items() if a is not None}
    want = {}
    for k in (1, 2, 3):
        hits = sum(1 for u, a in answers.items() if a in cands.get(u, [])[:k])
        want[k] = (len(answers), hits, hits / len(answers) if answers else None)
    got = {r.k: (r.labelled, r.hits, r.recall) for r in entity_jobs.candidate_recall_report(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_groups(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    recs = spark.read.parquet(os.path.join(base, "unresolved_records.parquet")).collect()
    ids = {r.record_id for r in recs}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_text = {}
    for r in recs:
        t = " | ".join((getattr(r, a) or "") for a in ATTRIBUTES).lower().strip()
        t = re.sub(r"\s+", " ", t)
        by_text.setdefault(t, []).append(r.record_id)
    for members in by_text.values():
        for m in members[1:]:
            link(members[0], m)
    vec = {i: v for i, v in vectors(spark, base, "unresolved").items() if i in ids}
    keys = sorted(vec)
    for x in range(len(keys)):
        for y in range(x + 1, len(keys)):
            a, b = vec[keys[x]], vec[keys[y]]
            if round(float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))), 12) >= 0.98:
                link(keys[x], keys[y])
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    got = {r.record_id: (r.group_id, r.group_size) for r in entity_jobs.unresolved_duplicate_groups(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_table(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    groups = {}
    for q in spark.read.parquet(os.path.join(base, "api_requests.parquet")).collect():
        url = (q.url.strip() if q.url is not None else "") or None
        groups.setdefault(url, []).append(q)
    want = {u: (len(qs), min(q.requested_at for q in qs), min(qs, key=lambda q: q.request_id).purpose)
            for u, qs in groups.items()}
    got = {r.url: (r.requests, r.first_requested_at, r.purpose) for r in rest_jobs.rest_request_table(spark, base).collect()}
    assert got == want
