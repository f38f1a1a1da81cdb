"""Exact integers equal plain Python; whitened values have the identity as covariance."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from sluice.llm import whitening
from sluice.tables import read_table


def plain(vectors):
    """n and each vector's exact deviation, and the covariance, from Python integers."""
    xs = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(xs), [sum(c) for c in zip(*xs)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(x, sums)) for x in xs]
    centred = np.array([[float(c - Fraction(s, n)) for c, s in zip(x, sums)] for x in xs])
    return deviations, centred, centred.T @ centred / n


def check(rows, vectors, components):
    deviations, centred, covariance = plain(list(vectors.values()))
    table = {(r.vec_id, r.component): r for r in rows}
    assert len(table) == len(rows) == len(vectors) * components
    values = np.array([[table[i, c + 1].whitened for c in range(components)] for i in vectors])
    assert [int(table[i, 1].deviation) for i in vectors] == deviations
    assert np.abs(values.T @ values / len(values) - np.eye(components)).max() < 1e-9
    wide = np.sort(np.linalg.eigvalsh(covariance))[::-1][:components]
    explained = [table[next(iter(vectors)), c + 1].explained for c in range(components)]
    assert explained == pytest.approx(wide / np.trace(covariance), rel=1e-9)
    # Undoing the scale gives the projections on unit vectors that are eigenvectors of the covariance.
    axes = np.linalg.lstsq(centred, values * np.sqrt(wide), rcond=None)[0]
    if components == centred.shape[1]:
        assert np.abs(covariance @ axes - axes * wide).max() < 1e-6 * wide[0]
    assert all(0 <= r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table(spark, data_dir, name):
    base = f"{data_dir}/{name}"
    vectors = {r.vec_id: r.embedding for r in read_table(spark, base, "embeddings").collect() if r.embedding is not None}
    check(whitening.whitened_embeddings(spark, base).collect(), vectors, 32)


def test_odd_rows(spark):
    # Made up for the test: entries of very different size, and vectors that take no part.
    rng = np.random.default_rng(1)
    good = {i: (rng.normal(size=3) * [0.2, 1, 50] + [0, -1e8, 3]).tolist() for i in range(50)}
    odd = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [1.0, float("nan"), 2.0]), (104, [float("inf"), 1.0, 2.0]), (105, [1.0, 2.0])]
    df = spark.createDataFrame([*good.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS n", "'x' AS id", "2 AS x").repartition(5)
    check(whitening.whiten(df).collect(), good, 3)


def test_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<float>")
    got = whitening.whiten(df).collect()
    assert [r.n for r in got] == [3] * 6 and sum(r.whitened is None for r in got) == 3
    assert [r.whitened for r in whitening.whiten(df.where("vec_id = 1")).collect()] == [None, None]
    assert whitening.whiten(df.where("vec_id = 0")).collect() == []


def test_huge_entries(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])], "vec_id long, embedding array<double>")
    assert len(whitening.whiten(df).collect()) == 4


def test_plane_counts():
    values = np.random.default_rng(2).integers(0, 1000, (130, 5))
    counts = whitening.plane_counts(values, 10)
    assert (sum(c << s for s, c in enumerate(counts)) == values.T @ values).all()
