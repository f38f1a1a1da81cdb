"""Digests, proofs and roots equal those of a plain recursive tree."""

from __future__ import annotations

import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest
from sluice.tables import read_table


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each node its list of (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = nodes[at[i] // 3 * 3:at[i] // 3 * 3 + 3]
            path.append(("".join(run[:at[i] % 3]), "".join(run[at[i] % 3 + 1:])))
        at = [a // 3 for a in at]
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain(rows):
    """Expected output for (doc_id, source, lang, n_chars, text) rows."""
    name = lambda r: b"" if r[1] is None else b"=" + r[1].encode()
    rows = sorted(rows, key=lambda r: (name(r), r[0] is not None, r[0] or 0, leaf_of(r)))
    groups = [list(g) for _, g in groupby(rows, name)]
    trees = [tree([leaf_of(r) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    out = []
    for g, (subroot, paths), top in zip(groups, trees, upper):
        for row, path in zip(g, paths):
            path = path + top
            node = leaf_of(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                node = leaf_of((*row[:4], row[4] and row[4].replace("\n", "")))
            for before, after in path:
                node = h(before, node, after)
            out.append((row[0], leaf_of(row), subroot, root, h(*(b + a for b, a in path)), node, node == root))
    return sorted(out, key=repr)


def written(spark, folder, rows):
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, root string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, manifest.document_manifest(spark, folder).collect()), key=repr)


def test_odd_rows(spark, scratch):
    # Made up for the test: nulls, repeated rows and ids, a lone leaf, non-ASCII sources, a very long text.
    rows = [(i, "a", "en", i, f"line\n{i}") for i in range(30)] + [(i, None, None, None, None) for i in range(4)] + [
        (7, "é", "de", 1, ""), (9, "-", None, 2, "ü\n" * 100000), (None, "a", "en", 1, "n\n"), (5, "a", "en", 5, "line\n5"), (5, "a", "en", 5, "other")]
    assert written(spark, scratch, rows) == plain(rows)


@pytest.mark.parametrize("n", [0, 1, 2, 4])
def test_few_rows(spark, scratch, n):
    rows = [(i, "s", "en", 1, "t\n") for i in range(n)]
    assert written(spark, scratch, rows) == (plain(rows) if rows else [])


def test_trees_higher_than_one_shuffle(spark, scratch):
    rows = [(i, "big" if i % 5 else f"s{i % 7}", "en", i, f"{i}\n") for i in range(6000)]
    assert written(spark, scratch, rows) == plain(rows)


def test_whole_tables(spark, data_dir):
    for name in ("sf0.01", "odd"):
        rows = [tuple(r) for r in read_table(spark, f"{data_dir}/{name}", "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()]
        got = sorted(map(tuple, manifest.document_manifest(spark, f"{data_dir}/{name}").collect()), key=repr)
        assert got == plain(rows)
