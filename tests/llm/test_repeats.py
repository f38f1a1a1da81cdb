"""Bytes kept equal those of a scan that remembers every string of 100 bytes."""

from __future__ import annotations

import os

from sluice.llm import repeats


def plain(rows):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(part)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def test_odd_rows(spark, scratch):
    # Made up for the test.
    line = "".join(chr(97 + i * i % 23) for i in range(130))
    rows = [(5, line), (3, "x" + line[:99]), (9, "é" + line + "y" + line[10:115]), (1, None), (2, ""), (7, "a" * 250), (8, "ab" * 3000), (None, line[5:120])]
    spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, chunk string").repartition(3).write.parquet(f"{scratch}/d")
    docs = spark.read.parquet(f"{scratch}/d")
    assert sorted(((*r[:4], bytes(r[4])) for r in repeats.remove_repeats(docs).collect()), key=str) == plain(rows)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    got = sorted(((*r[:4], bytes(r[4])) for r in repeats.remove_repeats(docs).collect()), key=str)
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()]) and sum(g[2] for g in got) > 0
