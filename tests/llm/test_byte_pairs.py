"""Token ids equal those of the tiktoken library, and decoding gives the text back."""

from __future__ import annotations

import hashlib
import os

import tiktoken

from sluice.llm import byte_pairs

# Made up for the test: scripts, blanks, apostrophes, special-token text, one very long word.
ODD = ["", None, " ", "\n\n  a\t b", "it's they'll 'S", "naïve 北京 123４", "<|endoftext|> x", "a" * 30000, "🙂🙂 é́", "a b a b " * 500]


def library():
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})


def test_odd_texts_encode_and_decode_exactly(spark, scratch):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(0, "again", "y"), (None, "no id", None)]
    spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3).write.parquet(f"{scratch}/docs")
    docs, ranks, want = spark.read.parquet(f"{scratch}/docs"), byte_pairs.read_ranks(), library()
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, bytes(r.decoded).decode(), list(r.ids)) for r in got), key=key) == sorted(
        ((i, t or "", want.encode_ordinary(t or "")) for i, t, _ in rows), key=key)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/docs")
    assert byte_pairs.encode(spark.read.parquet(f"{scratch}/docs"), {b"a": 0}).count() == 0


def test_whole_table_digests(spark, data_dir):
    base, want = os.path.join(data_dir, "sf0.001"), library()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = byte_pairs.token_digests(spark, base).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = want.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
