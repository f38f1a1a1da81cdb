"""Held-out accuracy of the language model, and defined results for odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import language


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    got = language.document_languages(spark, base).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(got) > 100
    assert (got.lang_pred == got.lang).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_odd_texts(spark):
    rows = [("the the", None), (None, "en"), ("", "en")] * 3
    for n in range(1, 12):
        rows += [("the cat and the dog " * n, "en"), ("der hund und die katze " * n, "de")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([(None,), ("",), ("123 %%",), ("die katze " * 20000,), ("ÄÖ",)], "text string")
    got = [r.f for r in texts.select(language.language_of(spark, F.col("text"), model).alias("f")).collect()]
    assert [g.lang for g in got[:4]] == ["und", "und", "und", "de"]
    assert got[4].lang in ("de", "en")


def test_copies_and_rare_languages(spark):
    # Made up for the test.
    rows = [(f"the cat number {'x' * n} and the dog", "en") for n in range(400) for _ in range(1 + 300 * (n % 40 == 0))]
    rows += [(f"der hund {'x' * n} und die katze", "de") for n in range(4)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_texts=20)
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([("die katze und der hund",), ("the dog and the cat",)], "text string")
    assert [r.f.lang for r in texts.select(language.language_of(spark, F.col("text"), model).alias("f")).collect()] == ["de", "en"]


def test_no_labels(spark):
    model = language.train(spark.createDataFrame([("a", None)], "text string, lang string"))
    got = spark.createDataFrame([("a",)], "text string").select(language.language_of(spark, F.col("text"), model).alias("f")).first()
    assert tuple(got.f) == ("und", 0.0)


def test_packed_texts_are_small_and_exact():
    idf = np.random.default_rng(1).uniform(1, 5, 1 << language.BITS)
    texts = ["Ein kurzer Satz.", "a" * 70_000 + " und mehr", "word " * 300]  # made up for the test
    packed = language.PackedTexts([language.PackedTexts.pack(t) for t in texts], idf)
    for text, (at, values) in zip(texts, packed, strict=True):
        found, counts = language.gram_counts(text)
        expected = counts * idf[found]
        assert at.tolist() == found.tolist()
        assert values.tolist() == (expected / np.sqrt(expected @ expected)).astype(np.float32).tolist()
    assert len(b"".join(packed.packed[0])) == 3 * len(packed[0][0])
