"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Texts become hashed counts of runs of one to three letters. Document
frequencies are counted over every labelled text; the weights are learned from
a bounded sample of distinct texts of each language with follow-the-regularised-leader steps under an elastic-net
penalty, and a temperature fitted on texts kept out of training turns the
scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.sums import summed
from sluice.tables import read_table, ship_package

BITS = 15
#: Distinct labelled texts of each language that the weights are learned from, at most.
MAX_TRAINING_TEXTS = 2500
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # n-gram x language; the last row is the bias
    temperature: float = 1.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a whole text and their counts; both empty without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.where(letter, codes, np.uint32(32))
    codes = np.concatenate([[np.uint32(32)], codes[letter | np.concatenate([[False], letter[:-1]])], [np.uint32(32)]])
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    counts = np.bincount(np.concatenate([one, two * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)]) >> np.uint32(32 - BITS),
                         minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(np.float64)


def _features(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = counts * idf[found]
    norm = np.sqrt(values @ values)
    return found, values / norm if norm else values


class PackedTexts(Sequence):
    """N-gram counts of many texts, each kept in as few bytes as it needs and weighted only when it is asked for."""

    def __init__(self, packed: list[tuple[bytes, bytes]], idf: np.ndarray):
        self.packed, self.idf = packed, idf

    @staticmethod
    def pack(text: str | None) -> tuple[bytes, bytes]:
        found, counts = gram_counts(text)
        return found.astype(np.uint16).tobytes(), counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()

    def __len__(self) -> int:
        return len(self.packed)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        at, counts = self.packed[i]
        at = np.frombuffer(at, np.uint16)
        at, values = _features(at, np.frombuffer(counts, f"u{len(counts) // len(at)}"), self.idf)
        return at, values.astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, kinds: int, *, epochs: int = 3,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.5) -> np.ndarray:
    """Weights (``size + 1`` x ``kinds``, the last row a bias) of a softmax model on sparse rows."""
    z, n = np.zeros((size + 1, kinds)), np.zeros((size + 1, kinds))

    def weights(z, n):
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, values = np.append(rows[i][0], size), np.append(rows[i][1], 1.0)
            w = weights(z[at], n[at])
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            step = values[:, None] * error
            z[at] += step - (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / alpha * w
            n[at] += step * step
    return weights(z, n)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a language.

    All of them count towards the document frequencies. Of each language, the
    ``max_texts`` distinct texts with the smallest hash train the weights, a
    fifth of them the temperature. Without labelled rows the model knows no language.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")

    def frequencies(batches):
        total = np.zeros((1 << BITS) + 1)
        for batch in batches:
            for text in batch.column(0):
                total[gram_counts(text.as_py())[0]] += 1
                total[-1] += 1
        return total

    seen = summed(known.select("text"), frequencies)
    if seen is None:
        return LanguageModel([], np.ones(1 << BITS), np.zeros(((1 << BITS) + 1, 0)))
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    keyed = known.withColumn("draw", F.xxhash64("text", "lang"))
    # Hashes are spread evenly, so a share of their range holds that share of the distinct texts; the surplus is cut off below.
    share = (1.25 * max_texts + 20) / F.approx_count_distinct("draw")
    last = F.when(share < 1, (share * 2.0**64 - 2.0**63).cast("long")).otherwise(F.lit(2**63 - 1))
    limits = F.broadcast(keyed.groupBy("lang").agg(last.alias("last")))
    drawn = keyed.join(limits, "lang").where(F.col("draw") <= F.col("last")).dropDuplicates(["draw"])

    def sampled(batches):
        for batch in batches:
            rows = [PackedTexts.pack(t.as_py()) for t in batch.column(0)]
            yield pa.record_batch([*(pa.array([r[n] for r in rows], pa.binary()) for n in (0, 1)), batch.column(1), batch.column(2)],
                                  names=["at", "counts", "lang", "draw"])

    ship_package(labelled.sparkSession)
    found = drawn.select("text", "lang", "draw").mapInArrow(sampled, "at binary, counts binary, lang string, draw long").collect()
    by_language = groupby(sorted((r for r in found if r.at), key=lambda r: (r.lang, r.draw)), key=lambda r: r.lang)
    sample = [(r, n % 5 == 4) for _, rows in by_language for n, r in enumerate(islice(rows, max_texts))]
    languages = sorted({r.lang for r, _ in sample})
    if not languages:
        return LanguageModel([], idf, np.zeros(((1 << BITS) + 1, 0)))
    labels = np.array([languages.index(r.lang) for r, _ in sample])
    held = np.array([kept_out for _, kept_out in sample])
    learned, kept = (PackedTexts([(r.at, r.counts) for r, h in sample if h == side], idf) for side in (False, True))
    weights = follow_the_leader(learned, labels[~held], 1 << BITS, len(languages))
    if not held.any():
        return LanguageModel(languages, idf, weights)
    scores = np.array([v @ weights[at] + weights[-1] for at, v in kept])
    grid = np.geomspace(0.02, 5, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(scores)), labels[held]] + 1e-12).mean() for t in grid]
    return LanguageModel(languages, idf, weights, float(grid[int(np.argmin(losses))]))


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``struct<lang string, score double>`` of each whole text; ``und`` and 0 for null and texts without a letter."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        found = []
        for text in texts:
            at, values = _features(*gram_counts(text), known.idf)
            if not len(at) or not known.languages:
                found.append((UNDETERMINED, 0.0))
                continue
            chance = _softmax((values @ known.weights[at] + known.weights[-1]) / known.temperature)
            found.append((known.languages[int(chance.argmax())], float(chance.max())))
        return pd.DataFrame(found, columns=["lang", "score"])

    return predicted(text)


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept out of training: a fixed share of the keys, by checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language and confidence of every document, and whether the document was kept out of training."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
