"""Toxicity scores from a subsequence string-kernel support vector machine with Nyström landmarks.

Two words are similar if they share subsequences of three characters, gaps
costing a decay, so an insult is recognised with letters put in or left out. Two
machines judge a text. One looks for its most toxic word: training picks the
word of each toxic sample text that tells it from clean ones and maps words onto
landmark words. The other compares whole texts, rare subsequences counting more,
with the training texts as landmarks; it finds texts whose words are harmless one
by one, in any language. Landmarks and machine fold into one weight per
subsequence, so scoring takes no kernel matrix. Texts kept out of both machines
settle how much each of them counts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.language import held_out
from sluice.tables import read_table, ship_package

#: A subsequence spans at most SPAN characters; each character of the span costs DECAY.
BITS, SPAN, DECAY = 18, 8, 0.7
#: Bits of a hashed subsequence that count when whole texts are compared, and texts that are scored together.
TEXT_BITS, TOGETHER = 14, 500
LANDMARKS = 200
#: How clearly a word must mark toxic texts to start from (log ratio times root of its texts).
TELLING = 12
#: Labelled texts of each kind that the machine is fitted on, at most.
MAX_TEXTS = 1500
_MARKS = str.maketrans("", "", ".,;:!?\"'()[]{}<>|%$&#*_-/\\")
_STEPS = [(i, j) for i, j in combinations(range(1, SPAN), 2)]


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per hashed subsequence of a word
    bias: float
    rarity: np.ndarray  # one per hashed subsequence of a text
    text_weights: np.ndarray
    text_bias: float
    line: np.ndarray  # what the worst word, the whole text and a constant count


def words_of(text: str | None) -> list[str]:
    """Distinct lower-case words without punctuation; letters that stand alone in a row also count as one word."""
    words = (text or "").lower().translate(_MARKS).split()
    found, run = dict.fromkeys(words), []
    for word in [*words, ""]:
        if len(word) == 1:
            run.append(word)
        else:
            if len(run) > 3:
                found["".join(run)] = None
            run = []
    return list(found)


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hashed subsequence and weight of everything the kernel compares; weights of a word have length 1."""
    ends = np.cumsum([len(w) + 2 for w in words])
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    own, keys, values = [], [], []
    for i, j in _STEPS:
        if j < len(codes):
            inside = np.flatnonzero(owner[:-j] == owner[j:])
            key = (codes[inside] * np.uint64(0x9E3779B97F4A7C15) + codes[inside + i]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[inside + j]
            own.append(owner[inside])
            keys.append((key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS))
            values.append(np.full(len(inside), DECAY ** (j - 2)))
    own, keys, values = (np.concatenate(x) if x else np.zeros(0) for x in (own, keys, values))
    own, keys = own.astype(np.int64), keys.astype(np.int64)
    norm = np.bincount(own, weights=values * values, minlength=len(words))
    # A word like "aaaa" repeats its subsequences; their weights add up before they are squared.
    repeats = np.array([2 * len(set(w)) <= len(w) for w in words], bool)
    if repeats.any():
        again = repeats[own]
        pairs, place = np.unique(own[again] << BITS | keys[again], return_inverse=True)
        norm[repeats] = np.bincount(pairs >> BITS, weights=np.bincount(place, weights=values[again]) ** 2, minlength=len(words))[repeats]
    norm = np.sqrt(norm)
    return own, keys, values / norm[own] if len(own) else values


def _word_scores(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    own, keys, values = _subsequences(words)
    return np.bincount(own, weights=values * weights[keys], minlength=len(words)) + bias


def _summed_up(lists: list[list[str]], weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """Score of the worst word (-1 without words) and summed subsequences of every text; each distinct word is taken apart once."""
    places: dict[str, int] = {}
    ids = np.array([places.setdefault(w, len(places)) for words in lists for w in words], np.int64)
    texts = np.repeat(np.arange(len(lists)), [len(words) for words in lists])
    order = np.argsort(ids, kind="stable")
    ids, texts, distinct = ids[order], texts[order], list(places)
    worst, total = np.full(len(lists), -np.inf), np.zeros(len(lists) << TEXT_BITS, np.float32)
    for at in range(0, len(distinct), 5000):
        words = distinct[at:at + 5000]
        own, keys, values = _subsequences(words)
        scores = np.bincount(own, weights=values * weights[keys], minlength=len(words)) + bias
        by_word, sizes = np.argsort(own.astype(np.int16), kind="stable"), np.bincount(own, minlength=len(words))
        inside = slice(*np.searchsorted(ids, [at, at + len(words)]))
        word, text = ids[inside] - at, texts[inside]
        np.maximum.at(worst, text, scores[word])
        uses = sizes[word]
        first = np.cumsum(sizes)[word] - uses - (np.cumsum(uses) - uses)
        picked = by_word[np.repeat(first, uses) + np.arange(uses.sum())]
        np.add.at(total, np.repeat(text << TEXT_BITS, uses) + (keys[picked] >> (BITS - TEXT_BITS)), values[picked].astype(np.float32))
    return np.where(np.isfinite(worst), worst, -1.0), total.reshape(len(lists), -1)


def _directions(sums: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """``sums`` weighted by rarity and brought to length 1 (0 without words), in place."""
    sums *= rarity
    sums /= np.maximum(np.sqrt(np.einsum("ij,ij->i", sums, sums)), 1e-9)[:, None]
    return sums


def _judged(lists: list[list[str]], model: ToxicityModel) -> np.ndarray:
    """Worst word, whole text and a constant for every text, as :attr:`ToxicityModel.line` weighs them."""
    rows = []
    for at in range(0, len(lists), TOGETHER):
        worst, sums = _summed_up(lists[at:at + TOGETHER], model.weights, model.bias)
        known = sums.any(axis=1)
        whole = np.where(known, _directions(sums, model.rarity) @ model.text_weights + model.text_bias, -1.0)
        rows.append(np.column_stack([worst, whole, np.ones(len(worst))]))
    return np.concatenate(rows or [np.zeros((0, 3))])


def _text_machine(toxic: list[list[str]], clean: list[list[str]]) -> tuple[np.ndarray, np.ndarray, float]:
    """Rarity of subsequences, their weights and the bias of a machine over whole texts."""
    lists = toxic + clean
    none = np.zeros(1 << BITS)
    sums = np.concatenate([_summed_up(lists[at:at + TOGETHER], none, 0.0)[1] for at in range(0, len(lists), TOGETHER)])
    rarity = np.log((len(lists) + 1) / ((sums > 0).sum(axis=0) + 1)).astype(np.float32)
    marks = _directions(sums, rarity)
    near = (marks @ marks.T).astype(np.float64)
    size, root = np.linalg.eigh(near)
    fold = root[:, size > 1e-6] / np.sqrt(size[size > 1e-6])
    w = _machine(near @ fold, np.repeat([1.0, -1.0], [len(toxic), len(clean)]))
    return rarity, (fold @ w[:-1]).astype(np.float32) @ marks, float(w[-1])


def _machine(rows: np.ndarray, sign: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last weight is the bias."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())) * len(rows)
    w = np.zeros(rows.shape[1])
    for _ in range(20):
        active = sign * (rows @ w) < 1
        part = rows[active] * share[active][:, None]
        new = np.linalg.solve(part.T @ rows[active] + penalty * np.eye(len(w)), part.T @ sign[active])
        if np.allclose(new, w):
            break
        w = new
    return w


def fit(texts: list[list[str]], labels: list[int], clean_share: float = 1.0) -> ToxicityModel:
    """Learn from word lists of labelled texts; without both labels every score is 0.

    Every fourth text is kept to calibrate on; ``clean_share`` is the share of
    all clean texts that was drawn, relative to that of the toxic ones.
    """
    toxic, clean = ([t for i, (t, y) in enumerate(zip(texts, labels)) if y == kind and i % 4] for kind in (1, 0))
    toxic, clean = ([list(t) for t in dict.fromkeys(map(tuple, group)) if t] for group in (toxic, clean))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(1 << BITS), -1.0, np.zeros(1 << TEXT_BITS, np.float32), np.zeros(1 << TEXT_BITS, np.float32), 0.0, np.array([0.0, 0.0, -50.0]))
    whole_texts = _text_machine(toxic, clean)
    in_toxic, in_clean = (Counter(w for t in group for w in t) for group in (toxic, clean))
    telling = {w: np.log((n / len(toxic)) / ((in_clean[w] + 0.1) / len(clean))) * np.sqrt(n) for w, n in in_toxic.items() if n > 1}
    witness = Counter(w for t in toxic for w in [max(t, key=lambda w: telling.get(w, 0.0))] if telling.get(w, 0.0) > TELLING)
    bad = [w for w, _ in witness.most_common(3000)] or [max(telling or in_toxic, key=lambda w: telling.get(w, 0.0))]
    common = [w for w, _ in in_clean.most_common(3000)]
    rest = sorted(in_clean.keys() - set(common))
    good = common + [rest[i] for i in np.random.default_rng(1).permutation(len(rest))[:6000]]
    for _ in range(3):
        marks = bad[:LANDMARKS // 2] + good[-LANDMARKS // 2:]
        own, keys, values = _subsequences(marks)
        used, place = np.unique(keys), np.full(1 << BITS, -1, np.int32)
        place[used] = np.arange(len(used))
        table = np.zeros((len(marks), len(used)))
        np.add.at(table, (own, place[keys]), values)
        size, root = np.linalg.eigh(table @ table.T)
        fold = root[:, size > 1e-6] / np.sqrt(size[size > 1e-6])
        words = bad + good
        own, keys, values = _subsequences(words)
        shared = place[keys] >= 0
        own, keys, values = own[shared], place[keys[shared]], values[shared]
        near = np.zeros((len(words), len(marks)))
        for i in range(len(marks)):
            near[:, i] = np.bincount(own, weights=values * table[i, keys], minlength=len(words))
        w = _machine(near @ fold, np.repeat([1.0, -1.0], [len(bad), len(good)]))
        weights, bias = np.zeros(1 << BITS), float(w[-1])
        weights[used] = (fold @ w[:-1]) @ table
        # Texts without a telling word join in with the word that looks worst, if it looks toxic.
        scored = [(t, _word_scores(t, weights, bias)) for t in toxic]
        found = Counter(t[int(x.argmax())] for t, x in scored if x.max() > 0)
        bad = [w for w, n in found.most_common(3000) if n > 2 and in_clean[w] * len(toxic) < 0.1 * in_toxic[w] * len(clean)] or bad
        # The next round also learns from the clean words that look worst so far.
        every = sorted(in_clean)
        scores = np.concatenate([_word_scores(every[i:i + 20_000], weights, bias) for i in range(0, len(every), 20_000)])
        known = set(good)
        good += [every[i] for i in np.argsort(-scores)[:1000][::-1] if every[i] not in known]
    model = ToxicityModel(weights, bias, *whole_texts, np.array([1.0, 1.0, 0.0]))
    rows, target = _judged(texts[::4], model), np.array(labels[::4], float)
    stands_for = np.where(target > 0, 1.0, 1 / clean_share)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ model.line, -30, 30)))
        slope = rows.T @ ((chance - target) * stands_for) + 0.01 * model.line
        model.line = model.line - np.linalg.solve((rows * ((chance * (1 - chance) + 1e-6) * stands_for)[:, None]).T @ rows + 0.01 * np.eye(3), slope)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled texts of each kind, those with the smallest hash of their id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = {kind: min(1.0, max_texts / counts.get(kind, 1)) for kind in (0, 1)}
    drawn = [known.where(F.col("label") == kind).orderBy(F.xxhash64("id")).limit(max_texts) for kind in (0, 1)]
    drawn = F.broadcast(drawn[0].unionByName(drawn[1]).dropDuplicates(["id"]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(drawn, "id").toLocalIterator()
    texts = sorted((r.id, [intern(w) for w in words_of(r.text)], r.label) for r in rows)
    return fit([t for _, t, _ in texts], [y for _, _, y in texts], share[0] / share[1])


def toxicity_of(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null and empty texts score like a harmless word."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        known, found, at = shared.value, [np.zeros(0)], 0
        while at < len(texts):
            lists, size = [], 0
            while at < len(texts) and size < 50_000 and len(lists) < TOGETHER:
                lists.append(words_of(texts.iloc[at]))
                size, at = size + len(lists[-1]), at + 1
            found.append(_judged(lists, known) @ known.line)
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(found), -50, 50))))

    return scored(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of documents that are not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = train(docs, labels.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity_of(spark, F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
