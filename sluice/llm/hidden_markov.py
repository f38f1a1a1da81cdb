"""Hidden Markov language model over words.

Latent states choose word classes (hashed words), and a class chooses its word
by corpus frequency. Every Baum-Welch round reads all training texts; each task
sums expected counts and only the sums leave it. Word frequencies come from one
shuffle of distinct words. A text's probability is exact: the scaled forward
recursion runs over all of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import wordshuffle
from sluice.llm.shingles import word_hashes
from sluice.llm.sums import summed
from sluice.tables import read_table, stored

STATES, CLASSES, ROUNDS = 6, 2048, 4
#: The class after the last one stands for the end of a text.
END = CLASSES
#: Words per training sequence; long texts train as several. Scoring never cuts a text.
PASSAGE = 128
PSEUDO = 0.1


@dataclass
class HiddenMarkov:
    start: np.ndarray  # state
    moves: np.ndarray  # state x next state
    emits: np.ndarray  # class x state, each column sums to 1


def _initial() -> HiddenMarkov:
    draw = np.random.default_rng(3)
    emits = draw.dirichlet(np.full(CLASSES + 1, 2.0), STATES).T
    return HiddenMarkov(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), emits)


def _classes(text: str | None) -> np.ndarray:
    return np.append((word_hashes(text) % np.uint64(CLASSES)).astype(np.int64), END)


def _expected(passages: np.ndarray, lengths: np.ndarray, model: HiddenMarkov) -> np.ndarray:
    """Expected starts, moves and emissions of passages (rows, padded to one width), as one flat array."""
    n, width = passages.shape
    seen = model.emits[passages]
    forward, scale = np.empty((width, n, STATES)), np.ones((width, n))
    state = model.start * seen[:, 0]
    for t in range(width):
        if t:
            state = (forward[t - 1] @ model.moves) * seen[:, t]
        scale[t] = state.sum(axis=1)
        forward[t] = state / scale[t][:, None]
    back = np.ones((n, STATES))
    moves, emits = np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES))
    share = np.empty((width, n, STATES))
    for t in range(width - 1, -1, -1):
        inside = (t < lengths)[:, None]
        share[t] = forward[t] * back * inside
        if t:
            ahead = seen[:, t] * back / scale[t][:, None]
            moves += (forward[t - 1] * inside).T @ ahead
            back = np.where(inside, ahead @ model.moves.T, 1.0)
    flat = passages.T.ravel()
    for s in range(STATES):
        emits[:, s] = np.bincount(flat, weights=share[:, :, s].ravel(), minlength=CLASSES + 1)
    return np.concatenate([share[0].sum(axis=0), (moves * model.moves).ravel(), emits.ravel()])


def train(texts: DataFrame, rounds: int = ROUNDS) -> tuple[HiddenMarkov, np.ndarray]:
    """The model after ``rounds`` of Baum-Welch over all ``texts`` (one column), and the uses of each class."""
    model, uses = _initial(), np.zeros(CLASSES + 1)
    size = STATES + STATES * STATES + (CLASSES + 1) * STATES

    for _ in range(rounds):
        def counts(batches, model=model):
            total = np.zeros(size + CLASSES + 1)
            held: list[np.ndarray] = []

            def flush():
                lengths = np.array([len(p) for p in held])
                passages = np.full((len(held), PASSAGE), END)
                passages[np.arange(PASSAGE) < lengths[:, None]] = np.concatenate(held)
                total[:size] += _expected(passages, lengths, model)
                held.clear()

            for batch in batches:
                for text in batch.column(0):
                    found = _classes(text.as_py())
                    total[size:] += np.bincount(found, minlength=CLASSES + 1)
                    held += np.split(found, range(PASSAGE, len(found), PASSAGE))
                    if len(held) > 2000:
                        flush()
            if held:
                flush()
            return total

        total = summed(texts, counts)
        if total is None:
            break
        start, moves, emits = np.split(total[:size], [STATES, STATES + STATES * STATES])
        uses = total[size:]
        moves, emits = moves.reshape(STATES, STATES) + 1e-3, emits.reshape(CLASSES + 1, STATES) + PSEUDO
        model = HiddenMarkov((start + 1e-3) / (start + 1e-3).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model, uses


def log_likelihood(classes: np.ndarray, lengths: np.ndarray, model: HiddenMarkov) -> np.ndarray:
    """log10 probability of the class sequences that stand one after another in ``classes``, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    total, state = np.zeros(len(lengths)), np.tile(model.start, (len(lengths), 1))
    for t, n in enumerate(active):
        state = (state[:n] @ model.moves if t else state[:n]) * model.emits[classes[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    back = np.empty(len(lengths))
    back[order] = total
    return back


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model of the rows where ``training`` (an expression over ``id_col``) holds.

    Returns ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (independent words) and ``score``, both log10. A token is a
    lower-cased word or the end of the text; null and empty texts are just an
    end. Other columns are not read. ``docs`` must come from stored files.
    """
    marked = docs.select(F.struct(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training")).alias("id"),
                         F.col(text_col).cast("string").alias("text"), F.spark_partition_id().alias("scan"))
    model, uses = train(marked.where("id.training").select("text"))
    parts = wordshuffle.default_parts(docs)

    def cut(text):
        return text.encode().lower().split()

    def answer(words, counts):
        kinds = word_hashes(b" ".join(words.to_pylist()).decode()) % np.uint64(CLASSES)
        return pa.record_batch([pa.array(counts), pa.array(kinds.astype(np.int16))], names=["count", "kind"])

    def distinct(found):
        return np.bincount(found.column("kind").to_numpy()[found.column("count").to_numpy() > 0], minlength=CLASSES)

    answers = stored(wordshuffle.word_answers(marked, cut, answer, parts, distinct, lambda ids: ids.field("training").to_numpy(zero_copy_only=False)),
                     "word_counts")
    kinds = summed(answers.where("summary is not null").select("summary"),
                   lambda batches: sum((np.frombuffer(v.as_py(), np.float64) for b in batches for v in b.column(0)), np.zeros(CLASSES)))
    ends, tokens = uses[END], uses.sum()
    kinds = np.append(np.zeros(CLASSES) if kinds is None else kinds, float(ends > 0))
    base_total = np.log10(tokens + PSEUDO * (kinds.sum() + 1))
    # Within a class words keep their frequency; one more word stands for all unknown ones.
    class_total = np.log10(uses[:-1] + PSEUDO * (kinds[:-1] + 1))

    def finish(ids, answers, codes, lengths):
        counts, found = (answers.column(c).to_numpy() for c in ("count", "kind")) if answers else (np.zeros(0), np.zeros(0, np.int64))
        doc = np.repeat(np.arange(len(lengths)), lengths)
        log_count = np.log10(counts + PSEUDO)
        sums = lambda values: np.bincount(doc, weights=values[codes], minlength=len(lengths))
        base = sums(log_count) + np.log10(ends + PSEUDO) - (lengths + 1) * base_total
        classes = np.insert(found[codes].astype(np.int64), np.cumsum(lengths), END)
        whole = log_likelihood(classes, lengths + 1, model) + sums(log_count - class_total[found])
        known = sums((counts > 0).astype(np.float64)).astype(np.int64) + int(ends > 0)
        return pa.table([ids.field("id"), pa.array(lengths + 1), pa.array(known), pa.array(np.full(len(lengths), int(tokens))), pa.array(base), pa.array(whole)],
                        names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return wordshuffle.rejoined(marked, cut, answers, parts, finish, schema).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under the hidden Markov model and under independent words.

    A tenth of the documents, by checksum of the id, is kept out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score(read_table(spark, base_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
