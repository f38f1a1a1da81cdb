"""Remove later copies of long strings, byte by byte, across a whole corpus.

Every position starts a suffix, and what matters of its longest previous factor
is whether it reaches :data:`LENGTH` bytes. Sending every suffix to be ordered
would multiply the corpus, so runs of neighbouring suffixes travel as one: in
each window of :data:`LENGTH` bytes the smallest hash of :data:`SEED` bytes is
its *anchor*, and windows that share an anchor form a *run*. Equal windows have
equal anchors, hence:

1. runs meet by anchor. An anchor that stands once repeats nothing; a run whose
   whole text stands earlier repeats it all;
2. where runs on one anchor differ (at the edges of repeated passages), the
   first of each kind sends its single suffixes. These are put in order, and
   within equal prefixes the nearest smaller position exists for all but the first.

The answers return to the documents, which drop the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import wordshuffle
from sluice.llm.shingles import _BYTES, _mixed, _power_tables
from sluice.tables import read_table, ship_package, stored

LENGTH = 100
SEED = 50
CHUNK_BYTES = 2 << 20
# Windows hashed at a time, few enough for their arrays to stay in the processor's cache.
BLOCK = 1 << 15
_PIECES = "chunk string, part int, payload binary"
_ONCE, _EARLIER, _EDGE = 0, 1, 2


class Runs(NamedTuple):
    """Runs of one chunk: start byte, number of windows, anchor hash and text hash of each, and the hash of every window by start."""

    begin: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    windows: np.ndarray


def _leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For every full window of ``width`` values, the place of its smallest one by the upper 48 bits; the lower 16 carry the place."""
    low = np.uint64(0xFFFF)
    best, span = (values & ~low) | np.arange(len(values), dtype=np.uint64), 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    return (best & low).astype(np.int64)


def _block_runs(data: np.ndarray, whole: np.ndarray) -> Runs:
    """Runs among the windows of ``data`` that ``whole`` marks as lying in one document."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[:len(data)], dtype=np.uint64)])
    seeds = _mixed((sums[SEED:] - sums[:-SEED]) * inverse[:len(data) - SEED + 1])
    windows = _mixed((sums[LENGTH:] - sums[:-LENGTH]) * inverse[:len(data) - LENGTH + 1])
    anchors = np.where(whole, _leftmost_smallest(seeds, LENGTH - SEED + 1), -1)
    begin = np.flatnonzero(np.diff(anchors, prepend=-1))
    size = np.diff(begin, append=len(anchors))
    begin, size = begin[whole[begin]], size[whole[begin]]
    end, place = begin + size - 1 + LENGTH, anchors[begin]
    text = _mixed((sums[end] - sums[begin]) * inverse[begin] + size.astype(np.uint64)) ^ _mixed((place - begin + 1).astype(np.uint64))
    return Runs(begin, size, seeds[place], text, windows)


def _runs(data: list[bytes]) -> Runs:
    joined = np.frombuffer(b"".join(data), np.uint8)
    whole, at = np.ones(len(joined), bool), 0
    for text in data:
        whole[max(at, at + len(text) - LENGTH + 1):at + len(text)] = False
        at += len(text)
    none, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = [Runs(none, none, hashes, hashes, hashes)]
    for start in range(0, len(joined) - LENGTH + 1, BLOCK):
        block = joined[start:start + BLOCK + LENGTH - 1]
        runs = _block_runs(block, whole[start:start + len(block) - LENGTH + 1])
        found.append(runs._replace(begin=runs.begin + start))
    return Runs(*map(np.concatenate, zip(*found)))


def _windows(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Start bytes of all windows of the given runs."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order by ``keys`` (most important first), and where a new value of all but the last key begins in it."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys[:-1]], axis=0)
    return order, new


class Dealt(NamedTuple):
    """What a chunk asks of the parts: rows of its arrays in the order sent, their parts, and rows known to be later copies."""

    rows: np.ndarray
    part: np.ndarray
    later: np.ndarray


def _deal(keys: list[np.ndarray], ranks: np.ndarray, parts: int) -> Dealt:
    """The first row of each key in this chunk, by part; other rows have an earlier copy here and need not travel."""
    order, new = _groups(*keys, ranks)
    rows = np.sort(order[new])
    part = (keys[0][rows] % np.uint64(parts)).astype(np.int64)
    by_part = np.argsort(part, kind="stable")
    return Dealt(rows[by_part], part[by_part], order[~new])


def _pieces(chunk: str, dealt: Dealt, parts: int, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per part with the dealt rows of ``columns`` (64 bits each), one column after the other."""
    edges = np.flatnonzero(np.diff(dealt.part, prepend=-1, append=parts))
    spans = list(zip(edges[:-1], edges[1:]))
    table = np.stack([c[dealt.rows].view(np.int64) for c in columns])
    return pa.record_batch([pa.array([chunk] * len(spans), pa.string()), pa.array([int(dealt.part[a]) for a, _ in spans], pa.int32()),
                            pa.array([table[:, a:b].tobytes() for a, b in spans], pa.binary())], names=["chunk", "part", "payload"])


def _answered(judge: Callable[..., np.ndarray], columns: int) -> Callable[[pa.Table], pa.Table]:
    """Answer what all chunks sent to one part: ``judge`` gets the columns in chunk order and returns a code per row."""

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        sent = [np.frombuffer(p, np.int64).reshape(columns, -1) for p in table.column("payload").to_pylist()]
        *hashes, ids = np.concatenate(sent, axis=1)
        codes = judge(*(h.view(np.uint64) for h in hashes), ids).astype(np.uint8)
        ends = np.cumsum([t.shape[1] for t in sent])
        back = [codes[end - t.shape[1]:end].tobytes() for end, t in zip(ends, sent)]
        return table.set_column(2, "payload", pa.array(back, pa.binary()))

    return answer


def _judge_runs(anchor: np.ndarray, text: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order, new = _groups(anchor, text, ids)
    group = np.cumsum(np.diff(anchor[order], prepend=anchor[order[:1]]) != 0)
    kinds = np.bincount(group, weights=new)
    codes = np.empty(len(order), np.uint8)
    codes[order] = np.where(~new, _EARLIER, np.where(kinds[group] > 1, _EDGE, _ONCE))
    return codes


def _judge_windows(window: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order, new = _groups(window, ids)
    codes = np.empty(len(order), np.uint8)
    codes[order] = ~new
    return codes


def _covered(begin: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` bytes lie in one of ``size`` windows from ``begin`` on."""
    steps = np.bincount(begin, minlength=length + 1) - np.bincount(begin + size - 1 + LENGTH, minlength=length + 1)
    return np.cumsum(steps)[:length] > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for every row.

    A byte goes if a string of :data:`LENGTH` bytes over it also starts earlier:
    in a row with a smaller id, or before in the same text. Null texts are
    empty; rows that share an id, or have none (these come first), count in
    stored order. Other columns are not read. ``docs`` must come from stored files.
    """
    ship_package(docs.sparkSession)
    own = wordshuffle.id_and_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    parts = wordshuffle.default_parts(docs)

    def run_ranks(runs: Runs, ids: pa.Array, data: list[bytes]) -> np.ndarray:
        owner = np.searchsorted(np.cumsum([len(d) for d in data]), runs.begin, side="right")
        return ids.fill_null(-2**63).to_numpy(zero_copy_only=False)[owner]

    def dealt_runs(runs: Runs, ranks: np.ndarray) -> Dealt:
        return _deal([runs.anchor, runs.text], ranks, parts)

    def send_runs(batches):
        for chunk, ids, texts in wordshuffle.text_chunks(batches, CHUNK_BYTES):
            data = [t.encode() for t in texts]
            runs = _runs(data)
            ranks = run_ranks(runs, ids, data)
            yield _pieces(chunk, dealt_runs(runs, ranks), parts, runs.anchor, runs.text, ranks)

    def send_texts(batches):
        for chunk, ids, texts in wordshuffle.text_chunks(batches, CHUNK_BYTES):
            yield pa.record_batch([pa.array([chunk]), pa.array([-1], pa.int32()), pa.array([wordshuffle.pack(id=ids, text=pa.array(texts, pa.string()))])],
                                  names=["chunk", "part", "payload"])

    def judged(table: pa.Table):
        """Ids and texts of a chunk, runs known to repeat, then start, hash and id of the windows that its runs leave open."""
        table = table.sort_by("part")
        payloads, order = table.column("payload").to_pylist(), table.column("part").to_numpy()
        sent = wordshuffle.unpack(payloads[0])
        ids, data = sent.column("id").combine_chunks(), [t.encode() for t in sent.column("text").to_pylist()]
        runs = _runs(data)
        ranks = run_ranks(runs, ids, data)
        dealt = dealt_runs(runs, ranks)
        codes = np.frombuffer(b"".join(p for p, k in zip(payloads, order) if 0 <= k < parts), np.uint8)
        if len(codes) != len(dealt.rows):
            raise RuntimeError("the documents changed between two scans; store them before this step")
        later = np.concatenate([dealt.later, dealt.rows[codes == _EARLIER]])
        edge = np.sort(dealt.rows[codes == _EDGE])
        unsettled = _windows(runs.begin[edge], runs.size[edge])
        hashes, owners = runs.windows[unsettled], np.repeat(ranks[edge], runs.size[edge])
        rest = np.frombuffer(b"".join(p for p, k in zip(payloads, order) if k >= parts), np.uint8)
        return ids, data, (runs.begin[later], runs.size[later]), unsettled, hashes, owners, _deal([hashes], owners, parts), rest

    def send_windows(table: pa.Table) -> pa.Table:
        *_, hashes, ranks, asked, _ = judged(table)
        return pa.Table.from_batches([_pieces(table.column("chunk")[0].as_py(), asked, parts, hashes, ranks)])

    def whole(table: pa.Table) -> pa.Table:
        ids, data, (begin, size), starts, _, _, asked, codes = judged(table)
        again = starts[np.concatenate([asked.later, asked.rows[codes.astype(bool)]])]
        gone = _covered(np.concatenate([begin, again]), np.concatenate([size, np.ones_like(again)]), sum(map(len, data)))
        rows, at = [], 0
        for text in data:
            own = gone[at:at + len(text)]
            at += len(text)
            rows.append((len(text), int(own.sum()), int((np.diff(own.astype(np.int8), prepend=0) == 1).sum()), np.frombuffer(text, np.uint8)[~own].tobytes()))
        return pa.table([ids, *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                        names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = own.mapInArrow(send_texts, _PIECES)
    about_runs = own.mapInArrow(send_runs, _PIECES).groupBy("part").applyInArrow(_answered(_judge_runs, 3), _PIECES)
    known = stored(about_runs, "repeated_runs").unionByName(texts)
    windows = known.groupBy("chunk").applyInArrow(send_windows, _PIECES)
    about_windows = windows.groupBy("part").applyInArrow(_answered(_judge_windows, 2), _PIECES).withColumn("part", F.col("part") + parts)
    found = known.unionByName(about_windows).groupBy("chunk").applyInArrow(whole, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return found.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    found = remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
