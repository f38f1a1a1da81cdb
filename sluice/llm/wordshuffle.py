"""Answer a question once per distinct word of a corpus and bring the answers back in text order.

Texts are cut into words chunk by chunk (a chunk is a few megabytes of whole
documents). Each chunk sends its *dictionary* to the parts that own the words
(a hash of the word picks the part) and its *positions*, one small code per
word in text order, straight to the place where the chunk is put together
again. A frequent word therefore travels once per chunk, not once per use, and
no part or chunk grows with the frequency of a word.

The documents are scanned twice, once for each side. Both scans must see the
same rows in the same partitions, so ``docs`` has to come from stored files
(not from a shuffle that was not written out); :func:`rejoined` raises if a
word's answer is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.tables import ship_package

CHUNK_BYTES = 8 << 20
_PIECES = "chunk string, part int, payload binary, summary binary"

_NAMES = ["chunk", "part", "payload", "summary"]


def pack(**columns) -> bytes:
    """Columns of one length as compressed Arrow bytes."""
    batch = pa.record_batch(list(columns.values()), names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def text_chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[str, pa.Array, list[str]]]:
    """(name, ids, texts) of consecutive whole documents, about ``chunk_bytes`` each; null texts are empty."""
    seq = 0
    for batch in batches:
        ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= chunk_bytes or i == len(texts) - 1:
                yield f"{batch.column(2)[0]}-{seq}", ids[start:i + 1], texts[start:i + 1]
                start, size, seq = i + 1, 0, seq + 1


def _dictionary(texts: list[str], cut: Callable, parts: int):
    """Words sorted by part, their parts, each use as an index into the words, and uses per text."""
    import pandas as pd

    words, lengths = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = cut(text)
        lengths[i] = len(found)
        words += found
    coded = pa.array(words, pa.binary() if words and isinstance(words[0], bytes) else pa.string()).dictionary_encode()
    distinct = coded.dictionary
    part = (pd.util.hash_array(np.array(distinct.to_pylist(), dtype=object), categorize=False) % parts).astype(np.int32)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return distinct.take(pa.array(order)), part[order], place[coded.indices.to_numpy(zero_copy_only=False)], lengths


def word_answers(docs: DataFrame, cut: Callable[[str], list], answer: Callable[[pa.Array, np.ndarray], pa.RecordBatch],
                 parts: int, summary: Callable[[pa.RecordBatch], np.ndarray] | None = None, counted: Callable[[pa.Array], np.ndarray] | None = None) -> DataFrame:
    """One row per (chunk, part) with the packed answers for the chunk's words of that part.

    ``docs`` comes from :func:`id_and_text`. ``answer(words,
    counts)`` is called with distinct words, each word once in the whole job,
    and how often they occur in documents that ``counted(ids)`` marks (all by
    default); it returns one row per word. ``summary`` turns the answers of a
    part into an array of sums, kept in one of the part's rows.
    """
    ship_package(docs.sparkSession)

    def dictionaries(batches):
        for chunk, ids, texts in text_chunks(batches):
            words, part, codes, lengths = _dictionary(texts, cut, parts)
            use = np.ones(len(texts), bool) if counted is None else counted(ids)
            counts = np.bincount(codes[np.repeat(use, lengths)], minlength=len(words))
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
            rows = [(int(part[a]), pack(word=words[a:b], n=pa.array(counts[a:b]))) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.record_batch([pa.array([chunk] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int32()),
                                   pa.array([r[1] for r in rows], pa.binary()), pa.nulls(len(rows), pa.binary())], names=_NAMES)

    def answered(table: pa.Table) -> pa.Table:
        sent = [unpack(p.as_py()) for p in table.column("payload")]
        coded = pa.chunked_array([c for t in sent for c in t.column("word").chunks]).combine_chunks().dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False)
        counts = np.bincount(index, weights=np.concatenate([t.column("n").to_numpy() for t in sent])).astype(np.int64)
        found = answer(coded.dictionary, counts)
        ends = np.cumsum([t.num_rows for t in sent])
        back = []
        for end, t in zip(ends, sent):
            own = found.take(pa.array(index[end - t.num_rows:end]))
            back.append(pack(**dict(zip(own.schema.names, own.columns))))
        sums = [summary(found).astype(np.float64).tobytes() if summary else None] + [None] * (len(back) - 1)
        return table.set_column(2, "payload", pa.array(back, pa.binary())).set_column(3, "summary", pa.array(sums, pa.binary()))

    return docs.mapInArrow(dictionaries, _PIECES).groupBy("part").applyInArrow(answered, _PIECES)


def rejoined(docs: DataFrame, cut: Callable[[str], list], answers: DataFrame, parts: int,
             finish: Callable[[pa.Array, pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Whole documents from the answers of :func:`word_answers`.

    ``finish(ids, answers, codes, lengths)`` gets the documents of one chunk:
    ``codes`` holds a row number of ``answers`` for every word in text order,
    ``lengths`` the words of each document.
    """

    def positions(batches):
        for chunk, ids, texts in text_chunks(batches):
            words, _, codes, lengths = _dictionary(texts, cut, parts)
            rows = [pack(code=pa.array(codes)), pack(id=ids, length=pa.array(lengths), words=pa.array(np.full(len(ids), len(words))))]
            yield pa.record_batch([pa.array([chunk] * 2), pa.array([-2, -1], pa.int32()), pa.array(rows, pa.binary()), pa.nulls(2, pa.binary())],
                                  names=_NAMES)

    def whole(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        codes, texts, *sent = [unpack(p.as_py()) for p in table.column("payload")]
        known = texts.column("words")[0].as_py()
        if sum(t.num_rows for t in sent) != known:
            raise RuntimeError("the documents changed between two scans; store them before this step")
        return finish(texts.column("id").combine_chunks(), pa.concat_tables(sent).combine_chunks() if sent else None,
                      codes.column("code").to_numpy(), texts.column("length").to_numpy())

    return answers.unionByName(docs.mapInArrow(positions, _PIECES)).groupBy("chunk").applyInArrow(whole, schema)


def default_parts(docs: DataFrame) -> int:
    """Parts that spread evenly over the session's shuffle partitions."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only what the scans need: id, text and the scan partition, which names the chunks."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.spark_partition_id().alias("scan"))
