"""Byte-level BPE encoding and decoding with the ranks of a given tokenizer.

Every distinct pre-token of the corpus is encoded once, by the part of the
shuffle that owns it; the ids come back to the documents by position. Decoding
looks every id up in the token-byte table, whose size is that of the rank file.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import wordshuffle
from sluice.tables import read_table, ship_package

#: The pre-token pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (default: ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """``id_col`` and ``ids array<int>`` for every row of ``docs``.

    Null and empty texts give an empty array; repeated rows and repeated ids
    each give their own row; other columns are not read. Special tokens are
    ordinary text. ``docs`` must come from stored files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    own = wordshuffle.id_and_text(docs, id_col, text_col)
    parts = wordshuffle.default_parts(docs)

    def cut(text):
        import regex

        return regex.findall(pattern, text)

    def answer(words, _):
        import tiktoken

        whole = tiktoken.Encoding("ranks", pat_str="(?s:.+)", mergeable_ranks=shared.value, special_tokens={})
        return pa.record_batch([pa.array([whole.encode_ordinary(w) for w in words.to_pylist()], pa.list_(pa.int32()))], names=["ids"])

    def finish(ids, answers, codes, lengths):
        if answers is None:
            flat, ends = np.zeros(0, np.int32), np.zeros(len(ids) + 1, np.int64)
        else:
            lists = answers.column("ids").combine_chunks()
            offsets = lists.offsets.to_numpy().astype(np.int64)
            sizes = np.diff(offsets)[codes]
            done = np.concatenate([[0], np.cumsum(sizes)])
            flat = lists.values.to_numpy()[np.repeat(offsets[codes] - done[:-1], sizes) + np.arange(done[-1])]
            ends = done[np.concatenate([[0], np.cumsum(lengths)])]
        return pa.table([ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))], names=["id", "ids"])

    kind = own.schema["id"].dataType.simpleString()
    answers = wordshuffle.word_answers(own, cut, answer, parts)
    return wordshuffle.rejoined(own, cut, answers, parts, finish, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its ids as ``out_col`` (binary; null or empty ids: no bytes)."""
    spark = encoded.sparkSession
    ship_package(spark)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = spark.sparkContext.broadcast(table)

    def look_up(batches):
        tokens = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids_col)).fill_null([])
            ends = lists.offsets.to_numpy().astype(np.int64)
            found = tokens.take(lists.values[ends[0]:ends[-1]])
            offsets = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
            data = found.buffers()[2] or pa.py_buffer(b"")
            out = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets[ends - ends[0]].tobytes()), data])
            yield pa.record_batch([*batch.columns, out.cast(pa.binary())], names=[*batch.schema.names, out_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{schema}, `{out_col}` binary")


def token_digests(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and of the decoded bytes, for every document.

    Lets a team check that a corpus was tokenised completely and losslessly
    without storing or moving the ids.
    """
    ranks = read_ranks(rank_file)
    return decode(encode(read_table(spark, base_dir, "documents"), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
