"""Near-duplicate documents by MinHash signatures and an inverted join over their coordinates.

Documents with the same shingle set are one text from the start. Every other
text is posted under each coordinate of its signature together with the value
there; texts that meet anywhere form a cluster. Inside a cluster collisions are
counted over the whole signature, pairs below the match threshold are dropped,
and pairs whose texts are already linked are skipped. What remains is confirmed
on the full sets. Large clusters are compared block against block, and only
links that join two groups leave a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shingles import shingle_set
from sluice.operators.graph import connected_components
from sluice.tables import read_table, ship_package, stored

#: A coordinate is the tuple of ROWS minima; a pair at 80 % similarity misses all of them about 3 times in a million.
COORDINATES, ROWS = 32, 5
#: Texts of one cluster that are compared in one piece, about.
BLOCK = 1000

_random = np.random.default_rng(11)
_FACTORS = (_random.integers(0, 2**32, COORDINATES * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 2**32, COORDINATES * ROWS, dtype=np.uint64).astype(np.uint32)[:, None]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a non-empty set."""
    low, best = (hashes >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(low), 512):
        least = (_FACTORS * low[at:at + 512] + _OFFSETS).min(axis=1)
        best = least if best is None else np.minimum(best, least)
    return best


def match_threshold(percent: int) -> int:
    """Collisions that a pair at ``percent`` similarity reaches but for five standard deviations."""
    size, share = COORDINATES * ROWS, percent / 100
    return int(size * share - 5 * (size * share * (1 - share)) ** 0.5)


def _links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the confirmed links; ``side`` tells the two blocks apart, or is one value for all."""
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    one, found, least = (side == side[0]).all(), [], match_threshold(percent)
    for i in range(len(sets)):
        others = np.arange(i + 1, len(sets)) if one else np.flatnonzero(side != side[i]) if side[i] else np.zeros(0, np.int64)
        fits = np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])
        others = others[fits]
        counts = (signatures[others] == signatures[i]).sum(axis=1)
        order = np.argsort(-counts, kind="stable")
        for j in others[order[:int((counts >= least).sum())]].tolist():
            a, b = find(i), find(j)
            if a != b:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    root[max(a, b)] = min(a, b)
                    found.append((i, j))
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` (the smallest id that links lead to) for every row.

    Two documents are linked if their sets of ``words``-word shingles reach
    ``percent`` similarity. Texts without words are linked with nothing. Rows
    with the same id are one document for the links; a row without id stands
    alone and has no component. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = own.schema["id"].dataType.simpleString()

    def signed(batches):
        weights = np.random.default_rng(12).integers(1, 2**63, (ROWS, 1), dtype=np.uint64)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                if len(found):
                    blocks = signature(found).astype(np.uint64).reshape(COORDINATES, ROWS)
                    keys = (blocks @ weights)[:, 0] * np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64)
                    rows.append((len(found), f"{int(found.sum()):x}-{int(np.bitwise_xor.reduce(found * (found | np.uint64(1)))):x}", keys.view(np.int64)))
                else:
                    rows.append((0, None, None))
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.list_(pa.int64()))))],
                                  names=["id", "n", "same", "keys"]) if rows else pa.record_batch(
                [batch.column(0), pa.array([], pa.int64()), pa.array([], pa.string()), pa.array([], pa.list_(pa.int64()))], names=["id", "n", "same", "keys"])

    sets = stored(own.mapInArrow(signed, f"id {kind}, n bigint, same string, keys array<bigint>"), "shingle_sets")
    linkable = sets.where("id is not null and same is not null")
    first = linkable.groupBy("same").agg(F.min("id").alias("first"), F.first("keys").alias("keys"))
    copies = linkable.join(first.select("same", "first"), "same").where("id != first").select(F.col("id").alias("src"), F.col("first").alias("dst"))

    posted = first.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    met = posted.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    clusters = stored(connected_components(posted.join(met, "key").where("id != hub").select(F.col("id").alias("src"), F.col("hub").alias("dst"))), "clusters")
    links = _confirmed(own, clusters, kind, words, percent)

    found = connected_components(links.unionByName(copies))
    return sets.join(found, sets["id"] == found["node"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _confirmed(own: DataFrame, clusters: DataFrame, kind: str, words: int, percent: int) -> DataFrame:
    """Links between the texts of each cluster, enough to connect what belongs together."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("node", "own", F.concat_ws("-", "component", F.least("own", "other"), F.greatest("own", "other")).alias("piece"))
    bundles = 4 * int(own.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece", "ascending"), ("own", "ascending"), ("id", "ascending")])
        pieces = np.array(table.column("piece").to_pylist(), dtype=object)
        blocks, ids, texts = table.column("own").to_numpy(), table.column("id"), table.column("text")
        edges = np.concatenate([[0], np.flatnonzero(pieces[1:] != pieces[:-1]) + 1, [len(pieces)]])
        found = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a > 1:
                side = (blocks[a:b] != blocks[a]).astype(int)
                if not side.any() and len(set(pieces[a].rsplit("-", 2)[1:])) == 2:
                    continue
                sets = [shingle_set(t.as_py(), words) for t in texts[a:b]]
                found += [(a + i, a + j) for i, j in _links(sets, side, percent)]
        picked = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([ids.take(pa.array(picked[:, 0])), ids.take(pa.array(picked[:, 1]))], names=["src", "dst"])

    # Texts meet their cluster by a merge join at every size: membership grows with the corpus and is never broadcast.
    texts = own.join(placed.hint("merge"), own["id"] == placed["node"]).select("id", "text", "own", "piece", F.pmod(F.xxhash64("piece"), F.lit(bundles)).alias("bundle"))
    return texts.groupBy("bundle").applyInArrow(compared, f"src {kind}, dst {kind}")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document (3-word shingles, 85 %), and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
