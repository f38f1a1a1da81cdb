"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is placed in a leaf. A
query opens leaves best first through a priority queue. How many it opens is
calibrated: for sample queries the true neighbours are found by comparing with
every vector, and visits are widened until enough of them lie in opened leaves.
Neighbouring small leaves share a block, so that a query is sent, and answers,
once per block; a crowded leaf is spread over many blocks.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import read_table, ship_package, stored

#: Vectors that the tree is fitted on and queries that visits are calibrated on, at most.
SAMPLE, CALIBRATION = 20_000, 200
BRANCHES = 8
#: Share of true neighbours that opened leaves must hold on the calibration queries.
RECALL = 0.97
#: Vectors or queries that meet in one task, about.
BLOCK = 8000


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def _clusters(rows: np.ndarray, k: int) -> np.ndarray:
    centres = rows[np.random.default_rng(len(rows)).choice(len(rows), k, replace=False)]
    for _ in range(10):
        near = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.array([rows[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
    return (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def fit_tree(sample: np.ndarray, total: int) -> tuple[Node, int]:
    """A tree with a leaf size and a number of leaves that both grow with the root of ``total``, and that number."""
    leaves, size = 0, max(BRANCHES, 4 * len(sample) / max(1, total) ** 0.5)

    def grow(rows: np.ndarray) -> Node:
        nonlocal leaves
        node = Node(rows.mean(axis=0))
        # No more branches than fill a leaf each: leaves would otherwise multiply by BRANCHES at certain sizes.
        branches = min(BRANCHES, int(np.ceil(len(rows) / size)))
        if branches > 1:
            near = _clusters(rows, branches)
            groups = [rows[near == i] for i in range(branches) if (near == i).any()]
            if len(groups) > 1:
                node.children = [grow(g) for g in groups]
                return node
        node.leaf, leaves = leaves, leaves + 1
        return node

    return grow(sample), leaves


def open_leaves(tree: Node, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves, always opening the branch whose centre has the largest inner product."""
    queue, found, order = [(0.0, 0, tree)], [], 0
    while queue and len(found) < visits:
        node = heapq.heappop(queue)[2]
        if node.leaf >= 0:
            found.append(node.leaf)
        for child in node.children:
            order += 1
            heapq.heappush(queue, (-float(query @ child.centre), order, child))
    return found


def _leaf_of(tree: Node, vector: np.ndarray) -> int:
    while tree.leaf < 0:
        tree = min(tree.children, key=lambda c: float(((vector - c.centre) ** 2).sum()))
    return tree.leaf


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _best(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and inner products of each query's ``k`` best vectors, with all that tie with the last."""
    scores = queries @ vectors.T
    least = np.partition(scores, -k, axis=1)[:, -k] if k < len(vectors) else np.full(len(queries), -np.inf)
    q, v = np.nonzero(scores >= (least - 1e-9 * np.maximum(1, np.abs(least)) if k < len(vectors) else least)[:, None])
    return q, v, (queries[q] * vectors[v]).sum(axis=1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()).where(good)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` largest inner products found for each query row.

    ``is_query`` is an expression over the columns of ``vectors``. A row is no
    candidate for its own id; ties go to the smaller id. Vectors that are null,
    empty, zero or hold null, NaN or infinite values take no part; vectors of
    different lengths are not compared. Repeated rows count once.
    """
    ship_package(vectors.sparkSession)
    usable = _usable(vectors, id_col, vector_col)
    asked = _usable(vectors.where(is_query), id_col, vector_col)
    parts = [_search(usable.where(F.size("vector") == r.size), asked.where(F.size("vector") == r.size), r.n, k, recall)
             for r in usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()]
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    for part in parts:
        empty = empty.unionByName(part)
    return empty


def _search(usable: DataFrame, asked: DataFrame, total: int, k: int, recall: float) -> DataFrame:
    spark = usable.sparkSession
    draw = usable.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    tree, leaves = fit_tree(_matrix(draw.column("vector")), total)
    shared = spark.sparkContext.broadcast(tree)

    def placed(batches):
        for batch in batches:
            found = [_leaf_of(shared.value, v) for v in _matrix(batch.column(1))]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.int32())], names=["id", "vector", "leaf"])

    each = usable.mapInArrow(placed, "id bigint, vector array<double>, leaf int")
    # Equal vectors score alike, so only the k + 1 smallest ids of each can be among anyone's k nearest.
    salted = each.groupBy("vector", "leaf", F.pmod(F.xxhash64("id"), F.lit(64)).alias("salt")).agg(F.array_sort(F.collect_set("id")).alias("ids"))
    distinct = salted.withColumn("ids", F.slice("ids", 1, k + 1)).groupBy("vector", "leaf").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))
    items = stored(distinct, "vector_leaves")
    asked = asked.dropDuplicates(["id"])
    visits = _calibrated(items, asked, tree, leaves, k, recall)

    # One row per leaf: the tree was fitted on a bounded sample, so their number is bounded too.
    shelf_of, parts = _shelves(dict(items.groupBy("leaf").count().toPandas().itertuples(index=False)), leaves)

    def opened(batches):
        for batch in batches:
            at, shelves, found = [], [], []
            for row, query in enumerate(_matrix(batch.column(1))):
                chosen = np.sort(open_leaves(shared.value, query, visits))
                for group in np.split(chosen, np.flatnonzero(np.diff(shelf_of[chosen])) + 1):
                    at.append(row)
                    shelves.append(shelf_of[group[0]])
                    found.append(group)
            yield pa.record_batch([*(c.take(pa.array(at, pa.int64())) for c in batch.columns), pa.array(shelves, pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                                  names=["id", "vector", "shelf", "leaves"])

    sizes = spark.createDataFrame(list(enumerate(parts)), "shelf int, v int")
    visiting = asked.mapInArrow(opened, "id bigint, vector array<double>, shelf int, leaves array<int>")
    grid = visiting.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("q")).join(sizes, "shelf")
    block = lambda own, other, key: [F.pmod(F.xxhash64(key), own).cast("int").alias(f"{own}_at"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_at")]
    left = visiting.join(grid, "shelf").select("shelf", "id", "vector", "leaves", *block("q", "v", "id"))
    shelved = items.join(spark.createDataFrame(list(enumerate(shelf_of.tolist())), "leaf int, shelf int"), "leaf")
    right = shelved.join(grid, "shelf").select("shelf", "leaf", "ids", "vector", *block("v", "q", "vector"))

    def compared(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            owners, matrix, against = queries.column("id").to_numpy(), _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
            lists, opens = vectors.column("ids").combine_chunks(), queries.column("leaves").combine_chunks()
            ids, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            starts, leaf = np.cumsum(lengths) - lengths, vectors.column("leaf").to_numpy()
            asking, wanted = np.repeat(np.arange(len(matrix)), opens.value_lengths().to_numpy()), opens.flatten().to_numpy()
            for one in np.unique(leaf):
                members, visitors = np.flatnonzero(leaf == one), asking[wanted == one]
                for at in range(0, len(visitors), 256):
                    some = visitors[at:at + 256]
                    q, v, score = _best(matrix[some], against[members], k + 1)
                    many = lengths[members[v]]
                    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    hits.append((np.repeat(owners[some[q]], many), ids[np.repeat(starts[members[v]], many) + step], np.repeat(score, many)))
        own, other, score = (np.concatenate(c) for c in zip(*hits))
        order = np.lexsort((other, -score, own))
        order = order[own[order] != other[order]]
        sorted_own = own[order]
        keep = order[np.arange(len(order)) - np.searchsorted(sorted_own, sorted_own) < k]
        return pa.table({"query_id": own[keep], "vec_id": other[keep], "score": score[keep]})

    keys = ["shelf", "q_at", "v_at"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compared, "query_id bigint, vec_id bigint, score double")
    return _ranked(found, k)


def _shelves(sizes: dict[int, int], leaves: int) -> tuple[np.ndarray, list[int]]:
    """The shelf of each leaf, and into how many blocks each shelf is split.

    Neighbouring leaves share a shelf while they fit a block together.
    """
    shelf_of, held = np.zeros(leaves, np.int32), [0]
    for leaf in range(leaves):
        size = sizes.get(leaf, 0)
        if held[-1] and held[-1] + size > BLOCK:
            held.append(0)
        held[-1] += size
        shelf_of[leaf] = len(held) - 1
    return shelf_of, [max(1, -(-n // BLOCK)) for n in held]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrated(items: DataFrame, asked: DataFrame, tree: Node, leaves: int, k: int, recall: float) -> int:
    """The fewest visits that find ``recall`` of the true neighbours of the sample queries."""
    draw = asked.orderBy(F.xxhash64("id", F.lit(1))).limit(CALIBRATION).toArrow()
    if not draw.num_rows:
        return 1
    ids, matrix = draw.column("id").to_pylist(), _matrix(draw.column("vector"))

    def scanned(batches):
        for batch in batches:
            if batch.num_rows:
                q, v, s = _best(matrix, _matrix(batch.column(1)), k + 1)
                yield pa.record_batch([pa.array(q), pa.array(v), pa.array(s), batch.column(0).take(pa.array(v)), batch.column(2).take(pa.array(v))],
                                      names=["query_id", "vec_id", "score", "leaf", "ids"])

    true = items.select("leaf", "vector", "ids").mapInArrow(scanned, "query_id bigint, vec_id bigint, score double, leaf int, ids array<bigint>")
    true = true.select("query_id", "score", "leaf", F.explode("ids").alias("vec_id"))
    own = items.sparkSession.createDataFrame(list(enumerate(ids)), "query_id bigint, own bigint")
    true = true.join(F.broadcast(own), "query_id").where("vec_id != own")
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = true.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").collect()
    places = [{leaf: i for i, leaf in enumerate(open_leaves(tree, q, leaves))} for q in matrix]
    needed = np.sort([places[r.query_id][r.leaf] + 1 for r in rows])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, by inner product."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
