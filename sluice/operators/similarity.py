"""Similarity join: the k most similar items for every query vector.

Exact search compares every query with every item.  Spark does this as a
blocked matrix product: both sides are hashed into blocks of about
``block_rows`` vectors, every (query block, item block) pair becomes one group
of ``applyInArrow``, which multiplies the two matrices with NumPy, at most
``SCORES`` products at a time, and keeps only the local top k per query; a
final ranking per query merges the local winners.  Small inputs get smaller
blocks, so that every core has a share.  No task ever holds more than two
blocks, no pair is emitted beyond the top k, and nothing is collected to
the driver.

The approximate join (:func:`approx_topk_similar`) clusters the items with
Spark ML k-means and compares each query only with the items of its
``n_probe`` nearest clusters (an inverted-file index), trading recall for
work.  Blocks of items are made of whole clusters where these are small enough,
so a query travels once to a block, however many clusters it visits there.
Similarities it returns are still exact cosines.

Cosine similarity is computed in double precision.  Ranking ties (equal to 12
decimal places, which absorbs floating-point summation order) go to the
smaller item id.  Vectors that are null, empty or all zero take no part;
vectors of different lengths are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.tables import ship_package

RESULT_SCHEMA = "q_id long, i_id long, similarity double"
PAIR_SCHEMA = "a long, b long, similarity double"
# Scores that a task holds at once.
SCORES = 1 << 19
# Vectors that a block has at least, if there are as many.
LEAST_ROWS = 1024


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``(id, vec array<double>)`` for vectors that are non-empty and not all zero."""
    out = df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))
    nonzero = (F.array_max("vec") != 0) | (F.array_min("vec") != 0)
    return out.where(F.col("id").isNotNull() & (F.size("vec") > 0) & F.coalesce(nonzero, F.lit(False)))


def _unit_rows(vecs: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of ``size`` entries as a matrix of unit rows."""
    found = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vecs.chunks] or [np.zeros(0)]).reshape(-1, size)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _by_length(table: pa.Table) -> Iterator[tuple[pa.Table, pa.Table, int]]:
    """Both sides of a group, for each length of vector that both have."""
    lengths = pc.list_value_length(table.column("vec"))
    for size in sorted(pc.unique(lengths).drop_null().to_pylist()):
        sides = [table.filter(pc.and_(pc.equal(lengths, size), pc.equal(table.column("side"), s))) for s in (0, 1)]
        if all(len(s) for s in sides):
            yield *sides, size


def _products(left: np.ndarray, right: np.ndarray, who: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows ``who`` of ``left`` times rows ``at`` of ``right``, at most ``SCORES`` products at a time."""
    other = right[at].T
    for start in range(0, len(who), step := max(1, SCORES // len(at))):
        some = who[start : start + step]
        yield some, left[some] @ other


def _first_k(rows: np.ndarray, ids: np.ndarray, sims: np.ndarray, k: int, rounding: int) -> np.ndarray:
    """Positions of the ``k`` best scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -np.round(sims, rounding), rows))
    ranked = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked, side="left") < k]


def _merged(found: list[tuple[np.ndarray, ...]], k: int, rounding: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each row among all ``(rows, ids, scores)`` found."""
    rows, ids, sims = (np.concatenate(c) for c in zip(*found))
    best = _first_k(rows, ids, sims, k, rounding)
    return rows[best], ids[best], sims[best]


def _topk_cells(sim: np.ndarray, ids: np.ndarray, k: int, rounding: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, ties to the smaller id."""
    # The k-th best score per row; what equals it after rounding is looked at too.
    least = np.partition(sim, sim.shape[1] - k, axis=1)[:, sim.shape[1] - k] - 2 * 10.0**-rounding
    rows, cols = np.nonzero(sim >= least[:, None])
    kept = _first_k(rows, ids[cols], sim[rows, cols], k, rounding)
    return rows[kept], cols[kept]


def _visited(queries: np.ndarray, centers: np.ndarray, n_probe: int, clusters: np.ndarray) -> np.ndarray:
    """Whether each query visits each of ``clusters``, that is, has it among its ``n_probe`` most similar centroids."""
    found = np.zeros((len(queries), len(clusters)), bool)
    for some, scores in _products(queries, centers, np.arange(len(queries)), np.arange(len(centers))):
        least = np.partition(scores, len(centers) - n_probe, axis=1)[:, len(centers) - n_probe]
        found[some] = scores[:, clusters] >= least[:, None]
    return found


def _local_topk(k: int, rounding: int, centers: np.ndarray | None = None, n_probe: int = 0):
    """The top k of each query of a group; with ``centers``, only among the clusters that the query visits."""

    def run(table: pa.Table) -> pa.Table:
        out = []
        for q, it, size in _by_length(table):
            if centers is not None and size != centers.shape[1]:
                continue
            left, right = _unit_rows(q.column("vec"), size), _unit_rows(it.column("vec"), size)
            q_ids, ids = q.column("id").to_numpy(), it.column("id").to_numpy()
            fit, every = np.isfinite(right).all(axis=1), np.flatnonzero(np.isfinite(left).all(axis=1))
            if centers is None:
                meetings: Iterable = [(every, np.flatnonzero(fit))]
            else:
                own = it.column("cluster").to_numpy()
                clusters = np.unique(own)
                visits = _visited(left[every], centers, n_probe, clusters)
                meetings = ((every[visits[:, n]], np.flatnonzero(fit & (own == c))) for n, c in enumerate(clusters))
            found, held = [], 0
            for who, at in meetings:
                if len(who) and len(at):
                    for some, sim in _products(left, right, who, at):
                        rows, cols = _topk_cells(sim, ids[at], min(k, len(at)), rounding)
                        found.append((some[rows], ids[at[cols]], sim[rows, cols]))
                        held += len(rows)
                    if held > SCORES:
                        found, held = [_merged(found, k, rounding)], 0
            if found:
                rows, i_ids, sims = _merged(found, k, rounding)
                out.append((q_ids[rows], i_ids, sims))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["q_id", "i_id", "similarity"])

    return run


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _block_rows(nq: int, ni: int, most: int, cores: int) -> int:
    """Vectors of a block: ``most`` for large inputs, fewer where that would leave some of the ``cores`` without a pair of blocks."""
    return min(most, max(LEAST_ROWS, math.ceil(math.sqrt(nq * ni / (2 * cores)))))


def _rank(pairs: DataFrame, k: int, rounding: int) -> DataFrame:
    """Merge local winners: global rank per query, ties to the smaller item id."""
    w = Window.partitionBy("q_id").orderBy(F.round("similarity", rounding).desc(), F.col("i_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("q_id", F.col("rank").cast("int"), "i_id", "similarity")


def _meeting(queries: DataFrame, items: DataFrame, bq: int, bi: int, item_block: Column, *more: Column) -> DataFrame:
    """Every block of queries beside every block of items, as groups ``qb, ib``; ``more`` are further columns of the items."""
    q = queries.select(
        F.lit(0).alias("side"),
        F.pmod(F.xxhash64("id"), F.lit(bq)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(bi - 1))).alias("ib"),
        "id",
        "vec",
    )
    i = items.select(
        F.lit(1).alias("side"),
        F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"),
        item_block.cast("int").alias("ib"),
        "id",
        "vec",
        *more,
    )
    # Pairs of blocks share the session's shuffle partitions: their number does not grow with both sides.
    return q.unionByName(i, allowMissingColumns=True)


def topk_similar(
    queries: DataFrame,
    items: DataFrame,
    k: int = 3,
    block_rows: int = 8192,
    rounding: int = 12,
) -> DataFrame:
    """Exact top-k cosine join of ``queries (id, vec)`` against ``items (id, vec)``.

    Returns ``q_id, rank, i_id, similarity``; a query gets fewer than ``k``
    rows only when fewer comparable items exist.
    """
    ship_package(queries.sparkSession)
    nq = queries.count()
    ni = items.count()
    if nq == 0 or ni == 0:
        return queries.sparkSession.createDataFrame([], "q_id long, rank int, i_id long, similarity double")
    block_rows = _block_rows(nq, ni, block_rows, queries.sparkSession.sparkContext.defaultParallelism)
    bq, bi = _blocks(nq, block_rows), _blocks(ni, block_rows)
    both = _meeting(queries, items, bq, bi, F.pmod(F.xxhash64("id"), F.lit(bi)))
    return _rank(both.groupBy("qb", "ib").applyInArrow(_local_topk(k, rounding), RESULT_SCHEMA), k, rounding)


def _unit_centers(vecs: DataFrame, n: int, n_clusters: int, seed: int, train_rows: int):
    """A k-means model of ``vecs`` by cosine, fitted on about ``train_rows`` of them, and its centroids as unit rows."""
    from pyspark.ml.clustering import KMeans

    train = vecs if n <= train_rows else vecs.sample(fraction=train_rows / n, seed=seed)
    model = KMeans(k=n_clusters, seed=seed, maxIter=20, distanceMeasure="cosine",
                   featuresCol="features", predictionCol="cluster").fit(train)
    # Centroids: n_clusters vectors, bounded by the parameter, shipped with the task.
    centers = np.vstack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    return model, centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)


def _cluster_blocks(sizes: dict[int, int], block_rows: int) -> tuple[int, list[tuple[int, int, int]]]:
    """The number of blocks and ``(cluster, first block, blocks)``: small clusters share a block, large ones fill several."""
    placed, block, room = [], -1, 0
    for cluster, n in sorted(sizes.items()):
        if n > room:
            placed.append((cluster, block + 1, _blocks(n, block_rows)))
            block += placed[-1][2]
            room = block_rows - n if n < block_rows else 0
        else:
            placed.append((cluster, block, 1))
            room -= n
    return block + 1, placed


def approx_topk_similar(
    queries: DataFrame,
    items: DataFrame,
    k: int = 3,
    n_clusters: int | None = None,
    n_probe: int | None = None,
    block_rows: int = 8192,
    rounding: int = 12,
    seed: int = 7,
    train_rows: int = 200_000,
) -> DataFrame:
    """Approximate top-k cosine join through a k-means inverted-file index.

    Items are clustered on their unit vectors (Spark ML k-means, default
    ``sqrt(n)`` clusters); each query visits its ``n_probe`` most similar
    centroids (default 30% of them, at least 4, which keeps recall of the
    exact top k above 90% on catalogs we measured; lower it to trade recall
    for speed).  Cluster members are
    compared in blocks exactly as in :func:`topk_similar`.  Centroids are fitted
    on a sample of at most ``train_rows`` items; every item is assigned and
    searched.
    """
    ship_package(queries.sparkSession)
    from pyspark.ml.functions import array_to_vector

    spark = queries.sparkSession
    ni, nq = items.count(), queries.count()
    if ni == 0 or nq == 0:
        return spark.createDataFrame([], "q_id long, rank int, i_id long, similarity double")
    n_clusters = n_clusters or max(1, int(round(math.sqrt(ni))))
    iu = items.withColumn("features", array_to_vector("vec"))
    model, centers = _unit_centers(iu, ni, n_clusters, seed, train_rows)
    n_probe = min(len(centers), n_probe or max(4, math.ceil(0.3 * n_clusters)))
    assigned = model.transform(iu).select("id", "vec", F.col("cluster").cast("int"))
    block_rows = _block_rows(nq, ni, block_rows, spark.sparkContext.defaultParallelism)
    bi, placed = _cluster_blocks({r["cluster"]: r["count"] for r in assigned.groupBy("cluster").count().collect()}, block_rows)
    assigned = assigned.join(F.broadcast(spark.createDataFrame(placed, "cluster int, first int, blocks int")), "cluster")
    both = _meeting(queries, assigned, _blocks(nq, block_rows), bi, F.col("first") + F.pmod(F.xxhash64("id"), "blocks"), F.col("cluster"))
    return _rank(both.groupBy("qb", "ib").applyInArrow(_local_topk(k, rounding, centers, n_probe), RESULT_SCHEMA), k, rounding)


def _joining(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of the links ``a - b`` that join two groups; ``root`` names each member's group and is kept up to date."""
    kept, left = [np.zeros(0, np.int64)], np.arange(len(a))
    while True:
        left = left[root[a[left]] != root[b[left]]]
        if not len(left):
            return np.concatenate(kept)
        x, y = root[a[left]], root[b[left]]
        # Every group but the smallest of its neighbours joins one with a smaller name, so no circle can close.
        high, first = np.unique(np.maximum(x, y), return_index=True)
        root[high] = np.minimum(x, y)[first]
        kept.append(left[first])
        while (root[root] != root).any():
            root[:] = root[root]


def _local_pairs(min_sim: float, rounding: int, forest: bool, centers: np.ndarray | None = None, reach: np.ndarray | None = None):
    """Close pairs of a piece: of one block with itself, or of two blocks with each other.

    With ``centers``, a vector meets only clusters whose centroid is within ``reach``.
    """

    def run(table: pa.Table) -> pa.Table:
        lengths, out = pc.list_value_length(table.column("vec")), []
        for size in sorted(pc.unique(lengths).drop_null().to_pylist()):
            rows = table.filter(pc.equal(lengths, size))
            ids, own, unit = rows.column("id").to_numpy(), rows.column("own").to_numpy(), _unit_rows(rows.column("vec"), size)
            alone, fit = rows.column("xb")[0] == rows.column("yb")[0], np.isfinite(unit).all(axis=1)
            who = np.flatnonzero(fit & (own == rows.column("xb")[0].as_py()))
            others = np.flatnonzero(fit & (own == rows.column("yb")[0].as_py()))
            root = np.arange(len(ids))
            for some, at in [(who, others)] if centers is None else _within(unit, who, others, rows.column("cluster").to_numpy(), centers, reach):
                if not len(some) or not len(at):
                    continue
                for part, sim in _products(unit, unit, some, at):
                    r, c = np.nonzero(sim >= min_sim - 2 * 10.0**-rounding)
                    sims, r, c = sim[r, c], part[r], at[c]
                    keep = (np.round(sims, rounding) >= min_sim) & ((ids[r] < ids[c]) if alone else (ids[r] != ids[c]))
                    sims, r, c = sims[keep], r[keep], c[keep]
                    if forest:
                        joining = _joining(root, r, c)
                        sims, r, c = sims[joining], r[joining], c[joining]
                    out.append((np.minimum(ids[r], ids[c]), np.maximum(ids[r], ids[c]), sims))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["a", "b", "similarity"])

    return run


def _within(unit: np.ndarray, who: np.ndarray, others: np.ndarray, own: np.ndarray, centers: np.ndarray, reach: np.ndarray):
    """For each cluster of ``others``: the rows ``who`` within reach of its centroid, and its members."""
    clusters = np.unique(own[others])
    near = np.zeros((len(who), len(clusters)), bool)
    for start in range(0, len(who), step := max(1, SCORES // max(1, len(clusters)))):
        near[start : start + step] = _distances(unit[who[start : start + step]], centers[clusters]) <= reach[clusters]
    for n, cluster in enumerate(clusters):
        yield who[near[:, n]], others[own[others] == cluster]


def _distances(unit: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (unit @ centers.T)))


def _pieces(vecs: DataFrame, nb: int) -> DataFrame:
    """``vecs``, dealt into ``nb`` blocks ``own``, once for each pair of blocks ``xb <= yb`` that its own is part of."""
    other = vecs.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
    return other.withColumns({"xb": F.least("own", "other"), "yb": F.greatest("own", "other")}).drop("other")


def pairs_above(vecs: DataFrame, min_sim: float, block_rows: int = 2048, rounding: int = 12, forest: bool = False) -> DataFrame:
    """All pairs ``(a < b)`` of ``vecs (id, vec)`` with cosine >= ``min_sim``.

    Blocked self-join: block x meets block y once (x <= y); output grows with
    the number of close pairs only.  With ``forest``, each pair of blocks gives
    only as many of its close pairs as connect what all of them connect, fewer
    than it has vectors.
    """
    ship_package(vecs.sparkSession)
    n = vecs.count()
    if n == 0:
        return vecs.sparkSession.createDataFrame([], PAIR_SCHEMA)
    nb = _blocks(n, block_rows)
    placed = vecs.select("id", "vec", F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int").alias("own"))
    return _pieces(placed, nb).groupBy("xb", "yb").applyInArrow(_local_pairs(min_sim, rounding, forest), PAIR_SCHEMA)


def pairs_above_pruned(
    vecs: DataFrame,
    min_sim: float,
    n_clusters: int | None = None,
    block_rows: int = 8192,
    rounding: int = 12,
    seed: int = 7,
    train_rows: int = 200_000,
    forest: bool = False,
) -> DataFrame:
    """All pairs ``(a < b)`` with cosine >= ``min_sim``, without comparing all pairs.

    Vectors are clustered (Spark ML k-means, cosine).  Two unit vectors with
    cosine >= ``min_sim`` are at most ``eps = sqrt(2 - 2 min_sim)`` apart, so by
    the triangle inequality a vector's partners lie only in clusters whose
    centroid is within ``eps`` plus that cluster's radius.  Each vector is
    compared with exactly those clusters: the result equals :func:`pairs_above`,
    also in what ``forest`` means.
    """
    from pyspark.ml.functions import array_to_vector

    spark = vecs.sparkSession
    ship_package(spark)
    n = vecs.count()
    if n == 0:
        return spark.createDataFrame([], PAIR_SCHEMA)
    n_clusters = n_clusters or max(1, int(round(math.sqrt(n))))
    _, centers = _unit_centers(vecs.withColumn("features", array_to_vector("vec")), n, n_clusters, seed, train_rows)
    eps = math.sqrt(max(0.0, 2.0 - 2.0 * min_sim)) + 1e-9

    def nearest(batches):
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vec")), centers.shape[1]))
            for start in range(0, batch.num_rows, step := max(1, SCORES // len(centers))):
                part = batch.slice(start, step)
                dist = _distances(_unit_rows(pa.chunked_array([part.column("vec")]), centers.shape[1]), centers)
                own = dist.argmin(axis=1).astype(np.int32)
                yield pa.record_batch([part.column("id"), part.column("vec"), pa.array(own), pa.array(dist[np.arange(len(own)), own])],
                                      names=["id", "vec", "cluster", "r"])

    assigned = vecs.select("id", "vec").mapInArrow(nearest, "id long, vec array<double>, cluster int, r double").cache()
    stats = assigned.groupBy("cluster").agg(F.max("r").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    reach = np.zeros(len(centers))
    reach[[s.cluster for s in stats]] = [s.radius + eps for s in stats]
    nb, placed = _cluster_blocks({s.cluster: s.n for s in stats}, block_rows)
    placed = assigned.join(F.broadcast(spark.createDataFrame(placed, "cluster int, first int, blocks int")), "cluster")
    placed = placed.select("id", "vec", "cluster", (F.col("first") + F.pmod(F.xxhash64("id"), "blocks")).cast("int").alias("own"))
    return _pieces(placed, nb).groupBy("xb", "yb").applyInArrow(_local_pairs(min_sim, rounding, forest, centers, reach), PAIR_SCHEMA)


def similar_pairs(vecs: DataFrame, min_sim: float, block_rows: int = 2048, forest: bool = False) -> DataFrame:
    """Exact threshold self-join: all blocks compared while the input fits a few
    blocks, cluster-pruned beyond that (same result either way)."""
    if vecs.count() <= 4 * block_rows:
        return pairs_above(vecs, min_sim, block_rows=block_rows, forest=forest)
    return pairs_above_pruned(vecs, min_sim, forest=forest)
