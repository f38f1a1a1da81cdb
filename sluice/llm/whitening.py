"""Whitening of embeddings from an exact integer covariance.

Entries are made whole numbers. Each dimension's numbers, shifted to start at
0, are cut into bit planes that are packed across rows into 64-bit words. The
number of rows in which two planes both have a bit is then the popcount of
their AND, and weighting these counts by the planes' places gives the
cross-products without rounding. They are centred as integers too, so only the
eigenvectors are computed in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.sums import summed
from sluice.tables import read_table, ship_package

#: Steps per unit that entries are rounded down to, and what is added to the steps.
SCALE, OFFSET = 64, 1_000_000
#: Steps beyond which finite entries count as this, so that whole numbers fit 64 bits.
FURTHEST = float(1 << 61)
#: Rows whose planes are counted at once.
ROWS = 1 << 14
COMPONENTS = 32


@dataclass
class Whitening:
    """``axes`` holds a unit eigenvector per row, by falling ``variances``; all vectors are shifted by ``low`` first."""

    n: int
    low: np.ndarray
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column | str) -> Column:
    steps = lambda c: F.greatest(F.least(c.cast("double") * SCALE, F.lit(FURTHEST)), F.lit(-FURTHEST))
    return F.transform(vector, lambda c: F.floor(steps(c)) + OFFSET)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and whole numbers ``x`` of the vectors that take part, all of one length."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("size(vector) > 0").where(finite)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual.size if usual else 0)).select("id", whole_numbers("vector").alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def plane_counts(values: np.ndarray, width: int) -> np.ndarray:
    """``[s, i, j]``: rows with bit ``a`` in column ``i`` and ``b`` in column ``j``, over all ``a + b = s``.

    The sum over ``s`` of ``2 ** s`` times the counts is the cross-product of the
    columns, which hold whole numbers from 0 to below ``2 ** width``.
    """
    rows, dims = values.shape
    bits = np.zeros((width, dims, -(-rows // 64) * 64), np.uint8)
    for place in range(width):
        bits[place, :, :rows] = (values.T >> place) & 1
    words = np.packbits(bits, axis=2).view(np.uint64)
    counts = np.zeros((2 * width - 1, dims, dims), np.int64)
    for place in range(width):
        for i in range(dims):
            if words[place, i].any():
                counts[place:place + width, i] += np.bitwise_count(words & words[place, i]).sum(axis=2, dtype=np.int64)
    return counts


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the whole numbers ``x`` of ``rows``; None without rows."""
    first = rows.select(F.size("x").alias("dims")).first()
    if not first:
        return None
    dims = first.dims
    ends = rows.agg(*(f(F.col("x")[i]) for f in (F.min, F.max) for i in range(dims))).first()
    low = np.array(ends[:dims], np.int64)
    width = max(1, *(int(b - a).bit_length() for a, b in zip(ends[:dims], ends[dims:])))

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2 * width - 1, dims + 1, dims + 1), np.int64)
        for batch in batches:
            # A last column of ones gives the sums of the others, and the number of rows.
            values = np.column_stack([_matrix(batch.column("x")) - low, np.ones(batch.num_rows, np.int64)])
            for at in range(0, len(values), ROWS):
                total += plane_counts(values[at:at + ROWS], width)
        return total.ravel()

    counts = summed(rows.select("x"), counted).reshape(2 * width - 1, dims + 1, dims + 1)
    products = sum(np.vectorize(int, otypes=[object])(c) << s for s, c in enumerate(counts))
    n, sums = products[-1, -1], products[:-1, -1]
    covariance = ((n * products[:-1, :-1] - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes.T[::-1][:components]
    trace = float(np.trace(covariance))
    # What is left of a direction without variance after rounding is no variance.
    variances = np.where(variances > trace * dims * np.finfo(np.float64).eps, variances, 0.0)
    scaled = axes[variances > 0] / np.sqrt(variances[variances > 0])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max(initial=0.0)
    return Whitening(n, low, list(sums), axes, variances, variances / trace if trace else variances, float(error))


def _deviations(values: np.ndarray, model: Whitening) -> list[Decimal | None]:
    """Exact squared distance from the mean, times ``n ** 2``."""
    furthest = model.n * int(values.max(initial=0)) + max(model.sums)
    exact = np.int64 if furthest**2 * len(model.sums) < 1 << 63 else object
    found = ((values.astype(exact) * model.n - np.array(model.sums, exact)) ** 2).sum(axis=1)
    return [Decimal(v) if v < 10**38 else None for v in map(int, found)]


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: ``id_col``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Vectors that are null, empty or hold null, NaN or infinite entries take no
    part, nor do those whose length is not the most frequent one (the smaller
    of two). Repeated rows count each. A component without variance has a null
    ``whitened`` value. ``deviation`` is null beyond 38 digits.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors, id_col, vector_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, k = np.array([s / model.n for s in model.sums]), len(model.axes)
        has = model.variances > 0
        scaled = model.axes / np.sqrt(np.where(has, model.variances, 1.0))[:, None]
        for batch in batches:
            values = _matrix(batch.column("x")) - model.low
            m = len(values)
            each = np.repeat(np.arange(m), k)
            yield pa.record_batch([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, model.n)),
                pa.array(_deviations(values, model), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(((values - mean) @ scaled.T).ravel(), mask=np.tile(~has, m)),
                pa.array(np.tile(model.explained, m)), pa.array(np.full(m * k, model.identity_error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings along their 32 widest directions, each with variance 1."""
    found = whiten(read_table(spark, base_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
