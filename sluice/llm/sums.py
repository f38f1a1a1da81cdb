"""Sum equally long arrays, one from each task, without gathering them in one place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.tables import ship_package


def summed(df: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray], fan_in: int = 64) -> np.ndarray | None:
    """The sum over partitions of ``total(batches)``, a float array of fixed length; None without partitions.

    Partial sums are merged ``fan_in`` at a time on the executors before the
    few that remain reach the driver.
    """
    ship_package(df.sparkSession)

    def partial(batches):
        batches = (b.drop_columns("task") if task.append(b.column("task")[0].as_py()) is None else b for b in batches if b.num_rows)
        task: list[int] = []
        value = total(batches)
        if task:
            yield pa.record_batch([pa.array([task[0]], pa.int32()), pa.array([value.astype(np.float64).tobytes()])], names=["task", "sums"])

    def merged(table: pa.Table) -> pa.Table:
        value = sum(np.frombuffer(v.as_py(), np.float64) for v in table.column("sums"))
        return pa.table([table.column("task")[:1], pa.array([value.tobytes()])], names=["task", "sums"])

    rows = df.withColumn("task", F.spark_partition_id()).mapInArrow(partial, "task int, sums binary")
    for level in (fan_in, fan_in * fan_in):
        rows = rows.groupBy(F.floor(F.col("task") / level)).applyInArrow(merged, "task int, sums binary")
    found = [np.frombuffer(r.sums, np.float64) for r in rows.collect()]
    return sum(found) if found else None
