"""Connected components of an undirected graph, as iterative Spark joins.

Large-star and small-star steps alternate: every node links its larger
neighbours, then all its neighbours, to the smallest one. The graph turns into
one star per component in a number of rounds that grows with the logarithm of
its diameter, so long chains finish too. Each round is written to the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.tables import checkpointed


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges (src, dst)`` to ``(node, component)``, component = smallest node id; loops and nulls are left out."""
    links = edges.where(F.col("src") != F.col("dst"))
    links = checkpointed(links.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    before, now = None, _summary(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = checkpointed(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        before, now = now, _summary(links)
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
