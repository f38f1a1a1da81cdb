"""Merkle manifest of a dataset: one root digest vouches for every row.

Each row is a leaf. The leaves of a group (for example one source) form a tree
with three children per node, and the groups' roots form a tree of their own.
A node is built by spreading its children into one column per slot: hashing the
joined columns gives the parent, leaving out a child's own column gives its
siblings. Together with its siblings on the way up, a single row proves that it
belongs to the dataset, without any other row at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.tables import read_table, stored

FANOUT = 3
#: Levels of a tree that one shuffle builds; leaves travel in blocks of FANOUT ** LEVELS.
LEVELS = 7
SPAN = FANOUT**LEVELS
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each with its byte length in front; a null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, **kept: Column) -> DataFrame:
    """Columns ``leaf``, ``subroot``, ``root``, ``proof`` and those of ``kept`` for every row.

    ``group`` is a text; a null group is one of its own and comes first. Rows
    with an equal ``order`` (nulls first) are ordered by their digests, so equal
    rows are interchangeable. ``proof`` lists, from the leaf upwards, the joined
    digests of the siblings before and after the node. An empty table has no
    rows here and no root.
    """
    named = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("group"), order.alias("order"), leaf.alias("digest"),
                        F.struct(*(v.alias(k) for k, v in kept.items())).alias("kept"))
    found = _tree(_numbered(stored(named, "manifest_leaves"), "order"), _across_groups)
    return found.select(*(F.col("kept")[k].alias(k) for k in kept), F.col("digest").alias("leaf"), "subroot", "root", "proof")


def siblings(proof: Column | str) -> Column:
    """All digests of a proof, joined from the leaf upwards and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def folded(leaf: Column, proof: Column | str) -> Column:
    """The root that a leaf leads to along its proof; the true one only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``position`` within the group and the group's ``total``, without one task per group."""
    keys = ["group", *order, "digest"]
    placed = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "manifest_order")
    # The upper bits name the task, so a group is a few runs of consecutive places.
    placed = placed.withColumn("run", F.shiftright("place", 33))
    whole = Window.partitionBy("group")
    runs = placed.groupBy("group", "run").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "group", "run", F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("run")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(runs, ["group", "run"]).withColumn("position", F.col("place") + F.col("shift")).drop("run", "place", "shift", *order)


def _climbed(nodes: DataFrame) -> DataFrame:
    """Each node's ancestor ``LEVELS`` higher (or the group's root) as ``top``, and the siblings on the way as ``steps``."""
    out = nodes.withColumns({"block": F.expr(f"position div {SPAN}"), "top": F.col("digest"), "steps": F.array().cast(PROOF)}).repartition("group", "block")
    for level in range(LEVELS):
        below = FANOUT**level
        out = out.withColumns({"parent": F.expr(f"position div {below * FANOUT}"), "slot": F.expr(f"position div {below} % {FANOUT}")})
        family = Window.partitionBy("group", "block", "parent")
        out = out.withColumns({f"slot{i}": F.max(F.when(F.col("slot") == i, F.col("top"))).over(family) for i in range(FANOUT)})
        before, after = (F.concat_ws("", *(F.when(side(F.lit(i), F.col("slot")), F.col(f"slot{i}")) for i in range(FANOUT)))
                         for side in (Column.__lt__, Column.__gt__))
        grows = F.col("total") > below
        out = out.withColumns({
            "steps": F.when(grows, F.concat("steps", F.array(F.struct(before.alias("before"), after.alias("after"))))).otherwise(F.col("steps")),
            "top": F.when(grows, F.sha2(F.concat_ws("", *(f"slot{i}" for i in range(FANOUT))), 256)).otherwise(F.col("top"))})
    return out.drop("parent", "slot", *(f"slot{i}" for i in range(FANOUT)))


def _tree(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``subroot``, ``root`` and ``proof`` of every node; ``finish`` gives them for a table of one node per group."""
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return finish(nodes)
    climbed = _climbed(nodes)
    blocks = climbed.where(F.col("position") % SPAN == 0).select(
        "group", F.col("block").alias("position"), F.ceil(F.col("total") / SPAN).alias("total"), F.col("top").alias("digest"))
    above = _tree(stored(blocks, "manifest_blocks"), finish).select("group", F.col("position").alias("block"), "subroot", "root", F.col("proof").alias("higher"))
    return climbed.join(above, ["group", "block"]).withColumn("proof", F.concat("steps", "higher")).drop("higher", "steps", "top", "block")


def _across_groups(subroots: DataFrame) -> DataFrame:
    """The same tree once more, with the groups as leaves."""
    names = _numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest").withColumn("of", F.col("name")), "name")
    alone = lambda top: top.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "proof": F.array().cast(PROOF)})
    whole = _tree(names, alone).select(F.col("of").alias("group"), "root", "proof")
    return subroots.withColumn("subroot", F.col("digest")).join(whole, "group")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the documents by source, and a test of it: which rows still verify after line breaks went missing.

    Line breaks are taken out of every document whose id has an even CRC-32;
    documents without any stay as they are and verify.
    """
    docs = read_table(spark, base_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, row_digest(*fields, F.replace("text", F.lit("\n"), F.lit(""))))
    found = manifest(docs, F.col("source"), F.col("doc_id"), row_digest(*fields, "text"), doc_id=F.col("doc_id"), damaged=damaged)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"),
                        folded(F.coalesce("damaged", "leaf"), "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
