"""What a finished entity resolution does for the catalog: one row per product, with gaps filled from matched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import ATTRIBUTES
from sluice.functions.text import is_blank
from sluice.plans import entity_jobs
from sluice.tables import read_table, stored, work_dir


def accepted_matches(matches: DataFrame, labels: DataFrame, min_confidence: float) -> DataFrame:
    """``unresolved_id`` and the catalog record it belongs to (null for none).

    A steward's answer counts before the model's, also where it says that nothing
    matches; the model's counts from ``min_confidence``.
    """
    answers = labels.select("unresolved_id", F.col("resolved_id").alias("answer"), F.lit(True).alias("judged"))
    sure = F.when(F.col("confidence_score") >= min_confidence, F.col("resolved_id"))
    return matches.join(answers, "unresolved_id", "left").select("unresolved_id", F.when(F.col("judged"), F.col("answer")).otherwise(sure).alias("match"))


def enriched_products(catalog: DataFrame, duplicates: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per product: catalog records that duplicate each other, and the records matched to any of them.

    ``matched`` holds the unresolved records with their ``match``. A missing
    attribute comes from the matched record with the smallest id that has one.
    Matched records are drawn together per catalog record before they meet the
    catalog, so a product that many records match is no hot key.
    """
    has = lambda c: c.isNotNull() & ~is_blank(c)
    first = [F.min(F.when(has(F.col(a)), F.struct("record_id", F.col(a).alias("value")))).alias(f"from_{a}") for a in ATTRIBUTES]
    offers = matched.where("match IS NOT NULL").groupBy("match").agg(F.count("*").alias("matched"), *first)
    named = catalog.join(duplicates, "record_id", "left").withColumn("product", F.coalesce("duplicate_of", "record_id"))
    own = F.max(F.when(F.col("record_id") == F.col("product"), F.struct(*ATTRIBUTES))).alias("own")
    products = named.join(offers, named["record_id"] == offers["match"], "left").groupBy("product").agg(
        F.count("*").alias("catalog_records"), F.coalesce(F.sum("matched"), F.lit(0)).alias("matched_records"), own,
        *(F.min(f"from_{a}").alias(f"from_{a}") for a in ATTRIBUTES))
    kept = {a: has(F.col(f"own.{a}")) for a in ATTRIBUTES}
    filled = F.array(*(F.when(~kept[a] & F.col(f"from_{a}").isNotNull(), F.lit(a)) for a in sorted(ATTRIBUTES)))
    return products.select(F.col("product").alias("record_id"), "catalog_records", "matched_records",
                           *(F.when(kept[a], F.col(f"own.{a}")).otherwise(F.col(f"from_{a}.value")).alias(a) for a in ATTRIBUTES),
                           F.array_compact(filled).alias("filled"))


def catalog_enrich(spark: SparkSession, base_dir: str, min_confidence: float = 0.8, root: str | None = None) -> DataFrame:
    """The catalog after entity resolution, written to ``root``/catalog.

    Unresolved records that belong to no catalog record are written to
    ``root``/new_products.
    """
    root = root or work_dir(spark, "catalog")
    catalog = read_table(spark, base_dir, "resolved_records").select("record_id", *ATTRIBUTES)
    matches = accepted_matches(entity_jobs.entity_resolve(spark, base_dir), entity_jobs.clean_labels(spark, base_dir), min_confidence)
    records = read_table(spark, base_dir, "unresolved_records")
    matched = stored(records.join(matches, records["record_id"] == matches["unresolved_id"], "left").select(records["*"], "match"), "matched_records")
    new = matched.join(catalog.select(F.col("record_id").alias("match")), "match", "left_anti")
    new.select(records.columns).write.mode("overwrite").parquet(f"{root}/new_products")
    enriched_products(catalog, entity_jobs.catalog_duplicate_records(spark, base_dir), matched).write.mode("overwrite").parquet(f"{root}/catalog")
    return spark.read.parquet(f"{root}/catalog")
