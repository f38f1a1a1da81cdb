"""From requested CSV exports to a quality-checked table.

One run downloads what is still missing into the incoming folder, loads the
files that landed to bronze and derives silver from the new records. A ledger
of downloads says where each file came from, what failed and how many records
it brought, so a run can be repeated at any time: it calls only URLs that have
not delivered and loads only files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import is_blank
from sluice.plans import flow_jobs, rest_jobs
from sluice.sources import csv_files, landing
from sluice.streaming.common import batch_folders, batch_ids
from sluice.tables import stored, work_dir

LEDGER = "url string, path string, request_id bigint, state string, bytes bigint, error string"
BRONZE = ("source_file string, line_no int, landed_at timestamp, " + ", ".join(f"`{c}` {landing.column_type(c)}" for c in landing.EXPECTED_COLUMNS)
          + ", _rescued_data string")
SILVER = "source_file string, " + ", ".join(f"`{n}` {t}" for n, t in flow_jobs.SILVER_COLUMNS)


def download_exports(spark: SparkSession, base_dir: str, root: str) -> None:
    """Download every requested export that has not landed yet and add the outcome to the ledger.

    Of several URLs that deliver the same file name, the one requested last
    (highest ``request_id``) provides the file and the others are ``superseded``.
    A file that has landed is final: later requests for its name are left alone.
    """
    requests = rest_jobs.requests_with_url(spark, base_dir).where((F.col("purpose") == "download") & F.col("call_url").isNotNull() & ~is_blank(F.col("target_name")))
    wanted = requests.groupBy(F.col("call_url").alias("url"), "target_name").agg(F.max("request_id").alias("request_id"))
    wanted = wanted.withColumn("path", rest_jobs.download_path(F.col("target_name"))).drop("target_name")
    landed = batch_folders(spark, f"{root}/ledger", LEDGER).where("state = 'landed'").select("path")
    wanted = stored(wanted.join(landed, "path", "left_anti"), "wanted_exports")
    if wanted.isEmpty():
        return
    answers = wanted.join(rest_jobs.stored_responses(spark, base_dir, wanted.select("url"), "exports"), "url", "left")
    last = answers.where("status = 200 AND path IS NOT NULL").groupBy("path").agg(F.max("request_id").alias("last"))
    judged = answers.join(last, "path", "left").withColumn("chosen", F.coalesce(F.col("status") != 200, F.lit(True)) | (F.col("request_id") == F.col("last")))
    error = F.when(F.col("path").isNull(), F.lit("target outside the landing folder")).otherwise(F.col("error"))
    written = rest_jobs.write_downloads(judged.where(F.coalesce("chosen", F.lit(True))).withColumn("error", error), f"{root}/incoming")
    written = written.withColumn("state", F.when(F.col("error").isNull(), "landed").otherwise("failed"))
    others = judged.where(~F.col("chosen")).select("url", "path", F.lit(None).cast("bigint").alias("bytes"), F.lit(None).cast("string").alias("error"), F.lit("superseded").alias("state"))
    ids = wanted.select(F.col("url"), F.col("path").alias("of"), "request_id")
    outcome = stored(written.unionByName(others), "export_outcome")
    rows = outcome.join(ids, (outcome["url"] == ids["url"]) & outcome["path"].eqNullSafe(ids["of"])).select(outcome["url"], "path", "request_id", "state", "bytes", "error")
    rows.write.mode("overwrite").parquet(f"{root}/ledger/batch_id={max(batch_ids(spark, f'{root}/ledger'), default=-1) + 1}")


def load_exports(spark: SparkSession, root: str) -> None:
    """Load newly landed files to bronze (every record) and silver (those with an OBJECTID, laid out by it)."""
    csv_files.land_new_files(spark, f"{root}/incoming", root)
    if new := csv_files.new_lines(spark, root, "exports"):
        csv_files.write_batches(landing.parse_landed(new.lines, carry=("batch_id",)), f"{root}/bronze")
        first = new.lines.agg(F.min("batch_id")).first()[0]
        if first is not None and batch_ids(spark, f"{root}/bronze"):
            rows = spark.read.parquet(f"{root}/bronze").where((F.col("batch_id") >= first) & F.col("OBJECTID").isNotNull())
            silver = rows.select("batch_id", "source_file", *flow_jobs.SILVER_NAMES)
            csv_files.write_batches(silver.repartitionByRange("OBJECTID").sortWithinPartitions("batch_id", "OBJECTID"), f"{root}/silver")
        new.done()


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest outcome of each requested export, with the bronze records that its file brought."""
    ledger = f"{root}/ledger"
    if not batch_ids(spark, ledger):
        return spark.createDataFrame([], f"{LEDGER}, records bigint")
    columns = ["request_id", "state", "bytes", "error"]
    latest = spark.read.parquet(ledger).groupBy("url", "path").agg(F.max_by(F.struct(*columns), "batch_id").alias("last")).select("url", "path", *(f"last.{c}" for c in columns))
    records = batch_folders(spark, f"{root}/bronze", BRONZE).groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("records"))
    return latest.join(records, "path", "left").select("url", "path", *columns, F.when(F.col("state") == "landed", F.coalesce("records", F.lit(0))).alias("records"))


def export_download_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Download, load and check all requested exports; gives the silver rows of all runs on ``root``."""
    root = root or work_dir(spark, "exports")
    download_exports(spark, base_dir, root)
    if batch_ids(spark, f"{root}/ledger"):
        load_exports(spark, root)
    return batch_folders(spark, f"{root}/silver", SILVER).select("source_file", *flow_jobs.SILVER_NAMES)
