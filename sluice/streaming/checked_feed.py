"""The change-capture pipeline behind a quality gate.

Every micro-batch is parsed and judged once and written once: sound messages to
the bronze table, all others with their raw text and the reason to a quarantine
table. Silver and the current state of the points grow from sound messages
only. The share of each reason is counted while the rows are written, so a run
can report it without reading anything again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cdc
from sluice.plans import cdc_jobs
from sluice.streaming.cdc_stream import BRONZE_PROPERTIES, CdcPipeline, feed_stream, latest_state_stream
from sluice.streaming.common import batch_ids, make_folder, read_json, run_to_end, write_json
from sluice.tables import work_dir

REASONS = ("tombstone", "blank", "not_json", "no_payload", "bad_op", "no_key")
#: Where a message came from; both tables keep it.
ORIGIN = ("msg_offset", "landing_file")
ORIGIN_DDL = "msg_offset bigint, landing_file string"
QUARANTINE_SCHEMA = f"{ORIGIN_DDL}, value string, reason string, processed_ts timestamp, batch_id int"


class CheckedPipeline(CdcPipeline):
    """Bronze, quarantine, silver and state tables under ``root``, refreshed together.

    Messages need the columns ``msg_offset``, ``landing_file`` and ``value``.
    State tables know deletions: a key whose last event is a delete keeps a row
    with ``op = 'd'``, so that older, late updates cannot revive it.
    """

    def data_dir(self, table: str, gen: int | None = None) -> str:
        if table in ("bronze", "quarantine"):
            return f"{super().data_dir('messages', gen)}/table={table}"
        return super().data_dir(table, gen)

    def run_bronze(self, source: DataFrame, gen: int | None = None, timeout_s: float | None = None) -> None:
        """Send each new message to bronze or quarantine. A micro-batch that is repeated after a failure replaces its own rows."""
        self._declare("bronze", "Sound change messages, parsed", BRONZE_PROPERTIES)
        self._declare("quarantine", "Change messages set aside, with the first defect found", {"quality": "quarantine"})
        target, counts = super().data_dir("messages", gen), f"{self._dir('messages', gen)}/_counts"

        def route(batch: DataFrame, batch_id: int) -> None:
            seen = Observation()
            judged = cdc.stamp_ingest(cdc_jobs.classify_messages(batch, ORIGIN)).observe(
                seen, F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
            sound = F.col("reason").isNull()
            judged.withColumns({
                "table": F.when(sound, F.lit("bronze")).otherwise(F.lit("quarantine")),
                "value": F.when(~sound, F.col("value")),
                "batch_id": F.lit(batch_id),
            }).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table", "batch_id").parquet(target)
            write_json(self.spark, f"{counts}/batch_id={batch_id}/counts.json", seen.get)

        query = source.writeStream.option("checkpointLocation", self.checkpoint_dir("messages", gen)).foreachBatch(route)
        run_to_end(query.trigger(availableNow=True).start(), timeout_s)
        for table in ("bronze", "quarantine"):
            make_folder(self.spark, self.data_dir(table, gen))

    def reason_counts(self, gen: int | None = None) -> dict[int, dict[str, int]]:
        """Per micro-batch: how many messages it had, and how many were set aside for each reason."""
        counts = f"{self._dir('messages', gen)}/_counts"
        return {i: read_json(self.spark, f"{counts}/batch_id={i}/counts.json") for i in batch_ids(self.spark, counts)}

    def _bronze_schema(self):
        empty = self.spark.createDataFrame([], f"{ORIGIN_DDL}, value string")
        return cdc.stamp_ingest(cdc.parse_changes(empty, keep=list(ORIGIN))).withColumn("batch_id", F.lit(0)).schema

    def bronze_stream(self, gen: int | None = None) -> DataFrame:
        return self.spark.readStream.schema(self._bronze_schema()).parquet(self.data_dir("bronze", gen))

    def bronze(self, gen: int | None = None) -> DataFrame:
        return self.spark.read.schema(self._bronze_schema()).parquet(self.data_dir("bronze", gen))

    def quarantine(self, gen: int | None = None) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.data_dir("quarantine", gen))

    def _latest(self, keys: list[str], state_dir: str, checkpoint: str, gen: int | None) -> DataFrame:
        # Copies of one event tie in the change order; the one that arrived first stands for it.
        order = F.struct(cdc.order_key(), -F.col("msg_offset"))
        columns = [*cdc.KEY, "op", "updated_ts", *cdc.LOG_POSITION, *ORIGIN, "after"]
        return latest_state_stream(self.spark, keyed_changes(self.bronze_stream(gen)), state_dir, checkpoint, keys, columns, order=order)


def keyed_changes(bronze: DataFrame) -> DataFrame:
    """Sound messages as events: key (of the earlier image for a delete), operation, change order, origin and later image."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return bronze.select(*[image.getField(k).alias(k) for k in cdc.KEY], "op", F.timestamp_millis("ts_ms").alias("updated_ts"),
                         *[F.col(f"source.{n}").alias(n) for n in cdc.LOG_POSITION], *ORIGIN, "after")


def current_points(state: DataFrame) -> DataFrame:
    """The points that exist now, from a state table of :class:`CheckedPipeline`."""
    return state.where("op != 'd'").select("after.*", "updated_ts")


def load_audit(bronze: DataFrame, quarantine: DataFrame, state: DataFrame) -> DataFrame:
    """One row per landed file: its messages, how many were accepted, set aside or replayed, and the current points that stem from it.

    An event belongs to the file in which it arrived first (lowest
    ``msg_offset``); later copies are replays of the files that hold them.
    """
    events = keyed_changes(bronze).groupBy(*cdc.KEY, "updated_ts", *cdc.LOG_POSITION).agg(F.min(F.struct(*ORIGIN)).alias("first"))
    names = ("accepted", "quarantined", "events", "current_points")
    parts = zip(names, (bronze, quarantine, events.select("first.landing_file"), state.where("op != 'd'")))
    rows = reduce(DataFrame.unionByName, [df.select("landing_file", *[F.lit(int(n == name)).alias(n) for n in names]) for name, df in parts])
    return rows.groupBy("landing_file").agg(*[F.sum(n).alias(n) for n in names]).select(
        "landing_file", (F.col("accepted") + F.col("quarantined")).alias("messages"), "accepted", "quarantined",
        (F.col("accepted") - F.col("events")).alias("replays"), "current_points")


# --------------------------------------------------------------------------- jobs


def cdc_message_quarantine(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Send every message to bronze or quarantine; returns each with the reason why it was set aside (null: accepted)."""
    pipeline = CheckedPipeline(spark, root or work_dir(spark, "cdc_checked"))
    pipeline.run_bronze(feed_stream(spark, base_dir))
    accepted = pipeline.bronze().select("msg_offset", F.lit(None).cast("string").alias("reason"))
    return accepted.unionByName(pipeline.quarantine().select("msg_offset", "reason"))


def cdc_load_audit(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole change-capture run behind the quality gate, reconciled per landed file."""
    pipeline = CheckedPipeline(spark, root or work_dir(spark, "cdc_audit"))
    pipeline.run(feed_stream(spark, base_dir, max_files_per_trigger))
    state = pipeline.run_state("points", cdc.KEY)
    return load_audit(pipeline.bronze(), pipeline.quarantine(), state)
