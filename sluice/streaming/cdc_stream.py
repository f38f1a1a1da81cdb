"""The change-capture pipeline as Structured Streaming jobs.

* **bronze**: raw messages (a landed-file, Kafka or table stream) parsed
  against the envelope, stamped with processing time, appended as Parquet
  partitioned by ``processed_dt`` with its own checkpoint;
* **transform**: a named temporary view of the flattened bronze stream;
* **silver**: that view appended as Parquet with its own checkpoint.

A pipeline lives under one root folder in generations (``gen=<n>``): a full
refresh, allowed only when the tables are marked ``pipelines.reset.allowed``,
starts a new generation with fresh checkpoints **and** fresh output folders
for bronze, silver and downstream tables, then switches the ``_current``
pointer.  (A new checkpoint over an old file-sink folder would silently skip
batch ids that folder has already seen.)

Restarting either stream resumes from its checkpoint: the file sink and the
checkpoint together give exactly-once output.

:func:`latest_state_stream` keeps the latest row per key as changes stream in
(SCD type 1): a stateful ``max_by`` aggregation in update mode holds one row
per key, and each micro-batch writes the keys that it changed.  Reading merges
these changes; once they outweigh the last merged table, they are merged into a
new one.  No watermark is used, so a late event is never dropped; it simply
loses to a higher one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cdc
from sluice.streaming.common import batch_ids, folder_bytes, read_json, run_to_end, table_stream, write_json
from sluice.tables import path_exists, read_table, work_dir

BRONZE_PROPERTIES = {"quality": "bronze", "pipelines.reset.allowed": "true"}
SILVER_PROPERTIES = {"quality": "silver", "pipelines.reset.allowed": "true"}
TRANSFORM_VIEW = "cdc_transform"


def jsonl_stream(spark: SparkSession, pattern: str) -> DataFrame:
    """Landed ``*.jsonl`` files, one message per line, with a random ``key``."""
    return spark.readStream.text(pattern).withColumn("key", F.expr("uuid()"))


def kafka_options(bootstrap: str, topic: str, username: str | None = None, password: str | None = None,
                  request_timeout_ms: int = 60_000, session_timeout_ms: int = 120_000,
                  max_offsets_per_trigger: int = 5_000, starting_offsets: str = "latest",
                  fail_on_data_loss: bool = False) -> dict[str, str]:
    """Kafka source options: SASL_SSL / PLAIN login, timeouts and back-pressure."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "kafka.request.timeout.ms": str(request_timeout_ms),
        "kafka.session.timeout.ms": str(session_timeout_ms),
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if username is not None:
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password}";'
            ),
        })
    return opts


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Kafka topic as ``key, value`` text (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def feed_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``change_feed`` table as a stream of messages."""
    return table_stream(spark, base_dir, "change_feed", max_files_per_trigger)


class CdcPipeline:
    """Bronze and silver streams under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, partition_bronze: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_bronze = partition_bronze

    # ---- layout
    def generation(self) -> int:
        doc = read_json(self.spark, f"{self.root}/_current.json")
        return int(doc["gen"]) if doc else 0

    def _dir(self, table: str, gen: int | None = None) -> str:
        g = self.generation() if gen is None else gen
        return f"{self.root}/{table}/gen={g}"

    def data_dir(self, table: str, gen: int | None = None) -> str:
        return f"{self._dir(table, gen)}/data"

    def checkpoint_dir(self, table: str, gen: int | None = None) -> str:
        return f"{self._dir(table, gen)}/_checkpoint"

    def properties(self, table: str) -> dict:
        return read_json(self.spark, f"{self.root}/{table}/_properties.json") or {}

    def _declare(self, table: str, comment: str, props: dict) -> None:
        write_json(self.spark, f"{self.root}/{table}/_properties.json", {"comment": comment, **props})

    # ---- streams
    def run_bronze(self, source: DataFrame, gen: int | None = None, timeout_s: float | None = None) -> None:
        """Append parsed messages to bronze (partitioned by ``processed_dt``)."""
        self._declare("bronze", "Streaming bronze table: parsed change messages", BRONZE_PROPERTIES)
        bronze = cdc.stamp_ingest(cdc.parse_changes(source))
        writer = bronze.writeStream.format("parquet").option("checkpointLocation", self.checkpoint_dir("bronze", gen))
        if self.partition_bronze:
            writer = writer.partitionBy("processed_dt")
        run_to_end(writer.trigger(availableNow=True).start(self.data_dir("bronze", gen)), timeout_s)

    def bronze_stream(self, gen: int | None = None) -> DataFrame:
        path = self.data_dir("bronze", gen)
        schema = self.spark.read.parquet(path).schema
        return self.spark.readStream.schema(schema).parquet(path)

    def run_silver(self, gen: int | None = None, timeout_s: float | None = None) -> None:
        """Flatten the bronze stream through the named view and append to silver."""
        self._declare("silver", "Streaming silver table: one flattened row per change", SILVER_PROPERTIES)
        cdc.flatten_changes(self.bronze_stream(gen), with_log_position=True).createOrReplaceTempView(TRANSFORM_VIEW)
        view = self.spark.table(TRANSFORM_VIEW)
        q = (
            view.writeStream.format("parquet")
            .option("checkpointLocation", self.checkpoint_dir("silver", gen))
            .trigger(availableNow=True)
            .start(self.data_dir("silver", gen))
        )
        run_to_end(q, timeout_s)

    def run(self, source: DataFrame, gen: int | None = None) -> None:
        self.run_bronze(source, gen)
        self.run_silver(gen)

    def silver(self, gen: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.data_dir("silver", gen))

    def run_state(self, table: str, keys: list[str], gen: int | None = None) -> DataFrame:
        """Keep ``table``, the latest silver row per ``keys``, up to date with silver; a full refresh rebuilds it too."""
        self._declare(table, f"Latest change per {', '.join(keys)}", {"quality": "gold"})
        states = read_json(self.spark, f"{self.root}/_states.json") or {}
        if states.get(table) != keys:
            write_json(self.spark, f"{self.root}/_states.json", {**states, table: keys})
        return self._latest(keys, self.data_dir(table, gen), self.checkpoint_dir(table, gen), gen)

    def _latest(self, keys: list[str], state_dir: str, checkpoint: str, gen: int | None) -> DataFrame:
        silver = self.data_dir("silver", gen)
        changes = self.spark.readStream.schema(self.spark.read.parquet(silver).schema).parquet(silver)
        return latest_state_stream(self.spark, changes, state_dir, checkpoint, keys)

    def full_refresh(self, source: DataFrame) -> int:
        """Rebuild bronze, silver and every state table from ``source`` into a new generation.

        Refuses unless bronze and silver allow a reset. Readers see the earlier
        generation until all tables of the new one are complete; then one
        pointer switches them together.
        """
        for t in ("bronze", "silver"):
            props = self.properties(t)
            if props and props.get("pipelines.reset.allowed") != "true":
                raise PermissionError(f"table {t} does not allow a full refresh")
        gen = self.generation() + (1 if path_exists(self.spark, self.root) else 0)
        self.run(source, gen)
        for table, keys in (read_json(self.spark, f"{self.root}/_states.json") or {}).items():
            self.run_state(table, keys, gen)
        write_json(self.spark, f"{self.root}/_current.json", {"gen": gen})
        return gen


def silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*cdc.SILVER_COLUMNS)


def latest_state_stream(
    spark: SparkSession,
    changes: DataFrame,
    state_dir: str,
    checkpoint: str,
    keys: list[str] | None = None,
    value_cols: list[str] | None = None,
    timeout_s: float | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Streaming SCD type 1 over a stream of silver rows (with log position).

    The row with the highest ``order`` wins, by default the change order.
    Returns the current-state table after all available input is consumed.
    State holds one row per key; with many keys, run the session with the
    RocksDB state store (``spark.sql.streaming.stateStore.providerClass =
    org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``).
    """
    keys = keys or ["sinMachID"]
    value_cols = value_cols or [*cdc.SILVER_COLUMNS, *cdc.LOG_POSITION]
    kept = changes
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    row = F.struct(*[F.col(c) for c in value_cols])
    winners = kept.groupBy(*keys).agg(F.max_by(row, cdc.order_key() if order is None else order).alias("_w"))
    flat = [*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols if c not in keys]]
    schema = winners.select(*flat).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.select(*flat).write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")
        merged = (read_json(spark, f"{state_dir}/_merged.json") or {"through": -1})["through"]
        newer = [i for i in batch_ids(spark, state_dir) if merged < i <= batch_id]
        if len(newer) > 1 and sum(folder_bytes(spark, f"{state_dir}/batch_id={i}") for i in newer) > folder_bytes(spark, f"{state_dir}/merged/through={merged}"):
            state_table(spark, state_dir, keys, schema, batch_id).write.mode("overwrite").parquet(f"{state_dir}/merged/through={batch_id}")
            write_json(spark, f"{state_dir}/_merged.json", {"through": batch_id})

    q = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q, timeout_s)
    return state_table(spark, state_dir, keys, schema)


def state_table(spark: SparkSession, state_dir: str, keys: list[str], schema, through: int | None = None) -> DataFrame:
    """The current row per key: the last merged table, overlaid with the changes of later micro-batches."""
    merged = (read_json(spark, f"{state_dir}/_merged.json") or {"through": -1})["through"]
    newer = [i for i in batch_ids(spark, state_dir) if i > merged and (through is None or i <= through)]
    parts = [(i, f"{state_dir}/batch_id={i}") for i in newer] + ([(merged, f"{state_dir}/merged/through={merged}")] if merged >= 0 else [])
    if len(parts) < 2:
        return spark.read.schema(schema).parquet(parts[0][1]) if parts else spark.createDataFrame([], schema)
    # Each micro-batch holds the whole current row of the keys it changed, so the latest one counts.
    rows = reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(path).withColumn("_at", F.lit(i)) for i, path in parts])
    others = [c for c in schema.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "_at").alias("_w"))
    return latest.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])


# --------------------------------------------------------------------------- jobs


def cdc_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Whole change-capture job: ``change_feed`` streamed to bronze, then silver."""
    pipeline = CdcPipeline(spark, root or work_dir(spark, "cdc"))
    pipeline.run(feed_stream(spark, base_dir))
    return silver_columns(pipeline.silver())


def cdc_full_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A first run over the older half of the feed, then a full refresh over all of it."""
    pipeline = CdcPipeline(spark, root or work_dir(spark, "cdc_refresh"))
    median = read_table(spark, base_dir, "change_feed").agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    pipeline.run(feed_stream(spark, base_dir).where(F.col("msg_offset") < F.lit(median)))
    pipeline.full_refresh(feed_stream(spark, base_dir))
    return silver_columns(pipeline.silver())


def machine_latest_state_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Streaming SCD type 1 keyed on sinMachID, fed by the silver stream."""
    root = root or work_dir(spark, "cdc_scd1")
    pipeline = CdcPipeline(spark, root)
    pipeline.run(feed_stream(spark, base_dir))
    return pipeline.run_state("machine_state", ["sinMachID"]).select(*cdc.SILVER_COLUMNS)
