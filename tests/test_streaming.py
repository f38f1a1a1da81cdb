"""Streams against batch results: restarts, micro-batches of any size, refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sluice.operators import cdc
from sluice.plans import cdc_jobs
from sluice.streaming import cdc_stream


def split_feed(spark, sf001, scratch, parts=5):
    """The change feed re-landed as several files, in msg_offset order."""
    feed = spark.read.parquet(os.path.join(sf001, "change_feed.parquet"))
    bounds = feed.approxQuantile("msg_offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    folder = os.path.join(scratch, "landed")
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("msg_offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("msg_offset") <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i}"))
    return folder, feed.schema


def test_pipeline_restart_adds_nothing(spark, sf001, scratch):
    pipeline = cdc_stream.CdcPipeline(spark, os.path.join(scratch, "cdc"))
    pipeline.run(cdc_stream.feed_stream(spark, sf001))
    first = pipeline.silver().count()
    pipeline.run(cdc_stream.feed_stream(spark, sf001))
    assert pipeline.silver().count() == first == spark.read.parquet(os.path.join(sf001, "change_feed.parquet")).count()
    assert pipeline.properties("silver")["quality"] == "silver"


def test_full_refresh_equals_fresh_run(spark, sf001, scratch):
    got = cdc_stream.cdc_full_refresh(spark, sf001, root=os.path.join(scratch, "refresh")).drop("processed_ts")
    fresh = cdc_stream.cdc_ingest(spark, sf001, root=os.path.join(scratch, "fresh")).drop("processed_ts")
    assert got.exceptAll(fresh).count() == 0 and fresh.exceptAll(got).count() == 0


def test_streaming_upsert_equals_batch(spark, sf001, scratch):
    folder, schema = split_feed(spark, sf001, scratch)
    pipeline = cdc_stream.CdcPipeline(spark, os.path.join(scratch, "cdc"))
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    pipeline.run(source)
    silver_path = pipeline.data_dir("silver")
    changes = spark.readStream.schema(spark.read.parquet(silver_path).schema).option("maxFilesPerTrigger", 2).parquet(silver_path)
    state = cdc_stream.latest_state_stream(spark, changes, os.path.join(scratch, "state"), os.path.join(scratch, "ck"))
    cols = [c for c in cdc.SILVER_COLUMNS if c != "processed_ts"]
    batch = cdc_jobs.machine_latest_state(spark, sf001).select(*cols)
    got = state.select(*cols)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_jsonl_landing_files_feed_the_pipeline(spark, scratch):
    # Made-up change messages for the test, one per line, including junk lines.
    import json

    landed = os.path.join(scratch, "landing")
    os.makedirs(landed)
    good = {"payload": {"op": "c", "ts_ms": 1000, "before": None,
                        "after": {"sinMachID": 1, "sinAnalogID": 2, "vchAnalogName": "pump"},
                        "source": {"name": "srv", "db": "db", "schema": "dbo", "table": "t"}}}
    with open(os.path.join(landed, "a.jsonl"), "w") as fh:
        fh.write(json.dumps(good) + "\n" + "{junk\n")
    with open(os.path.join(landed, "b.jsonl"), "w") as fh:
        fh.write(json.dumps({"schema": {}}) + "\n")
    pipeline = cdc_stream.CdcPipeline(spark, os.path.join(scratch, "cdc"))
    pipeline.run(cdc_stream.jsonl_stream(spark, os.path.join(landed, "*.jsonl")))
    rows = pipeline.silver().collect()
    assert len(rows) == 3
    named = [r for r in rows if r.vchAnalogName == "pump"]
    assert len(named) == 1 and named[0].sinMachID == 1 and named[0].updated_ts.year == 1970


def test_kafka_options():
    # The credentials below are made up for the test.
    opts = cdc_stream.kafka_options("broker:9093", "changes", username="$ConnectionString", password="secret")
    assert opts["subscribe"] == "changes" and opts["maxOffsetsPerTrigger"] == "5000"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert "org.apache.kafka.common.security.plain.PlainLoginModule" in opts["kafka.sasl.jaas.config"]
    assert cdc_stream.kafka_options("b:1", "t")["startingOffsets"] == "latest"


def land_in_parts(spark, src_dir, dst_dir, name, order_col, parts):
    """Copy a table as a folder of several part files, in ``order_col`` order."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(
        os.path.join(dst_dir, f"{name}.parquet"))
