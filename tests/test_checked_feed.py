"""The checked change feed: written tables, counts and the audit, over restarts and a full refresh."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from test_cdc_plain import plain_reason, strict_json

from sluice.operators import cdc
from sluice.plans import cdc_jobs
from sluice.streaming import cdc_stream, checked_feed


def plain_audit(rows, points):
    """The audit by a walk over all messages in order of arrival; ``points`` is the current state."""
    files, seen, newest = defaultdict(Counter), {}, {}
    for r in sorted(rows, key=lambda r: r.msg_offset):
        files[r.landing_file]["messages"] += 1
        if plain_reason(r.value):
            files[r.landing_file]["quarantined"] += 1
            continue
        files[r.landing_file]["accepted"] += 1
        payload = strict_json(r.value)["payload"]
        image, source = payload["before" if payload["op"] == "d" else "after"], payload.get("source") or {}
        order = tuple((source.get(n) is not None, source.get(n)) for n in cdc.LOG_POSITION)
        event = (image["sinMachID"], image["sinAnalogID"], payload.get("ts_ms") or -1, order)
        if event in seen:
            files[r.landing_file]["replays"] += 1
            continue
        seen[event] = r.landing_file
        newest[event[:2]] = max(newest.get(event[:2], event[2:]), event[2:])
    for key in points:
        files[seen[(*key, *newest[key])]]["current_points"] += 1
    return {f: tuple(c[n] for n in ("messages", "accepted", "quarantined", "replays", "current_points")) for f, c in files.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_over_restarts_and_a_refresh(spark, data_dir, scratch, scale):
    feed = spark.read.parquet(os.path.join(data_dir, scale, "change_feed.parquet"))
    current = cdc_jobs.point_current_state_with_deletes(spark, os.path.join(data_dir, scale)).collect()
    want = plain_audit(feed.collect(), {(r.sinMachID, r.sinAnalogID) for r in current})
    audit = lambda df: {r.landing_file: tuple(r)[1:] for r in df.collect()}

    cuts = [float("-inf"), *feed.approxQuantile("msg_offset", [0.4, 0.7], 0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        feed.where((F.col("msg_offset") > low) & (F.col("msg_offset") <= high)).coalesce(1).write.mode("append").parquet(f"{scratch}/in/change_feed.parquet")
        got = checked_feed.cdc_load_audit(spark, f"{scratch}/in", f"{scratch}/out")
    assert audit(got) == want

    pipeline = checked_feed.CheckedPipeline(spark, f"{scratch}/out")
    assert len(pipeline.reason_counts()) == 3
    written = pipeline.quarantine().collect()
    raw = {(r.msg_offset, r.value) for r in feed.collect()}
    assert written and all((r.msg_offset, r.value) in raw and r.reason == plain_reason(r.value) for r in written)
    assert sum((Counter({k: n for k, n in c.items() if n and k != "messages"}) for c in pipeline.reason_counts().values()), Counter()) == Counter(r.reason for r in written)
    assert pipeline.silver().count() == pipeline.bronze().count() == feed.count() - len(written)

    assert pipeline.full_refresh(cdc_stream.feed_stream(spark, f"{scratch}/in")) == 1
    assert audit(checked_feed.cdc_load_audit(spark, f"{scratch}/in", f"{scratch}/out")) == want
    points = checked_feed.current_points(pipeline.run_state("points", cdc.KEY))
    assert sorted(map(str, points.select(cdc.IMAGE_NAMES).collect())) == sorted(map(str, spark.createDataFrame(current).select(cdc.IMAGE_NAMES).collect()))


def test_empty_and_all_bad_feeds(spark, scratch):
    feed = spark.createDataFrame([(1, "a", None), (2, "a", "no message")], "msg_offset long, landing_file string, value string")
    feed.where("false").write.parquet(f"{scratch}/none/change_feed.parquet")
    feed.write.parquet(f"{scratch}/bad/change_feed.parquet")
    assert checked_feed.cdc_message_quarantine(spark, f"{scratch}/none").count() == 0
    assert {tuple(r) for r in checked_feed.cdc_message_quarantine(spark, f"{scratch}/bad").collect()} == {(1, "tombstone"), (2, "not_json")}
