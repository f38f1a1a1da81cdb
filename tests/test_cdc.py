"""CDC parsing, events and keyed state against brute-force Python versions."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import cdc
from sluice.plans import cdc_jobs


def image(mach, analog, **extra):
    img = {"sinMachID": mach, "sinAnalogID": analog, "reaLastWriteValue": 1.5, "vchAnalogName": "p"}
    img.update(extra)
    return img


def message(op, after=None, before=None, ts=1_772_323_496_006, lsn="0001", serial=1, **payload_extra):
    payload = {"before": before, "after": after, "op": op, "ts_ms": ts,
               "source": {"name": "srv", "db": "db", "schema": "dbo", "table": "t", "ts_ms": ts,
                          "commit_lsn": lsn, "change_lsn": lsn, "event_serial_no": serial}}
    payload.update(payload_extra)
    return json.dumps({"payload": payload})


# Made-up messages for the test, including deliberately broken ones.
ODD_VALUES = [
    None,
    "",
    " \t ",
    "{not json",
    "[1, 2]",
    "{'payload': {'op': 'c'}}",
    json.dumps({"schema": {}, "data": None}),
    json.dumps({"payload": 5}),
    json.dumps({"payload": {"op": "x", "after": image(1, 1)}}),
    json.dumps({"payload": {"OP": "c", "after": image(1, 1)}}),
    json.dumps({"payload": {"op": "c", "after": {"SinMachID": 1, "sinAnalogID": 1}}}),
    json.dumps({"payload": {"op": "c", "after": {"sinMachID": 1.5, "sinAnalogID": 1}}}),
    json.dumps({"payload": {"op": "d", "after": None, "before": image(2, 3)}}),
    json.dumps({"payload": {"op": "u", "after": image(4, 5, intColor="12", reaOffset=0.5, vchUnits=7, extra=1)}}),
]


def test_parse_is_strict(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_VALUES)], "id int, value string")
    rows = {r.id: r for r in cdc.parse_changes(df, keep=["id"]).collect()}
    for i in range(8):
        assert rows[i].op is None and rows[i].after is None and rows[i].source is None
    assert rows[8].op == "x"
    assert rows[9].op is None and rows[9].after.sinMachID == 1
    assert rows[10].after.sinMachID is None
    assert rows[11].after.sinMachID is None and rows[11].after.sinAnalogID == 1
    assert rows[12].after is None and rows[12].before.sinMachID == 2
    after = rows[13].after
    assert (after.sinMachID, after.intColor, after.reaOffset, after.vchUnits) == (4, None, None, None)
    assert after.reaLastWriteValue == 1.5


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_VALUES)], "msg_offset int, value string")
    got = {r.msg_offset: r.reason for r in cdc_jobs.classify_messages(df).collect()}
    assert [got[i] for i in range(14)] == [
        "tombstone", "blank", "blank", "not_json", "not_json", "not_json", "no_payload", "no_payload",
        "bad_op", "bad_op", "no_key", "no_key", None, None,
    ]


def _events_brute(values):
    seen, out = set(), []
    for v in values:
        p = json.loads(v)["payload"]
        img = p["before"] if p["op"] == "d" else p["after"]
        key = (img["sinMachID"], img["sinAnalogID"], p["ts_ms"], p["source"]["commit_lsn"], p["source"]["change_lsn"],
               p["source"]["event_serial_no"])
        if key not in seen:
            seen.add(key)
            out.append((p["op"], key))
    return out


def test_events_dedupe_and_latest(spark):
    values = [
        message("c", image(1, 1, reaLastWriteValue=1.0), ts=100, lsn="a"),
        message("u", image(1, 1, reaLastWriteValue=2.0), ts=200, lsn="b"),
        message("u", image(1, 1, reaLastWriteValue=2.0), ts=200, lsn="b"),
        message("u", image(1, 1, reaLastWriteValue=3.0), ts=200, lsn="c"),
        message("d", None, image(1, 1), ts=150, lsn="z"),
        message("c", image(1, 2, reaLastWriteValue=9.0), ts=50, lsn="a"),
        message("d", None, image(1, 2), ts=60, lsn="a"),
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    ev = cdc.change_events(cdc.parse_changes(df))
    assert ev.count() == len(_events_brute(values))
    latest = cdc.latest_per_key(cdc.flatten_changes(cdc.stamp_ingest(cdc.parse_changes(df)), True), cdc.KEY,
                                ["reaLastWriteValue", "updated_ts", *cdc.LOG_POSITION]).collect()
    got = {(r.sinMachID, r.sinAnalogID): r.reaLastWriteValue for r in latest}
    assert got == {(1, 1): 3.0, (1, 2): 9.0}


def test_next_in_order_matches_lead(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = rnd.choice([(7, 1), (7, 2), (8, 1)])
        ts = rnd.randint(0, 5 * 3_600_000) if i % 37 else None
        rows.append((key[0], key[1], ts, f"{rnd.randint(0, 9):04d}", "x", i))
    df = spark.createDataFrame(rows, "sinMachID long, sinAnalogID long, ms long, commit_lsn string, change_lsn string, event_serial_no long")
    df = df.withColumn("updated_ts", F.timestamp_millis("ms"))
    got = cdc.next_in_order(df, cdc.KEY, "event_serial_no", "nxt", cdc.time_bucket(unit="hour")).select("event_serial_no", "nxt").collect()
    got = {r.event_serial_no: r.nxt for r in got}

    def sort_key(r):
        return (r[2] is not None, r[2] or 0, r[3], r[4], r[5])

    expected = {}
    for key in {(r[0], r[1]) for r in rows}:
        seq = sorted([r for r in rows if (r[0], r[1]) == key], key=sort_key)
        for a, b in zip(seq, seq[1:] + [None]):
            expected[a[5]] = b[5] if b else None
    assert got == expected


@pytest.mark.parametrize("name", ["point_current_state", "point_current_state_with_deletes", "machine_latest_state"])
def test_state_queries_on_odd_tables(spark, data_dir, name):
    df = getattr(cdc_jobs, name)(spark, os.path.join(data_dir, "odd"))
    keys = ["sinMachID"] if name == "machine_latest_state" else cdc.KEY
    assert df.count() == df.select(*keys).distinct().count()


def test_dates_ignore_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = {(r.sinMachID, r.event_date, r.op): r.changes for r in cdc_jobs.cdc_change_activity(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {(r.sinMachID, r.event_date, r.op): r.changes for r in cdc_jobs.cdc_change_activity(spark, sf001).collect()}
    assert shifted == utc


def test_only_one_json_object_is_a_message(spark):
    # Made-up messages for the test: text after the object, two objects, a repeated name.
    good = message("c", after=image(1, 2))
    repeated = good.replace('"op": "c"', '"op": "u", "op": "c"')
    texts = [good, repeated, f" {good}\n", f"{good} xyz", good + good, f"{good},{good}", f"{good}]", f"[{good}]"]
    df = spark.createDataFrame(list(enumerate(texts)), "msg_offset long, value string")
    ops = {r.msg_offset: r.op for r in cdc.parse_changes(df, keep=["msg_offset"]).collect()}
    assert [ops[i] for i in range(len(texts))] == ["c"] * 3 + [None] * 5
    reasons = {r.msg_offset: r.reason for r in cdc_jobs.classify_messages(df).collect()}
    assert [reasons.get(i) for i in range(3, len(texts))] == ["not_json"] * 5
    assert not {reasons.get(i) for i in range(3)} & {"not_json"}


def test_next_value_may_be_null(spark):
    rows = [(1, 60, "a"), (1, 61, None), (1, 200, "c")]
    df = spark.createDataFrame(rows, "k int, at long, v string").select(
        "k", "v", F.timestamp_seconds("at").alias("updated_ts"),
        *[F.lit("0").alias(c) for c in cdc.LOG_POSITION])
    got = cdc.next_in_order(df, ["k"], "v", "after", cdc.time_bucket()).orderBy("updated_ts").collect()
    assert [r.after for r in got] == [None, "c", None]
