"""The envelope parser and message checks against a plain-Python reading of
the same rules, over every message of the sample and odd tables."""

from __future__ import annotations

import json
import os

import pytest

from sluice.operators import cdc
from sluice.plans import cdc_jobs
from sluice.streaming import checked_feed


def _reject(x):
    raise ValueError(x)


def strict_json(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=_reject)
    except ValueError:
        return None


def fits(value, dtype):
    if value is None:
        return True
    if dtype == "bigint":
        return isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63
    if dtype == "double":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    return isinstance(value, str)


def typed_image(obj):
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, dtype in cdc.IMAGE_FIELDS:
        v = obj.get(name)
        out[name] = (float(v) if dtype == "double" and v is not None else v) if fits(v, dtype) else None
    return out


def plain_parse(text):
    doc = strict_json(text)
    payload = doc.get("payload") if isinstance(doc, dict) else None
    if not isinstance(payload, dict):
        return None, None, None, None
    op = payload.get("op") if isinstance(payload.get("op"), str) else None
    ts = payload.get("ts_ms") if fits(payload.get("ts_ms"), "bigint") else None
    return op, ts, typed_image(payload.get("after")), typed_image(payload.get("before"))


def plain_reason(text):
    if text is None:
        return "tombstone"
    if text.strip() == "":
        return "blank"
    doc = strict_json(text)
    if not isinstance(doc, dict):
        return "not_json"
    payload = doc.get("payload")
    if not isinstance(payload, dict):
        return "no_payload"
    op = payload.get("op")
    if op not in ("c", "u", "d", "r"):
        return "bad_op"
    img = payload.get("before") if op == "d" else payload.get("after")
    ok = isinstance(img, dict) and all(
        isinstance(img.get(k), int) and not isinstance(img.get(k), bool) for k in ("sinMachID", "sinAnalogID")
    )
    return None if ok else "no_key"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_reading(spark, data_dir, scale):
    feed = spark.read.parquet(os.path.join(data_dir, scale, "change_feed.parquet"))
    rows = cdc.parse_changes(feed, keep=["msg_offset", "value"]).collect()
    mismatches = 0
    for r in rows:
        op, ts, after, before = plain_parse(r.value)
        got_after = r.after.asDict() if r.after is not None else None
        got_before = r.before.asDict() if r.before is not None else None
        if (r.op, r.ts_ms, got_after, got_before) != (op, ts, after, before):
            mismatches += 1
    assert mismatches == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_plain_reading(spark, data_dir, scale):
    got = checked_feed.cdc_message_quarantine(spark, os.path.join(data_dir, scale)).collect()
    feed = spark.read.parquet(os.path.join(data_dir, scale, "change_feed.parquet")).select("msg_offset", "value").collect()
    expected = sorted((r.msg_offset, plain_reason(r.value) or "") for r in feed)
    assert sorted((r.msg_offset, r.reason or "") for r in got) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_type_report_matches_plain_reading(spark, data_dir, scale):
    declared = dict(cdc.IMAGE_FIELDS)
    feed = spark.read.parquet(os.path.join(data_dir, scale, "change_feed.parquet")).select("value").collect()
    counts: dict[tuple[str, str, str], int] = {}
    for r in feed:
        doc = strict_json(r.value)
        payload = doc.get("payload") if isinstance(doc, dict) else None
        if not isinstance(payload, dict):
            continue
        for img in ("before", "after"):
            obj = payload.get(img)
            if not isinstance(obj, dict):
                continue
            for name, value in obj.items():
                status = "unknown" if name not in declared else (None if fits(value, declared[name]) else "mismatch")
                if status:
                    counts[(img, name, status)] = counts.get((img, name, status), 0) + 1
    got = {(r.image, r.field, r.status): r.messages for r in cdc_jobs.cdc_field_type_report(spark, os.path.join(data_dir, scale)).collect()}
    assert got == counts
