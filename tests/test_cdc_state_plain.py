"""Keyed-state reports against plain-Python versions over the strictly parsed feed."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sluice.plans import cdc_jobs
from tests_support import plain_events

UTC = dt.timezone.utc


def ts(ms):
    return None if ms is None else dt.datetime.fromtimestamp(ms / 1000, tz=UTC).replace(tzinfo=None)


def order(e):
    def part(x, default):
        return (x is not None, x if x is not None else default)
    return (*part(e["ts"], 0), *part(e["commit"], ""), *part(e["change"], ""), *part(e["serial"], 0))


def by_key(events):
    keys = {}
    for e in events:
        keys.setdefault(e["key"], []).append(e)
    for k in keys:
        keys[k].sort(key=order)
    return keys


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    base = os.path.join(data_dir, request.param)
    values = [r.value for r in spark.read.parquet(os.path.join(base, "change_feed.parquet")).select("value").collect()]
    events = [e for e in plain_events(values) if e["op"] in ("c", "u", "r", "d")]
    return base, by_key(events)


def test_history(spark, case):
    base, keys = case
    want = []
    for k, evs in keys.items():
        for a, b in zip(evs, evs[1:] + [None]):
            if a["op"] != "d":
                nxt = ts(b["ts"]) if b else None
                want.append((k[0], k[1], ts(a["ts"]), nxt, nxt is None, a["after"]["reaLastWriteValue"]))
    got = [(r.sinMachID, r.sinAnalogID, r.valid_from, r.valid_to, r.is_current, r.reaLastWriteValue)
           for r in cdc_jobs.point_history_scd2(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_daily_snapshot(spark, case):
    base, keys = case
    stamped = [e for evs in keys.values() for e in evs if e["ts"] is not None]
    days = sorted({ts(e["ts"]).date() for e in stamped})
    want = set()
    d = days[0]
    while d <= days[-1]:
        limit = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        for k, evs in keys.items():
            last = None
            for e in evs:
                if e["ts"] is not None and ts(e["ts"]) < limit:
                    last = e
            if last is not None and last["op"] != "d":
                want.add((d, k[0], k[1], last["after"]["reaLastWriteValue"], ts(last["ts"])))
        d += dt.timedelta(days=1)
    got = {(r.snapshot_date, r.sinMachID, r.sinAnalogID, r.reaLastWriteValue, r.updated_ts)
           for r in cdc_jobs.point_daily_snapshot(spark, base).collect()}
    assert got == want


def test_as_of_and_inventory(spark, case):
    base, keys = case
    t = dt.datetime(2026, 3, 16)
    want = {}
    for k, evs in keys.items():
        before = [e for e in evs if e["ts"] is not None and ts(e["ts"]) <= t]
        if before and before[-1]["op"] != "d":
            want[k] = (before[-1]["after"]["reaLastWriteValue"], ts(before[-1]["ts"]))
    got = {(r.sinMachID, r.sinAnalogID): (r.reaLastWriteValue, r.updated_ts) for r in cdc_jobs.point_state_as_of(spark, base).collect()}
    assert got == want
    inv = {}
    for k, evs in keys.items():
        live, dead, last = inv.get(k[0], (0, 0, None))
        if evs[-1]["op"] == "d":
            dead += 1
        else:
            live += 1
        stamps = [ts(e["ts"]) for e in evs if e["ts"] is not None]
        top = max(stamps) if stamps else None
        last = top if last is None else (max(last, top) if top else last)
        inv[k[0]] = (live, dead, last)
    got = {r.sinMachID: (r.live_points, r.deleted_points, r.last_change) for r in cdc_jobs.machine_point_inventory(spark, base).collect()}
    assert got == inv
