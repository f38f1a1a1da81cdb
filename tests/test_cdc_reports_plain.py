"""CDC monitoring and state reports against plain-Python versions over the
strictly parsed feed."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest

from sluice.operators import cdc
from sluice.plans import cdc_jobs
from test_cdc_plain import plain_parse
from tests_support import plain_events

UTC = dt.timezone.utc
DEC = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def ts(ms):
    return None if ms is None else dt.datetime.fromtimestamp(ms / 1000, tz=UTC).replace(tzinfo=None)


def order(e):
    def part(x, default):
        return (x is not None, x if x is not None else default)
    return (*part(e["ts"], 0), *part(e["commit"], ""), *part(e["change"], ""), *part(e["serial"], 0))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_dir):
    base = os.path.join(data_dir, request.param)
    rows = spark.read.parquet(os.path.join(base, "change_feed.parquet")).select("value", "arrival_ts").collect()
    return base, rows, plain_events([r.value for r in rows])


def test_late_arrivals(spark, feed):
    base, rows, _ = feed
    days = {}
    for r in rows:
        _, ts_ms, _, _ = plain_parse(r.value)
        if ts_ms is None:
            continue
        arrival_us = int(r.arrival_ts.replace(tzinfo=UTC).timestamp() * 1_000_000) if r.arrival_ts.tzinfo is None else int(r.arrival_ts.timestamp() * 1_000_000)
        lag = arrival_us - ts_ms * 1000
        d = ts(ts_ms).date()
        n, late, worst = days.get(d, (0, 0, None))
        days[d] = (n + 1, late + (lag > 3_600_000_000), lag if worst is None else max(worst, lag))
    want = {d: (n, late, math.floor(worst / 1_000_000)) for d, (n, late, worst) in days.items()}
    got = {r.event_date: (r.messages, r.late_messages, r.max_lag_seconds) for r in cdc_jobs.cdc_late_arrivals(spark, base).collect()}
    assert got == want


def test_activity_stats_breaches(spark, feed):
    base, _, events = feed
    activity, stats, breaches = {}, {}, set()
    for e in events:
        if e["op"] in ("c", "u", "r", "d"):
            k = (e["key"][0], ts(e["ts"]).date() if e["ts"] is not None else None, e["op"])
            activity[k] = activity.get(k, 0) + 1
        if e["op"] in ("c", "u", "r"):
            v = e["after"].get("reaLastWriteValue")
            s = stats.setdefault(e["key"], {"changes": 0, "vals": [], "ts": []})
            s["changes"] += 1
            if v is not None:
                s["vals"].append(v)
            if e["ts"] is not None:
                s["ts"].append(ts(e["ts"]))
            if v is not None:
                def limit(text):
                    t = (text or "").strip()
                    return float(t) if DEC.match(t) else None
                lo, hi = limit(e["after"].get("reaLimitLo")), limit(e["after"].get("reaLimitHi"))
                kind = "high" if hi is not None and v > hi else ("low" if lo is not None and v < lo else None)
                if kind:
                    breaches.add((e["key"][0], e["key"][1], ts(e["ts"]), v, lo, hi, kind))
    got = {(r.sinMachID, r.event_date, r.op): r.changes for r in cdc_jobs.cdc_change_activity(spark, base).collect()}
    assert got == activity
    got_stats = {(r.sinMachID, r.sinAnalogID): r for r in cdc_jobs.point_value_stats(spark, base).collect()}
    assert set(got_stats) == set(stats)
    for k, s in stats.items():
        r = got_stats[k]
        assert (r.changes, r.valued, r.min_value, r.max_value, r.first_ts, r.last_ts) == (
            s["changes"], len(s["vals"]), min(s["vals"], default=None), max(s["vals"], default=None),
            min(s["ts"], default=None), max(s["ts"], default=None))
        if s["vals"]:
            assert math.isclose(r.avg_value, sum(s["vals"]) / len(s["vals"]), rel_tol=1e-12, abs_tol=1e-9)
        else:
            assert r.avg_value is None
    got_b = {tuple(r) for r in cdc_jobs.point_limit_breaches(spark, base).collect()}
    assert got_b == breaches


def test_config_changes_and_current_state(spark, feed):
    base, _, events = feed
    fields = [n for n in cdc.IMAGE_NAMES if n not in ("reaLastWriteValue", "nvcLastWriteValue", "intLastTime")]
    want = set()
    for e in events:
        if e["op"] == "u" and e.get("before") is not None and e["after"]:
            changed = tuple(sorted(n for n in fields if e["before"].get(n) != e["after"].get(n)))
            if changed:
                want.add((e["key"][0], e["key"][1], ts(e["ts"]), changed))
    got = {(r.sinMachID, r.sinAnalogID, r.updated_ts, tuple(r.changed_fields)) for r in cdc_jobs.point_config_changes(spark, base).collect()}
    assert got == want
    keys = {}
    for e in events:
        if e["op"] in ("c", "u", "r", "d"):
            keys.setdefault(e["key"], []).append(e)
    want_live = {}
    for k, evs in keys.items():
        last = max(evs, key=order)
        if last["op"] != "d":
            want_live[k] = (last["after"].get("reaLastWriteValue"), ts(last["ts"]))
    got_live = {(r.sinMachID, r.sinAnalogID): (r.reaLastWriteValue, r.updated_ts)
                for r in cdc_jobs.point_current_state_with_deletes(spark, base).collect()}
    assert got_live == want_live


def test_latest_states_over_silver_rows(spark, feed):
    from test_cdc_plain import strict_json

    base, rows, _ = feed
    silver = []
    for r in rows:
        op, ts_ms, after, before = plain_parse(r.value)
        doc = strict_json(r.value)
        payload = doc.get("payload") if isinstance(doc, dict) else None
        src = payload.get("source") if isinstance(payload, dict) and isinstance(payload.get("source"), dict) else {}
        commit = src.get("commit_lsn") if isinstance(src.get("commit_lsn"), str) else None
        change = src.get("change_lsn") if isinstance(src.get("change_lsn"), str) else None
        serial = src.get("event_serial_no") if isinstance(src.get("event_serial_no"), int) and not isinstance(src.get("event_serial_no"), bool) else None
        silver.append({"ts": ts_ms, "commit": commit, "change": change, "serial": serial, "after": after or {}})
    by_machine, by_point = {}, {}
    for s in silver:
        m, a = s["after"].get("sinMachID"), s["after"].get("sinAnalogID")
        if m is not None and (m not in by_machine or order(s) > order(by_machine[m])):
            by_machine[m] = s
        if m is not None and a is not None and ((m, a) not in by_point or order(s) > order(by_point[(m, a)])):
            by_point[(m, a)] = s
    got_m = {r.sinMachID: (r.updated_ts, r.reaLastWriteValue) for r in cdc_jobs.machine_latest_state(spark, base).collect()}
    assert got_m == {m: (ts(s["ts"]), s["after"].get("reaLastWriteValue")) for m, s in by_machine.items()}
    got_p = {(r.sinMachID, r.sinAnalogID): (r.updated_ts, r.vchAnalogName) for r in cdc_jobs.point_current_state(spark, base).collect()}
    assert got_p == {k: (ts(s["ts"]), s["after"].get("vchAnalogName")) for k, s in by_point.items()}


def test_flapping_report(spark, feed):
    base, _, events = feed
    keys = {}
    for e in events:
        if e["op"] in ("c", "u", "r") and e["after"].get("reaLastWriteValue") is not None:
            keys.setdefault(e["key"], []).append(e)

    def limit(text):
        t = (text or "").strip()
        return float(t) if DEC.match(t) else None

    def state(e):
        v, lo, hi = e["after"]["reaLastWriteValue"], limit(e["after"].get("reaLimitLo")), limit(e["after"].get("reaLimitHi"))
        return "high" if hi is not None and v > hi else ("low" if lo is not None and v < lo else "ok")

    want = {}
    for k, evs in keys.items():
        evs.sort(key=order)
        for i, e in enumerate(evs):
            day = ts(e["ts"]).date() if e["ts"] is not None else None
            flips, outs = want.get((k, day), (0, 0))
            outs += state(e) != "ok"
            if i > 0 and state(evs[i - 1]) != state(e):
                flips += 1
            want[(k, day)] = (flips, outs)
    got = {((r.sinMachID, r.sinAnalogID), r.event_date): (r.state_changes, r.out_of_limit_changes)
           for r in cdc_jobs.point_flapping_report(spark, base).collect()}
    assert got == want
