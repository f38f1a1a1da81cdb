"""Event chains equal a plain walk through every point's events in order."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from tests_support import plain_events

from sluice.operators import cdc
from sluice.plans import point_jobs
from sluice.tables import read_table


def chains(spark, base):
    points = defaultdict(list)
    for e in plain_events([r.value for r in read_table(spark, base, "change_feed").select("value").collect()]):
        if e["op"] in ("c", "u", "r", "d") and e["ts"] is not None:
            points[e["key"]].append(e)
    low = lambda v: (v is not None, v if v is not None else "")
    for chain in points.values():
        chain.sort(key=lambda e: (e["ts"], low(e["commit"]), low(e["change"]), (e["serial"] is not None, e["serial"] or 0)))
    return points


def at(ms):
    return (datetime(1970, 1, 1) + timedelta(milliseconds=ms)) if ms is not None else None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lost_changes(spark, data_dir, name):
    want = []
    for key, chain in chains(spark, f"{data_dir}/{name}").items():
        for previous, e in zip([None, *chain], chain):
            problem, fields = None, None
            if e["op"] in "ud" and (previous is None or previous["op"] == "d"):
                problem = "missing_create"
            elif e["op"] == "c" and previous and previous["op"] != "d":
                problem = "missing_delete"
            elif e["op"] in "ud" and e["before"]:
                fields = sorted(n for n in cdc.IMAGE_NAMES if e["before"].get(n) != previous["after"].get(n)) or None
                problem = "missing_change" if fields else None
            if problem:
                want.append((*key, at(e["ts"]), at(previous["ts"]) if previous else None, problem, fields))
    utc = lambda t: t and t.astimezone(timezone.utc).replace(tzinfo=None)
    got = [(r.sinMachID, r.sinAnalogID, utc(r.updated_ts), utc(r.previous_ts), r.problem, r.differing_fields)
           for r in point_jobs.cdc_lost_changes(spark, f"{data_dir}/{name}").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_time_average(spark, data_dir, name):
    points, day = chains(spark, f"{data_dir}/{name}"), 86_400_000
    newest, want = max(c[-1]["ts"] for c in points.values()), defaultdict(lambda: [0, 0.0])
    for key, chain in points.items():
        for e, end in zip(chain, [*(n["ts"] for n in chain[1:]), newest]):
            value, start = e["after"].get("reaLastWriteValue") if e["op"] != "d" else None, e["ts"]
            while value is not None and start < end:
                until = min(end, (start // day + 1) * day)
                total = want[*key, date(1970, 1, 1) + timedelta(days=start // day)]
                total[0] += (until - start) / 1000
                total[1] += value * (until - start) / 1000
                start = until
    got = {(r.sinMachID, r.sinAnalogID, r.day): (r.held_seconds, r.avg_value) for r in point_jobs.point_daily_time_average(spark, f"{data_dir}/{name}").collect()}
    assert set(got) == set(want) and want
    for key, (held, total) in want.items():
        assert got[key] == (pytest.approx(held), pytest.approx(total / held, rel=1e-9, abs=1e-9)) and got[key][0] <= 86400


def limit(text):
    """The number that a limit holds, or None."""
    text = (text or "").strip()
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII) else None


def plain_alarms(points):
    found = []
    for key, chain in points.items():
        last = "ok"
        for e in chain:
            value, state = e["after"].get("reaLastWriteValue") if e["op"] != "d" else None, "ok"
            if value is not None:
                lo, hi = limit(e["after"].get("reaLimitLo")), limit(e["after"].get("reaLimitHi"))
                state = "high" if hi is not None and value > hi else "low" if lo is not None and value < lo else "ok"
            if state != last and last != "ok":
                found[-1][3] = at(e["ts"])
            if state != "ok":
                if state != last:
                    found.append([key, state, at(e["ts"]), None, 0, value])
                found[-1][4] += 1
                found[-1][5] = (max if state == "high" else min)(found[-1][5], value)
            last = state
    return found


def logged(df):
    utc = lambda t: t and t.astimezone(timezone.utc).replace(tzinfo=None)
    return [[(r.sinMachID, r.sinAnalogID), r.breach, utc(r.started_at), utc(r.ended_at), r.readings, r.peak_value] for r in df.collect()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_alarm_log(spark, data_dir, name):
    want = plain_alarms(chains(spark, f"{data_dir}/{name}"))
    got = logged(point_jobs.point_alarm_log(spark, f"{data_dir}/{name}"))
    assert sorted(got, key=repr) == sorted(want, key=repr) and want


def write_feed(spark, base, changes):
    """A change feed made up for tests from (arrival day, op, key, event ms, fields of the image)."""
    rows = []
    for n, (day, op, key, ms, fields) in enumerate(changes):
        image = {"sinMachID": key[0], "sinAnalogID": key[1], **fields}
        payload = {"op": op, "ts_ms": ms, "source": {"event_serial_no": ms}, "before" if op == "d" else "after": image}
        rows.append((n, datetime(2026, 3, day, tzinfo=timezone.utc), json.dumps({"payload": payload})))
    spark.createDataFrame(rows, "msg_offset long, arrival_ts timestamp, value string").write.parquet(f"{base}/change_feed.parquet")


def test_alarms_across_and_within_minutes(spark, scratch):
    rnd, changes = random.Random(3), []
    for key, step in (((1, 1), 500), ((1, 2), 20_000), ((2, 1), 90_000)):
        value = 5
        for n in range(300):
            value = rnd.choice([value, value, 0, 5, 20, None])
            changes.append((1, "d" if rnd.random() < 0.03 else "u", key, n * step, {"reaLastWriteValue": value, "reaLimitHi": "10", "reaLimitLo": " 1.5"}))
    rnd.shuffle(changes)
    write_feed(spark, scratch, changes)
    want = plain_alarms(chains(spark, scratch))
    assert sorted(logged(point_jobs.point_alarm_log(spark, scratch)), key=repr) == sorted(want, key=repr) and len(want) > 100


def known(spark, base, until):
    """Fields of every live point by the messages that arrived up to ``until``."""
    feed = read_table(spark, base, "change_feed").select("arrival_ts", "value").collect()
    points = defaultdict(list)
    low = lambda v, least: (v is not None, v if v is not None else least)
    for e in plain_events([r.value for r in feed if r.arrival_ts.astimezone(timezone.utc) <= until]):
        if e["op"] in ("c", "u", "r", "d"):
            points[e["key"]].append(((low(e["ts"], 0), low(e["commit"], ""), low(e["change"], ""), low(e["serial"], 0)), e))
    last = {key: max(found, key=lambda f: f[0])[1] for key, found in points.items()}
    return {key: {n: e["after"].get(n) for n in cdc.IMAGE_NAMES} for key, e in last.items() if e["op"] != "d"}


def applied(state, rows):
    """``state`` after the exported rows; each must fit what is there."""
    state = dict(state)
    for r in rows:
        key = (r.sinMachID, r.sinAnalogID)
        assert (key in state) == (r.change != "insert")
        fields = {n: r[n] for n in cdc.IMAGE_NAMES}
        if r.change == "delete":
            assert not any(fields[n] is not None for n in cdc.IMAGE_NAMES if n not in cdc.KEY)
            del state[key]
        else:
            assert state.get(key) != fields
            state[key] = fields
    return state


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_delta_export(spark, data_dir, scratch, name):
    base, day = f"{data_dir}/{name}", lambda d: datetime(2026, 3, d, tzinfo=timezone.utc)
    first = point_jobs.point_delta_export(spark, base, root=scratch).collect()
    assert applied(known(spark, base, day(15)), first) == known(spark, base, day(22)) and first
    again = point_jobs.point_delta_export(spark, base, root=scratch).collect()
    assert sorted(again, key=repr) == sorted(first, key=repr)
    later = point_jobs.point_delta_export(spark, base, until="2026-03-28", root=scratch).collect()
    assert applied(known(spark, base, day(22)), later) == known(spark, base, day(28))
    with pytest.raises(ValueError):
        point_jobs.point_delta_export(spark, base, until="2026-03-20", root=scratch)


def test_late_reverted_and_short_lived_points(spark, scratch):
    name = lambda n: {"vchAnalogName": n}
    write_feed(spark, scratch, [
        (10, "c", (1, 1), 10, name("a")), (16, "u", (1, 1), 20, name("b")), (17, "u", (1, 1), 30, name("a")),  # changed back
        (16, "c", (1, 2), 10, name("a")), (17, "d", (1, 2), 20, name("a")),  # came and went
        (10, "c", (1, 3), 10, name("a")), (16, "d", (1, 3), 20, name("a")), (17, "u", (1, 3), 15, name("z")),  # deleted, then a late update
        (10, "u", (1, 4), 20, name("b")), (16, "c", (1, 4), 10, name("a")),  # only the older change is late
        (16, "c", (1, 5), 5, name("late")), (10, "c", (1, 6), 5, name("a")), (18, "u", (1, 6), 6, name(None)), (25, "d", (1, 6), 7, {})])
    rows = point_jobs.point_delta_export(spark, scratch).collect()
    assert {(r.sinAnalogID, r.change, r.vchAnalogName) for r in rows} == {(3, "delete", None), (5, "insert", "late"), (6, "update", None)}
