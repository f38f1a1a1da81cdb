"""Exports are downloaded and loaded once; the silver rows equal a plain reading of the replies."""

from __future__ import annotations

import csv
import os
import re

import pytest

from sluice.plans import export_jobs
from sluice.tables import read_table

INTEGER, NUMBER = re.compile(r"[+-]?\d+"), re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def final_reply(replies, url):
    for attempt in range(1, 5):
        r = replies.get((url, attempt))
        if r and r.status is not None and r.status != 429 and r.status < 500:
            return r
    return None


def test_ledger(spark, scratch):
    # Made up for the test: two URLs for one file, a URL that answers only later, names that lead nowhere.
    tables, root = f"{scratch}/tables", f"{scratch}/root"
    ask = [(1, "u1", "a.csv"), (2, " u2 ", "a.csv"), (3, "u3", "b.csv"), (4, "u4", " "), (5, "u4", None), (6, "u5", "../c.csv"), (7, "u6", "empty.csv")]
    spark.createDataFrame([(*r, "download") for r in ask], "request_id long, url string, target_name string, purpose string").write.parquet(f"{tables}/api_requests.parquet")

    def reply(**bodies):
        rows = [(i, u, 1, 200, "text/csv", b, None, 1) for i, (u, b) in enumerate(bodies.items())]
        spark.createDataFrame(rows, "reply_id long, url string, attempt int, status int, content_type string, body string, error string, latency_ms int").write.mode("overwrite").parquet(f"{tables}/endpoint_replies.parquet")

    def run():
        got = [(r.source_file, r.OBJECTID) for r in export_jobs.export_download_load(spark, tables, root).collect()]
        return sorted(got), {(r.url, r.path): (r.request_id, r.state, r.error, r.records) for r in export_jobs.export_report(spark, root).collect()}

    reply(u1="OBJECTID\n1", u2="OBJECTID\n2\n2\nx", u5="OBJECTID\n5", u6="")
    where = "landing/downloads/"
    rows, report = run()
    assert rows == [(f"{where}a.csv", 2)] * 2
    assert report == {("u1", f"{where}a.csv"): (1, "superseded", None, None), ("u2", f"{where}a.csv"): (2, "landed", None, 3), ("u3", f"{where}b.csv"): (3, "failed", "unreachable", None),
                      ("u5", None): (6, "failed", "target outside the landing folder", None), ("u6", f"{where}empty.csv"): (7, "landed", None, 0)}
    reply(u1="OBJECTID\n9", u2="OBJECTID\n9", u3="OBJECTID\n3")
    rows, report = run()
    assert rows == [(f"{where}a.csv", 2)] * 2 + [(f"{where}b.csv", 3)]
    assert report["u3", f"{where}b.csv"] == (3, "landed", None, 1) and report["u2", f"{where}a.csv"][1] == "landed"
