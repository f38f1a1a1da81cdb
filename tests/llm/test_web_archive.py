"""Pages come back from the archives byte for byte; equal payloads are stored once."""

from __future__ import annotations

import gzip
import os

from sluice.llm import web_archive

# Made up for the test: repeated and empty payloads, a missing id, a URL with a line break.
ROWS = [(5, "http://a", "same"), (3, "http://b\r\nX: 1", "same"), (9, None, None), (8, "u", ""), (1, "long", "é<p>" * 100000),
        (None, "n", "same"), (3, "http://b", "same"), (7, "crlf", "a\r\n\r\nb")]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, file string").repartition(3)
    index = web_archive.write_archives(pages, scratch)
    assert index.count() == len(ROWS)
    got = web_archive.read_records(index).collect()
    key = lambda r: tuple(map(str, r))
    want = {5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 8), 8: ("response", None), 1: ("response", None),
            None: ("response", None), 7: ("response", None)}
    texts = [(i, *want[i], web_archive.payload_digest((h or "").encode()), len((h or "").encode())) for i, _, h in ROWS]
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(texts, key=key)
    payloads = {r.page_id: r.payload for r in got if r.record_type == "response"}
    assert bytes(payloads[1]).decode() == "é<p>" * 100000 and bytes(payloads[7]) == b"a\r\n\r\nb"
    some = web_archive.read_records(index.where("page_id = 7")).collect()
    assert [bytes(r.payload) for r in some] == [b"a\r\n\r\nb"]


def test_archives_are_plain_gzip(spark, scratch):
    web_archive.write_archives(spark.createDataFrame(ROWS[:2], "page_id long, url string, html string").coalesce(1), scratch)
    name, = os.listdir(f"{scratch}/archives")
    text = gzip.open(f"{scratch}/archives/{name}").read()
    assert text.count(b"WARC/1.1\r\n") == 2 and b"\nX: 1" not in text


def test_empty_table(spark, scratch):
    index = web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert web_archive.read_records(index).count() == 0
