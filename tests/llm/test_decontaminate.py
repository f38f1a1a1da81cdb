"""Benchmark items are found whole, re-parameterised and at any offset; clean documents are not."""

from __future__ import annotations

import os
import time

from sluice.llm import decontaminate

# Made up for the test.
ITEM = "A train leaves Berlin at 40 km per hour and meets Anna after 3 hours. How far did it go in those 3 hours?"
CHANGED = ITEM.replace("Berlin", "Madrid").replace("Anna", "Joe").replace("40 km", "1,250 miles").replace("3 hours", "7 hours")
MIXED = ITEM.replace("3 hours", "7 hours", 1)


def test_changed_slots_must_be_consistent(spark):
    before = [" ".join(f"word{chr(97 + i % 26)}" for i in range(n)) for n in range(9)]
    docs = [(n, f"{b} {ITEM} tail of text") for n, b in enumerate(before)] + [(10 + n, f"{b} {CHANGED} more") for n, b in enumerate(before)]
    docs += [(30, MIXED), (31, None), (32, ""), (33, "A train leaves Berlin at noon."), (None, ITEM), (1, "twice"), (34, "x " * 50000)]
    got = decontaminate.find_leaks(spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, item long"),
                                   spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "too short")], "item_id long, text string")).collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(found) and set(found) == {*range(9), *range(10, 19), None}
    assert all(r.item_id == 7 for r in got)
    assert found[0].changed_slots == 0 and found[12].changed_slots == 5


def test_values_of_another_length(spark):
    # Made up for the test.
    item = "Anna Lee takes the bus from Boston at 9 and pays 4 dollars. When she comes back to Boston she has 12 dollars left, how many had she?"
    swapped = item.replace("Anna Lee", "Maria Mar Ruiz").replace("Boston", "New York").replace("at 9", "at 10:30")
    mixed = swapped.replace("New York", "Los Angeles", 1)
    before = ["so " * n for n in range(7)]
    docs = [(n, f"{b}on. {swapped} more") for n, b in enumerate(before)] + [(20, f"so on. {mixed}")]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == list(range(7))


def test_short_items_at_every_offset(spark):
    # Made up for the test.
    items = [(n, " ".join("which river runs through the old town of glass".split()[:n])) for n in (6, 8, 9)]
    docs = [(10 * n + k, "so " * k + text + " and more") for n, text in items for k in range(7)]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    assert {(10 * n + k, n) for n, _ in items for k in range(7)} <= found


def test_long_table_of_numbers(spark):
    # Made up for the test.
    item = "Add the numbers 4 8 15 16 23 42 7 9 11 and tell which of them are prime"
    table = " ".join(str(n) for n in range(100_000))
    docs = [(0, table), *[(1 + k, f"{table} {'so ' * k}{item.replace('15', '99')} {table}") for k in range(6)]]
    start = time.monotonic()
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == list(range(1, 7))
    assert time.monotonic() - start < 120


def test_planted_items(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    squeeze = lambda text: " ".join((text or "").split())
    items = {r.item_id: squeeze(r.text) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()}
    want = {(r.doc_id, i) for r in spark.read.parquet(f"{base}/documents.parquet").collect() for i, t in items.items() if t in squeeze(r.text)}
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(spark, base).collect()}
    assert want and got == want


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert decontaminate.find_leaks(spark.createDataFrame([(1, ITEM)], docs), spark.createDataFrame([], items)).count() == 0
    assert decontaminate.find_leaks(spark.createDataFrame([], docs), spark.createDataFrame([(1, ITEM)], items)).count() == 0
