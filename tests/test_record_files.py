"""Record text survives the way through CSV files; vectors equal a plain count of trigrams."""

from __future__ import annotations

import csv
import hashlib

import pytest

from sluice.functions.records import ATTRIBUTES, trigram_vectors
from sluice.plans import entity_jobs

# Made up for the test: everything that CSV has to quote, and white space at the ends.
NAMES = ['  "Oak", aged \n twice\r\n ', "Ünïcode, 啤酒\t", '"', "a\\", "#x", " ", "\n", None]


def test_files_round_trip(spark, scratch):
    row = lambda i, name: (i, name, "Acme", None, "", "4%", "1.50", "0012", None)
    with open(f"{scratch}/records.csv", "w", newline="") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(["record_id", *ATTRIBUTES])
        writer.writerows(row(i, name) for i, name in enumerate(NAMES))
    got = {r.record_id: r for r in entity_jobs.read_records_csv(spark, f"{scratch}/records.csv", "resolved").collect()}
    assert [got[i].attrs.product_name for i in range(len(NAMES))] == NAMES
    assert [got[i].text for i in range(len(NAMES))] == [" | ".join([name or "", "Acme", "", "", "4%", "1.50", "0012", ""]) for name in NAMES]

    matches = entity_jobs.resolve_record_files(spark, f"{scratch}/records.csv", f"{scratch}/records.csv", root=f"{scratch}/out")
    want = {r.unresolved_id: r["from"] for r in matches.collect()}
    with open(f"{scratch}/out/matches.csv", newline="") as file:
        exported = list(csv.DictReader(file))
    assert {int(r["unresolved_id"]): r["from"] for r in exported} == want == {i: got[i].text for i in got}
    assert all(float(r["similarity_score"]) > 0.9 for r in exported)


def test_trigram_vectors():
    def plain(text):
        text, counts = f" {text.lower()} ", [0] * 256
        for i in range(len(text) - 2):
            counts[int(hashlib.md5(text[i:i + 3].encode()).hexdigest()[:8], 16) % 256] += 1
        norm = sum(c * c for c in counts) ** 0.5
        return [c / norm if norm else 0.0 for c in counts]

    for text in ("Oak Reserve | Acme", "ÄÖ啤酒", "aaaaaaa", "x", ""):
        assert trigram_vectors([text])[0].tolist() == pytest.approx(plain(text), abs=1e-7)
