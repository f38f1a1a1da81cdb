"""The enriched catalog equals a plain Python reading of the same matches."""

from __future__ import annotations

import pytest

from sluice.functions.records import ATTRIBUTES
from sluice.plans import catalog_jobs, entity_jobs
from sluice.tables import read_table


def plain(catalog, records, match):
    """Rows by product, and ids of records that belong to none; ``match`` maps a record id to a catalog id."""
    has = lambda v: v is not None and v.strip() != ""
    groups, product = {}, {}
    for r in sorted(catalog, key=lambda r: r.record_id):
        key = tuple((r[a] or "").strip(" ").lower() for a in ATTRIBUTES)
        product[r.record_id] = groups.setdefault(key, r.record_id)
    want = {}
    for r in catalog:
        if product[r.record_id] == r.record_id:
            members = [i for i, p in product.items() if p == r.record_id]
            matched = sorted((u for u in records if match.get(u.record_id) in members), key=lambda u: u.record_id)
            values, filled = [], []
            for a in ATTRIBUTES:
                offers = [u[a] for u in matched if has(u[a])]
                values.append(r[a] if has(r[a]) else offers[0] if offers else None)
                filled += [a] if not has(r[a]) and offers else []
            want[r.record_id] = (len(members), len(matched), *values, sorted(filled))
    return want, {u.record_id for u in records if match.get(u.record_id) not in product}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_catalog_enrich(spark, data_dir, scratch, name):
    base = f"{data_dir}/{name}"
    got = {r.record_id: tuple(r)[1:] for r in catalog_jobs.catalog_enrich(spark, base, root=scratch).collect()}
    match = {r.unresolved_id: r.resolved_id for r in entity_jobs.entity_resolve(spark, base).collect() if (r.confidence_score or 0) >= 0.8}
    match |= {r.unresolved_id: r.resolved_id for r in entity_jobs.label_cleanup(spark, base).collect()}
    records = read_table(spark, base, "unresolved_records").collect()
    want, new = plain(read_table(spark, base, "resolved_records").collect(), records, match)
    assert got == want and any(r[1] for r in want.values())
    assert {r.record_id for r in spark.read.parquet(f"{scratch}/new_products").collect()} == new and new


def test_duplicates_and_gaps(spark):
    """Records made up for this test: copies in the catalog, blank values, and records matched to different copies."""
    row = lambda i, name=None, brand=None, upc=None: (i, name, brand, None, None, None, upc, None, None)
    attributes = ", ".join(f"{a} string" for a in ("product_name", "brand", "category", "pack_size", "abv", "upc", "list_price", "country"))
    catalog = spark.createDataFrame([row(2, "Ale"), row(1, "ale "), row(3, " ", "X"), row(4, "Gin", "Y")], f"record_id long, {attributes}")
    records = [(*row(11, "Pale Ale", " ", "77"), 2), (*row(10, "Ale!", None, "88"), 1), (*row(12, None, "Z"), 2), (*row(13, "Rum", "Q"), 3), (*row(14, "New"), None)]
    matched = spark.createDataFrame(records, f"record_id long, {attributes}, match long")
    duplicates = spark.createDataFrame([(2, 1)], "record_id long, duplicate_of long")
    got = {r.record_id: r for r in catalog_jobs.enriched_products(catalog, duplicates, matched).collect()}
    pick = lambda i: (got[i].catalog_records, got[i].matched_records, got[i].product_name, got[i].brand, got[i].upc, got[i].filled)
    assert pick(1) == (2, 3, "ale ", "Z", "88", ["brand", "upc"])
    assert pick(3) == (1, 1, "Rum", "X", None, ["product_name"])
    assert pick(4) == (1, 0, "Gin", "Y", None, []) and len(got) == 3


def test_answers_count_before_the_model(spark):
    matches = spark.createDataFrame([(1, 10, 0.9), (2, 20, 0.9), (3, 30, 0.8), (4, 40, 0.79), (5, None, None)], "unresolved_id long, resolved_id long, confidence_score double")
    labels = spark.createDataFrame([(1, None), (2, 21), (4, 41)], "unresolved_id long, resolved_id long")
    assert dict(catalog_jobs.accepted_matches(matches, labels, 0.8).collect()) == {1: None, 2: 21, 3: 30, 4: 41, 5: None}
