"""Job-level checks: sources agree with enrichment, files land, flows are idempotent."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sluice.plans import entity_jobs, rest_jobs


def test_rest_source_agrees_with_enrichment(spark, sf001):
    src = {r.url: r for r in rest_jobs.rest_source_fetch(spark, sf001).collect()}
    enriched = {r.url.strip(): r for r in rest_jobs.rest_enrich(spark, sf001).where(F.col("error").isNull() | (F.col("error") != "invalid_url")).collect()}
    assert src
    for url, r in src.items():
        e = enriched[url]
        assert (r.content, r.status, r.error, r.calls) == (e.response, e.status, e.error, e.calls)
    assert sorted(int(r.partition) for r in src.values()) == list(range(len(src)))


def test_downloads_land_as_files(spark, sf001, scratch):
    report = rest_jobs.url_file_ingest(spark, sf001, landing_root=scratch).collect()
    landed = [r for r in report if r.error is None]
    assert landed
    for r in landed:
        with open(os.path.join(scratch, r.path), "rb") as fh:
            assert len(fh.read()) == r.bytes
    for r in report:
        if r.error is not None:
            assert r.bytes is None


def test_entity_resolve_exports_one_csv(spark, sf001):
    matches = entity_jobs.entity_resolve(spark, sf001)
    assert matches.select("unresolved_id").distinct().count() == matches.count()
    assert matches.count() == spark.read.parquet(os.path.join(sf001, "unresolved_records.parquet")).count()


def test_export_csv_is_one_file_with_header(spark, scratch):
    import csv

    df = spark.createDataFrame([(1, "a, b", None), (2, 'say "hi"', 0.5)], "unresolved_id long, `from` string, score double")
    path = entity_jobs.export_csv(df.repartition(3), os.path.join(scratch, "out.csv"))
    with open(path, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["unresolved_id", "from", "score"]
    assert sorted(rows[1:]) == [["1", "a, b", ""], ["2", 'say "hi"', "0.5"]]


def test_rest_source_reads_url_table_without_driver_list(spark, sf001, scratch):
    from sluice.sources import rest_source
    from sluice.tables import table_path

    listed = json.loads(rest_jobs.lookup_url_list(spark, sf001))
    urls_path = os.path.join(scratch, "urls")
    spark.createDataFrame([(u,) for u in listed], "url string").coalesce(1).write.option(
        "parquet.block.size", 2048).parquet(urls_path)
    rest_source.register(spark)
    by_table = (spark.read.format("rest").option("urlsPath", urls_path)
                .option("repliesPath", table_path(sf001, rest_jobs.REPLIES)).load().collect())
    by_list = rest_jobs.rest_source_fetch(spark, sf001).collect()
    assert sorted((r.url, r.content, r.status, r.calls) for r in by_table) == sorted(
        (r.url, r.content, r.status, r.calls) for r in by_list)
    assert sorted(int(r.partition) for r in by_table) == list(range(len(listed)))


def test_verdicts_are_judged_once(spark, scratch):
    from sluice.operators import verify

    def fickle(batch):
        # A stand-in model whose answer changes on every call.
        import random

        return [{"document_id": str(r), "similarity_score": 0.0, "confidence_score": random.random(), "reason": "r"}
                for r in batch["resolved_id"]]

    # Made-up product records for the test.
    pairs = spark.createDataFrame(
        [(1, 10, 0.9, {"brand": "Acme"}, {"brand": "ACME "}), (2, 10, 0.5, {"brand": "x"}, None),
         (3, 11, 0.7, None, {"brand": "y"})],
        "unresolved_id long, resolved_id long, similarity double, "
        "unresolved_attrs struct<brand:string>, resolved_attrs struct<brand:string>",
    )
    store = os.path.join(scratch, "verdicts")
    first = sorted(tuple(r) for r in verify.verify_pairs(pairs, fickle, store_dir=store).collect())
    again = sorted(tuple(r) for r in verify.verify_pairs(pairs, fickle, store_dir=store).collect())
    assert first == again and len(first) == 3 and all(r[5] for r in first)
    fresh = sorted(tuple(r) for r in verify.verify_pairs(pairs, fickle).collect())
    assert [r[3] for r in fresh] != [r[3] for r in first]


def test_outage_is_no_verdict_and_stored_calls_are_not_repeated(spark, scratch):
    import pytest

    from sluice.operators import verify

    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)

    def flaky(broken):
        def judge(batch):
            import uuid

            ids = batch["unresolved_id"].tolist()
            if broken and 5 in ids:
                raise ConnectionError("model is away")
            open(os.path.join(calls, f"{'_'.join(map(str, ids))}-{uuid.uuid4().hex}"), "w").close()
            return [{"document_id": str(r), "similarity_score": 0.0, "confidence_score": 1.0, "reason": "r"} for r in batch["resolved_id"]]
        return judge

    # Made-up pairs for the test.
    pairs = spark.createDataFrame([(i, 10, 0.9, {"brand": "x"}, {"brand": "x"}) for i in range(6)],
                                  "unresolved_id long, resolved_id long, similarity double, "
                                  "unresolved_attrs struct<brand:string>, resolved_attrs struct<brand:string>")
    options = {"store_dir": os.path.join(scratch, "flaky_verdicts"), "call_batch": 2, "concurrency": 1}
    with pytest.raises(Exception, match="model is away"):
        verify.verify_pairs(pairs, flaky(True), **options).collect()
    assert all(r.valid for r in verify.verify_pairs(pairs, flaky(False), **options).collect())
    assert sorted(name.split("-")[0] for name in os.listdir(calls)) == ["0_1", "2_3", "4_5"]


def test_malformed_verdicts_are_invalid():
    from sluice.operators import verify

    good = {"document_id": "7", "confidence_score": 0.5, "reason": "r"}
    assert verify.validate(good, 7) == (0.5, "r", True)
    for wrong in ({"document_id": "8"}, {"confidence_score": 1.5}, {"confidence_score": "high"}, {"confidence_score": None}, {"reason": None}):
        assert verify.validate(good | wrong, 7) == (None, None, False)
    assert verify.validate(None, 7) == verify.validate("text", 7) == (None, None, False)


def test_no_match_answers_are_negatives(spark, sf001):
    from pyspark.sql import functions as F

    from sluice.plans import entity_jobs

    labelled = {r.unresolved_id for r in entity_jobs.clean_labels(spark, sf001).select("unresolved_id").collect()}
    rows = entity_jobs.match_classifier_train(spark, sf001).select("unresolved_id", F.col("held_out")).distinct().collect()
    assert rows and all(r.held_out == (r.unresolved_id in labelled and r.unresolved_id % 5 == 0) for r in rows)


def test_save_fails_if_table_exists(spark, sf001):
    import pytest as _pytest

    rows = rest_jobs.rest_enrich_save_filter(spark, sf001, table="saved_once", filtered_table="saved_once_filtered")
    assert rows.count() > 0
    assert {r.url.strip() for r in rows.collect()} == {rest_jobs.DEFAULT_TARGET}
    with _pytest.raises(Exception):
        rest_jobs.rest_enrich_save_filter(spark, sf001, table="saved_once", filtered_table="other_filtered")
