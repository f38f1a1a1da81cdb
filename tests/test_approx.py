"""Approximate reports against exact answers, within their stated error bounds."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.times import utc_date
from sluice.operators import cdc
from sluice.plans import cdc_jobs, entity_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_points_within_bound(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    ev = cdc.change_events(cdc_jobs.parsed_feed(spark, base))
    exact = {r.d: r.n for r in ev.groupBy(utc_date(F.col("updated_ts")).alias("d")).agg(
        F.count_distinct("sinMachID", "sinAnalogID").alias("n")).collect()}
    got = {r.event_date: r.distinct_points for r in cdc_jobs.cdc_distinct_points_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf001):
    ev = cdc_jobs.events(spark, sf001, cdc.UPSERT_OPS).where(F.col("after.reaLastWriteValue").isNotNull())
    values = {}
    for r in ev.select(*cdc.KEY, F.col("after.reaLastWriteValue").alias("v")).collect():
        values.setdefault((r.sinMachID, r.sinAnalogID), []).append(r.v)
    for r in cdc_jobs.point_value_quantiles_approx(spark, sf001).collect():
        vals = sorted(values[(r.sinMachID, r.sinAnalogID)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_classifier_beats_cosine_on_held_out(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.1")
    model_dir = os.path.join(scratch, "model")
    scored = entity_jobs.match_classifier_train(spark, base, model_dir=model_dir)
    assert scored.where((F.col("match_probability") < 0) | (F.col("match_probability") > 1)).count() == 0
    report_files = [f for f in os.listdir(os.path.join(model_dir, "report")) if f.endswith(".json")]
    report = json.loads(open(os.path.join(model_dir, "report", report_files[0])).read())
    assert report["model_hits"] >= report["cosine_rank1_hits"]
