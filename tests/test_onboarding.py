"""Onboarded specs carry the settings of one environment, and runs use them."""

from __future__ import annotations

import json

from sluice.plans import entity_jobs, onboarding
from sluice.tables import read_table


def test_environments(spark, scratch):
    # Made up for the test: one flow with two environments, one without a production database, one that is no JSON.
    doc = {"source_details": {"source_path_dev": "in/dev/", "source_path_prod": "in/prod/"}, "bronze_database_dev": "b_dev", "bronze_database_prod": "b",
           "silver_database_dev": "s_dev", "silver_database_prod": "s", "bronze_table": "raw", "silver_table": "clean", "silver_cluster_by": ["z", "a"],
           "bronze_reader_options": {"header": "true", "cloud": True, "n": 5}}
    less = {k: v for k, v in doc.items() if k not in ("silver_database_prod", "silver_cluster_by", "bronze_reader_options")}
    lists = json.dumps([{"target_table": "other", "select_exp": ["x"]}, {"target_table": "clean", "select_exp": ["b", "a AS c"]}])
    rows = [("1", "A", json.dumps(doc), lists, '{"expect_or_drop": {"ok": "b > 0", "all": "true"}}', None),
            ("2", "B", json.dumps(less), "[]", "{}", "{}"), ("3", "B", "{", "[]", "{}", None)]
    spark.createDataFrame(rows, "data_flow_id string, data_flow_group string, onboarding string, silver_transformations string, silver_expectations string, bronze_expectations string").write.parquet(f"{scratch}/flow_specs.parquet")
    got = {(r.layer, r.data_flow_id): r for r in onboarding.flow_onboard(spark, scratch, "dev", f"{scratch}/specs").collect()}
    assert len(got) == 4
    got = {(r.layer, r.data_flow_id): tuple(r)[2:] for r in onboarding.flow_onboard(spark, scratch, "prod", f"{scratch}/specs", "v2", "me").collect()}
    assert got == {("bronze", "1"): ("A", "in/prod/", "b.raw", [("cloud", "true"), ("header", "true"), ("n", "5")], None, None, None),
                   ("silver", "1"): ("A", "b.raw", "s.clean", None, ["z", "a"], ["b", "a AS c"], [("all", "true"), ("ok", "b > 0")])}
    assert {r.data_flow_id for r in spark.read.parquet(f"{scratch}/specs/skipped_flows").collect()} == {"2", "3"}
    assert {(r.version, r.import_author, r.env) for r in spark.read.parquet(f"{scratch}/specs/silver_specs").collect()} == {("v2", "me", "prod")}


def test_threshold_report(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    matches = {r.unresolved_id: r for r in entity_jobs.entity_resolve(spark, base).collect()}
    answers = {}
    for r in sorted(read_table(spark, base, "match_labels").collect(), key=lambda r: (r.labeled_at, -(r.resolved_id or 0) if r.resolved_id is not None else float("inf"))):
        answers[r.unresolved_id] = r.resolved_id
    answers = {k: v for k, v in answers.items() if k in matches}
    for r in entity_jobs.match_threshold_report(spark, base).collect():
        taken = {k for k in answers if matches[k].resolved_id is not None and matches[k].confidence_score >= r.threshold_pct / 100}
        right, matchable = sum(answers[k] == matches[k].resolved_id for k in taken), sum(v is not None for v in answers.values())
        assert tuple(r)[1:] == (len(answers), matchable, len(taken), right, right / len(taken) if taken else None, right / matchable)
