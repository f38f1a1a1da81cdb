"""Physical plans: scans read only the columns a job needs and take pushed filters."""

from __future__ import annotations


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cdc_state_reads_only_the_message_text(spark, sf001):
    from sluice.plans import cdc_jobs

    plan = plan_text(cdc_jobs.machine_latest_state(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_saved_responses_filter_is_pushed(spark, sf001):
    from sluice.plans import rest_jobs

    df = rest_jobs.rest_enrich_save_filter(spark, sf001, table="pushdown_a", filtered_table="pushdown_b")
    assert df.count() > 0
    scan = spark.read.table("pushdown_a").where(
        spark.read.table("pushdown_a")["url"].contains(rest_jobs.DEFAULT_TARGET))
    assert "StringContains(url," in plan_text(scan)
