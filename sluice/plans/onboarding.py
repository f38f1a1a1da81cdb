"""Onboard flows for one environment: from their documents to spec tables that runs select from.

A flow's document names paths and databases per environment. Onboarding picks
those of one environment and writes a table of bronze and one of silver specs,
each with the version and the person who imported it. Runs take their flows
from these tables with :func:`onboarded_specs`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.flow_jobs import SPECS, FlowSpec
from sluice.tables import read_table, work_dir

PAIRS = "array<struct<name:string,value:string>>"
SPEC = (f"layer string, data_flow_id string, data_flow_group string, source string, target string, options {PAIRS}, "
        f"cluster_by array<string>, select_exp array<string>, rules {PAIRS}")


def _document(text: str | None, kind: type):
    """The JSON document in ``text``, or an empty one where it is missing or of another kind."""
    try:
        found = json.loads(text or "")
    except ValueError:
        return kind()
    return found if isinstance(found, kind) else kind()


def _pairs(members) -> list[tuple[str, str]] | None:
    text = lambda v: v if isinstance(v, str) else json.dumps(v)
    return sorted((k, text(v)) for k, v in members.items()) or None if isinstance(members, dict) else None


def flow_specs(row, env: str) -> list[tuple]:
    """The bronze and the silver spec of one flow; none if it has no path, database or table for ``env``."""
    doc = _document(row["onboarding"], dict)
    source = (doc.get("source_details") or {}).get(f"source_path_{env}")
    named = {layer: (doc.get(f"{layer}_database_{env}"), doc.get(f"{layer}_table")) for layer in ("bronze", "silver")}
    if not source or not all(all(names) for names in named.values()):
        return []
    bronze, silver = (".".join(names) for names in named.values())
    rules = {layer: _pairs(_document(row[f"{layer}_expectations"], dict).get("expect_or_drop")) for layer in named}
    lists = [t.get("select_exp") for t in _document(row["silver_transformations"], list) if isinstance(t, dict) and t.get("target_table") == doc["silver_table"]]
    flow = (row["data_flow_id"], row["data_flow_group"])
    return [("bronze", *flow, source, bronze, _pairs(doc.get("bronze_reader_options")), None, None, rules["bronze"]),
            ("silver", *flow, bronze, silver, None, doc.get("silver_cluster_by") or None, next(iter(lists), None) or None, rules["silver"])]


def flow_onboard(spark: SparkSession, base_dir: str, env: str = "dev", root: str | None = None, version: str = "v1", author: str = "sluice") -> DataFrame:
    """Write the bronze and silver spec tables of ``env`` below ``root``, in place of earlier ones, and return their specs.

    Flows without settings for ``env`` are listed in ``root``/skipped_flows.
    """
    root = root or work_dir(spark, "onboarding")
    # Specs are configuration: a few rows for each flow that people maintain.
    rows = read_table(spark, base_dir, SPECS).collect()
    specs = [s for row in rows for s in flow_specs(row, env)]
    known = {s[1] for s in specs}
    skipped = [(r.data_flow_id, r.data_flow_group, env) for r in rows if r.data_flow_id not in known]
    spark.createDataFrame(skipped, "data_flow_id string, data_flow_group string, env string").write.mode("overwrite").parquet(f"{root}/skipped_flows")
    for layer in ("bronze", "silver"):
        table = spark.createDataFrame([s for s in specs if s[0] == layer], SPEC)
        table = table.withColumns({"env": F.lit(env), "version": F.lit(version), "import_author": F.lit(author), "imported_at": F.current_timestamp()})
        table.coalesce(1).write.mode("overwrite").parquet(f"{root}/{layer}_specs")
    return spark.read.parquet(f"{root}/bronze_specs", f"{root}/silver_specs").select(*(c.split()[0] for c in SPEC.split(", ")))


def onboarded_specs(spark: SparkSession, root: str, group: str | None = None) -> list[FlowSpec]:
    """The onboarded flows (of one group), as bronze and silver runs take them."""
    read = lambda layer: {r.data_flow_id: r for r in spark.read.parquet(f"{root}/{layer}_specs").collect() if group in (None, r.data_flow_group)}
    silver = read("silver")
    return [FlowSpec(b.data_flow_id, b.data_flow_group, b.source, b.target, (s := silver[flow]).target, s.cluster_by or [], s.select_exp or [],
                     {r.name: r.value for r in s.rules or []}, {r.name: r.value for r in b.rules or []}) for flow, b in sorted(read("bronze").items())]
