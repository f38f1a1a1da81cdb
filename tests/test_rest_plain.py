"""REST enrichment and call audit against a plain-Python run of the retry
policy over the recorded replies."""

from __future__ import annotations

import os

import pytest

from sluice.plans import rest_jobs


def simulate(replies, url):
    status = body = error = None
    latency, calls, answered = 0, 0, None
    for attempt in range(1, 5):
        calls = attempt
        answered = replies.get((url, attempt))
        if answered is not None:
            latency += answered.latency_ms or 0
            status, body, error = answered.status, answered.body, answered.error
        if answered is not None and answered.status is not None and answered.status != 429 and answered.status < 500:
            break
    if answered is None:
        status, body, error = None, None, "unreachable"
    return status, body, error, calls, latency


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrich_and_audit_match_policy(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    rows = spark.read.parquet(os.path.join(base, "endpoint_replies.parquet")).collect()
    replies = {}
    for r in sorted(rows, key=lambda r: r.reply_id, reverse=True):
        replies[(r.url, r.attempt)] = r
    requests = spark.read.parquet(os.path.join(base, "api_requests.parquet")).collect()
    expected = {}
    for q in requests:
        url = q.url.strip() if q.url is not None else None
        if not url:
            expected[q.request_id] = (None, None, "invalid_url", 0)
        else:
            status, body, error, calls, _ = simulate(replies, url)
            expected[q.request_id] = (status, body, error, calls)
    got = {r.request_id: (r.status, r.response, r.error, r.calls) for r in rest_jobs.rest_enrich(spark, base).collect()}
    assert got == expected
    audit = {r.url: (r.calls, r.latency_ms, r.final_status) for r in rest_jobs.rest_call_audit(spark, base).collect()}
    urls = {q.url.strip() for q in requests if q.url is not None and q.url.strip()}
    want = {}
    for u in urls:
        status, _, _, calls, latency = simulate(replies, u)
        want[u] = (calls, latency, status)
    assert audit == want


def _strict(body):
    import json

    def reject(x):
        raise ValueError(x)

    try:
        return json.loads(body, parse_constant=reject), True
    except (ValueError, TypeError):
        return None, False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_and_schema_match_python(spark, data_dir, scale):
    import datetime as dt
    import re

    base = os.path.join(data_dir, scale)
    rows = spark.read.parquet(os.path.join(base, "endpoint_replies.parquet")).collect()
    replies = {}
    for r in sorted(rows, key=lambda r: r.reply_id, reverse=True):
        replies[(r.url, r.attempt)] = r
    requests = spark.read.parquet(os.path.join(base, "api_requests.parquet")).collect()
    urls = {q.url.strip() for q in requests if q.url is not None and q.url.strip()}
    finals = {u: simulate(replies, u) for u in urls}
    dec = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")

    def text(x):
        if x is None:
            return None
        if isinstance(x, bool):
            return "true" if x else "false"
        return x if isinstance(x, str) else None

    want = {}
    for u, (status, body, _, _, _) in finals.items():
        doc, ok = _strict(body) if body is not None else (None, False)
        if status != 200 or not isinstance(doc, dict):
            continue
        i = doc.get("id")
        if not isinstance(i, int) or isinstance(i, bool):
            continue
        price = doc.get("price")
        if isinstance(price, dict):
            amount = price.get("amount")
            amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
            currency = price.get("currency") if isinstance(price.get("currency"), str) else None
        elif isinstance(price, str):
            amount = float(price.strip()) if dec.match(price.strip()) else None
            currency = None
        elif isinstance(price, (int, float)) and not isinstance(price, bool):
            amount, currency = float(price), None
        else:
            amount, currency = None, None
        tags = doc.get("tags")
        tags = [t if isinstance(t, str) else None for t in tags] if isinstance(tags, list) else []
        stock = doc.get("stock")
        qty = stock.get("qty") if isinstance(stock, dict) and isinstance(stock.get("qty"), int) else None
        when = doc.get("updated_at")
        try:
            stamp = dt.datetime.fromisoformat(when.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(when, str) else None
        except ValueError:
            stamp = None
        want[u] = (i, text(doc.get("sku")), text(doc.get("name")), amount, currency, tags, qty, stamp)
    got = {r.url: (r.id, r.sku, r.name, r.price_amount, r.currency, list(r.tags), r.stock_qty, r.updated_at)
           for r in rest_jobs.rest_response_flatten(spark, base).collect()}
    assert got == want

    counts = {}
    for u, (_, body, _, _, _) in finals.items():
        doc, ok = _strict(body) if body is not None else (None, False)
        if not ok:
            continue
        for p, t in {(p["path"], p["json_type"]) for p in rest_jobs._json_paths(body)}:
            counts[(p, t)] = counts.get((p, t), 0) + 1
    got_schema = {(r.path, r.json_type): r.bodies for r in rest_jobs.rest_response_schema(spark, base).collect()}
    assert got_schema == counts
