"""REST ingestion jobs over ``api_requests`` (requested URLs) and
``endpoint_replies`` (what the remote side answers, per URL and attempt).

The live flow calls the network through :class:`sluice.operators.http.HttpTransport`;
these jobs replay the recorded replies instead, through the same retry policy
and the same executor-side code path, so results are reproducible offline.
Responses are always stored as a table before they are joined back to the
request rows, so no URL is called twice because a plan reuses its result.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import jsonfit as J
from sluice.functions.text import as_decimal_number, strip_ws
from sluice.operators import http
from sluice.sources import rest_source
from sluice.tables import arrow_fs, read_table, ship_package, stored, table_path, work_dir

REQUESTS = "api_requests"
REPLIES = "endpoint_replies"
DEFAULT_TARGET = "https://catalog.api.example/v2/categories"


def clean_url() -> F.Column:
    """The URL to call: trimmed of surrounding white space; null when nothing is left."""
    u = strip_ws(F.col("url"))
    return F.when(u != "", u)


def requests_with_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REQUESTS).withColumn("call_url", clean_url())


def stored_responses(spark: SparkSession, base_dir: str, urls: DataFrame, name: str = "responses") -> DataFrame:
    """Fetch each distinct URL once (recorded replies), store, and read back."""
    replies = read_table(spark, base_dir, REPLIES)
    fetched = http.fetch(urls, replies=replies)
    path = f"{work_dir(spark, name)}/table"
    fetched.write.parquet(path)
    return spark.read.parquet(path)


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    urls = requests_with_url(spark, base_dir).select(F.col("call_url").alias("url")).where(F.col("url").isNotNull())
    return stored_responses(spark, base_dir, urls)


def rest_request_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct URLs to call with their demand; unusable URLs share one null row."""
    req = requests_with_url(spark, base_dir)
    return req.groupBy(F.col("call_url").alias("url")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.min_by("purpose", "request_id").alias("purpose"),
    )


def enrich(spark: SparkSession, base_dir: str, resp: DataFrame | None = None) -> DataFrame:
    """Every request row with its URL's stored response; invalid URLs are not called."""
    req = requests_with_url(spark, base_dir)
    resp = resp if resp is not None else responses(spark, base_dir)
    r = resp.select(F.col("url").alias("call_url"), "status", F.col("body").alias("response"), "error", "calls")
    out = req.join(r, "call_url", "left")
    invalid = F.col("call_url").isNull()
    return out.select(
        "request_id",
        "url",
        F.when(~invalid, F.col("status")).alias("status"),
        F.when(~invalid, F.col("response")).alias("response"),
        F.when(invalid, F.lit("invalid_url")).otherwise(F.col("error")).alias("error"),
        F.when(invalid, F.lit(0)).otherwise(F.col("calls")).cast("int").alias("calls"),
    )


def rest_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request row with its URL's stored response, status, error and calls."""
    return enrich(spark, base_dir)


def rest_enrich_save_filter(
    spark: SparkSession,
    base_dir: str,
    target: str = DEFAULT_TARGET,
    table: str | None = None,
    filtered_table: str | None = None,
) -> DataFrame:
    """Enrich, save the responses as a named table (failing if it exists), read it
    back filtered to one URL and save that as a second table."""
    run = uuid.uuid4().hex[:8]
    table = table or f"api_responses_{run}"
    filtered_table = filtered_table or f"api_responses_filtered_{run}"
    root = work_dir(spark, "rest_tables")
    enrich(spark, base_dir).write.format("parquet").mode("errorifexists").option("path", f"{root}/{table}").saveAsTable(table)
    # "contains" is implied by the exact test and can be pushed into the Parquet scan.
    picked = spark.read.table(table).where(F.col("url").contains(target) & (strip_ws(F.col("url")) == F.lit(target)))
    picked.write.format("parquet").mode("errorifexists").option("path", f"{root}/{filtered_table}").saveAsTable(filtered_table)
    return spark.read.table(filtered_table)


def lookup_url_list(spark: SparkSession, base_dir: str) -> str:
    """JSON array of the distinct lookup URLs, ordered by their first request.

    The list travels as a data source option, so it is built on the driver;
    for large URL sets use :func:`rest_enrich`, which never leaves the executors.
    """
    req = requests_with_url(spark, base_dir).where((F.col("purpose") == "lookup") & F.col("call_url").isNotNull())
    firsts = req.groupBy("call_url").agg(F.min("request_id").alias("first")).orderBy("first")
    return json.dumps([r.call_url for r in firsts.select("call_url").toLocalIterator()])


def rest_source_fetch(spark: SparkSession, base_dir: str, urls_per_partition: int = 64,
                      table: str = "api_raw") -> DataFrame:
    """The ``rest`` data source over the lookup URLs, stored as the named snapshot
    table ``table`` (replaced on each run)."""
    rest_source.register(spark)
    df = (
        spark.read.format("rest")
        .option("urls", lookup_url_list(spark, base_dir))
        .option("urlsPerPartition", urls_per_partition)
        .option("repliesPath", table_path(base_dir, REPLIES))
        .load()
    )
    path = f"{work_dir(spark, 'api_raw', fresh=False)}/snapshot"
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(table)
    return spark.read.table(table)


def rest_call_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct URL: calls made, summed latency, final status and outcome."""
    resp = responses(spark, base_dir)
    s = F.col("status")
    outcome = (
        F.when(s.between(200, 399), F.lit("ok"))
        .when(s.between(400, 499) & (s != 429), F.lit("client_error"))
        .otherwise(F.lit("failed"))
    )
    return resp.select("url", "calls", F.col("latency_ms").cast("bigint"), s.alias("final_status"), outcome.alias("outcome"))


def rest_response_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed product columns from JSON bodies whose shape drifts between replies."""
    resp = responses(spark, base_dir).where(F.col("status") == 200)
    v = J.parse(F.col("body"))
    staged = resp.select("url", F.when(J.only_value(F.col("body"), "MAP<STRING, STRING>").isNotNull(), v).alias("v")).where(F.col("v").isNotNull())
    doc = F.col("v")
    price = J.member(doc, "price")
    price_kind = J.kind(price)
    amount = (
        F.when(price_kind.startswith("OBJECT"), F.try_variant_get(price, "$.amount", "double"))
        .when(price_kind == "STRING", as_decimal_number(strip_ws(F.try_variant_get(price, "$", "string"))))
        .when(price_kind.isin("BIGINT", "DOUBLE") | price_kind.startswith("DECIMAL"), F.try_variant_get(price, "$", "double"))
    )
    out = staged.select(
        "url",
        J.typed(doc, "id", J.BIGINT).alias("id"),
        F.try_variant_get(doc, "$.sku", "string").alias("sku"),
        F.try_variant_get(doc, "$.name", "string").alias("name"),
        amount.alias("price_amount"),
        F.when(price_kind.startswith("OBJECT"), F.try_variant_get(price, "$.currency", "string")).alias("currency"),
        F.coalesce(F.try_variant_get(doc, "$.tags", "array<string>"), F.array().cast("array<string>")).alias("tags"),
        F.try_variant_get(doc, "$.stock.qty", "bigint").alias("stock_qty"),
        F.try_to_timestamp(F.try_variant_get(doc, "$.updated_at", "string")).alias("updated_at"),
    )
    return out.where(F.col("id").isNotNull())


def _json_paths(body: str | None) -> list[dict]:
    """Distinct (path, type) pairs of one standard JSON document."""
    if body is None:
        return []

    def reject(x):
        raise ValueError(x)

    try:
        doc = json.loads(body, parse_constant=reject)
    except ValueError:
        return []
    seen: set[tuple[str, str]] = set()
    stack = [("$", doc)]
    while stack:
        path, x = stack.pop()
        if isinstance(x, dict):
            seen.add((path, "object"))
            stack.extend((f"{path}.{k}", y) for k, y in x.items())
        elif isinstance(x, list):
            seen.add((path, "array"))
            stack.extend((f"{path}[*]", y) for y in x)
        elif isinstance(x, bool):
            seen.add((path, "boolean"))
        elif isinstance(x, (int, float)):
            seen.add((path, "number"))
        elif isinstance(x, str):
            seen.add((path, "string"))
        else:
            seen.add((path, "null"))
    return [{"path": p, "json_type": t} for p, t in sorted(seen)]


def rest_response_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every JSON path seen in the final bodies with the value types found there."""
    ship_package(spark)
    resp = responses(spark, base_dir).select("body")

    @F.pandas_udf("array<struct<path:string,json_type:string>>")
    def paths(bodies: pd.Series) -> pd.Series:
        return bodies.map(_json_paths)

    exploded = resp.select(F.explode(paths("body")).alias("p")).select("p.path", "p.json_type")
    return exploded.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("bodies"))


def download_path(target: F.Column) -> F.Column:
    """Path of a download below the incoming folder; null where the name would lead out of it."""
    return F.when(~F.array_contains(F.split(target, r"[/\\]"), ".."), F.concat(F.lit("landing/downloads/"), target))


def write_downloads(answers: DataFrame, root: str) -> DataFrame:
    """Write each ``body`` answered with status 200 at its ``path`` below ``root``, from the executors.

    ``answers`` has ``url, path, status, body, error``; the result reports
    ``url, path, bytes, error`` and is computed (and files written) when used.
    A repeated run overwrites the same files.
    """
    def write(batches):
        fs, base = arrow_fs(root)
        for b in batches:
            rows = []
            for url, path, status, body, error in b[["url", "path", "status", "body", "error"]].itertuples(index=False):
                ok = status == 200 and path is not None
                if ok:
                    data = (body or "").encode("utf-8")
                    target = f"{base}/{path}"
                    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    with fs.open_output_stream(target) as out:
                        out.write(data)
                    rows.append((url, path, len(data), None))
                else:
                    has_status = status is not None and not pd.isna(status)
                    rows.append((url, path, None, error or (f"http {int(status)}" if has_status else "unreachable")))
            yield pd.DataFrame(rows, columns=["url", "path", "bytes", "error"]).astype({"bytes": "Int64"})

    ship_package(answers.sparkSession)
    return answers.select("url", "path", "status", "body", "error").mapInPandas(write, "url string, path string, bytes long, error string")


def url_file_ingest(spark: SparkSession, base_dir: str, landing_root: str | None = None) -> DataFrame:
    """Download every requested export to ``landing_root``/landing/downloads/<name>.

    Files are written by the executors (overwriting on rerun); the result
    reports what landed: ``url, path, bytes, error``.
    """
    root = landing_root or work_dir(spark, "incoming", fresh=False)
    req = requests_with_url(spark, base_dir).where((F.col("purpose") == "download") & F.col("call_url").isNotNull())
    wanted = req.select(F.col("call_url").alias("url"), "target_name").distinct()
    resp = stored_responses(spark, base_dir, wanted.select("url"), name="downloads")
    path = download_path(F.col("target_name"))
    outside = F.col("target_name").isNotNull() & path.isNull()
    joined = wanted.join(resp, "url", "left").select(
        "url", path.alias("path"), "status", "body",
        F.when(outside, F.lit("target outside the landing folder")).otherwise(F.col("error")).alias("error"))
    return stored(write_downloads(joined, root), "url_file_ingest")


# Plain SQL statements of the retry policy over recorded replies, used by the
# tests to check the executor-side call sequences against an independent engine.
_CALLS_SQL = """
WITH urls AS (
  SELECT DISTINCT regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS url FROM api_requests
  WHERE url IS NOT NULL AND regexp_replace(url, '^\\s+|\\s+$', '', 'g') <> ''),
replies AS (
  SELECT url, attempt, arg_min(status, reply_id) AS status, arg_min(body, reply_id) AS body,
         arg_min(error, reply_id) AS error, arg_min(latency_ms, reply_id) AS latency_ms,
         count(*) AS answered
  FROM endpoint_replies WHERE attempt BETWEEN 1 AND 4 GROUP BY url, attempt),
tries AS (
  SELECT u.url, a.attempt, r.status, r.body, r.error, r.latency_ms, r.answered
  FROM urls u CROSS JOIN range(1, 5) a(attempt)
  LEFT JOIN replies r ON r.url = u.url AND r.attempt = a.attempt),
ends AS (
  SELECT url, coalesce(min(CASE WHEN answered IS NOT NULL AND status IS NOT NULL AND status <> 429
                                     AND status < 500 THEN attempt END), 4) AS calls
  FROM tries GROUP BY url),
calls AS (
  SELECT e.url, CAST(e.calls AS INTEGER) AS calls,
         CAST(sum(CASE WHEN t.attempt <= e.calls AND t.answered IS NOT NULL THEN t.latency_ms ELSE 0 END) AS BIGINT) AS latency_ms,
         max(CASE WHEN t.attempt = e.calls THEN t.status END) AS status,
         max(CASE WHEN t.attempt = e.calls THEN t.body END) AS body,
         max(CASE WHEN t.attempt = e.calls THEN (CASE WHEN t.answered IS NULL THEN 'unreachable' ELSE t.error END) END) AS error
  FROM ends e JOIN tries t ON t.url = e.url GROUP BY e.url, e.calls)
"""

CALL_AUDIT_SQL = _CALLS_SQL + """
SELECT url, calls, latency_ms, status AS final_status,
       CASE WHEN status BETWEEN 200 AND 399 THEN 'ok'
            WHEN status BETWEEN 400 AND 499 AND status <> 429 THEN 'client_error'
            ELSE 'failed' END AS outcome
FROM calls
"""

ENRICHED_REQUESTS_SQL = _CALLS_SQL + """
SELECT q.request_id, q.url,
       c.status, c.body AS response,
       CASE WHEN c.url IS NULL THEN 'invalid_url' ELSE c.error END AS error,
       CAST(coalesce(c.calls, 0) AS INTEGER) AS calls
FROM api_requests q
LEFT JOIN calls c ON c.url = regexp_replace(q.url, '^\\s+|\\s+$', '', 'g')
"""
