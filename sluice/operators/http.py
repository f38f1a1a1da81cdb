"""Remote calls with bounded retries, run on the executors.

A call sequence for one URL makes at most ``max_calls`` calls.  A call fails
when it gets no answer, or status 429, or a status of 500 and above; a failed
call is retried, any other status ends the sequence.  The final call's status,
body and error are the result, together with the number of calls made and the
summed latency of answered calls.  Failures become rows unless the policy
asks to fail fast.

Two transports answer calls:

* :class:`HttpTransport` makes real GET requests with a timeout (stdlib only);
* recorded replies (a DataFrame ``url, attempt, status, body, error,
  latency_ms, content_type``) answer the k-th call to a URL with its row for
  attempt k.  Spark joins the replies to the URLs, so each task sees only the
  replies of its own URLs.

:func:`fetch` spreads distinct URLs over tasks and runs each task's sequences
on a small thread pool (bounded concurrency per task).  Task retries repeat
calls (at-least-once delivery), so callers store results before any reuse.
"""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.tables import ship_package

RESULT_SCHEMA = "url string, status int, body string, error string, calls int, latency_ms bigint"


@dataclass
class Reply:
    status: int | None
    body: str | None
    error: str | None = None
    latency_ms: int = 0
    content_type: str | None = None


@dataclass
class RetryPolicy:
    """At most ``max_calls`` calls per URL, ``timeout_s`` per call; with
    ``fail_fast`` a URL whose final call failed fails the task instead of
    becoming an error row."""

    max_calls: int = 4
    timeout_s: float = 30.0
    fail_fast: bool = False

    def failed(self, reply: Reply | None) -> bool:
        return reply is None or reply.status is None or reply.status == 429 or reply.status >= 500


def call_sequence(url: str, send: Callable[[str, int], Reply | None], policy: RetryPolicy) -> dict:
    """Run one URL's call sequence; ``send(url, attempt)`` returns a Reply or None."""
    reply, calls, latency = None, 0, 0
    for attempt in range(1, policy.max_calls + 1):
        calls = attempt
        try:
            reply = send(url, attempt)
        except Exception as exc:
            reply = Reply(status=None, body=None, error=f"{type(exc).__name__}: {exc}")
        if reply is not None:
            latency += int(reply.latency_ms or 0)
        if not policy.failed(reply):
            break
    if policy.fail_fast and policy.failed(reply):
        raise RuntimeError(f"call to {url} failed after {calls} calls: {reply.error if reply else 'unreachable'}")
    if reply is None:
        return {"url": url, "status": None, "body": None, "error": "unreachable", "calls": calls, "latency_ms": latency}
    return {
        "url": url,
        "status": reply.status,
        "body": reply.body,
        "error": reply.error,
        "calls": calls,
        "latency_ms": latency,
    }


class HttpTransport:
    """GET over HTTP(S) with a per-call timeout, using only the standard library."""

    def __init__(self, timeout_s: float = 30.0, headers: dict | None = None):
        self.timeout_s = timeout_s
        self.headers = headers or {}

    def __call__(self, url: str, attempt: int) -> Reply:
        import urllib.error
        import urllib.request

        start = time.monotonic()
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return Reply(resp.status, body, None, int((time.monotonic() - start) * 1000),
                             resp.headers.get("Content-Type"))
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return Reply(exc.code, body, None, int((time.monotonic() - start) * 1000))
        except Exception as exc:
            return Reply(None, None, f"{type(exc).__name__}: {exc}", int((time.monotonic() - start) * 1000))


def recorded_replies(replies: DataFrame, max_calls: int) -> DataFrame:
    """Replies grouped per URL as ``url, replies array<struct>`` (at most ``max_calls``)."""
    r = replies.where(F.col("attempt").between(1, max_calls))
    r = r.groupBy("url", "attempt").agg(
        F.min_by(F.struct("status", "body", "error", "latency_ms", "content_type"), F.col("reply_id")).alias("r")
    )
    return r.groupBy("url").agg(
        F.collect_list(F.struct("attempt", "r.status", "r.body", "r.error", "r.latency_ms")).alias("replies")
    )


def _replay_send(canned) -> Callable[[str, int], Reply | None]:
    table = {}
    if canned is not None:
        for item in canned:
            table[int(item["attempt"])] = Reply(item["status"] if item["status"] is None else int(item["status"]),
                                                item["body"], item["error"], int(item["latency_ms"] or 0))

    def send(url: str, attempt: int) -> Reply | None:
        return table.get(attempt)

    return send


def fetch(
    urls: DataFrame,
    transport: Callable[[str, int], Reply | None] | None = None,
    replies: DataFrame | None = None,
    policy: RetryPolicy | None = None,
    urls_per_task: int = 500,
    concurrency: int = 8,
) -> DataFrame:
    """Call every distinct ``url`` of ``urls`` once (one sequence each).

    Pass either a live ``transport`` or recorded ``replies``.  Returns
    :data:`RESULT_SCHEMA` rows, one per distinct URL.
    """
    if (transport is None) == (replies is None):
        raise ValueError("pass exactly one of transport or replies")
    spark = urls.sparkSession
    ship_package(spark)
    policy = policy or RetryPolicy()
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    if replies is not None:
        staged = distinct.join(recorded_replies(replies, policy.max_calls), "url", "left")
    else:
        staged = distinct.withColumn("replies", F.lit(None).cast("array<struct<attempt:int,status:int,body:string,error:string,latency_ms:int>>"))
    n = staged.count()
    staged = staged.repartition(max(1, math.ceil(n / urls_per_task)), "url")
    live = transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for b in batches:
                def one(args):
                    url, canned = args
                    send = live if live is not None else _replay_send(canned)
                    return call_sequence(url, send, policy)

                rows = list(pool.map(one, zip(b["url"].tolist(), b["replies"].tolist())))
                out = pd.DataFrame(rows, columns=["url", "status", "body", "error", "calls", "latency_ms"])
                out["status"] = out["status"].astype("Int32")
                out["calls"] = out["calls"].astype("int32")
                out["latency_ms"] = out["latency_ms"].astype("int64")
                yield out

    return staged.mapInPandas(run, RESULT_SCHEMA)
