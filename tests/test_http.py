"""Call sequences with retries, through a fake transport and recorded replies."""

from __future__ import annotations

from sluice.operators import http


def test_call_sequence_policy():
    answers = {("u", 1): http.Reply(503, "busy"), ("u", 2): None, ("u", 3): http.Reply(200, "ok", latency_ms=5)}
    calls = []

    def send(url, attempt):
        calls.append(attempt)
        return answers.get((url, attempt))

    r = http.call_sequence("u", send, http.RetryPolicy(max_calls=4))
    assert (r["status"], r["body"], r["calls"], r["latency_ms"]) == (200, "ok", 3, 5)
    assert calls == [1, 2, 3]
    r = http.call_sequence("v", lambda u, a: None, http.RetryPolicy(max_calls=4))
    assert (r["status"], r["error"], r["calls"]) == (None, "unreachable", 4)
    r = http.call_sequence("w", lambda u, a: http.Reply(404, "no"), http.RetryPolicy(max_calls=4))
    assert (r["status"], r["calls"]) == (404, 1)


def test_fetch_with_recorded_replies(spark):
    replies = spark.createDataFrame(
        [(1, "a", 1, 429, None, None, 3, None), (2, "a", 2, 200, "body", None, 4, None),
         (3, "b", 1, None, None, "timeout", 9, None)],
        "reply_id long, url string, attempt int, status int, body string, error string, latency_ms int, content_type string",
    )
    urls = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "url string")
    got = {r.url: r for r in http.fetch(urls, replies=replies).collect()}
    assert (got["a"].status, got["a"].body, got["a"].calls, got["a"].latency_ms) == (200, "body", 2, 7)
    assert (got["b"].status, got["b"].error, got["b"].calls, got["b"].latency_ms) == (None, "unreachable", 4, 9)
    assert (got["c"].error, got["c"].calls) == ("unreachable", 4)


def test_fail_fast_raises():
    import pytest

    with pytest.raises(RuntimeError):
        http.call_sequence("x", lambda u, a: http.Reply(503, "busy"), http.RetryPolicy(max_calls=2, fail_fast=True))
    ok = http.call_sequence("y", lambda u, a: http.Reply(200, "fine"), http.RetryPolicy(fail_fast=True))
    assert ok["status"] == 200
