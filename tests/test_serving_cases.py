"""Serving metrics on small hand-made request logs."""

from __future__ import annotations

import datetime as dt

from lmkit.operators import serving

SCHEMA = (
    "request_id bigint, started_at timestamp, logged_at timestamp, client_id string, model_name string, "
    "model_version int, status string, num_images int, input_loaded boolean, elapsed_s double, error string"
)


def _log(spark, rows):
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    full = [
        (i, t + dt.timedelta(seconds=i), t + dt.timedelta(seconds=i + 5), "c", "m", 1, st, n, loaded, el, err)
        for i, st, n, loaded, el, err in rows
    ]
    return spark.createDataFrame(full, SCHEMA)


def test_tokens_and_throughput_of_one_request(spark):
    o = serving.request_outcomes(_log(spark, [(1, "success", 8, True, 2.0, None)]))
    tokens = {r["type"]: r["tokens"] for r in serving.token_counts(o).collect()}
    assert tokens == {"input": 1568, "output": 544}
    tp = serving.request_throughput(o).collect()
    assert [r["throughput"] for r in tp] == [4.0]


def test_failures_and_zero_durations_count_without_throughput(spark):
    rows = [
        (1, "failed", 3, True, 1.0, "timeout after 30 s"),
        (2, "success", 2, True, 0.0, None),
        (3, "failed", None, False, 0.5, None),
        (3, "failed", None, False, 0.5, None),  # a repeated write of the same request
    ]
    o = serving.request_outcomes(_log(spark, rows))
    counts = {r["status"]: r["requests"] for r in serving.request_counts(o).collect()}
    assert counts == {"failed": 2, "success": 1}
    assert serving.request_throughput(o).count() == 0
    summary = serving.throughput_summary(serving.request_throughput(o)).first()
    assert summary["observations"] == 0 and summary["mean_throughput"] is None
    tokens = {r["type"]: r["tokens"] for r in serving.token_counts(o).collect()}
    assert tokens == {"input": 196 * 5, "output": 68 * 5}
    kinds = {r["request_id"]: r["error_kind"] for r in o.collect()}
    assert kinds == {1: "timeout after 30 s", 2: None, 3: "unknown"}


def test_latest_latency_prefers_latest_finish_then_largest_id(spark):
    rows = [(1, "success", 1, True, 10.0, None), (5, "failed", 1, True, 6.0, None), (2, "success", 1, True, 1.0, None)]
    # finish times: 1 + 10 = 11 s, 5 + 6 = 11 s, 2 + 1 = 3 s after noon
    r = serving.latest_latency(serving.request_outcomes(_log(spark, rows))).first()
    assert (r["request_id"], r["latency_s"]) == (5, 6.0)
