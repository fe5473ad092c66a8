"""Training-log and serving jobs against DuckDB SQL stating their results."""

from __future__ import annotations

import pytest

from lmkit.plans import serving as serving_jobs
from lmkit.plans import training_logs as log_jobs
from tests.compare import assert_same_rows, duckdb_tables

CASES = [
    ("clean_training_log", log_jobs.clean_training_log, log_jobs.CLEAN_TRAINING_LOG_SQL),
    ("epoch_losses", log_jobs.epoch_losses, log_jobs.EPOCH_LOSSES_SQL),
    ("running_loss", log_jobs.running_loss, log_jobs.RUNNING_LOSS_SQL),
    ("improving_epochs", log_jobs.improving_epochs, log_jobs.IMPROVING_EPOCHS_SQL),
    ("best_epoch", log_jobs.best_epoch, log_jobs.BEST_EPOCH_SQL),
    ("request_outcomes", serving_jobs.request_outcomes, serving_jobs.REQUEST_OUTCOMES_SQL),
    ("latest_latency", serving_jobs.latest_latency, serving_jobs.LATEST_LATENCY_SQL),
    ("request_counts", serving_jobs.request_counts, serving_jobs.REQUEST_COUNTS_SQL),
    ("token_counts", serving_jobs.token_counts, serving_jobs.TOKEN_COUNTS_SQL),
    ("request_throughput", serving_jobs.request_throughput, serving_jobs.REQUEST_THROUGHPUT_SQL),
    ("throughput_summary", serving_jobs.throughput_summary, serving_jobs.THROUGHPUT_SUMMARY_SQL),
    ("hourly_serving_metrics", serving_jobs.hourly_serving_metrics, serving_jobs.HOURLY_SERVING_METRICS_SQL),
    ("error_breakdown", serving_jobs.error_breakdown, serving_jobs.ERROR_BREAKDOWN_SQL),
    ("top_clients", serving_jobs.top_clients, serving_jobs.TOP_CLIENTS_SQL),
    ("late_arrivals", serving_jobs.late_arrivals, serving_jobs.LATE_ARRIVALS_SQL),
    ("latency_histogram", serving_jobs.latency_histogram, serving_jobs.LATENCY_HISTOGRAM_SQL),
    ("upload_request_join", serving_jobs.upload_request_join, serving_jobs.UPLOAD_REQUEST_JOIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    con = duckdb_tables(tables)
    assert_same_rows(job(spark, tables), con, sql)


MORE = [
    ("loss_anomalies", log_jobs.loss_anomalies, log_jobs.LOSS_ANOMALIES_SQL),
    ("run_summary", log_jobs.run_summary, log_jobs.RUN_SUMMARY_SQL),
    ("resolve_model", log_jobs.resolve_model, log_jobs.RESOLVE_MODEL_SQL),
    ("log_run_metrics", lambda s, d: log_jobs.log_run_metrics(s, d, persist=False), log_jobs.LOG_RUN_METRICS_SQL),
    ("save_improving_checkpoints", lambda s, d: log_jobs.save_improving_checkpoints(s, d, persist=False), log_jobs.SAVE_IMPROVING_CHECKPOINTS_SQL),
    ("register_best_model", lambda s, d: log_jobs.register_best_model(s, d, persist=False), log_jobs.REGISTER_BEST_MODEL_SQL),
    ("distinct_clients_daily", serving_jobs.distinct_clients_daily, serving_jobs.DISTINCT_CLIENTS_DAILY_SQL),
    ("model_version_usage", serving_jobs.model_version_usage, serving_jobs.MODEL_VERSION_USAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_jobs_match_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    con = duckdb_tables(tables)
    assert_same_rows(job(spark, tables), con, sql)


def test_buckets_do_not_depend_on_session_time_zone(spark, sf001):
    from pyspark.sql import functions as F

    def snapshot():
        h = serving_jobs.hourly_serving_metrics(spark, sf001).select(
            "model_name", F.unix_seconds("hour").alias("h"), "requests"
        )
        d = serving_jobs.late_arrivals(spark, sf001).select(F.col("day").cast("string").alias("d"), "requests")
        return sorted(tuple(r) for r in h.collect()), sorted(tuple(r) for r in d.collect())

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
