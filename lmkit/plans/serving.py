"""Serving jobs over the request and upload logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.operators import serving
from lmkit.plans.training_logs import resolved_models
from lmkit.sources import warehouse
from lmkit.sources.tables import load

# DuckDB SQL over the raw tables stating what the jobs below return; the tests
# compare each job with it.
_OUTCOMES_CTE = """
WITH o AS (
  SELECT request_id, client_id, model_name, model_version, status, input_loaded,
         CAST(CASE WHEN input_loaded THEN coalesce(num_images, 0) ELSE 0 END AS INTEGER) AS images,
         elapsed_s, started_at,
         make_timestamptz(epoch_us(started_at) + CAST(round(elapsed_s * 1e6) AS BIGINT)) AS finished_at,
         CASE WHEN status = 'failed' THEN coalesce(lower(trim(split_part(error, ':', 1))), 'unknown') END AS error_kind
  FROM (SELECT DISTINCT * FROM requests)
)
"""

REQUEST_OUTCOMES_SQL = _OUTCOMES_CTE + "SELECT * FROM o"

LATEST_LATENCY_SQL = _OUTCOMES_CTE + """
SELECT request_id, elapsed_s AS latency_s, finished_at FROM o
ORDER BY finished_at DESC, request_id DESC LIMIT 1
"""

REQUEST_COUNTS_SQL = _OUTCOMES_CTE + "SELECT status, count(*) AS requests FROM o GROUP BY status"

TOKEN_COUNTS_SQL = _OUTCOMES_CTE + """
SELECT 'input' AS type, CAST(coalesce(sum(images), 0) * 196 AS BIGINT) AS tokens FROM o
UNION ALL
SELECT 'output' AS type, CAST(coalesce(sum(images), 0) * 68 AS BIGINT) AS tokens FROM o
"""

REQUEST_THROUGHPUT_SQL = _OUTCOMES_CTE + """
SELECT request_id, images, elapsed_s, images / elapsed_s AS throughput
FROM o WHERE status = 'success' AND elapsed_s > 0
"""

THROUGHPUT_SUMMARY_SQL = _OUTCOMES_CTE + """
SELECT count(*) AS observations, sum(images / elapsed_s) AS throughput_sum,
       CASE WHEN count(*) > 0 THEN sum(images / elapsed_s) / count(*) END AS mean_throughput
FROM o WHERE status = 'success' AND elapsed_s > 0
"""

HOURLY_SERVING_METRICS_SQL = _OUTCOMES_CTE + """
SELECT model_name, date_trunc('hour', started_at) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       CAST(sum(images) AS BIGINT) AS images, CAST(sum(images) * 196 AS BIGINT) AS input_tokens,
       avg(elapsed_s) AS mean_latency_s,
       sum(CASE WHEN status = 'success' AND elapsed_s > 0 THEN images / elapsed_s END) AS throughput_sum
FROM o GROUP BY 1, 2
"""

ERROR_BREAKDOWN_SQL = _OUTCOMES_CTE + """
SELECT model_name, error_kind, count(*) AS failures,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM o WHERE status = 'failed' GROUP BY 1, 2
"""

TOP_CLIENTS_SQL = _OUTCOMES_CTE + """
, c AS (SELECT client_id, count(*) AS requests, count(*) FILTER (WHERE status = 'failed') AS failed,
               CAST(sum(images) AS BIGINT) AS images FROM o GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client_id) AS INTEGER) AS rank, client_id, requests,
       requests / (SELECT count(*) FROM o) AS share, failed / requests AS failure_rate, images
FROM c ORDER BY requests DESC, client_id LIMIT 20
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM requests),
x AS (SELECT CAST(started_at AS DATE) AS day,
             (epoch_us(logged_at) - epoch_us(started_at)) / 1e6 - elapsed_s AS delay_s FROM d)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE delay_s > 60) AS late_1m,
       count(*) FILTER (WHERE delay_s > 3600) AS late_1h, count(*) FILTER (WHERE delay_s > 86400) AS late_1d,
       max(delay_s) AS max_delay_s
FROM x GROUP BY day
"""

LATENCY_HISTOGRAM_SQL = _OUTCOMES_CTE + """
, b AS (SELECT unnest([0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 'infinity'::DOUBLE]) AS le),
g AS (SELECT m.model_name, b.le FROM (SELECT DISTINCT model_name FROM o) m, b),
k AS (SELECT model_name,
             CASE WHEN elapsed_s <= 0.05 THEN 0.05 WHEN elapsed_s <= 0.1 THEN 0.1 WHEN elapsed_s <= 0.25 THEN 0.25
                  WHEN elapsed_s <= 0.5 THEN 0.5 WHEN elapsed_s <= 1 THEN 1.0 WHEN elapsed_s <= 2.5 THEN 2.5
                  WHEN elapsed_s <= 5 THEN 5.0 WHEN elapsed_s <= 10 THEN 10.0 ELSE 'infinity'::DOUBLE END AS le,
             count(*) AS n FROM o GROUP BY 1, 2)
SELECT g.model_name, g.le, CAST(coalesce(k.n, 0) AS BIGINT) AS requests,
       CAST(sum(coalesce(k.n, 0)) OVER (PARTITION BY g.model_name ORDER BY g.le) AS BIGINT) AS cumulative
FROM g LEFT JOIN k ON g.model_name = k.model_name AND g.le = k.le
"""

UPLOAD_REQUEST_JOIN_SQL = _OUTCOMES_CTE + """
, u AS (SELECT request_id, count(DISTINCT upload_id) AS uploads FROM uploads GROUP BY request_id)
SELECT coalesce(u.request_id, o.request_id) AS request_id, coalesce(u.uploads, 0) AS uploads,
       o.images, o.request_id IS NOT NULL AS logged, o.status,
       (o.request_id IS NOT NULL AND coalesce(u.uploads, 0) > 0 AND coalesce(u.uploads, 0) <> o.images) AS mismatch
FROM u FULL OUTER JOIN o ON u.request_id = o.request_id
"""


DISTINCT_CLIENTS_DAILY_SQL = _OUTCOMES_CTE + """
, p AS (SELECT CAST(started_at AS DATE) AS day, client_id, count(*) AS n FROM o GROUP BY 1, 2)
SELECT day, CAST(sum(n) AS BIGINT) AS requests, count(*) AS clients,
       arg_min(client_id, (-n, client_id)) AS top_client,
       max(n) / sum(n) AS top_share
FROM p GROUP BY day
"""


MODEL_VERSION_USAGE_SQL = """
WITH d AS (
  SELECT DISTINCT log_id, run_id, epoch, lower(trim(phase)) AS phase, step, loss FROM training_steps
),
e AS (SELECT run_id, epoch, avg(loss) FILTER (WHERE phase = 'valid') AS valid_loss FROM d GROUP BY run_id, epoch),
b AS (SELECT run_id,
             arg_min(epoch, (valid_loss, epoch)) FILTER (WHERE valid_loss IS NOT NULL AND NOT isnan(valid_loss)) AS best_epoch
      FROM e GROUP BY run_id),
k AS (SELECT ck.run_id FROM checkpoints ck GROUP BY ck.run_id),
res AS (SELECT DISTINCT m.model_name, m.version FROM model_versions m JOIN k ON m.run_id = k.run_id),
reg AS (SELECT DISTINCT model_name, version FROM model_versions),
o AS (SELECT DISTINCT request_id, model_name, model_version, status FROM requests)
SELECT o.model_name, o.model_version, count(*) AS requests, count(*) FILTER (WHERE o.status = 'failed') AS failures,
       bool_or(reg.version IS NOT NULL) AS registered, bool_or(res.version IS NOT NULL) AS resolvable
FROM o
LEFT JOIN reg ON o.model_name = reg.model_name AND o.model_version = reg.version
LEFT JOIN res ON o.model_name = res.model_name AND o.model_version = res.version
GROUP BY o.model_name, o.model_version
"""


def outcomes(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    """Request outcomes, optionally of one status only.

    All outcomes are de-duplicated once per input and kept as the
    ``outcome_snapshot`` table (rebuilt when the request files change), so
    the metrics do not each shuffle the whole log again. Repeated log rows
    are identical copies, so filtering one status before de-duplication is
    exact; it lets the predicate reach the Parquet scan and shrinks the
    shuffle to the rows the metric needs."""
    requests = load(spark, tables_dir, "requests")
    if status is not None:
        return serving.request_outcomes(requests.filter(F.col("status") == status))
    return warehouse.reuse_or_build(
        spark, tables_dir, "outcome_snapshot", ("requests",), lambda: serving.request_outcomes(requests)
    )


def request_outcomes(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """One outcome per request, appended to the ``request_outcomes`` table;
    reruns and late rows add no duplicates."""
    result = outcomes(spark, tables_dir)
    if persist:
        result = warehouse.cut_lineage(result)
        warehouse.append_new(result, warehouse.table_location(spark, tables_dir, "request_outcomes"), ["request_id"])
    return result


def latest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency gauge: duration of the most recently finished request."""
    return serving.latest_latency(outcomes(spark, tables_dir))


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counter by status."""
    return serving.request_counts(outcomes(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counter by type."""
    return serving.token_counts(outcomes(spark, tables_dir))


def request_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per second of each successful request with positive duration."""
    return serving.request_throughput(outcomes(spark, tables_dir, "success"))


def throughput_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum of per-request throughput observations."""
    return serving.throughput_summary(serving.request_throughput(outcomes(spark, tables_dir, "success")))


def hourly_serving_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving dashboard per model and UTC hour."""
    return serving.hourly_serving_metrics(outcomes(spark, tables_dir))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests by kind of error and model."""
    return serving.error_breakdown(outcomes(spark, tables_dir, "failed"))


def top_clients(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The clients sending most requests."""
    return serving.top_clients(outcomes(spark, tables_dir), k)


def model_version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per model version, with registry and resolution status."""
    return serving.model_version_usage(
        outcomes(spark, tables_dir), load(spark, tables_dir, "model_versions"), resolved_models(spark, tables_dir)
    )


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50 and p95 latency per model and day."""
    return serving.latency_quantiles(outcomes(spark, tables_dir, "success"))


def distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per UTC day and the busiest client's share."""
    return serving.distinct_clients_daily(outcomes(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late log rows arrive, per day."""
    return serving.late_arrivals(load(spark, tables_dir, "requests"))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact latency histogram per model."""
    return serving.latency_histogram(outcomes(spark, tables_dir))


def upload_request_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile uploads with their requests."""
    return serving.upload_request_join(
        load(spark, tables_dir, "uploads").select("upload_id", "request_id"), outcomes(spark, tables_dir)
    )
