"""Serving metrics over the request log.

:func:`request_outcomes` turns the raw log (with retried writes and late
rows) into one outcome per request; every metric is then an aggregate over
outcomes. The metrics of a serving exporter map to tables:

- latency gauge: :func:`latest_latency`;
- request counter by status: :func:`request_counts`;
- token counter by type: :func:`token_counts` (196 input and 68 output
  tokens per image whose input was loaded);
- throughput summary: :func:`request_throughput` and
  :func:`throughput_summary`.

All groupings aggregate partially on the map side, so a client or model that
sends a large share of the traffic is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INPUT_TOKENS_PER_IMAGE = 196
OUTPUT_TOKENS_PER_IMAGE = 68
LATENCY_BUCKETS = (0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def finished_at(started: Column, elapsed_s: Column) -> Column:
    """``started + elapsed_s`` seconds, at microsecond precision."""
    return F.timestamp_micros(F.unix_micros(started) + F.round(elapsed_s * F.lit(1e6)).cast("bigint"))


def error_kind(status: Column, error: Column) -> Column:
    """Failed requests: error text up to its first ':', trimmed and
    lower-cased; 'unknown' without text. Null for successes."""
    kind = F.lower(_trim(F.substring_index(error, ":", 1)))
    return F.when(status == "failed", F.coalesce(kind, F.lit("unknown")))


def request_outcomes(requests: DataFrame) -> DataFrame:
    """One outcome per ``request_id``: repeated log rows are identical copies
    and count once, late rows count like others."""
    distinct = requests.dropDuplicates(["request_id"])
    images = F.when(F.col("input_loaded"), F.coalesce(F.col("num_images"), F.lit(0))).otherwise(F.lit(0))
    return distinct.select(
        "request_id",
        "client_id",
        "model_name",
        "model_version",
        "status",
        "input_loaded",
        images.cast("int").alias("images"),
        "elapsed_s",
        "started_at",
        finished_at(F.col("started_at"), F.col("elapsed_s")).alias("finished_at"),
        error_kind(F.col("status"), F.col("error")).alias("error_kind"),
    )


def logged_within(days: int) -> Column:
    """Whether a log row was written at most ``days`` after its request started."""
    return F.unix_micros("logged_at") - F.unix_micros("started_at") <= days * 86_400_000_000


def slo_windows(requests: DataFrame) -> DataFrame:
    """Requests, failures and 95th-percentile latency per model over windows of
    five minutes that begin at every full minute. ``requests``, a batch or a
    stream, holds each request once."""
    window = F.window("started_at", "5 minutes", "1 minute")
    return (
        requests.groupBy("model_name", window)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") == "failed").alias("failures"),
            F.percentile_approx("elapsed_s", 0.95, 10_000).alias("p95_s"),
        )
        .select(
            "model_name",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "requests",
            "failures",
            (F.col("failures") / F.col("requests")).alias("error_rate"),
            "p95_s",
        )
    )


def latest_latency(outcomes: DataFrame) -> DataFrame:
    """The request that finished last (ties: largest id) and its duration."""
    latest = F.max_by(
        F.struct("request_id", "elapsed_s", "finished_at"), F.struct("finished_at", "request_id")
    )
    row = outcomes.agg(latest.alias("r"))
    return row.select(
        F.col("r.request_id").alias("request_id"),
        F.col("r.elapsed_s").alias("latency_s"),
        F.col("r.finished_at").alias("finished_at"),
    ).filter(F.col("request_id").isNotNull())


def request_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def token_counts(outcomes: DataFrame) -> DataFrame:
    total = outcomes.agg(F.coalesce(F.sum("images"), F.lit(0)).cast("bigint").alias("images"))
    return total.select(
        F.explode(
            F.array(
                F.struct(F.lit("input").alias("type"), (F.col("images") * INPUT_TOKENS_PER_IMAGE).alias("tokens")),
                F.struct(F.lit("output").alias("type"), (F.col("images") * OUTPUT_TOKENS_PER_IMAGE).alias("tokens")),
            )
        ).alias("t")
    ).select("t.type", F.col("t.tokens").cast("bigint").alias("tokens"))


def throughput_value(status: Column, images: Column, elapsed: Column) -> Column:
    """Images per second of a successful request with positive duration."""
    return F.when((status == "success") & (elapsed > 0), images / elapsed)


def request_throughput(outcomes: DataFrame) -> DataFrame:
    ok = outcomes.filter((F.col("status") == "success") & (F.col("elapsed_s") > 0))
    return ok.select(
        "request_id", "images", "elapsed_s", (F.col("images") / F.col("elapsed_s")).alias("throughput")
    )


def throughput_summary(throughput: DataFrame) -> DataFrame:
    agg = throughput.agg(F.count(F.lit(1)).alias("observations"), F.sum("throughput").alias("throughput_sum"))
    return agg.select(
        "observations",
        "throughput_sum",
        F.when(F.col("observations") > 0, F.col("throughput_sum") / F.col("observations")).alias("mean_throughput"),
    )


def hourly_serving_metrics(outcomes: DataFrame) -> DataFrame:
    """Per model and UTC hour of ``started_at`` (whatever the arrival)."""
    tp = throughput_value(F.col("status"), F.col("images"), F.col("elapsed_s"))
    return outcomes.groupBy("model_name", utc_hour(F.col("started_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.sum("images").cast("bigint").alias("images"),
        (F.sum("images") * INPUT_TOKENS_PER_IMAGE).cast("bigint").alias("input_tokens"),
        F.avg("elapsed_s").alias("mean_latency_s"),
        F.sum(tp).alias("throughput_sum"),
    )


def error_breakdown(outcomes: DataFrame) -> DataFrame:
    failed = outcomes.filter(F.col("status") == "failed")
    grouped = failed.groupBy("model_name", "error_kind").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    per_model = Window.partitionBy("model_name")
    return grouped.select(
        "model_name",
        "error_kind",
        "failures",
        (F.col("failures") / F.sum("failures").over(per_model)).alias("share"),
        "first_seen",
        "last_seen",
    )


def top_clients(outcomes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clients with most requests (ties by client id), with their
    share of all requests, failure rate and images."""
    per_client = outcomes.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "failed").alias("_failed"),
        F.sum("images").cast("bigint").alias("images"),
    )
    total = outcomes.agg(F.count(F.lit(1)).alias("_total"))
    top = per_client.orderBy(F.col("requests").desc(), F.col("client_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("client_id").asc()))
    one = F.lit(1).alias("_one")
    joined = top.select("*", one).join(F.broadcast(total.select("*", one)), "_one")
    return joined.select(
        rank.cast("int").alias("rank"),
        "client_id",
        "requests",
        (F.col("requests") / F.col("_total")).alias("share"),
        (F.col("_failed") / F.col("requests")).alias("failure_rate"),
        "images",
    )


def model_version_usage(outcomes: DataFrame, model_versions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Requests per model name and version (null version is its own row),
    with whether the registry holds the version and whether it resolves to
    a checkpoint."""
    usage = outcomes.groupBy("model_name", "model_version").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "failed").alias("failures")
    )
    reg = model_versions.select(
        "model_name", F.col("version").alias("model_version"), F.lit(True).alias("_registered")
    ).distinct()
    res = resolved.groupBy("model_name", F.col("version").alias("model_version")).agg(
        F.bool_or("available").alias("_resolvable")
    )
    out = usage.join(reg, ["model_name", "model_version"], "left").join(res, ["model_name", "model_version"], "left")
    return out.select(
        "model_name",
        "model_version",
        "requests",
        "failures",
        F.coalesce(F.col("_registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("_resolvable"), F.lit(False)).alias("resolvable"),
    )


def latency_quantiles(outcomes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful requests' latency
    per model and UTC day (Greenwald-Khanna sketches, merged map-side; rank
    error about 1 / accuracy)."""
    ok = outcomes.filter(F.col("status") == "success")
    q = F.percentile_approx("elapsed_s", [0.5, 0.95], accuracy)
    grouped = ok.groupBy("model_name", utc_day(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q")
    )
    return grouped.select(
        "model_name", "day", "requests", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s")
    )


def distinct_clients_daily(outcomes: DataFrame) -> DataFrame:
    """Per UTC day: requests, distinct clients, and the busiest client's share.

    The busiest client needs per (day, client) counts anyway, so the distinct
    count falls out of that grouping exactly, at no extra cost."""
    per = outcomes.groupBy(utc_day(F.col("started_at")).alias("day"), "client_id").agg(F.count(F.lit(1)).alias("n"))
    daily = per.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("clients"),
        F.min_by(F.struct("client_id", "n"), F.struct((-F.col("n")).alias("neg"), F.col("client_id"))).alias("_top"),
    )
    return daily.select(
        "day",
        "requests",
        "clients",
        F.col("_top.client_id").alias("top_client"),
        (F.col("_top.n") / F.col("requests")).alias("top_share"),
    )


def late_arrivals(requests: DataFrame) -> DataFrame:
    """Per UTC day of ``started_at``: how late log rows arrive after their
    request finished."""
    distinct = requests.dropDuplicates(["request_id"])
    delay = (F.unix_micros("logged_at") - F.unix_micros("started_at")) / F.lit(1e6) - F.col("elapsed_s")
    staged = distinct.select(utc_day(F.col("started_at")).alias("day"), delay.alias("delay_s"))
    return staged.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("delay_s") > 60).alias("late_1m"),
        F.count_if(F.col("delay_s") > 3600).alias("late_1h"),
        F.count_if(F.col("delay_s") > 86400).alias("late_1d"),
        F.max("delay_s").alias("max_delay_s"),
    )


def latency_histogram(outcomes: DataFrame, bounds=LATENCY_BUCKETS) -> DataFrame:
    """Exact latency histogram per model with fixed upper bounds; empty
    buckets appear with 0 and ``cumulative`` counts requests <= the bound."""
    e = F.col("elapsed_s")
    bucket = None
    for b in bounds:
        cond = e <= F.lit(b)
        bucket = F.when(cond, F.lit(b)) if bucket is None else bucket.when(cond, F.lit(b))
    counts = outcomes.groupBy("model_name", bucket.alias("le")).agg(F.count(F.lit(1)).alias("requests"))
    grid = outcomes.select("model_name").distinct().withColumn(
        "le", F.explode(F.array(*[F.lit(float(b)) for b in bounds]))
    )
    out = grid.join(counts, ["model_name", "le"], "left").withColumn(
        "requests", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
    )
    upto = Window.partitionBy("model_name").orderBy("le").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cumulative", F.sum("requests").over(upto).cast("bigint"))


def upload_request_join(uploads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reconcile uploads with the requests that carried them."""
    per_request = uploads.dropDuplicates(["upload_id"]).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("uploads")
    )
    logged = outcomes.select("request_id", "images", "status", F.lit(True).alias("_logged"))
    out = per_request.join(logged, "request_id", "full")
    uploads_n = F.coalesce(F.col("uploads"), F.lit(0)).cast("bigint")
    is_logged = F.coalesce(F.col("_logged"), F.lit(False))
    return out.select(
        "request_id",
        uploads_n.alias("uploads"),
        "images",
        is_logged.alias("logged"),
        "status",
        (is_logged & (uploads_n > 0) & (uploads_n != F.col("images"))).alias("mismatch"),
    )
