"""Models in service: train one and score with it, measure served versions on
reviewed uploads, and trace what each registered version serves.

Versions, checkpoints and step losses come from the input tables and from what
:func:`lmkit.plans.training.training_job` has added in the warehouse.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.functions import geometry as geo
from lmkit.operators import losses, registry, scoring, serving
from lmkit.operators import uploads as up
from lmkit.plans.images import features
from lmkit.plans.scoring import DEFAULT_MODEL
from lmkit.plans.training import training_job
from lmkit.plans.training_logs import best_epochs, resolved_models
from lmkit.sources import warehouse
from lmkit.sources.tables import load
from lmkit.streaming.jobs import upload_responses


def _with_added(spark: SparkSession, tables_dir: str, name: str, added: str) -> DataFrame:
    """An input table and the rows that training added to it since."""
    given, new = load(spark, tables_dir, name), warehouse.read_table(spark, warehouse.table_location(spark, tables_dir, added))
    if new is None:
        return given
    return given.unionByName(new.select(*[F.col(field.name).cast(field.dataType) for field in given.schema if field.name in new.columns]), allowMissingColumns=True)


def all_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints of given and of newly trained runs, with weights as doubles."""
    columns = "checkpoint_id", "run_id", "epoch", F.col("weights").cast("array<double>").alias("weights")
    given, path = load(spark, tables_dir, "checkpoints"), warehouse.table_location(spark, tables_dir, "checkpoints")
    new = warehouse.read_table(spark, path)
    return given.select(*columns) if new is None else given.select(*columns).unionByName(new.select(*columns))


def serving_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkpoint behind every version registered so far, given or trained here."""
    versions = _with_added(spark, tables_dir, "model_versions", "model_registry").dropDuplicates(["model_name", "version"])
    steps = losses.distinct_steps(_with_added(spark, tables_dir, "training_steps", "training_steps"))
    best = losses.best_epoch(losses.epoch_losses(steps))
    return registry.resolve_model(versions, all_checkpoints(spark, tables_dir), best)


def train_and_serve(
    spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL, epochs: int = 5, shards: int | None = None, seed: int = 42
) -> DataFrame:
    """Train and register a new version, then score the validation split and all
    uploads with the weights stored for exactly that version.

    Predictions go to ``served_samples/<model>/<version>`` and
    ``served_uploads/<model>/<version>`` in the warehouse. One row for the job.
    """
    job = training_job(spark, tables_dir, model_name, epochs, shards, seed).first()
    if job.best_epoch is None:
        raise ValueError(f"run {job.run_id} had no finite validation loss, so no version was registered")
    version = (F.col("model_name") == model_name) & (F.col("version") == job.version)
    checkpoint_id = serving_checkpoints(spark, tables_dir).where(version).first().checkpoint_id
    weights = scoring.load_weights(all_checkpoints(spark, tables_dir), checkpoint_id)

    def written(frame: DataFrame, name: str) -> DataFrame:
        return warehouse.overwrite(frame, warehouse.table_location(spark, tables_dir, f"{name}/{model_name}/{job.version}"))

    valid = features(spark, tables_dir, seed).where("split = 'valid'").select("sample_id", "features", "target")
    scored = written(scoring.predict_linear(valid, weights).select("sample_id", "target", "prediction"), "served_samples")
    error = scoring.prediction_errors(scored.where("prediction is not null")).agg(
        F.count("*").alias("samples"), (F.avg("sq_error") / scoring.N_OUTPUTS).alias("mse")
    )
    uploads = load(spark, tables_dir, "uploads").dropDuplicates(["upload_id"])
    answered = written(upload_responses(uploads, weights), "served_uploads").where("landmarks is not null").count()
    return error.select(
        F.lit(job.run_id).cast("bigint").alias("run_id"),
        F.lit(model_name).alias("model_name"),
        F.lit(job.version).cast("int").alias("version"),
        F.lit(job.best_epoch).cast("int").alias("best_epoch"),
        F.lit(job.best_valid_loss).cast("double").alias("best_valid_loss"),
        F.lit(checkpoint_id).cast("bigint").alias("checkpoint_id"),
        "samples",
        "mse",
        F.lit(answered).cast("bigint").alias("uploads_scored"),
    )


def reviewed_uploads(reviews: DataFrame) -> DataFrame:
    """The latest valid review of each upload: ``upload_id`` and its 68 true points."""
    valid = (F.size("landmarks") == geo.N_POINTS) & F.forall(
        "landmarks",
        lambda p: F.coalesce((F.size(p) == 2) & F.forall(p, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)),
    )
    latest = F.max_by("landmarks", F.struct("reviewed_at", "review_id"))
    return reviews.where(valid).groupBy("upload_id").agg(latest.alias("landmarks"))


def served_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of each model version in production on uploads that reviewers have
    marked since.

    All versions are measured in one pass: what a version's error depends on is
    summed per version, and only these sums meet its weights.
    """
    truth = reviewed_uploads(load(spark, tables_dir, "upload_reviews"))
    uploads = load(spark, tables_dir, "uploads").select("upload_id", "request_id", "content")
    served = serving.request_outcomes(load(spark, tables_dir, "requests").where("status = 'success'"))
    keys = ["model_name", "model_version"]
    reviewed = (
        up.prepare_uploads(uploads.join(truth, "upload_id", "left_semi"))
        .join(truth, "upload_id")
        .join(served.select("request_id", *keys), "request_id")
        .withColumn("target", F.flatten(F.transform("landmarks", lambda p: F.array(p[0] / F.col("width") - 0.5, p[1] / F.col("height") - 0.5))))
        .select(*keys, "features", "target")
    )
    reviewed = warehouse.cut_lineage(reviewed)
    counts = reviewed.groupBy(*keys).agg(F.count("*").alias("reviewed"))
    sums = scoring.design_statistics_by(reviewed.where("features is not null"), keys)
    checkpoints = load(spark, tables_dir, "checkpoints").select("checkpoint_id", F.col("weights").cast("array<double>").alias("weights"))
    weights = (
        resolved_models(spark, tables_dir)
        .join(checkpoints, "checkpoint_id")
        .select("model_name", F.col("version").alias("model_version"), "weights")
    )
    joined = (
        counts.alias("c")
        .join(sums.alias("s"), F.expr("c.model_name = s.model_name and c.model_version <=> s.model_version"), "left")
        .join(weights.alias("w"), F.expr("c.model_name = w.model_name and c.model_version = w.model_version"), "left")
    )
    return joined.select(
        "c.model_name",
        "c.model_version",
        "reviewed",
        F.when(F.col("weights").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("scored"),
        scoring.mse_column("weights", "n", "xtx", "xty", "yty").alias("mse"),
    )


def checkpoint_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered version with its run, that run's best epoch, and the path
    and a digest of the weights that serve it. ``link`` tells whether these are
    the best epoch's ('best'), another's ('fallback') or missing ('broken')."""

    def digest(weights: pd.Series) -> pd.Series:
        import hashlib

        return weights.map(lambda w: None if w is None else hashlib.sha256(np.asarray(w, "<f4").tobytes()).hexdigest())

    checkpoints = load(spark, tables_dir, "checkpoints").select(
        "checkpoint_id", F.col("path").alias("checkpoint_path"), F.pandas_udf(digest, "string")("weights").alias("weights_sha256")
    )
    best = best_epochs(spark, tables_dir).select("run_id", "best_epoch")
    runs = load(spark, tables_dir, "runs").select("run_id", F.col("status").alias("run_status"))
    chain = resolved_models(spark, tables_dir).join(runs, "run_id", "left").join(best, "run_id", "left").join(checkpoints, "checkpoint_id", "left")
    link = F.when(F.col("checkpoint_id").isNull(), "broken").when(F.col("epoch") == F.col("best_epoch"), "best").otherwise("fallback")
    return chain.select(
        "model_name",
        "version",
        "run_id",
        "run_status",
        "best_epoch",
        "checkpoint_id",
        F.col("epoch").alias("checkpoint_epoch"),
        "checkpoint_path",
        "weights_sha256",
        link.alias("link"),
    )
