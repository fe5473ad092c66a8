"""Model registry as tables: resolve versions to checkpoints, keep improving
checkpoints, register best checkpoints as new versions and log run metrics.

Registry, run and checkpoint tables are small next to the sample and request
tables, but nothing here assumes it: joins are plain equi-joins that adaptive
execution turns into broadcasts when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALIDATION_METRIC = "MSE_Validation_loss"


def resolve_model(model_versions: DataFrame, checkpoints: DataFrame, best: DataFrame) -> DataFrame:
    """Per registry row, the checkpoint serving it: the version's run's
    checkpoint at its best epoch, else that run's latest-epoch checkpoint;
    null without a run or without checkpoints."""
    registry = model_versions.select("model_name", "version", "run_id").distinct()
    ck = checkpoints.select("checkpoint_id", "run_id", "epoch").join(
        best.select("run_id", "best_epoch"), "run_id", "left"
    )
    preference = F.struct(
        F.coalesce(F.col("epoch") == F.col("best_epoch"), F.lit(False)).alias("is_best"),
        F.col("epoch"),
        F.col("checkpoint_id"),
    )
    chosen = ck.groupBy("run_id").agg(
        F.max_by(F.struct("checkpoint_id", "epoch"), preference).alias("_ck")
    )
    out = registry.join(chosen, "run_id", "left")
    return out.select(
        "model_name",
        "version",
        "run_id",
        F.col("_ck.checkpoint_id").alias("checkpoint_id"),
        F.col("_ck.epoch").alias("epoch"),
        F.col("_ck.checkpoint_id").isNotNull().alias("available"),
    )


def save_improving_checkpoints(checkpoints: DataFrame, improving: DataFrame) -> DataFrame:
    """Checkpoints of epochs flagged ``improved``."""
    flagged = improving.filter(F.col("improved")).select("run_id", "epoch")
    return checkpoints.join(flagged, ["run_id", "epoch"], "left_semi").select(
        "run_id", "epoch", "checkpoint_id", F.size("weights").alias("n_weights")
    )


def register_best_model(
    runs: DataFrame, checkpoints: DataFrame, model_versions: DataFrame, best: DataFrame
) -> DataFrame:
    """New registry versions for runs not yet registered whose best epoch
    has a checkpoint. Versions continue each name's largest existing version,
    in order of ``started_at`` then ``run_id``."""
    registered = model_versions.filter(F.col("run_id").isNotNull()).select("run_id").distinct()
    ck = checkpoints.select("checkpoint_id", "run_id", F.col("epoch").alias("best_epoch"))
    ck = ck.groupBy("run_id", "best_epoch").agg(F.max("checkpoint_id").alias("checkpoint_id"))
    candidates = (
        runs.select("run_id", "model_name", "started_at")
        .join(registered, "run_id", "left_anti")
        .join(best.filter(F.col("best_epoch").isNotNull()).select("run_id", "best_epoch"), "run_id")
        .join(ck, ["run_id", "best_epoch"])
    )
    top = model_versions.groupBy("model_name").agg(F.max("version").alias("_top"))
    order = Window.partitionBy("model_name").orderBy("started_at", "run_id")
    return (
        candidates.join(top, "model_name", "left")
        .withColumn("version", (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(order)).cast("int"))
        .select(
            "model_name",
            "version",
            "run_id",
            F.col("best_epoch").alias("epoch"),
            "checkpoint_id",
        )
    )


def run_metrics(runs: DataFrame, best: DataFrame, key: str = VALIDATION_METRIC) -> DataFrame:
    """Each run's best validation loss as a named metric at its last epoch."""
    return (
        runs.select("run_id", "experiment", "run_name")
        .join(best.filter(F.col("best_valid_loss").isNotNull()), "run_id")
        .select(
            "experiment",
            "run_id",
            "run_name",
            F.lit(key).alias("key"),
            F.col("best_valid_loss").alias("value"),
            F.col("last_epoch").cast("int").alias("step"),
        )
    )
