"""Scoring jobs: predictions of a stored checkpoint for every prepared face
crop, their pairing with targets, losses, review tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmkit.functions import geometry as geo
from lmkit.operators import sampling, scoring
from lmkit.plans.images import attached, features, shuffle_batches
from lmkit.plans.training_logs import resolved_models
from lmkit.sources import warehouse
from lmkit.sources.tables import load

DEFAULT_MODEL = "keypoint_regressor"
DEFAULT_VERSION = 1


def resolve_checkpoint_id(
    spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL, version: int | None = DEFAULT_VERSION
) -> int | None:
    """The checkpoint serving ``model_name`` at ``version`` (None when the
    version does not resolve). With ``version=None`` the highest version in
    stage 'Production' is used, else the highest version."""
    resolved = resolved_models(spark, tables_dir).filter(F.col("model_name") == model_name)
    if version is None:
        mv = load(spark, tables_dir, "model_versions").filter(F.col("model_name") == model_name)
        pick = mv.groupBy().agg(
            F.max_by("version", F.struct((F.col("stage") == "Production").alias("p"), F.col("version"))).alias("v")
        ).take(1)
        if not pick or pick[0]["v"] is None:
            return None
        version = int(pick[0]["v"])
    row = resolved.filter(F.col("version") == version).select("checkpoint_id").take(1)
    if not row or row[0]["checkpoint_id"] is None:
        return None
    return int(row[0]["checkpoint_id"])


def _checkpoint(spark, tables_dir, checkpoint_id):
    if checkpoint_id is None:
        checkpoint_id = resolve_checkpoint_id(spark, tables_dir)
    if checkpoint_id is None:
        raise LookupError(f"model {DEFAULT_MODEL} version {DEFAULT_VERSION} does not resolve to a checkpoint")
    return checkpoint_id


def scored(
    spark: SparkSession, tables_dir: str, checkpoint_id: int | None = None, keep: tuple[str, ...] = ("sample_id",)
) -> DataFrame:
    """Readable samples' ``keep`` columns with predictions. Only the kept
    columns and the features are read, since the scoring stage passes its
    input columns through."""
    ck = _checkpoint(spark, tables_dir, checkpoint_id)
    w = scoring.load_weights(load(spark, tables_dir, "checkpoints"), ck)
    rows = features(spark, tables_dir).select(*keep, "features")
    return scoring.predict_linear(rows, w).withColumn("checkpoint_id", F.lit(ck).cast("bigint"))


def predict_samples(spark: SparkSession, tables_dir: str, checkpoint_id: int | None = None) -> DataFrame:
    """Every readable face crop scored by one checkpoint: 136 centred values
    and 68 points on the 224-pixel canvas."""
    s = scored(spark, tables_dir, checkpoint_id)
    return s.select("sample_id", "checkpoint_id", "prediction", geo.vector_to_canvas("prediction").alias("points"))


def paired(spark: SparkSession, tables_dir: str, checkpoint_id: int | None = None) -> DataFrame:
    # The stored features hold each sample's target, so nothing is joined.
    s = scored(spark, tables_dir, checkpoint_id, keep=("sample_id", "target"))
    return scoring.prediction_errors(s.filter(F.col("prediction").isNotNull()))


def pair_predictions(spark: SparkSession, tables_dir: str, checkpoint_id: int | None = None) -> DataFrame:
    """Predictions aligned with their own sample's target by sample id."""
    return paired(spark, tables_dir, checkpoint_id)


def evaluate_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation mean squared error of every stored checkpoint."""
    valid = features(spark, tables_dir).filter(F.col("split") == "valid")
    stats = warehouse.cut_lineage(scoring.design_statistics(valid))
    ck = load(spark, tables_dir, "checkpoints").select("checkpoint_id", "run_id", "epoch", "weights")
    return scoring.evaluate_weights(ck, stats).select("checkpoint_id", "run_id", "epoch", "samples", "mse")


def batch_mse(spark: SparkSession, tables_dir: str, checkpoint_id: int | None = None, batch_size: int = 8) -> DataFrame:
    """Mean squared error per batch of eight samples in sample_id order."""
    p = paired(spark, tables_dir, checkpoint_id)
    pos = sampling.ordered_positions(p.select("sample_id", "sq_error"), [], ["sample_id"])
    pos = pos.withColumn("batch", F.floor(F.col("position") / batch_size).cast("bigint"))
    return pos.groupBy("batch").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        (F.sum("sq_error") / (F.count(F.lit(1)) * scoring.N_OUTPUTS)).alias("mse"),
    )


def worst_predicted_samples(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` samples predicted worst (largest squared error)."""
    order = [F.col("sq_error").desc(), F.col("sample_id").asc()]
    top = paired(spark, tables_dir).select("sample_id", "sq_error").orderBy(*order).limit(k)
    top = top.join(features(spark, tables_dir).select("sample_id", "image_path"), "sample_id")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sample_id",
        "image_path",
        (F.col("sq_error") / scoring.N_OUTPUTS).alias("mse"),
    )


def overlay_table(p: DataFrame) -> DataFrame:
    z = F.arrays_zip(geo.vector_to_canvas("prediction").alias("pred"), geo.vector_to_canvas("target").alias("truth"))
    long = p.select("sample_id", F.posexplode(z).alias("point", "pt"))
    px, py = F.col("pt.pred")[0], F.col("pt.pred")[1]
    tx, ty = F.col("pt.truth")[0], F.col("pt.truth")[1]
    return long.select(
        "sample_id",
        F.col("point").cast("int").alias("point"),
        px.alias("pred_x"),
        py.alias("pred_y"),
        tx.alias("true_x"),
        ty.alias("true_y"),
        F.sqrt((px - tx) * (px - tx) + (py - ty) * (py - ty)).alias("distance"),
    )


def overlay_points(spark: SparkSession, tables_dir: str, checkpoint_id: int | None = None) -> DataFrame:
    """Predicted and true canvas points side by side per sample and point."""
    return overlay_table(paired(spark, tables_dir, checkpoint_id))


def preview_samples(spark: SparkSession, tables_dir: str, per_batch: int = 8) -> DataFrame:
    """The first eight samples of each validation batch (epoch 1) with their
    predicted and true points."""
    batches = shuffle_batches(spark, tables_dir).filter((F.col("split") == "valid") & (F.col("epoch") == 1))
    first = batches.withColumn("slot", (F.col("position") - F.col("batch") * sampling.VALID_BATCH).cast("int")).filter(
        F.col("slot") < per_batch
    )
    ov = overlay_points(spark, tables_dir)
    return first.select("sample_id", "batch", "slot").join(ov, "sample_id").select(
        "batch", "slot", "sample_id", "point", "pred_x", "pred_y", "true_x", "true_y"
    )


def response_records(s: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Response records: file name, JSON canvas points, scoring seconds and
    an error for samples whose image could not be used."""
    ok = s.select(
        F.col("image_path").alias("filename"),
        F.to_json(geo.vector_to_canvas("prediction")).alias("landmarks"),
        F.col("elapsed_s").alias("elapsed_time_seconds"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = unreadable.select(
        F.col("image_path").alias("filename"),
        F.lit(None).cast("string").alias("landmarks"),
        F.lit(None).cast("double").alias("elapsed_time_seconds"),
        F.col("status").alias("error"),
    )
    return ok.unionByName(bad)


def write_records(records: DataFrame, path: str, fmt: str = "json") -> DataFrame:
    spark = records.sparkSession
    writer = records.write.mode("overwrite")
    if fmt == "json":
        writer.json(path)
        return spark.read.schema(records.schema).json(path)
    if fmt == "parquet":
        writer.parquet(path)
        return spark.read.parquet(path)
    if fmt == "csv":
        exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        exact["nullValue"] = "\\N"  # else null and empty text would be written alike
        writer.options(**exact).csv(path)
        return spark.read.schema(records.schema).options(**exact, multiLine=True).csv(path)
    raise ValueError(f"unknown format {fmt!r}; use json, parquet or csv")


def write_predictions(spark: SparkSession, tables_dir: str, fmt: str = "json", checkpoint_id: int | None = None) -> DataFrame:
    """Export predictions as response records in JSON, Parquet or CSV, with
    error records for unreadable samples; returns the records read back."""
    s = scored(spark, tables_dir, checkpoint_id, keep=("sample_id", "image_path"))
    unreadable = attached(spark, tables_dir).filter(F.col("status") != "ok")
    records = response_records(s, unreadable)
    path = warehouse.table_location(spark, tables_dir, f"predictions_{fmt}")
    return write_records(records, path, fmt)


def checkpoint_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered versions ranked within each model by the validation MSE of
    the checkpoint that serves them (unresolvable versions last), to choose
    what to promote. Evaluates each distinct checkpoint once."""
    valid = features(spark, tables_dir).filter(F.col("split") == "valid")
    stats = warehouse.cut_lineage(scoring.design_statistics(valid))
    resolved = resolved_models(spark, tables_dir)
    used = resolved.filter(F.col("checkpoint_id").isNotNull()).select("checkpoint_id").distinct()
    ck = load(spark, tables_dir, "checkpoints").select("checkpoint_id", "weights").join(used, "checkpoint_id", "left_semi")
    mse = scoring.evaluate_weights(ck, stats).select("checkpoint_id", "samples", "mse")
    stage = load(spark, tables_dir, "model_versions").groupBy("model_name", "version").agg(F.max("stage").alias("stage"))
    board = resolved.join(mse, "checkpoint_id", "left").join(stage, ["model_name", "version"], "left")
    order = Window.partitionBy("model_name").orderBy(F.col("mse").asc_nulls_last(), F.col("version").asc())
    return board.select(
        "model_name",
        "version",
        "stage",
        "checkpoint_id",
        "epoch",
        "samples",
        "mse",
        F.row_number().over(order).cast("int").alias("rank"),
    )
