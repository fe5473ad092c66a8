"""Upload jobs: intake validation with quarantine, and model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.operators import serving
from lmkit.operators import uploads as up
from lmkit.sources import warehouse
from lmkit.sources.tables import load


def upload_intake(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """Validate uploads; empty and undecodable ones are appended to the
    ``upload_quarantine`` table (keyed by upload_id)."""
    checked = up.upload_intake(load(spark, tables_dir, "uploads"))
    if persist:
        checked = warehouse.cut_lineage(checked)
        bad = checked.filter(F.col("status") != "ok")
        warehouse.append_new(bad, warehouse.table_location(spark, tables_dir, "upload_quarantine"), ["upload_id"])
    return checked


def prepare_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded images as model input (4x4 grid features) or an error."""
    return up.prepare_uploads(load(spark, tables_dir, "uploads")).select(
        "upload_id", "width", "height", "features", "error"
    )


def prepare_rgb_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded images in colour, 224 by 224, as the prediction service takes them."""
    return up.prepare_rgb_uploads(load(spark, tables_dir, "uploads"))


def upload_model_mismatch(spark: SparkSession, tables_dir: str, expected: str = "gray") -> DataFrame:
    """Uploads declared as colour although all served models take ``expected``
    images: what each file really holds, and what became of its request."""
    uploads = up.upload_intake(load(spark, tables_dir, "uploads")).where("declared = 'color'")
    outcomes = serving.request_outcomes(load(spark, tables_dir, "requests"))
    outcomes = outcomes.select("request_id", "model_name", "model_version", F.col("status").alias("outcome"), "error_kind", F.lit(True).alias("logged"))
    stored = F.when(F.col("status") == "ok", F.when(F.col("format_mismatch"), "gray").otherwise("color"))
    return uploads.join(outcomes, "request_id", "left").select(
        "upload_id",
        "request_id",
        "declared",
        F.lit(expected).alias("expected"),
        stored.alias("stored"),
        F.coalesce("logged", F.lit(False)).alias("logged"),
        "model_name",
        "model_version",
        F.col("outcome").alias("status"),
        "error_kind",
    )
