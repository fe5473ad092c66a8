"""Landmark frame jobs: points in box, unit, centred and canvas frames,
augmentation angles and rotated targets, and per-landmark statistics.

All of these are Column expressions over the 68-point arrays (``transform``,
``posexplode``), so they stay inside whole-stage code generation; the
statistics aggregate partially before their shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.functions import geometry as geo
from lmkit.functions.draws import epoch_purpose, uniform_draw
from lmkit.operators.sampling import with_epochs
from lmkit.plans.annotations import annotations, splits

MAX_ANGLE_DEG = 10.0


def unit_points(df: DataFrame) -> DataFrame:
    """``sample_id`` and unit-frame ``points`` of annotation rows."""
    return df.select(
        "sample_id", geo.unit_landmarks("landmarks", "left", "top", "width", "height").alias("points")
    )


def landmark_points_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample and landmark index with its source coordinates."""
    return annotations(spark, tables_dir).select(
        "sample_id", F.posexplode("landmarks").alias("point", "xy")
    ).select("sample_id", F.col("point").cast("int").alias("point"), F.col("xy")[0].alias("x"), F.col("xy")[1].alias("y"))


def landmarks_box_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmarks relative to the box's top-left corner."""
    return annotations(spark, tables_dir).select(
        "sample_id", geo.translate_landmarks("landmarks", "left", "top").alias("points")
    )


def landmarks_unit_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmarks scaled so the box spans 0 to 1 on both axes."""
    return unit_points(annotations(spark, tables_dir))


def rotate_landmarks(spark: SparkSession, tables_dir: str, theta: float = 10.0) -> DataFrame:
    """Unit-frame landmarks rotated about the box centre by ``theta`` degrees."""
    return unit_points(annotations(spark, tables_dir)).select(
        "sample_id", geo.rotate_landmarks("points", F.lit(float(theta))).alias("points")
    )


def centred_target(points_col: str = "points"):
    return geo.flatten_landmarks(geo.center_landmarks(points_col))


def centred_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """136-value regression target per sample, unrotated."""
    return unit_points(annotations(spark, tables_dir)).select("sample_id", centred_target().alias("target"))


def target_canvas_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred targets mapped back to 68 points on the 224-pixel canvas."""
    targets = centred_targets(spark, tables_dir)
    return targets.select("sample_id", F.posexplode(geo.vector_to_canvas("target")).alias("point", "xy")).select(
        "sample_id",
        F.col("point").cast("int").alias("point"),
        F.col("xy")[0].alias("canvas_x"),
        F.col("xy")[1].alias("canvas_y"),
    )


def landmark_mean_shape(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Mean unit-frame position of each landmark per split."""
    s = splits(spark, tables_dir, seed)
    pts = s.select("split", geo.unit_landmarks("landmarks", "left", "top", "width", "height").alias("points"))
    long = pts.select("split", F.posexplode("points").alias("point", "xy"))
    return long.groupBy("split", F.col("point").cast("int").alias("point")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("xy")[0]).alias("mean_x"),
        F.avg(F.col("xy")[1]).alias("mean_y"),
    )


def landmark_point_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of each landmark's unit-frame position,
    and how many samples put it outside the box."""
    long = landmarks_unit_frame(spark, tables_dir).select(F.posexplode("points").alias("point", "xy"))
    x, y = F.col("xy")[0], F.col("xy")[1]
    outside = (x < 0) | (x > 1) | (y < 0) | (y > 1)
    return long.groupBy(F.col("point").cast("int").alias("point")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.stddev_pop(x).alias("std_x"),
        F.stddev_pop(y).alias("std_y"),
        F.count_if(outside).alias("outside"),
    )


def angle_draw(sample_id_col, epoch_col, seed: int = 42, max_deg: float = MAX_ANGLE_DEG):
    """Uniform angle in [-max_deg, max_deg], fixed per seed, epoch and sample."""
    u = uniform_draw(epoch_purpose("angle", epoch_col), sample_id_col, seed)
    return (u * 2.0 - 1.0) * F.lit(max_deg)


def sample_angles(samples: DataFrame, epochs: int = 5, seed: int = 42) -> DataFrame:
    return with_epochs(samples, epochs).withColumn("angle_deg", angle_draw(F.col("sample_id"), F.col("epoch"), seed))


def augmentation_angles(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 5) -> DataFrame:
    """One rotation angle per sample and epoch."""
    s = splits(spark, tables_dir, seed).select("sample_id")
    return sample_angles(s, epochs, seed).select("sample_id", F.col("epoch").cast("int").alias("epoch"), "angle_deg")


def augmented_targets(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 5) -> DataFrame:
    """Per epoch, each training sample's target after its drawn rotation."""
    train = splits(spark, tables_dir, seed).filter(F.col("split") == "train")
    pts = train.select("sample_id", geo.unit_landmarks("landmarks", "left", "top", "width", "height").alias("points"))
    rotated = sample_angles(pts, epochs, seed).withColumn("points", geo.rotate_landmarks("points", "angle_deg"))
    return rotated.select(
        "sample_id", F.col("epoch").cast("int").alias("epoch"), "angle_deg", centred_target().alias("target")
    )
