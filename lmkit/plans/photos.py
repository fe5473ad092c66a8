"""Jobs over the weekly annotation exports of photos (PNG and JPEG)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.functions import geometry as geo
from lmkit.functions import photos, raster
from lmkit.functions.paths import DATASET_ROOT, strip_file_scheme
from lmkit.operators import annotations as ann
from lmkit.plans.annotations import TYPED_COLUMNS, parsed_xml
from lmkit.plans.frames import centred_target, landmark_mean_shape
from lmkit.runtime import ship_package
from lmkit.sources import warehouse
from lmkit.sources.tables import load


def relabelled(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """The elements of the weekly exports, validated like other annotations."""
    raw = load(spark, tables_dir, "relabel_xml").select("record_id", "source_file", "position", "loaded_at", "xml")
    return ann.parse_annotation_xml(raw, "xml", root)


def decode_photos(photo_files: DataFrame) -> DataFrame:
    """``image_path``, ``format``, size and gray ``pixels`` of every photo; all but the path are null if it is corrupt."""
    ship_package(photo_files.sparkSession)

    def decode(content: pd.Series) -> pd.DataFrame:
        rows = []
        for data in content:
            pixels = photos.decode_photo(data)
            rows.append((None,) * 4 if pixels is None else (photos.photo_format(data), pixels.shape[1], pixels.shape[0], pixels.tobytes()))
        out = pd.DataFrame(rows, columns=["format", "width", "height", "pixels"])
        return out.astype({"width": "Int32", "height": "Int32"})

    photo = F.pandas_udf(decode, "format string, width int, height int, pixels binary")("content")
    return photo_files.select(strip_file_scheme(F.col("path")).alias("image_path"), photo.alias("photo")).select("image_path", "photo.*")


def decoded_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`decode_photos` over the photo folder, stored for later jobs."""
    return warehouse.reuse_or_build(
        spark, tables_dir, "photo_pixels", ("photo_files",), lambda: decode_photos(load(spark, tables_dir, "photo_files"))
    )


def box_features(pixels, img_width, img_height, left, top, width, height):
    """The 4x4 grid features of a box on an image, black outside of it. A cell without pixels is null."""

    def rows(pixels: pd.Series, *sizes: pd.Series) -> pd.Series:
        out = []
        for data, *numbers in zip(pixels, *sizes):
            if data is None:
                out.append(None)
                continue
            image_width, image_height, *box = map(int, numbers)
            image = np.frombuffer(data, np.uint8).reshape(image_height, image_width)
            out.append(raster.grid_features(raster.crop(image, *box)))
        return pd.Series(out, dtype=object)

    values = F.pandas_udf(rows, "array<double>")(pixels, img_width, img_height, left, top, width, height)
    return F.transform(values, lambda v: F.when(~F.isnan(v), v))


def prepare_photo_samples(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """Model input and target of every valid annotation of a photo.

    ``status`` is 'missing' without a photo at the annotation's path and
    'corrupt' if the photo can't be decoded or is cut off. Invalid annotations
    go to the ``photo_annotations_quarantine`` table with their reason, and the
    paths of missing and corrupt photos to ``unusable_photos``.
    """
    ship_package(spark)
    parsed = warehouse.cut_lineage(relabelled(spark, tables_dir, root))
    bad = parsed.where("error is not null").select("record_id", "source_file", "position", "loaded_at", "xml", "error")
    warehouse.overwrite(bad, warehouse.table_location(spark, tables_dir, "photo_annotations_quarantine"))
    photo = decoded_photos(spark, tables_dir).select(
        "image_path", "format", F.col("width").alias("photo_width"), F.col("height").alias("photo_height"), "pixels", F.lit(True).alias("found")
    )
    samples = parsed.where("error is null").select("record_id", *TYPED_COLUMNS).join(photo, "image_path", "left")
    status = F.when(F.col("found").isNull(), "missing").when(F.col("pixels").isNull(), "corrupt").otherwise("ok")
    points = geo.unit_landmarks("landmarks", "left", "top", "width", "height")
    prepared = samples.withColumn("points", points).select(
        "record_id",
        "image_path",
        status.alias("status"),
        "format",
        F.col("photo_width").alias("width"),
        F.col("photo_height").alias("height"),
        box_features("pixels", "photo_width", "photo_height", "left", "top", "width", "height").alias("features"),
        centred_target().alias("target"),
    )
    prepared = warehouse.overwrite(prepared, warehouse.table_location(spark, tables_dir, "photo_samples"))
    unusable = prepared.where("status != 'ok'").groupBy("image_path", "status").agg(F.count("*").alias("samples"))
    warehouse.overwrite(unusable, warehouse.table_location(spark, tables_dir, "unusable_photos"))
    return prepared


def annotation_drift(spark: SparkSession, tables_dir: str, seed: int = 42, root: str = DATASET_ROOT) -> DataFrame:
    """Per export file and week, how far the mean face shape lies from that of
    the training split, in units of the face box.

    ``mean_shift`` and ``max_shift`` are distances over the 68 points;
    ``worst_point`` is the point that moved most. They are null without a
    training split.
    """
    columns = ["source_file", "loaded_at", *TYPED_COLUMNS]
    valid = parsed_xml(spark, tables_dir, root).where("error is null").select(columns)
    valid = valid.unionByName(relabelled(spark, tables_dir, root).where("error is null").select(columns))
    days = F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int")
    # Day 0 was a Thursday.
    monday = F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))
    points = valid.select(
        "source_file", monday.alias("week"), F.posexplode(geo.unit_landmarks("landmarks", "left", "top", "width", "height")).alias("point", "at")
    )
    shapes = points.groupBy("source_file", "week", "point").agg(
        F.count("*").alias("rows"), F.avg(F.col("at")[0]).alias("x"), F.avg(F.col("at")[1]).alias("y")
    )
    usual = landmark_mean_shape(spark, tables_dir, seed).where("split = 'train'").select("point", "mean_x", "mean_y")
    shift = F.hypot(F.col("x") - F.col("mean_x"), F.col("y") - F.col("mean_y"))
    return (
        shapes.join(usual, "point", "left")
        .withColumn("shift", shift)
        .groupBy("source_file", "week")
        .agg(
            F.max("rows").alias("rows"),
            F.avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
            F.max_by("point", F.when(F.col("shift").isNotNull(), F.struct("shift", -F.col("point")))).alias("worst_point"),
        )
    )
