"""Uploaded images: intake validation and model input.

Uploads are deduplicated by ``upload_id`` (client retries are identical
copies). Readability uses the same header rule as the image inventory, as
built-in expressions; only pixel work runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmkit.functions import raster
from lmkit.functions.pnm import pnm_header
from lmkit.operators import images as img
from lmkit.runtime import ship_package

GRAY_TYPE = "image/x-portable-graymap"
COLOR_TYPE = "image/x-portable-pixmap"


def _trim(c):
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def upload_intake(uploads: DataFrame) -> DataFrame:
    """One row per upload: trimmed file name, declared kind, status ('ok',
    'empty', 'undecodable'), size, and whether the file's format disagrees
    with its declared content type."""
    u = uploads.dropDuplicates(["upload_id"])
    h = pnm_header(F.col("content"))
    declared = (
        F.when(F.col("content_type") == GRAY_TYPE, F.lit("gray"))
        .when(F.col("content_type") == COLOR_TYPE, F.lit("color"))
        .otherwise(F.lit("other"))
    )
    empty = F.col("content").isNull() | (F.octet_length("content") == 0)
    staged = u.select("upload_id", "request_id", "filename", "content_type", "content", h.alias("h"), declared.alias("declared"), empty.alias("_empty"))
    status = F.when(F.col("_empty"), F.lit("empty")).when(~F.col("h.readable"), F.lit("undecodable")).otherwise(F.lit("ok"))
    ok = status == "ok"
    mismatch = ok & (
        ((F.col("h.format") == "P5") & (F.col("declared") == "color"))
        | ((F.col("h.format") == "P6") & (F.col("declared") == "gray"))
    )
    return staged.select(
        "upload_id",
        "request_id",
        _trim(F.col("filename")).alias("filename"),
        "declared",
        status.alias("status"),
        F.when(ok, F.col("h.width")).alias("width"),
        F.when(ok, F.col("h.height")).alias("height"),
        F.coalesce(mismatch, F.lit(False)).alias("format_mismatch"),
    )


def prepare_uploads(uploads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Model input of each upload: whole image in gray, summarised on the
    4x4 grid of mean normalised values. Adds ``width``, ``height``,
    ``features`` and ``error`` ('no_content', 'undecodable' or null)."""
    u = uploads.dropDuplicates(["upload_id"]) if dedupe else uploads
    staged = u.withColumn("_h", pnm_header(F.col("content")))
    empty = F.col("content").isNull() | (F.octet_length("content") == 0)
    error = F.when(empty, F.lit("no_content")).when(~F.col("_h.readable"), F.lit("undecodable"))
    decoded = img.gray_pixels_column(F.col("content"), F.col("_h"))
    feats = img.grid_features(decoded, F.col("_h.width"), F.col("_h.height"))
    return staged.select(
        *[c for c in u.columns if c != "content"],
        F.col("_h.width").alias("width"),
        F.col("_h.height").alias("height"),
        F.when(error.isNull(), feats).alias("features"),
        error.alias("error"),
    )


def prepare_rgb_uploads(uploads: DataFrame, size: int = img.CANVAS) -> DataFrame:
    """Each upload as a colour image of ``size`` by ``size`` pixels: ``image``
    holds all red, then all green, then all blue bytes. Adds each plane's mean
    (0 to 1) and ``error`` ('no_content', 'undecodable' or null)."""
    ship_package(uploads.sparkSession)
    header = pnm_header(F.col("content"))
    empty = F.col("content").isNull() | (F.octet_length("content") == 0)
    staged = (
        uploads.dropDuplicates(["upload_id"])
        .select("upload_id", "content", header.alias("h"), empty.alias("empty"))
        .select(
            "upload_id",
            F.when(F.col("h.readable"), F.col("content")).alias("content"),
            *[f"h.{name}" for name in ("offset", "width", "height", "channels")],
            F.when(F.col("empty"), "no_content").when(~F.col("h.readable"), "undecodable").alias("error"),
        )
    )

    def rendered(row) -> tuple:
        if row.content is None:
            return row.upload_id, None, None, None, None, row.error
        planes = raster.color_planes(row.content, int(row.offset), int(row.width), int(row.height), int(row.channels))
        resized = [raster.resize(plane, size, size) for plane in planes[: int(row.channels)]]
        image = np.stack([resized[min(i, len(resized) - 1)] for i in range(3)])
        return row.upload_id, image.tobytes(), *(image.mean(axis=(1, 2)) / 255.0).tolist(), None

    columns = ["upload_id", "image", "red_mean", "green_mean", "blue_mean", "error"]

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), img.OUTPUT_CHUNK_ROWS):
                rows = frame.iloc[start : start + img.OUTPUT_CHUNK_ROWS].itertuples(index=False)
                yield pd.DataFrame([rendered(row) for row in rows], columns=columns)

    types = [uploads.schema["upload_id"].dataType.simpleString(), "binary", "double", "double", "double", "string"]
    return staged.mapInPandas(render, ", ".join(f"{name} {kind}" for name, kind in zip(columns, types)))
