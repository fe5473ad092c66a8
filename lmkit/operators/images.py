"""Image operators over binary PGM/PPM content.

Header parsing and readability are built-in expressions
(:mod:`lmkit.functions.pnm`). Pixel arithmetic runs in Arrow-batched pandas
stages that call the NumPy kernels of :mod:`lmkit.functions.raster` per row;
Spark partitions, joins and shuffles the images. Stages that emit 224x224
rasters use ``mapInPandas`` and yield output in bounded chunks, so a Python
worker never holds thousands of full-size images at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.functions import photos, raster
from lmkit.functions.draws import epoch_purpose, uniform_draw
from lmkit.functions.paths import strip_file_scheme
from lmkit.functions.pnm import pnm_header
from lmkit.runtime import ship_package

CANVAS = 224
OUTPUT_CHUNK_ROWS = 64
JITTER_STRENGTH = 0.3  # brightness and contrast factors in [0.7, 1.3]


# --- scalar pandas stages -------------------------------------------------
# Plain functions here; they become pandas UDFs on the driver when an
# operator first uses them (workers only import and call the functions).

_UDFS: dict = {}


def _udf(fn, schema: str):
    key = (fn.__name__, schema)
    if key not in _UDFS:
        _UDFS[key] = F.pandas_udf(fn, schema)
    return _UDFS[key]


def _gray_checksums_rows(content: pd.Series, offset: pd.Series, width: pd.Series, height: pd.Series, channels: pd.Series) -> pd.DataFrame:
    sums, weighted = [], []
    for c, o, w, h, ch in zip(content, offset, width, height, channels):
        if c is None or pd.isna(o):
            sums.append(None)
            weighted.append(None)
            continue
        s, ws = raster.checksums(raster.gray_pixels(c, int(o), int(w), int(h), int(ch)))
        sums.append(s)
        weighted.append(ws)
    return pd.DataFrame({"gray_sum": pd.array(sums, dtype="Int64"), "gray_weighted": pd.array(weighted, dtype="Int64")})


def _gray_bytes_rows(content: pd.Series, offset: pd.Series, width: pd.Series, height: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for c, o, w, h, ch in zip(content, offset, width, height, channels):
        if c is None or pd.isna(o):
            out.append(None)
        else:
            out.append(raster.gray_pixels(c, int(o), int(w), int(h), int(ch)).tobytes())
    return pd.Series(out, dtype=object)


def _tensor_summary_rows(pixels: pd.Series) -> pd.DataFrame:
    n, lo, hi, mean = [], [], [], []
    for p in pixels:
        a = np.frombuffer(p, dtype=np.uint8)
        n.append(a.size)
        if a.size:
            lo.append(a.min() / 127.5 - 1.0)
            hi.append(a.max() / 127.5 - 1.0)
            mean.append(a.astype(np.float64).mean() / 127.5 - 1.0)
        else:
            lo.append(None)
            hi.append(None)
            mean.append(None)
    return pd.DataFrame({"n_values": n, "min_value": lo, "max_value": hi, "mean_value": mean})


def _crop_rows(pixels: pd.Series, img_w: pd.Series, img_h: pd.Series, left: pd.Series, top: pd.Series, width: pd.Series, height: pd.Series) -> pd.DataFrame:
    crops, sums, weighted = [], [], []
    for p, iw, ih, l, t, w, h in zip(pixels, img_w, img_h, left, top, width, height):
        img = np.frombuffer(p, dtype=np.uint8).reshape(int(ih), int(iw))
        c = raster.crop(img, int(l), int(t), int(w), int(h))
        s, ws = raster.checksums(c)
        crops.append(c.tobytes())
        sums.append(s)
        weighted.append(ws)
    return pd.DataFrame({"crop": crops, "crop_sum": sums, "crop_weighted": weighted})


def _grid_features_rows(pixels: pd.Series, width: pd.Series, height: pd.Series) -> pd.Series:
    out = []
    for p, w, h in zip(pixels, width, height):
        if p is None or pd.isna(w):
            out.append(None)
            continue
        img = np.frombuffer(p, dtype=np.uint8).reshape(int(h), int(w))
        out.append(raster.grid_features(img))
    return pd.Series(out, dtype=object)


# --- table operators -------------------------------------------------------

def image_headers(image_files: DataFrame) -> DataFrame:
    """``image_path`` (without 'file:'), ``bytes`` and the parsed header
    columns of each file. Content is read but not carried further."""
    return image_files.select(
        strip_file_scheme(F.col("path")).alias("image_path"),
        F.col("length").alias("bytes"),
        pnm_header(F.col("content")).alias("h"),
    ).select("image_path", "bytes", "h.*")


def image_inventory(image_files: DataFrame) -> DataFrame:
    """Format, size, readability and pixel checksums of every file."""
    ship_package(image_files.sparkSession)
    staged = image_files.select(
        strip_file_scheme(F.col("path")).alias("image_path"),
        F.col("length").alias("bytes"),
        F.col("content"),
        pnm_header(F.col("content")).alias("h"),
    )
    sums = _udf(_gray_checksums_rows, "gray_sum bigint, gray_weighted bigint")(
        F.when(F.col("h.readable"), F.col("content")), F.col("h.offset"), F.col("h.width"), F.col("h.height"), F.col("h.channels")
    )
    return staged.select(
        "image_path",
        "bytes",
        F.col("h.readable").alias("readable"),
        F.col("h.format").alias("format"),
        F.col("h.width").alias("width"),
        F.col("h.height").alias("height"),
        F.col("h.channels").alias("channels"),
        sums.alias("s"),
    ).select("image_path", "bytes", "readable", "format", "width", "height", "channels", "s.gray_sum", "s.gray_weighted")


def decode_gray_images(image_files: DataFrame) -> DataFrame:
    """Readable images decoded to 8-bit gray: ``image_path``, ``width``,
    ``height``, ``pixels`` (row-major bytes). Unreadable files are left out;
    the filter runs before any pixel work."""
    ship_package(image_files.sparkSession)
    staged = image_files.select(
        strip_file_scheme(F.col("path")).alias("image_path"), "content", pnm_header(F.col("content")).alias("h")
    ).filter(F.col("h.readable"))
    pixels = _udf(_gray_bytes_rows, "binary")(F.col("content"), F.col("h.offset"), F.col("h.width"), F.col("h.height"), F.col("h.channels"))
    return staged.select(
        "image_path", F.col("h.width").alias("width"), F.col("h.height").alias("height"), pixels.alias("pixels")
    )


def image_tensors(decoded: DataFrame) -> DataFrame:
    """Per image, the count, min, max and mean of ``(p / 255 - 0.5) / 0.5``."""
    ship_package(decoded.sparkSession)
    return decoded.select("image_path", _udf(_tensor_summary_rows, "n_values bigint, min_value double, max_value double, mean_value double")(F.col("pixels")).alias("t")).select("image_path", "t.*")


def attach_images(samples: DataFrame, headers: DataFrame) -> DataFrame:
    """Match each sample to its image by exact path: ``status`` is 'missing'
    without a file, 'corrupt' when unreadable, else 'ok' with the size."""
    h = headers.select(
        "image_path", F.col("readable").alias("_readable"), F.col("width").alias("_w"), F.col("height").alias("_h")
    )
    joined = samples.join(h, "image_path", "left")
    status = (
        F.when(F.col("_readable").isNull(), F.lit("missing"))
        .when(~F.col("_readable"), F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return joined.withColumn("status", status).withColumn("img_width", F.when(ok, F.col("_w"))).withColumn(
        "img_height", F.when(ok, F.col("_h"))
    ).drop("_readable", "_w", "_h")


def box_overhang(attached: DataFrame) -> DataFrame:
    """Samples (status 'ok') whose box leaves the image, with the overhang on
    each side and how many landmarks fall outside the image."""
    ok = attached.filter(F.col("status") == "ok")
    l, t, w, h = F.col("left"), F.col("top"), F.col("width"), F.col("height")
    iw, ih = F.col("img_width"), F.col("img_height")
    zero = F.lit(0)
    outside = F.size(
        F.filter(
            "landmarks",
            lambda p: (p[0] < 0) | (p[1] < 0) | (p[0] >= iw) | (p[1] >= ih),
        )
    )
    out = ok.select(
        "sample_id",
        F.greatest(zero, -l).alias("over_left"),
        F.greatest(zero, -t).alias("over_top"),
        F.greatest(zero, l + w - iw).alias("over_right"),
        F.greatest(zero, t + h - ih).alias("over_bottom"),
        outside.cast("int").alias("outside_points"),
    )
    return out.filter(
        (F.col("over_left") > 0) | (F.col("over_top") > 0) | (F.col("over_right") > 0) | (F.col("over_bottom") > 0)
    )


def crop_faces(samples: DataFrame, decoded: DataFrame) -> DataFrame:
    """Cut each sample's box out of its decoded image (black outside).
    ``samples`` holds readable samples with box columns and ``image_path``."""
    ship_package(samples.sparkSession)
    joined = samples.join(
        decoded.select("image_path", F.col("width").alias("_iw"), F.col("height").alias("_ih"), "pixels"), "image_path"
    )
    c = _udf(_crop_rows, "crop binary, crop_sum bigint, crop_weighted bigint")(F.col("pixels"), F.col("_iw"), F.col("_ih"), F.col("left"), F.col("top"), F.col("width"), F.col("height"))
    cols = [x for x in samples.columns]
    return joined.select(*cols, c.alias("c")).select(*cols, "c.crop", "c.crop_sum", "c.crop_weighted")


def grid_features(pixels: Column, width: Column, height: Column) -> Column:
    """16 mean normalised values on a 4x4 grid over an image column."""
    ship_package(SparkSession.active())
    return _udf(_grid_features_rows, "array<double>")(pixels, width, height)


def jitter_factors(key: Column, epoch: Column, seed: int = 42, strength: float = JITTER_STRENGTH) -> Column:
    """Seeded brightness and contrast factors in [1 - s, 1 + s] and their
    order, per sample and epoch."""
    b = uniform_draw(epoch_purpose("brightness", epoch), key, seed)
    c = uniform_draw(epoch_purpose("contrast", epoch), key, seed)
    o = uniform_draw(epoch_purpose("jitter-order", epoch), key, seed)
    lo = 1.0 - strength
    return F.struct(
        (F.lit(lo) + b * (2 * strength)).alias("brightness"),
        (F.lit(lo) + c * (2 * strength)).alias("contrast"),
        (o < 0.5).alias("brightness_first"),
    )


def _prepare_chunks(it: Iterator[pd.DataFrame], resize_to: int, keep: list[str]) -> Iterator[pd.DataFrame]:
    """crop -> resize -> jitter -> rotate for each row; yields bounded chunks.
    A crop that follows itself, as one epoch follows another, is resized once."""
    last, resized = None, None
    for pdf in it:
        for start in range(0, len(pdf), OUTPUT_CHUNK_ROWS):
            part = pdf.iloc[start : start + OUTPUT_CHUNK_ROWS]
            images = []
            for r in part.itertuples(index=False):
                if last != (r.crop, r.width, r.height):
                    last = r.crop, r.width, r.height
                    img = np.frombuffer(r.crop, dtype=np.uint8).reshape(int(r.height), int(r.width))
                    resized = raster.resize(img, resize_to, resize_to)
                img = resized
                if bool(r.jitter):
                    img = raster.jitter(img, float(r.brightness), float(r.contrast), bool(r.brightness_first))
                if r.angle_deg:
                    img = raster.rotate(img, float(r.angle_deg))
                images.append(img.tobytes())
            out = part[keep].copy()
            out["image"] = images
            yield out


def spread_crops(crops: DataFrame) -> DataFrame:
    """Deal crops evenly over the configured shuffle partitions. Rendering costs
    far more CPU than its input bytes suggest, so adaptive coalescing would pack
    it into a few tasks. Done before rows are copied per epoch, it moves each
    crop once."""
    return crops.repartition(int(crops.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def render_samples(crops: DataFrame, keep: list[str], resize_to: int = CANVAS) -> DataFrame:
    """Render model inputs from crops. ``crops`` needs ``crop``, ``width``,
    ``height``, ``jitter`` (bool), ``brightness``, ``contrast``,
    ``brightness_first`` and ``angle_deg``, and comes from :func:`spread_crops`;
    output is ``keep`` plus ``image`` (``resize_to`` squared bytes)."""
    ship_package(crops.sparkSession)
    schema_fields = [crops.schema[c].simpleString() for c in keep]
    schema = ", ".join(schema_fields + ["image binary"])
    needed = list(dict.fromkeys(keep + ["crop", "width", "height", "jitter", "brightness", "contrast", "brightness_first", "angle_deg"]))

    def run(it):
        return _prepare_chunks(it, resize_to, keep)

    return crops.select(*needed).mapInPandas(run, schema)


def _png_rows(images: pd.Series) -> pd.Series:
    return pd.Series([photos.encode_png(np.frombuffer(i, np.uint8).reshape(CANVAS, CANVAS)) for i in images], dtype=object)


def _difference_png_rows(images: pd.Series) -> pd.Series:
    out = []
    for i in images:
        pixels = np.frombuffer(i, np.uint8).reshape(CANVAS, CANVAS)
        out.append(photos.encode_png(np.diff(pixels, axis=1, prepend=np.uint8(0)), zlib.Z_HUFFMAN_ONLY))
    return pd.Series(out, dtype=object)


def _difference_pixel_rows(pictures: pd.Series) -> pd.Series:
    return pd.Series([np.cumsum(photos.decode_photo(p), axis=1, dtype=np.uint8).tobytes() for p in pictures], dtype=object)


def to_png(images: Column) -> Column:
    """Rendered model inputs as gray PNG pictures, without loss."""
    ship_package(SparkSession.active())
    return _udf(_png_rows, "binary")(images)


def to_difference_png(images: Column) -> Column:
    """Rendered model inputs as PNG pictures of each pixel's difference from its
    left neighbour (modulo 256), without loss. PNG itself takes differences from
    the line above; both together leave little but noise, a fifth less to store."""
    ship_package(SparkSession.active())
    return _udf(_difference_png_rows, "binary")(images)


def from_difference_png(pictures: Column) -> Column:
    """The pixels of :func:`to_difference_png` pictures."""
    ship_package(SparkSession.active())
    return _udf(_difference_pixel_rows, "binary")(pictures)


def _mean_pixel_rows(pixels: pd.Series) -> pd.Series:
    return pd.Series([float(np.frombuffer(p, dtype=np.uint8).mean()) if p else None for p in pixels])


def mean_pixel(pixels: Column) -> Column:
    """Mean gray level of a raster column."""
    ship_package(SparkSession.active())
    return _udf(_mean_pixel_rows, "double")(pixels)


def gray_pixels_column(content: Column, header: Column) -> Column:
    """Gray raster bytes of readable content (null otherwise), from a
    :func:`lmkit.functions.pnm.pnm_header` struct."""
    ship_package(SparkSession.active())
    return _udf(_gray_bytes_rows, "binary")(
        F.when(header["readable"], content), header["offset"], header["width"], header["height"], header["channels"]
    )


def _pixel_sum_rows(pixels: pd.Series) -> pd.Series:
    return pd.Series(
        [None if p is None else int(np.frombuffer(p, dtype=np.uint8).astype(np.int64).sum()) for p in pixels],
        dtype="Int64",
    )


def pixel_sum(pixels: Column) -> Column:
    """Sum of the bytes of a raster column (null stays null)."""
    ship_package(SparkSession.active())
    return _udf(_pixel_sum_rows, "bigint")(pixels)
