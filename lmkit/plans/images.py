"""Image jobs: inventory and decoding of the image folder, matching samples
to images, face crops and their features, and model-ready samples per epoch.

The decoded images and crop features are written once to the warehouse
(``persist=True``) so scoring and training reuse them instead of decoding
again; augmentation is the only per-epoch pixel work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.functions import geometry as geo
from lmkit.operators import images as img
from lmkit.operators import sampling
from lmkit.plans.annotations import annotations, splits
from lmkit.plans.frames import angle_draw
from lmkit.sources import warehouse
from lmkit.sources.tables import load

BOX = ["left", "top", "width", "height"]
FEATURE_INPUTS = ("annotation_xml", "landmark_sets", "image_files")


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "image_files")


def image_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format, size, readability and gray checksums of every image file."""
    return img.image_inventory(image_files(spark, tables_dir))


def decoded_images(spark: SparkSession, tables_dir: str, reuse: bool = True) -> DataFrame:
    """Readable images as gray pixels; with ``reuse`` the persisted
    ``decoded_images`` table built from the same image files is read."""
    if not reuse:
        return img.decode_gray_images(image_files(spark, tables_dir))
    return warehouse.reuse_or_build(
        spark, tables_dir, "decoded_images", ("image_files",), lambda: img.decode_gray_images(image_files(spark, tables_dir))
    )


def headers(spark: SparkSession, tables_dir: str, reuse: bool = True) -> DataFrame:
    """Path, size and parsed header of every image file; with ``reuse`` the
    persisted ``image_headers`` table built from the same files is read, so
    matching samples to images does not rescan image content."""
    if not reuse:
        return img.image_headers(image_files(spark, tables_dir))
    return warehouse.reuse_or_build(
        spark, tables_dir, "image_headers", ("image_files",), lambda: img.image_headers(image_files(spark, tables_dir))
    )


def decode_gray_images(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """Every readable image as 8-bit gray pixels, written to the
    ``decoded_images`` table for reuse by later jobs."""
    return decoded_images(spark, tables_dir, reuse=persist)


def image_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised pixel values in [-1, 1] summarised per image."""
    return img.image_tensors(decoded_images(spark, tables_dir))


def attached(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Split annotations with their image status and size."""
    return img.attach_images(splits(spark, tables_dir, seed), headers(spark, tables_dir))


def attach_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's image status: 'ok', 'missing' or 'corrupt'."""
    out = img.attach_images(annotations(spark, tables_dir), headers(spark, tables_dir))
    return out.select("sample_id", "image_path", "status", "img_width", "img_height")


def box_overhang_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose face box extends past their image."""
    return img.box_overhang(img.attach_images(annotations(spark, tables_dir), headers(spark, tables_dir)))


def readable_samples(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return attached(spark, tables_dir, seed).filter(F.col("status") == "ok")


def crops(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Readable samples with their face crop. They are cut once per input and
    kept in ``face_crops``, so whole images meet their samples in one shuffle
    for all jobs that render, score or summarise faces."""
    return warehouse.reuse_or_build(
        spark,
        tables_dir,
        "face_crops",
        FEATURE_INPUTS,
        lambda: img.crop_faces(readable_samples(spark, tables_dir, seed), decoded_images(spark, tables_dir, reuse=False)),
        f"seed={seed}",
    )


def crop_faces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable sample's face box cut from its gray image."""
    return crops(spark, tables_dir).select("sample_id", "width", "height", "crop", "crop_sum", "crop_weighted")


def input_signature(spark: SparkSession, tables_dir: str, names=FEATURE_INPUTS, extra: str = "") -> str:
    return warehouse.input_signature(spark, tables_dir, names, extra)


def features(spark: SparkSession, tables_dir: str, seed: int = 42, reuse: bool = True) -> DataFrame:
    """Readable samples with ``image_path``, ``split``, ``features`` (4x4
    grid) and the unrotated centred ``target``.

    With ``reuse`` the persisted ``crop_features`` table is read when it was
    built from the same input files and seed; otherwise the features are
    computed (XML parse, image decode and crop) and written for later jobs,
    so the pixel pipeline runs once per input rather than once per job."""
    if not reuse:
        return _computed_features(spark, tables_dir, seed)
    return warehouse.reuse_or_build(
        spark, tables_dir, "crop_features", FEATURE_INPUTS, lambda: _computed_features(spark, tables_dir, seed), f"seed={seed}"
    )


def _computed_features(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    c = crops(spark, tables_dir, seed)
    return c.select(
        "sample_id",
        "image_path",
        "split",
        img.grid_features(F.col("crop"), F.col("width"), F.col("height")).alias("features"),
        centred_target_from_box().alias("target"),
    )


def centred_target_from_box():
    return geo.flatten_landmarks(
        geo.center_landmarks(geo.unit_landmarks("landmarks", "left", "top", "width", "height"))
    )


def crop_features(spark: SparkSession, tables_dir: str, persist: bool = True, seed: int = 42) -> DataFrame:
    """4x4 grid of mean normalised gray values per face crop, written to the
    ``crop_features`` table (with the input signature) for scoring and
    training to reuse."""
    if persist:
        f = features(spark, tables_dir, seed, reuse=True)
    else:
        f = _computed_features(spark, tables_dir, seed)
    return f.select("sample_id", "features")


def _render_input(c: DataFrame, epochs: int, seed: int, augment_splits=("train",), jitter: bool = True, rotate: bool = True) -> DataFrame:
    rows = sampling.with_epochs(img.spread_crops(c), epochs)
    aug = F.col("split").isin(list(augment_splits)) if augment_splits else F.lit(False)
    factors = img.jitter_factors(F.col("sample_id"), F.col("epoch"), seed)
    angle = F.when(aug, angle_draw(F.col("sample_id"), F.col("epoch"), seed)).otherwise(F.lit(0.0)) if rotate else F.lit(0.0)
    return rows.select(
        "*",
        (aug & F.lit(jitter)).alias("jitter"),
        factors["brightness"].alias("brightness"),
        factors["contrast"].alias("contrast"),
        factors["brightness_first"].alias("brightness_first"),
        angle.alias("angle_deg"),
    )


def prepared_samples(spark: SparkSession, tables_dir: str, epochs: int = 5, seed: int = 42, augment_splits=("train",)) -> DataFrame:
    """Rendered samples per epoch. Augmented splits are rendered per epoch
    with their own jitter and angle; the others are rendered once and
    repeated for every epoch, since their image and target do not change."""
    return _for_every_epoch(_distinct_samples(spark, tables_dir, epochs, seed, augment_splits), epochs)


def _for_every_epoch(samples: DataFrame, epochs: int) -> DataFrame:
    """``samples`` with those of a null ``epoch`` repeated for each epoch."""
    each = F.when(F.col("epoch").isNull(), F.sequence(F.lit(1), F.lit(epochs))).otherwise(F.array("epoch"))
    return samples.withColumn("epoch", F.explode(each))


def _distinct_samples(spark: SparkSession, tables_dir: str, epochs: int, seed: int, augment_splits) -> DataFrame:
    """Rendered samples, each picture once: ``epoch`` is null where it serves every epoch."""
    c = crops(spark, tables_dir, seed)
    unit = geo.unit_landmarks("landmarks", "left", "top", "width", "height")
    keep = ["sample_id", "split", "epoch", "angle_deg", "target"]
    aug = c.filter(F.col("split").isin(list(augment_splits))) if augment_splits else c.limit(0)
    staged = _render_input(aug, epochs, seed, augment_splits).withColumn(
        "target", geo.flatten_landmarks(geo.center_landmarks(geo.rotate_landmarks(unit, "angle_deg")))
    ).withColumn("epoch", F.col("epoch").cast("int"))
    rendered = img.render_samples(staged, keep)
    plain = c.filter(~F.col("split").isin(list(augment_splits))) if augment_splits else c
    once = img.spread_crops(plain).select(
        "*",
        F.lit(False).alias("jitter"),
        F.lit(1.0).alias("brightness"),
        F.lit(1.0).alias("contrast"),
        F.lit(True).alias("brightness_first"),
        F.lit(0.0).alias("angle_deg"),
        geo.flatten_landmarks(geo.center_landmarks(unit)).alias("target"),
    )
    plain_rendered = img.render_samples(once, ["sample_id", "split", "angle_deg", "target"])
    return rendered.unionByName(plain_rendered.withColumn("epoch", F.lit(None).cast("int")).select(*keep, "image"))


def _as_pictures(rendered: DataFrame) -> DataFrame:
    """``rendered`` with its ``image`` pixels as gray PNG pictures in ``png``."""
    return rendered.withColumn("png", img.to_png(F.col("image"))).drop("image")


def prepare_training_samples(
    spark: SparkSession, tables_dir: str, epochs: int = 5, seed: int = 42, persist: bool = True
) -> DataFrame:
    """Model-ready samples per epoch: crop resized to 224x224, jittered and
    rotated for training, with the matching rotated centred target. Written
    to ``prepared_samples`` partitioned by split, where a null ``epoch`` stands
    for every epoch and ``png`` holds the image without loss, as a PNG picture
    of its differences (:func:`lmkit.operators.images.to_difference_png`);
    samples dropped for a missing or corrupt image go to ``dropped_samples``."""
    prepared = _distinct_samples(spark, tables_dir, epochs, seed, ("train",))
    if persist:
        dropped = attached(spark, tables_dir, seed).filter(F.col("status") != "ok").select(
            "sample_id", "image_path", "split", "status"
        )
        warehouse.overwrite(dropped, warehouse.table_location(spark, tables_dir, "dropped_samples"))
        path = warehouse.table_location(spark, tables_dir, "prepared_samples")
        pictures = prepared.withColumn("png", img.to_difference_png(F.col("image"))).drop("image")
        stored = warehouse.overwrite(pictures, path, partition_by=["split"])
        prepared = stored.withColumn("image", img.from_difference_png(F.col("png")))
    return _for_every_epoch(prepared, epochs).select("sample_id", "split", "epoch", "angle_deg", "target", "image")


def resize_crops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Face crops resized to 224x224 (aspect ratio ignored, bilinear with
    antialiasing), with the mean gray level before and after."""
    c = crops(spark, tables_dir)
    staged = img.spread_crops(c).select(
        "sample_id", "crop", "width", "height",
        F.lit(False).alias("jitter"), F.lit(1.0).alias("brightness"), F.lit(1.0).alias("contrast"),
        F.lit(True).alias("brightness_first"), F.lit(0.0).alias("angle_deg"),
        img.mean_pixel(F.col("crop")).alias("crop_mean"),
    )
    out = img.render_samples(staged, ["sample_id", "width", "height", "crop_mean"])
    return out.select(
        "sample_id",
        F.col("width").alias("crop_width"),
        F.col("height").alias("crop_height"),
        "image",
        "crop_mean",
        img.mean_pixel(F.col("image")).alias("image_mean"),
    )


def jitter_images(spark: SparkSession, tables_dir: str, epochs: int = 5, seed: int = 42) -> DataFrame:
    """Training crops (224x224) with seeded brightness and contrast jitter
    per epoch, factors in [0.7, 1.3] applied in a seeded order, as gray PNG
    pictures (``png``) like those of :func:`rotate_images`."""
    c = crops(spark, tables_dir, seed).filter(F.col("split") == "train")
    staged = _render_input(c, epochs, seed, ("train",), jitter=True, rotate=False).withColumn(
        "epoch", F.col("epoch").cast("int")
    )
    out = img.render_samples(staged, ["sample_id", "epoch", "brightness", "contrast", "brightness_first"])
    return _as_pictures(out.withColumn("image_mean", img.mean_pixel(F.col("image"))))


def rotate_images(spark: SparkSession, tables_dir: str, epochs: int = 5, seed: int = 42) -> DataFrame:
    """Training crops (224x224) rotated by their drawn angle per epoch,
    about the centre, black fill; the angle matches augmented targets. ``png``
    holds them as gray PNG pictures, without loss: every epoch has pictures of
    its own, and as plain pixels they take some three times the room."""
    c = crops(spark, tables_dir, seed).filter(F.col("split") == "train")
    staged = _render_input(c, epochs, seed, ("train",), jitter=False, rotate=True).withColumn(
        "epoch", F.col("epoch").cast("int")
    )
    return _as_pictures(img.render_samples(staged, ["sample_id", "epoch", "angle_deg"]))


def shuffle_batches(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 5, shards: int = 1) -> DataFrame:
    """Per split and epoch, a fresh seeded order of readable samples cut
    into batches of 64 (train) or 8 (valid)."""
    ok = readable_samples(spark, tables_dir, seed).select("sample_id", "split")
    out = sampling.shuffle_batches(ok, epochs, seed, shards)
    cols = ["sample_id", "split", F.col("epoch").cast("int").alias("epoch"), "position", "batch"]
    if shards > 1:
        cols.append("shard")
    return out.select(*cols)


def sample_batch(spark: SparkSession, tables_dir: str, split: str = "valid", k: int = 8, seed: int = 42, draw: int = 0) -> DataFrame:
    """One random batch of readable samples from a split."""
    ok = readable_samples(spark, tables_dir, seed).filter(F.col("split") == split)
    return sampling.sample_batch(ok, k, seed, draw)


def substitute_unreadable(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each sample, or for an unreadable one the next readable sample of its
    split in sample_id order, wrapping around."""
    a = attached(spark, tables_dir, seed).select("sample_id", "split", (F.col("status") == "ok").alias("_ok"))
    out = sampling.substitute_forward(a, ["split"], "sample_id", "_ok", "used_sample_id")
    return out.select("sample_id", "split", "used_sample_id")


def batch_shapes(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 5) -> DataFrame:
    """Rows, image sizes and target lengths of every prepared batch."""
    prepared = prepared_samples(spark, tables_dir, epochs, seed).select(
        "sample_id", "epoch", F.octet_length("image").alias("_bytes"), F.size("target").alias("_len")
    )
    batches = shuffle_batches(spark, tables_dir, seed, epochs)
    joined = batches.join(prepared, ["sample_id", "epoch"])
    return joined.groupBy("split", "epoch", "batch").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.min("_bytes").cast("int").alias("image_bytes_min"),
        F.max("_bytes").cast("int").alias("image_bytes_max"),
        F.min("_len").cast("int").alias("target_len_min"),
        F.max("_len").cast("int").alias("target_len_max"),
    )


def sample_readiness(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Per split and image status ('ok', 'missing', 'corrupt'): samples and
    their share of the split, so a training run can be judged ready before
    any pixel work starts."""
    a = attached(spark, tables_dir, seed)
    counted = a.groupBy("split", "status").agg(F.count(F.lit(1)).alias("samples"))
    totals = counted.groupBy("split").agg(F.sum("samples").alias("_total"))
    return counted.join(totals, "split").select(
        "split", "status", "samples", (F.col("samples") / F.col("_total")).alias("share")
    )
