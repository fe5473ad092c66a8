"""Memory, repeated work and storage of the stages that handle pixels in Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lmkit.functions import raster
from lmkit.operators import images as img
from lmkit.plans import images
from lmkit.runtime import BATCH_BYTES, ship_package
from lmkit.sources import warehouse


def test_python_workers_get_small_batches_of_large_rows(spark):
    ship_package(spark)
    size = 100_000
    rows = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), size).cast("binary").alias("image"))

    def count(frames):
        for frame in frames:
            yield pd.DataFrame({"n": [len(frame)]})

    batches = [r["n"] for r in rows.mapInPandas(count, "n int").collect()]
    assert sum(batches) == 400 and max(batches) * size <= BATCH_BYTES + 2 * size


def test_a_crop_is_resized_once_for_all_epochs(monkeypatch):
    sizes = []
    resize = raster.resize
    monkeypatch.setattr(raster, "resize", lambda image, *size: sizes.append(image.shape) or resize(image, *size))
    crops = [bytes(range(12)), bytes(range(12, 24))]
    rows = [(c, w, 12 // w, epoch, True, 1.1, 0.9, True, 5.0 * epoch) for c, w in ((crops[0], 3), (crops[1], 3), (crops[1], 4)) for epoch in (1, 2, 3)]
    frame = pd.DataFrame(rows, columns=["crop", "width", "height", "epoch", "jitter", "brightness", "contrast", "brightness_first", "angle_deg"])
    out = pd.concat(img._prepare_chunks(iter([frame]), 32, ["epoch"]))
    assert sizes == [(4, 3), (4, 3), (3, 4)]
    for row, image in zip(frame.itertuples(), out["image"]):
        own = resize(np.frombuffer(row.crop, np.uint8).reshape(row.height, row.width), 32, 32)
        assert image == raster.rotate(raster.jitter(own, 1.1, 0.9, True), row.angle_deg).tobytes()


def test_stored_samples_are_compressed_without_loss(spark, sf0001):
    key = ["sample_id", "epoch"]
    prepared = images.prepare_training_samples(spark, sf0001, epochs=2)
    rendered = images.prepared_samples(spark, sf0001, epochs=2).withColumnRenamed("image", "rendered")
    both = prepared.join(rendered.select(*key, "rendered"), key)
    assert both.where("image = rendered").count() == rendered.count() == prepared.count() > 0
    stored = spark.read.parquet(warehouse.table_location(spark, sf0001, "prepared_samples"))
    assert stored.agg(F.avg(F.octet_length("png"))).first()[0] < 0.4 * img.CANVAS**2


def test_stored_samples_hold_each_picture_once(spark, sf0001):
    prepared = images.prepare_training_samples(spark, sf0001, epochs=3)
    stored = spark.read.parquet(warehouse.table_location(spark, sf0001, "prepared_samples"))
    faces = {r["split"]: r["count"] for r in images.crops(spark, sf0001).groupBy("split").count().collect()}
    kept = {(r["split"], r["epoch"]): r["count"] for r in stored.groupBy("split", "epoch").count().collect()}
    assert kept == {("valid", None): faces["valid"], **{("train", epoch): faces["train"] for epoch in (1, 2, 3)}}
    assert prepared.groupBy("sample_id").agg(F.sort_array(F.collect_list("epoch")).alias("e")).where("e != array(1, 2, 3)").count() == 0
    as_png = prepared.where("split = 'train'").agg(F.sum(F.octet_length(img.to_png(F.col("image"))))).first()[0]
    assert stored.where("split = 'train'").agg(F.sum(F.octet_length("png"))).first()[0] < 0.9 * as_png


def test_faces_are_cut_once_for_all_jobs(spark, sf0001):
    jobs = images.crops(spark, sf0001), images.prepared_samples(spark, sf0001), images._computed_features(spark, sf0001)
    assert all("/face_crops/" in path for job in jobs for path in job.inputFiles())
