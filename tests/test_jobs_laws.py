"""Laws of the augmentation, upload and end-to-end jobs."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lmkit.functions import raster
from lmkit.functions.draws import epoch_purpose, uniform_draw
from lmkit.operators import sampling
from lmkit.plans import frames, images, uploads
from lmkit.sources import warehouse


def test_angles_are_uniform_and_bounded(spark):
    ids = spark.range(2000).select(F.format_string("id%05d", "id").alias("sample_id"))
    angles = frames.sample_angles(ids, epochs=5, seed=42)
    stats = angles.agg(F.avg("angle_deg"), F.min("angle_deg"), F.max("angle_deg"), F.count(F.lit(1))).first()
    assert stats[3] == 10000 and abs(stats[0]) < 0.3 and stats[1] >= -10 and stats[2] <= 10
    per = angles.groupBy("sample_id").agg(F.count_distinct("angle_deg").alias("n")).agg(F.min("n")).first()[0]
    assert per == 5


def test_augmented_targets_keep_energy(spark, sf001):
    t = frames.augmented_targets(spark, sf001, epochs=3)
    energy = t.select("sample_id", F.aggregate(F.transform("target", lambda v: v * v), F.lit(0.0), lambda a, b: a + b).alias("e"))
    spread = energy.groupBy("sample_id").agg((F.max("e") - F.min("e")).alias("d")).agg(F.max("d")).first()[0]
    assert spread < 1e-9


def test_prepared_images_follow_their_crops(spark, sf001):
    prepared = images.prepared_samples(spark, sf001, epochs=2)
    rows = prepared.select("sample_id", "split", "epoch", "angle_deg", F.octet_length("image").alias("n"), F.size("target").alias("t")).collect()
    assert all(r["n"] == 224 * 224 and r["t"] == 136 for r in rows)
    assert all(r["angle_deg"] == 0.0 for r in rows if r["split"] == "valid")
    assert {r["epoch"] for r in rows} == {1, 2}
    crops = {r["sample_id"]: r for r in images.crops(spark, sf001).filter(F.col("split") == "valid").collect()}
    valid = prepared.filter(F.col("split") == "valid").filter(F.col("epoch") == 1).collect()
    assert valid
    for r in valid:
        c = crops[r["sample_id"]]
        crop_mean = np.frombuffer(c["crop"], dtype=np.uint8).mean()
        assert abs(np.frombuffer(r["image"], dtype=np.uint8).mean() - crop_mean) <= 2


def test_upload_intake_and_features_match_numpy(spark, sf001):
    raw = {r["upload_id"]: r for r in pq.read_table(f"{sf001}/uploads.parquet").to_pylist()}
    intake = {r["upload_id"]: r for r in uploads.upload_intake(spark, sf001, persist=False).collect()}
    feats = {r["upload_id"]: r for r in uploads.prepare_uploads(spark, sf001).collect()}
    assert set(intake) == set(raw) == set(feats)
    for uid, r in raw.items():
        c = r["content"]
        if not c:
            assert intake[uid]["status"] == "empty" and feats[uid]["error"] == "no_content"
            continue
        parts = c.split(maxsplit=4)
        ok = parts[0] in (b"P5", b"P6") and len(parts) >= 4
        if ok:
            w, h = int(parts[1]), int(parts[2])
            ch = 1 if parts[0] == b"P5" else 3
            off = len(b" ".join(parts[:4])) + 1
            ok = len(c) - off >= w * h * ch
        if not ok:
            assert intake[uid]["status"] == "undecodable" and feats[uid]["error"] == "undecodable"
            continue
        assert intake[uid]["status"] == "ok" and (intake[uid]["width"], intake[uid]["height"]) == (w, h)
        gray = raster.gray_pixels(c, off, w, h, ch)
        np.testing.assert_allclose(feats[uid]["features"], raster.grid_features(gray), atol=1e-12)


def test_shuffle_draw_is_a_fixed_function(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "sample_id string, epoch int")
    u = [r[0] for r in df.select(uniform_draw(epoch_purpose("shuffle", F.col("epoch")), F.col("sample_id"), 42)).collect()]
    assert u[0] != u[1]
    assert sampling.with_epochs(df.select("sample_id").limit(1), 3).count() == 3


def test_sample_readiness_adds_up(spark, sf001):
    from lmkit.plans import images as image_jobs

    rows = image_jobs.sample_readiness(spark, sf001).collect()
    attached = image_jobs.attached(spark, sf001)
    assert sum(r["samples"] for r in rows) == attached.count()
    for split in {r["split"] for r in rows}:
        assert abs(sum(r["share"] for r in rows if r["split"] == split) - 1.0) < 1e-12


def test_checkpoint_leaderboard_uses_checkpoint_mse(spark, sf001):
    from lmkit.plans import scoring as scoring_jobs

    board = scoring_jobs.checkpoint_leaderboard(spark, sf001).collect()
    mse = {r["checkpoint_id"]: r["mse"] for r in scoring_jobs.evaluate_checkpoints(spark, sf001).collect()}
    for r in board:
        if r["checkpoint_id"] is not None:
            assert abs(r["mse"] - mse[r["checkpoint_id"]]) < 1e-12
    for model in {r["model_name"] for r in board}:
        ranked = sorted((r for r in board if r["model_name"] == model), key=lambda r: r["rank"])
        vals = [r["mse"] for r in ranked if r["mse"] is not None]
        assert vals == sorted(vals)


def test_features_are_reused_only_for_the_same_inputs(spark, sf0001):
    from lmkit.plans import images as image_jobs
    from lmkit.sources import warehouse

    def stored():
        folder = warehouse.table_location(spark, sf0001, "crop_features")
        files = spark.read.parquet(*[f"{folder}/*"]).select("_metadata.file_path").distinct().collect()
        return {name for row in files if not (name := row[0].split("/")[-2]).endswith("-complete")}

    first = sorted(r["sample_id"] for r in image_jobs.features(spark, sf0001).collect())
    built = stored()
    assert first == sorted(r["sample_id"] for r in image_jobs.features(spark, sf0001).collect())
    assert stored() == built
    image_jobs.features(spark, sf0001, seed=77).count()
    assert len(stored()) == len(built) + 1
    assert first == sorted(r["sample_id"] for r in image_jobs.features(spark, sf0001, reuse=False).collect())


def test_prediction_records_round_trip_in_every_format(spark, sf001):
    import json

    from lmkit.plans import scoring as scoring_jobs

    outs = {fmt: scoring_jobs.write_predictions(spark, sf001, fmt) for fmt in ("json", "parquet", "csv")}
    keyed = {}
    for fmt, df in outs.items():
        rows = sorted((r["filename"], r["landmarks"], r["error"]) for r in df.collect())
        keyed[fmt] = rows
    assert keyed["json"] == keyed["parquet"] == keyed["csv"]
    ok = [r for r in keyed["json"] if r[2] is None]
    bad = [r for r in keyed["json"] if r[2] is not None]
    assert ok and all(len(json.loads(r[1])) == 68 for r in ok)
    assert all(r[1] is None and r[2] in ("missing", "corrupt") for r in bad)
