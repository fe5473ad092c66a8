"""Landmark geometry and image kernels on small hand-made cases."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lmkit.functions import geometry as geo
from lmkit.functions import raster
from lmkit.operators import images as img


def test_frames_for_a_known_box(spark):
    df = spark.createDataFrame(
        [([[60.0, 120.0], [35.0, 170.0], [110.0, 120.0]], 10, 20, 100, 200)],
        "pts array<array<double>>, left int, top int, width int, height int",
    )
    unit = geo.unit_landmarks("pts", "left", "top", "width", "height")
    row = df.select(
        geo.center_landmarks(unit).alias("c"),
        geo.center_landmarks(geo.rotate_landmarks(unit, F.lit(10.0))).alias("r"),
        geo.to_canvas(geo.center_landmarks(geo.rotate_landmarks(unit, F.lit(10.0)))).alias("k"),
    ).first()
    assert row["c"] == [[0.0, 0.0], [-0.25, 0.25], [0.5, 0.0]]
    np.testing.assert_allclose(row["r"], [[0, 0], [-0.202790, 0.289614], [0.492404, -0.086824]], atol=1e-6)
    np.testing.assert_allclose(row["k"], [[112, 112], [66.5751, 176.8735], [222.2985, 92.5514]], atol=1e-4)


def test_rotation_keeps_distance_and_zero_is_identity(spark):
    df = spark.createDataFrame([([[0.25, 0.75], [0.9, 0.1]],)], "p array<array<double>>")
    r = df.select(geo.rotate_landmarks("p", F.lit(10.0)).alias("a"), geo.rotate_landmarks("p", F.lit(0.0)).alias("z")).first()
    np.testing.assert_allclose(r["a"][0], [0.297210, 0.789614], atol=1e-6)
    assert r["z"] == [[0.25, 0.75], [0.9, 0.1]]
    d0 = np.hypot(np.array([[0.25, 0.75], [0.9, 0.1]]) - 0.5, 0).sum()
    assert d0 > 0
    for a, b in zip(r["a"], [[0.25, 0.75], [0.9, 0.1]]):
        assert abs(np.hypot(a[0] - 0.5, a[1] - 0.5) - np.hypot(b[0] - 0.5, b[1] - 0.5)) < 1e-12


def test_flatten_roundtrip(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0]],)], "p array<array<double>>")
    r = df.select(geo.flatten_landmarks("p").alias("f")).select("f", geo.unflatten_landmarks("f").alias("u")).first()
    assert r["f"] == [1.0, 2.0, 3.0, 4.0] and r["u"] == [[1.0, 2.0], [3.0, 4.0]]


def _pgm(w, h, pixels, magic=b"P5"):
    return magic + f"\n{w} {h}\n255\n".encode() + bytes(pixels)


def _gray_of(content):
    head = content[:2]
    parts = content.split(maxsplit=4)
    w, h = int(parts[1]), int(parts[2])
    # Header length: magic, three fields with single separators as written here.
    off = len(b" ".join(parts[:4])) + 1
    c = 1 if head == b"P5" else 3
    raw = np.frombuffer(content, dtype=np.uint8, count=w * h * c, offset=off)
    if c == 1:
        return raw.reshape(h, w)
    rgb = raw.reshape(h, w, 3).astype(np.int64)
    return ((299 * rgb[..., 0] + 587 * rgb[..., 1] + 114 * rgb[..., 2] + 500) // 1000).astype(np.uint8).reshape(h, w)


def test_inventory_rules(spark):
    # Made-up file contents: valid gray and colour images, a truncated file,
    # an HTML page, an empty file, and a header with tabs and extra bytes.
    files = [
        ("file:/d/a.pgm", _pgm(2, 2, [0, 255, 10, 20])),
        ("file:/d/b.ppm", _pgm(1, 2, [255, 0, 0, 0, 0, 255], b"P6")),
        ("file:/d/c.pgm", _pgm(3, 3, [1, 2, 3])),
        ("file:/d/d.pgm", b"<html>moved</html>"),
        ("file:/d/e.pgm", b""),
        ("file:/d/f.pgm", b"P5\t2\n\n1 255\n" + bytes([7, 9, 99])),
    ]
    df = spark.createDataFrame([(p, len(c), c) for p, c in files], "path string, length bigint, content binary")
    got = {r["image_path"]: r for r in img.image_inventory(df).collect()}
    a = got["/d/a.pgm"]
    assert (a["readable"], a["format"], a["width"], a["height"], a["channels"]) == (True, "P5", 2, 2, 1)
    assert a["gray_sum"] == 285 and a["gray_weighted"] == 1 * 0 + 2 * 255 + 3 * 10 + 4 * 20
    b = got["/d/b.ppm"]
    assert b["gray_sum"] == (299 * 255 + 500) // 1000 + (114 * 255 + 500) // 1000
    for p in ("/d/c.pgm", "/d/d.pgm", "/d/e.pgm"):
        assert got[p]["readable"] is False and got[p]["format"] is None and got[p]["gray_sum"] is None
    f = got["/d/f.pgm"]
    assert f["readable"] and (f["width"], f["height"]) == (2, 1) and f["gray_sum"] == 16


def test_inventory_matches_numpy_on_tables(spark, sf001):
    rows = pq.read_table(f"{sf001}/image_files.parquet").to_pylist()
    got = {r["image_path"]: r for r in img.image_inventory(spark.read.parquet(f"{sf001}/image_files.parquet")).collect()}
    checked = 0
    for r in rows:
        g = got[r["path"][len("file:"):]]
        c = r["content"]
        if g["readable"]:
            gray = _gray_of(c)
            s, ws = raster.checksums(gray)
            assert (g["gray_sum"], g["gray_weighted"]) == (s, ws)
            checked += 1
    assert checked > 0


def test_crop_pads_with_black_and_grid_features():
    im = np.arange(12, dtype=np.uint8).reshape(3, 4)
    c = raster.crop(im, -1, 1, 3, 3)
    assert c.tolist() == [[0, 4, 5], [0, 8, 9], [0, 0, 0]]
    white = np.full((8, 8), 255, dtype=np.uint8)
    assert raster.grid_features(white) == [1.0] * 16
    black = np.zeros((4, 4), dtype=np.uint8)
    assert raster.grid_features(black) == [-1.0] * 16
    tiny = np.zeros((2, 2), dtype=np.uint8)
    feats = raster.grid_features(tiny)
    assert sum(v is None for v in feats) == 12


def test_resize_keeps_mean_and_rotation_moves_a_spot():
    rng = np.random.default_rng(0)
    im = rng.integers(0, 256, (37, 53)).astype(np.uint8)
    out = raster.resize(im)
    assert out.shape == (224, 224)
    assert abs(out.mean() - im.mean()) < 2
    spot = np.zeros((224, 224), dtype=np.uint8)
    spot[112, 168] = 255  # right of centre: (a, b) = (56, 0) in pixels
    rot = raster.rotate(spot, 10.0)
    r, c = np.unravel_index(np.argmax(rot), rot.shape)
    a, b = 56.0, 0.0
    t = np.radians(10.0)
    exp_c = 112 + a * np.cos(t) + b * np.sin(t)
    exp_r = 112 - a * np.sin(t) + b * np.cos(t)
    assert abs(c - exp_c) <= 1 and abs(r - exp_r) <= 1


def test_jitter_stays_in_range():
    im = np.array([[0, 128, 255]], dtype=np.uint8)
    out = raster.jitter(im, 1.3, 0.7, True)
    assert out.min() >= 0 and out.max() <= 255
    same = raster.jitter(im, 1.0, 1.0, False)
    assert same.tolist() == im.tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crop_checksums_match_numpy(spark, data_root, folder):
    from lmkit.plans import images as jobs

    tables = f"{data_root}/{folder}"
    decoded = {r["image_path"]: r for r in jobs.decoded_images(spark, tables).collect()}
    crops = jobs.crops(spark, tables).collect()
    assert crops
    for r in crops:
        d = decoded[r["image_path"]]
        im = np.frombuffer(d["pixels"], dtype=np.uint8).reshape(d["height"], d["width"])
        c = raster.crop(im, r["left"], r["top"], r["width"], r["height"])
        assert raster.checksums(c) == (r["crop_sum"], r["crop_weighted"])


def test_inventory_matches_numpy_on_odd_tables(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/image_files.parquet").to_pylist()
    got = {r["image_path"]: r for r in img.image_inventory(spark.read.parquet(f"{odd_dir}/image_files.parquet")).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["path"][len("file:"):]]
        if g["readable"]:
            assert (g["gray_sum"], g["gray_weighted"]) == raster.checksums(_gray_of(r["content"]))
        else:
            assert g["gray_sum"] is None and g["width"] is None
