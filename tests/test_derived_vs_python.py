"""Derived landmark and scoring tables against plain Python over the same rows."""

from __future__ import annotations

import math

import numpy as np

from lmkit.plans import annotations as ann_jobs
from lmkit.plans import frames, images, scoring


def _unit(r):
    return [((x - r["left"]) / r["width"], (y - r["top"]) / r["height"]) for x, y in r["landmarks"]]


def test_mean_shape_and_spread(spark, sf001):
    rows = ann_jobs.splits(spark, sf001).collect()
    shape = {(r["split"], r["point"]): r for r in frames.landmark_mean_shape(spark, sf001).collect()}
    for split in ("train", "valid"):
        pts = np.array([_unit(r) for r in rows if r["split"] == split])
        for j in (0, 33, 67):
            g = shape[(split, j)]
            assert g["samples"] == len(pts)
            assert math.isclose(g["mean_x"], pts[:, j, 0].mean(), abs_tol=1e-12)
            assert math.isclose(g["mean_y"], pts[:, j, 1].mean(), abs_tol=1e-12)
    allp = np.array([_unit(r) for r in rows])
    spread = {r["point"]: r for r in frames.landmark_point_spread(spark, sf001).collect()}
    for j in (0, 30, 67):
        g = spread[j]
        assert math.isclose(g["std_x"], allp[:, j, 0].std(), abs_tol=1e-12)
        out = ((allp[:, j, 0] < 0) | (allp[:, j, 0] > 1) | (allp[:, j, 1] < 0) | (allp[:, j, 1] > 1)).sum()
        assert g["outside"] == out


def test_substitution_on_real_samples(spark, sf001):
    a = images.attached(spark, sf001).collect()
    got = {r["sample_id"]: r["used_sample_id"] for r in images.substitute_unreadable(spark, sf001).collect()}
    assert len(got) == len(a)
    for split in ("train", "valid"):
        ids = sorted((r["sample_id"], r["status"] == "ok") for r in a if r["split"] == split)
        order = [s.encode("utf-8") for s, _ in ids]
        assert order == sorted(order)
        oks = [s for s, ok in ids if ok]
        for s, ok in ids:
            later = [o for o in oks if o.encode("utf-8") >= s.encode("utf-8")]
            want = s if ok else (later[0] if later else (oks[0] if oks else None))
            assert got[s] == want


def test_batch_mse_in_sample_order(spark, sf001):
    p = sorted(scoring.pair_predictions(spark, sf001).collect(), key=lambda r: r["sample_id"].encode("utf-8"))
    got = {r["batch"]: r for r in scoring.batch_mse(spark, sf001).collect()}
    assert len(got) == math.ceil(len(p) / 8)
    for b in range(len(got)):
        chunk = p[8 * b : 8 * b + 8]
        assert got[b]["rows"] == len(chunk)
        assert math.isclose(got[b]["mse"], sum(r["sq_error"] for r in chunk) / (len(chunk) * 136), rel_tol=1e-12)


def test_image_tensors_match_numpy(spark, sf001):
    decoded = {r["image_path"]: r for r in images.decoded_images(spark, sf001).collect()}
    got = {r["image_path"]: r for r in images.image_tensors(spark, sf001).collect()}
    assert got.keys() == decoded.keys()
    for path, d in decoded.items():
        v = np.frombuffer(d["pixels"], dtype=np.uint8) / 255.0 * 2.0 - 1.0
        g = got[path]
        assert g["n_values"] == d["width"] * d["height"] == v.size
        assert math.isclose(g["min_value"], v.min(), abs_tol=1e-12)
        assert math.isclose(g["max_value"], v.max(), abs_tol=1e-12)
        assert math.isclose(g["mean_value"], v.mean(), abs_tol=1e-12)
