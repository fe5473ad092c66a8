"""Trained, registered and served models against NumPy and plain Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lmkit.plans import served_models, training_logs, uploads
from lmkit.plans.images import features
from lmkit.sources import warehouse
from lmkit.sources.tables import load


def rows(spark, folder, name):
    return [row.asDict() for row in load(spark, folder, name).collect()]


def predicted(weights, values):
    return np.asarray(weights, float).reshape(136, 17) @ np.append(values, 1.0)


def test_each_run_serves_its_own_new_version(spark, sf0001):
    before = {(r["model_name"], r["version"]): r["checkpoint_id"] for r in training_logs.resolve_model(spark, sf0001).collect()}
    runs = [served_models.train_and_serve(spark, sf0001, epochs=1, seed=seed).first() for seed in (42, 42)]
    assert runs[1].version == runs[0].version + 1 and runs[1].run_id != runs[0].run_id
    assert runs[0].version == 1 + max(v for name, v in before if name == "keypoint_regressor") or runs[0].version > 1
    assert len({r.checkpoint_id for r in runs} - set(before.values())) == 2
    resolved = {(r["model_name"], r["version"]): r["checkpoint_id"] for r in served_models.serving_checkpoints(spark, sf0001).collect()}
    assert before.items() <= resolved.items()
    weights = {r["checkpoint_id"]: r["weights"] for r in served_models.all_checkpoints(spark, sf0001).collect()}
    valid = [r for r in features(spark, sf0001).where("split = 'valid'").collect() if np.isfinite(r["features"]).all()]
    for run in runs:
        assert resolved["keypoint_regressor", run.version] == run.checkpoint_id
        errors = [(predicted(weights[run.checkpoint_id], r["features"]) - r["target"]) ** 2 for r in valid]
        assert run.samples == len(valid) and run.mse == pytest.approx(np.mean(errors), rel=1e-9)
        path = warehouse.table_location(spark, sf0001, f"served_samples/keypoint_regressor/{run.version}")
        assert warehouse.read_table(spark, path).count() >= len(valid)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_served_accuracy_equals_scoring_each_upload(spark, data_root, table):
    folder = f"{data_root}/{table}"
    got = {(r["model_name"], r["model_version"]): r for r in served_models.served_accuracy(spark, folder).collect()}
    truth = {}
    for review in rows(spark, folder, "upload_reviews"):
        points = review["landmarks"]
        if points and len(points) == 68 and all(p and len(p) == 2 and all(v is not None and math.isfinite(v) for v in p) for p in points):
            key = review["reviewed_at"], review["review_id"]
            truth[review["upload_id"]] = max(truth.get(review["upload_id"], (key, points)), (key, points), key=lambda t: t[0])
    requests = {r["request_id"]: r for r in rows(spark, folder, "requests") if r["status"] == "success"}
    weights = {r["checkpoint_id"]: r["weights"] for r in rows(spark, folder, "checkpoints")}
    serving = {(r["model_name"], r["version"]): weights.get(r["checkpoint_id"]) for r in training_logs.resolve_model(spark, folder).collect()}
    prepared = {r["upload_id"]: r for r in uploads.prepare_uploads(spark, folder).collect()}
    expected: dict = {}
    for upload in {r["upload_id"]: r for r in rows(spark, folder, "uploads")}.values():
        request = requests.get(upload["request_id"])
        if request is None or upload["upload_id"] not in truth:
            continue
        key = request["model_name"], request["model_version"]
        own = expected.setdefault(key, [0, []])
        own[0] += 1
        image, points = prepared[upload["upload_id"]], truth[upload["upload_id"]][1]
        if serving.get(key) and image["features"] and all(v is not None and math.isfinite(v) for v in image["features"]):
            target = (np.array(points) / [image["width"], image["height"]] - 0.5).reshape(-1)
            own[1].append(np.mean((predicted(serving[key], image["features"]) - target) ** 2))
    assert got.keys() == expected.keys()
    for key, (reviewed, errors) in expected.items():
        assert (got[key]["reviewed"], got[key]["scored"]) == (reviewed, len(errors)), key
        assert got[key]["mse"] == (pytest.approx(np.mean(errors), rel=1e-6) if errors else None)


def test_lineage_of_every_version(spark, sf001):
    got = {(r["model_name"], r["version"]): r for r in served_models.checkpoint_lineage(spark, sf001).collect()}
    checkpoints = {r["checkpoint_id"]: r for r in rows(spark, sf001, "checkpoints")}
    statuses = {r["run_id"]: r["status"] for r in rows(spark, sf001, "runs")}
    versions = {(r["model_name"], r["version"]): r["run_id"] for r in rows(spark, sf001, "model_versions")}
    assert got.keys() == versions.keys()
    for key, run_id in versions.items():
        row = got[key]
        assert (row["run_id"], row["run_status"]) == (run_id, statuses.get(run_id))
        own = [c for c in checkpoints.values() if c["run_id"] == run_id]
        assert row["link"] == ("broken" if not own else "best" if any(c["epoch"] == row["best_epoch"] for c in own) else "fallback")
        if own:
            served = checkpoints[row["checkpoint_id"]]
            assert served["epoch"] == (row["best_epoch"] if row["link"] == "best" else max(c["epoch"] for c in own))
            assert row["checkpoint_path"] == served["path"]
            assert row["weights_sha256"] == hashlib.sha256(np.array(served["weights"], "<f4").tobytes()).hexdigest()


def test_colour_uploads_and_their_requests(spark, sf001):
    got = {r["upload_id"]: r for r in uploads.upload_model_mismatch(spark, sf001).collect()}
    requests = {r["request_id"]: r for r in rows(spark, sf001, "requests")}
    given = {r["upload_id"]: r for r in rows(spark, sf001, "uploads") if r["content_type"] == "image/x-portable-pixmap"}
    assert got.keys() == given.keys() and got
    for upload_id, upload in given.items():
        row, request = got[upload_id], requests.get(upload["request_id"])
        assert row["logged"] == (request is not None)
        assert (row["model_name"], row["status"]) == ((request["model_name"], request["status"]) if request else (None, None))
        if row["stored"]:
            assert bytes(upload["content"][:2]) == {"gray": b"P5", "color": b"P6"}[row["stored"]]
