"""Draft annotations, suspicious faces and colour uploads against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lmkit.operators import annotations as ann
from lmkit.operators import uploads as up
from lmkit.plans import annotations, drafts, frames, images, scoring
from lmkit.sources import warehouse
from lmkit.sources.annotations import image_element
from lmkit.sources.tables import load


def test_drafts_for_every_image_without_annotation(spark, sf001):
    rows = {r["image_path"]: r for r in drafts.preannotate_images(spark, sf001).collect()}
    annotated = {r["image_path"] for r in annotations.annotations(spark, sf001).collect()}
    decoded = {r["image_path"]: r for r in images.decoded_images(spark, sf001).collect()}
    assert rows.keys() == decoded.keys() - annotated and rows
    checkpoint = scoring.resolve_checkpoint_id(spark, sf001)
    weights = load(spark, sf001, "checkpoints").where(F.col("checkpoint_id") == checkpoint).first()["weights"]
    for path, row in rows.items():
        image = decoded[path]
        pixels = np.frombuffer(image["pixels"], np.uint8).reshape(image["height"], image["width"])
        down, across = (np.arange(size) * 4 // size for size in pixels.shape)
        cells = [pixels[np.ix_(down == i, across == j)].mean() / 127.5 - 1 for i in range(4) for j in range(4)]
        out = np.reshape(weights, (136, 17)).astype(float) @ [*cells, 1.0]
        np.testing.assert_allclose(row["landmarks"], (out.reshape(68, 2) + 0.5) * [image["width"], image["height"]], atol=1e-6)
    read = ann.parse_annotation_xml(spark.createDataFrame([(r["xml"],) for r in rows.values()], "xml string")).collect()
    export = ann.read_annotations(spark, warehouse.table_location(spark, sf001, "draft_annotations")).collect()
    for back in (read, export):
        assert len(back) == len(rows)
        for row in back:
            draft = rows[row["image_path"]]
            assert (row["error"], row["left"], row["top"], row["width"], row["height"]) == (None, 0, 0, draft["width"], draft["height"])
            np.testing.assert_allclose(row["landmarks"], draft["landmarks"], atol=1e-3)


@pytest.mark.parametrize("path", ["/a/\"b\" 'c'.pgm", "/a & b/<c>.pgm", "/<!-- x -->/&amp;.pgm", "/</image>/é\t\n.pgm"])
def test_elements_keep_odd_paths(spark, path):
    # Made-up paths with characters that XML escapes.
    points = F.transform(F.sequence(F.lit(0), F.lit(67)), lambda i: F.array(i * 1e-5, -i * 1e9))
    element = image_element(F.lit(path), F.lit(-1), F.lit(2), F.lit(3), F.lit(4), points)
    row = ann.parse_annotation_xml(spark.range(1).select(F.to_xml(element, {"rowTag": "image"}).alias("xml"))).first()
    assert (row["error"], row["image_path"], row["left"], row["top"], row["width"], row["height"]) == (None, path, -1, 2, 3, 4)
    assert row["landmarks"] == [[i * 1e-5, -i * 1e9] for i in range(68)]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_faces_ranked_by_their_distance_from_the_mean_form(spark, data_root, table):
    folder = f"{data_root}/{table}"
    faces = {r["sample_id"]: np.array(r["points"]) for r in frames.landmarks_unit_frame(spark, folder).collect()}
    mean = np.mean(list(faces.values()), axis=0)
    rows = drafts.suspect_annotations(spark, folder).collect()
    assert len(rows) == len(faces)
    for row in rows:
        own, base = faces[row["sample_id"]] - faces[row["sample_id"]].mean(axis=0), mean - mean.mean(axis=0)
        # The best turn by singular values, without mirroring.
        u, s, vt = np.linalg.svd(own.T @ base)
        flip = np.diag([1.0, np.sign(np.linalg.det(u @ vt)) or 1.0])
        scale = (s * np.diag(flip)).sum() / max((own**2).sum(), 1e-300)
        distances = np.linalg.norm(scale * own @ u @ flip @ vt - base, axis=1)
        assert row["shape_error"] == pytest.approx(np.sqrt((distances**2).mean()), abs=1e-9)
        assert distances[row["worst_point"]] == pytest.approx(distances.max(), abs=1e-9)
    ordered = sorted(rows, key=lambda r: (-r["shape_error"], r["sample_id"]))
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))


def test_colour_uploads_keep_their_colours(spark):
    draws = np.random.default_rng(4)
    noise = draws.integers(0, 256, (300, 500, 3), dtype=np.uint8)
    gray = draws.integers(0, 256, (224, 224), dtype=np.uint8)
    content = {
        1: b"P6 3 2 255\n" + bytes([10, 20, 250]) * 6,
        2: b"P5 224 224 255\n" + gray.tobytes(),
        3: b"P6 500 300 255\n" + noise.tobytes(),
        4: None,
        5: b"",
        6: b"P6 9 9 255\nshort",
    }
    frame = spark.createDataFrame([*content.items(), (1, content[1])], "upload_id long, content binary")
    got = {r["upload_id"]: r for r in up.prepare_rgb_uploads(frame).collect()}
    assert {i: r["error"] for i, r in got.items()} == {1: None, 2: None, 3: None, 4: "no_content", 5: "no_content", 6: "undecodable"}
    plane = 224 * 224
    assert bytes(got[1]["image"]) == bytes([10]) * plane + bytes([20]) * plane + bytes([250]) * plane
    assert (got[1]["red_mean"], got[1]["blue_mean"]) == (pytest.approx(10 / 255), pytest.approx(250 / 255))
    assert bytes(got[2]["image"]) == gray.tobytes() * 3
    assert got[6]["image"] is None and got[6]["green_mean"] is None
    image = np.frombuffer(got[3]["image"], np.uint8).reshape(3, 224, 224)
    for row, column in ((0, 0), (100, 7), (223, 223)):
        down = np.clip(1 - np.abs((np.arange(300) + 0.5) / (300 / 224) - (row + 0.5)), 0, None)
        across = np.clip(1 - np.abs((np.arange(500) + 0.5) / (500 / 224) - (column + 0.5)), 0, None)
        want = np.einsum("i,j,ijc->c", down / down.sum(), across / across.sum(), noise.astype(float))
        assert np.abs(image[:, row, column] - want).max() <= 1
