"""Input checks and file sources."""

from __future__ import annotations

import os
import tempfile

import pytest

from lmkit.operators import annotations as ann
from lmkit.operators import images as img
from lmkit.sources.images import read_image_folder


def test_schema_check_rejects_wrong_types(spark):
    bad = spark.createDataFrame([("a", "x", 1)], "image_path string, crops string, landmarks int")
    with pytest.raises(ValueError):
        ann.validate_landmark_sets(bad)
    ok = spark.createDataFrame(
        [("p", {"left": "1", "top": "2", "width": "3", "height": "4"}, [[1.0, 2.0]] * 68)],
        "image_path string, crops map<string,string>, landmarks array<array<double>>",
    )
    assert ann.validate_landmark_sets(ok).first()["error"] is None


def test_image_folder_scan_feeds_the_inventory(spark):
    folder = tempfile.mkdtemp(prefix="lmkit-images-")
    os.makedirs(os.path.join(folder, "set_a"))
    with open(os.path.join(folder, "set_a", "a.pgm"), "wb") as f:
        f.write(b"P5\n2 2\n255\n" + bytes([1, 2, 3, 4]))
    with open(os.path.join(folder, "b.pgm"), "wb") as f:
        f.write(b"<html>not an image</html>")
    files = read_image_folder(spark, folder)
    got = {os.path.basename(r["image_path"]): r for r in img.image_inventory(files).collect()}
    assert got["a.pgm"]["readable"] and got["a.pgm"]["gray_sum"] == 10
    assert got["b.pgm"]["readable"] is False


def test_xml_export_files_are_read_and_validated(spark):
    folder = tempfile.mkdtemp(prefix="lmkit-xml-")
    part_list = [f"<part name='{i:02d}' x='{i}' y='{i + 2}'/>" for i in range(68)]
    parts = "".join(part_list)
    # A made-up export in the dataset/images/image layout.
    doc = (
        "<dataset><name>example</name><comment>made up</comment><images>"
        f"<image file='img/0.pgm'><box top='20' left='10' width='100' height='200'>{parts}</box></image>"
        "<image file='img/1.pgm'></image>"
        f"<image file='/abs/2.pgm'><box top='1' left='2' width='3' height='4'>{''.join(part_list[:10])}</box></image>"
        "</images></dataset>"
    )
    with open(os.path.join(folder, "labels.xml"), "w") as f:
        f.write(doc)
    rows = sorted(ann.read_annotations(spark, folder).collect(), key=lambda r: str(r["image_path"]) + str(r["error"]))
    errors = sorted(str(r["error"]) for r in rows)
    assert errors == ["None", "no_box", "too_few_points"]
    good = [r for r in rows if r["error"] is None][0]
    assert good["image_path"] == "/data/faces/img/0.pgm" and (good["left"], good["top"]) == (10, 20)
    assert good["landmarks"][67] == [67.0, 69.0]
