"""Photos against Spark's own image source, and their samples against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from lmkit.sources.tables import load


def valid_rows(spark, folder, table):
    """Parsed by another library: (record, file, time, path, box, points) of the rows without a fault."""
    import re
    import xml.etree.ElementTree as ET

    found = []
    for row in load(spark, folder, table).collect():
        try:
            element = ET.fromstring(row["xml"])
            box = element.find("box")
            sides = [box.get(k) for k in ("left", "top", "width", "height")]
            if not all(re.fullmatch(r"\s*[+-]?\d+\s*", side) for side in sides):
                continue
            sides = list(map(int, sides))
            points = [(float(p.get("x")), float(p.get("y"))) for p in box.findall("part")[:68]]
        except (ET.ParseError, AttributeError, TypeError, ValueError):
            continue
        if min(sides[2:]) > 0 and len(points) == 68 and np.isfinite(points).all():
            path = element.get("file")
            path = path if path is None or path.startswith("/") else f"/data/faces/{path}"
            found.append((row["record_id"], row["source_file"], row["loaded_at"], path, sides, np.array(points)))
    return found


def unit(box, points):
    return (points - box[:2]) / box[2:]


def test_drift_from_the_training_shape(spark, sf001):
    import datetime as dt

    from lmkit.plans.frames import landmark_mean_shape
    from lmkit.plans.photos import annotation_drift

    usual = {r["point"]: (r["mean_x"], r["mean_y"]) for r in landmark_mean_shape(spark, sf001).where("split = 'train'").collect()}
    usual = np.array([usual[i] for i in range(68)])
    groups: dict = {}
    for table in ("annotation_xml", "relabel_xml"):
        for _, file, loaded, _, box, points in valid_rows(spark, sf001, table):
            day = loaded.date()
            groups.setdefault((file, day - dt.timedelta(days=day.weekday())), []).append(unit(np.array(box), points))
    got = {(r["source_file"], r["week"]): r for r in annotation_drift(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for key, shapes in groups.items():
        shift = np.hypot(*(np.mean(shapes, 0) - usual).T)
        row = got[key]
        assert (row["rows"], row["worst_point"]) == (len(shapes), int(shift.argmax()))
        assert (row["mean_shift"], row["max_shift"]) == (pytest.approx(shift.mean()), pytest.approx(shift.max()))
