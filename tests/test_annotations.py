"""Annotation ingest against a brute-force Python reading of the rules."""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from lmkit.plans import annotations as jobs

ROOT = "/data/faces/"
INT_RE = re.compile(r"^[+-]?[0-9]+$")


def _int(v):
    if v is None:
        return None
    v = v.strip()
    return int(v) if INT_RE.match(v) else None


def _num(v):
    try:
        x = float(v.strip())
    except (ValueError, AttributeError):
        return None
    return x if math.isfinite(x) else None


def expected_xml_row(text):
    try:
        el = ET.fromstring(text)
    except ET.ParseError:
        return None, "malformed"
    boxes = el.findall("box")
    if not boxes:
        return None, "no_box"
    b = boxes[0]
    vals = [_int(b.get(k)) for k in ("left", "top", "width", "height")]
    if any(v is None for v in vals) or vals[2] <= 0 or vals[3] <= 0:
        return None, "bad_box"
    parts = b.findall("part")
    if len(parts) < 68:
        return None, "too_few_points"
    pts = [[_num(p.get("x")), _num(p.get("y"))] for p in parts[:68]]
    if any(v is None for p in pts for v in p):
        return None, "bad_point"
    f = el.get("file")
    path = f if f.startswith("/") else ROOT + f
    return (path, *vals, pts), None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_annotation_xml_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = pq.read_table(f"{tables}/annotation_xml.parquet").to_pylist()
    got = {r["record_id"]: r for r in (x.asDict() for x in jobs.ingest_annotation_xml(spark, tables, persist=False).collect())}
    assert len(got) == len(raw)
    for r in raw:
        want, err = expected_xml_row(r["xml"])
        g = got[r["record_id"]]
        assert g["error"] == err, (r["xml"][:200], g["error"], err)
        if err is None:
            assert (g["image_path"], g["left"], g["top"], g["width"], g["height"]) == want[:5]
            assert g["landmarks"] == want[5]
        else:
            assert g["image_path"] is None and g["landmarks"] is None


def test_xml_edge_cases(spark):
    # Invented elements exercising quoting, spacing, extra boxes and bad values.
    pts = "".join(f"<part name='{67 - i:02d}' x='{i}' y=\"{i + 1}\"/>\n" for i in range(69))
    rows = [
        (1, f"<image file='a.pgm'>\n <box top=' 2 ' left='1' width='10' height='20'>{pts}</box><box top='0' left='0' width='1' height='1'/></image>"),
        (2, "<image file='/abs/b.pgm'><box top='1' left='1.5' width='10' height='10'></box></image>"),
        (3, "<image file='c.pgm'><box top='1' left='1' width='0' height='10'></box></image>"),
        (4, "<image file='d.pgm'></image>"),
        (5, "<image file='e.pgm'><box top='1' left='1' width='3' height='3'><part x='1'"),
        (6, "<image file='f.pgm'><box top='1' left='1' width='3' height='3'>" + pts.replace("x='5'", "x='oops'") + "</box></image>"),
        (7, "<image file='g.pgm'><box top='1' left='1' width='3' height='3'>" + "".join(pts.splitlines(True)[:67]) + "</box></image>"),
    ]
    from lmkit.operators.annotations import parse_annotation_xml

    df = spark.createDataFrame(rows, "record_id bigint, xml string")
    got = {r["record_id"]: r for r in parse_annotation_xml(df).collect()}
    assert got[1]["error"] is None
    assert (got[1]["image_path"], got[1]["left"], got[1]["top"]) == ("/data/faces/a.pgm", 1, 2)
    assert got[1]["landmarks"][0] == [0.0, 1.0] and len(got[1]["landmarks"]) == 68
    assert got[2]["error"] == "bad_box"
    assert got[3]["error"] == "bad_box"
    assert got[4]["error"] == "no_box"
    assert got[5]["error"] == "malformed"
    assert got[6]["error"] == "bad_point"
    assert got[7]["error"] == "too_few_points"


def expected_table_row(r):
    path = r["image_path"].strip() if r["image_path"] is not None else None
    crops = dict(r["crops"]) if r["crops"] is not None else None
    if crops is None:
        return path, None, "no_box"
    vals = [_int(crops.get(k)) for k in ("left", "top", "width", "height")]
    if any(v is None for v in vals) or vals[2] <= 0 or vals[3] <= 0:
        return path, None, "bad_box"
    lm = r["landmarks"]
    if lm is None:
        return path, None, "no_points"
    if len(lm) < 68:
        return path, None, "bad_points"
    for p in lm[:68]:
        if p is None or len(p) != 2 or any(v is None or not math.isfinite(v) for v in p):
            return path, None, "bad_points"
    return path, (vals, [[float(p[0]), float(p[1])] for p in lm[:68]]), None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_landmark_sets_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = pq.read_table(f"{tables}/landmark_sets.parquet").to_pylist()
    got = {r["row_id"]: r for r in (x.asDict() for x in jobs.ingest_landmark_sets(spark, tables, persist=False).collect())}
    assert len(got) == len(raw)
    for r in raw:
        path, want, err = expected_table_row(r)
        g = got[r["row_id"]]
        assert g["error"] == err
        assert g["image_path"] == path
        if err is None:
            assert [g["left"], g["top"], g["width"], g["height"]] == want[0]
            assert g["landmarks"] == want[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_annotations_keeps_one_row_per_sample(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    xml = pq.read_table(f"{tables}/annotation_xml.parquet").to_pylist()
    tab = pq.read_table(f"{tables}/landmark_sets.parquet").to_pylist()
    cands = {}
    for r in xml:
        want, err = expected_xml_row(r["xml"])
        if err is None:
            sid = "#".join([want[0]] + [str(v) for v in want[1:5]])
            key = (0, -r["loaded_at"].timestamp(), r["record_id"])
            cands.setdefault(sid, []).append((key, "xml", r["record_id"]))
    for r in tab:
        path, want, err = expected_table_row(r)
        if err is None:
            sid = "#".join([path] + [str(v) for v in want[0]])
            cands.setdefault(sid, []).append(((1, 0, r["row_id"]), "table", r["row_id"]))
    got = {r["sample_id"]: r for r in jobs.merge_annotations(spark, tables, persist=False).collect()}
    assert set(got) == set(cands)
    for sid, items in cands.items():
        best = min(items)
        assert (got[sid]["source"], got[sid]["source_row"]) == (best[1], best[2])
        assert got[sid]["n_copies"] == len(items)


def test_merge_is_idempotent_on_rerun(spark, sf001):
    from lmkit.sources import warehouse

    first = jobs.merge_annotations(spark, sf001)
    path = warehouse.table_location(spark, sf001, "annotations")
    before = sorted(tuple(r) for r in spark.read.parquet(path).drop("landmarks").collect())
    jobs.merge_annotations(spark, sf001)
    after = sorted(tuple(r) for r in spark.read.parquet(path).drop("landmarks").collect())
    assert before == after
    assert len(after) == first.count()


def test_split_is_by_image_and_stable(spark, sf001):
    a = {r["sample_id"]: r["split"] for r in jobs.split_annotations(spark, sf001, persist=False).collect()}
    b = jobs.splits(spark, sf001).repartition(7)
    by_path = {}
    for r in b.collect():
        assert a[r["sample_id"]] == r["split"]
        by_path.setdefault(r["image_path"], set()).add(r["split"])
    assert all(len(s) == 1 for s in by_path.values())


def test_resolve_image_paths_reads_start_tag(spark):
    from lmkit.operators.annotations import resolve_image_paths

    rows = [(1, "<image file='x/y.pgm'><box"), (2, '<image  file="/abs/z.pgm"></image>'), (3, "<image file='cut")]
    df = spark.createDataFrame(rows, "record_id bigint, xml string")
    got = {r["record_id"]: (r["raw_file"], r["image_path"]) for r in resolve_image_paths(df).collect()}
    assert got[1] == ("x/y.pgm", "/data/faces/x/y.pgm")
    assert got[2] == ("/abs/z.pgm", "/abs/z.pgm")
    assert got[3] == (None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_landmark_sets_matches_sql(spark, data_root, folder):
    from tests.compare import assert_same_rows, duckdb_tables

    tables = f"{data_root}/{folder}"
    assert_same_rows(
        jobs.ingest_landmark_sets(spark, tables, persist=False), duckdb_tables(tables), jobs.INGEST_LANDMARK_SETS_SQL
    )


def test_split_share_at_scale(spark, data_root):
    from pyspark.sql import functions as F

    s = jobs.splits(spark, f"{data_root}/sf0.1").select("image_path", "split").distinct()
    paths = s.count()
    train = s.filter(F.col("split") == "train").count()
    assert paths >= 1000 and abs(train / paths - 0.9) <= 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_groups_match_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    xml = pq.read_table(f"{tables}/annotation_xml.parquet").to_pylist()
    tab = pq.read_table(f"{tables}/landmark_sets.parquet").to_pylist()
    want = {}
    for r in xml:
        g = want.setdefault(("xml", r["xml"]), [0, None, set()])
        g[0] += 1
        g[1] = r["record_id"] if g[1] is None else min(g[1], r["record_id"])
        g[2].add(r["source_file"])
    for r in tab:
        g = want.setdefault(("table", r["image_path"].strip()), [0, None, {None}])
        g[0] += 1
        g[1] = r["row_id"] if g[1] is None else min(g[1], r["row_id"])
    want = {k: (v[0], v[1], len(v[2])) for k, v in want.items() if v[0] >= 2}
    got = {(r["source"], r["group_key"]): (r["rows"], r["first_row"], r["files"]) for r in jobs.duplicate_annotations(spark, tables).collect()}
    assert got == want


def test_error_count_shares_add_up(spark, sf001):
    rows = jobs.annotation_error_counts(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault((r["source"], r["file"]), []).append(r["share"])
    assert all(abs(sum(v) - 1.0) < 1e-12 for v in per.values())
    xml_total = sum(r["rows"] for r in rows if r["source"] == "xml")
    assert xml_total == pq.read_table(f"{sf001}/annotation_xml.parquet").num_rows


def test_box_overhang_matches_python(spark, sf001):
    from lmkit.plans import images as image_jobs

    attached = {r["sample_id"]: r for r in image_jobs.attached(spark, sf001).collect()}
    merged = {r["sample_id"]: r for r in jobs.annotations(spark, sf001).collect()}
    want = {}
    for sid, a in attached.items():
        if a["status"] != "ok":
            continue
        m = merged[sid]
        iw, ih = a["img_width"], a["img_height"]
        over = (max(0, -m["left"]), max(0, -m["top"]), max(0, m["left"] + m["width"] - iw), max(0, m["top"] + m["height"] - ih))
        if any(over):
            out = sum(1 for x, y in m["landmarks"] if x < 0 or y < 0 or x >= iw or y >= ih)
            want[sid] = (*over, out)
    got = {
        r["sample_id"]: (r["over_left"], r["over_top"], r["over_right"], r["over_bottom"], r["outside_points"])
        for r in image_jobs.box_overhang_report(spark, sf001).collect()
    }
    assert got == want and got
