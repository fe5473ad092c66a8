"""Inputs that are valid or invalid in unusual ways, and inputs that change."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lmkit.functions.pnm import pnm_header
from lmkit.operators.annotations import parse_annotation_xml, read_finite_double
from lmkit.operators.sampling import later_minimum, substitute_forward
from lmkit.operators.scoring import _design
from lmkit.plans import serving, training_logs
from lmkit.plans.scoring import write_records
from lmkit.sources.annotations import CORRUPT_COLUMN, parse_image_element


def test_headers_of_any_length(spark):
    images = [
        (0, b"P5" + b" " * 300 + b"2\n2\n255\nabcd", True),
        (1, b"P5\n" + b"0" * 30 + b"2 0000000000002\n255\nabcd", False),
        (2, b"P5\n0000000000002 2\n255\nabcd", True),
        (3, b"P5\n99999999999999999999 2\n255\nabcd", False),
        (4, b"P6\n4000000000 4000000000\n255\nabcd", False),
    ]
    frame = spark.createDataFrame([(i, bytearray(b)) for i, b, _ in images], "id int, content binary")
    got = {r["id"]: r["h"] for r in frame.select("id", pnm_header("content").alias("h")).collect()}
    for i in (0, 2):
        assert (got[i]["readable"], got[i]["width"], got[i]["height"]) == (True, 2, 2)
    assert not got[3]["readable"] and not got[4]["readable"]


def test_only_decimal_numbers(spark):
    texts = ["5", " -1.5e2 ", ".5", "5.", "5d", "0x1p3", "NaN", "Infinity", "", "1e999", "5f"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(read_finite_double(F.col("t"))).collect()
    assert [r[0] for r in got] == [5.0, -150.0, 0.5, 5.0] + [None] * 7


def test_one_image_element_per_text(spark):
    image = "<image file='a.pgm'><box top='1' left='1' width='2' height='2'></box></image>"
    texts = [image, f"<?xml version='1.0'?>\n{image}\n", "<image file='a'/>", image + "</oops>", image + " text", image + image, image.replace("image", "photo")]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = frame.select(parse_image_element("t")[CORRUPT_COLUMN].isNotNull()).collect()
    assert [r[0] for r in got] == [False] * 3 + [True] * 4


def test_rows_with_empty_grid_cells_are_left_out():
    x, ok = _design(pd.Series([np.ones(16), np.array([math.nan] * 16), None, np.ones(3)]))
    assert ok.tolist() == [True, False, False, False] and x.shape == (1, 17)


def test_csv_records_come_back_as_written(spark, tmp_path):
    names = [" a.pgm ", 'quo"te', "two\nlines", "com,ma", "back\\slash"]
    records = spark.createDataFrame([(n, 1.5) for n in names], "filename string, elapsed double")
    assert {r["filename"] for r in write_records(records, str(tmp_path / "csv"), "csv").collect()} == set(names)


def test_rewritten_input_gives_new_results(spark, data_root, tmp_path):
    log = pq.read_table(f"{data_root}/sf0.001/requests.parquet")
    pq.write_table(log.slice(0, 50), tmp_path / "requests.parquet")
    before = serving.request_counts(spark, str(tmp_path))
    first = sorted(map(tuple, before.collect()))
    pq.write_table(log, tmp_path / "requests.parquet")
    assert sorted(map(tuple, serving.request_counts(spark, str(tmp_path)).collect())) != first
    assert sorted(map(tuple, before.collect())) == first


def test_windows_over_later_rows(spark):
    rows = [(g, i, (i * 7) % 5 == 0, (i * 13) % 17) for g in (1, 2) for i in range(40)]
    frame = spark.createDataFrame(rows, "g int, i int, ok boolean, v int").repartition(3)
    for r in later_minimum(frame, ["g"], ["i"], "v", "low").collect():
        assert r["low"] == min((v for g, i, _, v in rows if g == r["g"] and i > r["i"]), default=None)
    for r in substitute_forward(frame, ["g"], "i", "ok", "use").collect():
        good = [i for g, i, ok, _ in rows if g == r["g"] and ok]
        assert r["use"] == next((i for i in good if i >= r["i"]), good[0])


@pytest.mark.parametrize("name", ["epoch_losses", "best_epoch"])
def test_epoch_queries_need_no_ordered_pass(spark, sf0001, name):
    plan = getattr(training_logs, name)(spark, sf0001)._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def _element(file="file='a.pgm'", before="", after=""):
    parts = "".join(f"<part name='{i}' x='{i}' y='1'/>" for i in range(68))
    return f"{before}<image {file}><box top='1' left='2' width='30' height='40'>{parts}</box></image>{after}"


def test_comments_around_an_element_are_no_fault(spark):
    texts = [
        _element(before="<!-- </image> checked --> "),
        _element(before="<?xml version='1.0'?><!-- a --><!-- b -->", after="\n<!-- end -->"),
        _element(after="<!-- open"),
        _element(before="words <!-- a -->"),
        _element(after=_element()),
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, xml string")
    errors = {r["id"]: r["error"] for r in parse_annotation_xml(frame).collect()}
    assert errors == {0: None, 1: None, 2: "malformed", 3: "malformed", 4: "malformed"}


def test_elements_without_a_file(spark, tmp_path):
    import datetime as dt

    from lmkit.plans import annotations
    from lmkit.sources import warehouse

    bad = _element().replace("x='5'", "x='0x5'")
    rows = [("one", 3, _element("")), ("one", 2, _element()), ("two", 9, _element()), ("three", 5, bad), ("three", 4, "<image"), ("three", 4, "<")]
    rows = [(i, file, position, dt.datetime(2026, 1, 1), xml) for i, (file, position, xml) in enumerate(rows)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "record_id long, source_file string, position int, loaded_at timestamp, xml string").write.parquet(
        f"{folder}/annotation_xml.parquet"
    )
    spark.createDataFrame([], "row_id long, image_path string, crops map<string,string>, landmarks array<array<float>>, source string").write.parquet(
        f"{folder}/landmark_sets.parquet"
    )
    assert [r["image_path"] for r in annotations.annotations(spark, folder).collect()] == ["/data/faces/a.pgm"]
    got = {r["source_file"]: tuple(r)[1:] for r in annotations.strict_annotation_load(spark, folder).collect()}
    assert got == {"one": (2, 1, 0, "no_file", False), "two": (1, 0, None, None, True), "three": (3, 3, 4, "malformed", False)}
    loaded = warehouse.read_table(spark, warehouse.table_location(spark, folder, "accepted_annotations"))
    assert [r["record_id"] for r in loaded.collect()] == [2]
    with pytest.raises(ValueError, match="one: record 0 is bad .no_file."):
        annotations.strict_annotation_load(spark, folder, strict=True)


def test_csv_keeps_empty_and_missing_names_apart(spark, tmp_path):
    from lmkit.plans.scoring import write_records

    names = ["", None, " ", "a,\"b\"", "null", "-"]
    records = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "filename string, n int")
    back = write_records(records, str(tmp_path / "records"), "csv").collect()
    assert {r["n"]: r["filename"] for r in back} == dict(enumerate(names))
