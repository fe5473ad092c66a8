"""Keyed upserts, idempotent appends and signature-checked reuse."""

from __future__ import annotations

import os
import tempfile

from lmkit.sources import warehouse


def _folder():
    return tempfile.mkdtemp(prefix="lmkit-wh-")


def test_upsert_inserts_replaces_and_is_idempotent(spark):
    path = os.path.join(_folder(), "t")
    a = spark.createDataFrame([(i, f"v{i}") for i in range(100)], "k bigint, v string")
    warehouse.upsert(a, path, ["k"], buckets=8)
    b = spark.createDataFrame([(5, "new5"), (200, "v200")], "k bigint, v string")
    out = {r["k"]: r["v"] for r in warehouse.upsert(b, path, ["k"], buckets=8).collect()}
    assert len(out) == 101 and out[5] == "new5" and out[200] == "v200" and out[6] == "v6"
    again = {r["k"]: r["v"] for r in warehouse.upsert(b, path, ["k"], buckets=8).collect()}
    assert again == out


def test_upsert_rewrites_only_touched_buckets(spark):
    path = os.path.join(_folder(), "t")
    a = spark.createDataFrame([(i, "x") for i in range(200)], "k bigint, v string")
    warehouse.upsert(a, path, ["k"], buckets=16)
    stamp = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("_bucket=")}
    one = spark.createDataFrame([(7, "y")], "k bigint, v string")
    warehouse.upsert(one, path, ["k"], buckets=16)
    changed = [d for d in stamp if os.path.getmtime(os.path.join(path, d)) != stamp[d]]
    assert len(changed) <= 1


def test_append_new_skips_existing_keys(spark):
    path = os.path.join(_folder(), "t")
    a = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k bigint, v string")
    warehouse.append_new(a, path, ["k"])
    warehouse.append_new(a, path, ["k"])
    warehouse.append_new(spark.createDataFrame([(3, "c")], "k bigint, v string"), path, ["k"])
    assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_reuse_or_build_rebuilds_when_inputs_differ(spark, data_root):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "n int")

    for folder in ("sf0.001", "sf0.001", "odd"):
        warehouse.reuse_or_build(spark, f"{data_root}/{folder}", "probe_table", ("runs",), build)
    assert len(calls) == 2
