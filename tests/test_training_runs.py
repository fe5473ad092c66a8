"""Every fit is a run of its own, and its step log gives the losses it returned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lmkit.operators import losses
from lmkit.plans import training_logs
from lmkit.sources import warehouse


def test_versions_follow_those_registered_since(spark, sf0001):
    path = warehouse.table_location(spark, sf0001, "model_registry")
    expected = {r["run_id"]: r for r in training_logs.register_best_model(spark, sf0001, persist=False).collect()}
    name = min(r["model_name"] for r in expected.values())
    before = warehouse.read_table(spark, path)
    assert before is None or before.where(F.col("run_id").isin(*expected)).isEmpty()
    given = spark.read.parquet(f"{sf0001}/model_versions.parquet")
    columns = ["model_name", "version", "run_id", "registered_at", "stage", "source"]
    warehouse.append_new(given.select(*columns).distinct(), path, columns[:2])
    taken = min(r["version"] for r in expected.values() if r["model_name"] == name)
    # Made up for the test: another run took the next version.
    other = spark.createDataFrame([(name, taken, 10**9)], "model_name string, version int, run_id bigint")
    other = other.withColumns({"registered_at": F.current_timestamp(), "stage": F.lit("None"), "source": F.lit("test")})
    warehouse.append_new(other.select(*columns), path, columns[:2])
    for _ in range(2):
        got = {r["run_id"]: r["version"] for r in training_logs.register_best_model(spark, sf0001).collect()}
        assert got == {run: r["version"] + (r["model_name"] == name) for run, r in expected.items()}
        stored = warehouse.read_table(spark, path).where(F.col("run_id").isin(*expected))
        assert {r["run_id"]: r["version"] for r in stored.collect()} == got
