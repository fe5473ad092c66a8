"""Jobs that write tables leave them unchanged when rerun on the same input."""

from __future__ import annotations

import pytest

from lmkit.plans import serving as serving_jobs
from lmkit.plans import training_logs as log_jobs
from lmkit.plans import uploads as upload_jobs
from lmkit.sources import warehouse

CASES = [
    ("request_outcomes", serving_jobs.request_outcomes, "request_id"),
    ("clean_losses", log_jobs.clean_training_log, "log_id"),
    ("saved_checkpoints", log_jobs.save_improving_checkpoints, "checkpoint_id"),
    ("run_metrics", log_jobs.log_run_metrics, "run_id"),
    ("model_registry", log_jobs.register_best_model, "version"),
    ("upload_quarantine", upload_jobs.upload_intake, "upload_id"),
]


@pytest.mark.parametrize("table,job,key", CASES, ids=[c[0] for c in CASES])
def test_rerun_leaves_table_unchanged(spark, sf001, table, job, key):
    job(spark, sf001).collect()
    path = warehouse.table_location(spark, sf001, table)
    first = sorted(r[key] for r in spark.read.parquet(path).select(key).collect())
    job(spark, sf001).collect()
    second = sorted(r[key] for r in spark.read.parquet(path).select(key).collect())
    assert first == second and len(first) > 0
