"""Training log and registry jobs: clean the step log, derive epoch results,
keep improving checkpoints, register best models and log run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.operators import losses, registry
from lmkit.sources import warehouse
from lmkit.sources.tables import load

# DuckDB SQL over the raw tables stating what the jobs below return; the tests
# compare each job with it.
CLEAN_TRAINING_LOG_SQL = """
WITH d AS (
  SELECT DISTINCT log_id, run_id, epoch, lower(trim(phase)) AS phase, step, loss, logged_at
  FROM training_steps
)
SELECT log_id, run_id, epoch, phase, step, loss,
       (loss IS NULL OR isnan(loss) OR isinf(loss)) AS bad_loss, logged_at,
       greatest(coalesce(
         (epoch_us(logged_at) - epoch_us(min(logged_at) OVER (
            PARTITION BY run_id, epoch, phase ORDER BY step
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))) / 1e6, 0), 0) AS late_s
FROM d
"""

EPOCH_LOSSES_SQL = """
WITH c AS (SELECT DISTINCT log_id, run_id, epoch, lower(trim(phase)) AS phase, step, loss FROM training_steps)
SELECT run_id, epoch,
       avg(loss) FILTER (WHERE phase = 'train') AS train_loss,
       avg(loss) FILTER (WHERE phase = 'valid') AS valid_loss,
       count(DISTINCT step) FILTER (WHERE phase = 'train') AS train_steps,
       count(DISTINCT step) FILTER (WHERE phase = 'valid') AS valid_steps
FROM c GROUP BY run_id, epoch
"""

RUNNING_LOSS_SQL = """
WITH c AS (SELECT DISTINCT log_id, run_id, epoch, lower(trim(phase)) AS phase, step, loss FROM training_steps)
SELECT run_id, epoch, phase, step,
       avg(loss) OVER (PARTITION BY run_id, epoch, phase ORDER BY step
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_loss
FROM c
"""

_EPOCHS_CTE = """
WITH c AS (SELECT DISTINCT log_id, run_id, epoch, lower(trim(phase)) AS phase, step, loss FROM training_steps),
e AS (SELECT run_id, epoch, avg(loss) FILTER (WHERE phase = 'valid') AS valid_loss FROM c GROUP BY run_id, epoch)
"""

IMPROVING_EPOCHS_SQL = _EPOCHS_CTE + """
, b AS (
  SELECT run_id, epoch, valid_loss,
         coalesce(min(CASE WHEN valid_loss IS NOT NULL AND NOT isnan(valid_loss) THEN valid_loss END)
           OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           'infinity'::DOUBLE) AS best_before
  FROM e)
SELECT run_id, epoch, valid_loss, best_before,
       coalesce(valid_loss IS NOT NULL AND NOT isnan(valid_loss) AND valid_loss < best_before, false) AS improved
FROM b
"""

BEST_EPOCH_SQL = _EPOCHS_CTE + """
SELECT run_id,
       arg_min(epoch, (valid_loss, epoch)) FILTER (WHERE valid_loss IS NOT NULL AND NOT isnan(valid_loss)) AS best_epoch,
       min(valid_loss) FILTER (WHERE valid_loss IS NOT NULL AND NOT isnan(valid_loss)) AS best_valid_loss,
       max(epoch) AS last_epoch
FROM e GROUP BY run_id
"""


_CLEAN_CTE = """
WITH d AS (
  SELECT DISTINCT log_id, run_id, epoch, lower(trim(phase)) AS phase, step, loss, logged_at FROM training_steps
),
c AS (
  SELECT *, (loss IS NULL OR isnan(loss) OR isinf(loss)) AS bad_loss,
         greatest(coalesce((epoch_us(logged_at) - epoch_us(min(logged_at) OVER (
           PARTITION BY run_id, epoch, phase ORDER BY step
           RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))) / 1e6, 0), 0) AS late_s
  FROM d
)
"""

LOSS_ANOMALIES_SQL = _CLEAN_CTE + """
SELECT run_id, epoch, phase,
       count(*) FILTER (WHERE loss IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(loss)) AS nans,
       count(*) FILTER (WHERE isinf(loss)) AS infinities,
       count(*) FILTER (WHERE late_s > 0) AS late_rows,
       min(step) FILTER (WHERE bad_loss) AS first_bad_step
FROM c GROUP BY run_id, epoch, phase
HAVING count(*) FILTER (WHERE bad_loss OR late_s > 0) > 0
"""

_BEST_CTE = _CLEAN_CTE + """
, e AS (SELECT run_id, epoch, avg(loss) FILTER (WHERE phase = 'valid') AS valid_loss FROM c GROUP BY run_id, epoch),
b AS (
  SELECT run_id,
         arg_min(epoch, (valid_loss, epoch)) FILTER (WHERE valid_loss IS NOT NULL AND NOT isnan(valid_loss)) AS best_epoch,
         min(valid_loss) FILTER (WHERE valid_loss IS NOT NULL AND NOT isnan(valid_loss)) AS best_valid_loss,
         max(epoch) AS last_epoch
  FROM e GROUP BY run_id)
"""

RUN_SUMMARY_SQL = _BEST_CTE + """
, l AS (SELECT run_id, count(*) AS steps_logged,
               (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS elapsed_s,
               count(*) FILTER (WHERE bad_loss) AS bad_losses
        FROM c GROUP BY run_id)
SELECT r.run_id, r.status, r.model_name, b.best_epoch, b.best_valid_loss, b.last_epoch,
       coalesce(l.steps_logged, 0) AS steps_logged, l.elapsed_s, coalesce(l.bad_losses, 0) AS bad_losses
FROM runs r LEFT JOIN b ON r.run_id = b.run_id LEFT JOIN l ON r.run_id = l.run_id
"""

RESOLVE_MODEL_SQL = _BEST_CTE + """
, k AS (
  SELECT ck.run_id,
         arg_max(struct_pack(checkpoint_id := ck.checkpoint_id, epoch := ck.epoch),
                 (coalesce(ck.epoch = b.best_epoch, false), ck.epoch, ck.checkpoint_id)) AS chosen
  FROM checkpoints ck LEFT JOIN b ON ck.run_id = b.run_id GROUP BY ck.run_id)
SELECT m.model_name, m.version, m.run_id, k.chosen.checkpoint_id AS checkpoint_id, k.chosen.epoch AS epoch,
       k.chosen.checkpoint_id IS NOT NULL AS available
FROM (SELECT DISTINCT model_name, version, run_id FROM model_versions) m LEFT JOIN k ON m.run_id = k.run_id
"""

LOG_RUN_METRICS_SQL = _BEST_CTE + """
SELECT r.experiment, r.run_id, r.run_name, 'MSE_Validation_loss' AS key, b.best_valid_loss AS value,
       CAST(b.last_epoch AS INTEGER) AS step
FROM runs r JOIN b ON r.run_id = b.run_id WHERE b.best_valid_loss IS NOT NULL
"""

SAVE_IMPROVING_CHECKPOINTS_SQL = _CLEAN_CTE + """
, e AS (SELECT run_id, epoch, avg(loss) FILTER (WHERE phase = 'valid') AS valid_loss FROM c GROUP BY run_id, epoch),
i AS (
  SELECT run_id, epoch, valid_loss,
         coalesce(min(CASE WHEN valid_loss IS NOT NULL AND NOT isnan(valid_loss) THEN valid_loss END)
           OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           'infinity'::DOUBLE) AS best_before
  FROM e)
SELECT ck.run_id, ck.epoch, ck.checkpoint_id, CAST(len(ck.weights) AS INTEGER) AS n_weights
FROM checkpoints ck JOIN i ON ck.run_id = i.run_id AND ck.epoch = i.epoch
WHERE i.valid_loss IS NOT NULL AND NOT isnan(i.valid_loss) AND i.valid_loss < i.best_before
"""

REGISTER_BEST_MODEL_SQL = _BEST_CTE + """
, cand AS (
  SELECT r.run_id, r.model_name, r.started_at, b.best_epoch, max(ck.checkpoint_id) AS checkpoint_id
  FROM runs r JOIN b ON r.run_id = b.run_id
  JOIN checkpoints ck ON ck.run_id = r.run_id AND ck.epoch = b.best_epoch
  WHERE b.best_epoch IS NOT NULL
    AND r.run_id NOT IN (SELECT run_id FROM model_versions WHERE run_id IS NOT NULL)
  GROUP BY r.run_id, r.model_name, r.started_at, b.best_epoch),
top AS (SELECT model_name, max(version) AS top FROM model_versions GROUP BY model_name)
SELECT cand.model_name,
       CAST(coalesce(top.top, 0) + row_number() OVER (PARTITION BY cand.model_name ORDER BY started_at, run_id) AS INTEGER) AS version,
       cand.run_id, cand.best_epoch AS epoch, cand.checkpoint_id
FROM cand LEFT JOIN top ON cand.model_name = top.model_name
"""


def clean_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return losses.clean_training_log(load(spark, tables_dir, "training_steps"))


def step_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated log without lateness, which needs an ordered pass."""
    return losses.distinct_steps(load(spark, tables_dir, "training_steps"))


def epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return losses.epoch_losses(step_log(spark, tables_dir))


def best_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return losses.best_epoch(epochs(spark, tables_dir))


def clean_training_log(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """Load the step log once per step into the ``clean_losses`` table;
    reruns append nothing."""
    clean = clean_log(spark, tables_dir)
    if persist:
        clean = warehouse.cut_lineage(clean)
        warehouse.append_new(clean, warehouse.table_location(spark, tables_dir, "clean_losses"), ["log_id"])
    return clean


def epoch_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean training and validation loss per run and epoch."""
    return epochs(spark, tables_dir)


def running_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative mean step loss within each run, epoch and phase."""
    return losses.running_loss(step_log(spark, tables_dir))


def improving_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epochs whose validation loss beats every earlier one of the run."""
    return losses.improving_epochs(epochs(spark, tables_dir))


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the epoch whose checkpoint survives."""
    return best_epochs(spark, tables_dir)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per training run."""
    clean = step_log(spark, tables_dir)
    best = losses.best_epoch(losses.epoch_losses(clean))
    return losses.run_summary(load(spark, tables_dir, "runs"), best, clean)


def loss_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epochs and phases with missing, NaN or infinite losses or late rows."""
    return losses.loss_anomalies(clean_log(spark, tables_dir))


def resolved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.resolve_model(
        load(spark, tables_dir, "model_versions"),
        load(spark, tables_dir, "checkpoints"),
        best_epochs(spark, tables_dir),
    )


def resolve_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry versions resolved to the checkpoints that serve them."""
    return resolved_models(spark, tables_dir)


def save_improving_checkpoints(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """Checkpoints of improving epochs, appended to the ``saved_checkpoints``
    table keyed by run and epoch; reruns add nothing."""
    improving = losses.improving_epochs(epochs(spark, tables_dir))
    ck = load(spark, tables_dir, "checkpoints")
    saved = registry.save_improving_checkpoints(ck, improving)
    if persist:
        keep = ck.join(saved.select("run_id", "epoch", "checkpoint_id"), ["run_id", "epoch", "checkpoint_id"], "left_semi")
        warehouse.append_new(keep, warehouse.table_location(spark, tables_dir, "saved_checkpoints"), ["run_id", "epoch"])
    return saved


def register_best_model(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """Register each unregistered run's best checkpoint as the next version
    of its model name, appending to the ``model_registry`` table. New versions
    come after all that the table holds, also those of models trained here; a
    rerun returns the versions as they were registered and adds none."""
    columns = ["model_name", "version", "run_id", "registered_at", "stage", "source"]
    runs, checkpoints = load(spark, tables_dir, "runs"), load(spark, tables_dir, "checkpoints")
    model_versions = load(spark, tables_dir, "model_versions").select(*columns)
    best = best_epochs(spark, tables_dir)
    new = registry.register_best_model(runs, checkpoints, model_versions, best)
    if persist:
        path = warehouse.table_location(spark, tables_dir, "model_registry")
        warehouse.append_new(model_versions.distinct(), path, ["model_name", "version"])
        registered = warehouse.read_table(spark, path)
        if registered is not None:
            earlier = registered.where("run_id is not null").groupBy("run_id").agg(F.max("version").alias("version"))
            before = new.drop("version").join(earlier, "run_id").select(*new.columns)
            new = before.unionByName(registry.register_best_model(runs, checkpoints, registered, best))
        new = warehouse.cut_lineage(new)
        rows = new.select(
            "model_name",
            "version",
            "run_id",
            F.current_timestamp().alias("registered_at"),
            F.lit("None").alias("stage"),
            F.concat(F.lit("checkpoints:/"), F.col("checkpoint_id").cast("string")).alias("source"),
        )
        warehouse.append_new(rows, path, ["model_name", "version"])
    return new


def log_run_metrics(spark: SparkSession, tables_dir: str, persist: bool = True) -> DataFrame:
    """Each run's best validation loss as ``MSE_Validation_loss`` at its last
    epoch, appended to the ``run_metrics`` table."""
    metrics = registry.run_metrics(load(spark, tables_dir, "runs"), best_epochs(spark, tables_dir))
    if persist:
        metrics = warehouse.cut_lineage(metrics)
        warehouse.append_new(metrics, warehouse.table_location(spark, tables_dir, "run_metrics"), ["run_id", "key"])
    return metrics
