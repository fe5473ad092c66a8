"""Training loss logs: clean the per-step log and derive the curves and
epoch results a training loop prints.

Step-ordered results (lateness, the running loss) are computed over range
partitions with small carry tables, so one very long epoch still spreads
over many tasks; the only plain windows run over per-run epoch results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmkit.operators.sampling import later_minimum, running_totals

INF = float("inf")


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def is_bad_loss(loss: Column) -> Column:
    """Null, NaN or infinite."""
    return loss.isNull() | F.isnan(loss) | (F.abs(loss) == F.lit(INF))


def distinct_steps(steps: DataFrame) -> DataFrame:
    """One row per ``log_id`` (repeated writes are identical copies), phase
    trimmed and lower-cased, ``bad_loss`` flagged."""
    return steps.dropDuplicates(["log_id"]).withColumns(
        {"phase": F.lower(F.regexp_replace(F.col("phase"), "^\\s+|\\s+$", "")), "bad_loss": is_bad_loss(F.col("loss"))}
    )


def clean_training_log(steps: DataFrame) -> DataFrame:
    """:func:`distinct_steps` and ``late_s``: seconds by
    which ``logged_at`` exceeds the earliest ``logged_at`` of any later step
    of the same run, epoch and phase (0 when it does not)."""
    distinct = distinct_steps(steps)
    # Steps are unique within run, epoch and phase; log_id breaks any tie.
    with_next = later_minimum(distinct, ["run_id", "epoch", "phase"], ["step", "log_id"], "logged_at", "_next_logged")
    late = F.greatest(
        F.coalesce(_seconds_between(F.col("logged_at"), F.col("_next_logged")), F.lit(0.0)), F.lit(0.0)
    )
    return with_next.select(
        "log_id",
        "run_id",
        "epoch",
        "phase",
        "step",
        "loss",
        "bad_loss",
        "logged_at",
        late.alias("late_s"),
    )


def epoch_losses(clean: DataFrame) -> DataFrame:
    """Unweighted mean step loss per run, epoch and phase ('train', 'valid'),
    and distinct steps per phase. ``avg`` skips nulls and propagates NaN and
    infinity, as a Python running sum would."""
    def phase_mean(name):
        return F.avg(F.when(F.col("phase") == name, F.col("loss")))

    def phase_steps(name):
        return F.count_distinct(F.when(F.col("phase") == name, F.col("step")))

    return clean.groupBy("run_id", "epoch").agg(
        phase_mean("train").alias("train_loss"),
        phase_mean("valid").alias("valid_loss"),
        phase_steps("train").alias("train_steps"),
        phase_steps("valid").alias("valid_steps"),
    )


def running_loss(clean: DataFrame) -> DataFrame:
    """Cumulative mean of non-null step losses within run, epoch and phase,
    ordered by step (not arrival): the plotted loss curve."""
    totals = running_totals(clean, ["run_id", "epoch", "phase"], ["step", "log_id"], "loss")
    mean = F.when(F.col("_run_n") > 0, F.col("_run_sum") / F.col("_run_n"))
    return totals.select("run_id", "epoch", "phase", "step", mean.alias("running_loss"))


def _usable(loss: Column) -> Column:
    return loss.isNotNull() & ~F.isnan(loss)


def improving_epochs(epochs: DataFrame) -> DataFrame:
    """Flag epochs whose validation loss is strictly below every earlier one
    (null and NaN ignored; +Infinity before the first). Ties and NaN never
    improve."""
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    v = F.col("valid_loss")
    best_before = F.coalesce(F.min(F.when(_usable(v), v)).over(earlier), F.lit(INF))
    staged = epochs.select("run_id", "epoch", "valid_loss", best_before.alias("best_before"))
    improved = _usable(F.col("valid_loss")) & (F.col("valid_loss") < F.col("best_before"))
    return staged.withColumn("improved", F.coalesce(improved, F.lit(False)))


def best_epoch(epochs: DataFrame) -> DataFrame:
    """Per run: the epoch with the lowest usable validation loss (earliest on
    ties), that loss, and the last logged epoch."""
    v = F.col("valid_loss")
    key = F.when(_usable(v), F.struct(v.alias("loss"), F.col("epoch").alias("epoch")))
    return epochs.groupBy("run_id").agg(
        F.min_by(F.col("epoch"), key).alias("best_epoch"),
        F.min(F.when(_usable(v), v)).alias("best_valid_loss"),
        F.max("epoch").alias("last_epoch"),
    )


def run_summary(runs: DataFrame, best: DataFrame, clean: DataFrame) -> DataFrame:
    """One line per run: status, model, best and last epoch, steps logged,
    seconds between first and last log row, and rows with a bad loss."""
    logs = clean.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps_logged"),
        _seconds_between(F.max("logged_at"), F.min("logged_at")).alias("elapsed_s"),
        F.count_if(F.col("bad_loss")).alias("bad_losses"),
    )
    return (
        runs.select("run_id", "status", "model_name")
        .join(best, "run_id", "left")
        .join(logs, "run_id", "left")
        .select(
            "run_id",
            "status",
            "model_name",
            "best_epoch",
            "best_valid_loss",
            "last_epoch",
            F.coalesce(F.col("steps_logged"), F.lit(0)).alias("steps_logged"),
            "elapsed_s",
            F.coalesce(F.col("bad_losses"), F.lit(0)).alias("bad_losses"),
        )
    )


def loss_anomalies(clean: DataFrame) -> DataFrame:
    """Run, epoch and phase groups holding null, NaN or infinite losses or
    late rows, with counts and the first step with a bad loss."""
    loss = F.col("loss")
    grouped = clean.groupBy("run_id", "epoch", "phase").agg(
        F.count_if(loss.isNull()).alias("nulls"),
        F.count_if(F.isnan(loss)).alias("nans"),
        F.count_if(F.abs(loss) == F.lit(INF)).alias("infinities"),
        F.count_if(F.col("late_s") > 0).alias("late_rows"),
        F.min(F.when(F.col("bad_loss"), F.col("step"))).alias("first_bad_step"),
    )
    flagged = (F.col("nulls") + F.col("nans") + F.col("infinities") + F.col("late_rows")) > 0
    return grouped.filter(flagged)
