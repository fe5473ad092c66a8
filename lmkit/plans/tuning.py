"""Choose a landmark model: several kinds and learning rates on the same split."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.operators import models, sampling
from lmkit.operators.models import Candidate, Linear, Model, Network
from lmkit.operators.training import AdamState
from lmkit.plans.images import features
from lmkit.plans.training import default_shards
from lmkit.sources import warehouse

KINDS = (Linear(), Network())


def tune_keypoint_model(
    spark: SparkSession,
    tables_dir: str,
    kinds: Sequence[Model] = KINDS,
    rates: Sequence[float] = (1e-4, 3e-4),
    epochs: int = 5,
    batch_size: int = sampling.TRAIN_BATCH,
    seed: int = 42,
    shards: int | None = None,
) -> DataFrame:
    """Train every kind of model at every learning rate and keep the best.

    All candidates see the same batches, read once an epoch. One row per
    candidate, with its validation loss before training and after its best
    epoch. ``tuning_losses`` in the warehouse holds the loss of every epoch
    (0 is before training), ``tuned_model`` the chosen weights, which
    :func:`tuned_model` reads; both are those of the last tuning.
    """
    if len({model.kind for model in kinds}) < len(kinds):
        raise ValueError("model kinds need names of their own")
    samples = features(spark, tables_dir, seed).select("sample_id", "split", "features", "target")
    train, valid = samples.where("split = 'train'"), samples.where("split = 'valid'")
    shards = shards or default_shards(samples)
    order = sampling.shuffle_batches(train.select("sample_id", "split"), epochs, seed, shards, {"train": batch_size})
    order = warehouse.cut_lineage(order if "shard" in order.columns else order.withColumn("shard", F.lit(0)))

    candidates = [Candidate(model, float(rate), AdamState.fresh(model.init(seed))) for model in kinds for rate in rates]
    states = [[c.state for c in candidates]]
    losses = [models.losses(valid, [(c.model, c.state.weights) for c in candidates])]
    for epoch in range(1, epochs + 1):
        batches = order.where(F.col("epoch") == epoch).drop("split").join(train, "sample_id")
        for candidate, state in zip(candidates, models.train_epoch(batches, candidates, shards)):
            candidate.state = state
        states.append([c.state for c in candidates])
        losses.append(models.losses(valid, [(c.model, c.state.weights) for c in candidates]))

    rows = []
    for i, candidate in enumerate(candidates):
        usable = [(loss[i], epoch) for epoch, loss in enumerate(losses) if epoch and loss[i] is not None and math.isfinite(loss[i])]
        loss, epoch = min(usable, default=(None, None))
        rows.append((candidate.model.kind, candidate.rate, losses[0][i], epoch, loss))
    ranked = sorted((loss, rate, kind, i) for i, (kind, rate, _, _, loss) in enumerate(rows) if loss is not None)
    chosen = ranked[0][3] if ranked else None

    columns = "model_kind string, learning_rate double"
    history = [(c.model.kind, c.rate, epoch, loss[i]) for epoch, loss in enumerate(losses) for i, c in enumerate(candidates)]
    warehouse.overwrite(
        spark.createDataFrame(history, f"{columns}, epoch int, valid_loss double"), warehouse.table_location(spark, tables_dir, "tuning_losses")
    )
    best = [] if chosen is None else [(*rows[chosen][:2], rows[chosen][3], states[rows[chosen][3]][chosen].weights.tolist())]
    warehouse.overwrite(
        spark.createDataFrame(best, f"{columns}, epoch int, weights array<double>"), warehouse.table_location(spark, tables_dir, "tuned_model")
    )
    return spark.createDataFrame(
        [(*row, i == chosen) for i, row in enumerate(rows)],
        f"{columns}, initial_loss double, best_epoch int, valid_loss double, chosen boolean",
    )


def tuned_model(spark: SparkSession, tables_dir: str, kinds: Sequence[Model] = KINDS) -> tuple[Model, np.ndarray]:
    """The model chosen by the last tuning and its weights, for
    :func:`lmkit.operators.models.predict`. ``kinds`` must hold its kind."""
    stored = warehouse.read_table(spark, warehouse.table_location(spark, tables_dir, "tuned_model"))
    row = stored.first() if stored is not None else None
    if row is None:
        raise LookupError("no tuned model: run tune_keypoint_model first")
    return {model.kind: model for model in kinds}[row["model_kind"]], np.asarray(row["weights"])
