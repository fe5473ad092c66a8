"""Kinds of landmark regressors, and training several of them side by side.

A model kind is any object with ``kind`` and the methods of :class:`Model`;
Spark sends it to the executors, so it holds parameters, not data. Inputs are
the 16 features of a face and a constant 1, outputs its 136 centred values.

:func:`train_epoch` trains all candidates in one pass: a task reads a shard's
batches in order and takes one Adam step per batch for each candidate. The
shards' parameters are then averaged by Spark, weighted by rows, so the
size of what reaches the driver doesn't depend on the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmkit.operators import scoring, training
from lmkit.operators.training import AdamState
from lmkit.runtime import ship_package


class Model(Protocol):
    kind: str

    def init(self, seed: int) -> np.ndarray:
        """New weights as a flat array."""

    def forward(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Outputs (rows x 136) for inputs (rows x 17)."""

    def gradient(self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Gradient of the mean squared error, in the order of the weights."""


@dataclass(frozen=True)
class Linear:
    """One weight per input and output, as stored checkpoints have them."""

    kind: str = "linear"

    def init(self, seed: int) -> np.ndarray:
        return training.initial_weights(seed)

    def forward(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return inputs @ scoring.weights_matrix(weights).T

    def gradient(self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return training.batch_loss_and_grad(weights, inputs, targets)[1]


@dataclass(frozen=True)
class Network:
    """A hidden layer of ``hidden`` tanh units between inputs and outputs."""

    hidden: int = 32
    kind: str = "network"

    def init(self, seed: int) -> np.ndarray:
        draws = np.random.default_rng(seed)
        first = draws.normal(0.0, scoring.N_INPUTS**-0.5, scoring.N_INPUTS * self.hidden)
        return np.concatenate([first, draws.normal(0.0, 0.01, (self.hidden + 1) * scoring.N_OUTPUTS)])

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = scoring.N_INPUTS * self.hidden
        return weights[:cut].reshape(scoring.N_INPUTS, self.hidden), weights[cut:].reshape(self.hidden + 1, scoring.N_OUTPUTS)

    def _activations(self, first: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.hstack([np.tanh(inputs @ first), np.ones((len(inputs), 1))])

    def forward(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        first, second = self._layers(weights)
        return self._activations(first, inputs) @ second

    def gradient(self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        first, second = self._layers(weights)
        active = self._activations(first, inputs)
        slope = 2.0 * (active @ second - targets) / targets.size
        hidden = active[:, :-1]
        back = (slope @ second[:-1].T) * (1.0 - hidden**2)
        return np.concatenate([(inputs.T @ back).reshape(-1), (active.T @ slope).reshape(-1)])


@dataclass
class Candidate:
    """A model in training: its kind, learning rate and optimiser state."""

    model: Model
    rate: float
    state: AdamState


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and targets of the rows whose features are complete."""
    inputs, complete = scoring._design(rows["features"])
    targets = [np.asarray(target, dtype=np.float64) for target, ok in zip(rows["target"], complete) if ok]
    return inputs, np.stack(targets) if targets else np.zeros((0, scoring.N_OUTPUTS))


def _whole_batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Shard and rows of each training batch. Rows come in order, but a batch
    may be spread over several of Arrow's."""
    key, parts = None, []
    for frame in frames:
        for next_key, rows in frame.groupby(["shard", "batch"], sort=False):
            if next_key != key and parts:
                yield key[0], pd.concat(parts)
                parts = []
            key = next_key
            parts.append(rows)
    if parts:
        yield key[0], pd.concat(parts)


def train_epoch(batches: DataFrame, candidates: Sequence[Candidate], shards: int) -> list[AdamState]:
    """New state of every candidate after one pass over ``batches`` (``shard``,
    ``batch``, ``position``, ``features``, ``target``). Rows without complete
    features are left out; without any rows the states stay as they are."""
    ship_package(batches.sparkSession)
    shared = batches.sparkSession.sparkContext.broadcast([(c.state.weights, c.state.m, c.state.v, c.state.t) for c in candidates])
    kinds = [(c.model, c.rate) for c in candidates]

    def results(states: list[AdamState], rows: int) -> pd.DataFrame:
        values = [(np.concatenate([s.weights, s.m, s.v]) * rows).tolist() for s in states]
        return pd.DataFrame({"candidate": range(len(states)), "rows": rows, "t": [s.t for s in states], "weighted": values})

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, states, rows = None, [], 0
        for shard, batch in _whole_batches(frames):
            if shard != current:
                if rows:
                    yield results(states, rows)
                current, states, rows = shard, [AdamState(*state) for state in shared.value], 0
            inputs, targets = _arrays(batch)
            if len(inputs):
                rows += len(inputs)
                states = [
                    training.adam_update(state, model.gradient(state.weights, inputs, targets), rate)
                    for state, (model, rate) in zip(states, kinds)
                ]
        if rows:
            yield results(states, rows)

    ordered = batches.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "position")
    trained = ordered.select("shard", "batch", "features", "target").mapInPandas(
        train, "candidate int, rows bigint, t int, weighted array<double>"
    )
    averages = (
        trained.select("candidate", "rows", "t", F.posexplode("weighted").alias("place", "value"))
        .groupBy("candidate", "place")
        .agg((F.sum("value") / F.sum("rows")).alias("value"), F.max("t").alias("t"))
        .groupBy("candidate")
        .agg(F.max("t").alias("t"), F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda e: e["value"]).alias("values"))
    )
    states = [c.state for c in candidates]
    for row in averages.collect():
        states[row["candidate"]] = AdamState(*np.split(np.asarray(row["values"]), 3), row["t"])
    return states


def losses(samples: DataFrame, models: Sequence[tuple[Model, np.ndarray]]) -> list[float | None]:
    """Mean squared error of each (model, weights) over all ``samples`` with
    complete features and all outputs, in one pass; None without samples."""
    ship_package(samples.sparkSession)
    shared = samples.sparkSession.sparkContext.broadcast([weights for _, weights in models])
    kinds = [model for model, _ in models]

    def errors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inputs, targets = _arrays(frame)
            sums = [float(((model.forward(w, inputs) - targets) ** 2).sum()) for model, w in zip(kinds, shared.value)]
            yield pd.DataFrame({"model": range(len(sums)), "n_values": targets.size, "error": sums})

    parts = samples.select("features", "target").mapInPandas(errors, "model int, n_values bigint, error double")
    found = {r["model"]: r["mse"] for r in parts.groupBy("model").agg(F.expr("try_divide(sum(error), sum(n_values))").alias("mse")).collect()}
    return [found.get(i) for i in range(len(models))]


def predict(samples: DataFrame, model: Model, weights: np.ndarray) -> DataFrame:
    """Add ``prediction`` (136 centred values; null without complete features)
    and ``elapsed_s`` to ``samples``."""
    return scoring.predict(samples, model.forward, np.asarray(weights, dtype=np.float64))
