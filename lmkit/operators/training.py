"""Training the linear landmark regressor on Spark.

Mini-batch Adam is sequential within a run of batches, so each epoch splits
the training samples into ``shards``: every shard runs Adam over its own
shuffled batches inside one task (rows arrive sorted by position), starting
from the same parameters and moments, and the shards' results are averaged
weighted by their rows (local SGD / federated averaging). Only parameters
(shards x model size) reach the driver; samples and per-step losses stay in
Spark. ``shards`` trades statistical efficiency for parallelism and is an
explicit parameter; one shard equals plain sequential Adam.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmkit.operators import scoring
from lmkit.runtime import ship_package

BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8


@dataclass
class AdamState:
    weights: np.ndarray  # flat, 17 i + c
    m: np.ndarray
    v: np.ndarray
    t: int = 0

    @staticmethod
    def fresh(weights: np.ndarray) -> "AdamState":
        w = np.asarray(weights, dtype=np.float64).copy()
        return AdamState(w, np.zeros_like(w), np.zeros_like(w), 0)


def adam_update(state: AdamState, grad: np.ndarray, lr: float) -> AdamState:
    """One Adam step (bias-corrected) on flat weights."""
    t = state.t + 1
    m = BETA1 * state.m + (1 - BETA1) * grad
    v = BETA2 * state.v + (1 - BETA2) * grad * grad
    m_hat = m / (1 - BETA1**t)
    v_hat = v / (1 - BETA2**t)
    w = state.weights - lr * m_hat / (np.sqrt(v_hat) + EPSILON)
    return AdamState(w, m, v, t)


def initial_weights(seed: int = 42, scale: float = 0.01) -> np.ndarray:
    """Small seeded random weights for a new run."""
    return np.random.default_rng(seed).normal(0.0, scale, scoring.N_WEIGHTS)


def batch_loss_and_grad(w_flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error of one batch and its gradient in the flat weights."""
    w = w_flat.reshape(scoring.N_OUTPUTS, scoring.N_INPUTS)
    resid = x @ w.T - y
    n = x.shape[0] * scoring.N_OUTPUTS
    loss = float((resid * resid).sum() / n)
    grad = (2.0 / n) * (resid.T @ x)  # 136 x 17
    return loss, grad.reshape(-1)


_SHARD_SCHEMA = (
    "kind string, shard int, step int, batch bigint, loss double, rows bigint, "
    "weights array<double>, m array<double>, v array<double>, t int"
)


def run_shards(batches: DataFrame, state: AdamState, lr: float, shards: int, dealt: bool = False) -> DataFrame:
    """Run Adam over each shard's batches in position order.

    ``batches`` has ``shard``, ``batch``, ``position``, ``features`` and
    ``target``; with ``dealt`` its partitions are the shards already, as
    :func:`lmkit.operators.sampling.deal_to_shards` leaves them. Returns per-step rows (``kind='step'``: step loss before the
    update) and one ``kind='params'`` row per shard with its final weights,
    moments, step count, rows and the sum of its step losses."""
    spark = batches.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast((state.weights, state.m, state.v, state.t))

    def train(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w0, m0, v0, t0 = bc.value

        class Shard:
            def __init__(self, shard_id):
                self.id = shard_id
                self.st = AdamState(np.array(w0), np.array(m0), np.array(v0), int(t0))
                self.rows = 0
                self.step = 0
                self.batch = None
                self.xs, self.ys = [], []
                self.steps = []

            def flush(self):
                if not self.xs:
                    return
                x, y = np.vstack(self.xs), np.vstack(self.ys)
                loss, grad = batch_loss_and_grad(self.st.weights, x, y)
                self.st = adam_update(self.st, grad, lr)
                self.step += 1
                self.steps.append((self.step, self.batch, loss, x.shape[0]))
                self.xs, self.ys = [], []

            def result(self) -> pd.DataFrame:
                self.flush()
                k = len(self.steps)
                steps = pd.DataFrame(
                    {
                        "kind": ["step"] * k, "shard": [self.id] * k,
                        "step": [s[0] for s in self.steps], "batch": [s[1] for s in self.steps],
                        "loss": [s[2] for s in self.steps], "rows": [s[3] for s in self.steps],
                        "weights": [None] * k, "m": [None] * k, "v": [None] * k, "t": [None] * k,
                    }
                )
                params = pd.DataFrame(
                    {
                        "kind": ["params"], "shard": [self.id], "step": [self.step], "batch": [None],
                        "loss": [float(sum(s[2] for s in self.steps))], "rows": [self.rows],
                        "weights": [self.st.weights.tolist()],
                        "m": [self.st.m.tolist()], "v": [self.st.v.tolist()], "t": [self.st.t],
                    }
                )
                return pd.concat([steps, params], ignore_index=True)

        current = None
        for pdf in it:
            if pdf.empty:
                continue
            x, ok = scoring._design(pdf["features"])
            ys = [t for t, k in zip(pdf["target"], ok) if k]
            bs = pdf["batch"].to_numpy()[ok]
            sh = pdf["shard"].to_numpy()[ok]
            for j in range(x.shape[0]):
                if current is None or sh[j] != current.id:
                    if current is not None:
                        yield current.result()
                    current = Shard(int(sh[j]))
                if current.batch is not None and bs[j] != current.batch:
                    current.flush()
                current.batch = int(bs[j])
                current.xs.append(x[j : j + 1])
                current.ys.append(np.asarray(ys[j], dtype=np.float64)[None, :])
                current.rows += 1
        if current is not None:
            yield current.result()

    parts = batches if dealt else batches.repartitionById(shards, F.col("shard").cast("int"))
    ordered = parts.sortWithinPartitions("shard", "position")
    return ordered.select("shard", "batch", "position", "features", "target").mapInPandas(train, _SHARD_SCHEMA)


def average_shards(params_rows: list, previous: AdamState) -> AdamState:
    """Row-weighted average of the shards' weights and moments."""
    if not params_rows:
        return previous
    total = sum(int(r["rows"]) for r in params_rows)
    w = sum(np.asarray(r["weights"]) * int(r["rows"]) for r in params_rows) / total
    m = sum(np.asarray(r["m"]) * int(r["rows"]) for r in params_rows) / total
    v = sum(np.asarray(r["v"]) * int(r["rows"]) for r in params_rows) / total
    t = max(int(r["t"]) for r in params_rows)
    return AdamState(w, m, v, t)


def batch_losses(scored: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch, the mean squared error over its rows and 136 outputs.
    ``scored`` has ``sample_id``, ``prediction``, ``target``; ``batches`` has
    ``sample_id`` and ``batch``."""
    se = scoring.squared_error(F.col("prediction"), F.col("target"))
    joined = scored.select("sample_id", se.alias("_se")).join(batches.select("sample_id", "batch"), "sample_id")
    return joined.groupBy("batch").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        (F.sum("_se") / (F.count(F.lit(1)) * scoring.N_OUTPUTS)).alias("mse"),
    )


def improving_flags(valid_losses: list[float]) -> list[bool]:
    """Strictly below every earlier usable loss; NaN never improves."""
    best = float("inf")
    out = []
    for v in valid_losses:
        ok = v is not None and not np.isnan(v) and v < best
        out.append(bool(ok))
        if v is not None and not np.isnan(v):
            best = min(best, v)
    return out


def adam_first_step(weights: np.ndarray, grad: np.ndarray, lr: float) -> np.ndarray:
    """A first Adam step from zero moments: ``w - lr g / (|g| + eps)``."""
    return adam_update(AdamState.fresh(weights), grad, lr).weights
