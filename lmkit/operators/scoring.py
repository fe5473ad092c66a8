"""Scoring with the linear landmark regressor, and the statistics behind
its losses and gradients.

Model: for outputs ``i = 0..135`` (x0, y0, x1, y1, ... in the centred frame)
``out_i = w[17 i + 16] + sum_{c < 16} w[17 i + c] * f_c`` where ``f`` are the
16 grid features of a face crop. As a matrix, ``W`` is 136 x 17 and
``out = W @ [f, 1]``.

- :func:`predict_linear` ships one weight vector to each executor with a
  broadcast variable (loaded once per worker) and scores Arrow batches with
  one matrix product.
- :func:`design_statistics` aggregates ``X^T X``, ``X^T Y`` and ``sum Y^2``
  over any number of samples with a partial aggregation; the mean squared
  error of *any* weights, and its gradient, follow from those few thousand
  numbers. Evaluating many checkpoints or taking a full-batch gradient step
  therefore costs one pass over the samples, not one pass per checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmkit.runtime import ship_package

N_FEATURES = 16
N_INPUTS = N_FEATURES + 1
N_OUTPUTS = 136
N_WEIGHTS = N_INPUTS * N_OUTPUTS


def weights_matrix(weights) -> np.ndarray:
    """Flat weights (index ``17 i + c``) as the 136 x 17 matrix ``W``."""
    w = np.asarray(weights, dtype=np.float64)
    if w.size != N_WEIGHTS:
        raise ValueError(f"expected {N_WEIGHTS} weights, got {w.size}")
    return w.reshape(N_OUTPUTS, N_INPUTS)


def load_weights(checkpoints: DataFrame, checkpoint_id: int) -> np.ndarray:
    """One checkpoint's weights on the driver (a single model's size)."""
    rows = checkpoints.filter(F.col("checkpoint_id") == F.lit(checkpoint_id)).select("weights").take(1)
    if not rows:
        raise KeyError(f"checkpoint {checkpoint_id} not found")
    return np.asarray(rows[0][0], dtype=np.float64)


def _design(features: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Rows with 16 finite features as an n x 17 matrix, and their mask. A box
    under 4 pixels wide or high has empty grid cells, whose mean is NaN; such
    rows are left out of predictions and errors."""
    ok = np.array(
        [f is not None and len(f) == N_FEATURES and bool(np.isfinite(np.asarray(f, dtype=np.float64)).all()) for f in features],
        dtype=bool,
    )
    x = np.ones((int(ok.sum()), N_INPUTS), dtype=np.float64)
    if ok.any():
        x[:, :N_FEATURES] = np.stack([np.asarray(f, dtype=np.float64) for f, k in zip(features, ok) if k])
    return x, ok


def predict_linear(df: DataFrame, weights, features_col: str = "features", out_col: str = "prediction") -> DataFrame:
    """:func:`predict` with the flat weights of the linear regressor."""
    return predict(df, lambda w, x: x @ w.T, weights_matrix(weights), features_col, out_col)


def predict(
    df: DataFrame,
    forward: Callable[[np.ndarray, np.ndarray], np.ndarray],
    weights: np.ndarray,
    features_col: str = "features",
    out_col: str = "prediction",
) -> DataFrame:
    """Add ``prediction`` (136 centred values) and ``elapsed_s`` (scoring
    seconds per row, the batch's time shared by its rows). Rows without a
    complete feature vector get a null prediction. ``forward(weights, inputs)``
    gives the outputs of a batch of inputs (features and a constant 1)."""
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(weights)
    cols = df.columns
    schema = ", ".join(
        [df.schema[c].simpleString() for c in cols] + [f"{out_col} array<double>", "elapsed_s double"]
    )

    def score(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = bc.value
        for pdf in it:
            start = time.perf_counter()
            x, ok = _design(pdf[features_col])
            out = forward(w, x)
            preds = [None] * len(pdf)
            for j, idx in enumerate(np.flatnonzero(ok)):
                preds[idx] = out[j].tolist()
            res = pdf.copy()
            res[out_col] = preds
            res["elapsed_s"] = (time.perf_counter() - start) / max(len(pdf), 1)
            yield res

    return df.mapInPandas(score, schema)


def squared_error(pred: Column, target: Column) -> Column:
    return F.aggregate(F.zip_with(pred, target, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def max_abs_error(pred: Column, target: Column) -> Column:
    return F.array_max(F.zip_with(pred, target, lambda a, b: F.abs(a - b)))


def pair_predictions(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Align predictions and targets by ``sample_id`` (inner match)."""
    return prediction_errors(predictions.select("sample_id", "prediction").join(targets.select("sample_id", "target"), "sample_id"))


def prediction_errors(pairs: DataFrame) -> DataFrame:
    """Squared and largest absolute error of rows with ``prediction`` and ``target``."""
    return pairs.select(
        "sample_id",
        "prediction",
        "target",
        squared_error(F.col("prediction"), F.col("target")).alias("sq_error"),
        max_abs_error(F.col("prediction"), F.col("target")).alias("max_abs_error"),
    )


_STATS_SCHEMA = "n bigint, xtx array<double>, xty array<double>, yty double"


def design_statistics(df: DataFrame, features_col: str = "features", target_col: str = "target") -> DataFrame:
    """One row ``(n, xtx, xty, yty)``: sample count, ``X^T X`` (17 x 17),
    ``X^T Y`` (17 x 136) row-major, and ``sum Y^2`` over rows with complete
    features and targets. Each partition reduces its rows with NumPy; the
    partials are summed element-wise by a grouped aggregation."""
    ship_package(df.sparkSession)

    def partial(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, xtx, xty, yty = 0, np.zeros((N_INPUTS, N_INPUTS)), np.zeros((N_INPUTS, N_OUTPUTS)), 0.0
        for pdf in it:
            x, ok = _design(pdf[features_col])
            tgt = [t for t, k in zip(pdf[target_col], ok) if k]
            if not len(tgt):
                continue
            y = np.stack([np.asarray(t, dtype=np.float64) for t in tgt])
            n += x.shape[0]
            xtx += x.T @ x
            xty += x.T @ y
            yty += float((y * y).sum())
        yield pd.DataFrame({"n": [n], "xtx": [xtx.reshape(-1).tolist()], "xty": [xty.reshape(-1).tolist()], "yty": [yty]})

    parts = df.select(features_col, target_col).mapInPandas(partial, _STATS_SCHEMA)
    long = parts.select(
        "n",
        "yty",
        F.posexplode(F.concat("xtx", "xty")).alias("idx", "v"),
    )
    sums = long.groupBy("idx").agg(F.sum("v").alias("v"))
    arrays = sums.agg(F.sort_array(F.collect_list(F.struct("idx", "v"))).alias("s")).select(
        F.transform(F.slice("s", 1, N_INPUTS * N_INPUTS), lambda e: e["v"]).alias("xtx"),
        F.transform(F.slice("s", N_INPUTS * N_INPUTS + 1, N_INPUTS * N_OUTPUTS), lambda e: e["v"]).alias("xty"),
    )
    totals = parts.agg(F.sum("n").cast("bigint").alias("n"), F.sum("yty").alias("yty"))
    one = F.lit(1).alias("_one")
    return totals.select("*", one).join(arrays.select("*", one), "_one", "left").select("n", "xtx", "xty", "yty")


def design_statistics_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`design_statistics` of each group of ``keys``, over one pass. Tasks
    reduce their rows per group, so a group of any size is summed in parts."""
    ship_package(df.sparkSession)
    fields = [df.schema[key].simpleString() for key in keys]

    def partial(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, list] = {}
        for pdf in it:
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                x, ok = _design(rows["features"])
                if not ok.any():
                    continue
                y = np.stack([np.asarray(t, dtype=np.float64) for t, k in zip(rows["target"], ok) if k])
                own = [len(x), np.concatenate([(x.T @ x).reshape(-1), (x.T @ y).reshape(-1)]), float((y * y).sum())]
                key = tuple(None if pd.isna(part) else part for part in key)
                sums[key] = [a + b for a, b in zip(sums[key], own)] if key in sums else own
        if sums:
            yield pd.DataFrame([(*key, n, products.tolist(), yty) for key, (n, products, yty) in sums.items()])

    parts = df.select(*keys, "features", "target").mapInPandas(partial, ", ".join([*fields, "n bigint, products array<double>, yty double"]))
    totals = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("yty").alias("yty"))
    summed = parts.select(*keys, F.posexplode("products").alias("idx", "v")).groupBy(*keys, "idx").agg(F.sum("v").alias("v"))
    arrays = summed.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("idx", "v"))), lambda e: e["v"]).alias("products"))
    same = [totals[key].eqNullSafe(arrays[key]) for key in keys]
    split = N_INPUTS * N_INPUTS
    return totals.join(arrays, same).select(
        *[totals[key] for key in keys],
        "n",
        F.slice("products", 1, split).alias("xtx"),
        F.slice("products", split + 1, N_INPUTS * N_OUTPUTS).alias("xty"),
        "yty",
    )


def mse_column(weights, n, xtx, xty, yty) -> Column:
    """The mean squared error of a row's weights on the samples behind its statistics."""

    def rows(weights: pd.Series, n: pd.Series, xtx: pd.Series, xty: pd.Series, yty: pd.Series) -> pd.Series:
        out = [
            None if w is None or not k or pd.isna(k) else mse_from_stats(weights_matrix(w), int(k), np.reshape(a, (N_INPUTS, N_INPUTS)), np.reshape(b, (N_INPUTS, N_OUTPUTS)), c)
            for w, k, a, b, c in zip(weights, n, xtx, xty, yty)
        ]
        return pd.Series(out, dtype="float64")

    return F.pandas_udf(rows, "double")(weights, n, xtx, xty, yty)


def stats_arrays(row) -> tuple[int, np.ndarray, np.ndarray, float]:
    n = int(row["n"] or 0)
    if n == 0 or row["xtx"] is None:
        return 0, np.zeros((N_INPUTS, N_INPUTS)), np.zeros((N_INPUTS, N_OUTPUTS)), 0.0
    return (
        n,
        np.asarray(row["xtx"], dtype=np.float64).reshape(N_INPUTS, N_INPUTS),
        np.asarray(row["xty"], dtype=np.float64).reshape(N_INPUTS, N_OUTPUTS),
        float(row["yty"]),
    )


def mse_from_stats(w: np.ndarray, n: int, xtx: np.ndarray, xty: np.ndarray, yty: float) -> float | None:
    """Mean over samples and outputs of ``(W x - y)^2`` from the statistics."""
    if n == 0:
        return None
    wt = w.T  # 17 x 136
    sse = float(np.einsum("ci,cd,di->", wt, xtx, wt) - 2.0 * np.einsum("ci,ci->", wt, xty) + yty)
    return max(sse, 0.0) / (n * N_OUTPUTS)


def gradient_from_stats(w: np.ndarray, n: int, xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Gradient of the mean squared error in the flat weights (``17 i + c``)."""
    g = 2.0 * (xtx @ w.T - xty) / (n * N_OUTPUTS)  # 17 x 136
    return g.T.reshape(-1)


def evaluate_weights(checkpoints: DataFrame, stats: DataFrame) -> DataFrame:
    """``samples`` and ``mse`` of every checkpoint row from one statistics
    row (joined to each checkpoint; the statistics are a single row)."""
    ship_package(checkpoints.sparkSession)
    one = F.lit(1).alias("_one")
    joined = checkpoints.select("*", one).join(F.broadcast(stats.select("*", one)), "_one").drop("_one")

    def mse_rows(weights: pd.Series, n: pd.Series, xtx: pd.Series, xty: pd.Series, yty: pd.Series) -> pd.Series:
        out = []
        for w, k, a, b, c in zip(weights, n, xtx, xty, yty):
            k = int(k or 0)
            if k == 0:
                out.append(None)
                continue
            out.append(
                mse_from_stats(
                    weights_matrix(w), k, np.asarray(a).reshape(N_INPUTS, N_INPUTS),
                    np.asarray(b).reshape(N_INPUTS, N_OUTPUTS), float(c),
                )
            )
        return pd.Series(out, dtype="float64")

    mse = F.pandas_udf(mse_rows, "double")
    return joined.select(
        *[c for c in checkpoints.columns if c != "weights"],
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("samples"),
        mse(F.col("weights"), F.col("n"), F.col("xtx"), F.col("xty"), F.col("yty")).alias("mse"),
    )
