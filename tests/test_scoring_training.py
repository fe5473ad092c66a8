"""Linear scoring, statistics-based losses and the sharded trainer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lmkit.operators import sampling, scoring, training


def _samples(spark, n=300, seed=0, split="train"):
    rng = np.random.default_rng(seed)
    feats = rng.uniform(-1, 1, (n, 16))
    true_w = rng.normal(0, 0.2, (136, 17))
    x = np.hstack([feats, np.ones((n, 1))])
    y = x @ true_w.T
    rows = [(f"s{i:04d}", split, feats[i].tolist(), y[i].tolist()) for i in range(n)]
    df = spark.createDataFrame(rows, "sample_id string, split string, features array<double>, target array<double>")
    return df, x, y


def test_predict_linear_matches_numpy(spark):
    df, x, _ = _samples(spark, 50)
    w = np.random.default_rng(1).normal(0, 1, scoring.N_WEIGHTS)
    got = {r["sample_id"]: r["prediction"] for r in scoring.predict_linear(df, w).collect()}
    want = x @ w.reshape(136, 17).T
    for i in range(50):
        np.testing.assert_allclose(got[f"s{i:04d}"], want[i], rtol=1e-12, atol=1e-12)


def test_statistics_give_direct_mse_and_gradient(spark):
    df, x, y = _samples(spark, 200)
    w = np.random.default_rng(2).normal(0, 0.1, scoring.N_WEIGHTS)
    row = scoring.design_statistics(df.repartition(5)).collect()[0]
    n, xtx, xty, yty = scoring.stats_arrays(row)
    wm = w.reshape(136, 17)
    resid = x @ wm.T - y
    assert n == 200
    assert abs(scoring.mse_from_stats(wm, n, xtx, xty, yty) - (resid**2).mean()) < 1e-10
    direct_grad = (2.0 / (200 * 136)) * (resid.T @ x)
    np.testing.assert_allclose(scoring.gradient_from_stats(wm, n, xtx, xty), direct_grad.reshape(-1), atol=1e-12)
    # finite differences on one weight
    k, h = 17 * 3 + 5, 1e-6
    wp = w.copy()
    wp[k] += h
    fd = (((x @ wp.reshape(136, 17).T - y) ** 2).mean() - (resid**2).mean()) / h
    assert abs(fd - scoring.gradient_from_stats(wm, n, xtx, xty)[k]) < 1e-4


def test_evaluate_weights_per_checkpoint(spark):
    df, x, y = _samples(spark, 120)
    stats = scoring.design_statistics(df)
    ws = [np.random.default_rng(s).normal(0, 0.1, scoring.N_WEIGHTS) for s in range(3)]
    ck = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(ws)], "checkpoint_id bigint, weights array<double>")
    got = {r["checkpoint_id"]: r["mse"] for r in scoring.evaluate_weights(ck, stats).collect()}
    for i, w in enumerate(ws):
        assert abs(got[i] - ((x @ w.reshape(136, 17).T - y) ** 2).mean()) < 1e-10


def test_one_shard_equals_sequential_adam(spark):
    df, x, y = _samples(spark, 150)
    order = sampling.shuffle_batches(df.select("sample_id", "split"), epochs=1, seed=5)
    batches = order.withColumn("shard", F.lit(0)).join(df.select("sample_id", "features", "target"), "sample_id")
    state = training.AdamState.fresh(training.initial_weights(3))
    out = training.run_shards(batches, state, 1e-3, 1)
    params = [r.asDict() for r in out.filter(F.col("kind") == "params").collect()]
    got = training.average_shards(params, state)
    pos = {r["sample_id"]: r["position"] for r in order.collect()}
    idx = sorted(range(150), key=lambda i: pos[f"s{i:04d}"])
    st = training.AdamState.fresh(training.initial_weights(3))
    for b in range(0, 150, 64):
        sel = idx[b : b + 64]
        _, g = training.batch_loss_and_grad(st.weights, x[sel], y[sel])
        st = training.adam_update(st, g, 1e-3)
    np.testing.assert_allclose(got.weights, st.weights, atol=1e-12)
    assert got.t == 3


def test_several_shards_reduce_the_loss(spark):
    df, x, y = _samples(spark, 400)
    order = sampling.shuffle_batches(df.select("sample_id", "split"), epochs=1, seed=5, shards=4)
    batches = order.join(df.select("sample_id", "features", "target"), "sample_id")
    state = training.AdamState.fresh(training.initial_weights(3))
    before = ((x @ state.weights.reshape(136, 17).T - y) ** 2).mean()
    for _ in range(3):
        params = [r.asDict() for r in training.run_shards(batches, state, 1e-2, 4).filter(F.col("kind") == "params").collect()]
        state = training.average_shards(params, state)
    after = ((x @ state.weights.reshape(136, 17).T - y) ** 2).mean()
    assert after < before


def test_improving_flags():
    assert training.improving_flags([0.5, 0.3, 0.3, float("nan"), 0.4]) == [True, True, False, False, False]


def test_adam_first_step_formula():
    w = np.array([1.0, -2.0, 0.5])
    g = np.array([0.3, -4.0, 0.0])
    np.testing.assert_allclose(training.adam_first_step(w, g, 1e-4), w - 1e-4 * g / (np.abs(g) + 1e-8))
