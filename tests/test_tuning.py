"""Model kinds, and tuning several candidates, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from lmkit.operators import models, training
from lmkit.operators.training import AdamState
from lmkit.plans import tuning
from lmkit.plans.images import features
from lmkit.sources import warehouse


@pytest.mark.parametrize("model", tuning.KINDS, ids=lambda model: model.kind)
def test_gradients_equal_finite_differences(model):
    draws = np.random.default_rng(7)
    inputs, targets = np.hstack([draws.uniform(-1, 1, (9, 16)), np.ones((9, 1))]), draws.normal(0, 0.3, (9, 136))
    weights = model.init(3)
    gradient = model.gradient(weights, inputs, targets)
    assert gradient.shape == weights.shape

    def loss(w):
        return np.mean((model.forward(w, inputs) - targets) ** 2)

    for place in draws.integers(0, len(weights), 25):
        step = np.zeros_like(weights)
        step[place] = 1e-5
        assert (loss(weights + step) - loss(weights - step)) / 2e-5 == pytest.approx(gradient[place], abs=1e-8)


def test_an_epoch_equals_plain_adam_in_every_shard(spark):
    draws = np.random.default_rng(2)
    rows = [(i % 2, i // 20, i, draws.uniform(-1, 1, 16).tolist(), draws.normal(0, 0.3, 136).tolist()) for i in range(90)]
    rows.append((0, 4, 90, None, [0.0] * 136))
    batches = spark.createDataFrame(rows, "shard int, batch bigint, position bigint, features array<double>, target array<double>").repartition(5)
    candidates = [models.Candidate(m, rate, AdamState.fresh(m.init(1))) for m in tuning.KINDS for rate in (1e-3, 1e-2)]
    for candidate, got in zip(candidates, models.train_epoch(batches, candidates, 2)):
        ends = []
        for shard in (0, 1):
            state = candidate.state
            for batch in range(5):
                own = [r for r in rows if r[0] == shard and r[1] == batch and r[3]]
                inputs = np.hstack([np.array([r[3] for r in own]), np.ones((len(own), 1))])
                state = training.adam_update(state, candidate.model.gradient(state.weights, inputs, np.array([r[4] for r in own])), candidate.rate)
            ends.append(state)
        np.testing.assert_allclose(got.weights, (ends[0].weights + ends[1].weights) / 2, atol=1e-12)
        np.testing.assert_allclose(got.v, (ends[0].v + ends[1].v) / 2, atol=1e-15)
        assert got.t == 5


def test_the_chosen_model_scores_as_it_was_validated(spark, sf001):
    class Average:
        """A caller's own kind: the same face for every image."""

        kind = "average"

        def init(self, seed):
            return np.zeros(136)

        def forward(self, weights, inputs):
            return np.tile(weights, (len(inputs), 1))

        def gradient(self, weights, inputs, targets):
            return 2 * (weights - targets.mean(axis=0)) / 136

    kinds = (*tuning.KINDS, Average())
    rows = tuning.tune_keypoint_model(spark, sf001, kinds, rates=(1e-3, 1e-2), epochs=2).collect()
    assert {(r["model_kind"], r["learning_rate"]) for r in rows} == {(m.kind, rate) for m in kinds for rate in (1e-3, 1e-2)}
    assert all(r["valid_loss"] < r["initial_loss"] for r in rows)
    best = min(rows, key=lambda r: (r["valid_loss"], r["learning_rate"], r["model_kind"]))
    assert [r for r in rows if r["chosen"]] == [best]
    model, weights = tuning.tuned_model(spark, sf001, kinds)
    assert model.kind == best["model_kind"]
    scored = models.predict(features(spark, sf001).where("split = 'valid'"), model, weights).where("prediction is not null").collect()
    assert np.mean([(np.array(r["prediction"]) - r["target"]) ** 2 for r in scored]) == pytest.approx(best["valid_loss"], rel=1e-9)
    history = warehouse.read_table(spark, warehouse.table_location(spark, sf001, "tuning_losses")).collect()
    assert len(history) == len(rows) * 3
    own = {r["epoch"]: r["valid_loss"] for r in history if (r["model_kind"], r["learning_rate"]) == (best["model_kind"], best["learning_rate"])}
    assert (own[0], own[best["best_epoch"]]) == (best["initial_loss"], best["valid_loss"])
    # Without a weight for the features, the loss before training is the mean square of the targets.
    average = next(r for r in rows if r["model_kind"] == "average")
    assert average["initial_loss"] == pytest.approx(np.mean([np.square(r["target"]) for r in scored]), rel=1e-9)
