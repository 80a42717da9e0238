"""The attention model's learning steps, on ids made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from spokes.llm import attention

SIZE, LENGTHS = 500, np.array([1, 300, 0, 16, 33, 3500])


@pytest.fixture
def ids():
    ids = np.random.default_rng(3).integers(0, SIZE, LENGTHS.sum())
    ids[np.cumsum(LENGTHS)[LENGTHS > 0] - 1] = SIZE - 1
    return ids


@pytest.fixture
def model():
    kind = np.random.default_rng(4).integers(0, attention.CLASSES, SIZE)
    return attention.AttentionModel(attention.first_weights(SIZE), kind, np.zeros(SIZE, np.float32))


def test_a_pass_looks_subwords_up_about_once(ids, model, monkeypatch):
    looked_up, steps = [], attention.gradients
    monkeypatch.setattr(attention, "gradients", lambda w, inputs, *rest: looked_up.append(inputs.size) or steps(w, inputs, *rest))
    attention.Learner(model).learn(ids, LENGTHS, 1, lambda seen: 0.0)
    assert len(ids) <= sum(looked_up) < 1.25 * len(ids)


def test_gradients_are_those_of_the_scores(ids, model):
    places, counted, first = attention.blocks(LENGTHS)
    inputs = attention.previous(ids, LENGTHS).take(places).take(attention.with_blocks_before(np.arange(len(places) // attention.RUN)), 0)
    g = attention.gradients(model.weights, inputs, first, model.kind[ids[places]].ravel(), counted.ravel())
    whole = np.zeros_like(model.weights["subword"])
    whole[g["seen"]] = g["subword"]
    g["subword"] = whole
    rng = np.random.default_rng(5)
    for name, weights in model.weights.items():
        way, before, loss = rng.normal(size=weights.shape).astype(np.float32), weights.copy(), []
        for step in (1e-3, -1e-3):
            weights[...] = before + np.float32(step) * way
            loss.append(-attention.score(model, ids, LENGTHS)[0].mean())
        weights[...] = before
        assert (loss[0] - loss[1]) / 2e-3 == pytest.approx((g[name] * way).sum(), abs=1e-3), name
