"""The gradients of the recurrent model."""

from __future__ import annotations

import numpy as np
import pytest

from tradelens.llm import gated_model


@pytest.mark.parametrize("name", ["inputs", "gates", "candidate", "class_out", "class_bias", "word_out", "word_bias"])
def test_gradients_are_the_slope_of_the_loss(name):
    draw = np.random.default_rng(3)
    p = gated_model.new_parameters(draw.random(gated_model.SYMBOLS) * 9)
    p = {k: v + draw.normal(0, 0.3, v.shape).astype(np.float32) for k, v in p.items()}
    symbols = draw.integers(0, gated_model.SYMBOLS, (6, 5))
    symbols[4:, :2] = gated_model.PADDING
    found, loss = gated_model.gradients(p, symbols, 0)
    lengths = (symbols != gated_model.PADDING).sum(axis=0)
    texts = np.concatenate([symbols[:n, i] for i, n in enumerate(lengths)])
    whole = gated_model.log_likelihood(p, texts, np.append(0, np.cumsum(lengths)), 0).sum()
    assert np.isclose(loss, -whole / len(texts), rtol=1e-5)
    # A step along the gradient changes the loss by its squared length.
    step = 0.01 / np.linalg.norm(found[name])
    up, down = (gated_model.gradients(p | {name: p[name] + s * found[name]}, symbols, 0)[1] for s in (step, -step))
    assert np.isclose((up - down) / (2 * step), (found[name].astype(float) ** 2).sum(), rtol=0.02)
