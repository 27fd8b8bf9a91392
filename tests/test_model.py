"""The model's arithmetic: golden forward pass, exact gradients, Adam resume."""

from __future__ import annotations

import numpy as np
import pytest

from clickflow.operators import network


def _tiny():
    dense = [(np.array([[1.0, 0.0], [1.0, 1.0]]), np.array([0.0, -1.0]))]
    final = [(np.array([[1, 1, 1, 1, -0.5], [0, 0, 1, -1, 0]], dtype=float),
              np.array([0.5, 0.0])),
             (np.array([[0.25, 1.0]]), np.array([-1.0]))]
    return dense, final


def test_golden_forward_pass():
    dense_layers, final_layers = _tiny()
    x = np.array([[1.0, 2.0]])
    emb = np.array([[[3.0, 4.0], [5.0, 6.0]]])
    v0 = network.dense_tower(x, dense_layers)
    assert v0.tolist() == [[1.0, 2.0]]
    z, _ = network.interactions(v0, emb)
    assert z.tolist() == [[1.0, 2.0, 11.0, 17.0, 39.0]]
    assert network.forward(x, emb, dense_layers, final_layers).tolist() == [2.0]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    dense = [(rng.normal(size=(4, 3)), rng.normal(size=4)),
             (rng.normal(size=(2, 4)), rng.normal(size=2))]
    final = [(rng.normal(size=(5, 2 + 6)), rng.normal(size=5)),
             (rng.normal(size=(1, 5)), rng.normal(size=1))]
    x = rng.normal(size=(7, 3))
    emb = rng.normal(size=(7, 3, 2))
    y = rng.integers(0, 2, size=7).astype(float)

    def loss():
        return network.log_loss(network.forward(x, emb, dense, final), y).sum()

    _, dg, fg, eg = network.gradient_sums(x, emb, y, dense, final, with_embeddings=True)
    for layers, grads in ((dense, dg), (final, fg)):
        for (w, _), (gw, _) in zip(layers, grads):
            for idx in [(0, 0), (w.shape[0] - 1, w.shape[1] - 1)]:
                old = w[idx]
                w[idx] = old + 1e-6
                up = loss()
                w[idx] = old - 1e-6
                down = loss()
                w[idx] = old
                assert gw[idx] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-7)
    old = emb[2, 1, 0]
    emb[2, 1, 0] = old + 1e-6
    up = loss()
    emb[2, 1, 0] = old - 1e-6
    down = loss()
    emb[2, 1, 0] = old
    assert eg[2, 1, 0] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-7)


def test_adam_resume_matches_unbroken_run():
    rng = np.random.default_rng(2)
    grads = [rng.normal(size=3) for _ in range(6)]
    p1, m1, v1 = np.zeros(3), np.zeros(3), np.zeros(3)
    for t, g in enumerate(grads, start=1):
        network.adam_update(p1, g, m1, v1, t, 0.01)
    p2, m2, v2 = np.zeros(3), np.zeros(3), np.zeros(3)
    for t, g in enumerate(grads[:3], start=1):
        network.adam_update(p2, g, m2, v2, t, 0.01)
    saved = (p2.copy(), m2.copy(), v2.copy())
    p3, m3, v3 = saved
    for t, g in enumerate(grads[3:], start=4):
        network.adam_update(p3, g, m3, v3, t, 0.01)
    assert np.allclose(p1, p3, rtol=1e-12)
