"""The click model's arithmetic on one batch of rows, in NumPy.

This is the per-partition helper that model jobs run inside ``mapInArrow``:
a dense tower (ReLU after every layer), pairwise dot products between the
dense vector and the embedded vectors, and a final tower (ReLU between
layers, linear output), plus the exact gradient of the log loss.  Spark
partitions the rows and sums the gradients; nothing here sees a whole table.
"""

from __future__ import annotations

import numpy as np

Layers = list[tuple[np.ndarray, np.ndarray]]


def pair_indices(n_vectors: int) -> tuple[np.ndarray, np.ndarray]:
    """Row-major strict upper triangle: (0,1), (0,2), ..., (n-2, n-1)."""
    return np.triu_indices(n_vectors, k=1)


def gather(tables: list[np.ndarray], idx: np.ndarray) -> np.ndarray:
    """[B, F, D] vectors of the indices [B, F]; an index outside its table is an error."""
    out = np.empty((*idx.shape, tables[0].shape[1]))
    for i, table in enumerate(tables):
        if len(idx) and (idx[:, i].min() < 0 or idx[:, i].max() >= len(table)):
            raise ValueError(f"index out of range for embedding table {i}")
        out[:, i] = table[idx[:, i]]
    return out


def _tower(x: np.ndarray, layers: Layers, relu_last: bool):
    """The stack's output, and the input and output of every layer."""
    steps = []
    h = x
    for i, (w, b) in enumerate(layers):
        a = h @ w.T
        a += b
        if relu_last or i < len(layers) - 1:
            np.maximum(a, 0.0, out=a)
        steps.append((h, a))
        h = a
    return h, steps


def interactions(v0: np.ndarray, embedded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``z = [v0, vi·vj for i < j]`` with v0 first; also returns the stacked vectors."""
    stacked = np.concatenate([v0[:, None, :], embedded], axis=1)
    gram = stacked @ stacked.transpose(0, 2, 1)
    n = stacked.shape[1]
    iu, ju = pair_indices(n)
    pairs = np.take(gram.reshape(len(gram), n * n), iu * n + ju, axis=1)
    return np.concatenate([v0, pairs], axis=1), stacked


def dense_tower(dense: np.ndarray, dense_layers: Layers) -> np.ndarray:
    return _tower(dense, dense_layers, relu_last=True)[0]


def final_tower(z: np.ndarray, final_layers: Layers) -> np.ndarray:
    """Logits of interaction features."""
    return _tower(z, final_layers, relu_last=False)[0][:, 0]


def forward(dense: np.ndarray, embedded: np.ndarray, dense_layers: Layers,
            final_layers: Layers) -> np.ndarray:
    """Logits of a batch: ``dense`` is [B, 13], ``embedded`` is [B, F, D]."""
    v0 = dense_tower(dense, dense_layers)
    return final_tower(interactions(v0, embedded)[0], final_layers)


def log_loss(logit: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Per-row binary cross-entropy of logits, finite for any logit."""
    return np.maximum(logit, 0.0) - logit * label + np.log1p(np.exp(-np.abs(logit)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-x[pos]))
    e = np.exp(x[~pos])
    out[~pos] = e / (1.0 + e)
    return out


def _tower_gradients(grad: np.ndarray, steps: list, layers: Layers, relu_last: bool):
    """Summed ``(dW, db)`` of every layer, given the gradient of the stack's output.

    Also returns the gradient of the first layer's output before its bias.
    """
    sums = []
    for i in range(len(layers) - 1, -1, -1):
        h, a = steps[i]
        if relu_last or i < len(layers) - 1:
            grad = grad * (a > 0)
        sums.append((grad.T @ h, grad.sum(axis=0)))
        if i:
            grad = grad @ layers[i][0]
    return sums[::-1], grad


def gradient_sums(dense: np.ndarray, embedded: np.ndarray, label: np.ndarray,
                  dense_layers: Layers, final_layers: Layers, with_embeddings: bool = False):
    """Summed loss gradients over a batch.

    Returns ``(loss_sum, dense_grads, final_grads, embedded_grads)`` where the
    layer gradients are lists of ``(dW, db)`` sums over the batch's rows and
    ``embedded_grads`` is [B, F, D] (only with ``with_embeddings``).
    """
    v0, dense_steps = _tower(dense, dense_layers, relu_last=True)
    z, stacked = interactions(v0, embedded)
    out, final_steps = _tower(z, final_layers, relu_last=False)
    logit = out[:, 0]
    loss_sum = float(log_loss(logit, label).sum())

    final_grads, grad = _tower_gradients((sigmoid(logit) - label)[:, None], final_steps,
                                         final_layers, relu_last=False)
    dz = grad @ final_layers[0][0]

    d, n_vec = v0.shape[1], stacked.shape[1]
    emb_grads = None
    if with_embeddings:
        iu, ju = pair_indices(n_vec)
        both = np.zeros((n_vec, n_vec), np.int64)  # where dz has the pair; 0 for none
        both[iu, ju] = both[ju, iu] = np.arange(1, len(iu) + 1)
        padded = np.concatenate([np.zeros((len(dz), 1)), dz[:, d:]], axis=1)
        d_stacked = np.take(padded, both.ravel(), axis=1).reshape(-1, n_vec, n_vec) @ stacked
        from_pairs, emb_grads = d_stacked[:, 0, :], d_stacked[:, 1:, :]
    else:  # only the pairs with v0, which come first
        from_pairs = (dz[:, None, d:d + n_vec - 1] @ embedded)[:, 0, :]
    dense_grads, _ = _tower_gradients(dz[:, :d] + from_pairs, dense_steps, dense_layers,
                                      relu_last=True)
    return loss_sum, dense_grads, final_grads, emb_grads


def adam_update(param: np.ndarray, grad: np.ndarray, m: np.ndarray, v: np.ndarray,
                step: int, lr: float, beta1: float = 0.9, beta2: float = 0.999,
                eps: float = 1e-8) -> None:
    """One Adam step with bias correction, in place (``step`` counts from 1)."""
    m *= beta1
    m += (1 - beta1) * grad
    v *= beta2
    v += (1 - beta2) * grad * grad
    m_hat = m / (1 - beta1 ** step)
    v_hat = v / (1 - beta2 ** step)
    param -= lr * m_hat / (np.sqrt(v_hat) + eps)
