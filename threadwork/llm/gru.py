"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Both directions run side by side as one batch: arrays have a leading axis of
two, the second holding the sequence back to front.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"x": (2, inputs, 3 * hidden), "h": (2, hidden, 3 * hidden), "b": (2, 1, 3 * hidden),
              "attend": (2 * hidden,), "out": (2 * hidden,), "bias": (1,)}
    return {k: (rng.standard_normal(s) * (0 if k in ("b", "bias") else 0.3)).astype(np.float32)
            for k, s in shapes.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def forward(w: Weights, x: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Log-odds per sequence. x: (batch, steps, inputs); inside: (batch, steps), false for padding.

    ``keep`` collects what :func:`gradients` needs.
    """
    batch, steps, _ = x.shape
    hidden = w["h"].shape[1]
    both = np.stack([x, x[:, ::-1]]).transpose(0, 2, 1, 3)
    given = np.matmul(both, w["x"][:, None]) + w["b"][:, None]
    state = np.zeros((2, batch, hidden), dtype=x.dtype)
    states = np.empty((2, steps, batch, hidden), dtype=x.dtype)
    for t in range(steps):
        own = np.matmul(state, w["h"])
        gates = _sigmoid(given[:, t, :, :2 * hidden] + own[..., :2 * hidden])
        z, r = gates[..., :hidden], gates[..., hidden:]
        new = np.tanh(given[:, t, :, 2 * hidden:] + r * own[..., 2 * hidden:])
        if keep is not None:
            keep.append((state, own[..., 2 * hidden:], z, r, new))
        state = new + z * (state - new)
        states[:, t] = state
    seen = np.concatenate([states[0], states[1, ::-1]], axis=2)
    heat = np.where(inside.T, seen @ w["attend"], np.float32(-1e9))
    heat = np.exp(heat - heat.max(axis=0))
    share = heat / heat.sum(axis=0)
    pooled = (share[:, :, None] * seen).sum(axis=0)
    if keep is not None:
        keep.append((both, seen, share, pooled))
    return pooled @ w["out"] + w["bias"]


def gradients(w: Weights, x: np.ndarray, inside: np.ndarray, label: np.ndarray) -> tuple[float, Weights]:
    """Mean logistic loss and its gradient by every weight, and by ``x`` under the name input."""
    kept: list = []
    odds = forward(w, x, inside, kept)
    chance = 1 / (1 + np.exp(-odds))
    loss = float(np.mean(np.logaddexp(0, odds) - label * odds))
    both, seen, share, pooled = kept.pop()
    steps, batch, hidden = seen.shape[0], len(x), w["h"].shape[1]
    d_odds = ((chance - label) / batch).astype(x.dtype)
    g = {"out": pooled.T @ d_odds, "bias": d_odds.sum(keepdims=True)}
    d_pooled = d_odds[:, None] * w["out"]
    d_share = (seen * d_pooled).sum(axis=2)
    d_heat = share * (d_share - (share * d_share).sum(axis=0))
    g["attend"] = (seen * d_heat[:, :, None]).sum(axis=(0, 1))
    d_seen = share[:, :, None] * d_pooled + d_heat[:, :, None] * w["attend"]
    d_states = np.stack([d_seen[:, :, :hidden], d_seen[::-1, :, hidden:]])
    d_given = np.empty((2, steps, batch, 3 * hidden), dtype=x.dtype)
    g["h"] = np.zeros_like(w["h"])
    d_state = np.zeros((2, batch, hidden), dtype=x.dtype)
    for t in range(steps - 1, -1, -1):
        before, own_new, z, r, new = kept[t]
        d = d_state + d_states[:, t]
        d_new = d * (1 - z) * (1 - new * new)
        d_z = d * (before - new) * z * (1 - z)
        d_r = d_new * own_new * r * (1 - r)
        d_given[:, t] = np.concatenate([d_z, d_r, d_new], axis=2)
        d_own = np.concatenate([d_z, d_r, d_new * r], axis=2)
        g["h"] += np.matmul(before.transpose(0, 2, 1), d_own)
        d_state = d * z + np.matmul(d_own, w["h"].transpose(0, 2, 1))
    g["x"] = np.einsum("dtbi,dtbk->dik", both, d_given, optimize=True)
    g["b"] = d_given.sum(axis=(1, 2))[:, None]
    back = np.matmul(d_given, w["x"].transpose(0, 2, 1)[:, None])
    g["input"] = (back[0] + back[1, ::-1]).transpose(1, 0, 2)
    return loss, g


def embed(table: np.ndarray, slots: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """The sum of the table's rows ``slots`` at each of ``n`` places, over the root of their number."""
    scale = 1 / np.sqrt(np.maximum(np.bincount(places, minlength=n), 1))
    return np.stack([np.bincount(places, column[slots], n) * scale for column in table.T], axis=1).astype(np.float32)


def train(w: Weights, table: np.ndarray, x: np.ndarray, inside: np.ndarray, slots: list[np.ndarray],
          places: list[np.ndarray], label: np.ndarray, steps: int, seed: int, batch: int = 128, rate: float = 0.02,
          left_out: float = 0.5) -> tuple[Weights, np.ndarray]:
    """Minimise the loss in ``steps`` batches; returns the weights and the embedding table.

    Each sequence has given inputs ``x`` and embeddings: the table's rows
    ``slots`` at ``places``, of which each step has two, for its word and its
    characters. A random share ``left_out`` of them is hidden in every batch,
    so that no single word is learned by heart. The network learns with Adam,
    the table with Adagrad, which suits rare rows; both rates fall to zero.
    """
    rng, w, table = np.random.default_rng(seed), dict(w), table.copy()
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    moved = np.full(table.shape, 1e-8, dtype=np.float32)
    length, width = x.shape[1], table.shape[1]
    order = np.concatenate([rng.permutation(len(x)) for _ in range(steps * batch // len(x) + 1)])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch:step * batch]
        slot = np.concatenate([slots[r] for r in rows])
        place = np.concatenate([places[r] + 2 * length * k for k, r in enumerate(rows.tolist())])
        seen = rng.random(len(slot)) >= left_out
        slot, place, n = slot[seen], place[seen], 2 * length * len(rows)
        learned = embed(table, slot, place, n).reshape(len(rows), length, 2 * width)
        _, g = gradients(w, np.concatenate([x[rows], learned], axis=2), inside[rows], label[rows])
        now = rate * (1 - step / (steps + 1))
        back = g["input"][:, :, x.shape[2]:].reshape(n, width)
        back = back / np.sqrt(np.maximum(np.bincount(place, minlength=n), 1))[:, None]
        for k in range(width):
            change = np.bincount(slot, back[place, k], len(table)).astype(np.float32)
            moved[:, k] += change ** 2
            table[:, k] -= now * change / np.sqrt(moved[:, k])
        for k in w:
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            change = now * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
            w[k] = (w[k] - change).astype(np.float32)
    return w, table
