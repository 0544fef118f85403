"""Brute-force reference for the forest: one tree at a time, one node at a time.

Used by the grouped pandas step that forecasts each series on its own rows
(a few hundred weekly rows at most), where MLlib's one-model-per-call
estimators do not fit. Trees are grown on bootstrap samples with all
features considered at every split and squared error as the criterion.
"""

from __future__ import annotations

import numpy as np


def _best_split(X: np.ndarray, y: np.ndarray, weight: np.ndarray):
    """The (feature, threshold) that most reduces squared error, or None."""
    m = weight.sum()
    order = np.argsort(X, axis=0, kind="stable")
    cols = np.arange(X.shape[1])
    xs = X[order, cols]
    ys = (weight * y)[order]
    left_sum = np.cumsum(ys, axis=0)[:-1]
    total = left_sum[-1] + ys[-1]
    n_left = np.cumsum(weight[order], axis=0)[:-1]
    n_right = m - n_left
    gain = left_sum ** 2 / n_left + (total - left_sum) ** 2 / n_right
    gain[xs[1:] <= xs[:-1]] = -np.inf
    flat = int(np.argmax(gain))
    i, j = divmod(flat, X.shape[1])
    if not np.isfinite(gain[i, j]) or gain[i, j] <= total[j] ** 2 / m + 1e-12:
        return None
    t = (xs[i, j] + xs[i + 1, j]) / 2.0
    # For neighbouring floats the midpoint can round up to the right value.
    return j, (t if t < xs[i + 1, j] else xs[i, j])


def grow_tree(X: np.ndarray, y: np.ndarray, weight: np.ndarray, max_depth: int, min_split: int):
    """A regression tree as parallel arrays (feature, threshold, left, right, value).

    A node is split only if it has `min_split` rows, however much they weigh.
    """
    feat, thr, left, right, value = [], [], [], [], []
    stack = [(np.arange(len(y)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node = len(feat)
        if parent >= 0:
            (right if is_right else left)[parent] = node
        ys = y[idx]
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(float((weight[idx] * ys).sum()) / weight[idx].sum())
        if depth >= max_depth or len(idx) < max(min_split, 2) or np.all(ys == ys[0]):
            continue
        split = _best_split(X[idx], ys, weight[idx])
        if split is None:
            continue
        j, t = split
        feat[node], thr[node] = j, t
        go_left = X[idx, j] <= t
        if go_left.all() or not go_left.any():
            continue
        stack.append((idx[~go_left], depth + 1, node, True))
        stack.append((idx[go_left], depth + 1, node, False))
    return (np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(value))


def predict_tree(tree, X: np.ndarray) -> np.ndarray:
    feat, thr, left, right, value = tree
    node = np.zeros(len(X), dtype=int)
    while True:
        f = feat[node]
        inner = f >= 0
        if not inner.any():
            return value[node]
        rows = np.nonzero(inner)[0]
        go_left = X[rows, f[rows]] <= thr[node[rows]]
        node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])


def fit_predict_forest(X: np.ndarray, y: np.ndarray, X_new: np.ndarray, n_trees: int = 375,
                       max_depth: int = 10, min_split: int = 10, seed: int = 42) -> np.ndarray:
    """Mean prediction of `n_trees` bootstrap trees, seeded for repeatability."""
    rng = np.random.default_rng(seed)
    n = len(y)
    out = np.zeros(len(X_new))
    for _ in range(n_trees):
        idx, times = np.unique(rng.integers(0, n, n), return_counts=True)
        out += predict_tree(grow_tree(X[idx], y[idx], times.astype(float), max_depth, min_split), X_new)
    return out / n_trees
