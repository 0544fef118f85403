"""A small regression forest for forecasting one series inside a task.

Used by the grouped step that forecasts each series on its own rows (a few
hundred weekly rows at most), where MLlib's one-model-per-call estimators do
not fit. Trees are grown on bootstrap samples with all features considered at
every split and squared error as the criterion. A row drawn several times is
kept once with a weight, so the least number of rows to split a node counts
distinct rows.

All trees of a forest grow together, one depth level at a time. A node is a
vector of row weights. Which rows lie left of each possible cut is a matrix of
zeros and ones, the same for all nodes, so one matrix product gives the weights
and target sums at all cuts of many nodes. The rows to predict move down with
the nodes; a branch that none of them reaches has no part in any prediction and
is not grown.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Nodes whose cuts are scored together; small enough for the processor's cache.
BLOCK = 128


def bootstrap(n: int, n_trees: int, seed: int) -> np.ndarray:
    """How often each tree draws each of n rows."""
    draws = np.random.default_rng(seed).integers(0, n, (n_trees, n)) + n * np.arange(n_trees)[:, None]
    return np.bincount(draws.ravel(), minlength=n_trees * n).reshape(n_trees, n).astype(np.float32)


def _cuts(X: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every way to cut the rows by a feature: the rows left of each cut, its feature and the largest value on its left.

    Cuts that divide the rows alike count once, for the first such feature.
    """
    values = [np.unique(column)[:-1] for column in X.T]
    left = np.concatenate([column <= v[:, None] for column, v in zip(X.T, values)])
    feature = np.repeat(np.arange(X.shape[1]), [len(v) for v in values])
    first = {}
    for i, row in enumerate(np.packbits(left, axis=1)):
        first.setdefault(row.tobytes(), i)
    kept = np.fromiter(first.values(), dtype=np.int64)
    return left[kept], feature[kept], np.concatenate(values)[kept]


def _summable(y: np.ndarray) -> np.ndarray:
    """The targets as numbers whose sums, times the number of rows, are exact in any order.

    Single precision does for small whole numbers. Others are rounded to a
    binary grid, more than 10 digits below the largest one.
    """
    largest = np.abs(y).max() * len(y) ** 2
    if largest < 2 ** 24 and np.array_equal(y, np.rint(y)):
        return y.astype(np.float32)
    grid = 2.0 ** (52 - np.ceil(np.log2(largest)))
    return np.rint(y * grid) / grid


def _best_cuts(weight, y, left, feature, total_weight, total):
    """Each node's best cut, or -1 if none reduces the squared error.

    Of equally good cuts the one with the fewest rows on the left counts, then
    the first feature.
    """
    best = np.full(len(weight), -1)
    sides = left.T.astype(y.dtype)
    near = y.dtype.type(1 - 8 * np.finfo(y.dtype).eps)
    same_feature = feature[1:] == feature[:-1]
    for at in range(0, len(weight), BLOCK):
        w, all_weight, all_sum = weight[at:at + BLOCK], total_weight[at:at + BLOCK, None], total[at:at + BLOCK, None]
        sums = np.concatenate([w, w * y]) @ sides
        n_left, left_sum = sums[:len(w)], sums[len(w):]
        # in proportion to how much a cut reduces the squared error; 0 if a side is empty
        gain = left_sum * all_weight
        gain -= all_sum * n_left
        gain *= gain
        both = all_weight - n_left
        both *= n_left
        gain /= np.maximum(both, 1, out=both)
        top = gain.max(axis=1, keepdims=True)
        top[top == 0] = np.inf
        good = gain >= top * near
        # without a drawn row between them, two cuts of a feature are the same
        good[:, 1:] &= (n_left[:, 1:] != n_left[:, :-1]) | ~same_feature
        node, cut = np.divmod(np.flatnonzero(good), len(left))
        if not len(node):
            continue
        # compare the best ones in full precision
        n, s = n_left[node, cut].astype(float), left_sum[node, cut].astype(float)
        n_all, s_all = all_weight[node, 0].astype(float), all_sum[node, 0].astype(float)
        gain = s ** 2 / n + (s_all - s) ** 2 / (n_all - n)
        top = np.full(len(w), -np.inf)
        np.maximum.at(top, node, gain)
        keep = (gain == top[node]) & (gain > s_all ** 2 / n_all + 1e-12)
        node, cut = node[keep], cut[keep]
        rows = np.zeros(len(node), dtype=np.int64)
        tied = np.flatnonzero(np.bincount(node, minlength=1)[node] > 1)
        rows[tied] = np.count_nonzero((w[node[tied]] > 0) & left[cut[tied]], axis=1)
        order = np.lexsort((feature[cut], rows, node))[::-1]
        best[at + node[order]] = cut[order]  # the first of a node is written last
    return best


def fit_predict_forest(X: np.ndarray, y: np.ndarray, X_new: np.ndarray, n_trees: int = 375,
                       max_depth: int = 10, min_split: int = 10, seed: int = 42,
                       draw: Callable[[int, int, int], np.ndarray] = bootstrap) -> np.ndarray:
    """Mean prediction for `X_new` of `n_trees` bootstrap trees grown on (X, y), seeded for repeatability.

    Series of equal length have the same draws; pass a cached `draw` to make them once.
    """
    y = _summable(y)
    weight = draw(len(X), n_trees, seed).astype(y.dtype)
    left, feature, value = _cuts(X)
    columns, new_columns = np.ascontiguousarray(X.T), np.ascontiguousarray(X_new.T)
    tree = np.arange(n_trees)
    here = np.ones((n_trees, len(X_new)), dtype=bool)  # the rows to predict that are in each node
    predicted = np.empty((n_trees, len(X_new)))
    for depth in range(max_depth + 1):
        total_weight, total = weight.sum(axis=1), weight @ y
        best = np.full(len(tree), -1)
        if depth < max_depth and len(left):
            able = np.flatnonzero(np.count_nonzero(weight, axis=1) >= max(min_split, 2))
            best[able] = _best_cuts(weight[able], y, left, feature, total_weight[able], total[able])
        leaf = np.flatnonzero(best < 0)
        node, row = np.divmod(np.flatnonzero(here[leaf]), len(X_new))
        predicted[tree[leaf[node]], row] = (total[leaf].astype(float) / total_weight[leaf])[node]
        split = np.flatnonzero(best >= 0)
        if not len(split):
            break
        weight, here, tree, best = weight[split], here[split], tree[split], best[split]
        # cut halfway between the nearest drawn rows of both sides
        below, low = left[best], value[best]
        high = np.where((weight > 0) & ~below, columns[feature[best]], np.inf).min(axis=1)
        middle = (low + high) / 2.0
        middle = np.where(middle < high, middle, low)
        goes_left = new_columns[feature[best]] <= middle[:, None]
        here = np.concatenate([here & goes_left, here & ~goes_left])
        reached = here.any(axis=1)
        weight = np.concatenate([weight * below, weight * ~below])[reached]
        here, tree = here[reached], np.concatenate([tree, tree])[reached]
    return predicted.mean(axis=0)
