"""Isolation forest in numpy: rows that few random splits set apart are anomalous."""

from __future__ import annotations

import numpy as np

# How far splits reach where all values are equal.
LEAST_WIDTH = 0.05


def expected_depth(size: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a search for an absent value ends among ``size`` rows."""
    n = np.maximum(np.asarray(size, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


def grow(rows: np.ndarray, dice: np.random.Generator, depth: int) -> np.ndarray:
    """One tree as an array of nodes (feature, split, left, right, depth of its rows); feature -1 is a leaf.

    Splits reach beyond the values of ``rows``, so that a value far outside
    of them is set apart sooner than the outermost one.
    """
    nodes: list[list[float]] = []

    def add(part: np.ndarray, level: int, low: np.ndarray, high: np.ndarray) -> int:
        at = len(nodes)
        nodes.append([-1, 0, at, at, level + float(expected_depth(len(part)))])
        if level < depth and len(part) > 1:
            feature = int(dice.integers(len(low)))
            split = dice.uniform(low[feature], high[feature])
            goes = part[:, feature] <= split
            below, above = high.copy(), low.copy()
            below[feature] = above[feature] = split
            nodes[at][:4] = feature, split, add(part[goes], level + 1, low, below), add(part[~goes], level + 1, above, high)
        return at

    low, high = rows.min(0), rows.max(0)
    width = np.maximum(high - low, LEAST_WIDTH)
    add(rows, 0, low - width * dice.uniform(size=len(low)), high + width * dice.uniform(size=len(low)))
    return np.array(nodes)


def fit_forest(rows: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 11) -> list[np.ndarray]:
    """Trees over random parts of ``rows``."""
    dice = np.random.default_rng(seed)
    size = min(rows_per_tree, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    return [grow(rows[dice.choice(len(rows), size, replace=False)], dice, depth) for _ in range(trees)] if size else []


def anomaly(rows: np.ndarray, forest: list[np.ndarray], rows_per_tree: int = 256) -> np.ndarray:
    """Scores from 0 to 1, higher for rows that are set apart sooner; 0 without a forest."""
    if not forest or not len(rows):
        return np.zeros(len(rows))
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for tree in forest:
        feature, left, right = tree[:, 0].astype(int), tree[:, 2].astype(int), tree[:, 3].astype(int)
        at = np.zeros(len(rows), int)
        while (feature[at] >= 0).any():
            at = np.where(rows[every, feature[at]] <= tree[at, 1], left[at], right[at])
        total += tree[at, 4]
    return 2.0 ** (-total / len(forest) / max(float(expected_depth(rows_per_tree)), 1e-9))
