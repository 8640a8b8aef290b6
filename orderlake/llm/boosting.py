"""Gradient-boosted decision trees for a yes or no answer.

Trees split on quantile bins, are of one fixed depth and are stored as flat
arrays, so a batch of rows goes through every tree with a few array steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    start: float
    feature: np.ndarray  # tree x inner node
    above: np.ndarray    # tree x inner node: rows with a larger value go right
    value: np.ndarray    # tree x leaf

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, above, value in zip(self.feature, self.above, self.value):
            at = np.zeros(len(x), np.int64)
            while at.size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > above[at])
            out += value[at - inner]
        return out


def fit_boosted(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
                bins: int = 24, penalty: float = 2.0) -> BoostedTrees:
    """Trees fitted one after the other to the gradient of the logistic loss."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    size = bins + 2
    flat = binned + np.arange(width) * size
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    score = np.full(n, start := float(np.log(share / (1 - share))))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    found = [np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))]
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(n, np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            if len(rows):
                g, h = (np.bincount(flat[rows].ravel(), np.repeat(v[rows], width), width * size)
                        .reshape(width, size).cumsum(1) for v in (slope, bend))
                all_g, all_h = g[0, -1], h[0, -1]
                gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                f, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[f, cut] > all_g ** 2 / (all_h + penalty) + 1e-6 and cut < len(cuts[f]):
                    found[0][tree, node], found[1][tree, node] = f, cuts[f][cut]
            f, above = found[0][tree, node], found[1][tree, node]
            at[rows] = 2 * node + 1 + (x[rows, f] > above)
        g, h = (np.bincount(at - inner, v, leaves) for v in (slope, bend))
        found[2][tree] = rate * g / (h + penalty)
        score += found[2][tree][at - inner]
    return BoostedTrees(start, *found)
