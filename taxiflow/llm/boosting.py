"""Gradient-boosted trees for two classes, small enough to train in a moment and to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: per tree the feature and limit of each inner node and the value of each leaf."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Second-order boosting of the logistic loss over binned features."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], 1)
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    total, inner = np.full(len(y), base), 2**depth - 1
    model = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        feature, limit, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        split_bin = np.full(inner, BINS)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, c in enumerate(cuts):
                at = (node - first) * BINS + binned[:, f]
                g = np.bincount(at, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(at, curve, width * BINS).reshape(width, BINS).cumsum(1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(c)]
                if not len(c):
                    continue
                k = gain.argmax(1)
                for n in np.flatnonzero(gain[np.arange(width), k] > best):
                    best[n], feature[first + n], limit[first + n], split_bin[first + n] = gain[n, k[n]], f, c[k[n]], k[n]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > split_bin[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += value[leaf]
        for out, new in zip(model, (feature, limit, value), strict=True):
            out.append(new)
    return BoostedTrees(*(np.array(m) for m in model), base)
