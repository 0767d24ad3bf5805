"""Gradient-boosted trees for two classes, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: split feature and threshold of each inner node, value of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            right = rows[at, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.leaf[trees, node - self.feature.shape[1]].sum(axis=1) + self.start
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Fit on ``rows`` (numbers) and ``labels`` (0 or 1); features are cut at quantiles into at most ``BINS`` bins."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    width, inner = rows.shape[1], 2**depth - 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    feature = np.zeros((trees, inner), np.int64)
    threshold, leaf = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            gain = np.full((nodes, width, BINS), -np.inf)
            for f in range(width):
                cell = (node - first) * BINS + binned[:, f]
                left_g = np.bincount(cell, g, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                left_h = np.bincount(cell, h, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                score = left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
                k = len(cuts[f])
                gain[:, f, :k] = score[:, :k]
            best = gain.reshape(nodes, -1).argmax(1)
            chosen, cut = best // BINS, best % BINS
            for i in range(nodes):
                if gain[i, chosen[i], cut[i]] > 1e-9:
                    feature[t, first + i], threshold[t, first + i] = chosen[i], cuts[chosen[i]][cut[i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, g, inner + 1) / (np.bincount(at, h, inner + 1) + ridge)
        total += leaf[t, at]
    return BoostedTrees(feature, threshold, leaf, start)
