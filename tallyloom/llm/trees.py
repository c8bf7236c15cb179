"""Gradient-boosted trees for two classes, kept as flat numpy node arrays.

Training works on a bounded table of statistics; scoring walks all rows down
all trees at once. A feature may be constrained to only raise or only lower
the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Nodes of every tree, one row per tree: a row of ``x`` at node ``i`` goes
    to ``2i+1`` if its feature is at most the threshold, else to ``2i+2``; the
    last level holds the leaf values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        score = np.full(len(x), self.bias)
        inner = 2**self.depth - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def _best_split(bins, grad, hess, n_bins, direction, low, high, least):
    """(gain, feature, bin, left value, right value) of the best allowed split."""
    best = (1e-9, 0, n_bins, None, None)
    total_g, total_h = grad.sum(), hess.sum()
    whole = total_g**2 / (total_h + 1)
    for f in range(bins.shape[1]):
        g = np.cumsum(np.bincount(bins[:, f], grad, n_bins))[:-1]
        h = np.cumsum(np.bincount(bins[:, f], hess, n_bins))[:-1]
        left = np.clip(-g / (h + 1), low, high)
        right = np.clip(-(total_g - g) / (total_h - h + 1), low, high)
        gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - whole
        gain[(h < least) | (total_h - h < least) | (direction[f] * (right - left) < 0)] = 0
        k = int(np.argmax(gain))
        if gain[k] > best[0]:
            best = (gain[k], f, k, left[k], right[k])
    return best


def train(
    x: np.ndarray, y: np.ndarray, direction: list[int], n_trees: int = 60, depth: int = 4, rate: float = 0.2, n_bins: int = 64
) -> Trees:
    """Fit trees to 0/1 labels. ``direction``: +1 where a larger feature must
    never lower the score, -1 where it must never raise it, 0 where it is free.

    Under a constrained split, both sides keep to their side of the mean of the
    two child values, so the order also holds further down.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    score = np.full(len(x), bias)
    inner, leaves = 2**depth - 1, 2**depth
    features = np.zeros((n_trees, inner), dtype=np.int64)
    thresholds = np.full((n_trees, inner), np.inf)
    values = np.zeros((n_trees, leaves))
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            low, high = bounds[i]
            here = node == i
            _, f, k, left, right = _best_split(bins[here], grad[here], hess[here], n_bins, direction, low, high, 1.0)
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if left is not None:
                features[t, i], thresholds[t, i] = f, edges[f][k]
                middle = (left + right) / 2
                if direction[f]:
                    below, above = (low, middle), (middle, high)
                    bounds[2 * i + 1], bounds[2 * i + 2] = (below, above) if direction[f] > 0 else (above, below)
                node[here] = 2 * i + 1 + (bins[here, f] > k)
            else:
                node[here] = 2 * i + 1
        for leaf in range(leaves):
            here = node == inner + leaf
            low, high = bounds[inner + leaf]
            values[t, leaf] = rate * np.clip(-grad[here].sum() / (hess[here].sum() + 1), low, high)
        score += values[t][node - inner]
    return Trees(features, thresholds, values, depth, bias)
