"""Gradient-boosted trees with monotonic features, kept as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """All trees' nodes in shared arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    directions: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    min_rows: int = 10,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit log-loss boosting on 0/1 labels.

    ``directions`` holds +1 for a feature that may only raise the score, -1 for one that may only
    lower it, and 0 for a free one. A split against a direction is refused, and the midpoint of an
    allowed one bounds everything below it, so that the whole function is monotonic.
    Splits lie at quantiles of each feature; missing values must be filled beforehand.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(x) else [np.array([])] * x.shape[1]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
    nodes: list[list[float]] = []
    roots = []
    margin = np.full(len(x), base)

    def grow(rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> int:
        me = len(nodes)
        g, h = grad[rows].sum(), hess[rows].sum()
        value = float(np.clip(-g / (h + penalty), low, high))
        nodes.append([0, 0.0, me, me, value * rate])
        best = (1e-6, 0, 0, 0.0)
        for f in range(x.shape[1] if level < depth else 0):
            by_bin = [np.bincount(binned[rows, f], w, BINS)[: len(cuts[f])].cumsum() for w in (grad[rows], hess[rows], None)]
            gl, hl, nl = by_bin
            vl, vr = (np.clip(-a / (b + penalty), low, high) for a, b in ((gl, hl), (g - gl, h - hl)))
            gain = -(gl * vl + (hl + penalty) * vl**2 / 2 + (g - gl) * vr + (h - hl + penalty) * vr**2 / 2)
            gain += g * value + (h + penalty) * value**2 / 2
            gain[(nl < min_rows) | (len(rows) - nl < min_rows) | ((vr - vl) * directions[f] < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(vl[k] + vr[k]) / 2)
        gain, f, k, middle = best
        if gain > 1e-6:
            goes = binned[rows, f] <= k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            to_left, to_right = bounds.get(int(directions[f]), ((low, high), (low, high)))
            left = grow(rows[goes], grad, hess, level + 1, *to_left)
            right = grow(rows[~goes], grad, hess, level + 1, *to_right)
            nodes[me][:4] = [f, cuts[f][k], left, right]
        else:
            margin[rows] += value * rate
        return me

    for _ in range(n_trees if len(x) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(x)), p - y, p * (1 - p), 0, -np.inf, np.inf))
    flat = np.array(nodes).reshape(-1, 5).T
    index = [flat[i].astype(np.int64) for i in (0, 2, 3)]
    return BoostedTrees(index[0], flat[1], index[1], index[2], flat[4], np.array(roots, np.int64), depth, base)
