"""Isolation forest: points that few random splits set apart from the others are anomalous."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EULER = 0.5772156649015329


def expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree over ``n`` points."""
    n = np.asarray(n, dtype=float)
    safe = np.maximum(n, 3)
    return np.where(n <= 1, 0.0, np.where(n == 2, 1.0, 2 * (np.log(safe - 1) + EULER) - 2 * (safe - 1) / safe))


@dataclass
class IsolationForest:
    """Trees as flat arrays: ``feature`` is -1 at a leaf, where ``value`` is the path length that ends there."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray
    roots: np.ndarray
    sample_size: int

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Anomaly scores in (0, 1): about 0.5 for ordinary points, near 1 for isolated ones."""
        total = np.zeros(len(points))
        rows = np.arange(len(points))
        for root in self.roots:
            node = np.full(len(points), root)
            active = rows[self.feature[node] >= 0]
            while len(active):
                at = node[active]
                below = points[active, self.feature[at]] < self.value[at]
                node[active] = np.where(below, self.left[at], self.right[at])
                active = active[self.feature[node[active]] >= 0]
            total += self.value[node]
        return 2.0 ** (-total / len(self.roots) / max(float(expected_path(self.sample_size)), 1e-9))


def grow_forest(points: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample_size: int = 1024,
                seed: int = 7) -> IsolationForest:
    """Grow ``trees`` trees, each over ``sample_size`` of the points, by random splits of the box ``low`` to ``high``.

    The box may be wider than the points: space that holds none of them is then cut off after few splits,
    so that a new kind of point found there gets a short path.
    """
    rng = np.random.default_rng(seed)
    size = min(sample_size, len(points))
    depth_limit = int(np.ceil(np.log2(max(size, 2)))) + 2
    feature, value, left, right, roots = [], [], [], [], []

    def grow(own: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> int:
        node = len(feature)
        feature.append(-1)
        value.append(depth + float(expected_path(len(own))))
        left.append(-1)
        right.append(-1)
        varied = np.flatnonzero(high > low)
        if len(own) > 1 and depth < depth_limit and len(varied):
            chosen = int(rng.choice(varied))
            split = float(rng.uniform(low[chosen], high[chosen]))
            below = own[:, chosen] < split
            side = np.arange(len(low)) == chosen
            feature[node], value[node] = chosen, split
            left[node] = grow(own[below], low, np.where(side, split, high), depth + 1)
            right[node] = grow(own[~below], np.where(side, split, low), high, depth + 1)
        return node

    for _ in range(trees):
        roots.append(grow(points[rng.choice(len(points), size, replace=False)], low, high, 0))
    return IsolationForest(np.array(feature), np.array(value), np.array(left), np.array(right), np.array(roots), size)


def calibrate(good: np.ndarray, bad: np.ndarray, good_weight: float = 100.0) -> float:
    """The score above which a point is rejected: few good rows lost, then most bad rows caught.

    A lost share of good rows costs ``good_weight`` times an equal share of bad rows kept.  Between two
    equally cheap thresholds the middle is taken.  Without good or bad rows nothing is rejected.
    """
    if not len(good) or not len(bad):
        return float("inf")
    steps = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([(steps[1:] + steps[:-1]) / 2, [steps[-1] + 1e-9]])
    lost = 1 - np.searchsorted(np.sort(good), cuts, side="right") / len(good)
    kept = np.searchsorted(np.sort(bad), cuts, side="right") / len(bad)
    cost = good_weight * lost + kept
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return float(cuts[best[len(best) // 2]])
