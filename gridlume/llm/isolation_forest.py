"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are points that take few random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np

from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


def _expected_depth(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class _Node:
    """A tree node with the bounding box of ``n_points`` samples. Internal nodes split ``feature`` at ``cut``."""

    low: np.ndarray
    high: np.ndarray
    n_points: int
    feature: int = 0
    cut: float = 0.0
    children: tuple["_Node", ...] = ()

    @classmethod
    def grow(
        cls, points: np.ndarray, max_depth: int, rng: np.random.Generator
    ) -> "_Node":
        """Build a subtree, sampling split features in proportion to their range (Guha et al., 2016).

        With uniform sampling, a feature that is almost always zero would isolate points on even tiny deviations.
        """
        low, high = points.min(axis=0), points.max(axis=0)
        ranges = high - low
        if not (max_depth and ranges.any()):
            return cls(low, high, len(points))
        feature = rng.choice(len(ranges), p=ranges / ranges.sum())
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        is_above = points[:, feature] > threshold
        children = tuple(
            cls.grow(points[mask], max_depth - 1, rng) for mask in (~is_above, is_above)
        )
        return cls(low, high, len(points), feature, threshold, children)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length from this node, as if it had been in the training sample.

        A point outside the bounding box would have expanded it, and a split in the added range would isolate the point
        immediately. Without this correction, unseen kinds of outliers would score no higher than the most extreme
        training point.
        """
        subtree_lengths = np.full(
            len(points), _expected_depth(self.n_points + 1), float
        )
        if self.children:
            is_above = points[:, self.feature] > self.cut
            for child, mask in zip(self.children, (~is_above, is_above)):
                subtree_lengths[mask] = 1 + child.path_lengths(points[mask])
        added_range = np.abs(points - points.clip(self.low, self.high)).sum(axis=1)
        isolation_prob = np.divide(
            added_range,
            added_range + (self.high - self.low).sum(),
            out=np.zeros(len(points)),
            where=added_range > 0,
        )
        return isolation_prob + (1 - isolation_prob) * subtree_lengths


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, with the expected path length used to normalise scores."""

    trees: tuple[_Node, ...]
    typical_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of ``points``. Features should have similar scales."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        samples = (
            points[rng.choice(len(points), sample_size, replace=False)]
            for _ in range(n_trees if sample_size else 0)
        )
        trees = tuple(
            _Node.grow(sample, (sample_size - 1).bit_length(), rng)
            for sample in samples
        )
        return cls(trees, _expected_depth(sample_size + 1))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1: about 0.5 or less for inliers, near 1 for easily isolated outliers."""
        if not self.trees:
            return np.full(len(points), 0.5)
        mean_path_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / self.typical_length)
