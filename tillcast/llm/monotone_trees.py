"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class TreeSettings:
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 0.5
    bins: int = 128


@dataclass(frozen=True)
class FlatForest:
    """Tree ensemble with the nodes of all trees stored in one set of arrays.

    A row goes to ``left[node]`` if its ``feature[node]`` is at most ``threshold[node]``, and otherwise to
    ``left[node] + 1``. Leaves point to themselves, so all rows traverse all trees in ``depth`` vectorized steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        node = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            node = self.left[node] + (
                np.take_along_axis(features, self.feature[node], axis=1)
                > self.threshold[node]
            )
        return sigmoid(self.base + self.value[node].sum(axis=1))


class _TreeBuilder:
    """Grows trees on binned features, appending their nodes as [feature, threshold, left, value]."""

    def __init__(
        self, features: np.ndarray, constraints: Sequence[int], settings: TreeSettings
    ):
        self._features = features
        self._directions = np.array(constraints)
        self._settings = settings
        bin_edges = np.quantile(
            features, np.linspace(0, 1, settings.bins + 1)[1:-1], axis=0, method="lower"
        )
        self._codes = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges.T, features.T)
            ]
        )
        self.nodes: list[list] = []

    def grow(
        self, gradient: np.ndarray, hessian: np.ndarray, margin: np.ndarray
    ) -> int:
        """Grow one tree, add its predictions to ``margin`` in place and return its root.

        After a split on a constrained feature, the midpoint of the two child values bounds all descendant
        leaves. This enforces monotonicity across the whole tree, not just at each split.
        """
        root = self._new_leaf()
        stack = [(root, np.arange(len(margin)), self._settings.depth, -np.inf, np.inf)]
        while stack:
            node, rows, depth, low, high = stack.pop()
            split = (
                self._best_split(rows, gradient[rows], hessian[rows], low, high)
                if depth
                else None
            )
            if split is None:
                value = self._optimum(
                    gradient[rows].sum(), hessian[rows].sum(), low, high
                )[0]
                self.nodes[node][3] = self._settings.learning_rate * value
                margin[rows] += self.nodes[node][3]
                continue
            feature, split_bin, midpoint = split
            left_mask = self._codes[feature, rows] <= split_bin
            values = self._features[rows, feature]
            left, right = self._new_leaf(), self._new_leaf()
            self.nodes[node][:3] = (
                feature,
                (values[left_mask].max() + values[~left_mask].min()) / 2,
                left,
            )
            direction = self._directions[feature]
            bounds = (
                [(low, midpoint), (midpoint, high)][::direction]
                if direction
                else [(low, high)] * 2
            )
            stack.append((left, rows[left_mask], depth - 1, *bounds[0]))
            stack.append((right, rows[~left_mask], depth - 1, *bounds[1]))
        return root

    def _new_leaf(self) -> int:
        self.nodes.append([0, np.inf, len(self.nodes), 0.0])
        return len(self.nodes) - 1

    def _optimum(
        self, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        curvature = hessian + self._settings.l2
        value = np.clip(-gradient / curvature, low, high)
        return value, -gradient * value - curvature * value**2 / 2

    def _best_split(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        binned_features = self._codes[:, rows]
        n_bins = self._settings.bins
        histograms = [
            [np.bincount(bin_ids, weights, n_bins) for bin_ids in binned_features]
            for weights in (gradient, hessian, None)
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = self._optimum(*left[:2], low, high)
        right_value, right_gain = self._optimum(*right[:2], low, high)

        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gain = np.where(is_valid, left_gain + right_gain, -np.inf)
        best = np.unravel_index(gain.argmax(), gain.shape)
        if (
            gain[best] - self._optimum(gradient.sum(), hessian.sum(), low, high)[1]
            < self._settings.min_gain
        ):
            return None
        return *best, (left_value[best] + right_value[best]) / 2


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: TreeSettings = TreeSettings(),
) -> FlatForest:
    """Fit gradient-boosted trees with logistic loss.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    Unless both classes are present, no trees are fitted and the model predicts the smoothed positive rate.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    roots, nodes = [], []
    if 0 < labels.sum() < len(labels):
        builder = _TreeBuilder(features, constraints, settings)
        margin = np.full(len(labels), base_margin)
        for _ in range(settings.trees):
            probability = sigmoid(margin)
            roots.append(
                builder.grow(
                    probability - labels, probability * (1 - probability), margin
                )
            )
        nodes = builder.nodes
    feature, threshold, left, value = np.array(nodes, float).reshape(-1, 4).T
    return FlatForest(
        np.array(roots, int),
        feature.astype(int),
        threshold,
        left.astype(int),
        value,
        settings.depth,
        base_margin,
    )
