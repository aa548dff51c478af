"""Gradient-boosted trees for binary classification with monotonic constraints, in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wavemart.llm.logistic import sigmoid

MAX_BINS = 64
L2_REGULARIZATION = 1.0
MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. Both child indices of a leaf point to itself."""

    offset: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees level by level."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.offset + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit boosted trees with per-feature monotonic constraints (1 increasing, -1 decreasing).

    A split on a constrained feature must order its child values accordingly, and their midpoint
    then bounds every value in their subtrees. With no training rows, the model always predicts 0.5.
    """
    constraints = np.asarray(constraints)[:, None]
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margin = np.full(len(labels), base_margin)
    nodes, roots = [], []

    def grow_tree(rows: np.ndarray, depth_left: int, lower: float, upper: float) -> int:
        node_id = len(nodes)
        step = _newton_step(grad[rows].sum(), hess[rows].sum(), lower, upper)
        nodes.append((0, 0.0, node_id, node_id, learning_rate * step))
        grad_hess = grad[rows], hess[rows]
        split = depth_left and _find_best_split(
            bins[:, rows], *grad_hess, constraints, lower, upper
        )
        if not split:
            margin[rows] += learning_rate * step
            return node_id
        feature, split_bin, midpoint = split
        bounds = {0: [(lower, upper)] * 2, 1: [(lower, midpoint), (midpoint, upper)]}
        bounds[-1] = bounds[1][::-1]
        left_mask = bins[feature, rows] <= split_bin
        children = zip(
            (rows[left_mask], rows[~left_mask]), bounds[constraints[feature, 0]]
        )
        left, right = (
            grow_tree(child_rows, depth_left - 1, *limits)
            for child_rows, limits in children
        )
        nodes[node_id] = (feature, bin_edges[feature][split_bin], left, right, 0.0)
        return node_id

    for _ in range(num_trees):
        probs = sigmoid(margin)
        grad, hess = probs - labels, probs * (1 - probs)
        roots.append(grow_tree(np.arange(len(labels)), depth, -np.inf, np.inf))
    return BoostedTrees(
        base_margin, depth, np.array(roots), *map(np.array, zip(*nodes))
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, using quantile bins above ``MAX_BINS`` values."""
    values = np.unique(column)
    if len(values) > MAX_BINS:
        quantiles = np.quantile(
            column, np.arange(1, MAX_BINS) / MAX_BINS, method="lower"
        )
        lower_idx = np.unique(
            np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
        )
        return (values[lower_idx] + values[lower_idx + 1]) / 2
    return (values[:-1] + values[1:]) / 2


def _newton_step(grad, hess, lower: float, upper: float):
    return np.clip(-grad / (hess + L2_REGULARIZATION), lower, upper)


def _find_best_split(
    bins, grad, hess, constraints, lower: float, upper: float
) -> tuple | None:
    """Return (feature, last left bin, midpoint of child values), or None if no split has gain."""

    def sum_by_child(weights):
        left = np.array([np.bincount(row, weights, MAX_BINS) for row in bins]).cumsum(
            axis=1
        )
        return np.array([left, left[:, -1:] - left])

    def loss(grad_sums, hess_sums):
        steps = _newton_step(grad_sums, hess_sums, lower, upper)
        return grad_sums * steps + (hess_sums + L2_REGULARIZATION) * steps**2 / 2

    grad_sums = sum_by_child(grad)
    hess_sums = sum_by_child(hess)
    left, right = _newton_step(grad_sums, hess_sums, lower, upper)
    is_valid = (sum_by_child(None).min(axis=0) >= MIN_LEAF_ROWS) & (
        constraints * (right - left) >= 0
    )
    gains = np.where(
        is_valid,
        loss(grad.sum(), hess.sum()) - loss(grad_sums, hess_sums).sum(axis=0),
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*map(int, best), (left[best] + right[best]) / 2)
        if gains[best] > 1e-6
        else None
    )
