"""Gradient-boosted decision trees with log loss (Friedman, 2001), compiled to SQL.

The trees are fitted on a small table of distinct feature rows weighted by count. The model is a
single arithmetic expression, so scoring needs neither Python nor a model file on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_TREES = 40
MAX_DEPTH = 4
LEARNING_RATE = 0.3

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1.0


class WeightedExamples(NamedTuple):
    """Rows of small non-negative integer features, with binary labels and occurrence counts."""

    features: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


class Split(NamedTuple):
    """An internal tree node. Each child is another split or a leaf value added to the log odds."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    examples: WeightedExamples, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH
) -> list[Split | float]:
    """Fit boosted trees, each taking a damped Newton step on the current residuals."""
    features, labels, counts = examples
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        neg_grad = counts * (labels - probs)
        hess = counts * probs * (1 - probs)
        trees.append(_build_tree(features, neg_grad, hess, max_depth))
        log_odds += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of all tree outputs) for each row."""

    def predict_node(node: Split | float) -> np.ndarray | float:
        if not isinstance(node, Split):
            return node
        is_left = features[:, node.feature] <= node.at_most
        return np.where(is_left, predict_node(node.low), predict_node(node.high))

    return sum(map(predict_node, trees), np.zeros(len(features)))


def build_margin_sql(
    trees: Sequence[Split | float], feature_cols: Sequence[str]
) -> str:
    """Build the SQL equivalent of ``predict_margins`` over the given feature columns."""

    def to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"if({feature_cols[node.feature]} <= {node.at_most}, {to_sql(node.low)}, {to_sql(node.high)})"

    return " + ".join(map(to_sql, trees))


def fit_calibration(
    margins: np.ndarray, holdout: WeightedExamples
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log odds on holdout data.

    Uses Platt scaling, whose smoothed targets keep the slope finite when classes are separable.
    """
    _, labels, counts = holdout
    num_positives = counts @ labels
    num_negatives = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.c_[margins, np.ones(len(margins))]
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (
            counts * probs * (1 - probs)
        ) @ design_matrix + 1e-9 * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (counts * (targets - probs))
        )
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _build_tree(
    features: np.ndarray, neg_grad: np.ndarray, hess: np.ndarray, max_depth: int
) -> Split | float:
    def score_node(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_REGULARIZATION)

    leaf_value = float(
        LEARNING_RATE * neg_grad.sum() / (hess.sum() + _L2_REGULARIZATION)
    )
    if max_depth == 0:
        return leaf_value
    num_features = features.shape[1]
    num_bins = features.max() + 1
    bins = (features + num_bins * np.arange(num_features)).ravel()
    left_neg_grad, left_hess = (
        np.bincount(bins, np.repeat(weights, num_features), num_features * num_bins)
        .reshape(num_features, -1)
        .cumsum(axis=1)
        for weights in (neg_grad, hess)
    )
    split_scores = score_node(left_neg_grad, left_hess) + score_node(
        neg_grad.sum() - left_neg_grad, hess.sum() - left_hess
    )
    if split_scores.max() - score_node(neg_grad.sum(), hess.sum()) < _MIN_SPLIT_GAIN:
        return leaf_value
    feature, threshold = map(
        int, np.unravel_index(split_scores.argmax(), split_scores.shape)
    )
    is_left = features[:, feature] <= threshold
    children = (
        _build_tree(features[mask], neg_grad[mask], hess[mask], max_depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(feature, threshold, *children)
