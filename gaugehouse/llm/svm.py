"""Linear SVM with hinge loss, fitted by dual coordinate descent, and Platt scaling."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SparseRow(NamedTuple):
    """A sparse feature vector: the distinct indices (``places``) and values of non-zero entries."""

    places: np.ndarray
    values: np.ndarray


def fit_linear_svm(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 500,
) -> tuple[np.ndarray, bool]:
    """Fit a linear SVM to ``labels`` of -1 or +1 and return ``(weights, converged)``.

    Minimizes ``|w|^2 / 2 + cost * sum(max(0, 1 - label * dot(w, row)))`` following Hsieh et al.,
    "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008). Between full passes, the
    active set shrinks to the rows whose dual variables are strictly between 0 and ``cost``.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros(num_features)
    duals = np.zeros(len(rows))
    squared_norms = [float(row.values @ row.values) for row in rows]
    nonzero_rows = np.flatnonzero(squared_norms)
    active_set = nonzero_rows
    for _ in range(max_epochs):
        max_violation = 0.0
        for index in rng.permutation(active_set):
            feature_indices, values = rows[index]
            gradient = labels[index] * (weights.take(feature_indices) @ values) - 1
            new_dual = min(
                max(duals[index] - gradient / squared_norms[index], 0.0), cost
            )
            if new_dual != duals[index]:
                weights[feature_indices] += (
                    (new_dual - duals[index]) * labels[index] * values
                )
                duals[index], max_violation = new_dual, max(
                    max_violation, abs(gradient)
                )
        if max_violation < tolerance and active_set is nonzero_rows:
            return weights, True
        active_set = (
            nonzero_rows
            if max_violation < tolerance
            else np.flatnonzero((duals > 0) & (duals < cost))
        )
    return weights, False


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_platt(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map margins to log odds.

    Targets are smoothed away from 0 and 1 so the fit stays finite when the classes are separable.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
    for _ in range(100):
        probs = sigmoid(design @ params)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
