"""Logistic regression for training samples with a small number of dense features."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 60
TOLERANCE = 1e-3
MIN_RIDGE = 1e-3


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities using a numerically stable sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def soft_targets(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing so that weights stay finite on separable data."""
    n_positive = np.count_nonzero(labels)
    return np.where(
        labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: np.ndarray | float = MIN_RIDGE
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise log loss plus ``sum(ridge * weights**2) / 2``.

    Uses Newton's method with backtracking line search. Returns all zeros for empty input.
    """
    design = np.column_stack([np.ones(len(targets)), features])
    penalty = np.r_[MIN_RIDGE, np.broadcast_to(ridge, features.shape[1])]
    weights = np.zeros(len(penalty))

    def objective(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty @ candidate**2 / 2
        )

    for _ in range(MAX_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + penalty * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        current_loss = objective(weights)
        while (
            np.abs(step).max() > TOLERANCE and objective(weights - step) > current_loss
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights[1:], float(weights[0])
