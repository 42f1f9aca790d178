"""Logistic regression for the bounded training samples used by the corpus operators."""

from __future__ import annotations

import numpy as np

NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Fit a weighted, low-dimensional logistic regression with damped Newton steps, regularised towards ``prior``."""
    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2 * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + l2 * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights -= step / max(step_norm, 1)
        if step_norm < 1e-8:
            break
    return weights


def fit_sparse_softmax(
    rows: list[np.ndarray],
    labels: np.ndarray,
    shape: tuple[int, int],
    l2: float = 2e-4,
    n_steps: int = 120,
) -> np.ndarray:
    """Fit a softmax regression with AdaGrad and return weights of ``shape`` (features, classes).

    Each row lists the indices of its active features and must have at least one.
    """
    row_lengths = np.array([len(row) for row in rows])
    feature_indices = np.concatenate(rows)
    row_indices = np.repeat(np.arange(len(rows)), row_lengths)
    one_hot_labels = np.eye(shape[1])[labels]
    weights = np.zeros(shape)
    squared_grad_sum = np.full(shape, 1e-8)
    for _ in range(n_steps):
        errors = (
            softmax(
                np.add.reduceat(
                    weights[feature_indices], row_lengths.cumsum() - row_lengths
                )
            )
            - one_hot_labels
        ) / len(rows)
        gradient = (
            np.array(
                [
                    np.bincount(feature_indices, error[row_indices], shape[0])
                    for error in errors.T
                ]
            ).T
            + l2 * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights
