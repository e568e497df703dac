"""Lasso logistic regression by Newton steps and coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""

import math

import numpy as np

_MAX_STEPS = 100
_MAX_SWEEPS = 200
_TOLERANCE = 1e-10
_MIN_SWEEP_GAIN = 1e-15


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    Each row of ``features`` represents ``counts`` examples with a label of 0 or 1. Features are not standardised,
    so rare features are effectively penalised more than common ones.
    """
    design = np.column_stack([np.ones(len(features)), features])
    sample_weights = counts / counts.sum()
    penalties = np.append(0, np.full(features.shape[1], penalty))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = sample_weights * (probs - labels) @ design
        hessian = design.T * (
            sample_weights * probs * (1 - probs)
        ) @ design + _TOLERANCE * np.eye(len(weights))
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) < _TOLERANCE:
            break
    return float(weights[0]), np.where(np.abs(weights[1:]) > _TOLERANCE, weights[1:], 0)


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise the penalised quadratic approximation of the loss at ``initial_weights``."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        gain = 0.0
        for j, curvature in enumerate(hessian.diagonal()):
            linear_term = curvature * weights[j] - gradient[j]
            new_weight = (
                math.copysign(max(abs(linear_term) - penalties[j], 0), linear_term)
                / curvature
            )
            if delta := new_weight - weights[j]:
                weights[j] = new_weight
                gradient += delta * hessian[j]
                gain += curvature * delta**2
        if gain < _MIN_SWEEP_GAIN:
            break
    return weights
