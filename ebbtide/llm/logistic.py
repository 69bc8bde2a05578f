"""Calibrated logistic regression on a bounded sample of examples."""

from dataclasses import dataclass

import numpy as np

CALIBRATION_FOLDS = 4
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class LinearModel:
    """Log-odds as a linear function of the features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row, computed independently of the other rows."""
        return (features * self.weights).sum(axis=1) + self.bias


def fit(
    features: np.ndarray, targets: np.ndarray, sample_weight: np.ndarray, ridge: float
) -> LinearModel:
    """Fit a logistic regression by minimizing the weighted log loss with Newton's method.

    The L2 penalty keeps the solution finite for single-class or empty input.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def loss(coefs: np.ndarray) -> float:
        margins = design @ coefs
        return (
            sample_weight @ (np.logaddexp(0, margins) - targets * margins)
            + penalty @ coefs**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (sample_weight * (probs - targets)) + penalty * weights
        weighted_design = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], float(weights[-1]))


def fit_calibrated(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    n_known: int,
    ridge: float,
) -> LinearModel:
    """Fit on all rows, and calibrate on the first ``n_known`` with Platt scaling (Platt 1999).

    The calibrator is fitted on out-of-fold margins to avoid label leakage.
    """
    folds = np.full(len(labels), -1)
    folds[np.argsort(labels[:n_known], kind="stable")] = (
        np.arange(n_known) % CALIBRATION_FOLDS
    )
    margins = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        train_mask = folds != fold
        fold_model = fit(
            features[train_mask], labels[train_mask], sample_weight[train_mask], ridge
        )
        margins[~train_mask] = fold_model.log_odds(features[~train_mask])
    n_pos = labels[:n_known].sum()
    targets = np.where(
        labels[:n_known], (n_pos + 1) / (n_pos + 2), 1 / (n_known - n_pos + 2)
    )
    calibrator = fit(margins[:n_known, None], targets, np.ones(n_known), 0.01)
    if calibrator.weights[0] < 0:
        # A model that performs worse than chance has fitted noise, so fall back to the class prior.
        calibrator = fit(np.zeros((n_known, 1)), targets, np.ones(n_known), 0.01)
    full_model, (slope,) = (
        fit(features, labels, sample_weight, ridge),
        calibrator.weights,
    )
    return LinearModel(
        slope * full_model.weights, float(slope * full_model.bias + calibrator.bias)
    )
