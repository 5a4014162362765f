"""Probability calibration for classifier margins."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 100
_L2_PENALTY = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out examples and return the slope and intercept.

    Label smoothing keeps both finite even if the margins perfectly separate the classes.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + _L2_PENALTY * coefficients
        )
        coefficients -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])
