"""Cumulative-link regression (McCullagh, 1980): P(grade > k) = logistic(weights . x - thresholds[k])."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_SMOOTHING = 0.05
_TYPICAL_CURVATURE = 0.01
_LBFGS_HISTORY_SIZE = 12
_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-5


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        terms = weights.take(self.columns)
        terms *= self.values
        return np.bincount(self.rows, terms, self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def ordered(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters (the first threshold, then the log of each gap) to increasing thresholds."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def penalised_loss(
    params: np.ndarray, inputs: SparseMatrix, grades: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood plus a smoothed L1 penalty, and its gradient.

    `params` holds the weights followed by the unconstrained threshold parameters.
    """
    weights, raw_thresholds = np.split(params, [inputs.shape[1]])
    cutpoints = np.concatenate([[-np.inf], ordered(raw_thresholds), [np.inf]])
    scores = inputs.times(weights)
    logit_below = cutpoints[grades] - scores
    logit_above = scores - cutpoints[grades + 1]
    gaps = np.diff(cutpoints)
    counts = np.bincount(grades, minlength=len(gaps))
    gap_factors = -np.expm1(-gaps)
    smooth_abs = np.hypot(weights, _SMOOTHING)
    loss = (
        np.logaddexp(0, logit_below).sum()
        + np.logaddexp(0, logit_above).sum()
        - counts @ np.log(gap_factors)
    )

    p_below = _sigmoid(logit_below)
    p_above = _sigmoid(logit_above)
    gap_terms = counts * (1 - gap_factors) / gap_factors
    cutpoint_grad = (np.bincount(grades, p_below) + gap_terms)[1:] - (
        np.bincount(grades, p_above) + gap_terms
    )[:-1]
    raw_threshold_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.concatenate(
        [[1], gaps[1:-1]]
    )
    weight_grad = (
        inputs.transposed().times(p_above - p_below) + penalty * weights / smooth_abs
    )
    return loss + penalty * (smooth_abs - _SMOOTHING).sum(), np.concatenate(
        [weight_grad, raw_threshold_grad]
    )


def fit_cumulative_link(
    inputs: SparseMatrix, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. `grades` must be coded 0, 1, ..., with every level present."""
    n_features = inputs.shape[1]
    if not grades.any():
        return np.zeros(n_features), np.zeros(0)
    # Diagonal preconditioning: the loss has far more curvature along common features than rare ones, so even it out.
    sq_norms = np.append(
        np.bincount(inputs.columns, inputs.values**2, n_features),
        np.full(grades.max(), len(grades)),
    )
    scales = (_TYPICAL_CURVATURE * sq_norms + penalty / _SMOOTHING + 1e-9) ** -0.5

    def rescaled_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = penalised_loss(params * scales, inputs, grades, penalty)
        return loss, grad * scales

    solution = _minimise_lbfgs(rescaled_loss, np.zeros(len(scales))) * scales
    return solution[:n_features], ordered(solution[n_features:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective` from `params` using limited-memory BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(grad, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        if step @ (trial[1] - grad) > 1e-12:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
        recent_losses.append(loss)
        if recent_losses[0] - loss <= _TOLERANCE * len(recent_losses) * max(loss, 1):
            return params
    raise RuntimeError(
        f"The ordinal regression did not converge in {_MAX_ITERATIONS} iterations"
    )


def _lbfgs_direction(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
