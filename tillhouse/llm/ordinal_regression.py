"""The cumulative-link (proportional odds) model of McCullagh, 1980, over sparse features.

All grades share one score ``s`` and are separated by ordered thresholds: P(grade > k) = sigmoid(s - t[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import segment_sums


@dataclass(frozen=True)
class SparseRows:
    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.indices] * self.values, self.bounds)

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.indices,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            n_features,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. ``grades`` is sorted ascending, and ``thresholds[k]`` separates grades ``k`` and ``k + 1``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= k) for each row and each grade ``k``."""
        return _sigmoid(
            features.dot(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, scales: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximise the log likelihood minus the L2 term ``penalty / 2 * sum((weights / scales) ** 2)``."""
    levels, labels = np.unique(grades, return_inverse=True)
    active_entries = np.flatnonzero(scales[features.indices])
    active_features, indices = np.unique(
        features.indices[active_entries], return_inverse=True
    )
    scaled = SparseRows(
        np.searchsorted(active_entries, features.bounds),
        indices,
        features.values[active_entries] * scales[active_features][indices],
    )
    solution = np.zeros(len(active_features) + len(levels) - 1)
    if len(levels) > 1:
        solution = _minimise_lbfgs(
            lambda params: ordinal_loss(
                params, scaled, labels, len(active_features), penalty
            ),
            solution,
        )
    weights = np.zeros(len(scales))
    weights[active_features] = (
        solution[: len(active_features)] * scales[active_features]
    )
    return OrdinalModel(
        levels, weights, _decode_thresholds(solution[len(active_features) :])
    )


def ordinal_loss(
    params: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log likelihood and its gradient.

    ``params`` contains the weights, the first threshold, and the log gaps between consecutive
    thresholds. This parameterisation keeps the thresholds ordered.
    """
    weights = params[:n_features]
    threshold_params = params[n_features:]
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    scores = features.dot(weights)
    lower_margin = scores - cutpoints[labels]
    upper_margin = cutpoints[labels + 1] - scores
    gap_factor = -np.expm1(-np.diff(cutpoints))[labels]
    loss = np.sum(
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )

    lower_term = _sigmoid(-lower_margin)
    upper_term = _sigmoid(-upper_margin)
    gap_term = (1 - gap_factor) / gap_factor
    cutpoint_grad = np.bincount(labels, lower_term + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(labels + 1, upper_term + gap_term, len(cutpoints))
    threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    weight_grad = (
        features.weighted_sum(upper_term - lower_term, n_features) + penalty * weights
    )
    return loss + penalty / 2 * _dot(weights, weights), np.append(
        weight_grad, threshold_param_grad
    )


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[:1], np.exp(threshold_params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose rounding does not depend on the machine's thread count."""
    return float(np.einsum("i,i", left, right))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    loss, gradient = objective(params)
    scale = 1 / max(np.sqrt(_dot(gradient, gradient)), 1)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
        with np.errstate(all="ignore"):
            while not (trial := objective(params + direction))[0] <= loss + 1e-4 * _dot(
                gradient, direction
            ):
                direction /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if improvement <= tolerance * loss:
            break
        if (curvature := _dot(direction, grad_delta)) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / _dot(grad_delta, grad_delta)
    return params
