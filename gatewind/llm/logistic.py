"""Sparse logistic regression on a bounded sample, with an optional penalty on pairwise score differences."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7
_BIAS_L2_PENALTY = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"], num_columns: int) -> "SparseRows":
        """Vertically stack zero or more matrices with ``num_columns`` columns."""
        row_offsets = np.cumsum([0, *(part.shape[0] for part in parts)])
        entries = [
            (part.rows + offset, part.columns, part.values)
            for part, offset in zip(parts, row_offsets)
        ]
        empty_entries = np.empty(0, int), np.empty(0, int), np.empty(0)
        return cls(
            *map(np.concatenate, zip(empty_entries, *entries)),
            (int(row_offsets[-1]), num_columns)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, factors: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ factors``."""
        return np.bincount(
            self.columns, self.values * factors[self.rows], self.shape[1]
        )

    def column_squares(self) -> np.ndarray:
        """Return the sum of squared entries for each column."""
        return np.bincount(self.columns, self.values**2, self.shape[1])

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Return the matrix with each column multiplied by its scale factor."""
        return SparseRows(
            self.rows, self.columns, self.values * factors[self.columns], self.shape
        )

    def minus(self, other: "SparseRows") -> "SparseRows":
        """Subtract a matrix of the same shape."""
        rows = np.append(self.rows, other.rows)
        columns = np.append(self.columns, other.columns)
        return SparseRows(
            rows, columns, np.append(self.values, -other.values), self.shape
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit(
    features: SparseRows,
    labels: np.ndarray,
    lasso: float,
    ridge: float,
    pair_differences: SparseRows | None = None,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the total log loss plus three penalties.

    The penalties are ``lasso * |w|``, ``ridge * w^2 / 2`` and ``(pair_differences @ w)^2 / 2``. Each row of
    ``pair_differences`` is the feature difference between two inputs that should score similarly. Accelerated proximal
    gradient descent runs until a step without momentum no longer lowers the objective.
    """
    num_features = features.shape[1]
    pair_differences = pair_differences or SparseRows.stacked([], num_features)
    l1_penalties = np.append(np.full(num_features, lasso), 0)
    l2_penalties = np.append(np.full(num_features, ridge), _BIAS_L2_PENALTY)
    curvature = (
        np.append(
            features.column_squares() / 4 + pair_differences.column_squares(),
            len(labels) / 4,
        )
        + l2_penalties
    )

    def smooth_loss(params: np.ndarray) -> float:
        logits = features.times(params) + params[-1]
        score_diffs = pair_differences.times(params)
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + (np.sum(score_diffs**2) + np.sum(l2_penalties * params**2)) / 2
        )

    def gradient(params: np.ndarray) -> np.ndarray:
        residuals = sigmoid(features.times(params) + params[-1]) - labels
        weight_grad = features.transposed_times(
            residuals
        ) + pair_differences.transposed_times(pair_differences.times(params))
        return np.append(weight_grad, residuals.sum()) + l2_penalties * params

    def take_proximal_step(
        params: np.ndarray, step_size: float
    ) -> tuple[np.ndarray, float, float]:
        loss, grad = smooth_loss(params), gradient(params)
        while True:
            candidate = params - step_size * grad / curvature
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * l1_penalties / curvature, 0
            )
            delta = candidate - params
            candidate_loss = smooth_loss(candidate)
            if candidate_loss <= loss + np.sum(
                grad * delta + curvature * delta**2 / (2 * step_size)
            ):
                return (
                    candidate,
                    candidate_loss + np.sum(l1_penalties * np.abs(candidate)),
                    step_size,
                )
            step_size /= 2

    best_params = prev_params = np.zeros(num_features + 1)
    best_objective, step_size, momentum_steps = smooth_loss(best_params), 1.0, 0
    while True:
        params, objective, step_size = take_proximal_step(
            best_params
            + momentum_steps / (momentum_steps + 3) * (best_params - prev_params),
            step_size * 1.2,
        )
        if objective < best_objective * (1 - _TOLERANCE):
            prev_params = best_params
            best_params = params
            best_objective = objective
            momentum_steps = momentum_steps + 1
        elif momentum_steps:
            momentum_steps = 0
        else:
            return best_params[:-1], float(best_params[-1])
