"""Test sparse logistic regression against a dense proximal gradient descent reference."""

import numpy as np
import pytest

from gatewind.llm import logistic
from gatewind.llm.logistic import SparseRows


def fit_dense_reference(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float,
    ridge: float,
    pair_diffs: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using proximal gradient descent with a small, fixed step size."""
    pair_diffs = features[:0] if pair_diffs is None else pair_diffs
    step_size = 1 / (
        np.sum(features**2) / 4 + len(labels) / 4 + np.sum(pair_diffs**2) + ridge
    )
    weights, bias = np.zeros(features.shape[1]), 0.0
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-features @ weights - bias)) - labels
        updated_weights = weights - step_size * (
            errors @ features + ridge * weights + pair_diffs @ weights @ pair_diffs
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * lasso, 0
        )
        bias -= step_size * (errors.sum() + 0.01 * bias)
    return weights, bias


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*matrix.nonzero(), matrix[matrix != 0], matrix.shape)


@pytest.mark.parametrize(
    ("lasso", "ridge", "pairs"), [(0, 1, 0), (1.5, 0.1, 0), (0.2, 1, 6)]
)
def test_fit_matches_dense_reference(lasso, ridge, pairs):
    rng = np.random.default_rng(7)
    features = rng.random((150, 12)) * (rng.random((150, 12)) < 0.4)
    pair_diffs = rng.normal(size=(pairs, 12))
    labels = 1.0 * (features @ rng.normal(0, 3, 12) + rng.logistic(size=150) > 0.5)
    actual = logistic.fit(
        to_sparse_rows(features), labels, lasso, ridge, to_sparse_rows(pair_diffs)
    )
    assert np.append(*actual) == pytest.approx(
        np.append(*fit_dense_reference(features, labels, lasso, ridge, pair_diffs)),
        abs=0.005,
    )
