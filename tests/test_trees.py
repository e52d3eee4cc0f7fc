"""Compare the ensemble's leaf lookup with a reference traversal of each tree. The trees are synthetic."""

from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest

from gatewind.models.trees import TreeEnsemble

NUM_FEATURES = 7
THRESHOLDS = [-1.5, 0.0, 0.25, 3.0]


def make_full_tree(rng: np.random.Generator, depth: int) -> tuple | float:
    if not depth:
        return rng.random()
    return (
        depth - 1,
        rng.choice(THRESHOLDS),
        make_full_tree(rng, depth - 1),
        make_full_tree(rng, depth - 1),
    )


def make_unbalanced_tree(rng: np.random.Generator, leaves: int) -> tuple | float:
    if leaves == 1:
        return rng.random()
    left_leaves = rng.integers(1, leaves)
    return (
        rng.integers(NUM_FEATURES),
        rng.choice(THRESHOLDS),
        make_unbalanced_tree(rng, left_leaves),
        make_unbalanced_tree(rng, leaves - left_leaves),
    )


def to_debug_lines(tree: tuple | float) -> list[str]:
    if isinstance(tree, float):
        return [f"Predict: {tree}"]
    feature_index, threshold, left, right = tree
    return [
        f"If (feature {feature_index} <= {threshold})",
        *to_debug_lines(left),
        *to_debug_lines(right),
    ]


def predict_tree(tree: tuple | float, row: np.ndarray) -> float:
    while not isinstance(tree, float):
        feature_index, threshold, left, right = tree
        tree = left if row[feature_index] <= threshold else right
    return tree


@pytest.mark.parametrize(
    ("leaves", "is_walked"), [(1, False), (37, False), (64, False), (65, True)]
)
def test_only_trees_with_more_than_64_leaves_use_traversal(leaves, is_walked):
    rng = np.random.default_rng(leaves)
    forest = [
        make_unbalanced_tree(rng, leaves),
        make_full_tree(rng, 6),
        make_full_tree(rng, 0),
        make_unbalanced_tree(rng, leaves),
    ]
    lines = [line for tree in forest for line in to_debug_lines(tree)]
    ensemble = TreeEnsemble.of(
        SimpleNamespace(toDebugString="\n".join(lines), totalNumNodes=len(lines))
    )
    features = rng.choice(
        [*THRESHOLDS, *np.nextafter(THRESHOLDS, 9), -0.0, np.nan, np.inf, -np.inf],
        (3000, NUM_FEATURES),
    )
    with patch.object(
        TreeEnsemble, "_descend", autospec=True, side_effect=TreeEnsemble._descend
    ) as descend_spy:
        predictions = ensemble._predict(features, features[:, :0], [])
    tree_predictions = [
        np.array([predict_tree(tree, row) for row in features]) for tree in forest
    ]
    assert np.array_equal(predictions[:, 0], sum(tree_predictions) / len(forest))
    assert descend_spy.called == is_walked
