"""Vectorized batch inference for a fitted random forest stored as flat arrays.

MLlib trains and persists the trees. Its ``transform`` builds a feature vector per row and traverses every tree row by
row; the arrays give bit-identical predictions and can reuse work across variants of the same row.
"""

import re
import sys
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property
from typing import TYPE_CHECKING, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

if TYPE_CHECKING:
    from pyspark.ml.regression import RandomForestRegressionModel

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) <= (\S+)\)|Predict: (\S+))$", re.MULTILINE
)

# Rows scored against all trees at once; small enough to keep their decision paths in the CPU cache.
_BLOCK_ROWS = 256

# Maximum number of leaves per tree that fit in a uint64 bitmask.
_MAX_BITMASK_LEAVES = 64


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """The nodes of all trees as parallel arrays, with each tree stored in preorder.

    ``tested`` holds each node's split feature index. A row goes to the second ``children`` entry (left) if that feature
    is at most ``threshold``, and otherwise, including for NaN, to the first (right). A leaf is its own child.
    ``on_path`` is a bitmask of the features that a node's ancestors split on.
    """

    roots: np.ndarray
    tested: np.ndarray
    threshold: np.ndarray
    mean: np.ndarray
    children: np.ndarray
    depth: np.ndarray
    on_path: np.ndarray

    @classmethod
    def of(cls, forest: "RandomForestRegressionModel") -> Self:
        """Build an ensemble from an MLlib forest that has only continuous splits."""
        nodes = _NODE_PATTERN.findall(forest.toDebugString)
        if len(nodes) != forest.totalNumNodes:
            raise ValueError("the forest has splits that are no thresholds on numbers")
        children = [[node, node] for node in range(len(nodes))]
        depth = [0] * len(nodes)
        path_masks = [0] * len(nodes)
        open_slots = []
        for node, (feature, _, _) in enumerate(nodes):
            if open_slots:
                parent, side = open_slots.pop()
                children[parent][side], depth[node] = node, depth[parent] + 1
                path_masks[node] = path_masks[parent] | 1 << int(nodes[parent][0])
            if feature:
                open_slots += [(node, 0), (node, 1)]
        feature, threshold, mean = (
            np.array([float(text or 0) for text in texts]) for texts in zip(*nodes)
        )
        roots = np.flatnonzero(np.equal(depth, 0))
        return cls(
            roots,
            feature.astype(np.intp),
            threshold,
            mean,
            *map(np.array, (children, depth, path_masks))
        )

    def cut(self, max_depth: int, node_means: np.ndarray) -> Self:
        """Return a copy pruned to ``max_depth``, given the mean label of every node."""
        children = np.where(
            self.depth[:, None] < max_depth,
            self.children,
            np.arange(len(node_means))[:, None],
        )
        return replace(
            self,
            mean=node_means,
            children=children,
            depth=np.minimum(self.depth, max_depth),
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(astuple(self))

    def predictions(
        self, features: Sequence[Column], variants: Sequence[Mapping[int, Column]] = ()
    ) -> Column:
        """Return an array column: the prediction for ``features``, then one per variant overriding them by index."""
        broadcast = self._shared
        num_features = len(features)
        variant_indices = [list(variant) for variant in variants]

        @arrow_udf("array<double>")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            ensemble = TreeEnsemble(*broadcast.value)
            results = np.empty((len(values), 1 + len(variant_indices)))
            for start in range(0, len(values), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                results[block] = ensemble._predict(
                    values[block, :num_features],
                    values[block, num_features:],
                    variant_indices,
                )
            offsets = np.arange(0, results.size + 1, results.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, results.ravel())

        # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
        return predict_batch.asNondeterministic()(
            *features, *[value for variant in variants for value in variant.values()]
        )

    def _predict(
        self,
        values: np.ndarray,
        overrides: np.ndarray,
        variant_indices: Sequence[list[int]],
    ) -> np.ndarray:
        roots, (num_rows, num_features) = self.roots, values.shape
        nodes = np.repeat(roots, num_rows)
        row_offsets = np.tile(np.arange(num_rows) * num_features, len(roots))
        leaves = (
            self._look_up(values)
            if self._masks
            else self._descend(nodes, values, row_offsets)
        )
        tree_preds = self.mean.take(leaves)
        path_masks = self.on_path.take(leaves)
        # Sum the trees sequentially, since NumPy's summation order, and hence its rounding, depends on the array shape.
        totals = [sum(tree_preds.reshape(-1, num_rows))]
        for indices in variant_indices:
            variant_values = values.copy()
            variant_preds = tree_preds.copy()
            variant_values[:, indices], overrides = np.hsplit(overrides, [len(indices)])
            # A tree's prediction can change only if the row's decision path splits on an overridden feature.
            affected = np.flatnonzero(
                path_masks & sum(1 << index for index in indices) != 0
            )
            variant_preds[affected] = self.mean.take(
                self._descend(
                    nodes.take(affected), variant_values, row_offsets.take(affected)
                )
            )
            totals.append(sum(variant_preds.reshape(-1, num_rows)))
        return np.column_stack(totals) / len(roots)

    @cached_property
    def _leaves(self) -> np.ndarray:
        return np.flatnonzero(self.children[:, 0] == np.arange(len(self.children)))

    @cached_property
    def _masks(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Map each feature index to its sorted thresholds and per-tree bitmasks of unreachable leaves.

        The masks are indexed by the number of thresholds a value exceeds. Exceeding a node's threshold excludes the
        leaves of its left subtree. The result is empty if any tree has too many leaves for a bitmask.
        """
        nodes = np.arange(len(self.children))
        tree_ids = self.roots.searchsorted(nodes, "right") - 1
        leaves_before = self._leaves.searchsorted(nodes)
        first_leaf = leaves_before - leaves_before[self.roots][tree_ids]
        if first_leaf.max() >= _MAX_BITMASK_LEAVES:
            return {}
        first_leaf_bit = np.uint64(1) << first_leaf.astype(np.uint64)
        left_masks = first_leaf_bit[self.children[:, 0]] - first_leaf_bit
        masks = {}
        for feature in np.unique(self.tested[left_masks > 0]):
            split_nodes = np.flatnonzero((left_masks > 0) & (self.tested == feature))
            thresholds, rank = np.unique(
                self.threshold[split_nodes], return_inverse=True
            )
            excluded = np.zeros((len(thresholds) + 1, len(self.roots)), np.uint64)
            np.bitwise_or.at(
                excluded, (rank + 1, tree_ids[split_nodes]), left_masks[split_nodes]
            )
            masks[feature] = thresholds, np.bitwise_or.accumulate(excluded)
        return masks

    def _look_up(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf in tree-major order: the leftmost leaf that no feature bitmask excludes."""
        excluded = np.zeros((len(values), len(self.roots)), np.uint64)
        for feature, (thresholds, masks) in self._masks.items():
            excluded |= masks.take(thresholds.searchsorted(values[:, feature]), axis=0)
        leaf_offsets = np.bitwise_count(excluded & ~(excluded + 1))
        return self._leaves.take(
            (self._leaves.searchsorted(self.roots)[:, None] + leaf_offsets.T).ravel()
        )

    def _descend(
        self, nodes: np.ndarray, values: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Traverse from each node to a leaf, using the row at the matching offset in the flattened ``values``."""
        values = values.ravel()
        for _ in range(self.depth.max()):
            goes_left = values.take(
                row_offsets + self.tested.take(nodes)
            ) <= self.threshold.take(nodes)
            nodes = self.children.take(2 * nodes + goes_left)
        return nodes
