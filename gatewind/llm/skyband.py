"""Compute the k-skyband of each group: the rows dominated by fewer than k others.

A row *dominates* another if its ``high`` value is at least as high, its ``low`` value is at least as low, and its
``name`` sorts strictly earlier in UTF-8 order. For any score that is non-decreasing in ``high`` and non-increasing in
``low``, with ties broken by name, a row with k dominators cannot be in the top k. The skyband therefore contains the
top k for every such score.

Dominance is transitive, so a row with k dominators also has k in the skyband. Partial skybands can therefore be merged
into the global one, and a task that reads rows in name order only needs to compare each with the rows retained so far.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Approximate fan-in per task: rows of a group in the first merge, and partial skybands in each later merge.
ROWS_PER_MERGE = 1 << 20
SKYBANDS_PER_MERGE = 16

_BLOCK_ROWS = 512


def compute_skyband(
    rows: DataFrame,
    group: Sequence[str],
    high: str,
    low: str,
    name: str,
    k: int,
    max_group_size: int,
) -> DataFrame:
    """Return the rows dominated by fewer than ``k`` others in their group.

    Names must be unique within a group, and no value may be null. Each partition is reduced to its local skyband before
    any shuffle, and the results are merged in a tree. ``max_group_size`` is the estimated row count of the largest
    group; it determines the tree depth and does not affect the result.
    """

    def compute_local_skyband(partitioned_df: DataFrame) -> DataFrame:
        filter_batches = partial(
            _filter_skyband_batches, group=group, high=high, low=low, k=k
        )
        return partitioned_df.sortWithinPartitions(*group, name).mapInArrow(
            filter_batches, rows.schema
        )

    skyband_df = compute_local_skyband(rows)
    num_buckets = math.ceil(max_group_size / ROWS_PER_MERGE)
    while num_buckets > 1:
        skyband_df = compute_local_skyband(
            skyband_df.repartition(*group, pmod(xxhash64(name), lit(num_buckets)))
        )
        num_buckets = math.ceil(num_buckets / SKYBANDS_PER_MERGE)
    return compute_local_skyband(skyband_df.repartition(*group))


def _filter_skyband_batches(
    batches: Iterator[pa.RecordBatch], group: Sequence[str], high: str, low: str, k: int
) -> Iterator[pa.RecordBatch]:
    """Filter batches to their skyband rows. The input must be sorted by group and name."""
    current_key, state = None, _SkybandState(k)
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in group
        ]
        boundaries = np.union1d(
            np.flatnonzero(np.any(key_changes, axis=0)) + 1,
            [*range(0, len(batch), _BLOCK_ROWS), len(batch)],
        )
        points = np.column_stack([batch[high], batch[low]])
        keep_mask = np.empty(len(batch), bool)
        for start, end in pairwise(boundaries.tolist()):
            if (
                key := [batch[column][start].as_py() for column in group]
            ) != current_key:
                current_key, state = key, _SkybandState(k)
            keep_mask[start:end] = state.admit(points[start:end])
        yield batch.filter(keep_mask)


class _SkybandState:
    """The rows retained so far, stored as distinct (high, low) points with a row count for each."""

    def __init__(self, k: int):
        self._k = k
        self._points = np.empty((0, 2), np.int64)
        self._rows = np.empty(0, np.float32)

    def admit(self, points: np.ndarray) -> np.ndarray:
        """Add the points with fewer than k dominators to the skyband and return their mask. Expects name order."""
        unique_points, inverse = _unique_points(points)
        dominator_counts = (
            _is_weakly_dominated(unique_points, self._points) @ self._rows
        )[inverse]
        candidates = np.flatnonzero(dominator_counts < self._k)
        dominator_counts[candidates] += np.tril(
            _is_weakly_dominated(points[candidates], points[candidates]), -1
        ).sum(axis=1)
        keep_mask = dominator_counts < self._k
        self._points, inverse = _unique_points(
            np.concatenate([self._points, points[keep_mask]])
        )
        self._rows = np.bincount(
            inverse, np.append(self._rows, np.ones(keep_mask.sum()))
        ).astype(np.float32)
        return keep_mask


def _is_weakly_dominated(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (points[:, :1] <= others[:, 0]) & (points[:, 1:] >= others[:, 1])


def _unique_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique points and the inverse indices that map each input point to them."""
    high_ranks, low_ranks = (
        np.unique(column, return_inverse=True)[1] for column in points.T
    )
    _, first_indices, inverse = np.unique(
        high_ranks * len(points) + low_ranks, return_index=True, return_inverse=True
    )
    return points[first_indices], inverse
