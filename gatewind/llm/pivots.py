"""Find all pairs of 64-bit fingerprints within a Hamming distance using a pivot distance table.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on the
distance between them. A pair is therefore pruned if its table rows differ by more than the threshold in any
coordinate, and the exact distance is computed only for the remaining candidates.

The table also determines how rows are partitioned. The 64 pivots form 16 families, whose members differ from one
another only within four bits specific to that family. Flipping any other bit shifts all distances to the family equally
and leaves their differences, the family's *profile*, unchanged. A pair within distance ``d`` thus has different
profiles in at most ``d`` families, and matches on every family in at least one of any ``d + 1`` disjoint family sets.
Each set buckets rows with equal profiles into *cells*. A cell that is still oversized, because the corpus is large or
has many near-duplicates, is split recursively on its unused families. No pair is missed at any depth.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, isnotnull, isnull, lit

from gatewind.llm.arrays import mix64, random_bits
from gatewind.llm.components import EDGES_SCHEMA, build_star_edges
from gatewind.llm.tasks import rebatch_by_key
from gatewind.operators.relational import left_join_skewed
from gatewind.session import checkpoint

NUM_PIVOT_FAMILIES = 16
ROWS_PER_CELL = 1024

# XOR masks that derive a family's members from its first pivot. The profile distinguishes all 16 four-bit values.
_FAMILY_XOR_MASKS = np.array([0b0000, 0b0011, 0b0110, 0b1101], np.uint64)
_PIVOTS = random_bits(NUM_PIVOT_FAMILIES, seed=1)[:, None] ^ (
    _FAMILY_XOR_MASKS << np.arange(0, 64, 4, dtype=np.uint64)[:, None]
)
_PROFILE_FACTORS = (
    random_bits(3 * NUM_PIVOT_FAMILIES, seed=2)
    .view(np.int64)
    .reshape(NUM_PIVOT_FAMILIES, 3)
)

_CELLS_SCHEMA = "fingerprint long, cell long, unused int"
_ROWS_PER_BATCH = 16_384


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint to each pivot, indexed by fingerprint, family and member."""
    return np.bitwise_count(
        fingerprints.view(np.uint64)[:, None, None] ^ _PIVOTS
    ).astype(np.int8)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Return (node, root) edges that connect distinct ``fingerprint`` values within ``max_distance``.

    The edges have the same connected components as the full set of matching pairs. Each task reduces its pairs to a
    spanning forest, so the output scales with the number of fingerprints rather than the number of pairs.
    ``rows_per_cell`` affects only how the work is partitioned.
    """
    if not 0 <= max_distance < NUM_PIVOT_FAMILIES:
        raise ValueError(f"max_distance must be from 0 to {NUM_PIVOT_FAMILIES - 1}")
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("long"), lit((1 << NUM_PIVOT_FAMILIES) - 1)
    )
    pending_df = pending_df.toDF("fingerprint", "cell", "unused")
    finished_dfs = []
    while True:
        cells_df = checkpoint(
            pending_df.mapInArrow(
                partial(_split_cells, parts=max_distance + 1), _CELLS_SCHEMA
            )
        )
        # A cell with too few unused families to split is small: its fingerprints differ only in those families' bits.
        cell_sizes_df = (
            cells_df.filter(bit_count("unused") > max_distance).groupBy("cell").count()
        )
        oversized_df = checkpoint(cell_sizes_df.filter(col("count") > rows_per_cell))
        if oversized_df.isEmpty():
            break
        flagged_df = left_join_skewed(cells_df, oversized_df, ["cell"])
        finished_dfs.append(flagged_df.filter(isnull("count")).drop("count"))
        pending_df = flagged_df.filter(isnotnull("count")).drop("count")
    cells_df = reduce(DataFrame.unionByName, finished_dfs, cells_df).drop("unused")
    partitioned_df = cells_df.repartition("cell").sortWithinPartitions("cell")
    return partitioned_df.mapInArrow(
        partial(_build_cell_edges, max_distance=max_distance), EDGES_SCHEMA
    )


def _split_cells(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Assign each row to ``parts`` subcells, one for each disjoint subset of its cell's unused families."""
    for batch in batches:
        fingerprints, cell_ids, unused_masks = (
            column.to_numpy() for column in batch.columns
        )
        distances = compute_pivot_distances(fingerprints)
        profiles = ((distances[:, :, 1:] - distances[:, :, :1]) * _PROFILE_FACTORS).sum(
            axis=2
        )
        for mask in np.unique(unused_masks).tolist():
            indices = np.flatnonzero(unused_masks == mask)
            families = [
                family for family in range(NUM_PIVOT_FAMILIES) if mask >> family & 1
            ]
            for part in range(parts):
                subset = families[part::parts]
                remaining_mask = mask - sum(1 << family for family in subset)
                keys = mix64(
                    (
                        cell_ids[indices]
                        + profiles[np.ix_(indices, subset)].sum(axis=1)
                        + remaining_mask
                    ).view(np.uint64)
                )
                columns = [
                    fingerprints[indices],
                    keys.view(np.int64),
                    np.full(len(indices), remaining_mask, np.int32),
                ]
                yield pa.record_batch(columns, ["fingerprint", "cell", "unused"])


def _build_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell", _ROWS_PER_BATCH):
        fingerprints = batch["fingerprint"].to_numpy()
        pairs = [np.empty((2, 0), np.int64)]
        for candidates in find_candidate_pairs(
            compute_pivot_distances(fingerprints),
            batch["cell"].to_numpy(),
            max_distance,
        ):
            endpoints = fingerprints[candidates]
            pairs.append(
                endpoints[
                    :,
                    np.bitwise_count((endpoints[0] ^ endpoints[1]).view(np.uint64))
                    <= max_distance,
                ]
            )
        yield build_star_edges(*np.concatenate(pairs, axis=1))


def find_candidate_pairs(
    distances: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) index arrays of same-cell row pairs whose pivot distances all differ by at most ``max_distance``.

    Rows are sorted by distance to the first pivot, and each is compared with the following rows until that distance
    differs by more than the threshold.
    """
    order = np.lexsort((distances[:, 0, 0], cell_ids))
    distances = distances.reshape(len(distances), -1)[order]
    cell_ids = cell_ids[order]
    active, offset = np.arange(len(distances)), 0
    while len(active):
        offset += 1
        active = active[active + offset < len(distances)]
        active = active[
            (cell_ids[active + offset] == cell_ids[active])
            & (distances[active + offset, 0] - distances[active, 0] <= max_distance)
        ]
        candidates = active[
            np.abs(distances[active + offset] - distances[active]).max(axis=1)
            <= max_distance
        ]
        yield order[np.stack([candidates, candidates + offset])]
