"""Distributed connected components using alternating star contractions.

An edge is a (node, root) row with ``node > root``. Each task contracts its edges locally. Between rounds, every edge
is redirected to its root's smallest neighbour, until each component is a star centred on its smallest node.
Edges are partitioned by their larger endpoint to avoid skew, so even a component containing a third of all nodes is
spread across all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode

from gatewind.llm.tasks import rebatch_by_key
from gatewind.operators.relational import left_join_skewed
from gatewind.session import checkpoint

EDGES_SCHEMA = "node long, root long"

_EDGES_PER_BATCH = 500_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract an edge list into stars, connecting each non-root node to the smallest node in its component."""
    nodes, endpoint_indices = np.unique(np.append(src, dst), return_inverse=True)
    src, dst, roots = (
        endpoint_indices[: len(src)],
        endpoint_indices[len(src) :],
        np.arange(len(nodes)),
    )
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    non_root_indices = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch(
        [nodes[non_root_indices], nodes[roots[non_root_indices]]], ["node", "root"]
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component. Roots have no row of their own."""
    while True:
        edges_df = checkpoint(
            edges_df.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGES_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        min_roots_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges_df = left_join_skewed(edges_df, min_roots_df, ["root"]).select(
            "node", coalesce("above", "root").alias("root")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
        yield build_star_edges(table["node"].to_numpy(), table["root"].to_numpy())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("is_root", "end")
    )
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter(col("roles") > 1).isEmpty()
