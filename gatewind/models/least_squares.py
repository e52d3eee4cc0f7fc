"""Least squares on a few numeric features and many one-hot indicators, using the same solver at any dimensionality.

Spark aggregates the rows once into cross products: one row of sums per coefficient, and one weight per pair of
co-occurring categories. There can be as many pairs as flights, so they stay in a DataFrame. Each solver iteration
joins trial coefficients to that DataFrame and sums by category, collecting only one row per coefficient to the driver.

Flight numbers are nearly collinear with airports, which makes the normal equations ill-conditioned: single gradient
steps, as in MLlib's iterative solver, need many hundreds of passes. Block conjugate gradient is used instead, to search
many directions per pass.
"""

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from gatewind.operators.relational import broadcast_if_small
from gatewind.session import cached

logger = logging.getLogger(__name__)

# Convergence threshold for the residual norm, relative to the norm of the right-hand side.
TOLERANCE = 1e-9
STEPS_PER_COEFFICIENT = 20
DIRECTIONS_PER_PASS = 64

# Search directions with curvature below this threshold have no effect on predictions.
_CURVATURE_TOLERANCE = 1e-9

# Restart once the residual has shrunk by this factor, because rounding error then degrades the search directions.
_RESTART_FACTOR = 1e-8


class NotConvergedError(ArithmeticError):
    """Raised when the solver does not converge to the required tolerance."""


@dataclass(frozen=True)
class RidgeSolution:
    """The intercept, a slope per numeric feature, and a DataFrame of each indicator's ``effect`` by index (``place``)."""

    intercept: float
    slopes: list[float]
    effects: DataFrame


def solve_ridge(
    rows: DataFrame,
    numbers: Sequence[str],
    places: Sequence[str],
    weight: Column | None = None,
    penalty: float = 0.0,
    has_intercept: bool = True,
) -> RidgeSolution:
    """Minimise the weighted squared error of ``label`` plus an L2 ``penalty`` on the slopes and effects.

    ``numbers`` lists the numeric feature columns. ``places`` lists zero or more columns that each hold the index of
    one active indicator; indices are zero-based and global across these columns. Full one-hot blocks make the solution
    non-unique. The one returned minimises the sum of squared terms over the rows, so an unseen category behaves like
    an average one. With an intercept, adding a constant to the label affects neither the other coefficients nor accuracy.
    """
    weight = lit(1.0) if weight is None else weight.cast("double")
    offset = len(numbers) + 1
    label_mean = (
        rows.agg(F.sum(weight * col("label")) / F.sum(weight)).toArrow()[0][0].as_py()
        if has_intercept
        else 0.0
    )
    cross_products = _compute_cross_products(
        rows.withColumn("label", col("label") - label_mean), numbers, places, weight
    )
    # Coefficient order: the intercept at 0, then the numeric features, then the indicators starting at `offset`.
    numeric_gram = cross_products[:, :-1]
    rhs = cross_products[:, -1:]
    totals = numeric_gram[:, :1]
    counts = numeric_gram[offset:, :1]
    diagonal = np.append(numeric_gram.diagonal(), counts)[:, None]
    # Centring eliminates the intercept from the normal equations, so it is not penalised.
    means = totals / totals[0] if has_intercept else np.zeros_like(totals)
    scales = np.divide(
        1, np.sqrt(diagonal + penalty), np.zeros_like(diagonal), where=diagonal > 0
    )
    scales[0] = 0

    with cached(_compute_cooccurrence_weights(rows, places, weight)) as pairs:

        def apply_normal_matrix(scaled: np.ndarray) -> np.ndarray:
            trials = scales * scaled
            product = numeric_gram @ trials[:offset]
            product[:offset] += numeric_gram[offset:].T @ trials[offset:]
            product[offset:] += counts * trials[
                offset:
            ] + _multiply_cooccurrence_matrix(pairs, trials[offset:])
            return scales * (product - totals * (means.T @ trials) + penalty * trials)

        abs_tolerance = TOLERANCE * np.linalg.norm(scales * rhs)
        coefficients = scales[:, 0] * _solve_block_cg(
            apply_normal_matrix, scales * (rhs - means * rhs[0]), abs_tolerance
        )
    effects = pa.table(
        {"place": np.arange(len(counts)), "effect": coefficients[offset:]}
    )
    intercept = (
        label_mean + rhs[0, 0] / totals[0, 0] - means[:, 0] @ coefficients
        if has_intercept
        else 0.0
    )
    return RidgeSolution(
        float(intercept),
        coefficients[1:offset].tolist(),
        rows.sparkSession.createDataFrame(effects),
    )


def _compute_cross_products(
    rows: DataFrame, numbers: Sequence[str], places: Sequence[str], weight: Column
) -> np.ndarray:
    """Compute the weighted cross products of each predictor with the constant 1, each numeric feature and the label."""
    values = [lit(1.0), *map(col, numbers)]
    inputs = [
        *enumerate(values),
        *[(col(index_column) + len(values), lit(1.0)) for index_column in places],
    ]
    entries = [
        struct(lit(index).cast("long").alias("at"), (weight * value).alias("value"))
        for index, value in inputs
    ]
    table = (
        rows.select(*numbers, "label", inline(array(*entries)))
        .groupBy("at")
        .agg(*[F.sum(col("value") * other) for other in (*values, col("label"))])
        .toArrow()
    )
    return _collect_matrix(table, table["at"].to_numpy().max() + 1)


def _compute_cooccurrence_weights(
    rows: DataFrame, places: Sequence[str], weight: Column
) -> DataFrame:
    """Sum the row weights for each pair of co-occurring indicators (``place``, ``partner``), partitioned by ``place``."""

    def explode_pairs(
        df: DataFrame, column_pairs: Iterable[tuple[str, str]]
    ) -> DataFrame:
        pairs = [
            struct(col(a).alias("place"), col(b).alias("partner"))
            for a, b in column_pairs
        ]
        return df.select(
            "weight",
            inline(array(*pairs).cast("array<struct<place long, partner long>>")),
        )

    pairs_df = explode_pairs(rows.withColumn("weight", weight), combinations(places, 2))
    weights_df = pairs_df.groupBy("place", "partner").agg(
        F.sum("weight").alias("weight")
    )
    return explode_pairs(
        weights_df, [("place", "partner"), ("partner", "place")]
    ).repartition("place")


def _multiply_cooccurrence_matrix(pairs: DataFrame, trials: np.ndarray) -> np.ndarray:
    """Multiply the sparse co-occurrence matrix ``pairs`` by the trial coefficients in one distributed pass."""
    num_indicators, block_size = trials.shape
    if not num_indicators:
        return trials
    trial_rows = pa.ListArray.from_arrays(
        np.arange(num_indicators + 1) * block_size, trials.ravel()
    )
    table = pa.table({"partner": np.arange(num_indicators), "trials": trial_rows})
    joined_df = pairs.join(
        broadcast_if_small(pairs.sparkSession.createDataFrame(table), table.nbytes),
        "partner",
    )
    sums = [expr(f"sum(weight * trials[{column}])") for column in range(block_size)]
    return _collect_matrix(
        joined_df.groupBy("place").agg(*sums).toArrow(), num_indicators
    )


def _collect_matrix(table: pa.Table, height: int) -> np.ndarray:
    """Convert an Arrow table to a dense matrix, using its first column as the row index."""
    row_indices, *columns = (column.to_numpy() for column in table.columns)
    matrix = np.zeros((height, len(columns)))
    matrix[row_indices] = np.column_stack(columns)
    return matrix


def _solve_block_cg(
    apply_matrix: Callable, rhs: np.ndarray, abs_tolerance: float
) -> np.ndarray:
    """Solve for ``rhs`` by block conjugate gradient, adding random consistent right-hand sides to widen the search."""
    size = len(rhs)
    auxiliary_rhs = apply_matrix(
        np.random.default_rng(0).standard_normal((size, min(DIRECTIONS_PER_PASS, size)))
    )[:, 1:]
    solution = np.zeros(size)
    residuals = rhs
    restart_threshold = math.inf
    for iteration in range(
        1, STEPS_PER_COEFFICIENT * math.ceil(size / DIRECTIONS_PER_PASS)
    ):
        if (residual_norm := np.linalg.norm(residuals[:, 0])) <= abs_tolerance:
            logger.info("%d coefficients took %d passes", size, iteration)
            return solution
        if residual_norm < restart_threshold:
            residuals = search_block = np.hstack(
                [residuals[:, :1], auxiliary_rhs * residual_norm / math.sqrt(size)]
            )
            restart_threshold = _RESTART_FACTOR * residual_norm
        directions = np.linalg.qr(search_block).Q
        products = apply_matrix(directions)
        eigenvalues, eigenvectors = np.linalg.eigh(directions.T @ products)
        pseudo_inverse = (
            eigenvectors
            / np.where(eigenvalues > _CURVATURE_TOLERANCE, eigenvalues, np.inf)
            @ eigenvectors.T
        )
        steps = pseudo_inverse @ (directions.T @ residuals)
        solution = solution + directions @ steps[:, 0]
        residuals = residuals - products @ steps
        search_block = residuals - directions @ (
            pseudo_inverse @ (products.T @ residuals)
        )
    raise NotConvergedError(
        f"the residual is still {np.linalg.norm(residuals[:, 0]):.3g}; {abs_tolerance:.3g} is allowed"
    )
