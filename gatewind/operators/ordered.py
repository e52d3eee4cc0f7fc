"""Running totals, forward fill and exact quantiles over groups of any size.

Window functions and Spark's exact ``percentile`` process a whole group in one task. These operators instead
range-partition each group into consecutive slices. Windows run within a slice, and only one summary row per slice
is combined across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from gatewind.session import checkpoint


def add_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``slice_no``, which splits each group into ``order_by`` ranges no larger than a shuffle partition."""
    # Range boundaries are sampled. Checkpoint so that all downstream reads and task retries see the same boundaries.
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice_no", spark_partition_id()
        )
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a running total (``<name>_so_far``) and a group total (``<name>_total``) for each of ``value_cols``.

    Keys must not be null, and ``order_by`` must be unique within a group.
    """
    sliced = add_range_slices(df, keys, order_by)
    slice_keys = [*keys, "slice_no"]
    group_window = Window.partitionBy(*keys).orderBy("slice_no")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *slice_keys,
            *[
                coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in value_cols
            ],
            *[
                F.sum(name).over(all_slices).alias(f"{name}_total")
                for name in value_cols
            ],
        )
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in value_cols
    }
    return sliced.join(offsets, slice_keys).withColumns(running_totals).drop("slice_no")


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Replace each null in ``value_col`` with the last preceding non-null value in its group, if there is one.

    Keys must not be null, and ``order_by`` must be unique within a group.
    """
    sliced = add_range_slices(df, keys, order_by)
    slice_keys = [*keys, "slice_no"]
    last_non_null = max_by(
        value_col, when(isnotnull(value_col), struct(*order_by))
    ).alias(value_col)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_value = (
        last(value_col, ignorenulls=True).over(preceding_slices).alias("carried")
    )
    carryovers = (
        sliced.groupBy(*slice_keys)
        .agg(last_non_null)
        .select(*slice_keys, carried_value)
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_value = coalesce(
        last(value_col, ignorenulls=True).over(slice_window), "carried"
    )
    return (
        sliced.join(carryovers, slice_keys)
        .withColumn(value_col, filled_value)
        .drop("slice_no", "carried")
    )


def exact_quantile(value_col: str, count_col: str, probability: float) -> Column:
    """Return an aggregate expression for the quantile, linearly interpolated at position ``probability * (n - 1)``.

    The input must have one row per distinct value in a group, with its frequency in ``count_col`` and
    ``add_running_totals`` applied to that column. The result is null if the group has no values.
    """
    cumulative_count = col(f"{count_col}_so_far")
    position = (col(f"{count_col}_total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(
            when(
                (cumulative_count - col(count_col) <= index)
                & (index < cumulative_count),
                col(value_col),
            )
        )

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
