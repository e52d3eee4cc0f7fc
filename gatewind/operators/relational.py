"""Small relational helpers that tolerate data skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

SMALL_TABLE_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so that newly parsed columns are not parsed twice.

    Catalyst pushes a regular filter below the projection and inlines the parsing expressions into it. A generator
    that yields zero or one row is not pushed down.
    """
    return df.select("*", explode(when(condition, array(lit(0)))).alias("kept")).drop(
        "kept"
    )


def add_converted_columns(
    df: DataFrame, columns: Mapping[str, Column], convert: Callable[[Column], Column]
) -> DataFrame:
    """Add a column ``convert(value)`` for each entry in ``columns``. All values must have the same type.

    The conversion is expressed once, as an array transform. Repeating it per column would generate a method that is
    too long for the JVM to compile.
    """
    converted = df.withColumn(
        "converted", transform(array(*columns.values()), lambda value: convert(value))
    )
    return converted.withColumns(
        {name: get("converted", index) for index, name in enumerate(columns)}
    ).drop("converted")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any named aggregates over all rows of that key.

    An aggregation reduces each key before the shuffle, whereas a ranking window would process a whole key in one task.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("newest")
    grouped = df.groupBy(*keys).agg(
        latest_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select(*keys, "newest.*", *aggregates)


def left_join_skewed(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a summary grouped by ``keys``, in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides are shuffled for it, but a join on the grouping
    keys would reuse the summary's partitioning. Joining on a struct of the keys forces a separate shuffle of the
    summary. Null keys never match.
    """
    keyed_summary = (
        summary.dropna(subset=list(keys))
        .withColumn("summary_key", struct(*keys))
        .drop(*keys)
    )
    return df.join(keyed_summary, struct(*keys) == col("summary_key"), "left").drop(
        "summary_key"
    )


def estimated_size_bytes(string_col: Column | str | None = None) -> Column:
    """Return an aggregate estimating the size of a lookup table whose only variable-width column, if any, is ``string_col``."""
    string_bytes = (
        lit(0)
        if string_col is None
        else coalesce(F.sum(octet_length(string_col)), lit(0))
    )
    return string_bytes + count("*") * _ROW_OVERHEAD_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is at most ``SMALL_TABLE_BYTES``; otherwise leave ``df`` to a shuffle join."""
    return broadcast(df) if size_bytes <= SMALL_TABLE_BYTES else df


def semi_join(
    df: DataFrame, lookup: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Left-semi join ``df`` to ``lookup`` on a string ``key`` and any fixed-width ``extra_keys``. The join is null-safe.

    A small lookup table is broadcast to avoid shuffling ``df``.
    """
    lookup_keys = lookup.select(struct(key, *extra_keys).alias("listed"))
    size_bytes = lookup_keys.agg(estimated_size_bytes(f"listed.{key}")).first()[0]
    return df.join(
        broadcast_if_small(lookup_keys, size_bytes),
        struct(key, *extra_keys) == col("listed"),
        "left_semi",
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a report unpivoted from ``df`` has all its rows even when the input is empty."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, such as a run's metrics. Missing fields are null."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        struct(*[lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in fields])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
