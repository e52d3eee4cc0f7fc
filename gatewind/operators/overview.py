"""Summary statistics for delay, weather and flight times. Missing values are excluded per column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from gatewind.functions.numbers import finite, has_multiple_values
from gatewind.functions.times import to_local_epoch_seconds
from gatewind.operators.flights import weather_measure
from gatewind.operators.ordered import exact_quantile, add_running_totals
from gatewind.operators.relational import append_null_row
from gatewind.schemas import WEATHER_METRICS, SIDES, STORED_DELAY_COLUMN

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_SIDE_MEASURES = [(side, metric) for side in SIDES for metric in WEATHER_METRICS]
_TIME_COLUMNS = [f"{side}_time_local" for side in SIDES]
_COLUMN_NAMES = [
    "arrival_delay_min",
    *[f"{side}_{metric}" for side, metric in _SIDE_MEASURES],
    *_TIME_COLUMNS,
]


def _unpivot_values(flights: DataFrame, delay_col: str) -> DataFrame:
    """Unpivot the fifteen columns to ``column_no`` and ``value``, converting times to local epoch seconds."""
    values = array(
        finite(delay_col) / 60,
        *[weather_measure(side, metric) for side, metric in _SIDE_MEASURES],
        *[to_local_epoch_seconds(col(name)) for name in _TIME_COLUMNS],
    )
    return append_null_row(flights).select(
        posexplode(values).alias("column_no", "value")
    )


def _column_name() -> Column:
    return lit(_COLUMN_NAMES)[col("column_no")]


def describe(flights: DataFrame, delay_col: str = STORED_DELAY_COLUMN) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation (except for times), min, max and exact quartiles.

    A single scan reduces the flights to value counts, from which all statistics are derived.
    """
    value, count = col("value"), col("count")
    value_counts = (
        _unpivot_values(flights, delay_col)
        .groupBy("column_no", "value")
        .agg(F.count("value").alias("count"))
    )
    with_totals = add_running_totals(
        value_counts.withColumn("sum", value * count),
        ["column_no"],
        ["value"],
        ["count", "sum"],
    )
    mean = try_divide("sum_total", "count_total")
    sum_of_squares = when(
        has_multiple_values(value), F.sum(count * (value - mean) * (value - mean))
    ).otherwise(0.0)
    has_stddev = (F.sum(count) > 1) & ~_column_name().isin(_TIME_COLUMNS)
    stats = with_totals.groupBy("column_no").agg(
        _column_name().alias("column_name"),
        F.sum(count).alias("value_count"),
        F.max(mean).alias("mean_value"),
        when(has_stddev, sqrt(sum_of_squares / (F.sum(count) - 1))).alias("std_value"),
        F.min(value).alias("min_value"),
        *[
            exact_quantile("value", "count", probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )
    return stats.drop("column_no")


def describe_approx(
    flights: DataFrame,
    delay_col: str = STORED_DELAY_COLUMN,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute each column's exact count, min and max and approximate quartiles, in one pass and one small shuffle."""
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    stats = (
        _unpivot_values(flights, delay_col)
        .groupBy("column_no")
        .agg(
            _column_name().alias("column_name"),
            F.count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("value").alias("max_value"),
        )
    )
    return stats.drop("column_no")
