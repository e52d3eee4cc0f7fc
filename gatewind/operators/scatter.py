"""The twelve scatter series of a weather measure against delay: all points, samples, bins and trend lines."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from gatewind.functions.delays import departure_delay_seconds
from gatewind.functions.numbers import finite, has_multiple_values
from gatewind.operators.flights import weather_measure
from gatewind.operators.ordered import exact_quantile, add_running_totals
from gatewind.operators.relational import append_null_row
from gatewind.schemas import WEATHER_METRICS, SIDES, STORED_DELAY_COLUMN
from gatewind.session import checkpoint

SERIES = [(side, measure) for side in SIDES for measure in WEATHER_METRICS]
BIN_WIDTHS = {
    "temp_c": 5.0,
    "humidity": 10.0,
    "precip_mm": 1.0,
    "wind_kph": 10.0,
    "vis_km": 1.0,
    "gust_kph": 10.0,
}


def _unpivot_readings(flights: DataFrame, id_columns: list[str]) -> DataFrame:
    """Unpivot each flight into twelve rows with ``series_no`` and ``reading``.

    Grouping by an integer is cheaper than grouping by two strings.
    """
    series = [
        struct(
            lit(series_no).alias("series_no"),
            weather_measure(side, measure).cast("double").alias("reading"),
        )
        for series_no, (side, measure) in enumerate(SERIES)
    ]
    return flights.select(*id_columns, inline(array(*series)))


def _add_series_labels(df: DataFrame) -> DataFrame:
    sides, measures = (lit(list(names))[col("series_no")] for names in zip(*SERIES))
    return df.select(sides.alias("side"), measures.alias("measure"), "*").drop(
        "series_no"
    )


def _build_indexed_points(flights: DataFrame, delay_column: str) -> DataFrame:
    with_delay = flights.filter(finite(delay_column).isNotNull()).withColumn(
        "delay_min", col(delay_column) / 60
    )
    return _unpivot_readings(with_delay, ["record_id", "delay_min"]).filter(
        col("reading").isNotNull()
    )


def build_points(
    flights: DataFrame, delay_column: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Return one point per flight, side and measure where both the reading and the delay are known."""
    return _add_series_labels(_build_indexed_points(flights, delay_column)).select(
        "record_id", "side", "measure", "reading", "delay_min"
    )


def sample_points(
    flights: DataFrame,
    size: int = 2000,
    seed: int = 42,
    delay_column: str = STORED_DELAY_COLUMN,
) -> DataFrame:
    """Return a deterministic, uniform sample of exactly ``size`` points per series, or all if a series has fewer.

    Each point is hashed to a pseudo-random value, and the points with the lowest values are kept. A threshold
    pre-filters each series to slightly more than ``size`` candidates, so only those are shuffled and ranked; if
    too few pass, the threshold is raised.
    """
    series_no = col("series_no")
    points = _build_indexed_points(flights, delay_column)
    counts_by_series = dict(points.groupBy("series_no").count().collect())
    series_sizes = [counts_by_series.get(i, 0) for i in range(len(SERIES))]
    hashed_points = points.withColumns(
        {
            "lot": shiftrightunsigned(xxhash64(lit(seed), series_no, "record_id"), 11)
            / 2.0**53,
            "series_points": lit(series_sizes)[series_no].cast("bigint"),
        }
    )
    rank = row_number().over(
        Window.partitionBy("series_no").orderBy("lot", "record_id")
    )
    expected_candidates = size + 6 * math.sqrt(size)
    while True:
        candidates = hashed_points.filter(
            col("lot") * col("series_points") < expected_candidates
        )
        sample = checkpoint(
            candidates.withColumn("place", rank).filter(col("place") <= size)
        )
        if sample.count() == sum(
            min(size, total) for total in series_sizes
        ) or expected_candidates >= max(series_sizes):
            return _add_series_labels(
                sample.select(
                    "series_no", "record_id", "reading", "delay_min", "series_points"
                )
            )
        expected_candidates *= 2


def summarize_by_bin(
    flights: DataFrame, delay_column: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Compute the count, mean, exact median and maximum of the delays in each bin of a measure."""
    width = lit([BIN_WIDTHS[measure] for _, measure in SERIES])[col("series_no")]
    value = col("reading")
    remainder = col("reading") % width
    bin_start = value - remainder - when(remainder < 0, width).otherwise(0.0)
    bin_key = ["series_no", "band_start"]
    delay_counts = (
        _build_indexed_points(flights, delay_column)
        .withColumn("band_start", bin_start)
        .groupBy(*bin_key, "delay_min")
        .count()
    )
    summary = (
        add_running_totals(delay_counts, bin_key, ["delay_min"], ["count"])
        .groupBy(*bin_key)
        .agg(
            F.sum("count").alias("points"),
            (F.sum(col("delay_min") * col("count")) / F.sum("count")).alias(
                "mean_delay_min"
            ),
            exact_quantile("delay_min", "count", 0.5).alias("median_delay_min"),
            F.max("delay_min").alias("max_delay_min"),
        )
    )
    return _add_series_labels(summary)


def fit_trend_lines(
    flights: DataFrame, delay_column: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Compute the Pearson correlation and least-squares line of each series, for arrival and departure delay."""
    targets = {
        "arrival_delay": finite(delay_column) / 60,
        "departure_lateness": departure_delay_seconds() / 60,
    }
    readings = _unpivot_readings(
        append_null_row(flights).withColumns(targets), list(targets)
    )
    trend_lines = []
    for target in targets:
        is_complete = col("reading").isNotNull() & col(target).isNotNull()
        x = when(is_complete, col("reading"))
        y = when(is_complete, col(target))
        covariance = when(has_multiple_values(y), covar_pop(x, y)).otherwise(0.0)
        slope = when(has_multiple_values(x), try_divide(covariance, var_pop(x)))
        stddev_product = sqrt(var_pop(x)) * sqrt(var_pop(y))
        trend_lines.append(
            struct(
                lit(target).alias("target"),
                count(x).alias("points"),
                when(
                    has_multiple_values(x) & has_multiple_values(y),
                    try_divide(covariance, stddev_product),
                ).alias("correlation"),
                slope.alias("slope"),
                (avg(y) - slope * avg(x)).alias("intercept"),
            )
        )
    fitted = (
        readings.groupBy("series_no")
        .agg(array(*trend_lines).alias("lines"))
        .select("series_no", inline("lines"))
    )
    return _add_series_labels(fitted).select(
        "target", "side", "measure", "points", "correlation", "slope", "intercept"
    )
