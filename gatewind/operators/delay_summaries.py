"""Delay summaries by airport, route, weather condition and time. All use map-side aggregation before the shuffle.

``delay`` is the name of a column in seconds. Duplicate flights and zero or negative delays are included; non-finite
values are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hour,
    percentile_approx,
    row_number,
    unix_date,
    weekday,
    when,
)

from gatewind.functions.delays import departure_delay_seconds, mean_minutes
from gatewind.functions.numbers import finite
from gatewind.operators.airports import join_airport_names
from gatewind.operators.flights import weather_condition
from gatewind.schemas import ROUTE_KEY, SIDES, STORED_DELAY_COLUMN

DELAY_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}


def _delay_aggregates(delay: str) -> list[Column]:
    return [
        count("*").alias("flights"),
        mean_minutes(finite(delay)).alias("mean_delay_min"),
    ]


def _filter_valid_delays(
    flights: DataFrame, delay: str, *required_cols: str
) -> DataFrame:
    return flights.dropna(subset=list(required_cols)).filter(finite(delay).isNotNull())


def summarize_by_airport(
    flights: DataFrame, airports: DataFrame, side: str, delay: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Return the flight count, mean delay and airport name per departure or arrival airport."""
    code_col = f"{side}_airport"
    summary = (
        flights.filter(col(code_col).isNotNull())
        .groupBy(code_col)
        .agg(*_delay_aggregates(delay))
    )
    return join_airport_names(summary, airports, code_col).select(
        code_col, "airport_name", "flights", "mean_delay_min"
    )


def summarize_by_condition(
    flights: DataFrame, delay: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Return the flight count and mean delay per side (departure or arrival) and weather condition."""
    conditions = flights.select(
        delay, *[weather_condition(side).alias(side) for side in SIDES]
    )
    return (
        conditions.unpivot(delay, list(SIDES), "side", "condition_text")
        .filter(col("condition_text").isNotNull())
        .groupBy("side", "condition_text")
        .agg(*_delay_aggregates(delay))
    )


def build_bar_charts(
    flights: DataFrame, airports: DataFrame, delay: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Compute ``summarize_by_airport`` and ``summarize_by_condition`` for both sides in one scan, as four labelled charts.

    ``measured_flights`` counts the flights in each group that have a finite delay.
    """
    conditions = {f"{side}_condition": weather_condition(side) for side in SIDES}
    bars = (
        flights.withColumns(conditions)
        .select(delay, *ROUTE_KEY, *conditions)
        .unpivot(delay, [*ROUTE_KEY, *conditions], "chart", "group_key")
        .filter(col("group_key").isNotNull())
        .groupBy("chart", "group_key")
        .agg(*_delay_aggregates(delay), count(finite(delay)).alias("measured_flights"))
    )
    label = (
        when(col("chart").isin(*ROUTE_KEY), col("airport_name"))
        .otherwise(col("group_key"))
        .alias("label")
    )
    with_names = join_airport_names(bars, airports, "group_key")
    return with_names.select(
        "chart", "group_key", label, "flights", "measured_flights", "mean_delay_min"
    )


def rank_worst_routes(
    flights: DataFrame,
    airports: DataFrame,
    places: int = 3,
    min_flights: int = 5,
    delay: str = STORED_DELAY_COLUMN,
) -> DataFrame:
    """Return each origin's top ``places`` destinations by mean delay, among routes with at least ``min_flights``."""
    rank_window = Window.partitionBy("departure_airport").orderBy(
        desc("mean_delay_min"), "arrival_airport"
    )
    worst_routes = (
        _filter_valid_delays(flights, delay, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(*_delay_aggregates(delay))
        .filter(col("flights") >= min_flights)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    with_names = join_airport_names(
        worst_routes, airports, "arrival_airport", "arrival_name"
    )
    return with_names.select(
        "departure_airport",
        "place",
        "arrival_airport",
        "arrival_name",
        "flights",
        "mean_delay_min",
    )


def summarize_by_weekday_and_hour(
    flights: DataFrame, delay: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Return the mean delay and departure lateness per origin, local weekday (Monday = 0) and hour."""
    time_col = "departure_time_local"
    return (
        flights.dropna(subset=["departure_airport", time_col])
        .groupBy(
            "departure_airport",
            weekday(time_col).alias("day_of_week"),
            hour(time_col).alias("hour_of_day"),
        )
        .agg(
            *_delay_aggregates(delay),
            mean_minutes(departure_delay_seconds()).alias(
                "mean_departure_lateness_min"
            ),
        )
    )


def compute_daily_trend(
    flights: DataFrame, delay: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Return the daily mean delay per arrival airport, with rolling means for the last 7 days and the 7 before those.

    The windows run over one row per airport and day, so partition size is bounded by the number of days.
    """
    daily_stats = (
        _filter_valid_delays(flights, delay, "arrival_airport", "departure_time_local")
        .groupBy(
            "arrival_airport",
            col("departure_time_local").cast("date").alias("departure_date"),
        )
        .agg(*_delay_aggregates(delay), F.sum(delay).alias("delay_sum"))
        .withColumn("day_no", unix_date("departure_date"))
    )
    airport_window = Window.partitionBy("arrival_airport").orderBy("day_no")
    current_week = airport_window.rangeBetween(-6, 0)
    previous_week = airport_window.rangeBetween(-13, -7)
    return daily_stats.withColumns(
        {
            "week_flights": F.sum("flights").over(current_week),
            "week_mean_min": F.sum("delay_sum").over(current_week)
            / F.sum("flights").over(current_week)
            / 60,
            "previous_week_mean_min": F.sum("delay_sum").over(previous_week)
            / F.sum("flights").over(previous_week)
            / 60,
        }
    ).drop("delay_sum", "day_no")


def estimate_quantiles_by_arrival_airport(
    flights: DataFrame, delay: str = STORED_DELAY_COLUMN, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate delay quantiles per arrival airport, using a bounded-size sketch."""
    quantiles = percentile_approx(
        col(delay) / 60, list(DELAY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _filter_valid_delays(flights, delay, "arrival_airport")
        .groupBy("arrival_airport")
        .agg(
            count("*").alias("flights"),
            *[quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)],
        )
    )
