"""Deduplication, retention and data quality checks for stored flights.

The *flight key* is the flight number, both airports and the scheduled local departure. A row with a null in its
key is never treated as a duplicate.
"""

from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from gatewind.functions.numbers import finite
from gatewind.functions.times import timestamp_literal, seconds_between
from gatewind.operators.enrichment import is_weather_missing
from gatewind.operators.flights import has_numeric_inputs
from gatewind.operators.relational import get_latest_per_key
from gatewind.schemas import FLIGHT_KEY, ROUTE_KEY, STORED_DELAY_COLUMN
from gatewind.sources.store import ROW_KEY, scheduled_departure

STALE_WEATHER_SECONDS = 3600

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _all_not_null(*columns: Column | str) -> Column:
    return reduce(and_, [isnotnull(column) for column in columns])


def deduplicate_flights(
    store_rows: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Keep the latest stored row per flight key. ``copies`` is the key's row count, or the sum of ``weight_column``."""
    keyed_rows = store_rows.withColumn(
        "loner", when(~_all_not_null(*FLIGHT_KEY), struct(*ROW_KEY))
    )
    row_count = F.sum(weight_column) if weight_column else count("*")
    return get_latest_per_key(
        keyed_rows, [*FLIGHT_KEY, "loner"], ["inserted_at", *ROW_KEY], copies=row_count
    ).drop("loner")


def find_dates_with_duplicates(store_rows: DataFrame) -> DataFrame:
    """Return every departure_date of each duplicated flight key. Only the key and date columns are read."""
    grouped = store_rows.filter(_all_not_null(*FLIGHT_KEY)).groupBy(*FLIGHT_KEY)
    key_counts = grouped.agg(
        count("*").alias("rows"), collect_set("departure_date").alias("dates")
    )
    return key_counts.filter(col("rows") > 1).select(
        explode("dates").alias("departure_date")
    )


def is_expired(now: datetime, time_to_live: timedelta) -> Column:
    """Return whether a flight is known to have departed at least ``time_to_live`` before ``now``."""
    departure = col("departure_time_utc")
    cutoff = timestamp_micros(
        unix_micros(timestamp_literal(now)) - time_to_live // timedelta(microseconds=1)
    )
    return departure.isNotNull() & (departure <= cutoff)


def unexpired(flights: DataFrame, now: datetime, time_to_live: timedelta) -> DataFrame:
    """Return the flights that departed less than ``time_to_live`` before ``now``, or at an unknown time."""
    return flights.filter(~is_expired(now, time_to_live))


def compute_daily_quality(flights: DataFrame) -> DataFrame:
    """Count the flights missing data that the charts and models need, per departure day (``undated`` if null)."""
    label = finite(STORED_DELAY_COLUMN)
    weather_age = F.abs(
        seconds_between(col("arrival_weather.time_local"), col("arrival_time_local"))
    )
    checks = {
        "no_airport": ~_all_not_null(*ROUTE_KEY),
        "no_departure_weather": is_weather_missing("departure"),
        "no_arrival_weather": is_weather_missing("arrival"),
        "stale_arrival_weather": weather_age > STALE_WEATHER_SECONDS,
        "no_label": label.isNull(),
        "zero_label": label == 0,
        "trainable": label.isNotNull() & has_numeric_inputs(),
    }
    return (
        flights.groupBy(col("departure_time_local").cast("date").alias("departure_day"))
        .agg(
            count("*").alias("flights"),
            *[count_if(check).alias(name) for name, check in checks.items()]
        )
        .withColumn(
            "departure_day",
            coalesce(col("departure_day").cast("string"), lit("undated")),
        )
    )


def estimate_distinct_flights(flights: DataFrame) -> DataFrame:
    """Count stored rows and estimate distinct flight keys per origin and month, and per origin over ``all`` months.

    The monthly HyperLogLog sketches are merged for the totals, so the flights are read once and never shuffled.
    """
    monthly_sketches = (
        flights.withColumn("scheduled_departure_local", scheduled_departure())
        .filter(_all_not_null(*FLIGHT_KEY))
        .groupBy(
            "departure_airport",
            trunc(col("departure_time_local").cast("date"), "month").alias("month"),
        )
        .agg(
            count("*").alias("stored_rows"),
            hll_sketch_agg(xxhash64(*FLIGHT_KEY), _HLL_LG_CONFIG_K).alias("identities"),
        )
    )
    periods = array(substring_index(col("month").cast("string"), "-", 2), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("departure_airport", "period")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            hll_sketch_estimate(hll_union_agg("identities")).alias("distinct_flights"),
        )
    )
