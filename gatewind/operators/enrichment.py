"""Nearest-hour join between flights and hourly weather.

Each weather record is the nearest one between the midpoints to the previous and next records. These intervals do not
overlap and cover all time, so a plain left range join matches exactly one record per flight, with no fan-out or
re-aggregation. Intervals are bucketed by the clock hours they overlap, which leaves one or two candidates per flight
and spreads a hub's day over 24 join keys. Adaptive query execution handles any remaining skew.
"""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from gatewind.functions.times import (
    MICROS_PER_SECOND,
    seconds_between,
    to_local_epoch_micros,
)
from gatewind.schemas import SIDES

Side = Literal["departure", "arrival"]

# The (airport side, date side) lookups that ``enrich`` performs by default, and with ``arrival_day="arrival"``.
DEPARTURE_DAY_LOOKUPS = (("departure", "departure"), ("arrival", "departure"))
OWN_DAY_LOOKUPS = (("departure", "departure"), ("arrival", "arrival"))

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_UNBOUNDED_MICROS = 1 << 62


def _hour_bucket(micros: Column, day: Column) -> Column:
    """Return the hour of ``day`` nearest to a time, clamped to 0-23. The result is non-decreasing in ``micros``."""
    since_midnight = micros - unix_date(day).cast("bigint") * (24 * _MICROS_PER_HOUR)
    return least(
        greatest(
            ceil((since_midnight - _MICROS_PER_HOUR // 2) / _MICROS_PER_HOUR), lit(0)
        ),
        lit(23),
    )


def _build_nearest_hour_intervals(hourly_weather: DataFrame, key_col: str) -> DataFrame:
    """Return the inclusive microsecond interval in which each record is the nearest, with one row per hour bucket."""
    micros, day = col("at"), col("requested_day")
    window = Window.partitionBy(key_col, day).orderBy("at")
    intervals = hourly_weather.withColumn(
        "at", to_local_epoch_micros(col("weather.time_local"))
    ).withColumns(
        {
            "span_start": coalesce(
                shiftright(lag(micros).over(window) + micros, 1) + 1,
                lit(-_UNBOUNDED_MICROS),
            ),
            "span_end": coalesce(
                shiftright(micros + lead(micros).over(window), 1),
                lit(_UNBOUNDED_MICROS),
            ),
        }
    )
    buckets = sequence(
        _hour_bucket(col("span_start"), day), _hour_bucket(col("span_end"), day)
    )
    return intervals.select(
        col(key_col).alias("span_series"),
        day.alias("span_day"),
        explode(buckets).alias("span_hour"),
        "span_start",
        "span_end",
        col("weather").alias("span_weather"),
    )


def join_nearest_weather(
    df: DataFrame,
    hourly_weather: DataFrame,
    airport: Column,
    day: Column,
    local_time: Column,
    output_col: str,
    series: str = "airport",
) -> DataFrame:
    """Add the weather record nearest to ``local_time`` for the given airport and day as ``output_col``.

    The match may be earlier or later, at any distance; ties go to the earlier record. Unmatched rows get null.
    ``airport`` is joined to the ``series`` column of ``hourly_weather``, so the join key may also be a response ID.
    """
    intervals = _build_nearest_hour_intervals(hourly_weather, series)
    lookup_micros = col("sought_micros")
    join_condition = (
        (airport == col("span_series"))
        & (day == col("span_day"))
        & (_hour_bucket(lookup_micros, day) == col("span_hour"))
        & lookup_micros.between(col("span_start"), col("span_end"))
    )
    joined = df.withColumn("sought_micros", to_local_epoch_micros(local_time)).join(
        intervals, join_condition, "left"
    )
    return joined.withColumn(output_col, col("span_weather")).drop(
        "sought_micros", *intervals.columns
    )


def join_side_weather(
    flights: DataFrame,
    hourly_weather: DataFrame,
    side: Side,
    date_side: Side,
    output_col: str,
) -> DataFrame:
    """Join the weather for one side of each flight, looked up on the local date of ``date_side``."""
    day = col(f"{date_side}_time_local").cast("date")
    return join_nearest_weather(
        flights,
        hourly_weather,
        col(f"{side}_airport"),
        day,
        col(f"{side}_time_local"),
        output_col,
    )


def enrich(
    flights: DataFrame, hourly_weather: DataFrame, arrival_day: Side = "departure"
) -> DataFrame:
    """Add ``departure_weather`` and ``arrival_weather`` without changing the row count.

    By default, as in the flight store, both are looked up on the departure date, so an overnight flight gets that
    day's last hour. ``arrival_day="arrival"`` looks up arrival weather on the arrival date instead.
    """
    flights = join_side_weather(
        flights, hourly_weather, "departure", "departure", "departure_weather"
    )
    return join_side_weather(
        flights, hourly_weather, "arrival", arrival_day, "arrival_weather"
    )


def get_lookup_airport_days(
    flights: DataFrame, *lookups: tuple[Side, Side]
) -> DataFrame:
    """Return one airport-day key per flight and lookup, where each lookup is an (airport side, date side) pair."""
    keys = [
        struct(
            col(f"{side}_airport").alias("airport"),
            col(f"{date_side}_time_local").cast("date").alias("requested_day"),
        )
        for side, date_side in lookups
    ]
    return flights.select(inline(array(*keys)))


def collect_required_weather_days(
    flights: DataFrame, arrival_day: Side = "departure"
) -> list[date]:
    """Collect the weather dates that ``enrich`` will look up, so that a job can skip reading the others."""
    days = array("departure_time_local", f"{arrival_day}_time_local").cast(
        "array<date>"
    )
    return [
        day for (day,) in flights.select(explode(days)).dropna().distinct().collect()
    ]


def compare_arrival_days(flights: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Add arrival ``weather`` for the arrival date, and the time gaps of the arrival- and departure-date matches."""
    arrival_time = col("arrival_time_local")

    def gap_seconds(weather_col: str) -> Column:
        return F.abs(
            seconds_between(arrival_time, col(f"{weather_col}.time_local"))
        ).cast("bigint")

    flights = join_side_weather(
        flights, hourly_weather, "arrival", "arrival", "weather"
    )
    flights = join_side_weather(
        flights, hourly_weather, "arrival", "departure", "departure_day_weather"
    )
    return flights.withColumns(
        {
            "other_day": arrival_time.cast("date")
            != col("departure_time_local").cast("date"),
            "gap_s": gap_seconds("weather"),
            "departure_day_gap_s": gap_seconds("departure_day_weather"),
        }
    ).drop("departure_day_weather")


def is_weather_missing(side: Side) -> Column:
    """Return whether a stored flight's weather record for ``side`` is null or has no timestamp."""
    return col(f"{side}_weather.time_local").isNull()


def is_any_weather_missing() -> Column:
    """Return whether a stored flight is missing departure or arrival weather."""
    return is_weather_missing("departure") | is_weather_missing("arrival")


def fill_missing_weather(flights: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Fill missing departure or arrival weather from the nearest hour, and add ``<side>_repaired``.

    The flag is null if that side already had weather, and otherwise indicates whether a match was found. Only flights
    with missing weather are joined; the rest pass through without a shuffle.
    """
    incomplete = flights.filter(is_any_weather_missing())
    for side in SIDES:
        is_repaired = when(is_weather_missing(side), col("found").isNotNull())
        filled_weather = when(is_repaired, col("found")).otherwise(
            col(f"{side}_weather")
        )
        incomplete = join_side_weather(
            incomplete, hourly_weather, side, "departure", "found"
        )
        incomplete = incomplete.withColumns(
            {f"{side}_repaired": is_repaired, f"{side}_weather": filled_weather}
        ).drop("found")
    return incomplete.unionByName(
        flights.filter(~is_any_weather_missing()), allowMissingColumns=True
    )
