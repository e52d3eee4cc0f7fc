"""Views of stored flights: period filters, flattened analysis columns, and drill-down to a single flight.

*History* flights depart before a local-time cutoff and are used for charts and random forest training. *Recent*
flights depart at or after it and are used for prediction. Flights with a null local departure time are in neither.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from gatewind.functions.numbers import finite
from gatewind.functions.times import time_of_day, timestamp_ntz_literal
from gatewind.schemas import WEATHER_METRICS, ROUTE_KEY, SIDES, STORED_DELAY_COLUMN
from gatewind.sources.store import get_row_key

# Local time at which the history period ends. Jobs can override it.
DEFAULT_CUTOFF = datetime(2024, 9, 27)


def filter_by_departure_time(
    flights: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return flights with a local departure time in ``[start, end)``, pruning date partitions if there are any."""
    is_partitioned = "departure_date" in flights.columns
    if start is not None:
        flights = flights.filter(
            col("departure_time_local") >= timestamp_ntz_literal(start)
        )
        flights = (
            flights.filter(col("departure_date") >= start.date())
            if is_partitioned
            else flights
        )
    if end is not None:
        flights = flights.filter(
            col("departure_time_local") < timestamp_ntz_literal(end)
        )
        flights = (
            flights.filter(col("departure_date") <= end.date())
            if is_partitioned
            else flights
        )
    return flights


def filter_history(flights: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return flights that departed before the cutoff."""
    return filter_by_departure_time(flights, None, cutoff)


def filter_recent(flights: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return flights that departed at or after the cutoff."""
    return filter_by_departure_time(flights, cutoff, None)


def add_period(flights: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Add a ``period`` column (``history`` or ``recent``), dropping flights with a null local departure time."""
    departure_time = col("departure_time_local")
    period = when(departure_time < timestamp_ntz_literal(cutoff), "history").otherwise(
        "recent"
    )
    return flights.filter(departure_time.isNotNull()).withColumn("period", period)


def weather_measure(side: str, metric: str) -> Column:
    """Return a departure or arrival weather metric, or null if it is missing or not finite."""
    return finite(f"{side}_weather.{metric}")


def weather_condition(side: str) -> Column:
    """Return the departure or arrival weather condition."""
    return col(f"{side}_weather.condition_text")


def has_numeric_inputs() -> Column:
    """Check that a flight has the inputs the models require: both local times and twelve finite weather metrics."""
    # x * 0 is zero only if x is finite. Twelve separate checks would make the generated code too long to compile.
    zero_if_finite = sum(
        col(f"{side}_weather.{metric}") * 0.0
        for side in SIDES
        for metric in WEATHER_METRICS
    )
    return (
        zero_if_finite.eqNullSafe(0.0)
        & isnotnull("departure_time_local")
        & isnotnull("arrival_time_local")
    )


def flat_weather_columns() -> list[Column]:
    """Return each side's six weather metrics and condition as ``<side>_<metric>`` and ``<side>_condition``."""
    columns = []
    for side in SIDES:
        columns += [
            weather_measure(side, metric).alias(f"{side}_{metric}")
            for metric in WEATHER_METRICS
        ]
        columns.append(weather_condition(side).alias(f"{side}_condition"))
    return columns


def flatten(flights: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Select the period and the twenty analysis columns for flights that have a local departure time."""
    return add_period(flights, cutoff).select(
        "record_id",
        "period",
        "flight_number",
        *ROUTE_KEY,
        "departure_time_local",
        "arrival_time_local",
        finite(STORED_DELAY_COLUMN).alias(STORED_DELAY_COLUMN),
        *flat_weather_columns(),
    )


def listing_columns(delay_col: str = STORED_DELAY_COLUMN) -> list[Column | str]:
    """Return the columns of a flight listing: ID, flight number, route, local times, delay in minutes and weather."""
    delay_min = (finite(delay_col) / 60).alias("delay_min")
    return [
        "record_id",
        "flight_number",
        *ROUTE_KEY,
        *[f"{side}_time_local" for side in SIDES],
        delay_min,
        *flat_weather_columns(),
    ]


def list_departures(
    flights: DataFrame, airport: str, delay_col: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """List the departures from ``airport`` with their delay in minutes and their weather."""
    departures = flights.filter(col("departure_airport") == airport)
    return departures.select(*listing_columns(delay_col)).drop("departure_airport")


def filter_by_route(flights: DataFrame, origin: str, destination: str) -> DataFrame:
    """Return flights from ``origin`` to ``destination``."""
    return flights.filter(
        (col("departure_airport") == origin) & (col("arrival_airport") == destination)
    )


def filter_by_slot(
    flights: DataFrame, origin: str, destination: str, departure_time: datetime
) -> DataFrame:
    """Return flights with the given route and local departure time, adding ``arrival_date`` and ``arrival_time``."""
    if "departure_date" in flights.columns:
        flights = flights.filter(col("departure_date") == departure_time.date())
    slot_flights = filter_by_route(flights, origin, destination).filter(
        col("departure_time_local") == timestamp_ntz_literal(departure_time)
    )
    arrival_time = col("arrival_time_local")
    return slot_flights.withColumns(
        {
            "arrival_date": arrival_time.cast("date"),
            "arrival_time": time_of_day(arrival_time),
        }
    )


def first_per_slot(
    flights: DataFrame, kept: Sequence[str] = ("flight_number", "arrival_time_local")
) -> DataFrame:
    """Return the first stored flight per route and local departure time, with the group's row count as ``flights``."""
    slot_key = [*ROUTE_KEY, "departure_time_local"]
    value_cols = [
        name
        for name in dict.fromkeys([*get_row_key(flights), *kept])
        if name not in slot_key
    ]
    first_flight = min_by(struct(*value_cols), struct(*get_row_key(flights))).alias(
        "first"
    )
    slots = (
        flights.dropna(subset=slot_key)
        .groupBy(*slot_key)
        .agg(first_flight, count("*").alias("flights"))
    )
    return slots.select(*slot_key, "first.*", "flights")


def build_timetable(flights: DataFrame) -> DataFrame:
    """Collect the distinct departure times per route and date. Each list has at most one entry per second of the day."""
    departure_time = col("departure_time_local")
    return (
        flights.dropna(subset=[*ROUTE_KEY, "departure_time_local"])
        .groupBy(*ROUTE_KEY, departure_time.cast("date").alias("departure_date"))
        .agg(sort_array(collect_set(time_of_day(departure_time))).alias("times"))
        .withColumns(
            {"departure_times": array_join("times", ","), "time_count": size("times")}
        )
        .drop("times")
    )


def build_weather_cards(flights: DataFrame) -> DataFrame:
    """Unpivot departure and arrival weather to seven rows per flight: six numeric metrics, then the condition text."""
    null_value = lit(None).cast("double")
    null_text = lit(None).cast("string")

    def build_line(line_no: int, metric: str) -> Column:
        is_text = metric == "condition"
        values = [
            (null_value if is_text else weather_measure(side, metric).cast("double"))
            for side in SIDES
        ]
        texts = [(weather_condition(side) if is_text else null_text) for side in SIDES]
        return struct(
            lit(line_no).alias("line_no"),
            lit(metric).alias("measure"),
            *[value.alias(f"{side}_value") for side, value in zip(SIDES, values)],
            *[text.alias(f"{side}_text") for side, text in zip(SIDES, texts)],
        )

    lines = [
        build_line(line_no, metric)
        for line_no, metric in enumerate([*WEATHER_METRICS, "condition"], start=1)
    ]
    return flights.select("record_id", inline(array(*lines)))
