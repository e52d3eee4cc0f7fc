"""Queries for the dashboard pages: overview, charts and single-flight drill-down."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatewind.functions.numbers import finite
from gatewind.operators import (
    airports,
    delay_summaries,
    drilldown,
    flights,
    overview,
    scatter,
)
from gatewind.operators.flights import DEFAULT_CUTOFF
from gatewind.plans import dashboard
from gatewind.queries.inputs import (
    HUB,
    SECOND_HUB,
    read_airports,
    read_flights,
    read_history,
    read_recent,
)
from gatewind.schemas import STORED_DELAY_COLUMN
from gatewind.session import new_work_dir


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all dashboard tables, and return the data for the four bar charts."""
    flights_df = read_flights(spark, data_dir)
    airports_df = read_airports(spark, data_dir)
    tables = dashboard.refresh_dashboard(
        flights_df, airports_df, DEFAULT_CUTOFF, new_work_dir(spark, "dashboard")
    )
    return tables["bar_charts"].drop("measured_flights")


def true_lateness_charts(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the four bar charts from true arrival lateness, since the stored delay mostly reflects flight duration."""
    return dashboard.build_true_lateness_charts(
        read_flights(spark, data_dir), read_airports(spark, data_dir), cutoff
    )


def flatten_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the flights that have a date into 20 analysis columns, marking each flight as historical or recent."""
    return flights.flatten(read_flights(spark, data_dir))


def describe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for historical flights, with exact quartiles."""
    return overview.describe(read_history(spark, data_dir))


def describe_flights_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for historical flights, with approximate quartiles from a sketch."""
    return overview.describe_approx(read_history(spark, data_dir))


def delay_by_arrival_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay of historical flights by arrival airport."""
    return delay_summaries.summarize_by_airport(
        read_history(spark, data_dir), read_airports(spark, data_dir), "arrival"
    )


def delay_by_departure_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay of historical flights by departure airport."""
    return delay_summaries.summarize_by_airport(
        read_history(spark, data_dir), read_airports(spark, data_dir), "departure"
    )


def delay_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay by weather condition, at departure and at arrival."""
    return delay_summaries.summarize_by_condition(read_history(spark, data_dir))


def weather_delay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data points for the 12 scatter series."""
    return scatter.build_points(read_history(spark, data_dir))


def sample_weather_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of each scatter series, small enough to plot."""
    return scatter.sample_points(read_history(spark, data_dir))


def airport_delay_listing(
    spark: SparkSession, data_dir: str, airport: str = HUB
) -> DataFrame:
    """List the historical departures from one airport, with their delay and weather."""
    return flights.list_departures(read_history(spark, data_dir), airport)


def airport_history_pages(
    spark: SparkSession,
    data_dir: str,
    airport_name: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """List historical departures with their delay and weather, for one airport name or for all selectable names."""
    return drilldown.build_history_pages(
        read_flights(spark, data_dir),
        read_airports(spark, data_dir),
        cutoff,
        airport_name,
    )


def served_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport records that have departures, for both the historical and recent periods."""
    return airports.get_served_airports(
        read_airports(spark, data_dir), read_flights(spark, data_dir)
    )


def reachable_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport records reachable from each origin by a recent direct flight."""
    return airports.get_reachable_airports(
        read_airports(spark, data_dir), read_recent(spark, data_dir)
    )


def resolve_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each selectable airport name to a code, and count the codes that share the name."""
    return airports.resolve_codes(served_airports(spark, data_dir))


def resolve_destination_codes(
    spark: SparkSession,
    data_dir: str,
    origin: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Resolve each origin's selectable destination names to codes, and return the table written for the dashboard."""
    flights_df = read_flights(spark, data_dir)
    airports_df = read_airports(spark, data_dir)
    return dashboard.write_destination_codes(
        flights_df, airports_df, cutoff, new_work_dir(spark, "destinations"), origin
    )


def airport_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every airport code in the store, flagging whether it exists in the airport dimension table."""
    return airports.compute_code_usage(
        read_airports(spark, data_dir), read_flights(spark, data_dir)
    )


def flights_on_route(
    spark: SparkSession, data_dir: str, origin: str = HUB, destination: str = SECOND_HUB
) -> DataFrame:
    """Return the recent flights on one route."""
    route_df = flights.filter_by_route(
        read_recent(spark, data_dir), origin, destination
    )
    delay = finite(STORED_DELAY_COLUMN).alias(STORED_DELAY_COLUMN)
    return route_df.select(
        "record_id",
        "flight_number",
        "departure_time_local",
        "arrival_time_local",
        delay,
    )


def route_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each route's recent flight dates and the departure times on each date."""
    return flights.build_timetable(read_recent(spark, data_dir))


def flights_at_slot(
    spark: SparkSession,
    data_dir: str,
    origin: str = HUB,
    destination: str = SECOND_HUB,
    departure: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the flights on one route at a given local departure time, with their arrival date and time."""
    slot_df = flights.filter_by_slot(
        read_flights(spark, data_dir), origin, destination, departure
    )
    return slot_df.select("record_id", "flight_number", "arrival_date", "arrival_time")


def first_flight_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate recent flights by route and departure time, keeping the first stored row."""
    return flights.first_per_slot(read_recent(spark, data_dir))


def weather_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a seven-line weather card for each recent flight, with departure and arrival values side by side."""
    return flights.build_weather_cards(read_recent(spark, data_dir))
