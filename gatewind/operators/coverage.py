"""Coverage checks that find what a backfill still needs to request from the flight and weather feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    when,
)

from gatewind.operators import reports, weather
from gatewind.operators.relational import semi_join, append_null_row
from gatewind.schemas import AIRPORT_DAY_KEY, ROUTE_KEY


def request_day(payloads: DataFrame) -> Column:
    """The day that a flight response was asked for. Landing folders named ``request_date=<day>`` are pruned by it."""
    return col(
        "request_date" if "request_date" in payloads.columns else "requested_at"
    ).cast("date")


def build_request_grid(
    airports: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per distinct ``airport`` and ``request_day`` in the inclusive date range."""
    days = when(lit(start_date <= end_date), sequence(lit(start_date), lit(end_date)))
    grid = (
        airports.select("airport").distinct().withColumn("request_day", explode(days))
    )
    return grid.withColumn(
        "request_text", concat(col("request_day").cast("string"), lit("T00:00"))
    )


def filter_payloads_to_grid(
    payloads: DataFrame, airports: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep flight responses that match the request grid, plus corrupt records that might. Bodies are not parsed."""
    day = request_day(payloads)
    in_range = payloads.filter(day.between(start_date, end_date) | day.isNull())
    return semi_join(in_range, append_null_row(airports.select("airport")), "airport")


def compute_grid_coverage(
    payloads: DataFrame, airports: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the request grid with response and flight counts and a ``state``: ``missing``, ``failed`` or ``covered``."""
    response_counts = (
        reports.classify_payloads(
            filter_payloads_to_grid(payloads, airports, start_date, end_date)
        )
        .groupBy("airport", request_day(payloads).alias("request_day"))
        .agg(
            count("*").alias("responses"),
            count("flight_count").alias("usable_responses"),
            F.sum("flight_count").alias("flights"),
        )
    )
    state = when(col("responses") == 0, "missing").when(
        col("usable_responses") == 0, "failed"
    )
    return (
        build_request_grid(airports, start_date, end_date)
        .join(response_counts, ["airport", "request_day"], "left")
        .fillna(0, ["responses", "usable_responses", "flights"])
        .withColumn("state", state.otherwise("covered"))
    )


def get_required_airport_days(flights: DataFrame) -> DataFrame:
    """Return the distinct airport-days of weather needed to enrich ``flights``, each with a ``lookups`` count."""
    day = col("departure_time_local").cast("date").alias("requested_day")
    lookups = flights.select(explode(array(*ROUTE_KEY)).alias("airport"), day)
    return lookups.groupBy(*AIRPORT_DAY_KEY).agg(count("*").alias("lookups"))


def build_weather_manifest(
    flights: DataFrame, weather_payloads: DataFrame
) -> DataFrame:
    """Return the required airport-days with a ``responses`` count and whether a valid response is ``available``."""
    fetched = (
        weather.triage_payloads(weather_payloads)
        .groupBy(*AIRPORT_DAY_KEY)
        .agg(
            count("*").alias("responses"),
            bool_or(col("verdict") == "ok").alias("available"),
        )
    )
    return (
        get_required_airport_days(flights)
        .join(fetched, list(AIRPORT_DAY_KEY), "left")
        .fillna({"responses": 0, "available": False})
    )
