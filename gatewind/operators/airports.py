"""The airport dimension and its joins with flights.

Neither codes nor names are unique in the airport file, so ``row_no`` breaks ties: a code maps to the name in its last
record, and a name to the code in its first served record. Flights are always reduced to distinct codes before a join,
so hub airports do not cause skew.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit, max_by, min_by

from gatewind.functions.bodies import is_blank
from gatewind.operators.flights import DEFAULT_CUTOFF, add_period
from gatewind.schemas import ROUTE_KEY

_AIRPORT_COLUMNS = ("row_no", "iata", "airport_name")


def clean_airports(airports: DataFrame) -> DataFrame:
    """Drop records with a null IATA code and add ``pollable``, which is false for blank codes."""
    return airports.filter(col("iata").isNotNull()).withColumn(
        "pollable", ~is_blank(col("iata"))
    )


def join_airport_names(
    df: DataFrame, airports: DataFrame, code_col: str, output_col: str = "airport_name"
) -> DataFrame:
    """Left join the airport name on ``code_col``. Rows with an unknown code get a null name."""
    names = airports.groupBy(col("iata").alias(code_col)).agg(
        max_by("airport_name", "row_no").alias(output_col)
    )
    return df.join(names, code_col, "left")


def get_served_airports(
    airports: DataFrame, flights: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the airport records with at least one departure, per period."""
    origins = (
        add_period(flights, cutoff)
        .select("period", col("departure_airport").alias("iata"))
        .distinct()
    )
    return origins.join(airports, "iata").select("period", *_AIRPORT_COLUMNS)


def get_reachable_airports(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the airport records reachable by a direct flight from each origin."""
    routes = flights.dropna(subset=list(ROUTE_KEY)).select(
        "departure_airport", col("arrival_airport").alias("iata")
    )
    return (
        routes.distinct()
        .join(airports, "iata")
        .select("departure_airport", *_AIRPORT_COLUMNS)
    )


def resolve_codes(candidates: DataFrame, within: str = "period") -> DataFrame:
    """Resolve each served or reachable airport name to one code, and count the distinct ``codes`` with that name."""
    return (
        candidates.filter(col("airport_name").isNotNull())
        .groupBy(within, "airport_name")
        .agg(
            min_by("iata", "row_no").alias("iata"),
            count_distinct("iata").alias("codes"),
        )
    )


def compute_code_usage(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Count departures and arrivals per code in ``flights``, and flag whether the airport file lists the code."""
    is_departure = col("end") == "departure_airport"
    usage = (
        flights.unpivot([], list(ROUTE_KEY), "end", "airport")
        .filter(col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
        )
    )
    listed_codes = airports.select(
        col("iata").alias("airport"), lit(True).alias("listed")
    ).distinct()
    return usage.join(listed_codes, "airport", "left").fillna({"listed": False})
