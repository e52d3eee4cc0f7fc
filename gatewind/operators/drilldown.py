"""Dashboard drill-down queries that resolve selected airport names to historical departures or one recent flight."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from gatewind.operators.airports import (
    get_reachable_airports,
    resolve_codes,
    get_served_airports,
)
from gatewind.operators.flights import (
    filter_by_departure_time,
    first_per_slot,
    filter_history,
    listing_columns,
    filter_recent,
)
from gatewind.operators.relational import broadcast_if_small, estimated_size_bytes
from gatewind.schemas import ROUTE_KEY, STORED_DELAY_COLUMN
from gatewind.sources.tables import rebalance_partitions


@dataclass(frozen=True)
class Choice:
    """A flight identified by its exact origin and destination airport names and its local departure time."""

    origin_name: str
    destination_name: str
    departure: datetime


def build_history_pages(
    flights: DataFrame,
    airports: DataFrame,
    cutoff: datetime,
    name: str | None = None,
    delay: str = STORED_DELAY_COLUMN,
) -> DataFrame:
    """Return departures before the cutoff, with delay and weather, for one ``airport_name`` or for all names.

    A name resolves to the code of its first record that has such departures. A flight appears once per name that
    resolves to its code, so it may not appear at all. If ``name`` is given, only departures from its candidate codes
    are read.
    """
    history, named_airports = filter_history(flights, cutoff), airports.dropna(
        subset=["iata", "airport_name"]
    )
    if name is not None:
        named_airports = named_airports.filter(col("airport_name") == name)
        candidate_codes = [
            code for (code,) in named_airports.select("iata").distinct().collect()
        ]
        history = history.filter(col("departure_airport").isin(candidate_codes))
    codes = resolve_codes(get_served_airports(named_airports, history, cutoff)).select(
        col("iata").alias(ROUTE_KEY[0]), "airport_name"
    )
    # The airport records bound the size of the lookup table, so it can be estimated without scanning flights.
    codes = broadcast_if_small(
        codes,
        named_airports.agg(
            estimated_size_bytes(concat("iata", "airport_name"))
        ).first()[0],
    )
    return history.join(codes, "departure_airport").select(
        "airport_name", *listing_columns(delay)
    )


def destination_codes(
    flights: DataFrame, airports: DataFrame, cutoff: datetime, origin: str | None = None
) -> DataFrame:
    """Resolve the destination names of recent flights to airport codes, for one origin or for all origins."""
    recent = filter_recent(flights, cutoff)
    recent = (
        recent if origin is None else recent.filter(col("departure_airport") == origin)
    )
    return resolve_codes(
        get_reachable_airports(airports, recent), within="departure_airport"
    )


def get_selected_flights(
    flights: DataFrame,
    airports: DataFrame,
    cutoff: datetime,
    selection: Choice | None = None,
) -> DataFrame:
    """Return the first stored flight for one selection or for all, with ``origin_name`` and ``destination_name``.

    A flight appears once per pair of names that resolves to its codes, so it may not appear at all.
    """
    recent = filter_recent(flights, cutoff)
    origins = resolve_codes(get_served_airports(airports, recent, cutoff)).select(
        "iata", "airport_name"
    )
    destinations = destination_codes(flights, airports, cutoff).select(
        "departure_airport", "iata", "airport_name"
    )
    routes = destinations.toDF(*ROUTE_KEY, "destination_name").join(
        origins.toDF(ROUTE_KEY[0], "origin_name"), ROUTE_KEY[0]
    )
    if selection:
        routes = routes.filter(col("origin_name") == selection.origin_name)
        routes = routes.filter(col("destination_name") == selection.destination_name)
        recent = filter_by_departure_time(
            recent, selection.departure, selection.departure + timedelta.resolution
        )
    else:
        recent = rebalance_partitions(recent)
    return first_per_slot(recent, kept=recent.columns).join(routes, list(ROUTE_KEY))
