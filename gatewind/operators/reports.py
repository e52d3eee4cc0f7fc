"""Parse flight status responses into typed reports: classify, explode, validate and normalise.

A *report* is one well-formed flight in one response; a flight is usually reported several times. Every step is a
projection or a generator, so the pipeline needs no shuffle and also runs on a stream.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    is_variant_null,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    when,
)

from gatewind.functions import bodies
from gatewind.functions.times import parse_local, parse_utc, seconds_between
from gatewind.operators.relational import filter_without_pushdown, get_latest_per_key
from gatewind.schemas import FLIGHT_KEY, SIDES

REPORT_KEY = ("payload_id", "flight_index")
REPORT_ORDER = ("fetched_at", *REPORT_KEY)

# JSON path to the flights in a status response, and the schema of one flight.
_FLIGHTS_PATH = ".FlightStatusResource.Flights.Flight"
_SIDE_SCHEMA = """struct<
    AirportCode: variant, ScheduledTimeLocal: struct<DateTime: string>, ScheduledTimeUTC: struct<DateTime: string>,
    ActualTimeLocal: struct<DateTime: string>, ActualTimeUTC: struct<DateTime: string>>"""
_FLIGHT_SCHEMA = f"""struct<
    MarketingCarrier: struct<FlightNumber: variant>, Equipment: struct<AircraftCode: variant>,
    Departure: {_SIDE_SCHEMA}, Arrival: {_SIDE_SCHEMA}>"""
_STRING_PATHS = {
    "flight_number": "MarketingCarrier.FlightNumber",
    "aircraft_code": "Equipment.AircraftCode",
    "departure_airport": "Departure.AirportCode",
    "arrival_airport": "Arrival.AirportCode",
}
_TIME_PATHS = {
    "scheduled_departure_local": "Departure.ScheduledTimeLocal.DateTime",
    "scheduled_departure_utc": "Departure.ScheduledTimeUTC.DateTime",
    "scheduled_arrival_local": "Arrival.ScheduledTimeLocal.DateTime",
    "scheduled_arrival_utc": "Arrival.ScheduledTimeUTC.DateTime",
    "actual_departure_local": "Departure.ActualTimeLocal.DateTime",
    "actual_departure_utc": "Departure.ActualTimeUTC.DateTime",
    "actual_arrival_local": "Arrival.ActualTimeLocal.DateTime",
    "actual_arrival_utc": "Arrival.ActualTimeUTC.DateTime",
}


def classify_payloads(payloads: DataFrame, flight_schema: str = "variant") -> DataFrame:
    """Add a ``verdict`` to every response, plus ``flights`` and ``flight_count`` for those that are ``ok``.

    Other verdicts are ``torn_line``, ``failed``, ``empty``, ``bad_json``, ``no_envelope`` and ``bad_flight``. The
    feed sends a single flight as an object, which is wrapped in an array. Each flight is parsed as ``flight_schema``.
    """
    document = col("document")
    response_error = col("problem")
    is_corrupt = isnull("airport") | isnull("requested_at")
    raw_flights = bodies.extract_json_path(document, _FLIGHTS_PATH, "variant")
    is_single_flight = bodies.extract_json_path(
        document, _FLIGHTS_PATH, "struct<>"
    ).isNotNull()
    flights = coalesce(
        bodies.extract_json_path(document, _FLIGHTS_PATH, f"array<{flight_schema}>"),
        when(
            is_single_flight,
            array(bodies.extract_json_path(document, _FLIGHTS_PATH, flight_schema)),
        ),
    )
    verdict = (
        when(response_error.isNotNull(), response_error)
        .when(col("flights").isNotNull(), "ok")
        .when(raw_flights.isNull() | is_variant_null(raw_flights), "no_envelope")
        .otherwise("bad_flight")
    )
    return (
        payloads.withColumn("document", bodies.parse_json_body(col("body")))
        .withColumn(
            "problem",
            bodies.classify_response_error(
                is_corrupt, col("http_status"), col("body"), document
            ),
        )
        .withColumn("flights", when(response_error.isNull(), flights))
        .select(
            *payloads.columns,
            verdict.alias("verdict"),
            "flights",
            array_size("flights").alias("flight_count"),
        )
    )


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Return one record per flight of a valid response, and one with a null ``flight_index`` per other response.

    ``reject_reason`` is the verdict of an invalid response, or ``missing_field`` or ``bad_time`` for a malformed
    flight; ``rejected_text`` then holds the body or the flight's JSON. This gives jobs both valid and rejected
    records from a single parse.
    """
    return _split(classify_payloads(payloads))


def _split(classified: DataFrame) -> DataFrame:
    flight = col("flight")
    verdict = col("verdict")
    metadata_columns = [
        "payload_id",
        "airport",
        "requested_at",
        "fetched_at",
        "verdict",
    ]
    exploded = classified.select(
        *metadata_columns,
        when(verdict != "ok", col("body")).alias("rejected_text"),
        posexplode_outer("flights").alias("flight_index", "flight"),
    )
    flattened = exploded.withColumn(
        "fields", flight.try_cast(_FLIGHT_SCHEMA)
    ).withColumns(
        {name: col(f"fields.{path}") for name, path in _STRING_PATHS.items()}
        | {f"{name}_text": col(f"fields.{path}") for name, path in _TIME_PATHS.items()}
    )
    typed = flattened.withColumns(
        {name: bodies.as_text(col(name)) for name in _STRING_PATHS}
        | {
            name: (parse_utc if name.endswith("utc") else parse_local)(
                col(f"{name}_text")
            )
            for name in _TIME_PATHS
        }
    )
    rejected_text = when(
        col("reject_reason").isNotNull(),
        coalesce("rejected_text", flight.cast("string")),
    )
    return typed.withColumn("reject_reason", _reject_reason()).select(
        *metadata_columns,
        "flight_index",
        *_STRING_PATHS,
        *_TIME_PATHS,
        "reject_reason",
        rejected_text.alias("rejected_text"),
    )


def _reject_reason() -> Column:
    required_columns = [
        *_STRING_PATHS,
        *[f"{name}_text" for name in _TIME_PATHS if name.startswith("scheduled")],
    ]
    parse_failures = [
        col(f"{name}_text").isNotNull() & col(name).isNull() for name in _TIME_PATHS
    ]
    return (
        when(col("flight_index").isNull(), nullif("verdict", lit("ok")))
        .when(
            reduce(or_, [col(name).isNull() for name in required_columns]),
            "missing_field",
        )
        .when(reduce(or_, parse_failures), "bad_time")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid responses and malformed flights from the output of ``explode_payloads``."""
    rejected = filter_without_pushdown(records, col("reject_reason").isNotNull())
    return rejected.select(
        *REPORT_KEY,
        "airport",
        "requested_at",
        "fetched_at",
        "reject_reason",
        "rejected_text",
    )


def get_valid_responses(records: DataFrame) -> DataFrame:
    """Return the payload_id, fetched_at and request_date of each valid response in ``explode_payloads`` output."""
    first_records = records.filter(
        (col("verdict") == "ok") & (coalesce("flight_index", lit(0)) == 0)
    )
    return first_records.select(
        "payload_id",
        "fetched_at",
        col("requested_at").cast("date").alias("request_date"),
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Convert the well-formed records from ``explode_payloads`` into reports.

    Each of the four ``_time_`` columns is the actual time, falling back to the scheduled time. The two
    ``_delay_duration`` columns follow the store's conventions and are 0 without an actual time: scheduled minus
    actual departure, and scheduled arrival minus effective departure. The ``_lateness_s`` columns are actual minus
    scheduled time, and null without an actual time.
    """
    scheduled = {side: col(f"scheduled_{side}_local") for side in SIDES}
    actual = {side: col(f"actual_{side}_local") for side in SIDES}
    effective = {
        f"{side}_time_{zone}": coalesce(
            f"actual_{side}_{zone}", f"scheduled_{side}_{zone}"
        )
        for zone in ("local", "utc")
        for side in SIDES
    }
    departure = effective["departure_time_local"]
    arrival_delay = when(actual["arrival"].isNull(), 0.0).otherwise(
        seconds_between(departure, scheduled["arrival"])
    )
    return filter_without_pushdown(
        records, col("flight_index").isNotNull() & col("reject_reason").isNull()
    ).select(
        *REPORT_KEY,
        *_STRING_PATHS,
        *[time.alias(name) for name, time in effective.items()],
        seconds_between(departure, scheduled["departure"]).alias(
            "departure_delay_duration"
        ),
        arrival_delay.alias("arrival_delay_duration"),
        "scheduled_departure_local",
        *[
            seconds_between(scheduled[side], actual[side]).alias(f"{side}_lateness_s")
            for side in SIDES
        ],
        "fetched_at",
        col("requested_at").cast("date").alias("request_date"),
    )


def parse_flight_reports(payloads: DataFrame) -> DataFrame:
    """Parse all reports from a table of responses, without deduplicating them."""
    # Only rejected flights are needed as JSON, so parse the fields directly to avoid copying each flight.
    return normalize_records(_split(classify_payloads(payloads, _FLIGHT_SCHEMA)))


def extract_reports_and_responses(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reports and the valid responses from the cached output of ``explode_payloads``.

    Responses ingested more than once are deduplicated; the reports are shuffled only if such duplicates exist.
    """
    reports = normalize_records(records)
    responses = get_valid_responses(records)
    order_by = ["fetched_at", "request_date"]
    if responses.groupBy("payload_id").count().filter(col("count") > 1).isEmpty():
        return reports, responses
    return get_latest_per_key(reports, REPORT_KEY, order_by), get_latest_per_key(
        responses, ["payload_id"], order_by
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the most recently fetched report for each flight."""
    return get_latest_per_key(reports, FLIGHT_KEY, REPORT_ORDER)
