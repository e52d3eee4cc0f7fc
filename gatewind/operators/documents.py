"""Convert flights to and from schemaless documents: one JSON object per flight, with both weather records nested."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from gatewind.functions import bodies
from gatewind.functions.numbers import finite
from gatewind.functions.times import format_local, format_utc, parse_local, parse_utc
from gatewind.operators.relational import add_converted_columns
from gatewind.operators.weather import build_weather_record
from gatewind.schemas import WEATHER_METRICS

# Stored flight columns mapped to their JSON paths, grouped by data type.
_WEATHER_PATHS = {
    "departure_weather": ".DepartureWeather",
    "arrival_weather": ".ArrivalWeather",
}
_STRING_PATHS = {
    "flight_number": ".FlightNumber",
    "departure_airport": ".DepartureAirport",
    "arrival_airport": ".ArrivalAirport",
    "aircraft_code": ".AircraftCode",
    "source_tag": ".source",
}
_NUMERIC_PATHS = {
    "departure_delay_duration": ".DepartureDelayDuration",
    "arrival_delay_duration": ".ArrivalDelayDuration",
}
_LOCAL_TIME_PATHS = {
    "departure_time_local": ".DepartureTimeLocal",
    "arrival_time_local": ".ArrivalTimeLocal",
}
_UTC_TIME_PATHS = {
    "departure_time_utc": ".DepartureTimeUTC",
    "arrival_time_utc": ".ArrivalTimeUTC",
}


def _build_weather_paths(**fields: str) -> dict[str, str]:
    """Map flattened column names to JSON paths for the given fields of both weather records."""
    return {
        f"{record}_{name}": f"{path}.{fields[name]}"
        for record, path in _WEATHER_PATHS.items()
        for name in fields
    }


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into the stored flight schema, using ``document_id`` as ``record_id``.

    A missing or malformed field becomes null without affecting other fields. If the body is not a JSON object,
    ``is_object`` is false and ``rejected_text`` holds the raw body.
    """
    body, document = col("body"), col("document")
    is_object = (
        bodies.is_valid_json(document, body)
        & bodies.extract_json_path(document, "", "struct<>").isNotNull()
    )
    parsed = documents.withColumn("document", bodies.parse_json_body(body)).withColumn(
        "is_object", is_object
    )
    for paths, data_type, convert in (
        (
            _STRING_PATHS | _build_weather_paths(condition_text="condition_text"),
            "variant",
            bodies.as_text,
        ),
        (
            _NUMERIC_PATHS
            | _build_weather_paths(
                **{name: name for name in (*WEATHER_METRICS, "condition_code")}
            ),
            "variant",
            bodies.as_number,
        ),
        (
            _LOCAL_TIME_PATHS | _build_weather_paths(time_local="time"),
            "string",
            parse_local,
        ),
        (_UTC_TIME_PATHS, "string", parse_utc),
    ):
        fields = {
            name: bodies.extract_json_path(document, path, data_type)
            for name, path in paths.items()
        }
        parsed = add_converted_columns(parsed, fields, convert)
    return parsed.select(
        col("document_id").alias("record_id"),
        lit(None).cast("timestamp").alias("inserted_at"),
        *(_STRING_PATHS | _NUMERIC_PATHS | _LOCAL_TIME_PATHS | _UTC_TIME_PATHS),
        *[
            build_weather_record(f"{record}_").alias(record)
            for record in _WEATHER_PATHS
        ],
        "is_object",
        when(~col("is_object"), body).alias("rejected_text"),
    )


def serialize_documents(flights: DataFrame) -> DataFrame:
    """Serialize each stored flight to a ``document_id`` and a JSON ``body`` that ``parse_documents`` can read.

    Timestamps are truncated to seconds. Nulls are omitted, as are NaN and infinities, which JSON cannot represent.
    """
    fields = [
        convert(col(name)).alias(path.removeprefix("."))
        for paths, convert in (
            (_STRING_PATHS, lambda column: column),
            (_NUMERIC_PATHS, finite),
            (_LOCAL_TIME_PATHS, format_local),
            (_UTC_TIME_PATHS, format_utc),
            (_WEATHER_PATHS, _build_weather_document),
        )
        for name, path in paths.items()
    ]
    body = to_json(struct(*fields), {"ignoreNullFields": "true"})
    return flights.select(col("record_id").alias("document_id"), body.alias("body"))


def _build_weather_document(record: Column) -> Column:
    return struct(
        format_local(record["time_local"]).alias("time"),
        *[finite(record[name]).alias(name) for name in WEATHER_METRICS],
        *[record[name].alias(name) for name in ("condition_text", "condition_code")],
    )
