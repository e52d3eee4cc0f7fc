"""Tests for building and validating scoring requests. The malformed requests are synthetic."""

import json
from unittest.mock import patch

from pyspark.sql.functions import raise_error

from gatewind.functions import bodies
from gatewind.operators import requests
from tests.samples import make_df, request, request_fields, stored_flight
from tests.support import collect_sorted


def test_integer_field_coerces_whole_numbers_and_rejects_other_values(spark):
    humidities = [54, 54.0, " 54 ", "5.4e1", 54.5, 2**31, "N/A", True, None]
    requests_df = make_df(
        spark,
        "prediction_requests",
        [request(n, ArrivalHumidity=h) for n, h in enumerate(humidities)],
    )
    actual = [
        row[1:]
        for row in collect_sorted(
            requests.validate(requests_df),
            "request_id",
            "arrival_humidity",
            "bad_fields",
        )
    ]
    assert actual == [(54, "")] * 4 + [(None, "ArrivalHumidity")] * 5


def test_unquoted_numbers_are_parsed_exactly_without_per_field_fallback(spark):
    literals = [
        "-7",
        "19.20",
        "1e-7",
        "-2.5E+300",
        "5e-324",
        "9007199254740993",
        "0." + "3" * 37,
        "1" + "0" * 45,
    ]
    body_template = request(0, ArrivalTempC="?")["body"]
    rows = [
        request(n) | {"body": body_template.replace('"?"', literal)}
        for n, literal in enumerate(literals)
    ]
    with patch.object(
        bodies,
        "as_lenient_number",
        lambda value: raise_error("one by one").cast("double"),
    ):
        validated_df = requests.validate(make_df(spark, "prediction_requests", rows))
    expected = [(n, True, float(literal)) for n, literal in enumerate(literals)]
    assert (
        collect_sorted(validated_df, "request_id", "is_valid", "arrival_temp_c")
        == expected
    )


def test_bad_fields_are_listed_in_order_and_do_not_affect_valid_fields(spark):
    fields = request_fields(DepartureAirport=7, ArrivalCondition="")
    fields["arrivalmonth"] = fields.pop("ArrivalMonth")
    rows = [
        request(1) | {"body": json.dumps(fields)},
        request(2) | {"body": json.dumps([request_fields()])},
    ]
    validated_df = requests.validate(make_df(spark, "prediction_requests", rows * 2))
    assert collect_sorted(
        validated_df, "request_id", "is_valid", "bad_fields", "arrival_condition"
    ) == [
        (1, False, "ArrivalMonth,DepartureAirport", ""),
        (2, False, "body", None),
    ]


def test_weekday_base_defaults_to_monday_as_zero(spark):
    saturday_df = make_df(
        spark, "stored_flights", [stored_flight(1, "2024-08-31T23:00")]
    )
    calendar_cols = [
        "departure_day_of_week",
        "arrival_day_of_week",
        "arrival_hour",
        "arrival_month",
    ]
    assert collect_sorted(requests.build_requests(saturday_df), *calendar_cols) == [
        (5, 6, 1, 9)
    ]
    assert collect_sorted(
        requests.build_requests(saturday_df, weekday_base=1), *calendar_cols
    ) == [(6, 7, 1, 9)]


def test_to_service_fields_drops_incomplete_requests_and_renames_columns(spark):
    flights_df = make_df(
        spark,
        "stored_flights",
        [stored_flight(1), stored_flight(2, arrival_airport=None)],
    )
    requests_df = requests.to_service_fields(requests.build_requests(flights_df))
    assert (requests_df.count(), set(requests_df.columns)) == (1, set(request_fields()))
