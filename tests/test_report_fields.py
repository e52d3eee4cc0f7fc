"""Tests for parsing flight report fields. All flights, including the malformed ones, are synthetic."""

from gatewind.operators import reports
from gatewind.session import checkpoint
from tests.samples import flight_json, flight_payload, make_df
from tests.support import assert_same_rows, final_plan, collect_sorted


def test_parse_flight_reports_avoids_variant_copy_per_flight(spark):
    arrival = flight_json()["Arrival"]
    flights = [
        flight_json("012"),
        flight_json(13),
        flight_json("14") | {"Arrival": arrival | {"ActualTimeLocal": "no object"}},
        flight_json("15")
        | {"Arrival": arrival | {"ActualTimeLocal": {"DateTime": [1]}}},
        flight_json("16") | {"Arrival": [arrival]},
        flight_json("17") | {"Equipment": {"aircraftcode": "R70"}},
        flight_json(1.5),
        None,
        "text",
    ]
    payloads = [
        flight_payload(1, flights),
        flight_payload(2, flight_json("lone")),
        flight_payload(3, 7),
    ]
    payloads_df = checkpoint(make_df(spark, "flight_payloads", payloads))
    reports_df = reports.parse_flight_reports(payloads_df)
    expected = [(1, 0, "012"), (1, 1, "13"), (1, 2, "14"), (2, 0, "lone")]
    assert collect_sorted(reports_df, *reports.REPORT_KEY, "flight_number") == expected
    assert_same_rows(
        reports_df, reports.normalize_records(reports.explode_payloads(payloads_df))
    )
    assert "ArrayType(VariantType" not in final_plan(reports_df)
