"""Tests for parsing flight payloads into reports and status history. The corrupted bodies are synthetic."""

import itertools
import random

from gatewind.operators import coverage, reports, status
from tests.samples import flight_json, flight_payload, make_df, local
from tests.support import collect_sorted


def test_classify_payloads_assigns_first_matching_verdict(spark):
    valid_body = flight_payload(0, [flight_json()])["body"]
    cases = [
        (flight_payload(0, [flight_json(), {}]), "ok", 2),
        (flight_payload(1, flight_json()), "ok", 1),
        (flight_payload(2, []), "ok", 0),
        (flight_payload(3, [flight_json()], http_status=404), "failed", None),
        (flight_payload(4, [], http_status=None, body=None), "failed", None),
        (flight_payload(5, [], body=" \t\r\n"), "empty", None),
        (flight_payload(6, [], body=valid_body[:-1]), "bad_json", None),
        (flight_payload(7, [], body=valid_body + "}"), "bad_json", None),
        (
            flight_payload(8, [], body=valid_body.replace("Flights", "flights")),
            "no_envelope",
            None,
        ),
        (flight_payload(9, None), "no_envelope", None),
        (flight_payload(10, "[{}]"), "bad_flight", None),
    ]
    classified_df = reports.classify_payloads(
        make_df(spark, "flight_payloads", [payload for payload, _, _ in cases])
    )
    expected = [
        (payload["payload_id"], verdict, count) for payload, verdict, count in cases
    ]
    assert (
        collect_sorted(classified_df, "payload_id", "verdict", "flight_count")
        == expected
    )


def test_malformed_flight_does_not_affect_other_flights_in_payload(spark):
    flights = [
        7,
        flight_json(456),
        flight_json(landed="soon"),
        flight_json(departure="2024-02-30T10:00", number=None),
    ]
    records_df = reports.explode_payloads(
        make_df(spark, "flight_payloads", [flight_payload(1, flights)])
    )
    assert collect_sorted(
        records_df, "flight_index", "flight_number", "reject_reason"
    ) == [
        (0, None, "missing_field"),
        (1, "456", None),
        (2, "012", "bad_time"),
        (3, None, "missing_field"),
    ]
    assert collect_sorted(
        reports.get_rejected_records(records_df), "flight_index", "rejected_text"
    )[0] == (0, "7")
    assert collect_sorted(reports.normalize_records(records_df), "flight_index") == [
        (1,)
    ]


def test_computes_delay_durations_and_lateness(spark):
    cases = [
        (("20T10:00", "20T12:45", "20T10:20", "20T13:00"), (-1200, 8700, 1200, 900)),
        (("20T10:00", "20T12:45", None, None), (0, 0, None, None)),
        (("20T10:00", "20T12:45", "20T10:20", None), (-1200, 0, 1200, None)),
        (("20T10:00", "20T12:45", None, "20T13:00"), (0, 9900, None, 900)),
        (("20T22:00", "21T11:30", "20T22:10", "21T11:20"), (-600, 48000, 600, -600)),
        (("20T10:00", "20T09:55", "20T10:05", "20T10:00"), (-300, -600, 300, 300)),
    ]
    flights = [
        flight_json("012", *[time and f"2024-09-{time}" for time in times])
        for times, _ in cases
    ]
    reports_df = reports.parse_flight_reports(
        make_df(spark, "flight_payloads", [flight_payload(1, flights)])
    )
    delay_cols = [
        "departure_delay_duration",
        "arrival_delay_duration",
        "departure_lateness_s",
        "arrival_lateness_s",
    ]
    assert collect_sorted(reports_df, "flight_index", *delay_cols) == [
        (i, *expected) for i, (_, expected) in enumerate(cases)
    ]


def test_status_history_for_flight_spanning_many_range_slices(spark, as_on_a_cluster):
    rng = random.Random(3)
    states = [
        (None, None),
        ("2024-10-03T10:05", None),
        ("2024-10-03T10:05", "2024-10-03T12:50"),
    ]
    polls = [
        state
        for length in (1, 1, 90, 2, 1, 40, 7, 1, 1, 60)
        for state in [rng.choice(states)] * length
    ]
    payloads = [
        flight_payload(n, flight_json(departed=departed, landed=landed))
        for n, (departed, landed) in enumerate(polls)
    ]
    run_lengths = [len(list(run)) for _, run in itertools.groupby(polls)]
    start_times = [
        payloads[i]["fetched_at"]
        for i in itertools.accumulate(run_lengths[:-1], initial=0)
    ]

    history_df = status.build_status_history(
        reports.parse_flight_reports(make_df(spark, "flight_payloads", payloads))
    )

    actual = history_df.orderBy("version_no").toArrow().to_pydict()
    assert actual["version_no"] == list(range(1, len(run_lengths) + 1))
    assert actual["reports"] == run_lengths
    assert actual["valid_from"] == start_times
    assert actual["valid_to"] == [*start_times[1:], None]


def test_request_grid_date_range_is_inclusive(spark):
    airports_df = make_df(
        spark, "polled_airports", [{"airport": code} for code in ("XQH", "", "XQH")]
    )
    start_date = local("2024-10-03").date()
    end_date = local("2024-10-06").date()
    assert coverage.build_request_grid(airports_df, start_date, end_date).count() == 8
    assert coverage.build_request_grid(airports_df, end_date, start_date).count() == 0
