"""Tests for the airport lists, charts and flight drilldown, using hand-computed expected values."""

import math
from datetime import date

import pytest

from gatewind.models.estimators import fit_linear
from gatewind.models.features import (
    CATEGORICAL_FEATURES,
    build_labelled_examples,
    filter_valid_examples,
)
from gatewind.models.registry import ModelRoot
from gatewind.operators import airports as lists
from gatewind.operators import delay_summaries, drilldown, scatter
from gatewind.operators import flights as views
from gatewind.operators.flights import DEFAULT_CUTOFF
from gatewind.plans import dashboard, maintenance, scoring
from tests.samples import make_df, local, stored_flight, weather_record
from tests.support import collect_sorted

RECENT_DEPARTURE = "2024-09-28T10:00"


@pytest.fixture(scope="module")
def airports(spark):
    """Airports where code A has two names, the name Twin has three codes, and the last record for N has a null name."""
    records = [
        ("U", "Twin"),
        ("A", "Old"),
        ("B", "Twin"),
        ("C", "Twin"),
        ("A", "New"),
        ("N", "Gone"),
        ("N", None),
    ]
    rows = [
        {"row_no": n, "iata": code, "airport_name": name}
        for n, (code, name) in enumerate(records)
    ]
    rows_without_code = [
        {"row_no": 7, "airport_name": "Strip"},
        {"row_no": 8, "iata": "\t"},
    ]
    return make_df(spark, "airports", [*reversed(rows), *rows_without_code])


def make_flight(
    route: str | tuple,
    minutes: float | None = 0.0,
    departure: str = "2024-09-20T10:00",
    **overrides,
) -> dict:
    delay_s = None if minutes is None else 60 * minutes
    route_fields = {"departure_airport": route[0], "arrival_airport": route[1]}
    return (
        stored_flight(0, departure, **route_fields, arrival_delay_duration=delay_s)
        | overrides
    )


def make_stored_flights_df(spark, *flights: dict):
    return make_df(
        spark,
        "stored_flights",
        [row | {"record_id": n} for n, row in enumerate(flights)],
    )


def weather_overrides(**readings) -> dict:
    return {"departure_weather": weather_record(local(RECENT_DEPARTURE), **readings)}


def test_airport_summary_ignores_missing_delays_and_uses_latest_name(spark, airports):
    delays = [
        ("BA", 10),
        ("BA", 10),
        ("BA", -5),
        ("BA", math.nan),
        ("BN", None),
        ("Ba", 0),
        (("B", None), 85),
    ]
    flights_df = make_stored_flights_df(spark, *[make_flight(*row) for row in delays])
    by_arrival = collect_sorted(
        delay_summaries.summarize_by_airport(flights_df, airports, "arrival")
    )
    assert by_arrival == [
        ("A", "New", 4, 5.0),
        ("N", None, 1, None),
        ("a", None, 1, 0.0),
    ]
    assert collect_sorted(
        delay_summaries.summarize_by_airport(flights_df, airports, "departure")
    ) == [("B", "Twin", 7, 20.0)]
    expected_usage = [
        ("A", 0, 4, True),
        ("B", 7, 0, True),
        ("N", 0, 1, True),
        ("a", 0, 1, False),
    ]
    assert (
        collect_sorted(lists.compute_code_usage(airports, flights_df)) == expected_usage
    )


def test_condition_summary_groups_by_exact_text(spark):
    conditions = [("Rain", 10), ("Rain", 20), ("rain ", 60), (None, 30)]
    flights_df = make_stored_flights_df(
        spark,
        *[
            make_flight("AB", delay, **weather_overrides(condition_text=text))
            for text, delay in conditions
        ],
    )
    expected = [
        ("arrival", "Clear", 4, 30.0),
        ("departure", "Rain", 2, 15.0),
        ("departure", "rain ", 1, 60.0),
    ]
    assert (
        collect_sorted(delay_summaries.summarize_by_condition(flights_df)) == expected
    )


def test_worst_routes_break_ties_by_code_and_exclude_routes_below_min_flights(
    spark, airports
):
    flights_df = make_stored_flights_df(
        spark,
        *[make_flight(*row) for row in [("AC", 9), ("AB", 9), ("AN", 1)] * 2],
        make_flight("AU", 99),
    )
    worst_routes_df = delay_summaries.rank_worst_routes(
        flights_df, airports, places=2, min_flights=2
    )
    assert collect_sorted(worst_routes_df) == [
        ("A", 1, "B", "Twin", 2, 9.0),
        ("A", 2, "C", "Twin", 2, 9.0),
    ]


def test_rolling_week_spans_calendar_days_despite_date_gaps(spark):
    daily_delays = [
        ("01", 10),
        ("07", 20),
        ("07", 30),
        ("08", 40),
        ("21", 50),
        ("22", 70),
    ]
    flights_df = make_stored_flights_df(
        spark,
        *[
            make_flight("AB", delay, f"2024-09-{day}T23:59")
            for day, delay in daily_delays
        ],
    )
    trend_df = delay_summaries.compute_daily_trend(flights_df).withColumnRenamed(
        "previous_week_mean_min", "before"
    )
    assert [
        row[1:]
        for row in collect_sorted(
            trend_df, "departure_date", "week_flights", "week_mean_min", "before"
        )
    ] == [
        (1, 10.0, None),
        (3, 20.0, None),
        (3, 30.0, 10.0),
        (1, 50.0, 40.0),
        (2, 60.0, None),
    ]
    assert collect_sorted(delay_summaries.summarize_by_weekday_and_hour(flights_df))[
        1
    ] == ("A", 6, 23, 3, 40.0, 0.0)


def test_airport_name_resolves_to_first_served_code(spark, airports):
    flights_df = make_stored_flights_df(
        spark,
        make_flight("CA"),
        make_flight("BA"),
        make_flight("BA"),
        make_flight("CA", 0, RECENT_DEPARTURE),
        make_flight("AN", 0, RECENT_DEPARTURE),
    )
    served_df = lists.get_served_airports(airports, flights_df)
    assert collect_sorted(served_df, "period", "row_no") == [
        ("history", 2),
        ("history", 3),
        *[("recent", n) for n in (1, 3, 4)],
    ]
    assert collect_sorted(lists.resolve_codes(served_df)) == [
        ("history", "Twin", "B", 2),
        ("recent", "New", "A", 1),
        ("recent", "Old", "A", 1),
        ("recent", "Twin", "C", 1),
    ]
    assert collect_sorted(
        lists.clean_airports(airports).filter("row_no > 5"), "row_no", "pollable"
    ) == [(6, True), (8, False)]


def test_destination_name_resolves_to_code_per_origin(spark, airports, tmp_path):
    routes = ("AC", "AB", "AB", "ZC", (None, "B"))
    flights_df = make_stored_flights_df(
        spark,
        make_flight("ZB"),
        *[make_flight(route, 0, RECENT_DEPARTURE) for route in routes],
    )
    codes_df = dashboard.write_destination_codes(
        flights_df, airports, DEFAULT_CUTOFF, str(tmp_path)
    )
    assert collect_sorted(codes_df) == [("A", "Twin", "B", 2), ("Z", "Twin", "C", 1)]
    assert collect_sorted(
        drilldown.destination_codes(flights_df, airports, DEFAULT_CUTOFF, origin="Z"),
        "iata",
    ) == [("C",)]


def test_recent_period_includes_cutoff_and_undated_flights_are_excluded(spark):
    flights_df = make_stored_flights_df(
        spark,
        make_flight(
            "AB",
            math.inf,
            "2024-09-26T23:59:59.999999",
            **weather_overrides(temp_c=math.nan),
        ),
        make_flight("AB", 2, "2024-09-27T00:00", arrival_weather=None),
        make_flight("AB", departure_time_local=None),
    )
    columns = [
        "period",
        "arrival_delay_duration",
        "departure_temp_c",
        "arrival_condition",
    ]
    assert collect_sorted(views.flatten(flights_df), *columns) == [
        ("history", None, None, "Clear"),
        ("recent", 120.0, 12.5, None),
    ]


def test_slot_filter_deduplication_and_timetable(spark):
    late = "2024-09-28T23:00"
    early = "2024-09-28T07:05:30"
    flights_df = make_stored_flights_df(
        spark,
        *[make_flight("AB", 0, time) for time in (late, late, early)],
        make_flight(("A", None), 0, late),
    )
    slot_df = views.filter_by_slot(flights_df, "A", "B", local(late))
    assert (
        collect_sorted(slot_df, "arrival_date", "arrival_time")
        == [(date(2024, 9, 29), "01:00:00")] * 2
    )
    assert collect_sorted(views.first_per_slot(flights_df), "record_id", "flights") == [
        (0, 2),
        (2, 1),
    ]
    assert collect_sorted(views.build_timetable(flights_df)) == [
        ("A", "B", date(2024, 9, 28), "07:05:30,23:00:00", 2)
    ]


def test_weather_card_maps_each_value_to_its_label(spark):
    card_df = views.build_weather_cards(
        make_stored_flights_df(
            spark, make_flight("AB", arrival_weather={"vis_km": 0.5})
        )
    )
    assert collect_sorted(card_df.drop("record_id")) == [
        (1, "temp_c", 12.5, None, None, None),
        (2, "humidity", 60.0, None, None, None),
        (3, "precip_mm", 0.0, None, None, None),
        (4, "wind_kph", 9.0, None, None, None),
        (5, "vis_km", 10.0, 0.5, None, None),
        (6, "gust_kph", 14.0, None, None, None),
        (7, "condition", None, None, "Clear", None),
    ]


def test_bins_floor_negative_readings_and_trend_lines_require_variance(spark):
    points = [(-5.0, 0), (-1.0, 8), (0.0, 10), (1.0, 12), (4.0, 18), (math.nan, 99)]
    flights_df = make_stored_flights_df(
        spark,
        *[
            make_flight("AB", delay, **weather_overrides(temp_c=temp_c))
            for temp_c, delay in points
        ],
    )
    bins_df = (
        scatter.summarize_by_bin(flights_df)
        .filter("side = 'departure' AND measure = 'temp_c'")
        .drop("side", "measure")
    )
    assert collect_sorted(bins_df) == [
        (-5.0, 2, 4.0, 4.0, 8.0),
        (0.0, 3, 40 / 3, 12.0, 18.0),
    ]
    trend_lines_df = scatter.fit_trend_lines(flights_df).filter(
        "target = 'arrival_delay' AND measure = 'temp_c'"
    )
    arrival_fit, departure_fit = collect_sorted(
        trend_lines_df.drop("target", "measure")
    )
    assert arrival_fit == ("arrival", 6, None, None, None)
    assert departure_fit[1:] == pytest.approx((5, 1.0, 2.0, 10.0))


def test_recovers_actual_delays_without_counting_unlanded_flights_as_on_time(
    spark, airports, tmp_path
):
    flights_df = make_stored_flights_df(
        spark,
        *[
            make_flight("AB", stored_delay, departure_delay_duration=-60.0)
            for stored_delay in (110, 124, 0, None, 1e10)
        ],
    )
    recovered_df = maintenance.recover_true_lateness(flights_df, str(tmp_path))
    assert collect_sorted(
        recovered_df,
        "record_id",
        "landed",
        "scheduled_arrival_local",
        "arrival_lateness_s",
    ) == [
        (0, True, local("2024-09-20T11:50"), 600.0),
        (1, True, local("2024-09-20T12:04"), -240.0),
        (2, False, local("2024-09-20T12:00"), None),
        (3, None, None, None),
        (4, True, None, None),
    ]
    departures = collect_sorted(
        recovered_df, "scheduled_departure_local", "departure_lateness_s"
    )
    assert departures == [(local("2024-09-20T09:59"), 60.0)] * 5
    expected_bar = ("departure_airport", "A", "New", 5, 2, 3.0)
    assert expected_bar in collect_sorted(
        dashboard.build_true_lateness_charts(flights_df, airports, DEFAULT_CUTOFF)
    )
    assert expected_bar in collect_sorted(
        delay_summaries.build_bar_charts(
            recovered_df, airports, delay="arrival_lateness_s"
        )
    )


def test_flight_selection_returns_single_prediction_page(spark, airports, tmp_path):
    examples_df = filter_valid_examples(
        build_labelled_examples(make_stored_flights_df(spark, make_flight("AB", 30)))
    )
    version = ModelRoot(spark, str(tmp_path)).save(
        fit_linear(examples_df, CATEGORICAL_FEATURES)
    )
    later_departure = "2024-09-29T10:00"
    route_flights = [
        make_flight("AB", 95, RECENT_DEPARTURE),
        make_flight("AB", 5, later_departure, arrival_weather=None),
        make_flight("AB", 7, later_departure),
    ]
    flights_df = make_stored_flights_df(
        spark, *route_flights, make_flight("AC", 0, RECENT_DEPARTURE)
    )

    def collect_pages(*selection_args) -> list[tuple]:
        selection = drilldown.Choice(*selection_args) if selection_args else None
        pages_df = scoring.build_prediction_pages(
            flights_df, airports, DEFAULT_CUTOFF, str(tmp_path), version, selection
        )
        return collect_sorted(
            pages_df,
            "origin_name",
            "record_id",
            "arrival_temp_c",
            "actual_hhmm",
            "predicted_min",
            "verdict",
        )

    scored = (0, 12.5, "01:35", 30.0, "under")
    unscorable = (1, None, "00:05", None, None)
    assert collect_pages() == [
        (name, *page) for name in ("New", "Old") for page in (scored, unscorable)
    ]
    assert collect_pages("Old", "Twin", local(RECENT_DEPARTURE)) == [("Old", *scored)]
    assert collect_pages("Old", "Nowhere", local(RECENT_DEPARTURE)) == []


def test_history_page_uses_first_served_record_for_airport_name(spark, airports):
    departures = [
        ("A", "2024-09-20T10:00"),
        ("B", RECENT_DEPARTURE),
        ("C", "2024-09-20T10:00"),
        ("a", "2024-09-20T10:00"),
    ]
    rows = [
        stored_flight(n, time, departure_airport=code)
        for n, (code, time) in enumerate(departures)
    ]

    def collect_pages(name: str | None = None) -> list[tuple]:
        pages_df = drilldown.build_history_pages(
            make_df(spark, "stored_flights", rows), airports, DEFAULT_CUTOFF, name
        )
        return collect_sorted(pages_df, "airport_name", "record_id", "delay_min")

    assert collect_pages() == [("New", 0, 120.0), ("Old", 0, 120.0), ("Twin", 2, 120.0)]
    assert collect_pages("Twin") == [("Twin", 2, 120.0)]
    assert collect_pages("twin") == collect_pages("Strip") == []
