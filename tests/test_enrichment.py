"""Tests for parsing hourly weather and joining flights to the nearest hourly observation."""

import random
from datetime import timedelta

from pyspark.sql.functions import col, lit

from gatewind.operators import enrichment, reports, weather
from tests.samples import (
    flight_json,
    flight_payload,
    make_df,
    hour_json,
    local,
    weather_payload,
    full_day_json,
)
from tests.support import collect_sorted

DAY = local("2024-10-03")


def make_hourly_weather_df(spark, *payloads):
    return weather.parse_hourly_weather(
        make_df(spark, "weather_payloads", list(payloads))
    )


def match_nearest_hours(spark, hourly_df, target_times) -> list:
    targets_df = make_df(
        spark,
        "place int, time timestamp_ntz",
        [{"place": n, "time": time} for n, time in enumerate(target_times)],
    )
    matched_df = enrichment.join_nearest_weather(
        targets_df, hourly_df, lit("XQH"), lit(DAY.date()), col("time"), "weather"
    )
    return [
        time for _, time in collect_sorted(matched_df, "place", "weather.time_local")
    ]


def test_keeps_only_latest_valid_response(spark):
    revised_hours = [
        hour_json("2024-10-03 09:00", temp_c=1, vis_km="N/A", condition=None),
        hour_json("2024-10-03 09:00:00"),
    ]
    hourly_df = make_hourly_weather_df(
        spark,
        weather_payload(1, full_day_json()),
        weather_payload(2, revised_hours),
        weather_payload(3, [hour_json("--:--")]),
        weather_payload(4, full_day_json(), http_status=500),
    )
    columns = [
        "payload_id",
        "weather.temp_c",
        "weather.vis_km",
        "weather.condition_text",
        "weather.condition_code",
    ]
    assert collect_sorted(hourly_df, *columns) == [(2, 1.0, None, "N/A", None)]


def test_nearest_join_prefers_earlier_hour_on_ties_and_has_no_distance_limit(spark):
    hourly_df = make_hourly_weather_df(
        spark,
        weather_payload(
            1, [hour for hour in full_day_json() if "15:00" not in hour["time"]]
        ),
    )
    cases = {
        "03T10:30": 10,
        "03T10:30:00.000001": 11,
        "03T23:45": 23,
        "03T15:00": 14,
        "03T15:20": 16,
        "01T08:00": 0,
    }
    actual = match_nearest_hours(
        spark, hourly_df, [local(f"2024-10-{target}") for target in cases] + [None]
    )
    assert actual == [DAY + timedelta(hours=hour) for hour in cases.values()] + [None]


def test_nearest_join_matches_brute_force_on_irregular_timestamps(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    observed_times = [
        DAY + timedelta(seconds=rng.randrange(-40_000, 120_000)) for _ in range(70)
    ]
    target_times = [
        DAY + timedelta(seconds=rng.randrange(-90_000, 200_000)) for _ in range(300)
    ]
    target_times += [
        earlier + (later - earlier) / 2
        for earlier, later in zip(sorted(observed_times), sorted(observed_times)[1:])
    ]
    hourly_df = make_hourly_weather_df(
        spark,
        weather_payload(1, [hour_json(time.isoformat(" ")) for time in observed_times]),
    )
    expected = [
        min((abs(time - target), time) for time in observed_times)[1]
        for target in target_times
    ]
    assert match_nearest_hours(spark, hourly_df, target_times) == expected


def test_overnight_flight_uses_departure_day_weather_by_default(spark):
    overnight_flight = flight_json(
        departure="2024-10-03T22:00", arrival="2024-10-04T11:20"
    )
    flights_df = reports.parse_flight_reports(
        make_df(
            spark,
            "flight_payloads",
            [flight_payload(1, [overnight_flight, overnight_flight])],
        )
    )
    daily_payloads = [
        weather_payload(n, full_day_json(day), "XQN", day)
        for n, day in enumerate(["2024-10-03", "2024-10-04"])
    ]
    hourly_df = make_hourly_weather_df(spark, *daily_payloads)
    columns = ["departure_weather", "arrival_weather.time_local"]
    assert (
        collect_sorted(enrichment.enrich(flights_df, hourly_df), *columns)
        == [(None, local("2024-10-03T23:00"))] * 2
    )
    assert (
        collect_sorted(enrichment.enrich(flights_df, hourly_df, "arrival"), *columns)
        == [(None, local("2024-10-04T11:00"))] * 2
    )
