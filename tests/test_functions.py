"""Tests for column expressions, using hand-computed expected values. Malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, lit, parse_json

from gatewind.functions import bodies, delays, numbers, times
from tests.samples import make_df, local, parse_utc


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type: str, values: list) -> list:
        df = make_df(
            spark, f"value {data_type}", [{"value": value} for value in values]
        )
        return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_finite_returns_null_for_nan_and_infinity(apply):
    assert (
        apply(numbers.finite, "double", [-1.5, math.nan, math.inf, -math.inf, None])
        == [-1.5] + [None] * 4
    )


def test_whole_accepts_only_32_bit_integers(apply):
    assert (
        apply(numbers.whole, "double", [54.0, -(2.0**31), 54.5, 2.0**31, math.nan])
        == [54, -(2**31)] + [None] * 3
    )


def test_parse_local_requires_strict_iso_format(apply):
    valid = ["2024-10-03T08:15", "2024-02-29T23:59:59", "2024-10-06T02:30"]
    invalid = [
        "2023-02-29T08:15",
        "2024-10-03 08:15",
        "2024-10-03T8:15",
        "2024-10-03T08:15Z",
        "2024-10-03T08:15:60",
        "",
    ]
    assert apply(times.parse_local, "string", valid + invalid) == [
        *map(local, valid),
        *[None] * len(invalid),
    ]


def test_parse_utc_requires_z_suffix(apply):
    inputs = [
        "2024-10-03T08:15Z",
        "2024-10-03T08:15:07Z",
        "2024-10-03T08:15",
        "2024-10-03T08:15+00:00",
    ]
    assert apply(times.parse_utc, "string", inputs) == [
        parse_utc("2024-10-03T08:15"),
        parse_utc("2024-10-03T08:15:07"),
        None,
        None,
    ]


def test_wall_clock_arithmetic_ignores_daylight_saving(apply):
    dst_gap_times = [local("2024-10-06T02:30:15.5")]
    midnight = times.timestamp_ntz_literal(local("2024-10-06"))
    assert apply(
        lambda time: times.seconds_between(midnight, time),
        "timestamp_ntz",
        dst_gap_times,
    ) == [9015.5]
    assert apply(times.time_of_day, "timestamp_ntz", dst_gap_times) == ["02:30:15"]
    assert apply(
        lambda offset: times.add_seconds(midnight, offset), "double", [9015.5, 1e300]
    ) == [*dst_gap_times, None]


def test_utc_truncation_ignores_session_time_zone(apply):
    timestamps = [
        parse_utc("2024-09-30T23:59:59.999999"),
        parse_utc("1969-12-31T23:30"),
    ]
    assert apply(times.utc_hour, "timestamp", timestamps) == [
        parse_utc("2024-09-30T23:00"),
        parse_utc("1969-12-31T23:00"),
    ]
    assert apply(times.utc_date, "timestamp", timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_entire_body_must_be_valid_json(spark, apply):
    valid = ['{"a": 1}', " [1, 2]\n", "null", '{"a": 1, "a": 2}']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "1, 2",
        '{"a": 1}] [',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "",
        None,
    ]
    actual = apply(
        lambda body: bodies.is_valid_json(bodies.parse_json_body(body), body),
        "string",
        valid + invalid,
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_value_extraction_respects_json_type(apply):
    values = ['"012"', "12", "12.5", "true", "null", "[1]"]
    assert (
        apply(lambda text: bodies.as_string(parse_json(text)), "string", values)
        == ["012"] + [None] * 5
    )
    assert (
        apply(lambda text: bodies.as_text(parse_json(text)), "string", values)
        == ["012", "12"] + [None] * 4
    )
    assert (
        apply(lambda text: bodies.as_number(parse_json(text)), "string", values)
        == [None, 12, 12.5] + [None] * 3
    )


def test_numeric_strings_must_follow_json_number_syntax(apply):
    invalid = [
        '"12,5"',
        '"N/A"',
        '"NaN"',
        '"+1"',
        '"012"',
        '".5"',
        '"5d"',
        '""',
        "true",
        "[5]",
    ]
    valid = ["7", '" 12.5 "', '"-1E2"']
    actual = apply(
        lambda text: bodies.as_lenient_number(parse_json(text)),
        "string",
        valid + invalid,
    )
    assert actual == [7.0, 12.5, -100.0] + [None] * len(invalid)


def test_hours_and_minutes_are_floored(apply):
    seconds = [8700.0, -600.0, 360000.0, 59.9, -1e-9, None]
    assert apply(delays.hours_and_minutes, "double", seconds) == [
        "02:25",
        "-1:50",
        "100:00",
        "00:00",
        "-1:59",
        None,
    ]


def test_minutes_round_half_to_even(apply):
    assert apply(delays.rounded_minutes, "double", [7.5, 22.5]) == [0.12, 0.38]


def test_predictions_are_clamped_at_zero_and_classified(apply):
    assert apply(delays.non_negative, "double", [-3.0, 3.0, None]) == [0.0, 3.0, None]
    classifications = apply(
        lambda value: delays.classify_prediction(value, lit(1.0)),
        "double",
        [2.0, 0.0, 1.0, None],
    )
    assert classifications == ["over", "under", "equal", None]
