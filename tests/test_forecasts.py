"""Tests that forecasts are point-in-time correct and consistent with the scoring service. Requests are synthetic."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, isnull

from gatewind import cli
from gatewind.models.estimators import ForestSettings, fit_forest
from gatewind.models.features import build_labelled_examples, filter_valid_examples
from gatewind.models.registry import ModelRoot
from gatewind.operators.ordered import forward_fill
from gatewind.plans import forecasting, scoring
from gatewind.queries import plain_sql
from gatewind.sources.tables import read_table
from tests.samples import (
    flight_json,
    flight_payload,
    make_df,
    hour_json,
    make_learnable_flights,
    local,
    request_fields,
    parse_utc,
    weather_payload,
    full_day_json,
)
from tests.support import assert_same_rows, connect_duckdb, collect_sorted


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    examples_df = filter_valid_examples(
        build_labelled_examples(
            make_df(spark, "stored_flights", make_learnable_flights(400))
        )
    )
    ModelRoot(spark, path).serve(
        ModelRoot(spark, path).save(fit_forest(examples_df, ForestSettings(trees=5)))
    )
    return path


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_weather_and_outcomes_match_reference_sql(
    spark, request, as_on_a_cluster, root, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    payload_dfs = [
        read_table(spark, data_dir, name)
        for name in ("flight_payloads", "weather_payloads")
    ]
    forecasts_df = forecasting.forecast_pending_flights(
        *payload_dfs, root, None, str(tmp_path)
    )
    expected = (
        connect_duckdb(data_dir)
        .sql(plain_sql.load_sql("pending_reports_as_known"))
        .to_arrow_table()
    )
    assert_same_rows(forecasts_df.select(*expected.column_names), expected)
    assert forecasts_df.filter(col("scorable") == isnull("predicted_s")).count() == 0


def test_later_responses_add_outcome_without_changing_forecasts(spark, root, tmp_path):
    def run_forecast(flight_payloads: list[dict], weather_payloads: list[dict]):
        payload_dfs = make_df(spark, "flight_payloads", flight_payloads), make_df(
            spark, "weather_payloads", weather_payloads
        )
        return forecasting.forecast_pending_flights(
            *payload_dfs, root, 1, str(tmp_path / "forecasts")
        )

    def fetched_at(time: str) -> dict:
        return {"fetched_at": parse_utc(f"2024-10-03T{time}")}

    flight_payloads = [
        flight_payload(n, flight_json(), **fetched_at(time))
        for n, time in enumerate(["04:59", "05:00", "09:30"])
    ]
    weather_payloads = [
        weather_payload(1, full_day_json(), **fetched_at("05:00")),
        weather_payload(2, [hour_json("2024-10-03 14:00")], **fetched_at("05:00")),
        weather_payload(3, full_day_json(), "XQN", **fetched_at("05:00")),
        weather_payload(4, full_day_json(precip_mm=4.9), **fetched_at("08:00")),
        weather_payload(5, full_day_json(), http_status=500, **fetched_at("09:00")),
    ]
    forecast_columns = [
        "payload_id",
        "departure_weather_payload_id",
        "departure_weather_time",
        "scorable",
        "predicted_s",
    ]
    initial_rows = collect_sorted(
        run_forecast(flight_payloads, weather_payloads), *forecast_columns
    )
    assert [row[:4] for row in initial_rows] == [
        (0, None, None, False),
        (1, 2, local("2024-10-03T14:00"), True),
        (2, 4, local("2024-10-03T10:00"), True),
    ]

    landed_flights = [
        flight_json(departed=f"2024-10-03T10:{minute}", landed="2024-10-03T13:00")
        for minute in (30, 15)
    ]
    flight_payloads += [
        flight_payload(8 + n, flight) for n, flight in enumerate(landed_flights)
    ]
    updated_df = run_forecast(
        flight_payloads,
        [*weather_payloads, weather_payload(9, full_day_json(precip_mm=1.0))],
    )
    assert collect_sorted(updated_df, *forecast_columns, "actual_s") == [
        (*row, timedelta(hours=2.5).total_seconds()) for row in initial_rows
    ]
    assert collect_sorted(
        forecasting.compute_error_by_lead_time(updated_df), "lead_hours", "pairs"
    ) == [(0, 1), (3, 1)]

    requests_df = updated_df.select(
        col("payload_id").alias("request_id"),
        col("known_at").alias("received_at"),
        "request",
    )
    model = ModelRoot(spark, root).load()
    scored_df = scoring.score_batch(
        requests_df.withColumnRenamed("request", "body"), model, str(tmp_path)
    )
    assert collect_sorted(
        scored_df, "request_id", "prediction_delay"
    ) == collect_sorted(updated_df, "payload_id", "predicted_s")


def test_single_request_returns_prediction_or_invalid_fields(
    spark, root, tmp_path, capsys
):
    model = ModelRoot(spark, root).load()
    body = json.dumps(request_fields(Stray=8))
    requests_df = make_df(
        spark,
        "prediction_requests",
        [{"request_id": 1, "received_at": parse_utc("2024-10-01"), "body": body}],
    )
    expected_delay = (
        scoring.score_batch(requests_df, model, str(tmp_path)).first().prediction_delay
    )
    assert scoring.score_single_request(spark, body, model) == scoring.ScoringResponse(
        expected_delay
    )
    invalid_body = json.dumps(
        request_fields(DepartureHumidity=54.5, ArrivalAirport=None)
    )
    assert scoring.score_single_request(
        spark, invalid_body, model
    ) == scoring.ScoringResponse(None, ("ArrivalAirport", "DepartureHumidity"))

    cli.main(["score-one", f"--request={body}", f"--model-root={root}"])
    assert json.loads(capsys.readouterr().out) == {"prediction_delay": expected_delay}
    with pytest.raises(SystemExit, match='{"bad_fields": ."body".}'):
        cli.main(["score-one", f"--request={body[:-1]}", f"--model-root={root}"])


def test_forward_fill_spans_partitions_of_large_group(spark, as_on_a_cluster):
    rng = random.Random(3)
    rows = []
    expected = []
    last_value_by_key = {}
    for position in range(3000):
        key = rng.choice("aaaab")
        value = position if rng.random() < 0.002 else None
        last_value_by_key[key] = last_value_by_key.get(key) if value is None else value
        rows.append({"key": key, "place": position, "value": value})
        expected.append((position, last_value_by_key[key]))
    filled_df = forward_fill(
        make_df(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        "value",
    )
    assert collect_sorted(filled_df, "place", "value") == expected
