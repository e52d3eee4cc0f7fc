"""Tests for tuning, walk-forward validation, the lateness model, the scheduled refresh and both ridge regressions."""

import json
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from gatewind.models import estimators, insights
from gatewind.models.estimators import ForestSettings
from gatewind.models.features import build_labelled_examples, filter_valid_examples
from gatewind.models.registry import ModelRoot, RunLog
from gatewind.operators import punctuality
from gatewind.plans import experiments, ingest, refresh, training
from gatewind.queries import models
from tests import samples
from tests.samples import flight_json, flight_payload, make_df, local, weather_payload
from tests.support import Stopped, stop_at_commit, collect_sorted

FLIGHTS = samples.make_learnable_flights(1200)


@pytest.fixture(scope="module")
def flights(spark):
    return make_df(spark, "stored_flights", FLIGHTS)


def test_tuning_tests_and_saves_only_best_depth(spark, flights, tmp_path):
    report_df = experiments.tune_forest(
        flights, [5, 1], local("2024-09-13"), local("2024-09-27"), str(tmp_path)
    )
    shallow, deep = report_df.orderBy("max_depth").collect()
    assert shallow.train_rows + shallow.validation_rows + shallow.test_rows == len(
        FLIGHTS
    )
    assert (shallow.chosen, shallow.test_mse, deep.chosen) == (False, None, True)
    assert max(deep.validation_mse, deep.test_mse) < shallow.validation_mse
    run_log = RunLog(spark, str(tmp_path))
    runs_by_depth = {
        json.loads(run.settings)["max_depth"]: run for run in run_log.runs().collect()
    }
    assert (runs_by_depth[1].mean_squared_error, runs_by_depth[1].artifact_path) == (
        shallow.validation_mse,
        None,
    )
    assert run_log.load(runs_by_depth[5].run_id).regressor.getMaxDepth() == 5


def test_tuning_selects_no_model_when_training_set_is_empty(flights, tmp_path):
    report_df = experiments.tune_forest(
        flights, [2], local("2024-08-01"), local("2024-09-27"), str(tmp_path)
    )
    assert collect_sorted(
        report_df, "train_rows", "validation_mse", "chosen", "test_mse"
    ) == [(0, None, False, None)]


def test_walk_forward_validation_trains_only_on_earlier_flights(
    spark, flights, tmp_path
):
    week_starts = [date(2024, 9, 1), date(2024, 9, 20), date(2024, 12, 1)]
    first, middle, last = (
        experiments.run_walk_forward_validation(flights, week_starts, str(tmp_path))
        .orderBy("week_start")
        .collect()
    )
    flights_pdf = pd.DataFrame(FLIGHTS)
    delay_min = flights_pdf.arrival_delay_duration / 60
    departure = flights_pdf.departure_time_local
    train_delays = delay_min[departure < "2024-09-20"]
    test_delays = delay_min[departure.between("2024-09-20", "2024-09-27", "left")]
    assert (middle.train_rows, middle.test_rows) == (
        len(train_delays),
        len(test_delays),
    )
    assert middle.baseline_mse == pytest.approx(
        np.mean((test_delays - train_delays.mean()) ** 2)
    )
    assert middle.model_mse < 0.01 * middle.baseline_mse
    assert [first.baseline_mse, first.model_mse, last.baseline_mse, last.model_mse] == [
        None
    ] * 4
    assert RunLog(spark, str(tmp_path)).runs().count() == 3


def test_lateness_features_use_only_scheduled_times(spark):
    flight = flight_json(
        "1",
        "2024-10-03T22:00",
        "2024-10-04T01:00",
        "2024-10-04T03:00",
        "2024-10-04T06:00",
    )
    weather_payloads = [
        weather_payload(
            n,
            [
                samples.hour_json(f"{day} {hour:02}:00", temp_c=hour)
                for hour in range(24)
            ],
            airport,
            day,
        )
        for n, (airport, day) in enumerate(
            [("XQH", "2024-10-03"), ("XQN", "2024-10-04")]
        )
    ]
    examples_df = training.build_lateness_examples(
        make_df(spark, "flight_payloads", [flight_payload(1, flight)]),
        make_df(spark, "weather_payloads", weather_payloads),
        test_from=local("2024-10-04"),
    )
    columns = [
        "departure_hour",
        "departure_temp_c",
        "arrival_hour",
        "arrival_temp_c",
        "label",
        "is_test",
    ]
    assert collect_sorted(examples_df, *columns) == [(22, 22.0, 1, 1.0, 18000.0, False)]


def test_lateness_model_beats_mean_baseline_on_holdout_days(spark, medium_tables):
    predictions_pdf = models.train_lateness_model(spark, medium_tables).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    train_mean = predictions_pdf[~predictions_pdf.is_test].actual_min.mean()
    assert np.mean((test_pdf.predicted_min - test_pdf.actual_min) ** 2) < np.mean(
        (train_mean - test_pdf.actual_min) ** 2
    )


def test_refresh_resumes_after_failures_and_does_not_promote_worse_model(
    spark, flights, tmp_path
):
    destination = ingest.Destination(
        str(tmp_path / "store"), str(tmp_path / "quarantine")
    )
    ingest.load_flights(flights, destination.store)
    output_dirs = [str(tmp_path / "models"), str(tmp_path / "runs")]
    config = refresh.Refresh(
        date(2024, 10, 2),
        date(2024, 10, 3),
        destination,
        *output_dirs,
        5,
        ForestSettings(trees=5),
    )
    input_dfs = [
        make_df(spark, "flight_payloads", [flight_payload(1, flight_json())]),
        make_df(spark, "weather_payloads", []),
        make_df(spark, "polled_airports", [{"airport": "XQH"}]),
    ]
    injected_failures = [
        patch.object(RunLog, "record", side_effect=Stopped),
        stop_at_commit(f"{config.run_folder}/journal"),
        patch.object(ModelRoot, "serve", side_effect=Stopped),
        stop_at_commit(f"{config.run_folder}/journal"),
    ]
    for failure in injected_failures:
        with failure, pytest.raises(Stopped):
            refresh.refresh_and_retrain(*input_dfs, config)
    journal_df = refresh.refresh_and_retrain(*input_dfs, config)
    assert ModelRoot(spark, config.model_root).versions() == [1]
    assert collect_sorted(
        RunLog(spark, config.run_folder).runs(), "run_id", "model_version"
    ) == [(config.run_id, 1)]
    assert collect_sorted(journal_df, "previous_version") == [(None,)] * 3
    columns = ["step_no", "outcome", "model_version"]
    assert collect_sorted(journal_df, *columns) == [
        (1, "merged", None),
        (2, "trained", 1),
        (3, "switched", 1),
    ]
    assert collect_sorted(journal_df.where("step = 'merge'"), "flights") == [
        (len(FLIGHTS) + 1,)
    ]

    underfit_config = replace(
        config,
        first_day=date(2024, 10, 3),
        settings=ForestSettings(trees=1, max_depth=1),
    )
    assert collect_sorted(
        refresh.refresh_and_retrain(*input_dfs, underfit_config), *columns
    )[-1] == (3, "kept", 2)
    assert ModelRoot(spark, config.model_root).served_version() == 1


def test_weather_sensitivity_matches_ridge_solution_per_airport(flights):
    results_by_airport = {
        row[0]: row[1:]
        for row in collect_sorted(punctuality.estimate_weather_sensitivity(flights))
    }
    assert set(results_by_airport) == {"XQH", "XQN", "ZZA", " zza"}
    for airport, result in results_by_airport.items():
        airport_flights = [
            flight for flight in FLIGHTS if flight["departure_airport"] == airport
        ]
        weather_records = [flight["departure_weather"] for flight in airport_flights]
        design_matrix = np.array(
            [
                [1, *map(record.get, punctuality.SENSITIVITY_MEASURES)]
                for record in weather_records
            ]
        )
        lateness_min = np.array(
            [-flight["departure_delay_duration"] / 60 for flight in airport_flights]
        )
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag([0, 1, 1, 1]),
            design_matrix.T @ lateness_min,
        )
        assert result == pytest.approx((len(airport_flights), *coefficients), abs=1e-7)
        assert result[-1] == 0


def fit_ridge_effects(rows: list[dict]) -> dict[tuple[str, str], float]:
    flights_pdf = pd.DataFrame(rows).dropna(
        subset=["departure_airport", "arrival_airport"]
    )
    flights_pdf = flights_pdf[
        np.isfinite(flights_pdf.arrival_delay_duration.astype(float))
    ]
    one_hot_pdf = pd.concat(
        {
            side: pd.get_dummies(flights_pdf[f"{side}_airport"])
            for side in ("departure", "arrival")
        },
        axis=1,
    )
    design_matrix = one_hot_pdf.to_numpy(float)
    delay_min = flights_pdf.arrival_delay_duration.to_numpy(float) / 60
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ (delay_min - delay_min.mean()),
    )
    return dict(zip(one_hot_pdf.columns, effects))


@pytest.mark.parametrize(
    "rows",
    [
        samples.make_edge_case_tables()["stored_flights"],
        [flight | {"departure_airport": "XQH"} for flight in FLIGHTS[:50]],
        [samples.stored_flight(1)],
    ],
    ids=["odd rows", "one origin", "one flight"],
)
def test_airport_effects_match_ridge_solution(spark, rows):
    effects = collect_sorted(
        insights.estimate_airport_effects(make_df(spark, "stored_flights", rows)),
        "side",
        "airport",
        "effect_min",
    )
    actual = {(side, airport): effect for side, airport, effect in effects}
    assert actual == pytest.approx(fit_ridge_effects(rows), abs=1e-8)


def test_airport_effects_are_empty_for_empty_input(spark):
    assert (
        insights.estimate_airport_effects(make_df(spark, "stored_flights", [])).count()
        == 0
    )


def test_truncated_deep_forest_matches_shallow_forest_predictions(flights):
    examples_df = filter_valid_examples(build_labelled_examples(flights))
    *shallow_forests, deep_forest = estimators.fit_forests(
        examples_df, [ForestSettings(20, depth) for depth in (0, 2, 6, 10)]
    )
    for truncated_forest, shallow_forest in zip(
        deep_forest.cut([0, 2, 6]), shallow_forests, strict=True
    ):
        actual, expected = (
            collect_sorted(model.predict(examples_df), "record_id", "predicted_s")
            for model in (truncated_forest, shallow_forest)
        )
        assert np.allclose(actual, expected, rtol=1e-12, atol=0)


@pytest.mark.parametrize(
    ("changes", "grown"), [({}, [5]), ({"arrival_delay_duration": 3600.0}, [5, 1])]
)
def test_tuning_fits_only_deepest_and_best_forests(spark, tmp_path, changes, grown):
    flights_df = make_df(
        spark, "stored_flights", [flight | changes for flight in FLIGHTS]
    )
    with patch.object(
        estimators, "_forest", side_effect=estimators._forest
    ) as forest_spy:
        experiments.tune_forest(
            flights_df,
            [1, 2, 5],
            local("2024-09-13"),
            local("2024-09-27"),
            str(tmp_path),
        )
    assert [call.args[0].max_depth for call in forest_spy.call_args_list] == grown
    run_log = RunLog(spark, str(tmp_path))
    (saved_run,) = run_log.runs().where("artifact_path IS NOT NULL").collect()
    assert run_log.load(saved_run.run_id).regressor.getMaxDepth() == grown[-1]
