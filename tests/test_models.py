"""Tests for model encoding, training, persistence and scoring, checked against NumPy and held-out flights."""

import csv
import math
import sys
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, avg, col, get, lit, struct, to_json, when

from gatewind.models import insights, least_squares
from gatewind.models.encoding import (
    ROUTE_FEATURE,
    Encoding,
    IndicatorEncoding,
    MeanEncoding,
)
from gatewind.models.estimators import (
    ForestSettings,
    NoTrainingRowsError,
    fit_forest,
    fit_linear,
)
from gatewind.models.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FLIGHT_NUMBER,
    NUMERIC,
    build_labelled_examples,
    filter_valid_examples,
    add_features,
)
from gatewind.models.registry import ModelRoot, RunLog, UnknownModelError
from gatewind.operators import requests
from gatewind.operators.flights import DEFAULT_CUTOFF, filter_history
from gatewind.plans import scoring, training
from gatewind.sources.landing import land
from gatewind.sources.tables import read_path, read_table
from tests.samples import (
    make_df,
    make_learnable_flights,
    local,
    request,
    stored_flight,
    weather_record,
)
from tests.support import Stopped, assert_same_rows, collect_sorted

SMALL_FOREST = ForestSettings(trees=10)


@pytest.fixture(scope="module")
def flights(spark):
    invalid_rows = [
        stored_flight(-1, arrival_delay_duration=math.nan),
        stored_flight(-2, arrival_weather=None),
    ]
    return make_df(spark, "stored_flights", make_learnable_flights(1500) + invalid_rows)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def forest(flights, root):
    return training.train_forest(flights, DEFAULT_CUTOFF, root, SMALL_FOREST)


@pytest.fixture(scope="module")
def linear(flights, root):
    return training.train_linear(flights, f"{root}-runs")


def read_csv(directory: Path) -> list[dict]:
    (file,) = directory.rglob("*.csv")
    return list(csv.DictReader(file.read_text().splitlines()))


def collect_predicted_delays(scored_df) -> list[float | None]:
    return [
        delay
        for _, delay in collect_sorted(scored_df, "request_id", "prediction_delay")
    ]


def least_squares_predictions(
    examples: pd.DataFrame, categorical_features
) -> np.ndarray:
    dummies = [
        pd.get_dummies(examples[feature.column], dummy_na=True)
        for feature in categorical_features
    ]
    design = pd.concat(
        [examples[[feature.column for feature in NUMERIC]], *dummies], axis=1
    ).to_numpy(float)
    coefficients = np.linalg.pinv(design.T @ design, 1e-13, hermitian=True) @ (
        design.T @ examples.label.to_numpy()
    )
    return design @ coefficients


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_vectors_contain_scaled_numeric_then_one_hot_features(
    spark, tmp_path, as_on_a_cluster, broadcast_limit
):
    def make_features_df(*airport_temps):
        time = local("2024-09-20T10:00")
        rows = [
            stored_flight(
                n,
                departure_airport=code,
                departure_weather=weather_record(time, temp_c=degrees),
            )
            for n, (code, degrees) in enumerate(airport_temps)
        ]
        return add_features(make_df(spark, "stored_flights", rows))

    with patch("gatewind.operators.relational.SMALL_TABLE_BYTES", broadcast_limit):
        IndicatorEncoding.fit(
            make_features_df(("b", 1.0), (None, 3.0), ("a", 5.0))
        ).save(str(tmp_path / "encoding"))
        encoding = Encoding.load(spark, str(tmp_path / "encoding"))
        vectors = (
            encoding.vectorize(make_features_df(("a", 1.0), (None, 2.0), ("z", 9.0)))
            .orderBy("record_id")
            .collect()
        )
    constant_features = [0] * 17
    other_indicators = [1, 1, 1]
    assert [row.features.toArray().tolist() for row in vectors] == [
        [0.0, *constant_features, 1, 0, 0, *other_indicators],
        [0.25, *constant_features, 0, 0, 1, *other_indicators],
        [2.0, *constant_features, 0, 0, 0, *other_indicators],
    ]


def test_train_forest_fits_data_and_writes_reports(spark, forest, root):
    test_pdf = forest.predictions.where("is_test").orderBy("record_id").toPandas()
    errors = (test_pdf.predicted_s - test_pdf.label) / 60
    r2 = 1 - np.mean(errors**2) / np.var(test_pdf.label / 60)
    assert r2 > 0.9
    error_metrics = {
        "mean_squared_error": np.mean(errors**2),
        "mean_absolute_error": errors.abs().mean(),
    }
    assert forest.metrics == pytest.approx(
        {"pairs": len(test_pdf), **error_metrics, "r2_score": r2}
    )
    assert np.allclose(
        forest.preview, test_pdf[["label", "predicted_s"]].head(5) / 60, atol=0.0051
    )

    model_dir = Path(root, str(forest.model_version))
    assert [float(row["r2_score"]) for row in read_csv(model_dir / "metrics")] == [
        round(r2, 2)
    ]
    assert read_path(spark, str(model_dir / "test_predictions")).count() == len(
        test_pdf
    )
    rejected = collect_sorted(
        read_path(spark, str(model_dir / "set_aside")), "record_id", "reject_reason"
    )
    assert rejected == [(-2, "missing_number"), (-1, "missing_label")]


def test_forest_is_independent_of_partitioning_and_test_set(flights, forest):
    examples = filter_valid_examples(build_labelled_examples(filter_history(flights)))
    refitted = fit_forest(
        examples.where("NOT is_test").repartition(3).sortWithinPartitions("label"),
        SMALL_FOREST,
    )
    assert_same_rows(refitted.predict(examples), forest.predictions)


def test_permutation_importance_ranks_route_features_highest(forest):
    ranking = (
        insights.compute_permutation_importance(
            forest.model, forest.predictions.where("is_test")
        )
        .orderBy("place")
        .toPandas()
    )
    assert sorted(ranking.feature) == sorted(feature.field for feature in FEATURES)
    assert list(ranking.feature[:3]) == [
        "DepartureAirport",
        "ArrivalAirport",
        "DeparturePrecipMM",
    ]
    assert ranking.importance.sum() == pytest.approx(1)
    assert np.allclose(
        ranking.groupby("feature_group").importance.transform("sum"),
        ranking.group_importance,
    )


def test_uninformative_destination_has_negligible_importance(spark):
    delay_hours = {"XQH": 1, "XQN": 2, "ZZA": 5, " zza": 3, None: 4}
    rows = [
        row | {"arrival_delay_duration": 3600 * delay_hours[row["departure_airport"]]}
        for row in make_learnable_flights(1000)
    ]
    examples = filter_valid_examples(
        build_labelled_examples(make_df(spark, "stored_flights", rows))
    )
    model = fit_forest(examples.where("NOT is_test"), SMALL_FOREST)
    importances = dict(
        collect_sorted(
            insights.compute_permutation_importance(model, examples.where("is_test")),
            "feature",
            "importance",
        )
    )
    assert importances["DepartureAirport"] > 0.95
    assert (
        collect_sorted(
            insights.compute_permutation_importance(model, examples.limit(0)),
            "importance",
        )
        == [(None,)] * 22
    )


def test_target_encoding_does_not_leak_own_label(spark):
    def collect_training_vectors(first_label: float) -> list:
        first = stored_flight(
            -1, arrival_airport="ONCE", arrival_delay_duration=first_label
        )
        examples = filter_valid_examples(
            build_labelled_examples(
                make_df(spark, "stored_flights", [first, *make_learnable_flights(30)])
            )
        )
        _, vectors = MeanEncoding.fit(
            examples, examples, (*CATEGORICAL_FEATURES, ROUTE_FEATURE)
        )
        return [row.features for row in vectors.orderBy("record_id").collect()]

    on_time = collect_training_vectors(0.0)
    delayed = collect_training_vectors(1e6)
    assert on_time[0] == delayed[0]
    assert on_time[1:] != delayed[1:]


def test_one_based_weekday_shift_changes_only_friday_predictions(spark):
    rows = [
        stored_flight(
            n,
            f"2024-09-{2 + n % 7:02}T10:00",
            arrival_delay_duration=7200.0 if n % 7 >= 5 else 3600.0,
        )
        for n in range(280)
    ]
    flights = make_df(
        spark, "stored_flights", [*rows, stored_flight(-1, departure_weather=None)]
    )
    model = fit_forest(
        filter_valid_examples(build_labelled_examples(flights)), SMALL_FOREST
    )
    impact = collect_sorted(
        insights.compute_weekday_shift_impact(model, flights),
        "day_of_week",
        "flights",
        "changed_flights",
    )
    assert impact == [(day, 40, 40 if day == 4 else 0) for day in range(7)]


def test_linear_predictions_match_numpy(spark, medium_tables):
    examples = filter_valid_examples(
        build_labelled_examples(read_table(spark, medium_tables, "stored_flights"))
    )
    predictions_pdf = fit_linear(examples).predict(examples).toPandas()
    expected = least_squares_predictions(
        predictions_pdf, [FLIGHT_NUMBER, *CATEGORICAL_FEATURES]
    )
    assert np.abs(predictions_pdf.raw_prediction - expected).max() < 0.01


def test_linear_fit_is_accurate_with_high_cardinality_feature(spark):
    rows = [
        row | {"flight_number": str(row["record_id"])}
        for row in make_learnable_flights(5000)
    ]
    examples = filter_valid_examples(
        build_labelled_examples(make_df(spark, "stored_flights", rows))
    )
    assert (
        fit_linear(examples)
        .predict(examples)
        .where("abs(raw_prediction - label) > 0.01")
        .count()
        == 0
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_solve_ridge_collects_one_row_per_coefficient_regardless_of_pair_count(
    spark, as_on_a_cluster, broadcast_limit
):
    rng, cardinality = np.random.default_rng(5), 150
    pdf = pd.DataFrame(
        {
            "a": rng.integers(cardinality, size=40_000),
            "b": cardinality + rng.integers(cardinality, size=40_000),
        }
    )
    pdf["x"], true_effects = rng.random(len(pdf)), rng.normal(0, 100, 2 * cardinality)
    pdf["label"] = 7 + 3 * pdf.x + true_effects[pdf.a] + true_effects[pdf.b]
    df, collected = spark.createDataFrame(pdf), []
    to_arrow = type(df).toArrow

    def spy_to_arrow(result_df):
        collected.append(to_arrow(result_df))
        return collected[-1]

    with (
        patch("gatewind.operators.relational.SMALL_TABLE_BYTES", broadcast_limit),
        patch.multiple(
            type(df),
            toArrow=spy_to_arrow,
            collect=None,
            toPandas=None,
            toLocalIterator=None,
        ),
    ):
        solution = least_squares.solve_ridge(df, ["x"], ["a", "b"])
    assert len(pdf[["a", "b"]].drop_duplicates()) > 18_000
    assert max(map(len, collected)) == 2 * cardinality + 2
    fitted_effects = solution.effects.orderBy("place").toPandas().effect.to_numpy()
    predicted = (
        solution.intercept
        + solution.slopes[0] * pdf.x
        + fitted_effects[pdf.a]
        + fitted_effects[pdf.b]
    )
    assert np.abs(predicted - pdf.label).max() < 1e-5


@pytest.mark.parametrize("places", [[], ["a"], ["a", "b"]], ids=len)
def test_solve_ridge_is_accurate_with_large_label_offset_for_any_indicator_count(
    spark, places
):
    rng, offset = np.random.default_rng(6), 1e9
    pdf = pd.DataFrame(
        {
            "a": np.arange(3000) % 300,
            "b": 300 + rng.permutation(3000) % 200,
            "x": rng.random(3000),
        }
    )
    pdf["label"] = offset + rng.normal(0, 10, len(pdf))
    solution = least_squares.solve_ridge(spark.createDataFrame(pdf), ["x"], places)
    fitted_effects = solution.effects.orderBy("place").toPandas().effect.to_numpy()
    predicted = (
        solution.intercept
        + solution.slopes[0] * pdf.x
        + sum(fitted_effects[pdf[name]] for name in places)
    )
    design = np.column_stack(
        [np.ones(len(pdf)), pdf.x, *[pd.get_dummies(pdf[name]) for name in places]]
    )
    expected = offset + design @ np.linalg.lstsq(design, pdf.label - offset)[0]
    assert np.abs(predicted - expected).max() < 1e-5


def test_fit_linear_raises_when_not_converged(flights):
    with patch.object(least_squares, "STEPS_PER_COEFFICIENT", 0), pytest.raises(
        least_squares.NotConvergedError
    ):
        fit_linear(filter_valid_examples(build_labelled_examples(flights)))


@pytest.mark.parametrize(
    "fit", [fit_linear, lambda examples: fit_forest(examples, SMALL_FOREST)]
)
def test_fit_accepts_single_example_and_raises_on_empty_input(spark, fit):
    single_flight_df = make_df(
        spark, "stored_flights", [stored_flight(1, arrival_delay_duration=-60.0)]
    )
    examples = filter_valid_examples(build_labelled_examples(single_flight_df))
    assert (
        collect_sorted(
            fit(examples).predict(examples), "raw_prediction", "predicted_s"
        )[0][1]
        == 0
    )
    with pytest.raises(NoTrainingRowsError):
        fit(examples.limit(0))


def test_registry_fills_version_gaps_and_interrupted_save_consumes_no_version(
    spark, forest, tmp_path
):
    for existing_version in ("1", "3"):
        (tmp_path / existing_version).mkdir()
    registry = ModelRoot(spark, str(tmp_path))
    with patch.object(Encoding, "save", side_effect=Stopped), pytest.raises(Stopped):
        registry.save(forest.model)
    assert (
        [registry.save(forest.model), registry.save(forest.model)]
        == registry.versions()
        == [2, 4]
    )
    assert list((tmp_path / "1").iterdir()) == []
    for unknown_version in (1, 9, None):
        with pytest.raises(UnknownModelError, match=r"versions are \[2, 4\]"):
            registry.load(unknown_version)


def test_registered_models_round_trip(flights, tmp_path):
    example_count = filter_valid_examples(
        build_labelled_examples(filter_history(flights))
    ).count()
    registered_df = training.register_models(
        flights, DEFAULT_CUTOFF, str(tmp_path), SMALL_FOREST
    )
    assert collect_sorted(registered_df) == [
        (1, "forest", 1, example_count, 0),
        (2, "linear", 2, example_count, 0),
    ]


def test_score_requests_is_idempotent_and_quarantines_invalid_requests(
    spark, forest, root, tmp_path
):
    equivalent = request(2, DepartureTempC=" 10.5", DepartureHumidity=5.0, Note="extra")
    outlier = request(3, DepartureAirport="NEW", DepartureTempC=1e300)
    invalid = request(4, ArrivalHour=5.5, ArrivalCondition=7)
    landing_path = str(tmp_path / "landing")
    output_path = str(tmp_path / "output")
    land(
        make_df(
            spark,
            "prediction_requests",
            [request(1), request(1), equivalent, outlier, invalid],
        ),
        landing_path,
    )
    for _ in range(2):
        scored_df = scoring.score_requests(
            spark, landing_path, root, forest.model_version, output_path
        )
    first, second, third, fourth = collect_predicted_delays(scored_df)
    assert first == second > 0
    assert (third > 0, fourth) == (True, None)
    quarantined = collect_sorted(
        scoring.open_request_quarantine(spark, output_path).read(), "bad_fields", "body"
    )
    assert quarantined == [("ArrivalCondition,ArrivalHour", invalid["body"])]


def test_model_versions_sharing_an_output_path_return_their_own_predictions(
    spark, tmp_path
):
    registry = ModelRoot(spark, str(tmp_path / "models"))
    landing_path = str(tmp_path / "landing")
    land(make_df(spark, "prediction_requests", [request(1)]), landing_path)
    for delay_s in (600.0, 9000.0):
        flights_df = make_df(
            spark, "stored_flights", [stored_flight(1, arrival_delay_duration=delay_s)]
        )
        registry.save(
            fit_linear(
                filter_valid_examples(build_labelled_examples(flights_df)),
                CATEGORICAL_FEATURES,
            )
        )
    for version, delay_s in [(1, 600.0), (2, 9000.0), (1, 600.0)]:
        scored_df = scoring.score_requests(
            spark,
            landing_path,
            str(tmp_path / "models"),
            version,
            str(tmp_path / "output"),
        )
        assert collect_sorted(scored_df, "prediction_delay", "model") == [
            (delay_s, registry.path_of(version))
        ]


def test_lateness_model_backtests_on_lateness_label_and_allows_negative_predictions(
    spark, tmp_path
):
    rows = [stored_flight(n, f"2024-09-{1 + n % 28:02}T10:00") for n in range(280)]
    early_rows = [
        row | {"arrival_time_local": row["arrival_time_local"] - timedelta(minutes=5)}
        for row in rows
    ]
    flights = make_df(spark, "stored_flights", early_rows)
    models_path = str(tmp_path / "models")
    forest_run = training.train_forest(
        flights, DEFAULT_CUTOFF, models_path, SMALL_FOREST, label="arrival_lateness_s"
    )
    result = scoring.backtest(
        flights,
        DEFAULT_CUTOFF,
        models_path,
        forest_run.model_version,
        str(tmp_path / "backtest"),
    )
    assert set(collect_sorted(result, "actual_s", "predicted_s", "verdict")) == {
        (-300.0, -300.0, "equal")
    }
    linear_run = training.train_linear(
        flights, str(tmp_path / "runs"), label="arrival_lateness_s"
    )
    assert linear_run.preview == [(-5.0, -5.0)] * 5


def test_request_prediction_matches_source_flight_prediction(flights, forest, tmp_path):
    body_struct = struct(
        *[col(feature.column).alias(feature.field) for feature in FEATURES]
    )
    complete_df = requests.build_requests(filter_history(flights)).where(
        "is_complete AND record_id >= 0"
    )
    requests_df = complete_df.select(
        "record_id", "inserted_at", to_json(body_struct)
    ).toDF("request_id", "received_at", "body")
    scored_df = scoring.score_batch(requests_df, forest.model, str(tmp_path))
    predictions = collect_sorted(scored_df, "request_id", "prediction_delay")
    assert len(predictions) > 500
    assert set(predictions) <= set(
        collect_sorted(forest.predictions, "record_id", "predicted_s")
    )


def test_scoring_by_run_id_loads_run_and_ignores_unseen_categories(
    spark, linear, root, tmp_path
):
    flight_numbers = ["012", "12", "unseen", "other", 12, None]
    rows = [request(n, FlightNumber=number) for n, number in enumerate(flight_numbers)]
    rows.append(request(9, FlightNumber="12", DeparturePrecipMM=sys.float_info.max))
    requests_df = make_df(spark, "prediction_requests", rows)
    scored_df = scoring.score_requests_by_run(
        requests_df, f"{root}-runs", linear.run_id, str(tmp_path)
    )
    padded, unpadded, unseen, other_unseen, *invalid, outlier = (
        collect_predicted_delays(scored_df)
    )
    assert padded != unpadded
    assert unseen == other_unseen
    assert invalid == [None, None]
    assert math.isfinite(outlier)
    runs_df = RunLog(spark, f"{root}-runs").runs()
    assert collect_sorted(runs_df, "run_id", "r2_score") == [
        (linear.run_id, linear.metrics["r2_score"])
    ]
    with pytest.raises(UnknownModelError, match="no run missing"):
        scoring.score_requests_by_run(
            requests_df, f"{root}-runs", "missing", str(tmp_path)
        )


def test_score_single_request_handles_unseen_airports(spark, linear, root):
    unseen_categories = {
        "DepartureAirport": "AAA",
        "ArrivalAirport": "BBB",
        "ArrivalCondition": "Sunny",
    }
    body = request(
        1, FlightNumber="012", Stray=8, DeparturePrecipMM=2.5, **unseen_categories
    )["body"]
    response = scoring.score_single_request(
        spark, body, RunLog(spark, f"{root}-runs").load(linear.run_id)
    )
    assert response.prediction_delay == pytest.approx(
        linear.predictions.agg(avg("label")).first()[0], rel=0.05
    )


def test_interrupted_run_is_not_logged(spark, flights, tmp_path):
    with patch.object(Encoding, "save", side_effect=Stopped), pytest.raises(Stopped):
        training.train_linear(flights, str(tmp_path), fit_on="all")
    assert RunLog(spark, str(tmp_path)).runs().count() == 0


def test_backtest_beats_mean_baseline_and_skips_incomplete_flights(
    flights, forest, root, tmp_path
):
    result = scoring.backtest(
        flights, DEFAULT_CUTOFF, root, forest.model_version, str(tmp_path)
    ).toPandas()
    assert 0 < result.scorable.mean() < 1
    assert (
        list(result.predicted_s.notna())
        == list(result.verdict.notna())
        == list(result.scorable)
    )
    assert np.mean((result.predicted_s - result.actual_s) ** 2) < 0.1 * np.var(
        result.actual_s
    )


def test_log_run_metrics_is_idempotent(spark, tmp_path):
    flights = make_df(
        spark,
        "stored_flights",
        [stored_flight(n, arrival_delay_duration=600.0 * n) for n in (1, 2, 3)],
    )
    raw_predictions = {1: -60.0, 2: 1200.0, 3: 2400.0}
    model_types = {"forest": "RandomForestRegressor", "linear": "LinearRegression"}
    prediction_rows = [
        {"record_id": n, "run_id": run_id, "raw_prediction": raw_predictions[n]}
        for n in raw_predictions
        for run_id in model_types
    ]
    predictions_df = make_df(spark, "holdout_predictions", prediction_rows)
    runs_df = make_df(
        spark,
        "model_runs",
        [
            {"run_id": run_id, "model_type": model_type}
            for run_id, model_type in model_types.items()
        ],
    )
    for _ in range(2):
        metrics_df = training.log_run_metrics(
            predictions_df, flights, runs_df, str(tmp_path)
        )
    assert (
        collect_sorted(metrics_df, "pairs", "mean_absolute_error") == [(3, 20 / 3)] * 2
    )
    latest_export = max((tmp_path / "metrics").iterdir())
    exported_mse = {
        row["run_id"]: float(row["mean_squared_error"])
        for row in read_csv(latest_export)
    }
    assert exported_mse == {"forest": 66.67, "linear": 200 / 3}


def test_batch_predictions_match_mllib_exactly(flights, forest):
    special_value = get(
        array(*map(lit, (None, math.nan, math.inf, -math.inf))),
        (col("record_id") % 9).cast("int"),
    )
    precip_mm = when(col("record_id") % 9 < 4, special_value).otherwise(
        col("departure_precip_mm")
    )
    origin = when(col("record_id") % 7 == 0, "NEW").otherwise(col("departure_airport"))
    features_df = (
        add_features(flights)
        .withColumns({"departure_precip_mm": precip_mm, "departure_airport": origin})
        .coalesce(1)
    )
    model = forest.model
    expected = collect_sorted(
        model.regressor.transform(model.encoding.vectorize(features_df)),
        "record_id",
        "prediction",
    )
    with patch.object(type(model.regressor), "transform", None):
        assert (
            collect_sorted(model.predict(features_df), "record_id", "raw_prediction")
            == expected
        )
        assert (
            collect_sorted(
                model.predict(features_df.where("record_id = 1499")),
                "record_id",
                "raw_prediction",
            )
            == expected[-1:]
        )


def test_predict_variants_matches_predict_on_modified_rows(flights, forest, linear):
    examples = filter_valid_examples(build_labelled_examples(flights))
    variants = [
        {"departure_airport": col("arrival_airport")},
        {
            "arrival_airport": lit("NEW"),
            "departure_precip_mm": 5 - col("departure_precip_mm"),
        },
    ]
    for model in (forest.model, linear.model):
        actual = collect_sorted(
            model.predict_variants(examples, variants), "record_id", "predictions"
        )
        for index, variant_df in enumerate(
            [examples, *map(examples.withColumns, variants)]
        ):
            expected = collect_sorted(
                model.predict(variant_df), "record_id", "predicted_s"
            )
            assert [
                (record_id, predictions[index]) for record_id, predictions in actual
            ] == expected
