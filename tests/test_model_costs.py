"""Tests that random forest jobs run in parallel and avoid redundant work. All flights and requests are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import spark_partition_id

from gatewind.models import insights
from gatewind.models.encoding import MeanEncoding
from gatewind.models.estimators import DelayModel, ForestSettings
from gatewind.models.features import build_labelled_examples, filter_valid_examples
from gatewind.models.registry import ModelRoot
from gatewind.operators import drilldown
from gatewind.operators.flights import DEFAULT_CUTOFF
from gatewind.plans import forecasting, refresh, scoring, training
from gatewind.session import checkpoint
from tests import samples
from tests.support import final_plan

SMALL_FOREST = ForestSettings(trees=5)


@pytest.fixture(scope="module")
def flights(spark):
    """A skewed DataFrame with more partitions than cores and all rows in a single partition."""
    flights_df = samples.make_df(
        spark, "stored_flights", samples.make_learnable_flights(600)
    )
    empty_df = checkpoint(
        flights_df.repartition(spark.sparkContext.defaultParallelism)
    ).filter("record_id < 0")
    return checkpoint(flights_df.coalesce(1).unionByName(empty_df))


@pytest.fixture(scope="module")
def root(flights, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    version = training.train_forest(
        flights, DEFAULT_CUTOFF, path, SMALL_FOREST
    ).model_version
    ModelRoot(flights.sparkSession, path).serve(version)
    return path


@contextmanager
def watched(owner: object, name: str) -> Iterator[Mock]:
    with patch.object(
        owner, name, autospec=True, side_effect=getattr(owner, name)
    ) as spy:
        yield spy


def uses_all_cores(df: DataFrame) -> bool:
    non_empty_partitions = {
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    }
    return len(non_empty_partitions) >= df.sparkSession.sparkContext.defaultParallelism


def test_refresh_loads_each_model_once_and_evaluates_on_all_cores(
    flights, root, tmp_path
):
    day = date(2024, 10, 2)
    config = refresh.Refresh(
        day, day, None, root, str(tmp_path), trial_days=6, settings=SMALL_FOREST
    )
    with watched(ModelRoot, "load") as load_spy, watched(
        DelayModel, "predict"
    ) as predict_spy:
        refresh._run_switch_step(
            flights, Row(**refresh._run_retrain_step(flights, config)), config
        )
    assert load_spy.call_count == 2
    assert all(uses_all_cores(call.args[1]) for call in predict_spy.call_args_list[-2:])


def test_served_requests_are_checkpointed_without_weather_columns(
    spark, flights, root, tmp_path
):
    requests_df = samples.make_df(
        spark,
        "prediction_requests",
        [samples.request(1), samples.request(2, ArrivalHour=None)],
    )
    with watched(scoring, "checkpoint") as checkpoint_spy:
        rows = scoring.evaluate_served_predictions(
            requests_df, flights, root, 1, str(tmp_path)
        ).collect()
    assert [(row.request_id, row.predicted_s > 0) for row in rows] == [(1, True)]
    assert not any(
        "departure_temp_c" in call.args[0].columns
        for call in checkpoint_spy.call_args_list
    )


def test_forecast_request_bodies_are_written_to_output_but_not_checkpointed(
    spark, root, tmp_path
):
    pending_flight = samples.flight_json(
        "1", "2024-10-03T10:00", "2024-10-03T12:00", None, None
    )
    flight_payloads_df = samples.make_df(
        spark, "flight_payloads", [samples.flight_payload(1, [pending_flight])]
    )
    weather_payloads_df = samples.make_df(
        spark, "weather_payloads", [samples.weather_payload(1, samples.full_day_json())]
    )
    with watched(forecasting, "checkpoint") as checkpoint_spy:
        (forecast,) = forecasting.forecast_pending_flights(
            flight_payloads_df, weather_payloads_df, root, 1, str(tmp_path)
        ).collect()
    assert '"DepartureHour":10' in forecast.request
    assert not any(
        "request" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )


def test_reading_test_predictions_prunes_feature_columns(flights, tmp_path):
    run = training.train_forest(flights, DEFAULT_CUTOFF, str(tmp_path), SMALL_FOREST)
    assert "ReadSchema: struct<predicted_s:double>" in final_plan(
        run.predictions.select("predicted_s")
    )


def test_backtest_scores_on_all_cores(flights, root, tmp_path):
    with watched(DelayModel, "predict") as predict_spy:
        scoring.backtest(flights, DEFAULT_CUTOFF, root, 1, str(tmp_path))
    assert uses_all_cores(predict_spy.call_args.args[1])


def test_flight_selection_for_all_pages_runs_on_all_cores(spark, flights):
    with watched(drilldown, "first_per_slot") as first_per_slot_spy:
        drilldown.get_selected_flights(
            flights, samples.make_df(spark, "airports", []), DEFAULT_CUTOFF
        )
    assert uses_all_cores(first_per_slot_spy.call_args.args[0])


def test_training_vectors_are_built_with_codegen(flights):
    examples_df = filter_valid_examples(build_labelled_examples(flights))
    _, vectors_df = MeanEncoding.fit(examples_df, examples_df)
    assert "lambdafunction" not in final_plan(vectors_df.select("features"))


def test_both_weekday_conventions_are_scored_in_one_pass_on_all_cores(
    spark, flights, root
):
    with watched(DelayModel, "_apply") as apply_spy:
        insights.compute_weekday_shift_impact(ModelRoot(spark, root).load(1), flights)
    assert apply_spy.call_count == 1
    assert uses_all_cores(apply_spy.call_args.args[1])
