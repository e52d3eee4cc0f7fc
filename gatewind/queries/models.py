"""Queries that train, apply and evaluate delay models. Each query trains any model it needs."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit

from gatewind.models import insights
from gatewind.models.estimators import DelayModel, fit_forest
from gatewind.models.features import build_labelled_examples, filter_valid_examples
from gatewind.operators import evaluation
from gatewind.operators.flights import DEFAULT_CUTOFF
from gatewind.operators.reports import REPORT_KEY
from gatewind.plans import experiments, forecasting, scoring, training
from gatewind.queries.inputs import (
    read_airports,
    read_flights,
    read_history,
    read_recent,
)
from gatewind.session import cached, new_work_dir
from gatewind.sources.tables import read_table, ensure_min_parallelism

VALIDATION_FROM = datetime(2024, 9, 13)
LATENESS_TEST_FROM = datetime(2024, 10, 6)
WEEK_STARTS = (date(2024, 9, 13), date(2024, 9, 20), date(2024, 9, 27))


def _read_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_flights(spark, data_dir))


def _fit_history_forest(spark: SparkSession, data_dir: str) -> DelayModel:
    with cached(
        filter_valid_examples(
            build_labelled_examples(read_history(spark, data_dir))
        ).filter(~col("is_test"))
    ) as examples:
        return fit_forest(examples)


def _train_and_save_forest(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Train and save a random forest, and return the model root directory and model version."""
    model_root = new_work_dir(spark, "models")
    return (
        model_root,
        training.train_forest(
            _read_training_flights(spark, data_dir), DEFAULT_CUTOFF, model_root
        ).model_version,
    )


def _build_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = [
        read_table(spark, data_dir, name)
        for name in ("flight_payloads", "weather_payloads")
    ]
    output_dir = new_work_dir(spark, "forecasts")
    return forecasting.forecast_pending_flights(
        *payloads, *_train_and_save_forest(spark, data_dir), output_dir
    )


def _minute_columns(**seconds: str) -> list[Column]:
    return [(col(column) / 60).alias(name) for name, column in seconds.items()]


def _metric_columns(run: training.TrainingRun) -> dict[str, Column]:
    name_pairs = zip(("mse", "mae", "r2"), evaluation.METRICS)
    return {
        short_name: lit(run.metrics[name]).cast("double")
        for short_name, name in name_pairs
    }


def _build_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "holdout_predictions")
    return evaluation.compare_predictions(predictions, read_flights(spark, data_dir))


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, and return its predictions for valid historical flights with test metrics."""
    run = training.train_forest(
        _read_training_flights(spark, data_dir),
        DEFAULT_CUTOFF,
        new_work_dir(spark, "models"),
    )
    return run.predictions.select(
        "record_id",
        "is_test",
        *_minute_columns(actual_min="label", predicted_min="predicted_s"),
        *[bround(value, 2).alias(name) for name, value in _metric_columns(run).items()],
        lit(run.model_version).alias("model_version"),
    )


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log a linear model, and return its predictions for valid flights with test metrics."""
    run = training.train_linear(
        _read_training_flights(spark, data_dir), new_work_dir(spark, "runs")
    )
    return run.predictions.select(
        "record_id",
        "is_test",
        *_minute_columns(
            actual_min="label", raw_min="raw_prediction", predicted_min="predicted_s"
        ),
        *[value.alias(name) for name, value in _metric_columns(run).items()],
        lit(run.run_id).alias("run_id"),
    )


def train_lateness_model(
    spark: SparkSession, data_dir: str, test_from: datetime = LATENESS_TEST_FROM
) -> DataFrame:
    """Train and save a random forest on actual delays from the raw payloads, and return its per-flight predictions."""
    run = training.train_lateness(
        read_table(spark, data_dir, "flight_payloads"),
        read_table(spark, data_dir, "weather_payloads"),
        test_from,
        new_work_dir(spark, "lateness-models"),
    )
    return run.predictions.select(
        *REPORT_KEY,
        "is_test",
        *_minute_columns(actual_min="label", predicted_min="raw_prediction"),
    )


def score_requests_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log a linear model, load it by run ID, and score every request with it."""
    runs_dir = new_work_dir(spark, "runs")
    run_id = training.train_linear(
        _read_training_flights(spark, data_dir), runs_dir
    ).run_id
    raw_requests = read_table(spark, data_dir, "prediction_requests")
    scored_df = scoring.score_requests_by_run(
        raw_requests, runs_dir, run_id, new_work_dir(spark, "scored")
    )
    return scored_df.select(
        "request_id", "is_valid", "prediction_delay", lit(run_id).alias("run_id")
    )


def backtest_recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delays for recent flights, using a saved forest trained only on historical data."""
    flights = _read_training_flights(spark, data_dir)
    output_dir = new_work_dir(spark, "backtest")
    return scoring.backtest(
        flights, DEFAULT_CUTOFF, *_train_and_save_forest(spark, data_dir), output_dir
    )


def forecast_pending_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts and outcomes for flights reported before landing, using the weather known at report time."""
    return _build_forecasts(spark, data_dir).drop(
        "model_version", "departure_time_utc", "request", "known_date"
    )


def forecast_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by lead time before departure, to show how early forecasts become reliable."""
    return forecasting.compute_error_by_lead_time(
        _build_forecasts(spark, data_dir)
    ).drop("model_version")


def flight_prediction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather, prediction, delay and verdict for each pair of airport names and departure."""
    flights = read_flights(spark, data_dir)
    airports = read_airports(spark, data_dir)
    return scoring.build_prediction_pages(
        flights, airports, DEFAULT_CUTOFF, *_train_and_save_forest(spark, data_dir)
    )


def evaluate_served_predictions(
    spark: SparkSession, data_dir: str, max_distance: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Compare the saved forest's prediction for each valid request with the delay of the matching stored flight."""
    raw_requests = read_table(spark, data_dir, "prediction_requests")
    flights = read_flights(spark, data_dir)
    output_dir = new_work_dir(spark, "served")
    evaluated_df = scoring.evaluate_served_predictions(
        raw_requests,
        flights,
        *_train_and_save_forest(spark, data_dir),
        output_dir,
        max_distance,
    )
    return evaluated_df.drop("model_version")


def tune_forest_model(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (2, 6, 10)
) -> DataFrame:
    """Tune tree depth on the last two weeks of historical data, and test the best model on recent flights."""
    flights = _read_training_flights(spark, data_dir)
    runs_dir = new_work_dir(spark, "runs")
    return experiments.tune_forest(
        flights, depths, VALIDATION_FROM, DEFAULT_CUTOFF, runs_dir
    )


def walk_forward_retraining(
    spark: SparkSession, data_dir: str, week_starts: Sequence[date] = WEEK_STARTS
) -> DataFrame:
    """Run walk-forward validation of a linear model retrained weekly, and compare its error with a mean baseline."""
    return experiments.run_walk_forward_validation(
        _read_training_flights(spark, data_dir),
        week_starts,
        new_work_dir(spark, "runs"),
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forest's 22 features by permutation importance, with totals for route, weather and calendar features."""
    test_df = filter_valid_examples(
        build_labelled_examples(read_history(spark, data_dir))
    ).filter("is_test")
    return insights.compute_permutation_importance(
        _fit_history_forest(spark, data_dir), test_df
    )


def weekday_convention_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the forest's predictions for recent flights change when callers pass 1-based weekdays."""
    return insights.compute_weekday_shift_impact(
        _fit_history_forest(spark, data_dir), read_recent(spark, data_dir)
    )


def route_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent flight's delay as its route's historical mean, the baseline that models must beat."""
    return evaluation.evaluate_route_mean_baseline(
        read_history(spark, data_dir), read_recent(spark, data_dir)
    )


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each model run's error metrics from its holdout predictions, and return the run table."""
    return training.log_run_metrics(
        read_table(spark, data_dir, "holdout_predictions"),
        read_flights(spark, data_dir),
        read_table(spark, data_dir, "model_runs"),
        new_work_dir(spark, "runs"),
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five actual and predicted delays for each run."""
    return evaluation.preview(_build_comparisons(spark, data_dir))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout prediction and actual delay, in minutes and as hours and minutes, with a verdict."""
    return _build_comparisons(spark, data_dir).select(
        "run_id",
        "record_id",
        *evaluation.comparison_display_columns("predicted", "actual"),
    )


def prediction_error_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by route, to show where each run overpredicts or underpredicts."""
    return evaluation.compute_error_by_route(_build_comparisons(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration: how well short and long predicted delays match actual delays on average."""
    return evaluation.compute_calibration(_build_comparisons(spark, data_dir))


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model runs pairwise on the test flights they have in common."""
    return evaluation.compare_runs_pairwise(
        _build_comparisons(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )
