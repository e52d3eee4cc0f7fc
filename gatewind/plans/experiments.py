"""Jobs that compare training strategies. Flights are split chronologically to match what a model sees in production."""

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from gatewind.models.estimators import (
    FOREST_MODEL_TYPE,
    LINEAR_MODEL_TYPE,
    DelayModel,
    ForestSettings,
    fit_forests,
    fit_linear,
)
from gatewind.models.features import (
    CATEGORICAL_FEATURES,
    build_labelled_examples,
    filter_valid_examples,
)
from gatewind.models.registry import RunLog, generate_run_id
from gatewind.operators.evaluation import error_metrics
from gatewind.operators.flights import filter_by_departure_time
from gatewind.operators.relational import create_literal_df
from gatewind.session import cached

TUNING_FOREST_SETTINGS = ForestSettings(trees=20)

_TUNING_SCHEMA = """
    max_depth int, train_rows bigint, validation_rows bigint, test_rows bigint,
    validation_mse double, chosen boolean, test_mse double"""
_WALK_FORWARD_SCHEMA = "week_start date, train_rows bigint, test_rows bigint, baseline_mse double, model_mse double"


def _compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    return (
        predictions.withColumnRenamed("label", "actual_s")
        .agg(*error_metrics())
        .first()
        .asDict()
    )


def _evaluate_model(
    model: DelayModel | None, examples: DataFrame
) -> dict[str, float | None]:
    return (
        _compute_metrics(model.predict(examples))
        if model
        else {"mean_squared_error": None}
    )


def _fit_candidate_forests(
    train_df: DataFrame, candidates: Sequence[ForestSettings], num_truncated: int
) -> list[DelayModel]:
    """Return one forest per candidate. The first ``num_truncated`` are derived by truncating the next one, not fitted."""
    fitted_models = fit_forests(train_df, candidates[num_truncated:])
    depths = [candidate.max_depth for candidate in candidates[:num_truncated]]
    return [*fitted_models[0].cut(depths), *fitted_models] if depths else fitted_models


def tune_forest(
    flights: DataFrame,
    depths: Sequence[int],
    validation_start: datetime,
    test_start: datetime,
    run_dir: str,
    config: ForestSettings = TUNING_FOREST_SETTINGS,
) -> DataFrame:
    """Fit a forest for each depth, select the best on the validation period, and test and save only that model.

    Every candidate is logged as a run with its validation metrics. Ties go to the smaller depth. With the same seed,
    a shallow forest equals a truncated deeper one, so it is fitted separately only if it is selected and must be saved.
    """
    run_log = RunLog(flights.sparkSession, run_dir)
    candidates = [replace(config, max_depth=depth) for depth in sorted(depths)]
    with cached(filter_valid_examples(build_labelled_examples(flights))) as examples:
        train_df = filter_by_departure_time(examples, None, validation_start)
        validation_df = filter_by_departure_time(examples, validation_start, test_start)
        test_df = filter_by_departure_time(examples, test_start, None)
        counts = {
            "train_rows": train_df.count(),
            "validation_rows": validation_df.count(),
            "test_rows": test_df.count(),
        }
        num_truncated = sum(candidate.grows_by_level for candidate in candidates[:-1])
        models = (
            _fit_candidate_forests(train_df, candidates, num_truncated)
            if counts["train_rows"]
            else [None] * len(candidates)
        )
        validation_metrics = [_evaluate_model(model, validation_df) for model in models]
        validation_mses = [
            metrics["mean_squared_error"] for metrics in validation_metrics
        ]
        best_index = (
            None
            if None in validation_mses
            else validation_mses.index(min(validation_mses))
        )
        if best_index is not None and best_index < num_truncated:
            (models[best_index],) = fit_forests(train_df, [candidates[best_index]])
        test_mse = (
            None
            if best_index is None
            else _evaluate_model(models[best_index], test_df)["mean_squared_error"]
        )

    runs, report_rows = [], []
    for index, (candidate, metrics) in enumerate(zip(candidates, validation_metrics)):
        hyperparameters = {
            "trees": candidate.trees,
            "max_depth": candidate.max_depth,
            "seed": candidate.seed,
        }
        run = metrics | {
            "run_id": generate_run_id(),
            "model_type": FOREST_MODEL_TYPE,
            "settings": json.dumps(hyperparameters),
        }
        row = counts | {
            "max_depth": candidate.max_depth,
            "validation_mse": validation_mses[index],
            "chosen": index == best_index,
        }
        if index == best_index:
            run["artifact_path"], row["test_mse"] = (
                run_log.artifact_path(run["run_id"]),
                test_mse,
            )
            models[index].save(run["artifact_path"])
        runs.append(run)
        report_rows.append(row)
    run_log.record(*runs)
    return create_literal_df(run_log.spark, report_rows, _TUNING_SCHEMA)


def run_walk_forward_validation(
    flights: DataFrame, week_starts: Sequence[date], run_dir: str
) -> DataFrame:
    """Simulate weekly retraining: fit a linear model on all flights before each week, and test it on that week.

    The baseline always predicts the training mean. Every week is logged as a run.
    """
    run_log = RunLog(flights.sparkSession, run_dir)
    runs, report_rows = [], []
    with cached(filter_valid_examples(build_labelled_examples(flights))) as examples:
        for week_start in week_starts:
            test_start = datetime.combine(week_start, time.min)
            train_df = filter_by_departure_time(examples, None, test_start)
            test_df = filter_by_departure_time(
                examples, test_start, test_start + timedelta(days=7)
            )
            train_rows, mean_label = train_df.agg(count("*"), avg("label")).first()
            baseline_prediction = lit(
                max(mean_label, 0.0) if train_rows else None
            ).cast("double")
            baseline_metrics = _compute_metrics(
                test_df.withColumn("predicted_s", baseline_prediction)
            )
            model_metrics = _evaluate_model(
                (
                    fit_linear(train_df, CATEGORICAL_FEATURES)
                    if train_rows and baseline_metrics["pairs"]
                    else None
                ),
                test_df,
            )
            settings_json = json.dumps(
                {"week_start": week_start.isoformat(), "train_rows": train_rows}
            )
            runs.append(
                model_metrics
                | {
                    "run_id": generate_run_id(),
                    "model_type": LINEAR_MODEL_TYPE,
                    "settings": settings_json,
                }
            )
            report_rows.append(
                {
                    "week_start": week_start,
                    "train_rows": train_rows,
                    "test_rows": baseline_metrics["pairs"],
                    "baseline_mse": baseline_metrics["mean_squared_error"],
                    "model_mse": model_metrics["mean_squared_error"],
                }
            )
    run_log.record(*runs)
    return create_literal_df(run_log.spark, report_rows, _WALK_FORWARD_SCHEMA)
