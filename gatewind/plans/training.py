"""Jobs that train, evaluate and save delay models.

Each model directory also contains ``metrics`` (a single-row CSV), ``test_predictions`` and ``set_aside`` (the rejected
flights). A model is assigned a version number or run record only after all of these have been written.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, count_if, when

from gatewind.functions.delays import rounded_minutes
from gatewind.functions.times import add_seconds, timestamp_ntz_literal
from gatewind.models.estimators import (
    DEFAULT_FOREST_CONFIG,
    FOREST_MODEL_TYPE,
    LINEAR_MODEL_TYPE,
    DelayModel,
    ForestSettings,
    fit_forest,
    fit_linear,
)
from gatewind.models.features import (
    CATEGORICAL_FEATURES,
    build_labelled_examples,
    filter_valid_examples,
)
from gatewind.models.registry import RUN_SCHEMA, ModelRoot, RunLog, generate_run_id
from gatewind.operators import evaluation
from gatewind.operators.enrichment import (
    OWN_DAY_LOOKUPS,
    enrich,
    get_lookup_airport_days,
)
from gatewind.operators.flights import filter_history
from gatewind.operators.relational import create_literal_df
from gatewind.operators.reports import parse_flight_reports, latest_reports
from gatewind.operators.weather import parse_hours_for_airport_days
from gatewind.schemas import STORED_DELAY_COLUMN
from gatewind.session import cached, checkpoint, checkpoint_to_parquet
from gatewind.sources.store import reports_to_store_rows, get_row_key

logger = logging.getLogger(__name__)

# Which rows the encoding and scaling are fitted on. With "all", test data leaks into the metrics.
FitOn = Literal["training", "all"]

PREVIEW_ROWS = 5

# Lateness barely depends on the route, so per-route means would only add noise.
LATENESS_FOREST_SETTINGS = ForestSettings(trees=40, categories=CATEGORICAL_FEATURES)


@dataclass(frozen=True)
class TrainingRun:
    """A saved model with its test metrics, a preview of (actual, predicted) test minutes, and all its predictions."""

    model: DelayModel
    metrics: dict[str, float | None]
    preview: list[tuple[float, float]]
    predictions: DataFrame
    model_version: int | None = None
    run_id: str | None = None


def train_forest(
    flights: DataFrame,
    cutoff: datetime,
    model_root: str,
    config: ForestSettings = DEFAULT_FOREST_CONFIG,
    label: str = STORED_DELAY_COLUMN,
    fit_on: FitOn = "training",
    run_id: str | None = None,
) -> TrainingRun:
    """Train and evaluate a random forest on an 80/20 split of historical flights, and publish it as a new version."""
    registry = ModelRoot(flights.sparkSession, model_root)
    draft_path = registry.new_draft()
    examples = build_labelled_examples(filter_history(flights, cutoff), label)
    run = _train_and_save(
        examples,
        lambda train_df, encoding_df: fit_forest(train_df, config, encoding_df),
        draft_path,
        fit_on,
    )
    return replace(
        run, model_version=registry.publish(draft_path, run_id), run_id=run_id
    )


def train_linear(
    flights: DataFrame,
    run_log_path: str,
    label: str = STORED_DELAY_COLUMN,
    fit_on: FitOn = "training",
) -> TrainingRun:
    """Train and evaluate a linear model on an 80/20 split of all flights, and log it as a new run."""
    run_log = RunLog(flights.sparkSession, run_log_path)
    run_id = generate_run_id()
    path = run_log.artifact_path(run_id)
    examples = build_labelled_examples(flights, label)
    run = _train_and_save(
        examples,
        lambda train_df, encoding_df: fit_linear(train_df, encoding_rows=encoding_df),
        path,
        fit_on,
    )
    settings = json.dumps({"label": label, "fit_on": fit_on})
    run_log.record(
        run.metrics
        | {
            "run_id": run_id,
            "model_type": LINEAR_MODEL_TYPE,
            "settings": settings,
            "artifact_path": path,
        }
    )
    return replace(run, run_id=run_id)


def build_lateness_examples(
    flight_payloads: DataFrame, weather_payloads: DataFrame, test_from: datetime
) -> DataFrame:
    """Build one example per arrived flight, labelled with true lateness and with features based only on the schedule.

    Time and weather features based on actual times would cause target leakage. Flights scheduled at or after
    ``test_from`` form the test set.
    """
    arrived_df = latest_reports(parse_flight_reports(flight_payloads)).filter(
        col("arrival_lateness_s").isNotNull()
    )
    scheduled_df = arrived_df.withColumns(
        {
            "departure_time_local": col("scheduled_departure_local"),
            "arrival_time_local": add_seconds(
                col("arrival_time_local"), -col("arrival_lateness_s")
            ),
        }
    )
    scheduled_df = checkpoint(scheduled_df)
    hourly_weather = parse_hours_for_airport_days(
        weather_payloads, get_lookup_airport_days(scheduled_df, *OWN_DAY_LOOKUPS)
    )
    flights = reports_to_store_rows(
        enrich(scheduled_df, hourly_weather, arrival_day="arrival")
    )
    examples = build_labelled_examples(flights, "arrival_lateness_s")
    return examples.withColumn(
        "is_test", col("departure_time_local") >= timestamp_ntz_literal(test_from)
    )


def train_lateness(
    flight_payloads: DataFrame,
    weather_payloads: DataFrame,
    test_from: datetime,
    model_root: str,
    config: ForestSettings = LATENESS_FOREST_SETTINGS,
) -> TrainingRun:
    """Train a random forest for true arrival lateness directly from raw payloads, and publish it as a new version."""
    registry = ModelRoot(flight_payloads.sparkSession, model_root)
    draft_path = registry.new_draft()
    examples = build_lateness_examples(flight_payloads, weather_payloads, test_from)
    run = _train_and_save(
        examples, lambda train_df, _: fit_forest(train_df, config), draft_path
    )
    return replace(run, model_version=registry.publish(draft_path))


def _train_and_save(
    examples: DataFrame,
    fit: Callable[[DataFrame, DataFrame | None], DelayModel],
    model_dir: str,
    fit_on: FitOn = "training",
) -> TrainingRun:
    """Fit a model on the training set, and save it to a new directory along with its evaluation artifacts."""
    spark = examples.sparkSession
    examples = checkpoint_to_parquet(examples, "examples")
    examples.filter(col("reject_reason").isNotNull()).write.parquet(
        f"{model_dir}/set_aside"
    )
    train_df = filter_valid_examples(examples).filter(~col("is_test"))
    model = fit(train_df, filter_valid_examples(examples) if fit_on == "all" else None)
    scored_test_df = checkpoint_to_parquet(
        model.predict(filter_valid_examples(examples).filter("is_test")), "tests"
    )
    pairs_df = scored_test_df.select(
        *get_row_key(scored_test_df), col("label").alias("actual_s"), "predicted_s"
    )
    pairs_df.write.parquet(f"{model_dir}/test_predictions")
    metrics = pairs_df.agg(*evaluation.error_metrics()).first().asDict()
    metrics_df = create_literal_df(
        spark, [metrics | {"model_type": model.model_type}], RUN_SCHEMA
    )
    write_metrics_csv(metrics_df.select("model_type", *metrics), f"{model_dir}/metrics")
    preview_df = pairs_df.orderBy("record_id").limit(PREVIEW_ROWS)
    minute_cols = [rounded_minutes(col(name)) for name in ("actual_s", "predicted_s")]
    preview = [tuple(pair) for pair in preview_df.select(*minute_cols).collect()]
    logger.info(
        "%s: %s; first actual and predicted minutes: %s",
        model.model_type,
        metrics,
        preview,
    )
    model.save(model_dir)
    return TrainingRun(
        model, metrics, preview, model.predict(train_df).unionByName(scored_test_df)
    )


def load_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Compute a saved model's test metrics from its stored test predictions."""
    return (
        spark.read.parquet(f"{model_dir}/test_predictions")
        .agg(*evaluation.error_metrics())
        .first()
        .asDict()
    )


def write_metrics_csv(runs: DataFrame, path: str) -> None:
    """Write run metrics to a new directory as one CSV file with a header, rounding forest metrics to two decimals."""
    is_forest = col("model_type") == FOREST_MODEL_TYPE
    metric_cols = {
        name: when(is_forest, bround(name, 2)).otherwise(col(name))
        for name in evaluation.METRICS
    }
    runs.withColumns(metric_cols).coalesce(1).write.csv(path, header=True)


def log_run_metrics(
    predictions: DataFrame, flights: DataFrame, runs: DataFrame, run_log_path: str
) -> DataFrame:
    """Compute and log metrics for runs not yet logged, using their test predictions, and return the run table.

    The actual/predicted pairs are written to the ``predictions`` table, partitioned by run, and the run table's metrics
    are exported to a new CSV under ``metrics``. Predictions and pairs of already logged runs are not read again. Runs
    are logged last, so a retry simply overwrites any pairs left by an interrupted job.
    """
    run_log = RunLog(flights.sparkSession, run_log_path)
    if new_run_ids := run_log.unrecorded(runs):
        is_new = col("run_id").isin(new_run_ids)
        table = run_log.pairs()
        staged = table.stage(
            evaluation.pairs(
                evaluation.compare_predictions(predictions.filter(is_new), flights)
            )
        )
        table.commit(
            rewritten=staged,
            replacing=table.folders(staged.partitions | set(new_run_ids)),
        )
        run_log.record_all(
            evaluation.compute_run_metrics(
                table.read(staged.partitions), runs.filter(is_new)
            )
        )
    logged_runs = run_log.runs().select(
        "run_id", "model_type", "model_version", "pairs", *evaluation.METRICS
    )
    write_metrics_csv(
        logged_runs, f"{run_log.path}/metrics/{datetime.now():%Y%m%dT%H%M%S.%f}"
    )
    return logged_runs


def register_models(
    flights: DataFrame, cutoff: datetime, model_root: str, config: ForestSettings
) -> DataFrame:
    """Fit and publish a forest, then a linear model, on all historical flights, and compare predictions after reloading."""
    registry = ModelRoot(flights.sparkSession, model_root)
    results = []
    with cached(
        filter_valid_examples(build_labelled_examples(filter_history(flights, cutoff)))
    ) as examples:
        trainers = {
            "forest": lambda: fit_forest(examples, config),
            "linear": lambda: fit_linear(examples, CATEGORICAL_FEATURES),
        }
        for save_no, (model_kind, fit) in enumerate(trainers.items(), start=1):
            model = fit()
            version = registry.save(model)
            baseline_df = (
                model.predict(examples)
                .withColumnRenamed("raw_prediction", "before")
                .drop("predicted_s")
            )
            is_changed = F.abs(col("raw_prediction") - col("before")) > 1e-6
            counts_df = (
                registry.load(version)
                .predict(baseline_df)
                .agg(
                    count("*").alias("rows_checked"),
                    count_if(is_changed).alias("changed_rows"),
                )
            )
            results.append(
                {
                    "save_no": save_no,
                    "model_kind": model_kind,
                    "model_version": version,
                    **counts_df.first().asDict(),
                }
            )
    schema = "save_no int, model_kind string, model_version bigint, rows_checked bigint, changed_rows bigint"
    return create_literal_df(registry.spark, results, schema)
