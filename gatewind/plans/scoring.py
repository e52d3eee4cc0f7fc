"""Batch scoring jobs that apply a saved model to prediction requests and to flights after the cutoff."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gatewind import schemas
from gatewind.functions.numbers import finite
from gatewind.functions.times import utc_date
from gatewind.models.estimators import DelayModel
from gatewind.models.features import FLIGHT_NUMBER
from gatewind.models.registry import ModelRoot, RunLog
from gatewind.operators import drilldown, evaluation, outcomes, requests
from gatewind.operators.flights import flat_weather_columns, filter_recent
from gatewind.operators.relational import create_literal_df
from gatewind.session import allow_duplicate_json_keys, cached, checkpoint
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.landing import read_landing_zone
from gatewind.sources.store import get_row_key, with_lateness
from gatewind.sources.tables import rebalance_partitions
from gatewind.sources.timed import TimeIndexedTable

RESPONSE_SCHEMA = """
    request_id bigint, received_at timestamp, is_valid boolean, bad_fields string, prediction_delay double,
    model string, received_date date"""


@dataclass(frozen=True)
class ScoringResponse:
    """The response to one request: the predicted delay in seconds, or the names of the invalid fields."""

    prediction_delay: float | None
    bad_fields: tuple[str, ...] = ()


def open_responses(spark: SparkSession, output: str) -> TimeIndexedTable:
    """Open the response table in a scoring job's output directory."""
    return TimeIndexedTable(
        spark,
        f"{output}/answers",
        "received_date",
        "received_at",
        RESPONSE_SCHEMA,
        "request_id",
    )


def open_request_quarantine(spark: SparkSession, output: str) -> TimeIndexedTable:
    """Open the quarantine table for invalid requests in a scoring job's output directory."""
    schema = "request_id bigint, received_at timestamp, bad_fields string, body string, received_date date"
    return TimeIndexedTable(
        spark,
        f"{output}/quarantine",
        "received_date",
        "received_at",
        schema,
        "request_id",
    )


def _add_received_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("received_date", utc_date(col("received_at")))


def _quarantine_invalid_requests(validated_df: DataFrame, output: str) -> None:
    quarantine = open_request_quarantine(validated_df.sparkSession, output)
    quarantine.append_missing(
        _add_received_date(requests.filter_invalid(validated_df)),
        ["request_id", "bad_fields"],
    )


def check_requests(raw_requests: DataFrame, output: str) -> DataFrame:
    """Validate requests without scoring them, and quarantine the invalid ones with their bodies."""
    validated_df = checkpoint(requests.validate(raw_requests))
    _quarantine_invalid_requests(validated_df, output)
    return validated_df.drop("rejected_text")


def score_batch(
    raw_requests: DataFrame,
    model: DelayModel,
    output: str,
    dedup_keys: Sequence[str] = ("request_id", "model"),
) -> DataFrame:
    """Score requests this model has not scored yet, quarantine invalid ones, and return all of the model's responses.

    The ``model`` column holds the saved model's path. If ``request_id`` is the only deduplication key, requests already
    scored by any model are skipped. ``prediction_delay`` is in seconds, and is null if and only if the request is
    invalid. A duplicate has the same timestamp as its original, so deduplication only scans responses near the batch's
    timestamps.
    """
    responses = open_responses(raw_requests.sparkSession, output)
    model_path = lit(model.path).cast("string")
    with cached(requests.validate(raw_requests, model.inputs)) as validated_df:
        _quarantine_invalid_requests(validated_df, output)
        prediction = when(col("is_valid"), col("predicted_s")).alias("prediction_delay")
        scored_df = model.predict(validated_df).select(
            "request_id", "received_at", "is_valid", "bad_fields", prediction
        )
        responses.append_missing(
            _add_received_date(scored_df).withColumn("model", model_path), dedup_keys
        )
    return responses.read().filter(col("model").eqNullSafe(model_path))


def score_single_request(
    spark: SparkSession, request: str, model: DelayModel
) -> ScoringResponse:
    """Score one JSON request with the same logic as ``score_batch``, without writing any output."""
    allow_duplicate_json_keys(spark)
    validated_df = requests.validate(
        create_literal_df(spark, [{"body": request}], schemas.PREDICTION_REQUESTS),
        model.inputs,
    )
    delay, bad_fields = (
        model.predict(validated_df).select("predicted_s", "bad_fields").first()
    )
    return (
        ScoringResponse(None, tuple(bad_fields.split(",")))
        if bad_fields
        else ScoringResponse(delay)
    )


def score_requests(
    spark: SparkSession, landing: str, model_root: str, version: int | None, output: str
) -> DataFrame:
    """Score requests from the landing zone with a model version, or with the served model if ``version`` is None."""
    model = ModelRoot(spark, model_root).load(version)
    return score_batch(
        read_landing_zone(spark, landing, schemas.PREDICTION_REQUESTS), model, output
    )


def score_requests_by_run(
    raw_requests: DataFrame, run_log_path: str, run_id: str, output: str
) -> DataFrame:
    """Score requests with a logged run's model. The flight number is required if the model uses it as a feature."""
    return score_batch(
        raw_requests,
        RunLog(raw_requests.sparkSession, run_log_path).load(run_id),
        output,
    )


def compare_with_model(
    flights: DataFrame, model: DelayModel, weekday_base: int = 0
) -> DataFrame:
    """Add the feature columns, ``actual_s`` from the model's label, and ``predicted_s`` for ``scorable`` flights.

    A flight is scorable only if all 22 features are present.
    """
    scored_df = model.predict(
        requests.build_requests(with_lateness(flights), weekday_base)
    )
    delay_cols = {
        "actual_s": finite(model.label),
        "predicted_s": when(col("is_complete"), col("predicted_s")),
    }
    return scored_df.withColumns(delay_cols).withColumnRenamed(
        "is_complete", "scorable"
    )


def backtest(
    flights: DataFrame,
    cutoff: datetime,
    model_root: str,
    version: int | None,
    output: str,
    weekday_base: int = 0,
) -> DataFrame:
    """Score every flight at or after the cutoff with a saved model, and write the predicted and actual delays."""
    model = ModelRoot(flights.sparkSession, model_root).load(version)
    comparison_df = compare_with_model(
        rebalance_partitions(filter_recent(flights, cutoff)), model, weekday_base
    )
    table = TransactionalTable(flights.sparkSession, output)
    table.replace(
        comparison_df.select(
            *get_row_key(flights),
            "scorable",
            *evaluation.comparison_display_columns("actual", "predicted"),
        )
    )
    return table.read()


def build_prediction_pages(
    flights: DataFrame,
    airports: DataFrame,
    cutoff: datetime,
    model_root: str,
    version: int | None,
    selection: drilldown.Choice | None = None,
) -> DataFrame:
    """Return the flight details, weather and prediction for one selection, or for all if ``selection`` is None.

    A selection consists of two airport names and a departure time. It produces no row if it matches no flight.
    """
    model = ModelRoot(flights.sparkSession, model_root).load(version)
    return compare_with_model(
        drilldown.get_selected_flights(flights, airports, cutoff, selection), model
    ).select(
        "origin_name",
        "destination_name",
        "departure_time_local",
        *schemas.ROUTE_KEY,
        "record_id",
        "arrival_time_local",
        *flat_weather_columns(),
        "scorable",
        *evaluation.comparison_display_columns("actual", "predicted"),
    )


def evaluate_served_predictions(
    raw_requests: DataFrame,
    flights: DataFrame,
    model_root: str,
    version: int | None,
    output: str,
    max_distance: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Join a model version's prediction for each valid request to the matching flight, and return that version's rows.

    Results are upserted into the ``outcomes`` table, and error metrics per version and day are written to
    ``daily_errors``. A rerun overwrites the rows for its requests, so it picks up flights stored since the last run.
    """
    spark = flights.sparkSession
    upsert_key = ["model_version", "request_id"]
    registry = ModelRoot(spark, model_root)
    model = registry.load(version := registry.resolve(version))
    valid_df = requests.filter_valid(
        requests.validate(raw_requests, model.inputs, optional=[FLIGHT_NUMBER])
    )
    scored_df = checkpoint(
        model.predict(valid_df).select(
            "request_id", "received_at", *outcomes._MATCH_KEY, "predicted_s"
        )
    )
    scored_df = scored_df.withColumn("model_version", lit(version).cast("bigint"))
    matched_df = outcomes.join_nearest_flight(
        scored_df, with_lateness(flights), max_distance, model.label
    ).select(
        *upsert_key,
        utc_date(col("received_at")).alias("request_date"),
        "record_id",
        "actual_s",
        "predicted_s",
        ((col("predicted_s") - col("actual_s")) / 60).alias("error_min"),
    )
    table = TransactionalTable(spark, f"{output}/outcomes", "request_date")
    matched_df = checkpoint(matched_df)
    partitions = table.partitions_of(matched_df)
    table.replace(
        (
            matched_df.unionByName(
                table.read(partitions).join(matched_df, upsert_key, "anti")
            )
            if table.version
            else matched_df
        ),
        partitions,
    )
    TransactionalTable(spark, f"{output}/daily_errors", "request_date").replace(
        outcomes.compute_daily_metrics(table.read(partitions)), partitions
    )
    return table.read().filter(col("model_version") == version)
