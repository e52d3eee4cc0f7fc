"""Job that forecasts delays for flights that have not landed yet, directly from the raw payloads.

Stored flights contain actual times and final weather, so backtesting on them leaks future data and understates the
error. These forecasts use only data available when each report was fetched, so they reflect the error in production.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from gatewind.functions.times import utc_date
from gatewind.models.registry import ModelRoot
from gatewind.operators import evaluation, forecasts, reports, requests
from gatewind.schemas import ROUTE_KEY, SIDES
from gatewind.session import checkpoint, checkpoint_to_parquet
from gatewind.sources.committed import TransactionalTable

_FORECAST_KEY = ["model_version", *reports.REPORT_KEY]

# Lower bounds of the lead-time buckets used to compare forecasts, in hours before the expected departure.
LEAD_HOURS = (0, 1, 3, 6, 12, 24)


def open_forecasts(spark: SparkSession, output: str) -> TransactionalTable:
    """Open the forecast table, partitioned by the UTC date on which each report was fetched."""
    return TransactionalTable(spark, output, "known_date")


def forecast_pending_flights(
    flight_payloads: DataFrame,
    weather_payloads: DataFrame,
    model_root: str,
    version: int | None,
    output: str,
) -> DataFrame:
    """Score every report without an actual arrival, join the actual delay, and return this model version's rows.

    Each row has its ``model_version`` and, in ``request``, the JSON request for which the scoring service would return
    the same ``predicted_s``. A report missing any of the 22 features is not ``scorable`` and gets no prediction.
    A rerun upserts the rows for its reports, which fills in any actual delays reported since the previous run.
    """
    registry = ModelRoot(flight_payloads.sparkSession, model_root)
    model = registry.load(version := registry.resolve(version))
    reports_df = checkpoint_to_parquet(
        reports.parse_flight_reports(flight_payloads), "reports"
    )
    point_in_time_df = forecasts.join_weather_as_of(
        forecasts.filter_pending(reports_df), weather_payloads
    )
    metadata_columns = {
        "model_version": lit(version).cast("bigint"),
        "known_date": utc_date(col("fetched_at")),
    }
    # Checkpoint first: scoring in the same stage as the joins would generate a method too large for the JVM to compile.
    scoring_input_df = checkpoint(
        forecasts.join_actuals(point_in_time_df, reports_df, model.label).withColumns(
            metadata_columns
        )
    )
    scored_df = model.predict(requests.build_requests(scoring_input_df))
    weather_columns = [
        column
        for side in SIDES
        for column in (
            f"{side}_weather_payload_id",
            col(f"{side}_weather.time_local").alias(f"{side}_weather_time"),
        )
    ]
    forecasts_df = scored_df.select(
        "model_version",
        *reports.REPORT_KEY,
        col("fetched_at").alias("known_at"),
        "flight_number",
        *ROUTE_KEY,
        "departure_time_local",
        "arrival_time_local",
        *weather_columns,
        col("is_complete").alias("scorable"),
        when(col("is_complete"), col("predicted_s")).alias("predicted_s"),
        "actual_s",
        "departure_time_utc",
        requests.to_request_json(model.inputs).alias("request"),
        "known_date",
    )
    table = open_forecasts(registry.spark, output)
    partitions = table.partitions_of(scoring_input_df)
    table.replace(
        (
            forecasts_df.unionByName(
                table.read(partitions).join(
                    scoring_input_df, _FORECAST_KEY, "left_anti"
                )
            )
            if table.version
            else forecasts_df
        ),
        partitions,
    )
    return table.read().filter(col("model_version") == version)


def compute_error_by_lead_time(forecasts_df: DataFrame) -> DataFrame:
    """Compute error metrics per model version and ``lead_hours``, the ``LEAD_HOURS`` bucket a report was fetched in.

    Reports fetched after departure fall in bucket -1. Only forecasts with a known actual delay count as ``pairs``.
    """
    lead_seconds = unix_seconds("departure_time_utc") - unix_seconds("known_at")
    lead_bucket = coalesce(
        *[when(lead_seconds >= hours * 3600, hours) for hours in reversed(LEAD_HOURS)],
        lit(-1),
    )
    grouped = evaluation.pairs(forecasts_df).groupBy(
        "model_version", lead_bucket.alias("lead_hours")
    )
    return grouped.agg(*evaluation.error_metrics())
