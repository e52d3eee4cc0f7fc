"""Streaming jobs for requests to the scoring service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gatewind.functions.times import utc_date
from gatewind.models.registry import ModelRoot
from gatewind.operators import requests
from gatewind.plans.scoring import score_batch
from gatewind.session import cached
from gatewind.sources.committed import Batch, MergeOnReadTable
from gatewind.sources.timed import KeyLedger
from gatewind.streaming.runner import Schedule, start_foreach_batch

_HEALTH_SCHEMA = """
    period_start timestamp, requests bigint, invalid_requests bigint, unreadable_requests bigint, month date"""
_SEEN_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, received_date date"


def score_requests(
    raw_requests: DataFrame,
    model_root: str,
    version: int | None,
    output: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Score each request exactly once as it arrives. The model is loaded at startup and never reloaded."""
    model = ModelRoot(raw_requests.sparkSession, model_root).load(version)
    return start_foreach_batch(
        raw_requests,
        lambda batch_df, _: score_batch(batch_df, model, output, ["request_id"]),
        schedule,
    )


def _open_health_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        f"{output}/figures",
        "month",
        _HEALTH_SCHEMA,
        requests.combine_health_tallies,
    )


def maintain_request_health(
    raw_requests: DataFrame, output: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain request and rejection counts over a sliding one-hour window, counting each request once.

    Deduplication uses the ids seen so far rather than the checkpoint. A duplicate has the same timestamp as its
    original, so each micro-batch only looks up ids within its own time ranges, however late it arrives.
    """

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        table = _open_health_table(batch_df.sparkSession, output)
        seen = KeyLedger(
            table,
            f"{output}/seen",
            "received_date",
            "received_at",
            _SEEN_REQUESTS_SCHEMA,
            "request_id",
        )
        received_date = utc_date(col("received_at")).alias("received_date")
        with cached(
            requests.validate(batch_df).select(
                "request_id", "received_at", "bad_fields", received_date
            )
        ) as validated:
            new_requests = validated.join(
                seen.read_near(validated).select("request_id"),
                "request_id",
                "left_anti",
            )
            seen.append(new_requests)
            table.append(requests.aggregate_health_counts(new_requests), seen.batch)

    return start_foreach_batch(raw_requests, process_batch, schedule)


def read_request_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the current metrics maintained by ``maintain_request_health``."""
    return requests.compute_health_metrics(_open_health_table(spark, output).current())
