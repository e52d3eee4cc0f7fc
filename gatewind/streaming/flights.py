"""Streaming jobs for flight status responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gatewind.operators import reports, status
from gatewind.operators.enrichment import (
    DEPARTURE_DAY_LOOKUPS,
    enrich,
    get_lookup_airport_days,
)
from gatewind.plans.ingest import Destination, parsed_responses
from gatewind.session import cached
from gatewind.sources.committed import Batch, MergeOnReadTable
from gatewind.sources.receipts import Receipts
from gatewind.sources.store import open_store, reports_to_store_rows
from gatewind.streaming.runner import Schedule, start_foreach_batch
from gatewind.streaming.weather import read_hourly_weather

_BOARD_SCHEMA = """
    flight_number string, departure_airport string, arrival_airport string, scheduled_departure_local timestamp_ntz,
    payload_id bigint, flight_index int, fetched_at timestamp, state string,
    departure_lateness_s double, arrival_lateness_s double, reports bigint, scheduled_date date"""


def ingest_flights(
    payloads: DataFrame,
    hourly_weather_path: str,
    destination: Destination,
    schedule: Schedule,
) -> StreamingQuery:
    """Validate, enrich and store flight responses as they arrive.

    Each micro-batch reads the airport-days it needs from the latest snapshot of the table at ``hourly_weather_path``.
    Deduplication uses the store's receipts rather than the checkpoint, so the stream can start after a backfill or
    restart with a new checkpoint. Responses already ingested by any job are skipped without being parsed.
    """

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        store = open_store(batch_df.sparkSession, destination.store)
        with (
            parsed_responses(store.receipts.not_taken_in(batch_df), destination) as (
                reports_df,
                responses,
            ),
            # Cache the weather because it is joined twice, for departure and for arrival.
            cached(
                read_hourly_weather(
                    hourly_weather_path,
                    get_lookup_airport_days(reports_df, *DEPARTURE_DAY_LOOKUPS),
                )
            ) as weather_df,
        ):
            enriched = reports_to_store_rows(enrich(reports_df, weather_df)).withColumn(
                "loaded_by", lit("stream")
            )
            store.append(enriched, store.receipts.note(responses, "stream"))

    return start_foreach_batch(payloads, process_batch, schedule)


def open_status_board(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the status board. The scheduled date is part of a flight's key, so its row never changes partition."""
    return MergeOnReadTable(
        spark, path, "scheduled_date", _BOARD_SCHEMA, status.combine_board
    )


def maintain_status_board(
    payloads: DataFrame, board_path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain one row per flight with its most recently fetched report. Late responses never overwrite newer ones.

    The board has its own receipts, so a response that is redelivered, or replayed under a new checkpoint, is skipped
    without being parsed.
    """

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        board = open_status_board(batch_df.sparkSession, board_path)
        receipts = Receipts(board)
        with cached(
            reports.explode_payloads(receipts.not_taken_in(batch_df))
        ) as records:
            reports_df, responses = reports.extract_reports_and_responses(records)
            scheduled_date = col("scheduled_departure_local").cast("date")
            entries = status.build_board_entries(reports_df).withColumn(
                "scheduled_date", scheduled_date
            )
            board.append(entries, receipts.note(responses, "stream"))

    return start_foreach_batch(payloads, process_batch, schedule)
