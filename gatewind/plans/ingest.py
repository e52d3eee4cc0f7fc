"""Jobs that ingest landed payloads and exports into the flight store.

Invalid input never fails a job: it is written once to a quarantine table with its reject reason. The jobs share the
store's ingest receipts with each other and with the streaming ingest, which makes them idempotent. They can run in any
order and be rerun, after an interruption or by mistake, without losing or duplicating rows or re-ingesting rows that
maintenance has removed. The ``loaded_by`` column records which job stored each row.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from gatewind import schemas
from gatewind.operators import coverage, reports, weather
from gatewind.operators.airports import clean_airports
from gatewind.operators.documents import parse_documents
from gatewind.operators.enrichment import (
    Side,
    enrich,
    is_weather_missing,
    collect_required_weather_days,
)
from gatewind.operators.relational import get_latest_per_key
from gatewind.schemas import FLIGHT_KEY
from gatewind.session import cached, checkpoint
from gatewind.sources import quarantine
from gatewind.sources.airports_csv import read_airports_csv
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.landing import read_landing_zone
from gatewind.sources.receipts import JobType
from gatewind.sources.store import (
    ROW_KEY,
    FlightStore,
    flights_to_store_rows,
    open_store,
    reports_to_store_rows,
)


@dataclass(frozen=True)
class Destination:
    """Output paths of an ingest job: the flight store and the directory of quarantine tables."""

    store: str
    quarantine: str

    def rejects_path(self, record_type: str) -> str:
        """Return the quarantine path for ``flights``, ``weather`` or ``documents``."""
        return f"{self.quarantine}/{record_type}"

    def rejects(self, spark: SparkSession, record_type: str) -> TransactionalTable:
        """Return the quarantine table for the given record type."""
        return TransactionalTable(spark, self.rejects_path(record_type))


@contextmanager
def parsed_responses(
    flight_payloads: DataFrame, destination: Destination
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse flight payloads once, quarantine invalid records, and yield the reports and the valid responses."""
    with cached(reports.explode_payloads(flight_payloads)) as records:
        rejected_df = reports.get_rejected_records(records)
        quarantine.append_missing(
            rejected_df, destination.rejects_path("flights"), reports.REPORT_KEY
        )
        yield reports.extract_reports_and_responses(records)


@contextmanager
def _stage_incoming_rows(
    flight_payloads: DataFrame,
    weather_payloads: DataFrame,
    destination: Destination,
    job: JobType,
    choose: Callable[[DataFrame], DataFrame] | None = None,
    arrival_day: Side = "departure",
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse flight and weather payloads once, quarantine invalid ones, and yield the store rows and valid responses.

    ``choose`` optionally filters the reports before enrichment. Weather is parsed only for the days that the
    reports need, and for corrupt lines, whose day is null.
    """
    with parsed_responses(flight_payloads, destination) as (reports_df, responses):
        requested_day = col("requested_day")
        required_weather = weather_payloads.filter(
            requested_day.isin(collect_required_weather_days(reports_df, arrival_day))
            | requested_day.isNull()
        )
        with cached(weather.triage_payloads(required_weather)) as classified_df:
            rejected_df = weather.get_rejected_payloads(classified_df)
            quarantine.append_missing(
                rejected_df, destination.rejects_path("weather"), ["payload_id"]
            )
            hourly_weather = checkpoint(weather.get_current_hours(classified_df))
        enriched_df = enrich(
            choose(reports_df) if choose else reports_df, hourly_weather, arrival_day
        )
        yield reports_to_store_rows(enriched_df).withColumn(
            "loaded_by", lit(job)
        ), responses


def backfill(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    airports: DataFrame,
    first_day: date,
    last_day: date,
    destination: Destination,
    arrival_day: Side = "departure",
) -> FlightStore:
    """Ingest every landed report for the given airports and request days, enriched with departure and arrival weather.

    Flights are not deduplicated. Payloads that any job has already ingested into this store are skipped before parsing,
    even if their rows have since been removed, so a rerun processes only newly landed payloads.
    """
    flight_payloads = read_landing_zone(spark, flight_landing, schemas.FLIGHT_PAYLOADS)
    weather_payloads = read_landing_zone(
        spark, weather_landing, schemas.WEATHER_PAYLOADS
    )
    store = open_store(spark, destination.store)
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    in_scope_payloads = coverage.filter_payloads_to_grid(
        flight_payloads, airports, first_day, last_day
    )
    new_payloads = store.receipts.not_taken_in(in_scope_payloads, days)
    with _stage_incoming_rows(
        new_payloads, weather_payloads, destination, "backfill", arrival_day=arrival_day
    ) as (incoming_df, responses):
        store.append(incoming_df, store.receipts.note(responses, "backfill"))
    return store


def get_pending_days(flight_payloads: DataFrame, store: FlightStore) -> list[date]:
    """Return the sorted request days that the daily ingest has not yet committed to the store."""
    request_days_df = (
        flight_payloads.select(coverage.request_day(flight_payloads))
        .dropna()
        .distinct()
    )
    days = {day for (day,) in request_days_df.collect()}
    return sorted(days - store.receipts.closed_days(days))


def ingest_daily(
    flight_payloads: DataFrame,
    weather_payloads: DataFrame,
    destination: Destination,
    before_commit: Callable[[date], None] | None = None,
    days_per_scan: int = 7,
) -> FlightStore:
    """Ingest the reports of each request day as one batch, in date order, skipping days already committed.

    Several days are parsed and enriched together to avoid rescanning the backlog for each day. A day that another job
    has partially ingested is completed. Late payloads that arrive after their day was committed are left to
    ``backfill`` or the stream.
    ``before_commit`` is called after a day's files are staged; raising from it aborts that day's commit.
    """
    store = open_store(flight_payloads.sparkSession, destination.store)
    request_day = coverage.request_day(flight_payloads)
    # Corrupt lines have a null request day. Run at least once so they are quarantined even if no day is pending.
    for days in list(
        batched(get_pending_days(flight_payloads, store), days_per_scan)
    ) or [()]:
        backlog = flight_payloads.filter(
            request_day.isin(list(days)) | request_day.isNull()
        )
        new_payloads = store.receipts.not_taken_in(backlog, days)
        # Sort before caching so each day's filter can prune the cached batches of other days.
        with (
            _stage_incoming_rows(
                new_payloads, weather_payloads, destination, "daily"
            ) as (incoming_df, responses),
            cached(incoming_df.sortWithinPartitions("request_date")) as sorted_df,
        ):
            for day in days:
                staged = store.stage(sorted_df.filter(col("request_date") == day))
                batch = store.receipts.note(
                    responses.filter(col("request_date") == day), "daily", closing=day
                )
                if before_commit:
                    before_commit(day)
                store.commit(staged, batch=batch)
    return store


def compute_control_totals(store: TransactionalTable) -> DataFrame:
    """Compute a store's control totals per request day and departure date, for reconciliation with the feed."""
    has_weather = ~is_weather_missing("departure") & ~is_weather_missing("arrival")
    return (
        store.read()
        .groupBy(col("request_date").alias("batch_date"), "departure_date")
        .agg(
            count("*").alias("flights"),
            count_if(has_weather).alias("with_weather"),
            F.sum(schemas.STORED_DELAY_COLUMN).alias("arrival_delay_sum_s"),
        )
    )


def _read_merge_candidates(
    store: TransactionalTable, incoming_df: DataFrame
) -> DataFrame:
    """Read stored rows sharing a scheduled date with ``incoming_df``, even if a delay moved them to another partition."""
    return store.read_dated(
        [day for (day,) in incoming_df.select("scheduled_date").distinct().collect()]
    )


def append_new_flights(
    flight_payloads: DataFrame, weather_payloads: DataFrame, destination: Destination
) -> FlightStore:
    """Append the latest report of each flight that is not yet in the store. Existing rows are never updated.

    Previously ingested payloads are skipped, so an expired flight is not appended again.
    """
    store = open_store(flight_payloads.sparkSession, destination.store)
    new_payloads = store.receipts.not_taken_in(flight_payloads)
    staging_context = _stage_incoming_rows(
        new_payloads, weather_payloads, destination, "append", reports.latest_reports
    )
    with staging_context as (incoming_df, responses), cached(incoming_df):
        existing_keys = (
            _read_merge_candidates(store, incoming_df).select(*FLIGHT_KEY).distinct()
        )
        store.append(
            incoming_df.join(existing_keys, list(FLIGHT_KEY), "left_anti"),
            store.receipts.note(responses, "append"),
        )
    return store


def upsert_flight_status(
    flight_payloads: DataFrame, weather_payloads: DataFrame, destination: Destination
) -> FlightStore:
    """Upsert each reported flight, keeping only the latest of its reports and stored rows. Ties go to the report.

    Previously ingested reports are ignored, since they are either already stored or were deliberately removed.
    The exception is a report that an append skipped because its flight already existed: it may still replace that row.

    Conflict resolution reads only the store's key columns, and only the winning reports are enriched with weather.
    Date partitions that lose a row are rewritten in the same commit as the new rows, so a flight that moves to another
    date leaves no stale row. Streams reading the store receive both the new rows and the rows they supersede.
    """
    store = open_store(flight_payloads.sparkSession, destination.store)
    row_key, is_stored, is_duplicated = (
        struct(*ROW_KEY),
        col("is_stored"),
        col("rows") > 1,
    )
    cache_stack = ExitStack()
    stored_df = matched_df = winners_df = None

    def select_winning_reports(reports_df: DataFrame) -> DataFrame:
        nonlocal stored_df, matched_df, winners_df
        latest_df = cache_stack.enter_context(
            cached(reports.latest_reports(reports_df))
        )
        incoming_df = reports_to_store_rows(latest_df)
        stored_df = _read_merge_candidates(store, incoming_df)
        matched_df, winners_df = _resolve_upsert_conflicts(
            stored_df,
            store.receipts.mark(
                incoming_df.withColumn("fetched_at", col("inserted_at"))
            ),
        )
        # The latest reports are already partitioned by the flight key, so this join does not shuffle them.
        return latest_df.join(
            winners_df.filter(~is_stored), list(FLIGHT_KEY), "left_semi"
        )

    def select_winner_keys(df: DataFrame) -> DataFrame:
        return df.select(row_key.alias("winner"))

    staging_context = _stage_incoming_rows(
        flight_payloads, weather_payloads, destination, "upsert", select_winning_reports
    )
    with cache_stack, staging_context as (inserts_df, responses):
        deletes_df = matched_df.join(
            select_winner_keys(winners_df.filter(is_stored & ~is_duplicated)),
            row_key == col("winner"),
            "left_anti",
        )
        if not winners_df.filter(is_duplicated).isEmpty():
            # Duplicates of a row are indistinguishable, so delete all of them and reinsert one.
            duplicates_df = stored_df.join(
                select_winner_keys(winners_df.filter(is_duplicated)),
                row_key == col("winner"),
                "left_semi",
            )
            inserts_df = store.completed(inserts_df).unionByName(
                duplicates_df.dropDuplicates(list(ROW_KEY))
            )
        store.update(
            inserts_df,
            checkpoint(deletes_df),
            ROW_KEY,
            store.receipts.note(responses, "upsert"),
        )
    return store


def _resolve_upsert_conflicts(
    stored_df: DataFrame, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows matching incoming flights, and each flight's winner with ``is_stored`` and ``rows`` count."""
    # A row without a payload id ranks below a report, and a stored report ranks above its incoming duplicate.
    candidate_columns = [*FLIGHT_KEY, "inserted_at", *ROW_KEY, "departure_date"]
    order_columns = ["inserted_at", *ROW_KEY, "is_stored"]
    matched_df = stored_df.select(*candidate_columns).join(
        incoming_df.select(*FLIGHT_KEY), list(FLIGHT_KEY), "left_semi"
    )
    matched_df = checkpoint(
        matched_df.groupBy(*candidate_columns).agg(count("*").alias("rows"))
    )
    seen_by_append = col("taken_by").eqNullSafe("append")
    eligible_df = incoming_df.filter(isnull("taken_by") | seen_by_append).select(
        *candidate_columns, "taken_by"
    )
    candidates_df = matched_df.unionByName(
        eligible_df, allowMissingColumns=True
    ).withColumn("is_stored", isnotnull("rows"))
    winners_df = get_latest_per_key(
        candidates_df, FLIGHT_KEY, order_columns, is_gone=bool_and(seen_by_append)
    ).filter(~col("is_gone"))
    return matched_df, checkpoint(
        winners_df.select(*FLIGHT_KEY, *ROW_KEY, "is_stored", "rows")
    )


def load_flights(flights: DataFrame, store_path: str) -> FlightStore:
    """Append flights with the ``stored_flights`` schema to a store, skipping any that it contains or once contained.

    Flights are keyed by departure date and id, so reloading a table does not restore rows that were compacted,
    expired or superseded by a report. For flights that came from the status feed, the source payloads are marked as
    ingested.
    """
    store = open_store(flights.sparkSession, store_path)
    new_flights = store.receipts.not_loaded(flights_to_store_rows(flights))
    store.append_missing(
        new_flights,
        [*ROW_KEY, "departure_date"],
        store.receipts.note_loaded(new_flights),
    )
    return store


def import_documents(
    spark: SparkSession, export_path: str, destination: Destination
) -> FlightStore:
    """Load a JSON Lines export of flight documents into a store. A document's id becomes its ``record_id``."""
    with cached(
        parse_documents(
            read_landing_zone(spark, export_path, schemas.FLIGHT_DOCUMENTS)
        ).distinct()
    ) as documents:
        rejected_df = documents.filter(~col("is_object")).select(
            col("record_id").alias("document_id"),
            lit("no_object").alias("reject_reason"),
            "rejected_text",
        )
        destination.rejects(spark, "documents").append_missing(
            rejected_df, ["document_id"]
        )
        return load_flights(documents.filter("is_object"), destination.store)


def load_airports(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    code_column: str = "iata",
    name_column: str = "airport_name",
) -> TransactionalTable:
    """Overwrite the airport dimension table with the CSV records that have an airport code."""
    table = TransactionalTable(spark, table_path)
    table.replace(
        clean_airports(read_airports_csv(spark, csv_path, code_column, name_column))
    )
    return table
