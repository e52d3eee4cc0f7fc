"""Queries that load, maintain and inspect the flight store. Writes go to a working copy, never to the input."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from gatewind.operators import upkeep
from gatewind.operators.reports import REPORT_KEY
from gatewind.plans import ingest, maintenance, tidying
from gatewind.queries.inputs import read_flights, create_working_copy
from gatewind.schemas import FLIGHT_KEY, ROUTE_KEY, SIDES, STORED_DELAY_COLUMN
from gatewind.session import new_work_dir
from gatewind.sources.store import recover_time_columns
from gatewind.sources.tables import read_table

RETENTION_REFERENCE_TIME = datetime(2024, 9, 26, 23, tzinfo=UTC)
SUMMARY_BOUNDARIES = (
    datetime(2024, 9, 1, tzinfo=UTC),
    datetime(2024, 9, 27, tzinfo=UTC),
)


def append_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reported flights that are not yet in the store, and return the appended rows."""
    store = ingest.append_new_flights(
        read_table(spark, data_dir, "flight_payloads"),
        read_table(spark, data_dir, "weather_payloads"),
        create_working_copy(spark, data_dir),
    )
    weather_time_columns = [
        col(f"{side}_weather.time_local").alias(f"{side}_weather_time")
        for side in SIDES
    ]
    appended_df = store.read().filter(col("payload_id").isNotNull())
    return appended_df.select(
        *FLIGHT_KEY,
        *REPORT_KEY,
        "departure_time_local",
        STORED_DELAY_COLUMN,
        *weather_time_columns,
    )


def upsert_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert flight reports into the store, and return all rows with their origin (``store`` or ``feed``)."""
    store = ingest.upsert_flight_status(
        read_table(spark, data_dir, "flight_payloads"),
        read_table(spark, data_dir, "weather_payloads"),
        create_working_copy(spark, data_dir),
    )
    return store.read().select(
        when(col("payload_id").isNull(), "store").otherwise("feed").alias("origin"),
        coalesce("payload_id", "record_id").alias("origin_id"),
        coalesce("flight_index", lit(0)).alias("flight_index"),
        "flight_number",
        *ROUTE_KEY,
        "departure_time_local",
        "arrival_time_local",
        STORED_DELAY_COLUMN,
        col("departure_weather.condition_text").alias("departure_condition_text"),
    )


def compact_flight_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store to one row per flight, and return the retained rows with their copy counts."""
    compacted_df = maintenance.compact_store(
        read_flights(spark, data_dir), new_work_dir(spark, "compacted")
    )
    return compacted_df.select("record_id", *FLIGHT_KEY, "inserted_at", "copies")


def repair_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store with late-arriving weather, and return each departure or arrival that was missing it."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    return maintenance.repair_weather(
        read_flights(spark, data_dir), payloads, new_work_dir(spark, "repaired")
    )


def expire_flights(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RETENTION_REFERENCE_TIME,
    time_to_live: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Rewrite the store without flights past their TTL, and return the retained rows."""
    output_dir = new_work_dir(spark, "unexpired")
    retained_df = maintenance.expire_flights(
        read_flights(spark, data_dir), now, time_to_live, output_dir
    )
    return retained_df.select(
        "record_id", "flight_number", "departure_airport", "departure_time_utc"
    )


def compact_and_expire_flights(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RETENTION_REFERENCE_TIME,
    time_to_live: timedelta = timedelta(days=7),
) -> DataFrame:
    """Deduplicate and expire flights in place, rewriting only affected partitions, and return the retained rows."""
    store = tidying.compact_and_expire(
        spark, create_working_copy(spark, data_dir).store, now, time_to_live
    )
    return store.read().select(
        "record_id", *FLIGHT_KEY, "departure_time_utc", "departure_date"
    )


def recover_actual_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with scheduled times and actual delays derived from the stored durations, and return them."""
    recovered_df = maintenance.recover_true_lateness(
        read_flights(spark, data_dir), new_work_dir(spark, "recovered")
    )
    return recovered_df.select("record_id", *recover_time_columns())


def export_flight_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON documents (the inverse of the document import), and return the exported rows."""
    return maintenance.export_documents(
        read_flights(spark, data_dir), new_work_dir(spark, "export")
    )


def merge_daily_delay_summary(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = SUMMARY_BOUNDARIES,
) -> DataFrame:
    """Build the daily delay summary per airport incrementally from batches of stored flights, and return it."""
    summary_path = new_work_dir(spark, "daily-summary")
    summary = maintenance.merge_daily_summary_in_batches(
        read_flights(spark, data_dir), boundaries, summary_path
    )
    return summary.drop("late_departures")


def daily_summary_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the store, upsert the flight reports, and return the summary refreshed for the changed dates."""
    destination = create_working_copy(spark, data_dir)
    summary_path = new_work_dir(spark, "daily-summary")
    maintenance.update_daily_summary(spark, destination.store, summary_path)
    payloads = [
        read_table(spark, data_dir, f"{payload_type}_payloads")
        for payload_type in ("flight", "weather")
    ]
    ingest.upsert_flight_status(*payloads, destination)
    return maintenance.update_daily_summary(
        spark, destination.store, summary_path
    ).drop("late_departures")


def flight_store_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored flights per departure date that are missing data required by the charts and models."""
    return upkeep.compute_daily_quality(read_flights(spark, data_dir))


def distinct_flights_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with approximate distinct flights per airport and month, to measure duplicates from reruns."""
    return upkeep.estimate_distinct_flights(read_flights(spark, data_dir))
