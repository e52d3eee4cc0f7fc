"""Maintenance jobs for stored flights. Each writes a separate table and leaves its source unchanged.

When the input is a store's DataFrame, from ``read_path`` or returned by another of these jobs, the new store inherits
the source's ingest receipts and extra columns. Ingestion can then continue there without re-ingesting removed rows.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gatewind.functions.times import timestamp_literal
from gatewind.operators import tallies, upkeep
from gatewind.operators.documents import serialize_documents
from gatewind.operators.enrichment import (
    DEPARTURE_DAY_LOOKUPS,
    fill_missing_weather,
    is_any_weather_missing,
    get_lookup_airport_days,
)
from gatewind.operators.weather import (
    parse_hours_for_airport_days,
    flatten_weather_record,
)
from gatewind.schemas import FLIGHT_DOCUMENTS, SIDES
from gatewind.session import cached
from gatewind.sources.committed import Batch, TransactionalTable
from gatewind.sources.landing import land, read_landing_zone
from gatewind.sources.store import (
    flights_to_store_rows,
    open_store,
    recover_time_columns,
    overwrite_store,
)

# Batch numbers must be non-negative, so insert times are stored as offsets from the minimum 64-bit timestamp.
_BY_INSERT_TIME = "inserted until"
_FIRST_MICROS = -(1 << 63)


def compact_store(flights: DataFrame, target_path: str) -> DataFrame:
    """Deduplicate flights to the last stored row, with the row count in ``copies``, and return the new store."""
    return overwrite_store(
        upkeep.deduplicate_flights(flights_to_store_rows(flights)), flights, target_path
    )


def expire_flights(
    flights: DataFrame, now: datetime, time_to_live: timedelta, target_path: str
) -> DataFrame:
    """Write the flights still within ``time_to_live`` as of ``now``, and return the new store."""
    return overwrite_store(
        flights_to_store_rows(upkeep.unexpired(flights, now, time_to_live)),
        flights,
        target_path,
    )


def repair_weather(
    flights: DataFrame, weather_payloads: DataFrame, target_path: str
) -> DataFrame:
    """Write all flights with missing weather filled in, and return one row per departure or arrival that lacked it."""
    hourly_weather = parse_hours_for_airport_days(
        weather_payloads,
        get_lookup_airport_days(
            flights.filter(is_any_weather_missing()), *DEPARTURE_DAY_LOOKUPS
        ),
    )
    repaired_df = fill_missing_weather(flights_to_store_rows(flights), hourly_weather)
    side_structs = [
        struct(
            lit(side).alias("side"),
            *[col(f"{side}_{name}").alias(name) for name in ("repaired", "weather")],
        )
        for side in SIDES
    ]
    return (
        overwrite_store(repaired_df, flights, target_path)
        .select("record_id", inline(array(*side_structs)))
        .filter(col("repaired").isNotNull())
        .withColumn("weather", when(col("repaired"), col("weather")))
        .select("record_id", "side", "repaired", *flatten_weather_record("weather"))
    )


def recover_true_lateness(flights: DataFrame, target_path: str) -> DataFrame:
    """Write all flights with scheduled times, ``landed`` and actual departure and arrival delays. Return the new store."""
    return overwrite_store(
        flights_to_store_rows(flights).withColumns(recover_time_columns()),
        flights,
        target_path,
    )


def export_documents(flights: DataFrame, target_path: str) -> DataFrame:
    """Write the flights to a new directory as JSON Lines for a document store, and return the export."""
    land(serialize_documents(flights), target_path, mode="errorifexists")
    return read_landing_zone(flights.sparkSession, target_path, FLIGHT_DOCUMENTS)


def merge_daily_summary(
    new_flights: DataFrame, batch: Batch, summary_path: str
) -> DataFrame:
    """Merge one batch of flights into the daily delay summary, unless already merged, and return the summary.

    Only the month partitions affected by the batch are rewritten, and previously merged flights are not read.
    """
    summary = TransactionalTable(new_flights.sparkSession, summary_path, "month")
    summary.merge(
        tallies.aggregate_daily_delays(new_flights),
        tallies.combine_delay_tallies,
        batch,
    )
    return tallies.compute_delay_metrics(summary.read())


def merge_daily_summary_in_batches(
    flights: DataFrame, boundaries: Sequence[datetime], summary_path: str
) -> DataFrame:
    """Merge flights into the daily summary in batches, split by ``inserted_at`` at each of the ``boundaries``.

    The summary stores the latest merged insert time as a high watermark. A later run, with any boundaries, merges
    only flights inserted after it. For a store, whose rows can also change, use ``update_daily_summary``.
    """
    inserted_at = col("inserted_at")
    summary = TransactionalTable(flights.sparkSession, summary_path, "month")
    insert_time_columns = [
        *[
            when(inserted_at < timestamp_literal(boundary), inserted_at)
            for boundary in boundaries
        ],
        inserted_at,
    ]
    batch_ends = sorted(
        set(
            flights.agg(
                *[unix_micros(F.max(column)) for column in insert_time_columns]
            ).first()
        )
        - {None}
    )
    for end_micros in batch_ends:
        batch_df = flights.filter(inserted_at <= timestamp_micros(lit(end_micros)))
        if (watermark := summary.batches.get(_BY_INSERT_TIME)) is not None:
            batch_df = batch_df.filter(
                inserted_at > timestamp_micros(lit(watermark + _FIRST_MICROS))
            )
        batch = Batch(_BY_INSERT_TIME, end_micros - _FIRST_MICROS)
        summary.merge(
            tallies.aggregate_daily_delays(batch_df),
            tallies.combine_delay_tallies,
            batch,
        )
    if not summary.version:
        summary.merge(
            tallies.aggregate_daily_delays(flights.limit(0)),
            tallies.combine_delay_tallies,
        )
    return tallies.compute_delay_metrics(summary.read())


def update_daily_summary(
    spark: SparkSession, store_path: str, summary_path: str
) -> DataFrame:
    """Sync the daily delay summary with the store's current rows, whichever jobs changed them, and return it.

    Appended flights are merged incrementally without reading earlier ones. A maximum delay cannot be retracted, so
    dates rewritten by an upsert, compaction or expiry are recomputed. The summary tracks only the last processed store
    version, and raises ``ValueError`` if it was built from a different source.
    """
    store = open_store(spark, store_path)
    summary = TransactionalTable(spark, summary_path, "month")
    last_processed_version = summary.batches.get(store.source_name, 0)
    if (
        summary.batches.keys() - {store.source_name}
        or last_processed_version > store.version
    ):
        raise ValueError(
            f"{summary_path} summarises other flights than those of {store_path}"
        )
    if not summary.holds(batch := Batch(store.source_name, store.version)):
        flights, rewritten_dates = store.read_since(last_processed_version)
        with cached(
            tallies.combine_delay_tallies(tallies.aggregate_daily_delays(flights))
        ) as new_aggregates:
            months = summary.partitions_of(new_aggregates) | {
                f"{day[:-2]}01" for day in rewritten_dates
            }
            existing_aggregates = (
                summary.read(months) if summary.version else new_aggregates.limit(0)
            )
            retained_aggregates = existing_aggregates.filter(
                ~col("departure_date").cast("string").isin(sorted(rewritten_dates))
            )
            summary.replace(
                tallies.combine_delay_tallies(
                    retained_aggregates.unionByName(new_aggregates)
                ),
                months,
                batch,
            )
    return tallies.compute_delay_metrics(summary.read())
