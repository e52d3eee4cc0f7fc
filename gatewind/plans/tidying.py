"""In-place compaction and TTL expiry for a live flight store.

The ``maintenance`` jobs copy the entire store, which is too expensive to run nightly. These jobs rewrite only the
departure date partitions that have rows to delete, in one commit per job. The store keeps its path, schema and ingest
receipts, so ingestion can continue without reloading deleted rows. If another job commits concurrently, the later
commit fails without changing anything and can be retried.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatewind.functions.times import null_if_out_of_range
from gatewind.operators import upkeep
from gatewind.sources.committed import Batch
from gatewind.sources.store import FlightStore, open_store

_COMPACTED_VERSION_KEY = "compact at version"


def compact_in_place(spark: SparkSession, store_path: str) -> FlightStore:
    """Deduplicate the store, keeping the last stored row per flight and summing the ``copies`` column if present.

    The store records the version at which it was last free of duplicates. Any new duplicate shares its scheduled date
    with a row written after that version, so only those dates are scanned, and only their key columns are read.
    """
    store = open_store(spark, store_path)
    if (
        compacted_version := store.batches.get(_COMPACTED_VERSION_KEY, 0)
    ) == store.version:
        return store
    new_rows_df, _ = store.read_since(compacted_version)
    partitions = store.partitions_of(
        upkeep.find_dates_with_duplicates(
            _read_duplicate_candidates(store, new_rows_df)
        )
    )
    deduplicated_df = upkeep.deduplicate_flights(
        store.read(partitions), "copies" if "copies" in store.schema.names else None
    )
    store.replace(
        deduplicated_df, partitions, Batch(_COMPACTED_VERSION_KEY, store.version + 1)
    )
    return store


def _read_duplicate_candidates(store: FlightStore, df: DataFrame) -> DataFrame:
    """Read the stored rows for the scheduled dates in ``df``, or all rows if an extreme delay puts a date out of range."""
    scheduled_date = null_if_out_of_range(col("scheduled_departure_local")).cast("date")
    dates = [
        day
        for (day,) in df.dropna(subset="scheduled_date")
        .select(scheduled_date)
        .distinct()
        .collect()
    ]
    return store.read() if None in dates else store.read_dated(dates)


def expire_in_place(
    spark: SparkSession, store_path: str, now: datetime, time_to_live: timedelta
) -> FlightStore:
    """Delete the flights that have exceeded ``time_to_live`` as of ``now``.

    Parquet statistics prune most files: the scan skips files with no expired flights, and the rewrite skips files with
    only expired flights. A fully expired partition is simply removed from the store's list of directories.
    """
    store = open_store(spark, store_path)
    if partitions := store.partitions_of(
        store.read().filter(upkeep.is_expired(now, time_to_live))
    ):
        store.replace(
            upkeep.unexpired(store.read(partitions), now, time_to_live), partitions
        )
    return store


def compact_and_expire(
    spark: SparkSession, store_path: str, now: datetime, time_to_live: timedelta
) -> FlightStore:
    """Run compaction, then expiry. This order ensures a stale duplicate never outlives the row that superseded it."""
    compact_in_place(spark, store_path)
    return expire_in_place(spark, store_path, now, time_to_live)
