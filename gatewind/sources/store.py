"""The flight store: enriched flights partitioned by local departure date, with nested departure and arrival weather.

Rows are identified by ``ROW_KEY``. A flight loaded from an external source has only its ``record_id``. A flight from
the status feed has a payload id and flight index; its ``record_id`` is a hash of the two and is not a unique key.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from gatewind import schemas
from gatewind.functions.delays import departure_delay_seconds
from gatewind.functions.numbers import finite
from gatewind.functions.times import add_seconds, seconds_between, null_if_out_of_range
from gatewind.sources.committed import (
    TransactionalTable,
    ConcurrentCommitError,
    StagedWrite,
)
from gatewind.sources.receipts import Receipts

FEED_SOURCE_TAG = "status_feed"

# Sorting by these columns gives ingestion order: externally loaded rows first, then reports in order of arrival.
ROW_KEY = ("payload_id", "flight_index", "record_id")

# Populated only for flights from the status feed; null for externally loaded flights.
_FEED_COLUMNS = {
    "payload_id": "bigint",
    "flight_index": "int",
    "request_date": "date",
    "loaded_by": "string",
}
_LATENESS_COLUMNS = ("departure_lateness_s", "arrival_lateness_s")

STORE_SCHEMA = f"""
    {schemas.STORED_FLIGHTS}, scheduled_departure_local timestamp_ntz, scheduled_date date,
    departure_lateness_s double, arrival_lateness_s double,
    {", ".join(f"{name} {dtype}" for name, dtype in _FEED_COLUMNS.items())}, departure_date date"""


class FlightStore(TransactionalTable):
    """A flight table with ingestion receipts. Columns added by maintenance are kept and populated for new rows too."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = STORE_SCHEMA
    ):
        super().__init__(
            spark, path, "departure_date", schema, noted_date="scheduled_date"
        )

    @classmethod
    def behind(cls, flights: DataFrame) -> "FlightStore | None":
        """Return the store that ``flights`` was read from, at the version read, or None for any other source."""
        lineage = (
            flights.schema["payload_id"].metadata
            if "payload_id" in flights.columns
            else {}
        )
        if (
            "store" not in lineage
            or (store := cls(flights.sparkSession, lineage["store"])).version
            < lineage["version"]
        ):
            return None
        store.rewind(lineage["version"])
        return store

    @property
    def receipts(self) -> Receipts:
        """The receipts for the responses and loaded flights that this store has ingested."""
        return Receipts(self)

    @property
    def source_name(self) -> str:
        """The batch source name under which an aggregate table records the last store version it processed."""
        return f"store {self._folder.uri}"

    def read_since(self, version: int) -> tuple[DataFrame, set[str]]:
        """Return the rows written since an earlier version, and the date partitions that were rewritten.

        A partition counts as rewritten if one of its folders was removed, and is returned in full. For other
        partitions, only the appended rows are returned.
        """
        previous = self._load(version).folders
        current = self._head.folders
        rewritten = {
            entry.partition
            for folder, entry in previous.items()
            if folder not in current
        }
        folders = [
            folder
            for folder, entry in current.items()
            if folder not in previous or entry.partition in rewritten
        ]
        return self._read_folders(folders), rewritten

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all. Column metadata records the store path and version for ``behind``."""
        return (
            super()
            .read(partitions)
            .withMetadata("payload_id", {"store": self.path, "version": self.version})
        )

    def completed(self, df: DataFrame) -> DataFrame:
        """Add any missing store columns, deriving them where possible and filling the rest with null."""
        missing_columns = [name for name in self.schema.names if name not in df.columns]
        derived = recover_time_columns() | {"copies": lit(1)} if missing_columns else {}
        return df.select(
            "*", *[derived.get(name, lit(None)).alias(name) for name in missing_columns]
        )

    def stage(self, df: DataFrame, tier: int = 0) -> StagedWrite:
        """Stage rows with any missing store columns added. They are invisible to readers until ``commit``."""
        return super().stage(self.completed(df) if self._declared else df, tier)


def open_store(spark: SparkSession, path: str) -> FlightStore:
    """Open the store at ``path``, which is empty until its first commit."""
    return FlightStore(spark, path)


def overwrite_store(df: DataFrame, source_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the store at ``path`` with ``df``, which derives from ``source_df`` and may have extra columns.

    If ``source_df`` was read from another store, that store's receipts are copied in the same commit; any other source
    is recorded as loaded. Either way, later jobs will not re-ingest rows that were filtered out. An in-place overwrite
    fails if the store has changed since it was read.
    """
    target = FlightStore(df.sparkSession, path, schema=None)
    source_store = FlightStore.behind(source_df)
    if source_store and source_store.source_name == target.source_name:
        if source_store.folders() != target.folders():
            raise ConcurrentCommitError(
                f"{path} has changed since it was read; run this job again"
            )
        receipts_batch = None
    elif source_store and source_store.receipts.exist:
        receipts_batch = target.receipts.take_over(source_store.receipts)
    else:
        receipts_batch = target.receipts.note_loaded(flights_to_store_rows(source_df))
    staged = target.stage(df)
    # Downstream streams must see a new store's rows as inserts; for an existing store they already have them.
    commit_args = (
        {"rewritten": staged, "replacing": target.folders()}
        if target.version
        else {"added": staged}
    )
    target.commit(**commit_args, batch=receipts_batch)
    return target.read()


def get_row_key(flights: DataFrame) -> list[str]:
    """Return the key columns: all of ``ROW_KEY`` for a store, or just ``record_id`` for plain stored flights."""
    return [name for name in ROW_KEY if name in flights.columns]


def scheduled_departure() -> Column:
    """Derive a stored flight's scheduled local departure from its effective departure time and delay."""
    return add_seconds(col("departure_time_local"), finite("departure_delay_duration"))


def recover_time_columns() -> dict[str, Column]:
    """Derive a stored flight's scheduled times, landed flag and actual lateness from its two duration columns.

    The stored arrival delay is the time from the effective departure to the scheduled arrival, and is exactly 0 until
    the flight has landed. Until then, the arrival time is the scheduled one and the arrival lateness is null.
    """
    duration = finite(schemas.STORED_DELAY_COLUMN)
    arrival = col("arrival_time_local")
    landed = duration != 0
    scheduled_arrival = null_if_out_of_range(
        add_seconds(col("departure_time_local"), duration)
    )
    return {
        "scheduled_departure_local": null_if_out_of_range(scheduled_departure()),
        "scheduled_arrival_local": when(landed, scheduled_arrival).when(
            ~landed, arrival
        ),
        "landed": landed,
        "departure_lateness_s": departure_delay_seconds(),
        "arrival_lateness_s": when(landed, seconds_between(scheduled_arrival, arrival)),
    }


def with_lateness(flights: DataFrame) -> DataFrame:
    """Add the departure and arrival lateness columns if they are missing."""
    derived = recover_time_columns()
    return flights.withColumns(
        {
            name: derived[name]
            for name in _LATENESS_COLUMNS
            if name not in flights.columns
        }
    )


def flights_to_store_rows(flights: DataFrame) -> DataFrame:
    """Convert flights from the ``stored_flights`` schema to the store schema."""
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _FEED_COLUMNS.items()
        if name not in flights.columns
    }
    scheduled = {"scheduled_departure_local": scheduled_departure()}
    return _with_date_columns(
        with_lateness(flights).withColumns(scheduled | null_columns)
    )


def reports_to_store_rows(enriched_reports: DataFrame) -> DataFrame:
    """Convert enriched reports to the store schema.

    ``inserted_at`` is the fetch time. Both it and ``record_id`` are deterministic across batch retries.
    """
    new_columns = {
        "record_id": xxhash64("payload_id", "flight_index"),
        "inserted_at": col("fetched_at"),
        "source_tag": lit(FEED_SOURCE_TAG),
    }
    return _with_date_columns(
        enriched_reports.withColumns(new_columns).drop("fetched_at")
    )


def _with_date_columns(df: DataFrame) -> DataFrame:
    """Add the partition date, and the scheduled date used to prune folders in flight key lookups."""
    return df.withColumns(
        {
            "scheduled_date": col("scheduled_departure_local").cast("date"),
            "departure_date": col("departure_time_local").cast("date"),
        }
    )
