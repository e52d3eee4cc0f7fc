"""Streaming aggregations over changes to stored flights.

A new flight is counted from the commit that stores it. When a report updates a flight, the old row is retracted from
the aggregates and the new one is added. Maintenance rewrites, such as compaction or expiry, do not affect aggregates.

Each aggregate table records the last store version it processed, so a stream can restart with a new checkpoint and
read only later commits. It rejects aggregates built from any other source, because a store rewritten into a new table
emits all its flights again. Plain Parquet files have no versions and only the checkpoint tracks what has been
processed, so a new checkpoint is rejected unless it has a new output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gatewind import schemas
from gatewind.functions.times import add_seconds, utc_date
from gatewind.operators import tallies
from gatewind.operators.relational import semi_join
from gatewind.session import cached
from gatewind.sources.committed import Batch, MergeOnReadTable, TransactionalTable
from gatewind.sources.files import HadoopDirectory
from gatewind.sources.store import FlightStore, open_store
from gatewind.streaming.runner import Schedule, start_foreach_batch

_HOURLY_SCHEMA = """
    departure_airport string, hour_start timestamp, flights bigint, late_departures bigint,
    delays bigint, delay_sum_s double, day date"""
_DISRUPTION_SCHEMA = """
    departure_airport string, departure_time_utc timestamp, lateness_min double, flights bigint, day date"""
_EPISODE_SCHEMA = """
    departure_airport string, first_departure_utc timestamp, last_departure_utc timestamp,
    flights bigint, worst_lateness_min double, sign bigint, day date"""


@dataclass(frozen=True)
class StoredFlightStream:
    """A stream of commits from a ``store`` or, if there is none, of flights from plain files in a ``folder``."""

    stream: DataFrame
    store: FlightStore | None = None
    folder: str | None = None

    def target(
        self, batch_df: DataFrame, batch: Batch, *tables: TransactionalTable
    ) -> Batch:
        """Return the batch id to advance the tables to. If an interrupted run left one ahead, the others catch up."""
        if not self.store:
            return self._batch_of_files(batch, tables)
        source_name = self.store.source_name
        versions = [version for (version,) in batch_df.collect()]
        if mismatched_paths := [
            table.path for table in tables if table.batches.keys() - {source_name}
        ]:
            raise ValueError(
                f"{mismatched_paths[0]} counts other flights than those of {self.store.path}; name a new output"
            )
        return Batch(
            source_name,
            max(versions + [table.batches.get(source_name, 0) for table in tables]),
        )

    def _batch_of_files(
        self, batch: Batch, tables: Sequence[TransactionalTable]
    ) -> Batch:
        """Return the batch id for a file source. Several folders can feed a table, each with a single checkpoint."""
        suffix = f" over {self.folder}"
        for table in tables:
            if any(
                name.endswith(suffix)
                for name in table.batches.keys() - {batch.source + suffix}
            ):
                raise ValueError(
                    f"{table.path} has counted {self.folder} under another checkpoint; name a new output"
                )
        return Batch(batch.source + suffix, batch.number)

    def changes(
        self, batch_df: DataFrame, target: Batch, table: TransactionalTable
    ) -> DataFrame:
        """Return the changed flights, each with a ``sign``, needed to advance ``table`` to ``target``."""
        if not self.store:
            return batch_df.withColumn("sign", lit(1))
        return self.store.read_changes(
            table.batches.get(target.source, 0), target.number
        )


def stream_stored_flights(
    spark: SparkSession,
    path: str,
    layout: Literal["store", "parquet"] = "store",
    files_per_batch: int | None = None,
) -> StoredFlightStream:
    """Stream from a flight store, or from a directory that receives stored flights as plain Parquet files.

    A store is read through its commit log, so uncommitted or merely rewritten rows are never counted. The store does
    not need to exist yet.
    """
    if layout == "store":
        store = open_store(spark, path)
        return StoredFlightStream(store.stream_commits(files_per_batch), store)
    if layout != "parquet":
        raise ValueError(f"the layout must be store or parquet, not {layout}")
    reader = spark.readStream.schema(schemas.STORED_FLIGHTS)
    reader = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
    return StoredFlightStream(
        reader.parquet(path), folder=HadoopDirectory(spark, path).uri
    )


def open_hourly_aggregates(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table written by ``keep_hourly_delays``."""
    return MergeOnReadTable(
        spark, path, "day", _HOURLY_SCHEMA, tallies.combine_delay_tallies
    )


def keep_hourly_delays(
    source: StoredFlightStream, table_path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain delay aggregates per departure airport and UTC hour."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = open_hourly_aggregates(batch_df.sparkSession, table_path)
        target = source.target(batch_df, batch, table)
        table.append(
            tallies.aggregate_hourly_delays(source.changes(batch_df, target, table)),
            target,
        )

    return start_foreach_batch(source.stream, process_batch, schedule)


def read_hourly_delays(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current metrics maintained by ``keep_hourly_delays``."""
    return tallies.compute_delay_metrics(
        open_hourly_aggregates(spark, table_path).current()
    )


def open_episodes(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Open the episodes table, partitioned by end date. A changed episode is retracted with ``sign`` -1."""
    return MergeOnReadTable(
        spark, f"{output}/episodes", "day", _EPISODE_SCHEMA, tallies.combine_signed
    )


def keep_disruption_episodes(
    source: StoredFlightStream, output: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain disruption episodes: sessions of closely spaced, severely delayed departures at an airport.

    A late-arriving row can extend or merge episodes and an update can split one, so the departures are stored too. Only
    episodes adjacent to a changed departure at the same airport are recomputed, from the departures on their own days,
    and only the delta is written.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        table = open_episodes(batch_df.sparkSession, output)
        counts = MergeOnReadTable(
            spark,
            f"{output}/departures",
            "day",
            _DISRUPTION_SCHEMA,
            tallies.combine_disruptions,
        )
        if table.holds(target := source.target(batch_df, batch, counts, table)):
            return
        with cached(
            tallies.count_disruptions(source.changes(batch_df, target, table))
        ) as changes:
            is_in_sync = counts.batches == table.batches
            counts.append(
                (
                    changes
                    if is_in_sync
                    else tallies.count_disruptions(
                        source.changes(batch_df, target, counts)
                    )
                ),
                target,
            )
            _update_episodes(table, counts, changes, target)

    return start_foreach_batch(source.stream, process_batch, schedule)


def _update_episodes(
    table: MergeOnReadTable, counts: MergeOnReadTable, changes: DataFrame, batch: Batch
) -> None:
    """Retract the episodes adjacent to changed departures and recompute them from the current counts."""
    lookback_start = add_seconds(
        col("departure_time_utc"), lit(-tallies.EPISODE_GAP_SECONDS)
    )
    if (
        first_day := changes.agg(
            F.min(utc_date(lookback_start)).cast("string")
        ).first()[0]
    ) is None:
        table.append(table.read(()), batch)
        return
    candidates = table.read({day for day in table.partitions if day >= first_day})
    with (
        cached(tallies.find_affected_episodes(candidates, changes)) as affected,
        cached(tallies.get_affected_buckets(affected, changes)) as buckets,
    ):
        departures = tallies.add_time_bucket(counts.read_near(buckets))
        rebuilt = tallies.sessionize_disruptions(
            semi_join(departures, buckets, *tallies.BUCKET_KEY).drop("stretch")
        )
        rebuilt = rebuilt.withColumns(
            {"sign": lit(1), "day": utc_date(col("last_departure_utc"))}
        )
        table.append(rebuilt.unionByName(affected.withColumn("sign", lit(-1))), batch)


def read_disruption_episodes(
    spark: SparkSession, output: str, min_flights: int = 2
) -> DataFrame:
    """Read the current episodes maintained by ``keep_disruption_episodes``, including those still open."""
    return (
        open_episodes(spark, output)
        .current()
        .filter(col("flights") >= min_flights)
        .drop("sign", "day")
    )
