"""Bootstrap a live flight store: backfill, run maintenance, catch up with daily batches, then start streaming.

Each maintenance step writes a new table and leaves its source unchanged, so there is always a store to roll back to.
Each table inherits the ingest receipts of its source. A payload is therefore ingested only by the first job that
covers it, and rows removed by compaction or expiry are never re-ingested.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatewind.operators.coverage import request_day
from gatewind.plans import ingest, maintenance
from gatewind.plans.ingest import Destination
from gatewind.schemas import FLIGHT_PAYLOADS, WEATHER_PAYLOADS
from gatewind.sources.landing import read_landing_zone, stream_landing_zone
from gatewind.sources.store import FlightStore, open_store
from gatewind.streaming.flights import ingest_flights
from gatewind.streaming.runner import Schedule
from gatewind.streaming.weather import maintain_hourly_weather


@dataclass(frozen=True)
class Stores:
    """Paths of the four successive flight tables, ending with the production table, and of the supporting directories.

    ``hours`` is the hourly weather table, and ``progress`` holds the checkpoints of the two streams.
    """

    backfilled: str
    compacted: str
    unexpired: str
    live: str
    quarantine: str
    hours: str
    progress: str

    @classmethod
    def below(cls, base_dir: str) -> "Stores":
        """Build each path as a subdirectory of ``base_dir`` named after its field."""
        return cls(**{name: f"{base_dir}/{name}" for name in cls.__annotations__})


@dataclass(frozen=True)
class Launch:
    """The backfill's request-day range, the expiry cutoff for departures, and the end date of the daily ingest.

    The daily ingest commits the request days before ``daily_until``. The stream ingests everything else.
    """

    first_day: date
    last_day: date
    expired_until: datetime
    daily_until: date


def go_live(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    airports: DataFrame,
    config: Launch,
    paths: Stores,
    files_per_batch: int | None = None,
) -> FlightStore:
    """Run any incomplete steps, process the landing zone backlog, and return the live store.

    Call it again with the same arguments to resume after an interruption or to ingest newly landed payloads.
    """
    if not open_store(spark, paths.live).version:
        _bootstrap_stores(
            spark, flight_landing, weather_landing, airports, config, paths
        )
    live_target = Destination(paths.live, paths.quarantine)
    flight_payloads = read_landing_zone(spark, flight_landing, FLIGHT_PAYLOADS)
    daily_payloads = flight_payloads.filter(
        request_day(flight_payloads) < config.daily_until
    )
    ingest.ingest_daily(
        daily_payloads,
        read_landing_zone(spark, weather_landing, WEATHER_PAYLOADS),
        live_target,
    )

    weather_stream = stream_landing_zone(spark, weather_landing, WEATHER_PAYLOADS)
    flight_stream = stream_landing_zone(
        spark, flight_landing, FLIGHT_PAYLOADS, files_per_batch
    )
    stream_configs = {
        name: Schedule(f"{paths.progress}/{name}") for name in ("weather", "flights")
    }
    maintain_hourly_weather(
        weather_stream,
        paths.hours,
        live_target.rejects_path("weather"),
        stream_configs["weather"],
    ).awaitTermination()
    ingest_flights(
        flight_stream, paths.hours, live_target, stream_configs["flights"]
    ).awaitTermination()
    return open_store(spark, paths.live)


def _bootstrap_stores(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    airports: DataFrame,
    config: Launch,
    paths: Stores,
) -> None:
    """Backfill, compact, expire and add actual delays. Each table takes one commit, so an existing table is complete."""
    if not open_store(spark, paths.compacted).version:
        destination = Destination(paths.backfilled, paths.quarantine)
        date_range = config.first_day, config.last_day
        backfilled_store = ingest.backfill(
            spark, flight_landing, weather_landing, airports, *date_range, destination
        )
        maintenance.compact_store(backfilled_store.read(), paths.compacted)
    if not open_store(spark, paths.unexpired).version:
        compacted_df = open_store(spark, paths.compacted).read()
        maintenance.expire_flights(
            compacted_df, config.expired_until, timedelta(0), paths.unexpired
        )
    maintenance.recover_true_lateness(
        open_store(spark, paths.unexpired).read(), paths.live
    )
