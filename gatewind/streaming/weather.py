"""Streaming jobs for weather responses, which may be revised or arrive after the flights that need them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gatewind import schemas
from gatewind.operators import reports, weather
from gatewind.operators.enrichment import join_side_weather, get_lookup_airport_days
from gatewind.operators.relational import semi_join, get_latest_per_key
from gatewind.schemas import AIRPORT_DAY_KEY
from gatewind.session import cached
from gatewind.sources import quarantine
from gatewind.sources.committed import Batch, MergeOnReadTable
from gatewind.streaming.runner import Schedule, start_foreach_batch

_HOURLY_WEATHER_SCHEMA = f"""
    airport string, fetched_at timestamp, payload_id bigint, weather {schemas.WEATHER}, requested_day date"""
_MATCHES_SCHEMA = f"""
    payload_id bigint, flight_index int, departure_airport string, departure_time_local timestamp_ntz,
    weather_fetched_at timestamp, weather_payload_id bigint, weather {schemas.WEATHER}, departure_date date"""


def open_hourly_weather(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the hourly weather table. Its ``current`` rows come from the latest response for each airport-day."""
    return MergeOnReadTable(
        spark, path, "requested_day", _HOURLY_WEATHER_SCHEMA, weather.newest_hours
    )


def read_hourly_weather(path: str, airport_days: DataFrame) -> DataFrame:
    """Read the current hourly weather for the given airport-days."""
    table = open_hourly_weather(airport_days.sparkSession, path)
    keys = airport_days.select(*AIRPORT_DAY_KEY).distinct()
    return weather.newest_hours(
        semi_join(table.read(table.partitions_of(keys)), keys, *AIRPORT_DAY_KEY)
    )


def upsert_hourly_weather(
    payloads: DataFrame, hourly_weather_path: str, quarantine_path: str, batch: Batch
) -> None:
    """Quarantine a batch's invalid responses and upsert the rest, replacing airport-days fetched earlier."""
    with cached(weather.triage_payloads(payloads)) as classified:
        quarantine.append_missing(
            weather.get_rejected_payloads(classified), quarantine_path, ["payload_id"]
        )
        open_hourly_weather(payloads.sparkSession, hourly_weather_path).append(
            weather.get_current_hours(classified), batch
        )


def maintain_hourly_weather(
    payloads: DataFrame,
    hourly_weather_path: str,
    quarantine_path: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Keep the hourly weather table current as provisional readings are revised."""
    return start_foreach_batch(
        payloads,
        lambda batch_df, batch: upsert_hourly_weather(
            batch_df, hourly_weather_path, quarantine_path, batch
        ),
        schedule,
    )


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    return get_latest_per_key(
        matches, reports.REPORT_KEY, [f"weather_{name}" for name in weather.FETCH_ORDER]
    )


def open_matches(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Open the table of reports with their departure weather, written by ``match_departure_weather``."""
    return MergeOnReadTable(
        spark,
        f"{output}/matches",
        "departure_date",
        _MATCHES_SCHEMA,
        _get_latest_matches,
    )


def match_departure_weather(
    flight_payloads: DataFrame,
    weather_payloads: DataFrame,
    output: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Join each report to its departure weather, regardless of which arrives first, and apply weather revisions.

    A report is written immediately with the weather available so far. When a response becomes the latest for its
    airport-day, the reports departing on that airport-day are matched again; failed or stale responses affect none.
    Both inputs feed one query, so the two updates cannot race.
    """
    combined = flight_payloads.withColumn("is_weather", lit(False)).unionByName(
        weather_payloads.withColumn("is_weather", lit(True)), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            new_weather = batch_df.filter("is_weather")
            upsert_hourly_weather(
                new_weather, f"{output}/hours", f"{output}/quarantine/weather", batch
            )
            _update_matches(
                batch_df.filter(~col("is_weather")), new_weather, output, batch
            )

    return start_foreach_batch(combined, process_batch, schedule)


def _update_matches(
    flight_payloads: DataFrame, new_weather: DataFrame, output: str, batch: Batch
) -> None:
    matches = open_matches(flight_payloads.sparkSession, output)
    hourly_weather_path = f"{output}/hours"
    join_keys = ["departure_airport", "departure_date"]
    weather_col = col("weather")
    departure_columns = [*reports.REPORT_KEY, "departure_time_local", *join_keys]
    # New weather can only revise dates that already have reports.
    revisions = new_weather.filter(
        col("requested_day").cast("string").isin(sorted(matches.partitions))
    )
    with cached(reports.explode_payloads(flight_payloads)) as records:
        quarantine.append_missing(
            reports.get_rejected_records(records),
            f"{output}/quarantine/flights",
            reports.REPORT_KEY,
        )
        new_reports = reports.normalize_records(records).withColumn(
            join_keys[1], col("departure_time_local").cast("date")
        )
        lookup_days = get_lookup_airport_days(new_reports, ("departure", "departure"))
        # Read the hourly weather once, both to find the revised airport-days and for the join.
        with (
            cached(
                lookup_days.union(revisions.select(*AIRPORT_DAY_KEY)).distinct()
            ) as airport_days,
            cached(
                read_hourly_weather(hourly_weather_path, airport_days)
            ) as weather_df,
            cached(
                _get_updated_airport_days(weather_df, revisions).toDF(*join_keys)
            ) as revised_days,
        ):
            affected = semi_join(
                matches.read(matches.partitions_of(revised_days)),
                revised_days,
                *join_keys,
            )
            to_match = (
                new_reports.select(*departure_columns)
                .union(affected.select(*departure_columns))
                .distinct()
            )
            versioned_weather = weather_df.withColumn(
                "weather", weather_col.withField("fetch", struct(*weather.FETCH_ORDER))
            )
            matched = join_side_weather(
                to_match, versioned_weather, "departure", "departure", "weather"
            )
            fetch_columns = {
                f"weather_{name}": weather_col["fetch"][name]
                for name in weather.FETCH_ORDER
            }
            matches.append(
                matched.withColumns(
                    fetch_columns | {"weather": weather_col.dropFields("fetch")}
                ),
                batch,
            )


def _get_updated_airport_days(
    weather_df: DataFrame, new_weather: DataFrame
) -> DataFrame:
    """Return the airport-days whose current hourly weather comes from one of the new responses."""
    current = weather_df.select(*AIRPORT_DAY_KEY, "payload_id").distinct()
    return current.join(
        new_weather.select("payload_id"), "payload_id", "left_semi"
    ).select(*AIRPORT_DAY_KEY)
