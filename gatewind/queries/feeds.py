"""Queries over the raw flight and weather responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatewind.operators import enrichment, punctuality, reports, status, weather
from gatewind.operators.enrichment import Side
from gatewind.plans import audit
from gatewind.queries.inputs import BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY
from gatewind.schemas import AIRPORT_DAY_KEY, ROUTE_KEY, SIDES
from gatewind.session import checkpoint, new_work_dir
from gatewind.sources.tables import read_table


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_flight_reports(read_table(spark, data_dir, "flight_payloads"))


def _load_reports_and_hours(
    reports_df: DataFrame, data_dir: str, *lookups: tuple[Side, Side]
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint the reports to avoid reparsing, and return them with only the hourly weather that ``lookups`` need."""
    reports_df = checkpoint(reports_df)
    payloads = read_table(reports_df.sparkSession, data_dir, "weather_payloads")
    return reports_df, weather.parse_hours_for_airport_days(
        payloads, enrichment.get_lookup_airport_days(reports_df, *lookups)
    )


def validate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight record in the usable responses, with a rejection reason for malformed records."""
    quarantine_path = new_work_dir(spark, "malformed-flights")
    return audit.validate_flight_records(
        read_table(spark, data_dir, "flight_payloads"), quarantine_path
    )


def normalize_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per well-formed report, with effective times, stored delay values and true lateness."""
    return _read_reports(spark, data_dir).drop("fetched_at", "request_date")


def weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed hourly weather series for each airport-day, parsed from its latest usable response."""
    hourly_weather = weather.parse_hourly_weather(
        read_table(spark, data_dir, "weather_payloads")
    )
    return hourly_weather.select(
        *AIRPORT_DAY_KEY, *weather.flatten_weather_record("weather"), "payload_id"
    )


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to the nearest hourly weather at departure and arrival, both looked up on the departure date."""
    return enrichment.enrich(
        *_load_reports_and_hours(
            _read_reports(spark, data_dir), data_dir, *enrichment.DEPARTURE_DAY_LOOKUPS
        )
    ).select(
        *reports.REPORT_KEY,
        *ROUTE_KEY,
        "departure_time_local",
        "arrival_time_local",
        *weather.flatten_weather_record("departure_weather", "departure_"),
        *weather.flatten_weather_record("arrival_weather", "arrival_"),
    )


def arrival_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to the weather on its arrival date, and include the time gap a departure-date lookup would give."""
    lookups = [("arrival", date_side) for date_side in SIDES]
    return enrichment.compare_arrival_days(
        *_load_reports_and_hours(_read_reports(spark, data_dir), data_dir, *lookups)
    ).select(
        *reports.REPORT_KEY,
        "arrival_airport",
        "arrival_time_local",
        "other_day",
        *weather.flatten_weather_record("weather"),
        "gap_s",
        "departure_day_gap_s",
    )


def request_grid_coverage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """List every polled airport and day in a backfill range, flagging whether a usable response covers it."""
    payloads = read_table(spark, data_dir, "flight_payloads")
    airports = read_table(spark, data_dir, "polled_airports")
    return audit.plan_flight_requests(
        payloads, airports, first_day, last_day, new_work_dir(spark, "open-requests")
    )


def weather_fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each airport-day for which the reports need weather, flagging whether it has been fetched."""
    return audit.plan_weather_requests(
        read_table(spark, data_dir, "flight_payloads"),
        read_table(spark, data_dir, "weather_payloads"),
        new_work_dir(spark, "open-weather"),
    )


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each flight's actual times across polls, with one row per version."""
    return status.build_status_history(_read_reports(spark, data_dir))


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true arrival punctuality per route, using the latest report for each flight."""
    return punctuality.summarize_by_route(
        reports.latest_reports(_read_reports(spark, data_dir))
    )


def lateness_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate true departure and arrival lateness by weather condition, using the latest report for each flight."""
    latest_df = reports.latest_reports(_read_reports(spark, data_dir))
    return punctuality.summarize_by_condition(
        *_load_reports_and_hours(latest_df, data_dir, *enrichment.OWN_DAY_LOOKUPS)
    )


def stored_delay_against_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored delay used by charts and models with true lateness per route. The two are only weakly related."""
    return punctuality.compare_label_to_lateness(
        reports.latest_reports(_read_reports(spark, data_dir))
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport-day's final weather readings with the provisional ones used to enrich early flights."""
    return weather.compute_revisions(read_table(spark, data_dir, "weather_payloads"))
