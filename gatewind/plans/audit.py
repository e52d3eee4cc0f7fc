"""Audit jobs that find invalid payloads and missing requests in the landing zone without storing flights.

Each job parses its input once, checkpoints the result to the shared directory, writes the rows that need action, and
returns the full result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gatewind import schemas
from gatewind.operators import coverage, reports, weather
from gatewind.schemas import AIRPORT_DAY_KEY, ROUTE_KEY
from gatewind.session import checkpoint
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.landing import read_landing_zone
from gatewind.sources.quarantine import append_missing


def audit_flight_payloads(
    spark: SparkSession, landing_path: str, quarantine_path: str
) -> DataFrame:
    """Classify every flight payload in the landing zone and quarantine the invalid ones with their raw bodies."""
    is_rejected = col("verdict") != "ok"
    classified_df = reports.classify_payloads(
        read_landing_zone(spark, landing_path, schemas.FLIGHT_PAYLOADS)
    )
    columns = ["payload_id", "airport", "requested_at", "verdict", "flight_count"]
    rejected_text = when(is_rejected, col("body")).alias("rejected_text")
    audit_df = checkpoint(classified_df.select(*columns, "fetched_at", rejected_text))
    append_missing(
        audit_df.filter(is_rejected).drop("flight_count"),
        quarantine_path,
        ["payload_id"],
    )
    return audit_df.select(*columns)


def audit_weather_payloads(
    spark: SparkSession, landing_path: str, quarantine_path: str
) -> DataFrame:
    """Classify every weather payload in the landing zone, flag the current ones, and quarantine the invalid ones."""
    classified_df = weather.triage_payloads(
        read_landing_zone(spark, landing_path, schemas.WEATHER_PAYLOADS)
    )
    columns = ["payload_id", *AIRPORT_DAY_KEY, "verdict", "hour_count"]
    with_hour_count_df = classified_df.withColumn("hour_count", weather.hour_count())
    audit_df = checkpoint(
        with_hour_count_df.select(*columns, "fetched_at", "rejected_text")
    )
    append_missing(
        weather.get_rejected_payloads(audit_df), quarantine_path, ["payload_id"]
    )
    return weather.flag_current(audit_df).select(*columns, "is_current")


def validate_flight_records(payloads: DataFrame, quarantine_path: str) -> DataFrame:
    """Return every flight record in the valid payloads with its reject reason, and quarantine the malformed ones."""
    columns = [*reports.REPORT_KEY, "flight_number", *ROUTE_KEY, "reject_reason"]
    flights = reports.explode_payloads(payloads).filter(col("flight_index").isNotNull())
    validated_df = checkpoint(flights.select(*columns, "fetched_at", "rejected_text"))
    malformed_df = validated_df.filter(col("reject_reason").isNotNull())
    append_missing(malformed_df, quarantine_path, reports.REPORT_KEY)
    return validated_df.select(*columns)


def plan_flight_requests(
    payloads: DataFrame,
    airports: DataFrame,
    first_day: date,
    last_day: date,
    output_path: str,
) -> DataFrame:
    """Return the coverage of a backfill's airports and days, and write the requests that must be retried."""
    coverage_df = checkpoint(
        coverage.compute_grid_coverage(payloads, airports, first_day, last_day)
    )
    pending_requests = coverage_df.filter(col("state") != "covered").select(
        "airport", "request_day", "request_text", "state"
    )
    TransactionalTable(payloads.sparkSession, output_path).replace(pending_requests)
    return coverage_df


def plan_weather_requests(
    flight_payloads: DataFrame, weather_payloads: DataFrame, output_path: str
) -> DataFrame:
    """Return the airport-days of weather that the reported flights need, and write those still to be fetched."""
    manifest = checkpoint(
        coverage.build_weather_manifest(
            reports.parse_flight_reports(flight_payloads), weather_payloads
        )
    )
    TransactionalTable(manifest.sparkSession, output_path).replace(
        manifest.filter(~col("available")).drop("available")
    )
    return manifest
