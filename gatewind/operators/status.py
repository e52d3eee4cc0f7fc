"""Derive the current status and the status history of flights from their reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gatewind.operators.ordered import add_range_slices
from gatewind.operators.relational import get_latest_per_key
from gatewind.operators.reports import REPORT_ORDER
from gatewind.schemas import FLIGHT_KEY, SIDES
from gatewind.session import cached

_SLICE_KEY = (*FLIGHT_KEY, "slice_no")


def flight_state(departure_column: str, arrival_column: str) -> Column:
    """Return ``landed``, ``departed`` or ``scheduled``. Each column is null until its side has an actual time."""
    return (
        when(col(arrival_column).isNotNull(), "landed")
        .when(col(departure_column).isNotNull(), "departed")
        .otherwise("scheduled")
    )


def build_board_entries(reports: DataFrame) -> DataFrame:
    """Convert each report into a status board entry."""
    delay_columns = [f"{side}_lateness_s" for side in SIDES]
    state = flight_state(*delay_columns).alias("state")
    return reports.select(
        *FLIGHT_KEY,
        *REPORT_ORDER,
        state,
        *delay_columns,
        lit(1).cast("bigint").alias("reports"),
    )


def combine_board(entries: DataFrame) -> DataFrame:
    """Keep the most recently fetched entry per flight and sum the report counts. The result can be merged again."""
    return get_latest_per_key(
        entries, FLIGHT_KEY, REPORT_ORDER, reports=F.sum("reports")
    )


def build_status_history(reports: DataFrame) -> DataFrame:
    """Return one row per version of a flight: a run of consecutive reports with the same actual local times.

    A flight's reports are never collected into a single task. Runs are detected within range slices of the
    reports, and runs that cross a slice boundary are merged afterwards.
    """
    actual_times = [
        when(col(f"{side}_lateness_s").isNotNull(), col(f"{side}_time_local")).alias(
            f"actual_{side}_local"
        )
        for side in SIDES
    ]
    with cached(
        reports.select(
            *FLIGHT_KEY, *REPORT_ORDER, struct(*actual_times).alias("status")
        )
    ) as statuses:
        sliced = add_range_slices(statuses, FLIGHT_KEY, REPORT_ORDER)
    slice_versions = _build_slice_versions(sliced)
    version_no = (
        (col("versions_before") + col("stretch_no")).cast("int").alias("version_no")
    )
    versions = (
        slice_versions.join(_compute_slice_offsets(slice_versions), list(_SLICE_KEY))
        .groupBy(*FLIGHT_KEY, version_no, "status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_slice_from"), "slice_no").alias(
                "valid_to"
            ),
            F.sum("reports").alias("reports"),
        )
    )
    state = flight_state(
        "status.actual_departure_local", "status.actual_arrival_local"
    ).alias("state")
    return versions.select(
        *FLIGHT_KEY,
        "version_no",
        "status.*",
        state,
        "valid_from",
        "valid_to",
        "reports",
    )


def _build_slice_versions(sliced: DataFrame) -> DataFrame:
    """Return the versions within each slice, numbered from 1 by ``stretch_no``. The last has a null ``valid_to``."""
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*REPORT_ORDER)
    has_changed = ~col("status").eqNullSafe(lag("status").over(slice_window))
    return (
        sliced.withColumn(
            "stretch_no",
            count_if(has_changed).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_SLICE_KEY, "stretch_no", "status")
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("reports"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*_SLICE_KEY).orderBy("stretch_no")
            ),
        )
    )


def _compute_slice_offsets(slice_versions: DataFrame) -> DataFrame:
    """For each slice, compute the number of versions that ended before its first one, and the next slice's start."""
    slice_bounds = slice_versions.groupBy(*_SLICE_KEY).agg(
        min_by("status", "stretch_no").alias("first_status"),
        max_by("status", "stretch_no").alias("last_status"),
        F.min("valid_from").alias("slice_from"),
        count("*").alias("stretches"),
    )
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("slice_no")
    continues_previous = (
        col("first_status")
        .eqNullSafe(lag("last_status").over(flight_window))
        .cast("int")
    )
    cumulative_versions = F.sum(col("stretches") - continues_previous).over(
        flight_window
    )
    return slice_bounds.select(
        *_SLICE_KEY,
        (cumulative_versions - col("stretches")).alias("versions_before"),
        lead("slice_from").over(flight_window).alias("next_slice_from"),
    )
