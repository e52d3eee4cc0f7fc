"""Match scoring service requests to actual flight outcomes.

A request has no date, so it is matched to the flight with the same number, route and weekday that departs nearest
to the time the request was received. As in the weather join, each flight is assigned the time interval in which it
is the nearest match. Intervals do not overlap, so a plain left join suffices and requests need no deduplication.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
)

from gatewind.functions.numbers import finite
from gatewind.functions.times import MICROS_PER_SECOND
from gatewind.operators import evaluation
from gatewind.schemas import ROUTE_KEY, STORED_DELAY_COLUMN

_MATCH_KEY = ("flight_number", *ROUTE_KEY, "departure_day_of_week")
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _day_bucket(micros: Column) -> Column:
    return floor(micros / _MICROS_PER_DAY)


def _build_match_intervals(
    flights: DataFrame, tolerance_micros: int, label_col: str
) -> DataFrame:
    """Build each landed flight's match intervals, with one row per weekday convention and overlapping day bucket."""
    departure_micros = col("at")
    record_id = col("flight.record_id")
    weekday = F.weekday("departure_time_local")
    deduplicated = (
        flights.filter(finite(STORED_DELAY_COLUMN) != 0)
        .withColumn("departure_day_of_week", explode(array(weekday, weekday + 1)))
        .groupBy(*_MATCH_KEY, unix_micros("departure_time_utc").alias("at"))
        .agg(
            F.max(struct("record_id", finite(label_col).alias("actual_s"))).alias(
                "flight"
            )
        )
    )
    window = Window.partitionBy(*_MATCH_KEY).orderBy("at")
    tiebreak_offset = (lead(record_id).over(window) > record_id).cast("bigint")
    with_midpoints = deduplicated.withColumn(
        "halfway",
        shiftright(
            departure_micros + lead(departure_micros).over(window) - tiebreak_offset, 1
        ),
    )
    intervals = with_midpoints.select(
        struct(*_MATCH_KEY).alias("span_key"),
        greatest(
            lag("halfway").over(window) + 1, departure_micros - tolerance_micros
        ).alias("span_start"),
        least("halfway", departure_micros + tolerance_micros).alias("span_end"),
        "flight",
    )
    return intervals.withColumn(
        "span_day",
        explode(sequence(_day_bucket(col("span_start")), _day_bucket(col("span_end")))),
    )


def join_nearest_flight(
    requests: DataFrame,
    flights: DataFrame,
    max_distance: timedelta,
    label_col: str = STORED_DELAY_COLUMN,
) -> DataFrame:
    """Add ``record_id`` and ``actual_s`` of the nearest landed flight within ``max_distance``, or nulls if none.

    The request's weekday may number Monday as 0 or 1. Ties are broken by the greatest ``record_id``.
    """
    tolerance_micros = max_distance // timedelta(microseconds=1)
    received_micros = unix_micros("received_at")
    bounds = requests.agg(
        F.min(received_micros) - tolerance_micros,
        F.max(received_micros) + tolerance_micros,
    ).first()
    start, end = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    candidates = flights.filter(
        col("departure_time_utc").between(start, end) & isnotnull("flight_number")
    )
    intervals = _build_match_intervals(candidates, tolerance_micros, label_col)
    join_condition = (
        (struct(*_MATCH_KEY) == col("span_key"))
        & (_day_bucket(received_micros) == col("span_day"))
        & received_micros.between(col("span_start"), col("span_end"))
    )
    return requests.join(intervals, join_condition, "left").select(
        *requests.columns, "flight.*"
    )


def compute_daily_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute request counts, ``matched`` counts and error metrics per model version and request date."""
    group_keys = ["model_version", "request_date"]
    metrics = (
        evaluation.pairs(outcomes).groupBy(*group_keys).agg(*evaluation.error_metrics())
    )
    request_counts = outcomes.groupBy(*group_keys).agg(count("*").alias("requests"))
    return request_counts.join(
        metrics.withColumnRenamed("pairs", "matched"), group_keys, "left"
    ).fillna({"matched": 0})
