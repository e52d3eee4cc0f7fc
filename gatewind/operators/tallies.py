"""Delay metrics that can be updated incrementally, batch by batch.

Each metric has a function that turns flights into partial aggregates, one that merges partial aggregates, and one
that computes the final values. Merging is associative and commutative, so batch boundaries and late-arriving rows
do not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    trunc,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from gatewind.functions.delays import DELAY_THRESHOLD_SECONDS, departure_delay_seconds
from gatewind.functions.numbers import finite
from gatewind.functions.times import MICROS_PER_SECOND, utc_date, utc_hour
from gatewind.operators.relational import semi_join
from gatewind.schemas import STORED_DELAY_COLUMN

DISRUPTION_THRESHOLD_SECONDS = 1800
EPISODE_GAP_SECONDS = 3600

# Time buckets (``stretch``) are as wide as the episode gap, so an airport's disruptions in one bucket share an episode.
BUCKET_KEY = ("departure_airport", "stretch")


def _aggregate_delays(
    flights: DataFrame, sign: Column, *period_columns: str, **extra_columns: Column
) -> DataFrame:
    delay = finite(STORED_DELAY_COLUMN)
    sign = sign.cast("bigint")
    return flights.dropna(subset=["departure_airport", *period_columns]).select(
        "departure_airport",
        *period_columns,
        sign.alias("flights"),
        when(departure_delay_seconds() >= DELAY_THRESHOLD_SECONDS, sign)
        .otherwise(0)
        .alias("late_departures"),
        when(delay.isNotNull(), sign).otherwise(0).alias("delays"),
        (sign * delay).alias("delay_sum_s"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def aggregate_daily_delays(flights: DataFrame) -> DataFrame:
    """Return partial delay aggregates per origin and local ``departure_date``, with ``month`` and maximum delay."""
    date = col("departure_time_local").cast("date")
    with_date = flights.withColumns(
        {"departure_date": date, "month": trunc(date, "month")}
    )
    return _aggregate_delays(
        with_date,
        lit(1),
        "departure_date",
        "month",
        delay_max_s=finite(STORED_DELAY_COLUMN),
    )


def aggregate_hourly_delays(changes: DataFrame) -> DataFrame:
    """Return partial delay aggregates per origin and UTC ``hour_start``, with ``day``, weighted by ``sign``."""
    departure = col("departure_time_utc")
    with_hour = changes.withColumns(
        {"hour_start": utc_hour(departure), "day": utc_date(departure)}
    )
    return _aggregate_delays(with_hour, col("sign"), "hour_start", "day")


def combine_delay_tallies(tallies: DataFrame) -> DataFrame:
    """Merge daily or hourly partial aggregates into one row per origin and period."""
    agg_funcs = dict.fromkeys(
        ["flights", "late_departures", "delays", "delay_sum_s"], F.sum
    ) | {"delay_max_s": F.max}
    keys = [name for name in tallies.columns if name not in agg_funcs]
    return tallies.groupBy(*keys).agg(
        *[
            agg_funcs[name](name).alias(name)
            for name in tallies.columns
            if name in agg_funcs
        ]
    )


def compute_delay_metrics(tallies: DataFrame) -> DataFrame:
    """Return the merged aggregates that have flights, with the mean and, if tracked, maximum delay in minutes."""
    metrics = {"mean_delay_min": try_divide("delay_sum_s", "delays") / 60}
    if "delay_max_s" in tallies.columns:
        metrics["max_delay_min"] = col("delay_max_s") / 60
    return (
        tallies.filter(col("flights") > 0)
        .withColumns(metrics)
        .drop("month", "day", "delay_sum_s", "delay_max_s")
    )


def count_disruptions(changes: DataFrame) -> DataFrame:
    """Return partial counts of severely delayed departures, with their UTC ``day``. ``sign`` -1 retracts a flight."""
    return (
        changes.dropna(subset=["departure_airport", "departure_time_utc"])
        .filter(departure_delay_seconds() >= DISRUPTION_THRESHOLD_SECONDS)
        .select(
            "departure_airport",
            "departure_time_utc",
            (departure_delay_seconds() / 60).alias("lateness_min"),
            col("sign").cast("bigint").alias("flights"),
            utc_date(col("departure_time_utc")).alias("day"),
        )
    )


def combine_disruptions(counts: DataFrame) -> DataFrame:
    """Sum the counts per origin, departure time and delay, dropping those that net to zero."""
    summed = counts.groupBy(*counts.drop("flights").columns).agg(
        F.sum("flights").alias("flights")
    )
    return summed.filter(col("flights") != 0)


def combine_signed(rows: DataFrame) -> DataFrame:
    """Sum ``sign`` for each distinct row, dropping rows that net to zero."""
    return (
        rows.groupBy(*rows.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )


def _time_bucket(time_column: str) -> Column:
    return floor(unix_seconds(time_column) / EPISODE_GAP_SECONDS)


def add_time_bucket(counts: DataFrame) -> DataFrame:
    """Add each disruption's time bucket as the ``stretch`` column."""
    return counts.withColumn("stretch", _time_bucket("departure_time_utc"))


def _explode_time_buckets(episodes: DataFrame, margin: int = 0) -> DataFrame:
    first_bucket = _time_bucket("first_departure_utc") - margin
    last_bucket = _time_bucket("last_departure_utc") + margin
    return episodes.withColumn("stretch", explode(sequence(first_bucket, last_bucket)))


def find_affected_episodes(signed_episodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current episodes a changed disruption may affect: same airport, same or adjacent time bucket."""
    airports = changes.select("departure_airport").distinct()
    current_episodes = combine_signed(
        semi_join(signed_episodes, airports, "departure_airport")
    )
    affected = _explode_time_buckets(current_episodes, margin=1).join(
        add_time_bucket(changes).select(*BUCKET_KEY).distinct(), list(BUCKET_KEY)
    )
    return affected.select(*current_episodes.columns).distinct()


def get_affected_buckets(episodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct time buckets covered by the episodes and changed disruptions, each with its UTC ``day``."""
    buckets = (
        _explode_time_buckets(episodes)
        .select(*BUCKET_KEY)
        .union(add_time_bucket(changes).select(*BUCKET_KEY))
        .distinct()
    )
    return buckets.withColumn(
        "day", utc_date(timestamp_seconds(col("stretch") * EPISODE_GAP_SECONDS))
    )


def sessionize_disruptions(counts: DataFrame) -> DataFrame:
    """Group disruptions into episodes in which consecutive departures are at most ``EPISODE_GAP_SECONDS`` apart."""
    episode_bounds = {
        f"{bound}_departure_utc": col("departure_time_utc")
        for bound in ("first", "last")
    }
    net_counts = combine_disruptions(counts).filter(col("flights") > 0)
    return _merge_episodes(
        net_counts.withColumns(episode_bounds).withColumnRenamed(
            "lateness_min", "worst_lateness_min"
        )
    )


def _merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge an airport's episodes that overlap or are at most ``EPISODE_GAP_SECONDS`` apart.

    Episodes that start in the same time bucket always belong together and are pre-aggregated map-side. The window
    that merges the rest therefore sees at most one row per airport and hour, however busy the airport is.
    """
    gap_micros = EPISODE_GAP_SECONDS * MICROS_PER_SECOND
    start_micros = unix_micros("first_departure_utc")
    end_micros = unix_micros("last_departure_utc")
    aggregations = [
        F.min("first_departure_utc").alias("first_departure_utc"),
        F.max("last_departure_utc").alias("last_departure_utc"),
        F.sum("flights").alias("flights"),
        F.max("worst_lateness_min").alias("worst_lateness_min"),
    ]
    airport_window = Window.partitionBy("departure_airport").orderBy(
        "first_departure_utc"
    )
    micros_since_previous = start_micros - F.max(end_micros).over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.groupBy(
            "departure_airport",
            (start_micros - pmod(start_micros, lit(gap_micros))).alias("stretch"),
        )
        .agg(*aggregations)
        .withColumn("starts_anew", micros_since_previous > gap_micros)
        .withColumn("episode_no", count_if("starts_anew").over(airport_window))
        .groupBy("departure_airport", "episode_no")
        .agg(*aggregations)
        .drop("episode_no")
    )
