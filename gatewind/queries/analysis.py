"""Analytical queries beyond the dashboard: trends, weather effects and flight connections."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatewind.models import insights
from gatewind.operators import delay_summaries, network, punctuality, scatter
from gatewind.operators.weather import parse_hourly_weather
from gatewind.queries.inputs import HUB, read_airports, read_flights, read_history
from gatewind.sources.tables import read_table

JOURNEY_START = datetime(2024, 9, 27, tzinfo=UTC)


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weather measure's correlation with historical delay, and the trend line for its scatter chart."""
    return scatter.fit_trend_lines(read_history(spark, data_dir))


def weather_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each scatter series into bins of its weather measure."""
    return scatter.summarize_by_bin(read_history(spark, data_dir))


def worst_routes_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by mean delay for each origin airport."""
    return delay_summaries.rank_worst_routes(
        read_history(spark, data_dir), read_airports(spark, data_dir)
    )


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each airport's delays by local weekday and hour of departure."""
    return delay_summaries.summarize_by_weekday_and_hour(read_history(spark, data_dir))


def airport_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean delay per arrival airport, compared with the trailing seven days and the prior week."""
    return delay_summaries.compute_daily_trend(read_flights(spark, data_dir))


def airport_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of delay per arrival airport."""
    return delay_summaries.estimate_quantiles_by_arrival_airport(
        read_history(spark, data_dir)
    )


def airport_day_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather, departure count and departure lateness for each airport-day."""
    hourly_weather = parse_hourly_weather(
        read_table(spark, data_dir, "weather_payloads")
    )
    return punctuality.summarize_by_airport_day(
        read_flights(spark, data_dir), hourly_weather
    )


def airport_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain, gusts and poor visibility on departure lateness per airport, in minutes."""
    return punctuality.estimate_weather_sensitivity(read_history(spark, data_dir))


def airport_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate origin and destination effects on delay, which simple per-airport means confound."""
    return insights.estimate_airport_effects(read_history(spark, data_dir))


def connecting_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs from each polled airport to every reachable airport."""
    return network.find_fewest_legs(
        read_flights(spark, data_dir), read_table(spark, data_dir, "polled_airports")
    )


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    origin: str = HUB,
    start: datetime = JOURNEY_START,
    change_time: timedelta = timedelta(minutes=45),
) -> DataFrame:
    """Find the earliest possible arrival at each airport reachable from ``origin``, using actual flight times."""
    return network.find_earliest_arrivals(
        read_flights(spark, data_dir), origin, start, change_time
    )
