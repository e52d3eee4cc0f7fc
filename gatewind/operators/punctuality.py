"""Lateness (actual minus scheduled time) statistics by route and by weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from gatewind.functions.delays import (
    DELAY_THRESHOLD_SECONDS,
    departure_delay_seconds,
    mean_minutes,
)
from gatewind.functions.numbers import has_multiple_values
from gatewind.operators.enrichment import join_nearest_weather
from gatewind.operators.flights import weather_measure
from gatewind.operators.ordered import exact_quantile, add_running_totals
from gatewind.schemas import AIRPORT_DAY_KEY, ROUTE_KEY, SIDES, STORED_DELAY_COLUMN

SENSITIVITY_MEASURES = ("precip_mm", "gust_kph", "vis_km")


def summarize_by_route(reports: DataFrame) -> DataFrame:
    """Summarise arrival punctuality per route, with an exact 90th percentile. Expects one report per flight."""
    lateness = col("arrival_lateness_s")
    landed_count = col("landed")
    lateness_counts = reports.groupBy(*ROUTE_KEY, lateness).agg(
        count("*").alias("flights"), count(lateness).alias("landed")
    )
    on_time_count = F.sum(
        when(lateness < DELAY_THRESHOLD_SECONDS, landed_count).otherwise(0)
    )
    return (
        add_running_totals(
            lateness_counts, ROUTE_KEY, ["arrival_lateness_s"], ["landed"]
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("flights").alias("flights"),
            F.sum(landed_count).alias("landed"),
            try_divide(on_time_count, F.sum(landed_count)).alias("on_time_share"),
            (
                try_divide(F.sum(lateness * landed_count), F.sum(landed_count)) / 60
            ).alias("mean_lateness_min"),
            (exact_quantile("arrival_lateness_s", "landed", 0.9) / 60).alias(
                "p90_lateness_min"
            ),
        )
    )


def compare_label_to_lateness(reports: DataFrame) -> DataFrame:
    """Compute the mean stored arrival delay, mean true lateness and their correlation for landed flights per route.

    The stored delay mostly reflects block time and the time zone difference, and decreases as a flight departs later.
    Expects one report per flight.
    """
    lateness_col = "arrival_lateness_s"
    stddev_product = sqrt(var_pop(STORED_DELAY_COLUMN) * var_pop(lateness_col))
    correlation = try_divide(
        covar_pop(STORED_DELAY_COLUMN, lateness_col), stddev_product
    )
    return (
        reports.filter(col(lateness_col).isNotNull())
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("landed"),
            mean_minutes(STORED_DELAY_COLUMN).alias("mean_delay_min"),
            mean_minutes(lateness_col).alias("mean_lateness_min"),
            when(
                has_multiple_values(STORED_DELAY_COLUMN)
                & has_multiple_values(lateness_col),
                correlation,
            ).alias("correlation"),
        )
    )


def summarize_by_condition(reports: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Summarise lateness by side and the weather condition at that side's actual time. Expects one report per flight."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            *[
                col(f"{side}_{name}").alias(name)
                for name in ("airport", "time_local", "lateness_s")
            ],
        )
        for side in SIDES
    ]
    local_time = col("time_local")
    lateness = col("lateness_s")
    unpivoted = reports.select(inline(array(*side_structs))).filter(
        lateness.isNotNull()
    )
    return (
        join_nearest_weather(
            unpivoted,
            hourly_weather,
            col("airport"),
            local_time.cast("date"),
            local_time,
            "weather",
        )
        .filter(col("weather.time_local").isNotNull())
        .groupBy("side", "weather.condition_text")
        .agg(
            count("*").alias("flights"),
            count_if(lateness >= DELAY_THRESHOLD_SECONDS).alias("late_flights"),
            mean_minutes(lateness).alias("mean_lateness_min"),
        )
    )


def summarize_by_airport_day(
    flights: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Summarise weather and stored departures per airport-day. Both are aggregated to that grain before the join."""
    daily_weather = hourly_weather.groupBy(*AIRPORT_DAY_KEY).agg(
        count("*").cast("int").alias("hour_count"),
        F.sum("weather.precip_mm").alias("total_precip_mm"),
        F.max("weather.gust_kph").alias("max_gust_kph"),
        F.min("weather.vis_km").alias("min_vis_km"),
    )
    daily_departures = flights.groupBy(
        col("departure_airport").alias("airport"),
        col("departure_time_local").cast("date").alias("requested_day"),
    ).agg(
        count("*").alias("departures"),
        count_if(departure_delay_seconds() >= DELAY_THRESHOLD_SECONDS).alias(
            "late_departures"
        ),
        mean_minutes(departure_delay_seconds()).alias("mean_lateness_min"),
    )
    return daily_weather.join(daily_departures, list(AIRPORT_DAY_KEY), "left").fillna(
        0, ["departures", "late_departures"]
    )


def estimate_weather_sensitivity(
    flights: DataFrame, min_flights: int = 30, l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a per-airport ridge regression of departure lateness in minutes on precipitation, gusts and visibility.

    Each airport's flights are aggregated to means and covariances, and the three normal equations are solved with
    Cramer's rule, so solving costs the same for a hub as for any other airport. The intercept is not penalised.
    """
    features = SENSITIVITY_MEASURES
    observations = flights.select(
        "departure_airport",
        (departure_delay_seconds() / 60).alias("lateness"),
        *[weather_measure("departure", feature).alias(feature) for feature in features],
    ).dropna()

    def scatter_matrix_entry(x: str, y: str) -> Column:
        sum_of_products = when(
            has_multiple_values(x) & has_multiple_values(y),
            covar_pop(x, y) * count("*"),
        ).otherwise(0.0)
        return (sum_of_products + (l2_penalty if x == y else 0.0)).alias(f"{x}_by_{y}")

    moments = observations.groupBy("departure_airport").agg(
        count("*").alias("flights"),
        *[avg(name).alias(f"mean_{name}") for name in (*features, "lateness")],
        *[
            scatter_matrix_entry(x, y)
            for x in features
            for y in (*features, "lateness")
        ],
    )

    def determinant(columns: list[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [col(f"{row}_by_{column}") for column in columns] for row in features
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    coefficients = {
        f"per_{feature}": try_divide(
            determinant(["lateness" if name == feature else name for name in features]),
            determinant(list(features)),
        )
        for feature in features
    }
    intercept = col("mean_lateness") - sum(
        col(f"per_{name}") * col(f"mean_{name}") for name in features
    )
    return (
        moments.filter(col("flights") >= min_flights)
        .withColumns(coefficients)
        .select(
            "departure_airport",
            "flights",
            intercept.alias("intercept_min"),
            *coefficients,
        )
    )
