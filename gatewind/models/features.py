"""The 22 features of the delay models, and labelled examples built from stored flights."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, lit, month, pmod, weekday, when, xxhash64

from gatewind.functions.numbers import finite
from gatewind.operators.flights import (
    weather_condition,
    has_numeric_inputs,
    weather_measure,
)
from gatewind.schemas import WEATHER_METRICS, SIDES, STORED_DELAY_COLUMN
from gatewind.sources.store import get_row_key, with_lateness

# Random seed for the train/test split and the forest, and the fraction of flights held out for testing.
SEED = 42
TEST_FRACTION = 0.2


@dataclass(frozen=True)
class Feature:
    """A model input: its column name, its field name in a scoring request, and its Spark type."""

    column: str
    field: str
    kind: str


# The 22 fields of a scoring request, in model input order.
CATEGORICAL_FEATURES = (
    Feature("departure_airport", "DepartureAirport", "string"),
    Feature("arrival_airport", "ArrivalAirport", "string"),
    Feature("departure_condition", "DepartureCondition", "string"),
    Feature("arrival_condition", "ArrivalCondition", "string"),
)
WEATHER_FEATURES = (
    Feature("departure_temp_c", "DepartureTempC", "double"),
    Feature("departure_humidity", "DepartureHumidity", "int"),
    Feature("departure_precip_mm", "DeparturePrecipMM", "double"),
    Feature("departure_wind_kph", "DepartureWindKPH", "double"),
    Feature("departure_vis_km", "DepartureVisKM", "double"),
    Feature("departure_gust_kph", "DepartureGustKPH", "double"),
    Feature("arrival_temp_c", "ArrivalTempC", "double"),
    Feature("arrival_humidity", "ArrivalHumidity", "int"),
    Feature("arrival_precip_mm", "ArrivalPrecipMM", "double"),
    Feature("arrival_wind_kph", "ArrivalWindKPH", "double"),
    Feature("arrival_vis_km", "ArrivalVisKM", "double"),
    Feature("arrival_gust_kph", "ArrivalGustKPH", "double"),
)
CALENDAR_FEATURES = (
    Feature("departure_hour", "DepartureHour", "int"),
    Feature("arrival_hour", "ArrivalHour", "int"),
    Feature("departure_day_of_week", "DepartureDayOfWeek", "int"),
    Feature("arrival_day_of_week", "ArrivalDayOfWeek", "int"),
    Feature("departure_month", "DepartureMonth", "int"),
    Feature("arrival_month", "ArrivalMonth", "int"),
)
NUMERIC = WEATHER_FEATURES + CALENDAR_FEATURES
FEATURES = CATEGORICAL_FEATURES + NUMERIC

# Only the linear model uses the flight number.
FLIGHT_NUMBER = Feature("flight_number", "FlightNumber", "string")


def add_features(flights: DataFrame, weekday_base: int = 0) -> DataFrame:
    """Add the 22 features to enriched flights. Missing and non-finite values are null.

    Models are trained with Monday = 0; ``weekday_base=1`` simulates callers that send 1-based weekdays.
    """
    features = {}
    for side in SIDES:
        local_time = col(f"{side}_time_local")
        features |= {
            f"{side}_{metric}": weather_measure(side, metric)
            for metric in WEATHER_METRICS
        }
        features |= {
            f"{side}_condition": weather_condition(side),
            f"{side}_hour": hour(local_time),
            f"{side}_day_of_week": weekday(local_time) + weekday_base,
            f"{side}_month": month(local_time),
        }
    return flights.withColumns(features)


def is_test_flight(seed: int = SEED, fraction: float = TEST_FRACTION) -> Column:
    """Flag a fraction of flights for testing by hashing ``record_id``, independently of partitioning and cluster."""
    return pmod(xxhash64(lit(seed), "record_id"), lit(1_000_000)) < round(
        fraction * 1_000_000
    )


def build_labelled_examples(
    flights: DataFrame, label: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Return each flight's key, features, ``label`` in seconds and ``is_test`` flag, deriving true lateness if needed.

    ``reject_reason`` is ``missing_label`` or ``missing_number`` for flights that cannot be used for training.
    """
    reject_reason = when(finite(label).isNull(), "missing_label").when(
        ~has_numeric_inputs(), "missing_number"
    )
    return add_features(with_lateness(flights)).select(
        *get_row_key(flights),
        "departure_time_local",
        *[feature.column for feature in (FLIGHT_NUMBER, *FEATURES)],
        finite(label).alias("label", metadata={"column": label}),
        is_test_flight().alias("is_test"),
        reject_reason.alias("reject_reason"),
    )


def label_of(examples: DataFrame) -> str:
    """Return the name of the source column that the examples were labelled with."""
    return examples.schema["label"].metadata["column"]


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Return the examples that are valid for training."""
    return examples.filter(col("reject_reason").isNull()).drop("reject_reason")
