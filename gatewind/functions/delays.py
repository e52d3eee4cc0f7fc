"""Column expressions for computing and formatting delays and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, bround, concat, floor, lit, lpad, pmod, when

from gatewind.functions.numbers import finite

# A flight is considered delayed if it is at least 15 minutes late.
DELAY_THRESHOLD_SECONDS = 900


def departure_delay_seconds() -> Column:
    """Return the departure delay in seconds (positive when late). The stored duration has the opposite sign."""
    return 0.0 - finite("departure_delay_duration")


def mean_minutes(seconds: Column | str) -> Column:
    """Aggregate seconds to a mean in minutes. Whole seconds sum exactly, so the result is independent of row order."""
    return avg(seconds) / 60


def rounded_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded half-to-even to two decimal places."""
    return bround(seconds / 60, 2)


def hours_and_minutes(seconds: Column) -> Column:
    """Format seconds as ``HH:MM``, flooring both parts: 8700 becomes ``02:25`` and -600 becomes ``-1:50``."""
    total_minutes = floor(seconds / 60)
    hours = floor(total_minutes / 60)
    hour_padding = when(hours.between(0, 9), "0").otherwise("")
    padded_minutes = lpad(pmod(total_minutes, lit(60)).cast("string"), 2, "0")
    return concat(hour_padding, hours.cast("string"), lit(":"), padded_minutes)


def non_negative(prediction: Column) -> Column:
    """Clamp negative predictions to 0, preserving nulls."""
    return when(prediction < 0, 0.0).otherwise(prediction)


def classify_prediction(predicted: Column, actual: Column) -> Column:
    """Classify a prediction as ``over``, ``under`` or ``equal`` relative to the actual value; null if either is null."""
    return (
        when(predicted > actual, "over")
        .when(predicted < actual, "under")
        .when(predicted == actual, "equal")
    )
