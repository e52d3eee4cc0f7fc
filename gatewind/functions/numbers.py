"""Numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    value = col(value) if isinstance(value, str) else value
    return when((value > -math.inf) & (value < math.inf), value)


def whole(value: Column) -> Column:
    """Cast a double to a 32-bit integer, returning null if it has a fractional part or overflows."""
    return when(value == rint(value), value.try_cast("int"))


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)
