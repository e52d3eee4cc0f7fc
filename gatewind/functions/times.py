"""Column expressions for local (wall-clock) and UTC timestamps, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_seconds,
    trunc,
    try_add,
    try_multiply,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(:\d\d)?"
_LENGTH_WITHOUT_SECONDS = len("2024-10-03T08:15Z")


def parse_local(text: Column, separator: str = "T") -> Column:
    """Read ``2024-10-03T08:15`` with optional seconds; null for any other form or an impossible date."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}{separator}{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_utc(text: Column) -> Column:
    """Read ``2024-10-03T08:15Z`` with optional seconds; null for any other form or an impossible date."""
    # Spark only accepts a time zone suffix when seconds are present.
    padded = replace(text, lit("Z"), lit(":00Z"))
    normalized = when(length(text) == _LENGTH_WITHOUT_SECONDS, padded).otherwise(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        normalized.try_cast("timestamp"),
    )


def format_local(time: Column) -> Column:
    """Format a local timestamp with second precision, in the format accepted by ``parse_local``."""
    return concat(time.cast("date").cast("string"), lit("T"), time_of_day(time))


def format_utc(time: Column) -> Column:
    """Format a timestamp in UTC with second precision, in the format accepted by ``parse_utc``."""
    return concat(
        format_local(add_seconds(timestamp_ntz_literal(_EPOCH), unix_seconds(time))),
        lit("Z"),
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, discarding any time zone."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp`` literal. Naive datetimes are interpreted as UTC."""
    return lit(value.replace(tzinfo=value.tzinfo or UTC).isoformat()).cast("timestamp")


def _exact_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds for two local timestamps, ignoring time zones and daylight saving time."""
    return _exact_seconds_between(start, end).cast("double")


def to_local_epoch_seconds(time: Column) -> Column:
    """Convert a local timestamp to seconds since 1970-01-01 00:00 local time."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), time)


def to_local_epoch_micros(time: Column) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01 00:00 local time."""
    return (
        _exact_seconds_between(timestamp_ntz_literal(_EPOCH), time) * MICROS_PER_SECOND
    ).cast("bigint")


def add_seconds(time: Column, seconds: Column) -> Column:
    """Add a finite number of seconds to a timestamp, returning null on overflow."""
    return try_add(time, try_multiply(expr("INTERVAL 1 SECOND"), seconds))


def null_if_out_of_range(time: Column) -> Column:
    """Replace local timestamps outside the years 1 to 9999 with null."""
    return when(
        time.between(
            timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
        ),
        time,
    )


def time_of_day(time: Column) -> Column:
    """Format the time component of a local timestamp as ``HH:mm:ss``."""
    # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
    return substring(substring_index(time.cast("string"), " ", -1), 1, 8)


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(3600)))


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / 86_400).cast("int"))


def utc_month(time: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(time), "month")
