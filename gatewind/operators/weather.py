"""Parse and deduplicate repeatedly fetched, revised weather responses into one hourly series per airport and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from gatewind.functions import bodies
from gatewind.functions.numbers import finite, whole
from gatewind.functions.times import parse_local
from gatewind.operators.relational import (
    semi_join,
    filter_without_pushdown,
    get_latest_per_key,
)
from gatewind.schemas import AIRPORT_DAY_KEY, WEATHER_METRICS
from gatewind.session import checkpoint

FETCH_ORDER = ("fetched_at", "payload_id")
UNKNOWN_CONDITION = "N/A"

# Only the first forecast day of a response is used.
_HOURS_PATH = ".forecast.forecastday[0].hour"
_HOUR_SCHEMA = """struct<
    time: string, temp_c: variant, humidity: variant, precip_mm: variant, wind_kph: variant,
    vis_km: variant, gust_kph: variant, condition: struct<text: variant, code: variant>>"""


def triage_payloads(payloads: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each response: ``torn_line``, ``failed``, ``empty``, ``bad_json``, ``no_hours`` or ``ok``.

    An ``ok`` response keeps its parsed ``document``; any other keeps its body as ``rejected_text``.
    """
    body, document = col("body"), col("document")
    # The first hour is nearly always valid, so checking it first short-circuits parsing the others.
    first_time = _parse_hour_time(
        bodies.extract_json_path(document, f"{_HOURS_PATH}[0].time", "string")
    )
    has_hours = first_time.isNotNull() | (hour_count() > 0)
    is_corrupt = isnull("airport") | isnull("requested_day")
    response_error = bodies.classify_response_error(
        is_corrupt, col("http_status"), body, document
    )
    is_ok = col("verdict") == "ok"
    return (
        payloads.withColumn("document", bodies.parse_json_body(body))
        .withColumn(
            "verdict",
            coalesce(response_error, when(has_hours, "ok").otherwise("no_hours")),
        )
        .select(
            *AIRPORT_DAY_KEY,
            *FETCH_ORDER,
            "verdict",
            when(is_ok, document).alias("document"),
            when(~is_ok, body).alias("rejected_text"),
        )
    )


def _parse_hour_time(text: Column) -> Column:
    return parse_local(text, separator=" ")


def hour_count() -> Column:
    """Count the distinct parseable times in a classified response's ``document``; null if there is no document."""
    time_strings = bodies.extract_json_path(
        col("document"), _HOURS_PATH, "array<struct<time: string>>"
    )["time"]
    return array_size(
        array_distinct(array_compact(transform(time_strings, _parse_hour_time)))
    )


def get_rejected_payloads(classified: DataFrame) -> DataFrame:
    """Return the invalid responses with their verdict and body."""
    rejected = filter_without_pushdown(classified, col("verdict") != "ok")
    return rejected.select(
        "payload_id", *AIRPORT_DAY_KEY, "fetched_at", "verdict", "rejected_text"
    )


def flag_current(classified: DataFrame) -> DataFrame:
    """Add ``is_current``: whether a response is the latest valid one for its airport and day."""
    valid = classified.filter(col("verdict") == "ok").select(
        *AIRPORT_DAY_KEY, *FETCH_ORDER
    )
    current = get_latest_per_key(valid, AIRPORT_DAY_KEY, FETCH_ORDER).select(
        "payload_id", lit(True).alias("is_current")
    )
    return classified.join(current, "payload_id", "left").fillna({"is_current": False})


def get_current_hours(classified: DataFrame) -> DataFrame:
    """Return the hours of the latest valid response per airport and day, each as a ``weather`` struct.

    Missing hours are never filled from older responses, whose readings are not converted at all.
    """
    return explode_hours(
        get_latest_per_key(_filter_valid(classified), AIRPORT_DAY_KEY, FETCH_ORDER)
    )


def _filter_valid(classified: DataFrame) -> DataFrame:
    return filter_without_pushdown(classified, col("verdict") == "ok").select(
        *AIRPORT_DAY_KEY, *FETCH_ORDER, "document"
    )


def parse_valid_responses(payloads: DataFrame) -> DataFrame:
    """Return the valid responses, each with its parsed ``document``."""
    return _filter_valid(triage_payloads(payloads))


def explode_hours(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per distinct parseable time. For duplicate times, keep the first entry."""
    passthrough_columns = responses.drop("document").columns
    times = col("times")
    first_occurrences = transform(
        times, lambda time, i: when(array_position(times, time) == i + 1, time)
    )
    condition_text = bodies.as_text(col("hour.condition.text"))
    readings = {
        **{
            measure: bodies.as_number(col(f"hour.{measure}"))
            for measure in WEATHER_METRICS
        },
        "condition_text": when(condition_text.isNull(), UNKNOWN_CONDITION).otherwise(
            condition_text
        ),
        "condition_code": bodies.as_number(col("hour.condition.code")),
    }
    return (
        responses.withColumn(
            "hours",
            bodies.extract_json_path(
                col("document"), _HOURS_PATH, f"array<{_HOUR_SCHEMA}>"
            ),
        )
        .withColumn("times", transform("hours.time", _parse_hour_time))
        .select(
            *passthrough_columns,
            inline(
                arrays_zip(
                    first_occurrences.alias("time_local"), col("hours").alias("hour")
                )
            ),
        )
        .filter(col("time_local").isNotNull())
        .withColumns(readings)
        .select(*passthrough_columns, build_weather_record().alias("weather"))
    )


def compute_revisions(payloads: DataFrame) -> DataFrame:
    """Compare the readings in the first and last valid responses of each airport-day fetched more than once.

    An hour counts as changed if any field differs, or if it appears in only one of the two responses.
    """
    fetch_order = struct(*FETCH_ORDER)
    first_and_last = array(
        min_by(struct(lit("first").alias("end"), "document"), fetch_order),
        max_by(struct(lit("last").alias("end"), "document"), fetch_order),
    )
    valid = parse_valid_responses(payloads)
    airport_days = valid.groupBy(*AIRPORT_DAY_KEY).agg(
        count("*").alias("fetches"), first_and_last.alias("ends")
    )
    first, last = col("first"), col("last")
    return (
        explode_hours(
            airport_days.filter(col("fetches") > 1).select(
                *AIRPORT_DAY_KEY, "fetches", inline("ends")
            )
        )
        .groupBy(*AIRPORT_DAY_KEY, "fetches", "weather.time_local")
        .agg(
            *[
                F.max(when(col("end") == version, col("weather"))).alias(version)
                for version in ("first", "last")
            ]
        )
        .groupBy(*AIRPORT_DAY_KEY, "fetches")
        .agg(
            count("*").alias("hours"),
            count_if(~first.eqNullSafe(last)).alias("changed_hours"),
            *[
                F.max(F.abs(last[name] - first[name])).alias(f"max_{name}_change")
                for name in ("temp_c", "precip_mm")
            ],
        )
    )


def parse_hourly_weather(payloads: DataFrame) -> DataFrame:
    """Parse the current hourly weather from a table of responses."""
    return get_current_hours(triage_payloads(payloads))


def parse_hours_for_airport_days(
    payloads: DataFrame, airport_days: DataFrame
) -> DataFrame:
    """Parse the current hours of the given airport-days. Other days are not read, and no other response is parsed."""
    join_keys = checkpoint(airport_days.select(*AIRPORT_DAY_KEY).dropna().distinct())
    days = [day for (day,) in join_keys.select("requested_day").distinct().collect()]
    return parse_hourly_weather(
        semi_join(
            payloads.filter(col("requested_day").isin(days)),
            join_keys,
            *AIRPORT_DAY_KEY,
        )
    )


def newest_hours(hours: DataFrame) -> DataFrame:
    """Deduplicate the current hours of a few batches, keeping one row per hour of each airport-day's latest response."""
    fetch_order = struct(*FETCH_ORDER)
    time = col("weather.time_local")
    latest_first = Window.partitionBy(*AIRPORT_DAY_KEY).orderBy(
        *map(desc, FETCH_ORDER), time
    )
    is_duplicate = time.eqNullSafe(lag(time).over(latest_first))
    is_latest = (fetch_order == F.first(fetch_order).over(latest_first)) & ~is_duplicate
    return (
        hours.withColumn("is_newest", is_latest).filter("is_newest").drop("is_newest")
    )


def build_weather_record(prefix: str = "") -> Column:
    """Nest the ``<prefix><field>`` columns into a weather struct. All numeric input columns must be doubles."""
    fields = {
        "time_local": col(f"{prefix}time_local"),
        "temp_c": finite(f"{prefix}temp_c"),
        "humidity": whole(col(f"{prefix}humidity")),
        "precip_mm": finite(f"{prefix}precip_mm"),
        "wind_kph": finite(f"{prefix}wind_kph"),
        "condition_text": col(f"{prefix}condition_text"),
        "condition_code": whole(col(f"{prefix}condition_code")),
        "vis_km": finite(f"{prefix}vis_km"),
        "gust_kph": finite(f"{prefix}gust_kph"),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def flatten_weather_record(struct_column: str, prefix: str = "") -> list[Column]:
    """Flatten the nine fields of a weather struct into columns, starting with ``<prefix>weather_time``."""
    time = col(f"{struct_column}.time_local").alias(f"{prefix}weather_time")
    field_names = [*WEATHER_METRICS, "condition_text", "condition_code"]
    return [
        time,
        *[
            col(f"{struct_column}.{name}").alias(f"{prefix}{name}")
            for name in field_names
        ],
    ]
