"""Point-in-time forecast inputs for flights that have not landed, and their actual outcomes.

To avoid data leakage, a forecast may only use data fetched at or before its report. Departure and arrival weather
therefore come from the latest valid response *as of the report's fetch time*, and later revisions are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
)

from gatewind.operators import weather
from gatewind.operators.enrichment import join_nearest_weather
from gatewind.operators.ordered import forward_fill
from gatewind.operators.relational import (
    broadcast_if_small,
    left_join_skewed,
    estimated_size_bytes,
)
from gatewind.operators.reports import REPORT_ORDER, latest_reports
from gatewind.schemas import (
    AIRPORT_DAY_KEY,
    FLIGHT_KEY,
    ROUTE_KEY,
    SIDES,
    STORED_DELAY_COLUMN,
)
from gatewind.session import checkpoint

_AS_OF_KEY = (*AIRPORT_DAY_KEY, "fetched_at")


def filter_pending(reports: DataFrame) -> DataFrame:
    """Return reports with no actual local arrival time. Duplicates are kept."""
    return reports.filter(isnull("arrival_lateness_s"))


def join_weather_as_of(reports: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Add ``<side>_weather`` and ``<side>_weather_payload_id`` for each side, as of the report's ``fetched_at``.

    The hour is chosen as in ``enrich``, among the responses fetched at or before that time. Only responses available
    to at least one report are parsed, and only those that were the latest for some report are exploded into hours.
    """
    df = reports.withColumn("requested_day", col("departure_time_local").cast("date"))
    as_of_keys = checkpoint(
        df.withColumn("airport", explode(array(*ROUTE_KEY)))
        .select(*_AS_OF_KEY)
        .distinct()
    )
    valid_responses = checkpoint(
        weather.parse_valid_responses(
            _filter_fetched_as_of(weather_payloads, as_of_keys)
        )
    )
    latest_payloads = checkpoint(_get_latest_payload_as_of(as_of_keys, valid_responses))
    hourly_weather = weather.explode_hours(
        valid_responses.join(
            latest_payloads.select("payload_id").distinct(), "payload_id", "left_semi"
        )
    )
    for side in SIDES:
        airport_col = f"{side}_airport"
        payload_id_col = f"{side}_weather_payload_id"
        local_time = col(f"{side}_time_local")
        side_payloads = latest_payloads.withColumnsRenamed(
            {"airport": airport_col, "payload_id": payload_id_col}
        )
        df = left_join_skewed(df, side_payloads, [airport_col, *_AS_OF_KEY[1:]])
        day = col("requested_day")
        output_col = f"{side}_weather"
        df = join_nearest_weather(
            df,
            hourly_weather,
            col(payload_id_col),
            day,
            local_time,
            output_col,
            series="payload_id",
        )
    return df.drop("requested_day")


def _filter_fetched_as_of(payloads: DataFrame, as_of_keys: DataFrame) -> DataFrame:
    """Return payloads fetched at or before the latest as-of time of their airport-day. Other days are not read."""
    cutoffs = as_of_keys.groupBy(*AIRPORT_DAY_KEY).agg(
        F.max("fetched_at").alias("last_moment")
    )
    size_bytes, days = cutoffs.agg(
        estimated_size_bytes("airport"), collect_set("requested_day")
    ).first()
    candidates = payloads.filter(col("requested_day").isin(days)).join(
        broadcast_if_small(cutoffs, size_bytes), list(AIRPORT_DAY_KEY)
    )
    return candidates.filter(col("fetched_at") <= col("last_moment"))


def _get_latest_payload_as_of(
    as_of_keys: DataFrame, valid_responses: DataFrame
) -> DataFrame:
    """Return the ``payload_id`` of the latest response for each as-of key, omitting keys that have none.

    The as-of join is a union followed by a forward fill, with fetches sorted first on ties. Its cost grows with the
    sum of the input sizes rather than their product.
    """
    fetches = (
        valid_responses.groupBy(*_AS_OF_KEY)
        .agg(F.max("payload_id").alias("payload_id"))
        .withColumn("asks", lit(False))
    )
    timeline = fetches.unionByName(
        as_of_keys.withColumn("asks", lit(True)), allowMissingColumns=True
    )
    filled = forward_fill(
        timeline.dropna(subset=list(_AS_OF_KEY)),
        AIRPORT_DAY_KEY,
        ["fetched_at", "asks"],
        "payload_id",
    )
    return filled.filter(col("asks") & isnotnull("payload_id")).select(
        *_AS_OF_KEY, "payload_id"
    )


def join_actuals(
    df: DataFrame, reports: DataFrame, label_col: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Add ``actual_s``, the label from the flight's latest report with an actual arrival, or null if there is none."""
    landed = reports.filter(isnotnull("arrival_lateness_s"))
    actuals = latest_reports(
        landed.select(*FLIGHT_KEY, *REPORT_ORDER, col(label_col).alias("actual_s"))
    )
    return left_join_skewed(df, actuals.select(*FLIGHT_KEY, "actual_s"), FLIGHT_KEY)
