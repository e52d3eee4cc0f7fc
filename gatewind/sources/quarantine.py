"""Quarantine tables for invalid responses and malformed flights, partitioned by UTC fetch date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatewind.functions.times import utc_date
from gatewind.sources.timed import TimeIndexedTable


def append_missing(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows that are not already quarantined. The duplicate check scans only the fetch times in ``df``."""
    deduplicated_df = df.withColumn(
        "fetched_date", utc_date(col("fetched_at"))
    ).dropDuplicates(list(keys))
    TimeIndexedTable(
        df.sparkSession, path, "fetched_date", "fetched_at", serial="payload_id"
    ).append_missing(deduplicated_df, keys)
