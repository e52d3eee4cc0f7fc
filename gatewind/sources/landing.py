"""Landing zones: directories of JSON Lines files with one response, request or document per line.

Each line has an ID as its first field and the raw text in ``body``. Bodies remain strings until an operator parses
them, so a malformed body cannot corrupt the other fields.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, shiftrightunsigned, xxhash64

from gatewind.session import allow_duplicate_json_keys

_CORRUPT_RECORD_COLUMN = "torn_line"

# Spark's default formats would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def land(
    df: DataFrame, path: str, mode: Literal["append", "errorifexists"] = "append"
) -> None:
    """Write ``df`` to a landing zone as new JSON Lines files."""
    df.write.mode(mode).options(**_TIMESTAMP_FORMAT_OPTIONS).json(path)


def read_landing_zone(
    spark: SparkSession, path: str | list[str], schema: str
) -> DataFrame:
    """Read all records from one or more landing zones into a single DataFrame."""
    allow_duplicate_json_keys(spark)
    raw_df = spark.read.schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string").json(
        path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    return _preserve_corrupt_records(raw_df)


def stream_landing_zone(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing zone as a stream. Files must appear atomically, as they do when Spark writes them."""
    allow_duplicate_json_keys(spark)
    reader = spark.readStream.schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _preserve_corrupt_records(
        reader.json(path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    )


def _preserve_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Give corrupt records a negative surrogate ID and their raw line as the body, so they reach the quarantine."""
    id_column = raw_df.columns[0]
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    surrogate_id = -1 - shiftrightunsigned(xxhash64(corrupt_record, "body"), 1)
    filled_columns = {
        id_column: coalesce(id_column, surrogate_id),
        "body": coalesce("body", corrupt_record),
    }
    return raw_df.withColumns(filled_columns).drop(_CORRUPT_RECORD_COLUMN)
