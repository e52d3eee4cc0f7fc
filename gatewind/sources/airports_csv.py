"""Reader and writer for the airport CSV file, whose row order breaks ties between duplicate codes or names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COORDINATE_COLUMNS = ("latitude", "longitude")


def read_airports_csv(
    spark: SparkSession,
    path: str,
    code_column: str = "iata",
    name_column: str = "airport_name",
) -> DataFrame:
    """Read the airport CSV file, adding each record's zero-based position as ``row_no``.

    Columns are matched by header. The code and name columns are renamed to ``iata`` and ``airport_name``.
    Coordinates are doubles and all other columns are strings. Empty fields are read as null.
    """
    raw_df = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)
    missing_columns = [
        name for name in (code_column, name_column) if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the column(s) {', '.join(missing_columns)}; its header has {raw_df.columns}"
        )
    if len(raw_df.inputFiles()) != 1:
        raise ValueError(f"{path} must be a single file, or its records have no order")
    schema = StructType(
        [
            StructField(
                name,
                DoubleType() if name.lower() in _COORDINATE_COLUMNS else StringType(),
            )
            for name in raw_df.columns
        ]
    )
    # A multiline CSV file is not splittable, so it is read as one partition and the IDs are consecutive from 0.
    return (
        spark.read.csv(path, schema=schema, multiLine=True, **_CSV_OPTIONS)
        .select(monotonically_increasing_id().alias("row_no"), "*")
        .withColumnsRenamed({code_column: "iata", name_column: "airport_name"})
    )


def write_airports_csv(airports: DataFrame, path: str) -> None:
    """Write the airport dimension to a new directory as one CSV file, sorted by ``row_no`` and omitting that column."""
    sorted_df = airports.repartition(1).sortWithinPartitions("row_no").drop("row_no")
    sorted_df.write.csv(path, quoteAll=True, **_CSV_OPTIONS)
