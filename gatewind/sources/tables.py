"""Readers for Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from gatewind import schemas
from gatewind.session import allow_duplicate_json_keys
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.store import ROW_KEY, open_store

TABLE_SCHEMAS = {
    "stored_flights": schemas.STORED_FLIGHTS,
    "flight_payloads": schemas.FLIGHT_PAYLOADS,
    "weather_payloads": schemas.WEATHER_PAYLOADS,
    "flight_documents": schemas.FLIGHT_DOCUMENTS,
    "prediction_requests": schemas.PREDICTION_REQUESTS,
    "holdout_predictions": schemas.HOLDOUT_PREDICTIONS,
    "model_runs": schemas.MODEL_RUNS,
    "airports": schemas.AIRPORTS,
    "polled_airports": schemas.POLLED_AIRPORTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if "body" not in df.columns:
        return df
    allow_duplicate_json_keys(spark)
    return ensure_min_parallelism(df)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a transactional table written by this library, falling back to plain Parquet."""
    table = TransactionalTable(spark, path)
    if table.schema and {*ROW_KEY, "scheduled_date", "departure_date"} <= set(
        table.schema.names
    ):
        return open_store(spark, path).read()
    return table.read() if table.exists else spark.read.parquet(path)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. Larger scans are unchanged.

    The shuffle pays off before expensive per-row work, such as parsing bodies or scoring with a tree ensemble.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Repartition a filtered scan evenly before expensive per-row work.

    Flights are stored in time order, so a filter on a few days leaves data in only a few of the scan's partitions.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    )
