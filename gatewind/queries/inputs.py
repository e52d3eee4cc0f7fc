"""Input readers and default parameters shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatewind.operators.flights import filter_history, filter_recent
from gatewind.plans.ingest import Destination, load_flights
from gatewind.session import new_work_dir
from gatewind.sources.tables import read_table

HUB = "XQH"
SECOND_HUB = "XQN"

BACKFILL_FIRST_DAY = date(2024, 10, 3)
BACKFILL_LAST_DAY = date(2024, 10, 6)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored flights."""
    return read_table(spark, data_dir, "stored_flights")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored flights before the default cutoff."""
    return filter_history(read_flights(spark, data_dir))


def read_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored flights at or after the default cutoff."""
    return filter_recent(read_flights(spark, data_dir))


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport dimension table."""
    return read_table(spark, data_dir, "airports")


def create_working_copy(spark: SparkSession, data_dir: str) -> Destination:
    """Load the stored flights into a new partitioned store that jobs can safely modify."""
    work_dir = new_work_dir(spark, "working-copy")
    target = Destination(f"{work_dir}/store", f"{work_dir}/quarantine")
    load_flights(read_flights(spark, data_dir), target.store)
    return target
