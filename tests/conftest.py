"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gatewind.session import build_session
from tests import samples
from tests.support import CLUSTER_LIKE_SETTINGS

# This zone has a half-hour UTC offset and a DST gap from 02:00 to 03:00 on 2024-10-06, in the middle of the test data.
# It exposes any result that depends on the session time zone.
HALF_HOUR_OFFSET_TIME_ZONE = "Australia/Adelaide"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": HALF_HOUR_OFFSET_TIME_ZONE,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gatewind-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    configure(CLUSTER_LIKE_SETTINGS)


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
