"""Check that every query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatewind.queries import plain_sql
from gatewind.queries.catalog import all_queries
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if name in plain_sql.names()
}


@pytest.fixture(scope="module")
def cluster_like(spark):
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(name, value)
    return session


def check(spark, name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(plain_sql.load_sql(name)).to_arrow_table()
    assert_same_rows(QUERIES_WITH_SQL[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_on_typical_edge_case_and_empty_tables(
    spark, cluster_like, name, small_tables, odd_tables, empty_tables
):
    with ThreadPoolExecutor() as pool:
        typical_future = pool.submit(check, spark, name, small_tables)
        edge_case_future = pool.submit(check, cluster_like, name, odd_tables)
        empty_future = pool.submit(check, spark, name, empty_tables)
    typical_future.result()
    edge_case_future.result()
    empty_future.result()
