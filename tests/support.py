"""Helpers for comparing results and simulating job crashes."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gatewind.sources.committed import TransactionalTable
from gatewind.sources.tables import TABLE_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so that small inputs get the same plans as large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    flattened = table.flatten()
    sort_fields = sorted(
        flattened.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = flattened.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} against {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows against {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = rows.select(*columns or rows.columns)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def final_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(table_path: str) -> Iterator[None]:
    """Simulate a crash after a job has written its data files for this table but before it commits them."""
    original_commit = TransactionalTable.commit

    def commit_or_raise(table: TransactionalTable, *args, **kwargs) -> None:
        if table.path == table_path:
            raise Stopped
        original_commit(table, *args, **kwargs)

    with patch.object(TransactionalTable, "commit", commit_or_raise):
        yield
