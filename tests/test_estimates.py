"""Tests that sketches, samples and the train/test split stay within their error bounds."""

import math

import numpy as np
import pytest

from gatewind.models.features import is_test_flight
from gatewind.operators import scatter
from gatewind.queries import analysis, dashboard, features, plain_sql, store
from gatewind.queries.inputs import read_history
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(plain_sql.expand_subqueries(query)).fetchall()


def assert_rank_within_error(
    values: list[float], estimate: float, quantile: float, relative_error: float
) -> None:
    assert (
        sum(value < estimate for value in values)
        <= (quantile + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - relative_error) * len(values) - 1
    )


def test_approximate_quartiles(spark, tables):
    values_by_column = dict(
        run_exact_query(
            tables,
            "SELECT column_name, list(value) FROM {{overview_values}} GROUP BY ALL",
        )
    )
    rows = dashboard.describe_flights_approx(spark, tables).collect()
    assert sorted(row.column_name for row in rows) == sorted(values_by_column)
    for row in rows:
        values = [
            value for value in values_by_column[row.column_name] if value is not None
        ]
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for estimate, quantile in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert_rank_within_error(values, estimate, quantile, 0.001)


def test_approximate_delay_quantiles(spark, tables):
    query = """SELECT arrival_airport, list(delay_min) FROM {{history}}
                   WHERE arrival_airport IS NOT NULL AND delay_min IS NOT NULL GROUP BY ALL"""
    delays_by_airport = dict(run_exact_query(tables, query))
    rows = analysis.airport_delay_quantiles_approx(spark, tables).collect()
    assert {row.arrival_airport: row.flights for row in rows} == {
        code: len(values) for code, values in delays_by_airport.items()
    }
    for row in rows:
        for estimate, quantile in [
            (row.p50_min, 0.5),
            (row.p90_min, 0.9),
            (row.p99_min, 0.99),
        ]:
            assert_rank_within_error(
                delays_by_airport[row.arrival_airport], estimate, quantile, 0.002
            )


def test_approximate_distinct_flight_counts(spark, tables):
    query = """
        SELECT departure_airport, period, count(*),
            count(DISTINCT (flight_number, arrival_airport, scheduled_departure_local))
        FROM (SELECT *, unnest([strftime(departure_time_local, '%Y-%m'), 'all']) AS period
              FROM {{flights_with_minutes}})
        WHERE flight_number || departure_airport || arrival_airport || scheduled_departure_local IS NOT NULL
        GROUP BY ALL"""
    expected = sorted(run_exact_query(tables, query))
    estimates = sorted(store.distinct_flights_approx(spark, tables).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in expected], rel=0.03, abs=2
    )


def test_sample_has_exact_size_and_matches_population_distribution(spark, tables):
    points_pdf = (
        connect_duckdb(tables)
        .sql(plain_sql.load_sql("weather_delay_points"))
        .to_arrow_table()
        .to_pandas()
    )
    sample_pdf = dashboard.sample_weather_points(spark, tables).toArrow().to_pandas()
    assert len(sample_pdf.drop_duplicates().merge(points_pdf)) == len(sample_pdf)
    for series_key, population in points_pdf.groupby(["side", "measure"]):
        sample = sample_pdf.groupby(["side", "measure"]).get_group(series_key)
        assert (len(sample), set(sample.series_points)) == (
            min(2000, len(population)),
            {len(population)},
        )
        for column in ("reading", "delay_min", "record_id"):
            sorted_values = [np.sort(pdf[column]) for pdf in (population, sample)]
            ecdfs = [
                np.searchsorted(values, population[column], "right") / len(values)
                for values in sorted_values
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.06


def test_split_holds_out_about_20_percent_per_airport_and_per_day(spark, medium_tables):
    split_pdf = (
        features.split_train_test(spark, medium_tables).toPandas().assign(everything=0)
    )
    for key in ("everything", "departure_airport", "departure_date"):
        for _, is_test in split_pdf.groupby(key).is_test:
            assert abs(is_test.sum() - 0.2 * len(is_test)) <= 1 + 2 * math.sqrt(
                len(is_test)
            )


def test_sample_and_split_are_independent_of_partitioning(spark, small_tables):
    flights_df = read_history(spark, small_tables)
    for transform in (
        lambda df: scatter.sample_points(df, 50),
        lambda df: df.select("record_id", is_test_flight()),
    ):
        assert_same_rows(transform(flights_df), transform(flights_df.repartition(5)))
