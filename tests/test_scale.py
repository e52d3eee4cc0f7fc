"""Tests for the physical plan properties that the jobs need in order to scale on a large cluster."""

import random
import re
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, count, explode, raise_error, sequence, when

from gatewind.models.encoding import IndicatorEncoding
from gatewind.models.features import add_features
from gatewind.operators import (
    coverage,
    enrichment,
    evaluation,
    flights,
    network,
    ordered,
    reports,
    weather,
)
from gatewind.plans import ingest
from gatewind.queries import dashboard, features, feeds, models
from gatewind.schemas import FLIGHT_PAYLOADS
from gatewind.session import checkpoint
from gatewind.sources.landing import land, read_landing_zone
from tests.samples import (
    flight_payload,
    make_df,
    local,
    stored_flight,
    parse_utc,
    weather_payload,
    full_day_json,
)
from tests.support import final_plan, collect_sorted


@pytest.fixture
def copies(spark, configure, as_on_a_cluster):
    """Return many copies of one flight and lower the AQE thresholds so their shuffle partition counts as skewed."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    seed_df = make_df(
        spark,
        "stored_flights",
        [stored_flight(n, "2024-10-03T10:00") for n in range(8)],
    )
    first_id = col("record_id") * 2000
    return seed_df.withColumn("record_id", explode(sequence(first_id, first_id + 1999)))


def test_skewed_airport_hour_is_split_in_both_weather_joins(spark, copies):
    hourly_df = weather.parse_hourly_weather(
        make_df(spark, "weather_payloads", [weather_payload(1, full_day_json())])
    )
    assert final_plan(enrichment.enrich(copies, hourly_df)).count("skew=true") == 2


def test_skewed_route_is_split_in_route_mean_join(copies):
    assert "skew=true" in final_plan(
        evaluation.evaluate_route_mean_baseline(copies, copies)
    )


@pytest.mark.parametrize(
    ("query", "inputs"),
    [
        (feeds.enrich_flights, 2),
        (feeds.lateness_by_condition, 2),
        (features.unseen_request_categories, 1),
    ],
)
def test_each_body_is_parsed_once(spark, small_tables, as_on_a_cluster, query, inputs):
    with patch.object(
        feeds, "checkpoint", side_effect=feeds.checkpoint
    ) as checkpoint_spy:
        result = query(spark, small_tables)
    plan = "".join(
        map(
            final_plan,
            [result, *[call.args[0] for call in checkpoint_spy.call_args_list]],
        )
    )
    assert plan.count("parseJson") == inputs
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_weather_is_parsed_only_for_required_airport_days(
    spark, small_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(
        r"PushedFilters: \[In\(requested_day",
        final_plan(feeds.enrich_flights(spark, small_tables)),
    )
    keys = [("XQH", "2024-10-03"), ("XQN", "2024-10-03"), ("XQH", "2024-10-04")]
    payloads_df = checkpoint(
        make_df(
            spark,
            "weather_payloads",
            [weather_payload(1, full_day_json(), *key) for key in keys],
        )
    )
    is_required = (col("airport") == "XQH") & (
        col("requested_day") == date(2024, 10, 3)
    )
    fail_on_parse_df = payloads_df.withColumn(
        "body", when(is_required, col("body")).otherwise(raise_error("parsed"))
    )
    assert (
        weather.parse_hours_for_airport_days(
            fail_on_parse_df, payloads_df.filter(is_required)
        ).count()
        == 24
    )


def test_skewed_category_is_split_in_large_vocabulary_join(copies):
    features_df = add_features(copies)
    with patch("gatewind.operators.relational.SMALL_TABLE_BYTES", 0):
        assert (
            final_plan(IndicatorEncoding.fit(features_df).encode(features_df)).count(
                "skew=true"
            )
            == 4
        )


def test_parse_flight_reports_does_not_shuffle(spark, small_tables):
    payloads_df = spark.read.parquet(f"{small_tables}/flight_payloads.parquet")
    assert "Exchange" not in final_plan(reports.parse_flight_reports(payloads_df))


def test_dashboard_query_prunes_unused_columns_and_nested_fields(
    spark, small_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        final_plan(dashboard.delay_by_condition(spark, small_tables)),
    )
    assert "departure_weather:struct<condition_text:string>" in read_schema
    assert "flight_number" not in read_schema


def test_cutoff_filter_prunes_store_partitions(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    flights_df = make_df(
        spark,
        "stored_flights",
        [stored_flight(1), stored_flight(2, "2024-09-27T00:00")],
    )
    recent_df = flights.filter_recent(
        ingest.load_flights(flights_df, str(tmp_path)).read()
    )
    assert collect_sorted(recent_df, "record_id") == [(2,)]
    assert re.search(
        r"PartitionFilters: \[[^]]*departure_date#\d+ >= 2024-09-27",
        final_plan(recent_df),
    )


def test_backfill_prunes_landing_partitions_by_request_date(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    for payload_id, day in enumerate(["2024-10-02", "2024-10-03"]):
        payload = flight_payload(payload_id, [], requested_at=local(day))
        land(
            make_df(spark, "flight_payloads", [payload]),
            str(tmp_path / f"request_date={day}"),
        )
    airports_df = make_df(spark, "polled_airports", [{"airport": "XQH"}])
    day = date(2024, 10, 3)
    filtered_df = coverage.filter_payloads_to_grid(
        read_landing_zone(spark, str(tmp_path), FLIGHT_PAYLOADS), airports_df, day, day
    )
    assert collect_sorted(filtered_df, "payload_id") == [(1,)]
    assert re.search(
        r"PartitionFilters: \[[^]]*request_date#\d+ >= 2024-10-03",
        final_plan(filtered_df),
    )


def test_prediction_preview_limits_rows_per_run_before_shuffle(spark, small_tables):
    assert re.search(
        "WindowGroupLimit .* Partial",
        final_plan(models.prediction_preview(spark, small_tables)),
    )


def test_large_group_is_range_sliced_and_quantiles_stay_exact(spark, as_on_a_cluster):
    rng = random.Random(2)
    groups = {
        "hub": [rng.expovariate(1) for _ in range(2000)] * 2,
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [7.0],
    }
    df = make_df(
        spark,
        "key string, value double",
        [{"key": key, "value": v} for key in groups for v in groups[key]],
    )
    counts_df = df.groupBy("key", "value").count()
    slice_sizes_df = (
        ordered.add_range_slices(counts_df, ["key"], ["value"])
        .groupBy("slice_no")
        .agg(count("*").alias("size"))
    )
    assert max(collect_sorted(slice_sizes_df, "size")) < (500,)

    quantiles = [
        ordered.exact_quantile("value", "count", fraction) for fraction in (0.25, 0.9)
    ]
    actual = (
        ordered.add_running_totals(counts_df, ["key"], ["value"], ["count"])
        .groupBy("key")
        .agg(*quantiles)
        .collect()
    )
    for key, *values in actual:
        assert values == pytest.approx(np.quantile(groups[key], [0.25, 0.9]))


def test_graph_searches_traverse_long_paths_completely(spark):
    num_stops = 12
    rows = [
        stored_flight(
            n,
            f"2024-09-{n + 1:02}T10:00",
            departure_airport=f"S{n}",
            arrival_airport=f"S{(n + 1) % num_stops}",
        )
        for n in range(num_stops)
    ]
    flights_df = make_df(spark, "stored_flights", rows)
    legs_df = network.find_fewest_legs(
        flights_df, make_df(spark, "polled_airports", [{"airport": "S0"}])
    )
    assert collect_sorted(legs_df, "legs", "destination", "first_stop") == [
        (n, f"S{n}", "S1") for n in range(1, num_stops)
    ]

    def count_reachable(min_connection_time: timedelta) -> int:
        return network.find_earliest_arrivals(
            flights_df, "S0", parse_utc("2024-09-01T10:00"), min_connection_time
        ).count()

    assert (
        count_reachable(timedelta(hours=22)),
        count_reachable(timedelta(hours=22, microseconds=1)),
    ) == (num_stops - 1, 1)
