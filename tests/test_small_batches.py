"""Check that the rows read and written by a small batch scale with the batch size. Requests are synthetic."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from gatewind.models.estimators import ForestSettings, fit_forest
from gatewind.models.features import build_labelled_examples, filter_valid_examples
from gatewind.models.registry import RunLog
from gatewind.plans import ingest, scoring, training
from gatewind.schemas import HOLDOUT_PREDICTIONS
from gatewind.sources.timed import TimeIndexedTable, coalesce_ranges
from gatewind.streaming import delays
from gatewind.streaming.runner import Schedule
from tests.samples import (
    make_df,
    make_learnable_flights,
    request,
    stored_flight,
    parse_utc,
)
from tests.support import Stopped, stop_at_commit, collect_sorted

MIDNIGHT = parse_utc("2024-10-01")
BATCH_ROWS = 50
SECONDS_APART = 15


def rows_scanned(rows: DataFrame) -> int:
    """Return the number of rows output by the Parquet scan, before any filter is applied to them."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_hundredth_batch_of_day_scans_same_number_of_responses_as_second(
    spark, tmp_path
):
    examples = filter_valid_examples(
        build_labelled_examples(
            make_df(spark, "stored_flights", make_learnable_flights(50))
        )
    )
    model = fit_forest(examples, ForestSettings(trees=1))
    output = str(tmp_path)
    read_near = TimeIndexedTable.read_near

    def score_and_count_scanned(batch: int) -> int:
        """Score a batch that repeats the previous batch's last request and return the number of stored rows scanned."""
        ids = range(max(batch * BATCH_ROWS - 1, 0), (batch + 1) * BATCH_ROWS)
        lookup_dfs = []
        requests = [
            request(n)
            | {"received_at": MIDNIGHT + timedelta(seconds=n * SECONDS_APART)}
            for n in ids
        ]

        def read_near_spy(table: TimeIndexedTable, rows: DataFrame) -> DataFrame:
            lookup_dfs.append(read_near(table, rows))
            return lookup_dfs[-1]

        with patch.object(TimeIndexedTable, "read_near", read_near_spy):
            scoring.score_batch(
                make_df(spark, "prediction_requests", requests),
                model,
                output,
                ["request_id"],
            )
        return sum(map(rows_scanned, lookup_dfs))

    score_and_count_scanned(0)
    second_batch_scanned = score_and_count_scanned(1)
    received_at = timestamp_seconds(
        col("request_id") * SECONDS_APART + int(MIDNIGHT.timestamp())
    )
    for batch in range(2, 99):
        ids = spark.range(
            batch * BATCH_ROWS, (batch + 1) * BATCH_ROWS, numPartitions=1
        ).toDF("request_id")
        responses_df = ids.withColumns(
            {"received_at": received_at, "received_date": lit(MIDNIGHT.date())}
        )
        scoring.open_responses(spark, output).append(responses_df)
    assert score_and_count_scanned(99) == second_batch_scanned == BATCH_ROWS
    assert collect_sorted(
        scoring.open_responses(spark, output).read(), "request_id"
    ) == [(n,) for n in range(100 * BATCH_ROWS)]


def test_append_missing_deduplicates_sparse_and_null_timestamps(spark, tmp_path):
    schema = "key int, time timestamp, day date"
    table = TimeIndexedTable(spark, str(tmp_path), "day", "time", schema)
    sparse_times = [MIDNIGHT + timedelta(hours=n, microseconds=n) for n in range(90)]
    times = [None, parse_utc("1969-12-31T23:59:59.999999"), *sparse_times]
    rows = [
        {"key": key, "time": time, "day": time and time.date()}
        for key, time in enumerate(times)
    ]
    for batch_rows in (rows[::2], rows[1::3], rows):
        table.append_missing(make_df(spark, schema, batch_rows), ["key"])
    assert collect_sorted(table.read(), "key") == [(key,) for key in range(len(rows))]


def test_late_rows_with_new_ids_scan_no_stored_rows_and_duplicates_are_still_detected(
    spark, tmp_path
):
    schema = "key bigint, time timestamp, day date"
    table = TimeIndexedTable(spark, str(tmp_path), "day", "time", schema, serial="key")

    def make_rows_across_day(*keys: int | None) -> DataFrame:
        times = [MIDNIGHT + timedelta(minutes=(key or 0) * 37 % 1440) for key in keys]
        return make_df(
            spark,
            schema,
            [
                {"key": key, "time": time, "day": time.date()}
                for key, time in zip(keys, times)
            ],
        )

    table.append(make_rows_across_day(*range(1000)))
    assert rows_scanned(table.read_near(make_rows_across_day(*range(1000, 1100)))) == 0
    for _ in range(2):
        table.append_missing(make_rows_across_day(None, -1, 500, 1000), ["key"])
    assert collect_sorted(table.read(), "key") == [
        (None,),
        *[(key,) for key in range(-1, 1001)],
    ]


@given(st.sets(st.integers(-50, 50)), st.integers(1, 6))
def test_coalesced_ranges_cover_all_points_with_minimal_total_length(points, limit):
    ranges = coalesce_ranges([(point, point) for point in points], limit)
    sorted_points = sorted(points)
    assert len(ranges) == min(limit, len(points))
    assert all(
        any(first <= point <= last for first, last in ranges) for point in points
    )
    gaps = sorted(
        after - before for before, after in zip(sorted_points, sorted_points[1:])
    )
    assert sum(last - first for first, last in ranges) == sum(
        gaps[: len(points) - len(ranges)]
    )


def test_delayed_flight_updates_only_its_own_airport_and_day(spark, tmp_path):
    store = str(tmp_path / "store")
    output = str(tmp_path / "episodes")
    source = delays.stream_stored_flights(spark, store)

    def load_and_collect_changes(*departures: tuple[str, str]) -> list[tuple]:
        delayed_flights = [
            stored_flight(
                hash((airport, time)),
                time,
                departure_airport=airport,
                departure_delay_duration=-1800.0,
            )
            for airport, time in departures
        ]
        ingest.load_flights(make_df(spark, "stored_flights", delayed_flights), store)
        before_df = delays.open_episodes(spark, output).read()
        delays.keep_disruption_episodes(
            source, output, Schedule(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        after_df = delays.open_episodes(spark, output).read()
        assert set(before_df.inputFiles()) <= set(after_df.inputFiles())
        return collect_sorted(
            after_df.exceptAll(before_df), "departure_airport", "day", "flights", "sign"
        )

    times = [
        f"2024-09-{day}T{hour}:00" for day in (20, 21, 22) for hour in (10, 11, 18)
    ]
    assert (
        len(
            load_and_collect_changes(
                *[(airport, time) for airport in "ABC" for time in times]
            )
        )
        == 18
    )
    assert load_and_collect_changes(("B", "2024-09-21T12:00")) == [
        ("B", date(2024, 9, 21), 2, -1),
        ("B", date(2024, 9, 21), 3, 1),
    ]
    assert delays.read_disruption_episodes(spark, output).count() == 9


def test_stream_can_start_before_first_store_write(spark, tmp_path):
    store = str(tmp_path / "store")
    output = str(tmp_path / "delays")
    config = Schedule(str(tmp_path / "checkpoint"), "100 milliseconds")
    query = delays.keep_hourly_delays(
        delays.stream_stored_flights(spark, store), output, config
    )
    try:
        query.processAllAvailable()
        ingest.load_flights(make_df(spark, "stored_flights", [stored_flight(1)]), store)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(delays.read_hourly_delays(spark, output), "flights") == [(1,)]


def test_new_checkpoint_over_plain_files_fails_instead_of_double_counting(
    spark, tmp_path
):
    input_path = str(tmp_path / "files")
    output = str(tmp_path / "delays")
    make_df(spark, "stored_flights", [stored_flight(1)]).write.parquet(input_path)
    source = delays.stream_stored_flights(spark, input_path, "parquet")
    delays.keep_hourly_delays(
        source, output, Schedule(str(tmp_path / "first"))
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="name a new output"):
        delays.keep_hourly_delays(
            source, output, Schedule(str(tmp_path / "second"))
        ).awaitTermination()
    assert collect_sorted(delays.read_hourly_delays(spark, output), "flights") == [(1,)]


def test_logging_new_run_skips_earlier_run_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    flights_df = make_df(
        spark,
        "stored_flights",
        [stored_flight(n, arrival_delay_duration=600.0 * n) for n in (1, 2)],
    )
    log_dir, run_rows = str(tmp_path / "runs"), []

    def log_run(run_id: str, predicted_seconds: float) -> list[tuple]:
        prediction_rows = [
            {"record_id": n, "run_id": run_id, "raw_prediction": predicted_seconds}
            for n in (1, 2)
        ]
        make_df(spark, "holdout_predictions", prediction_rows).write.parquet(
            str(tmp_path / "given"), "append", "run_id"
        )
        run_rows.append({"run_id": run_id})
        runs_df = make_df(spark, "model_runs", run_rows).distinct()
        predictions_df = spark.read.schema(HOLDOUT_PREDICTIONS).parquet(
            str(tmp_path / "given")
        )
        metrics_df = training.log_run_metrics(
            predictions_df, flights_df, runs_df, log_dir
        )
        return collect_sorted(metrics_df, "run_id", "pairs", "mean_absolute_error")

    assert log_run("9e9", 0.0) == [("9e9", 2, 15.0)]
    files_to_corrupt = list(tmp_path.rglob("run_id=9e9/*.parquet"))
    assert {file.relative_to(tmp_path).parts[0] for file in files_to_corrupt} == {
        "given",
        "runs",
    }
    for file in files_to_corrupt:
        file.write_text("spoiled for the test, so that opening it fails")
    with stop_at_commit(f"{log_dir}/runs"), pytest.raises(Stopped):
        log_run("0 a/b", 1200.0)
    assert log_run("0 a/b", 1200.0) == [("0 a/b", 2, 5.0), ("9e9", 2, 15.0)]
    assert len(RunLog(spark, log_dir).pairs().folders()) == 2
