"""Check that streaming results match batch results despite out-of-order files and crashes before a commit."""

import random
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatewind.models.estimators import ForestSettings, fit_forest
from gatewind.models.features import build_labelled_examples, filter_valid_examples
from gatewind.models.registry import ModelRoot
from gatewind.operators import enrichment, reports, status, tallies
from gatewind.operators.requests import validate
from gatewind.operators.weather import parse_hourly_weather, triage_payloads
from gatewind.plans import ingest, scoring
from gatewind.sources.committed import Batch
from gatewind.sources.landing import land, stream_landing_zone
from gatewind.sources.store import open_store, reports_to_store_rows
from gatewind.sources.tables import TABLE_SCHEMAS, read_path
from gatewind.streaming import delays, flights, requests, weather
from gatewind.streaming.runner import Schedule
from tests.samples import (
    flight_json,
    flight_payload,
    make_df,
    make_learnable_flights,
    make_edge_case_tables,
    stored_flight,
    parse_utc,
    weather_payload,
    full_day_json,
)
from tests.support import assert_same_rows, stop_at_commit, collect_sorted

EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture
def whole(spark):
    return lambda table: make_df(spark, table, EDGE_CASE_TABLES[table])


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def replay(spark, tmp_path):
    """Return a runner that streams shuffled edge-case rows in three batches.

    The second batch crashes once, when committing to the table at `crash_at`, and is then retried.
    """

    def run(start, crash_at: str, *tables: str) -> None:
        config = Schedule(str(tmp_path / "checkpoint"))

        def process_available() -> None:
            streams = [
                stream_landing_zone(spark, str(tmp_path / table), TABLE_SCHEMAS[table])
                for table in tables
            ]
            start(*streams, config).awaitTermination()

        for batch in range(3):
            for table in tables:
                shuffled = random.Random(1).sample(
                    EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
                )
                land(
                    make_df(spark, table, shuffled[batch::3]).coalesce(2),
                    str(tmp_path / table),
                )
            if batch == 1:
                with stop_at_commit(crash_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    process_available()
            process_available()

    return run


def assert_table_matches(actual_df, expected_df) -> None:
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_ingest(spark, replay, whole, output):
    target = ingest.Destination(f"{output}/store", f"{output}/quarantine")
    weather_path = f"{output}/hours"
    weather.upsert_hourly_weather(
        whole("weather_payloads"),
        weather_path,
        f"{output}/bad-weather",
        Batch("archive"),
    )

    def start(stream, config):
        return flights.ingest_flights(stream, weather_path, target, config)

    replay(start, target.store, "flight_payloads")
    records_df = reports.explode_payloads(whole("flight_payloads"))
    enriched_df = enrichment.enrich(
        reports.normalize_records(records_df),
        parse_hourly_weather(whole("weather_payloads")),
    )
    assert_table_matches(
        open_store(spark, target.store).read(), reports_to_store_rows(enriched_df)
    )
    assert_table_matches(
        target.rejects(spark, "flights").read(),
        reports.get_rejected_records(records_df),
    )


def test_status_board(spark, replay, whole, output):
    replay(
        lambda stream, config: flights.maintain_status_board(stream, output, config),
        output,
        "flight_payloads",
    )
    expected_df = status.combine_board(
        status.build_board_entries(
            reports.parse_flight_reports(whole("flight_payloads"))
        )
    )
    assert_table_matches(
        flights.open_status_board(spark, output).current(), expected_df
    )


def test_departure_and_arrival_joins_share_cached_hourly_weather(
    spark, output, tmp_path
):
    weather_path = str(tmp_path / "hours")
    landing_path = str(tmp_path / "landing")
    # These API responses are synthetic.
    weather_rows = [
        weather_payload(1, full_day_json(temp_c=1.0)),
        weather_payload(2, full_day_json(temp_c=2.0), "XQN"),
    ]
    duplicate_payload = flight_payload(
        1,
        [
            flight_json(),
            flight_json(route=("XQN", "XQZ")),
            flight_json(route=(None, "XQH")),
        ],
    )
    weather.upsert_hourly_weather(
        make_df(spark, "weather_payloads", weather_rows),
        weather_path,
        f"{weather_path}-bad",
        Batch("archive"),
    )
    land(
        make_df(
            spark,
            "flight_payloads",
            [duplicate_payload, duplicate_payload, flight_payload(2, [], body=None)],
        ),
        landing_path,
    )
    leaf_names = []

    def enrich_spy(reports_df, weather_df):
        enriched_df = enrichment.enrich(reports_df, weather_df)
        plan_leaves = enriched_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_names.extend(
            plan_leaves.apply(i).nodeName() for i in range(plan_leaves.size())
        )
        return enriched_df

    stream = stream_landing_zone(spark, landing_path, TABLE_SCHEMAS["flight_payloads"])
    target = ingest.Destination(output, f"{output}-bad")
    config = Schedule(str(tmp_path / "checkpoint"))
    with patch.object(flights, "enrich", enrich_spy):
        flights.ingest_flights(stream, weather_path, target, config).awaitTermination()
    temperatures = collect_sorted(
        open_store(spark, output).read(),
        "departure_weather.temp_c",
        "arrival_weather.temp_c",
    )
    assert temperatures == [(1.0, 2.0), (2.0, None)]
    assert leaf_names == ["InMemoryRelation"] * 3


def test_weather_revisions(spark, replay, whole, output):
    replay(
        lambda stream, config: weather.maintain_hourly_weather(
            stream, output, f"{output}-bad", config
        ),
        output,
        "weather_payloads",
    )
    assert_table_matches(
        weather.open_hourly_weather(spark, output).current(),
        parse_hourly_weather(whole("weather_payloads")),
    )
    rejected_df = triage_payloads(whole("weather_payloads")).filter("verdict <> 'ok'")
    assert_table_matches(
        read_path(spark, f"{output}-bad"), rejected_df.select("payload_id", "verdict")
    )


def test_late_arriving_weather_is_joined_to_flights(spark, replay, whole, output):
    def start(flight_stream, weather_stream, config):
        return weather.match_departure_weather(
            flight_stream, weather_stream, output, config
        )

    replay(start, f"{output}/matches", "flight_payloads", "weather_payloads")
    reports_df = reports.parse_flight_reports(whole("flight_payloads"))
    enriched_df = enrichment.enrich(
        reports_df, parse_hourly_weather(whole("weather_payloads"))
    )
    expected_df = enriched_df.select(
        *reports.REPORT_KEY, col("departure_weather").alias("weather")
    )
    assert_table_matches(weather.open_matches(spark, output).current(), expected_df)


def test_weather_revision_rematches_only_flights_of_affected_airport_day(
    spark, output, tmp_path
):
    def land_and_collect_matches(
        flight_rows: list[dict], weather_rows: list[dict]
    ) -> list[tuple]:
        streams = []
        for table, rows in (
            ("flight_payloads", flight_rows),
            ("weather_payloads", weather_rows),
        ):
            land(make_df(spark, table, rows), str(tmp_path / table))
            streams.append(
                stream_landing_zone(spark, str(tmp_path / table), TABLE_SCHEMAS[table])
            )
        weather.match_departure_weather(
            *streams, output, Schedule(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        return collect_sorted(
            weather.open_matches(spark, output).read(),
            "departure_airport",
            "weather_payload_id",
        )

    round_trip_payload = flight_payload(
        1, [flight_json(), flight_json(route=("XQN", "XQH"))]
    )
    initial_matches = land_and_collect_matches(
        [round_trip_payload],
        [
            weather_payload(5, full_day_json()),
            weather_payload(6, full_day_json(), "XQN"),
        ],
    )
    initial_folders = weather.open_matches(spark, output).folders()
    failed_payload = weather_payload(7, full_day_json(), http_status=500)
    stale_payload = weather_payload(2, full_day_json())
    assert (
        land_and_collect_matches([], [failed_payload, stale_payload]) == initial_matches
    )
    assert land_and_collect_matches([], [weather_payload(8, full_day_json())]) == [
        ("XQH", 5),
        ("XQH", 8),
        ("XQN", 6),
    ]
    assert set(initial_folders) < set(weather.open_matches(spark, output).folders())
    assert collect_sorted(
        weather.open_matches(spark, output).current(), "weather_payload_id"
    ) == [(6,), (8,)]


def test_scoring(spark, replay, whole, output):
    examples = filter_valid_examples(
        build_labelled_examples(
            make_df(spark, "stored_flights", make_learnable_flights(200))
        )
    )
    model = fit_forest(examples, ForestSettings(trees=3))
    registry_path = f"{output}-models"
    version = ModelRoot(spark, registry_path).save(model)

    def start(stream, config):
        return requests.score_requests(stream, registry_path, version, output, config)

    replay(start, f"{output}/answers", "prediction_requests")
    scoring.score_batch(
        whole("prediction_requests"),
        ModelRoot(spark, registry_path).load(version),
        f"{output}-batch",
    )
    for table in ("answers", "quarantine"):
        assert_table_matches(
            read_path(spark, f"{output}/{table}"),
            read_path(spark, f"{output}-batch/{table}"),
        )


@pytest.mark.parametrize("crash_at", ["figures", "seen"])
def test_request_health(spark, replay, whole, output, crash_at):
    def start(stream, config):
        return requests.maintain_request_health(stream, output, config)

    replay(start, f"{output}/{crash_at}", "prediction_requests")
    request_counts = Counter()
    invalid_counts = Counter()
    for row in validate(whole("prediction_requests")).toArrow().to_pylist():
        bucket_start = row["received_at"] - (
            row["received_at"] - parse_utc("2024-01-01")
        ) % timedelta(minutes=15)
        for start in (
            bucket_start - timedelta(minutes=15 * offset) for offset in range(4)
        ):
            request_counts[start] += 1
            invalid_counts[start] += not row["is_valid"]
    actual_rows = requests.read_request_health(spark, output).toArrow().to_pylist()
    assert {
        row["period_start"]: (row["requests"], row["invalid_requests"])
        for row in actual_rows
    } == {
        start: (count, invalid_counts[start]) for start, count in request_counts.items()
    }


def test_running_stream_processes_newly_landed_files(spark, output, tmp_path):
    def land_report(payload_id: int, **actual_times: str) -> None:
        payloads_df = make_df(
            spark,
            "flight_payloads",
            [flight_payload(payload_id, flight_json(**actual_times))],
        )
        land(payloads_df, str(tmp_path / "landing"))

    land_report(1)
    land_report(3, landed="2024-10-03T13:00")
    stream = stream_landing_zone(
        spark,
        str(tmp_path / "landing"),
        TABLE_SCHEMAS["flight_payloads"],
        files_per_batch=1,
    )
    query = flights.maintain_status_board(
        stream, output, Schedule(str(tmp_path / "checkpoint"), "100 milliseconds")
    )
    try:
        query.processAllAvailable()
        land_report(2, departed="2024-10-03T10:05")
        query.processAllAvailable()
    finally:
        query.stop()
    board = flights.open_status_board(spark, output)
    assert (
        board.version,
        collect_sorted(board.current(), "state", "payload_id", "reports"),
    ) == (3, [("landed", 3, 3)])


def test_batch_ids_do_not_collide_when_two_streams_write_to_one_table(
    spark, output, tmp_path
):
    for name in ("first", "second"):
        make_df(spark, "stored_flights", [stored_flight(1)]).write.parquet(
            str(tmp_path / name)
        )
        source = delays.stream_stored_flights(spark, str(tmp_path / name), "parquet")
        delays.keep_hourly_delays(
            source, output, Schedule(str(tmp_path / f"{name}-checkpoint"))
        ).awaitTermination()
    assert [
        row.flights for row in delays.read_hourly_delays(spark, output).collect()
    ] == [2]


def test_hourly_delays_count_store_appends_and_ignore_rewrites(
    spark, whole, output, tmp_path
):
    store_path = str(tmp_path / "store")
    config = Schedule(str(tmp_path / "checkpoint"))
    for batch in range(2):
        store = ingest.load_flights(
            make_df(
                spark, "stored_flights", EDGE_CASE_TABLES["stored_flights"][batch::2]
            ),
            store_path,
        )
        store.replace(store.read())
        store.stage(store.read())
        delays.keep_hourly_delays(
            delays.stream_stored_flights(spark, store_path), output, config
        ).awaitTermination()
    hourly_df = tallies.aggregate_hourly_delays(
        whole("stored_flights").withColumn("sign", lit(1))
    )
    expected_df = tallies.compute_delay_metrics(
        tallies.combine_delay_tallies(hourly_df)
    )
    assert_table_matches(delays.read_hourly_delays(spark, output), expected_df)


def test_delay_metrics_and_episodes_reflect_loads_appends_and_upserts(
    spark, output, tmp_path
):
    target = ingest.Destination(str(tmp_path / "store"), str(tmp_path / "quarantine"))

    def ingest_departures(job, payload_id: int, *departures: tuple[str, str]) -> None:
        times = [
            (f"2024-10-03T{scheduled}", f"2024-10-03T{actual}")
            for scheduled, actual in departures
        ]
        payload = flight_payload(
            payload_id,
            [
                flight_json("012", scheduled, departed=actual)
                for scheduled, actual in times
            ],
        )
        job(
            make_df(spark, "flight_payloads", [payload]),
            make_df(spark, "weather_payloads", []),
            target,
        )

    def refresh_metrics() -> tuple:
        source = delays.stream_stored_flights(spark, target.store)
        for name, start_query in {
            "hours": delays.keep_hourly_delays,
            "spells": delays.keep_disruption_episodes,
        }.items():
            start_query(
                source, f"{output}/{name}", Schedule(str(tmp_path / name))
            ).awaitTermination()
        totals_df = delays.read_hourly_delays(spark, f"{output}/hours").agg(
            F.sum("flights"), F.sum("late_departures")
        )
        return *totals_df.first(), collect_sorted(
            delays.read_disruption_episodes(spark, f"{output}/spells"), "flights"
        )

    ingest.load_flights(
        make_df(spark, "stored_flights", [stored_flight(1, "2024-10-03T10:00")]),
        target.store,
    )
    ingest_departures(ingest.append_new_flights, 1, ("09:00", "09:45"))
    ingest_departures(
        ingest.upsert_flight_status,
        2,
        *[(f"{hour}:00", f"{hour}:45") for hour in range(10, 16)],
    )
    assert refresh_metrics() == (7, 7, [(7,)])
    ingest_departures(ingest.upsert_flight_status, 3, ("11:00", "11:05"))
    assert refresh_metrics() == (7, 6, [(2,), (4,)])


def test_delayed_departure_merges_episodes_across_month_boundary(
    spark, output, tmp_path
):
    input_path = str(tmp_path / "flights")
    config = Schedule(str(tmp_path / "checkpoint"))

    def append_and_collect_episodes(
        *departures: str, delay: float = -1800.0
    ) -> list[tuple]:
        delayed_flights = [
            stored_flight(0, f"2024-{time}", departure_delay_duration=delay)
            for time in departures
        ]
        make_df(spark, "stored_flights", delayed_flights).write.mode("append").parquet(
            input_path
        )
        source = delays.stream_stored_flights(spark, input_path, "parquet")
        delays.keep_disruption_episodes(source, output, config).awaitTermination()
        episodes = (
            delays.read_disruption_episodes(spark, output)
            .drop("departure_airport")
            .toArrow()
            .to_pylist()
        )
        return sorted(tuple(row.values()) for row in episodes)

    def make_episode(
        start: str, end: str, flight_count: int, max_delay_minutes: float
    ) -> tuple:
        return (
            parse_utc(f"2024-{start}"),
            parse_utc(f"2024-{end}"),
            flight_count,
            max_delay_minutes,
        )

    initial_episodes = append_and_collect_episodes(
        "09-30T22:30", "09-30T23:30", "10-01T01:30", "10-01T02:30:00.000001"
    )
    assert initial_episodes == [make_episode("09-30T22:30", "09-30T23:30", 2, 30.0)]
    assert append_and_collect_episodes("10-01T00:30", delay=-1799.0) == initial_episodes
    assert append_and_collect_episodes("10-01T00:30", delay=-3600.0) == [
        make_episode("09-30T22:30", "10-01T01:30", 4, 60.0)
    ]
