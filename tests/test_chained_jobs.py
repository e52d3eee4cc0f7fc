"""Integration tests that chain batch ingest, streaming and maintenance jobs on one store. Invalid input is synthetic."""

import json
import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from gatewind.plans import go_live, ingest, maintenance
from gatewind.schemas import FLIGHT_PAYLOADS, WEATHER_PAYLOADS
from gatewind.sources.committed import ConcurrentCommitError
from gatewind.sources.landing import land, read_landing_zone, stream_landing_zone
from gatewind.sources.store import open_store
from gatewind.sources.tables import read_path
from gatewind.streaming.flights import ingest_flights
from gatewind.streaming.runner import Schedule
from tests.samples import (
    flight_json,
    flight_payload,
    make_df,
    local,
    parse_utc,
    weather_payload,
    full_day_json,
)
from tests.support import Stopped, stop_at_commit, collect_sorted

JOBS = ("backfill", "daily", "stream", "append", "upsert")
DAY = date(2024, 10, 3)
NEXT_DAY = date(2024, 10, 4)
EXPIRY = parse_utc("2024-10-03T09:00")

EARLY_FLIGHT = flight_json("1", "2024-10-03T06:00", "2024-10-03T07:00")
LANDED_FLIGHT = flight_json(departed="2024-10-03T10:20", landed="2024-10-03T13:00")
NEXT_DAY_FLIGHT = flight_json(
    "5", "2024-10-04T08:00", "2024-10-04T09:00", landed="2024-10-04T09:30"
)

# Reports are keyed by (payload_id, flight_index). Compaction removes (1, 0), superseded by (2, 0); expiry removes (1, 1).
INITIAL_PAYLOADS = [
    flight_payload(1, [flight_json(), EARLY_FLIGHT, {}]),
    flight_payload(2, LANDED_FLIGHT),
    flight_payload(3, [], body="<html>"),
]
LATER_PAYLOADS = [flight_payload(4, NEXT_DAY_FLIGHT, requested_at=local("2024-10-04"))]


class Site:
    """Test environment that keeps landing zones, a store and a quarantine in one directory and runs ingest jobs by name."""

    def __init__(self, spark, folder: Path, store: str = "store"):
        self.spark = spark
        self.folder = folder
        self.store = str(folder / store)
        self.landings = str(folder / "flights"), str(folder / "weather")
        self.polled = make_df(spark, "polled_airports", [{"airport": "XQH"}])
        (folder / "weather").mkdir(parents=True, exist_ok=True)

    def land(self, payloads: list[dict]) -> "Site":
        land(
            make_df(self.spark, "flight_payloads", payloads).coalesce(1),
            self.landings[0],
        )
        return self

    def copy(self, suffix: str) -> "Site":
        return Site(
            self.spark,
            Path(shutil.copytree(self.folder, f"{self.folder}-{suffix}")),
            Path(self.store).name,
        )

    def run(self, job: str) -> "Site":
        spark = self.spark
        target = ingest.Destination(self.store, str(self.folder / "quarantine"))
        if job == "backfill":
            ingest.backfill(spark, *self.landings, self.polled, DAY, NEXT_DAY, target)
        elif job == "stream":
            stream_df = stream_landing_zone(spark, self.landings[0], FLIGHT_PAYLOADS)
            checkpoint_dir = self.folder / uuid.uuid4().hex
            ingest_flights(
                stream_df,
                str(self.folder / "hours"),
                target,
                Schedule(str(checkpoint_dir)),
            ).awaitTermination()
        else:
            jobs = {"daily": ingest.ingest_daily, "append": ingest.append_new_flights}
            payload_dfs = [
                read_landing_zone(spark, *source)
                for source in zip(self.landings, (FLIGHT_PAYLOADS, WEATHER_PAYLOADS))
            ]
            jobs.get(job, ingest.upsert_flight_status)(*payload_dfs, target)
        return self

    def tidied(self) -> "Site":
        """Run compaction, expiry and delay recovery (which adds columns), each into a new table. Return a site on the last one."""
        df = maintenance.compact_store(
            read_path(self.spark, self.store), str(self.folder / "compacted")
        )
        df = maintenance.expire_flights(
            df, EXPIRY, timedelta(0), str(self.folder / "unexpired")
        )
        maintenance.recover_true_lateness(df, str(self.folder / "wide"))
        return Site(self.spark, self.folder, "wide")

    def rows(self, *columns: str) -> list[tuple]:
        return collect_sorted(
            read_path(self.spark, self.store), "payload_id", "flight_index", *columns
        )

    def rejects(self) -> list[tuple]:
        return collect_sorted(
            read_path(self.spark, str(self.folder / "quarantine/flights")),
            "payload_id",
            "reject_reason",
        )


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path / "site").land(INITIAL_PAYLOADS)


@pytest.mark.parametrize("first", JOBS)
def test_chained_jobs_do_not_duplicate_rows_reinsert_deleted_rows_or_drop_columns(
    site, first
):
    maintained_site = site.run(first).land(LATER_PAYLOADS).tidied()

    def check_without_maintenance(second: str) -> None:
        keeps_all_reports = first not in ("append", "upsert") and second != "upsert"
        site_copy = site.copy(second).run(second)
        expected = [(1, 0, first)] * keeps_all_reports + [
            (1, 1, first),
            (2, 0, first),
            (4, 0, second),
        ]
        assert site_copy.rows("loaded_by") == expected, second
        assert site_copy.rejects() == [(1, "missing_field"), (3, "bad_json")], second

    def check_after_maintenance(second: str) -> None:
        assert maintained_site.copy(f"tidy-{second}").run(second).rows(
            "loaded_by", "landed", "scheduled_arrival_local"
        ) == [
            (2, 0, first, True, local("2024-10-03T12:45")),
            (4, 0, second, True, local("2024-10-04T09:00")),
        ], second

    with ThreadPoolExecutor(10) as pool:
        futures = [
            pool.submit(check, second)
            for check in (check_without_maintenance, check_after_maintenance)
            for second in JOBS
        ]
    for future in futures:
        future.result()


@pytest.mark.parametrize("order", [("backfill", "daily"), ("daily", "backfill")])
def test_completes_partially_ingested_day(site, order):
    site.land([flight_payload(6, flight_json("9"), airport="not polled")]).run(
        order[0]
    ).run(order[1])
    assert site.rows("loaded_by") == [
        (1, 0, order[0]),
        (1, 1, order[0]),
        (2, 0, order[0]),
        (6, 0, "daily"),
    ]


def test_rewritten_store_preserves_closed_days(spark, site):
    store = open_store(spark, site.run("daily").land(LATER_PAYLOADS).tidied().store)
    assert ingest.get_pending_days(
        read_landing_zone(spark, site.landings[0], FLIGHT_PAYLOADS), store
    ) == [NEXT_DAY]


def test_fully_expired_store_stays_empty_on_replay(spark, site):
    stored_df = read_path(spark, site.run("backfill").store)
    maintenance.expire_flights(
        stored_df, parse_utc("2030-01-01"), timedelta(0), str(site.folder / "empty")
    )
    assert Site(spark, site.folder, "empty").run("stream").rows() == []


def test_ignores_receipts_from_crashed_job(site):
    with stop_at_commit(site.store), pytest.raises(Stopped):
        site.run("backfill")
    other_site = Site(site.spark, site.folder / "elsewhere", "../store").land(
        LATER_PAYLOADS
    )
    assert other_site.run("append").rows() == [(4, 0)]
    assert site.run("stream").rows("loaded_by")[:3] == [
        (1, 0, "stream"),
        (1, 1, "stream"),
        (2, 0, "stream"),
    ]


def test_ignores_receipts_from_conflicting_commit(spark, site):
    stale_store = open_store(spark, site.store)
    site.run("backfill")
    responses = [
        {
            "payload_id": 4,
            "fetched_at": LATER_PAYLOADS[0]["fetched_at"],
            "request_date": NEXT_DAY,
        }
    ]
    responses_df = make_df(
        spark, "payload_id long, fetched_at timestamp, request_date date", responses
    )
    with pytest.raises(ConcurrentCommitError):
        stale_store.append(
            stale_store.read(), stale_store.receipts.note(responses_df, "stream")
        )
    assert site.land(LATER_PAYLOADS).run("stream").rows() == [
        (1, 0),
        (1, 1),
        (2, 0),
        (4, 0),
    ]


@pytest.mark.parametrize("job", ["backfill", "stream"])
def test_deduplicates_redelivered_file(site, job):
    assert site.land(INITIAL_PAYLOADS).run(job).rows() == [(1, 0), (1, 1), (2, 0)]
    assert len(site.rejects()) == 2


def test_commit_metadata_keeps_one_batch_entry_across_ingest_runs(spark, site):
    for job in JOBS:
        site.run(job)
    days = [local("2024-09-01") + timedelta(offset) for offset in range(10)]
    site.land(
        [flight_payload(10 + n, [], requested_at=day) for n, day in enumerate(days)]
    ).run("daily")
    commits = [
        json.loads(file.read_text())
        for file in Path(site.store, "_commits").glob("*.json")
    ]
    assert len(commits) > 10
    assert {len(commit["batches"]) for commit in commits} == {1}


def test_upsert_applies_report_skipped_by_append(spark, tmp_path):
    site = (
        Site(spark, tmp_path)
        .land(INITIAL_PAYLOADS[:1])
        .run("append")
        .land(INITIAL_PAYLOADS[1:])
        .run("append")
    )
    assert site.rows() == [(1, 0), (1, 1)]
    assert site.run("upsert").rows() == [(1, 1), (2, 0)]


def test_upsert_deduplicates_existing_rows(spark, site):
    store = open_store(spark, site.run("backfill").store)
    store.append(store.read())
    assert site.run("upsert").rows("loaded_by") == [
        (1, 1, "backfill"),
        (2, 0, "backfill"),
    ]


def test_non_derivable_columns_are_preserved_and_null_for_new_rows(spark, site):
    annotated_df = read_path(spark, site.run("backfill").store).withColumn(
        "remark", lit("checked")
    )
    maintenance.compact_store(annotated_df, site.store)
    expected = [(1, 1, "checked", 1), (2, 0, "checked", 2), (4, 0, None, 1)]
    assert site.land(LATER_PAYLOADS).run("upsert").rows("remark", "copies") == expected


def test_rejects_in_place_rewrite_from_stale_snapshot(spark, site):
    stale_df = read_path(spark, site.run("backfill").store)
    site.land(LATER_PAYLOADS).run("backfill")
    with pytest.raises(ConcurrentCommitError):
        maintenance.compact_store(stale_df, site.store)


def test_reports_restored_from_parquet_export_are_not_reingested(spark, site):
    read_path(spark, site.run("backfill").store).write.parquet(
        str(site.folder / "plain")
    )
    ingest.load_flights(
        read_path(spark, str(site.folder / "plain")), str(site.folder / "restored")
    )
    assert Site(spark, site.folder, "restored").run("stream").rows() == site.rows()


def test_go_live_resumes_after_crash_at_each_table(spark, site):
    out_of_scope_payloads = [
        flight_payload(6, EARLY_FLIGHT, airport="XQN"),
        flight_payload(7, EARLY_FLIGHT, requested_at=local("2024-10-09")),
    ]
    site.land(out_of_scope_payloads)
    land(
        make_df(
            spark,
            "weather_payloads",
            [weather_payload(1, full_day_json()), weather_payload(2, [])],
        ),
        site.landings[1],
    )
    stores = go_live.Stores.below(str(site.folder))
    config = go_live.Launch(DAY, DAY, EXPIRY, NEXT_DAY)

    def run_go_live():
        return go_live.go_live(spark, *site.landings, site.polled, config, stores)

    for table_path in (
        stores.backfilled,
        stores.compacted,
        stores.unexpired,
        stores.live,
        stores.hours,
    ):
        with stop_at_commit(table_path), pytest.raises(
            (Stopped, StreamingQueryException)
        ):
            run_go_live()
    assert run_go_live().version == run_go_live().version
    assert Site(spark, site.folder, "live").rows(
        "loaded_by", "landed", "departure_weather.time_local"
    ) == [
        (2, 0, "backfill", True, local("2024-10-03T10:00")),
        (6, 0, "daily", False, local("2024-10-03T06:00")),
        (7, 0, "stream", False, local("2024-10-03T06:00")),
    ]
    intermediate_paths = (stores.backfilled, stores.compacted, stores.unexpired)
    assert [read_path(spark, path).count() for path in intermediate_paths] == [3, 2, 1]
    assert site.rejects() == [(1, "missing_field"), (3, "bad_json")]
    assert read_path(spark, f"{stores.quarantine}/weather").count() == 1
