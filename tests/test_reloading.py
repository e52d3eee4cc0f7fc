"""Tests for idempotent reloads: reloading a table or export inserts only rows the store has never contained."""

from datetime import timedelta

import pytest

from gatewind.plans import ingest, maintenance
from gatewind.sources.committed import ConcurrentCommitError
from gatewind.sources.store import open_store
from tests.samples import flight_json, flight_payload, make_df, stored_flight, parse_utc
from tests.support import Stopped, stop_at_commit, collect_sorted

EXPIRY_ARGS = parse_utc("2024-09-10"), timedelta(0)

# Flight 1 expires, and flight 3 is a newer duplicate of flight 2.
FLIGHTS = [stored_flight(1, "2024-09-01T10:00"), stored_flight(2), stored_flight(3)]
NEW = stored_flight(4, flight_number="4")


def load(spark, flights: list[dict], store_path) -> list[int]:
    store = ingest.load_flights(
        make_df(spark, "stored_flights", flights), str(store_path)
    )
    return [record_id for (record_id,) in collect_sorted(store.read(), "record_id")]


def run_upsert(spark, flights: list[dict], base_dir):
    payload_dfs = make_df(
        spark, "flight_payloads", [flight_payload(1, flights)]
    ), make_df(spark, "weather_payloads", [])
    return ingest.upsert_flight_status(
        *payload_dfs, ingest.Destination(f"{base_dir}/store", f"{base_dir}/quarantine")
    )


@pytest.mark.parametrize("source", ["store", "plain table"])
def test_reload_does_not_restore_compacted_or_expired_flights(spark, tmp_path, source):
    flights_df = make_df(spark, "stored_flights", FLIGHTS)
    if source == "store":
        flights_df = ingest.load_flights(flights_df, f"{tmp_path}/store").read()
    maintenance.expire_flights(
        maintenance.compact_store(flights_df, f"{tmp_path}/compacted"),
        *EXPIRY_ARGS,
        f"{tmp_path}/live",
    )
    assert load(spark, [*FLIGHTS, NEW], tmp_path / "live") == [3, 4]


def test_reimport_does_not_restore_expired_documents(spark, tmp_path):
    maintenance.export_documents(
        make_df(spark, "stored_flights", FLIGHTS), export_path := f"{tmp_path}/export"
    )
    target = ingest.Destination(f"{tmp_path}/store", f"{tmp_path}/quarantine")
    maintenance.expire_flights(
        ingest.import_documents(spark, export_path, target).read(),
        *EXPIRY_ARGS,
        target.store,
    )
    assert collect_sorted(
        ingest.import_documents(spark, export_path, target).read(), "record_id"
    ) == [(2,), (3,)]


def test_reload_does_not_restore_flights_replaced_by_upsert(spark, tmp_path):
    pending = [
        stored_flight(1, "2024-10-03T10:00", inserted_at=parse_utc("2024-10-01"))
    ]
    load(spark, pending, tmp_path / "store")
    ((upserted_id,),) = collect_sorted(
        run_upsert(spark, [flight_json()], tmp_path).read(), "record_id"
    )
    assert load(spark, pending, tmp_path / "store") == [upserted_id] != [1]


def test_payload_rows_load_incrementally_but_are_skipped_by_source_store(
    spark, tmp_path
):
    df = run_upsert(
        spark,
        [flight_json(), flight_json("5", "2024-10-04T08:00", "2024-10-04T09:00")],
        tmp_path,
    ).read()
    for expected_count, day in enumerate(["2024-10-03", "2024-10-04"], start=1):
        assert (
            ingest.load_flights(df.filter(df.departure_date == day), f"{tmp_path}/copy")
            .read()
            .count()
            == expected_count
        )
    maintenance.expire_flights(
        df, parse_utc("2030-01-01"), timedelta(0), f"{tmp_path}/store"
    )
    assert ingest.load_flights(df, f"{tmp_path}/store").read().count() == 0


def test_receipt_bitmap_uses_distinct_bit_per_id_and_date(
    spark, tmp_path, as_on_a_cluster
):
    ids = [-(2**63), *range(-70, 130), 2**63 - 1]
    null_date_flight = stored_flight(5, departure_time_local=None)
    load(spark, [null_date_flight, *map(stored_flight, ids[::3])], tmp_path)
    store = open_store(spark, str(tmp_path))
    assert store.receipts.read().count() <= 8
    maintenance.expire_flights(
        store.read(), parse_utc("2030-01-01"), timedelta(0), store.path
    )
    other_date_flight = stored_flight(ids[0], "2024-06-01T10:00")
    expected = [ids[0], *sorted(set(ids) - set(ids[::3]))]
    assert (
        load(
            spark,
            [null_date_flight, other_date_flight, *map(stored_flight, ids)],
            tmp_path,
        )
        == expected
    )


def test_load_is_atomic_and_idempotent(spark, tmp_path):
    with stop_at_commit(str(tmp_path)), pytest.raises(Stopped):
        load(spark, FLIGHTS, tmp_path)
    assert load(spark, [NEW], tmp_path) == [4]
    assert (
        load(spark, FLIGHTS, tmp_path) == load(spark, FLIGHTS, tmp_path) == [1, 2, 3, 4]
    )
    assert open_store(spark, str(tmp_path)).version == 2


def test_compaction_detects_concurrent_commit_when_path_is_given_as_uri(
    spark, tmp_path
):
    stale_df = ingest.load_flights(
        make_df(spark, "stored_flights", FLIGHTS), str(tmp_path)
    ).read()
    load(spark, [NEW], tmp_path)
    with pytest.raises(ConcurrentCommitError):
        maintenance.compact_store(stale_df, tmp_path.as_uri())
