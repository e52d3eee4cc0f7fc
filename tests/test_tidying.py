"""Check that in-place compaction and expiry remove the right rows and leave other date partitions untouched."""

from datetime import timedelta
from pathlib import Path

import pytest

from gatewind import cli
from gatewind.plans import ingest, maintenance, tidying
from gatewind.sources.store import open_store
from tests.samples import make_df, stored_flight, parse_utc
from tests.support import Stopped, stop_at_commit, collect_sorted

# The second record duplicates the first, but its delay puts it in the next date partition.
OVERNIGHT_FLIGHTS = [
    stored_flight(1, "2024-09-20T23:30"),
    stored_flight(2, "2024-09-21T00:30", departure_delay_duration=-3600.0),
]
OTHER_FLIGHTS = [
    stored_flight(3, "2024-09-01T10:00"),
    stored_flight(4, "2024-09-20T08:00"),
]


def load(spark, flights: list[dict], store_path: Path):
    return ingest.load_flights(
        make_df(spark, "stored_flights", flights), str(store_path)
    )


def test_compaction_deduplicates_across_dates_then_reads_only_partitions_of_new_rows(
    spark, tmp_path
):
    initial_store = load(spark, OVERNIGHT_FLIGHTS + OTHER_FLIGHTS, tmp_path)
    store = tidying.compact_in_place(spark, initial_store.path)
    assert collect_sorted(store.read(), "record_id") == [(2,), (3,), (4,)]
    assert store.read_since(initial_store.version)[1] == {"2024-09-20", "2024-09-21"}
    assert store.read().columns == initial_store.read().columns
    assert tidying.compact_in_place(spark, store.path).version == store.version

    for file in tmp_path.glob("*/departure_date=2024-09-01/*.parquet"):
        file.write_text("spoiled for the test, so that opening it fails")
    load(
        spark,
        [OVERNIGHT_FLIGHTS[0] | {"record_id": 5}, OTHER_FLIGHTS[1] | {"record_id": 6}],
        tmp_path,
    )
    store = tidying.compact_in_place(spark, store.path)
    assert collect_sorted(
        store.read(store.partitions - {"2024-09-01"}), "record_id"
    ) == [(2,), (6,)]


def test_compaction_deduplicates_when_extreme_delay_puts_scheduled_date_out_of_range(
    spark, tmp_path
):
    load(
        spark,
        [stored_flight(n, departure_delay_duration=1e12) for n in (1, 2)],
        tmp_path,
    )
    assert collect_sorted(
        tidying.compact_in_place(spark, str(tmp_path)).read(), "record_id"
    ) == [(2,)]


def test_compaction_sums_duplicate_counts(spark, tmp_path):
    maintenance.compact_store(
        make_df(spark, "stored_flights", OVERNIGHT_FLIGHTS + OTHER_FLIGHTS),
        str(tmp_path),
    )
    load(spark, [OVERNIGHT_FLIGHTS[1] | {"record_id": 5}], tmp_path)
    compacted_df = tidying.compact_in_place(spark, str(tmp_path)).read()
    assert collect_sorted(compacted_df, "record_id", "copies") == [
        (3, 1),
        (4, 1),
        (5, 3),
    ]


def test_expiry_uses_utc_and_rewrites_only_partitions_with_expired_rows(
    spark, tmp_path
):
    null_utc_flight = stored_flight(5, "2024-08-01T10:00", departure_time_utc=None)
    null_local_flight = stored_flight(6, "2024-08-01T10:00", departure_time_local=None)
    initial_store = load(
        spark,
        [*OVERNIGHT_FLIGHTS, *OTHER_FLIGHTS, null_utc_flight, null_local_flight],
        tmp_path,
    )
    retention_args = parse_utc("2024-09-21T08:00"), timedelta(days=1)
    store = tidying.expire_in_place(spark, initial_store.path, *retention_args)
    assert collect_sorted(store.read(), "record_id") == [(1,), (2,), (5,)]
    assert collect_sorted(store.read_since(initial_store.version)[0], "record_id") == [
        (1,)
    ]
    assert (
        tidying.expire_in_place(spark, store.path, *retention_args).version
        == store.version
    )


def test_tidy_command_recovers_from_crash_and_reload_does_not_restore_deleted_rows(
    spark, tmp_path
):
    store_path = load(spark, OVERNIGHT_FLIGHTS + OTHER_FLIGHTS, tmp_path / "store").path
    summary_path = str(tmp_path / "summary")
    assert (
        maintenance.update_daily_summary(spark, store_path, summary_path).count() == 3
    )
    command = [
        "tidy",
        "--store",
        store_path,
        "--now",
        "2024-09-10T00:00Z",
        "--seconds-to-live",
        "3600",
    ]
    with stop_at_commit(store_path), pytest.raises(Stopped):
        cli.main(command)
    assert open_store(spark, store_path).read().count() == 4
    cli.main(command)
    assert collect_sorted(
        load(spark, OVERNIGHT_FLIGHTS + OTHER_FLIGHTS, tmp_path / "store").read(),
        "record_id",
    ) == [(2,), (4,)]
    assert collect_sorted(
        maintenance.update_daily_summary(spark, store_path, summary_path), "flights"
    ) == [(1,), (1,)]
