"""Tests that the daily delay summary reflects all flights while reading only new or changed data."""

from datetime import date, timedelta

import pytest

from gatewind.plans import ingest, maintenance
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.store import ROW_KEY, open_store
from tests.samples import make_df, stored_flight, parse_utc
from tests.support import Stopped, stop_at_commit, collect_sorted

SUMMARY_COLUMNS = ("departure_date", "flights", "max_delay_min")


def make_delayed_flights_df(spark, *flights: tuple[int, str]):
    """Build flights whose ``record_id`` is their delay in minutes and whose ``inserted_at`` is their departure time."""
    rows = [
        stored_flight(n, time, arrival_delay_duration=60.0 * n)
        | {"inserted_at": parse_utc(time)}
        for n, time in flights
    ]
    return make_df(spark, "stored_flights", rows)


def test_summary_tracks_appends_deletes_and_expiry_and_recovers_from_crash(
    spark, tmp_path
):
    store_path = str(tmp_path / "store")
    summary_path = str(tmp_path / "summary")
    aug_31 = date(2024, 8, 31)
    sep_1 = date(2024, 9, 1)

    def refresh_summary() -> list[tuple]:
        return collect_sorted(
            maintenance.update_daily_summary(spark, store_path, summary_path),
            *SUMMARY_COLUMNS
        )

    assert refresh_summary() == []
    ingest.load_flights(
        make_delayed_flights_df(
            spark, (5, "2024-08-31T10:00"), (90, "2024-09-01T10:00")
        ),
        store_path,
    )
    assert (
        refresh_summary() == refresh_summary() == [(aug_31, 1, 5.0), (sep_1, 1, 90.0)]
    )

    store = ingest.load_flights(
        make_delayed_flights_df(spark, (20, "2024-09-01T11:00")), store_path
    )
    appended_df, rewritten_partitions = store.read_since(1)
    assert (collect_sorted(appended_df, "record_id"), rewritten_partitions) == (
        [(20,)],
        set(),
    )
    with stop_at_commit(summary_path), pytest.raises(Stopped):
        refresh_summary()
    assert refresh_summary() == [(aug_31, 1, 5.0), (sep_1, 2, 90.0)]

    store.update(store.read(()), store.read().filter("record_id = 90"), ROW_KEY)
    assert open_store(spark, store_path).read_since(2)[1] == {str(sep_1)}
    assert refresh_summary() == [(aug_31, 1, 5.0), (sep_1, 1, 20.0)]

    maintenance.expire_flights(
        store.read(), parse_utc("2024-09-01"), timedelta(0), store_path
    )
    assert refresh_summary() == [(sep_1, 1, 20.0)]
    assert len(TransactionalTable(spark, summary_path).batches) == 1
    with pytest.raises(ValueError, match="other flights"):
        maintenance.update_daily_summary(spark, str(tmp_path / "another"), summary_path)


def test_rerun_with_different_batch_boundaries_merges_only_newer_flights(
    spark, tmp_path
):
    initial_flights = [(5, "1969-12-31T10:00"), (10, "2024-09-01T10:00")]
    maintenance.merge_daily_summary_in_batches(
        make_delayed_flights_df(spark, *initial_flights),
        [parse_utc("2024-01-01")],
        str(tmp_path),
    )
    all_flights_df = make_delayed_flights_df(
        spark, *initial_flights, (30, "2024-09-01T10:00:00.000001")
    )
    summary_df = maintenance.merge_daily_summary_in_batches(
        all_flights_df,
        [parse_utc("2024-02-01"), parse_utc("2025-01-01")],
        str(tmp_path),
    )
    assert collect_sorted(summary_df, *SUMMARY_COLUMNS) == [
        (date(1969, 12, 31), 1, 5.0),
        (date(2024, 9, 1), 2, 30.0),
    ]
    assert len(TransactionalTable(spark, str(tmp_path)).batches) == 1
