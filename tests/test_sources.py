"""Test transactional tables, landing zones, the airport CSV and the shared directory. Malformed input is synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gatewind import schemas, session
from gatewind.sources.airports_csv import read_airports_csv, write_airports_csv
from gatewind.sources.committed import (
    Batch,
    MergeOnReadTable,
    TransactionalTable,
    ConcurrentCommitError,
)
from gatewind.sources.landing import land, read_landing_zone
from gatewind.sources.tables import read_path
from tests.samples import flight_payload, make_df, local, parse_utc
from tests.support import assert_same_rows, collect_sorted

SCHEMA = "key int, day date"
MONDAY = date(2024, 9, 30)
TUESDAY = date(2024, 10, 1)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, [{"key": key, "day": day} for key, day in pairs]
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the same table on every call, as a new job would."""
    return lambda: TransactionalTable(spark, str(tmp_path / "table"), "day", SCHEMA)


def test_staged_rows_are_invisible_until_committed(spark, table, rows):
    staged = table().stage(rows((1, MONDAY)))
    assert table().read().count() == 0
    with pytest.raises(FileNotFoundError):
        read_path(spark, table().path)
    table().commit(staged)
    assert collect_sorted(read_path(spark, table().path)) == [(1, MONDAY)]


def test_append_is_idempotent_per_batch_id(table, rows):
    for key, batch_id in enumerate(
        [Batch("a", 0), Batch("a", 1), Batch("a", 1), Batch("a", 0), Batch("b", 0)]
    ):
        table().append(rows((key, MONDAY)), batch_id)
    assert collect_sorted(table().read(), "key") == [(0,), (1,), (4,)]


def test_replacing_partition_preserves_other_partitions_and_earlier_snapshots(
    table, rows
):
    table().append(rows((1, MONDAY), (2, TUESDAY), (3, None)))
    snapshot_df = table().read()
    table().replace(
        rows((4, TUESDAY)), table().partitions_of(rows((0, MONDAY), (0, None)))
    )
    assert collect_sorted(table().read()) == [(2, TUESDAY), (4, TUESDAY)]
    assert collect_sorted(snapshot_df) == [(1, MONDAY), (2, TUESDAY), (3, None)]
    assert [Path(folder).is_dir() for folder in table().unused_folders()] == [
        True,
        True,
    ]


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("key").cast("int").alias("key"))


def test_compaction_bounds_folder_count_without_rewriting_other_partitions(
    spark, rows, tmp_path
):
    totals = MergeOnReadTable(spark, str(tmp_path), "day", SCHEMA, add_up)
    totals.append(rows((7, MONDAY)))
    monday_folders, max_folders = totals.folders(), 0
    for batch_number in range(50):
        totals.append(rows((1, TUESDAY)), Batch("stream", batch_number))
        max_folders = max(max_folders, len(totals.folders([str(TUESDAY)])))
    assert max_folders == 12
    assert totals.folders([str(MONDAY)]) == monday_folders
    assert collect_sorted(totals.current(), "key") == [(7,), (50,)]


def test_merge_rewrites_only_affected_partitions(table, rows):
    table().merge(rows((1, MONDAY), (2, TUESDAY), (3, TUESDAY)), add_up)
    monday_files = table().read([str(MONDAY)]).inputFiles()
    table().merge(rows((10, TUESDAY)), add_up)
    assert collect_sorted(table().read()) == [(1, MONDAY), (15, TUESDAY)]
    assert table().read([str(MONDAY)]).inputFiles() == monday_files


def test_append_missing_uses_null_safe_key_matching(table, rows):
    table().append_missing(rows((1, MONDAY), (None, MONDAY)), ["key"])
    table().append_missing(rows((1, MONDAY), (None, MONDAY), (2, TUESDAY)), ["key"])
    assert collect_sorted(table().read(), "key") == [(None,), (1,), (2,)]


def test_empty_batch_writes_no_data_and_commits_nothing(table, rows):
    table().append(rows())
    assert table().version == 0
    assert list(Path(table().path).rglob("*.parquet")) == []


def test_concurrent_commit_fails_instead_of_losing_rows(table, rows):
    stale_writer = table()
    table().append(rows((1, MONDAY)))
    with pytest.raises(ConcurrentCommitError):
        stale_writer.append(rows((2, MONDAY)))
    assert collect_sorted(table().read(), "key") == [(1,)]


def test_landing_zone_round_trip_preserves_rows(spark, tmp_path):
    timestamps = {
        "requested_at": local("2024-10-06T02:30:00.000001"),
        "fetched_at": parse_utc("2024-10-04T01:02:03.456789"),
    }
    bodies = [None, "", 'line\nbreak, "quote", \\ and \U0001f6eb']
    responses = [
        flight_payload(n, [], body=body, **timestamps) for n, body in enumerate(bodies)
    ]
    payloads_df = make_df(spark, "flight_payloads", responses)
    folders = [str(tmp_path / "first"), str(tmp_path / "second")]
    land(payloads_df.filter("payload_id = 0"), folders[0])
    land(payloads_df.filter("payload_id > 0"), folders[1])
    assert_same_rows(
        read_landing_zone(spark, folders, schemas.FLIGHT_PAYLOADS), payloads_df
    )


def test_corrupt_record_keeps_raw_text_and_gets_negative_id(spark, tmp_path):
    (tmp_path / "part.json").write_text('{"document_id": 1, "body": "{}"}\n{"docum\n')
    (corrupt_id, corrupt_body), valid_row = collect_sorted(
        read_landing_zone(spark, str(tmp_path), schemas.FLIGHT_DOCUMENTS)
    )
    assert corrupt_id < 0
    assert (corrupt_body, valid_row) == ('{"docum', (1, "{}"))


def test_csv_round_trip_preserves_airport_names(spark, tmp_path):
    names = [
        "a, b",
        '"a" ""b',
        " padded\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#a",
        "空港",
        "null",
        None,
    ]
    records = [
        {"row_no": n, "iata": name, "airport_name": name}
        for n, name in enumerate([*names, "x" * 9000])
    ]
    airports_df = make_df(spark, "airports", records)
    write_airports_csv(airports_df.orderBy(desc("row_no")), str(tmp_path / "csv"))
    assert_same_rows(read_airports_csv(spark, str(tmp_path / "csv")), airports_df)


def test_airport_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "airports.csv"
    path.write_bytes(b'Name,Latitude,IATA\r\nFirst,1.5,XQH\r\n"",north,\r\n')
    airports_df = read_airports_csv(spark, str(path), "IATA", "Name")
    assert collect_sorted(
        airports_df, "row_no", "iata", "airport_name", "Latitude"
    ) == [
        (0, "XQH", "First", 1.5),
        (1, None, None, None),
    ]
    with pytest.raises(ValueError, match="lacks the column.* code"):
        read_airports_csv(spark, str(path), "code", "Name")


def fake_session(master: str, shared_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={session.SHARED_DIR_SETTING: shared_dir}
    )


def test_cluster_requires_shared_dir_setting():
    assert (
        session.get_shared_dir(fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_SETTING):
        session.get_shared_dir(fake_session("yarn", None))
