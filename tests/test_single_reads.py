"""Check that jobs avoid redundant reads. All rows and API responses are synthetic."""

from collections.abc import Iterator
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from gatewind.sources.committed import TransactionalTable
from gatewind.sources.landing import land, stream_landing_zone
from gatewind.sources.tables import TABLE_SCHEMAS
from gatewind.streaming import weather
from gatewind.streaming.runner import Schedule
from tests.samples import (
    flight_json,
    flight_payload,
    make_df,
    weather_payload,
    full_day_json,
)
from tests.support import collect_sorted

DATED_SCHEMA = "id bigint, due date, day date"


@pytest.fixture
def opened() -> Iterator[list[str]]:
    """Yield a list that records the first path of every Parquet read."""
    recorded_paths = []
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader: DataFrameReader, *paths: str):
        recorded_paths.append(paths[0])
        return original_parquet(reader, *paths)

    with patch.object(DataFrameReader, "parquet", spy_parquet):
        yield recorded_paths


def test_stage_records_exact_date_ranges_without_reading_written_files(
    spark, tmp_path, opened
):
    table = TransactionalTable(
        spark, str(tmp_path), "day", DATED_SCHEMA, noted_date="due"
    )
    jan_2, jan_3, jan_9 = (date(1970, 1, day) for day in (2, 3, 9))
    rows = [
        (1, jan_2, jan_3),
        (1, jan_2, jan_3),
        (2, jan_9, jan_3),
        (3, None, jan_3),
        (4, None, jan_9),
    ]
    df = make_df(
        spark,
        DATED_SCHEMA,
        [dict(zip(("id", "due", "day"), row)) for row in [*rows, (None, jan_3, None)]],
    )
    staged = table.stage(df)
    assert {
        part.partition: (part.first_day, part.last_day)
        for part in staged.folders.values()
    } == {
        "1970-01-03": (1, 8),
        "1970-01-09": (1, 0),
        "__HIVE_DEFAULT_PARTITION__": (2, 2),
    }
    for empty_df in (df.limit(0), df.exceptAll(df.union(df))):
        assert table.stage(empty_df).folders == {}
    assert opened == []
    table.commit(staged)
    assert collect_sorted(table.read_dated([jan_2, jan_3]), "id") == [
        (None,),
        (1,),
        (1,),
    ]


def test_late_weather_batch_reads_hourly_table_once(spark, tmp_path, opened):
    output_path = str(tmp_path / "output")

    def run_batch(
        flight_payloads: list[dict], weather_payloads: list[dict]
    ) -> list[tuple]:
        streams = []
        for table, rows in (
            ("flight_payloads", flight_payloads),
            ("weather_payloads", weather_payloads),
        ):
            land(make_df(spark, table, rows), str(tmp_path / table))
            streams.append(
                stream_landing_zone(spark, str(tmp_path / table), TABLE_SCHEMAS[table])
            )
        opened.clear()
        weather.match_departure_weather(
            *streams, output_path, Schedule(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        assert sum(path.startswith(f"{output_path}/hours/") for path in opened) == 1
        return collect_sorted(
            weather.open_matches(spark, output_path).current(),
            "payload_id",
            "flight_index",
            "weather_payload_id",
        )

    early_flights = flight_payload(
        1, [flight_json(route=(origin, "XQZ")) for origin in ("XQH", "XQN", "XQA")]
    )
    next_day_flight = flight_payload(
        2, flight_json("5", "2024-10-04T08:00", "2024-10-04T09:00")
    )
    next_day_weather = weather_payload(6, full_day_json("2024-10-04"), day="2024-10-04")
    first_matches = run_batch(
        [early_flights, early_flights],
        [weather_payload(5, full_day_json()), next_day_weather],
    )
    assert first_matches == [(1, 0, 5), (1, 1, None), (1, 2, None)]

    late_weather = weather_payload(7, full_day_json(), "XQN")
    stale_weather = weather_payload(2, full_day_json())
    null_fields = enumerate(("airport", "requested_day", "body"), start=8)
    invalid_weather = [
        weather_payload(payload_id, full_day_json()) | {name: None}
        for payload_id, name in null_fields
    ]
    second_matches = run_batch(
        [next_day_flight], [late_weather, late_weather, stale_weather, *invalid_weather]
    )
    assert second_matches == [(1, 0, 5), (1, 1, 7), (1, 2, None), (2, 0, 6)]
