"""End-to-end tests that run the CLI commands in the order an operator would."""

import pytest

from gatewind import cli
from gatewind.sources.landing import land
from gatewind.sources.tables import read_path, read_table
from tests.samples import stored_flight, write_tables
from tests.support import collect_sorted


def test_pipeline_runs_from_landing_zone_to_predictions(
    spark, small_tables, tmp_path, capsys
):
    def run_cli(command: str, *path_options: str, **options: object) -> None:
        all_options = {name: tmp_path / name for name in path_options} | options
        cli.main(
            [
                command,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in all_options.items()
                ],
            ]
        )

    landing_tables = {
        "flight_landing": "flight_payloads",
        "weather_landing": "weather_payloads",
        "landing": "prediction_requests",
    }
    for landing_dir, table in landing_tables.items():
        land(read_table(spark, small_tables, table), str(tmp_path / landing_dir))
    backfill_options = {
        "airports": "XQH,XQN",
        "first_day": "2024-10-03",
        "last_day": "2024-10-06",
    }

    run_cli("load-flights", "store", source=f"{small_tables}/stored_flights.parquet")
    run_cli(
        "backfill",
        "flight_landing",
        "weather_landing",
        "store",
        "quarantine",
        **backfill_options,
    )
    run_cli("train-forest", "store", "model_root", trees=3, cutoff="2024-10-01")
    run_cli("choose-model", "model_root", version=capsys.readouterr().out.strip())
    run_cli("stream-score", "landing", "model_root", "output", "checkpoint")

    assert (
        read_path(spark, str(tmp_path / "store"))
        .filter("payload_id IS NOT NULL")
        .count()
        > 0
    )
    request_ids_df = (
        read_table(spark, small_tables, "prediction_requests")
        .select("request_id")
        .distinct()
    )
    assert collect_sorted(
        read_path(spark, str(tmp_path / "output" / "answers")), "request_id"
    ) == collect_sorted(request_ids_df)


def test_runs_query_by_name(spark, small_tables, capsys):
    cli.main(["query", "--name=delay_by_condition", f"--data-dir={small_tables}"])
    assert "mean_delay_min" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="choose from .*delay_by_condition"):
        cli.main(["query", "--name=unknown", f"--data-dir={small_tables}"])


def test_query_accepts_only_its_own_parameters(spark, tmp_path):
    flights = [
        stored_flight(n, f"2024-09-28T1{n}:00", departure_airport="AAA")
        for n in range(3)
    ]
    data_dir = write_tables(tmp_path, {"stored_flights": flights})
    output_path = str(tmp_path / "result")
    slot_args = ["--origin", "AAA", "--destination=XQN", "--departure=2024-09-28T11:00"]
    cli.main(
        [
            "query",
            "--name",
            "flights_at_slot",
            f"--data-dir={data_dir}",
            f"--output={output_path}",
            *slot_args,
        ]
    )
    assert collect_sorted(read_path(spark, output_path), "record_id") == [(1,)]
    tuning_args = cli.build_parser("tune_forest_model").parse_args(
        ["query", "--name=", "--data-dir=", "--depths=3,5"]
    )
    assert tuning_args.depths == [3, 5]
    with pytest.raises(SystemExit):
        cli.main(
            ["query", "--name=delay_by_condition", f"--data-dir={data_dir}", *slot_args]
        )
