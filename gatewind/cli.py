"""Command-line interface with one subcommand per job. Options are derived from each function's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gatewind.models.estimators import DEFAULT_FOREST_CONFIG, ForestSettings
from gatewind.models.registry import ModelRoot, RunLog
from gatewind.operators.drilldown import Choice, build_history_pages
from gatewind.operators.flights import DEFAULT_CUTOFF
from gatewind.operators.relational import create_literal_df
from gatewind.plans import (
    audit,
    dashboard,
    experiments,
    forecasting,
    ingest,
    maintenance,
    refresh,
    scoring,
    tidying,
    training,
)
from gatewind.plans import go_live as launching
from gatewind.plans.ingest import Destination
from gatewind.queries.catalog import all_queries
from gatewind.schemas import (
    FLIGHT_PAYLOADS,
    PREDICTION_REQUESTS,
    STORED_DELAY_COLUMN,
    WEATHER_PAYLOADS,
)
from gatewind.session import build_session
from gatewind.sources.committed import Batch
from gatewind.sources.landing import read_landing_zone, stream_landing_zone
from gatewind.sources.tables import read_path
from gatewind.streaming import delays, flights, requests, weather
from gatewind.streaming.runner import Schedule

_COMMANDS: dict[str, Callable[..., None]] = {}
_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand. Its first parameter must be the Spark session."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_raw_responses(
    spark: SparkSession, flight_landing: str, weather_landing: str
) -> tuple[DataFrame, DataFrame]:
    return read_landing_zone(spark, flight_landing, FLIGHT_PAYLOADS), read_landing_zone(
        spark, weather_landing, WEATHER_PAYLOADS
    )


def _build_airports_df(spark: SparkSession, airport_codes: str) -> DataFrame:
    return create_literal_df(
        spark,
        [{"airport": code} for code in airport_codes.split(",")],
        "airport string",
    )


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


@command
def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    **parameters: object,
) -> None:
    """Run a predefined query, passing its parameters as extra options. Preview the result or write it to Parquet."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    _show_or_write(queries[name](spark, data_dir, **parameters), output)


@command
def backfill(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    airports: str,
    first_day: date,
    last_day: date,
    store: str,
    quarantine: str,
) -> None:
    """Backfill flight reports from the landing zone for a comma-separated list of airports and a date range."""
    airports_df = _build_airports_df(spark, airports)
    target = Destination(store, quarantine)
    ingest.backfill(
        spark, flight_landing, weather_landing, airports_df, first_day, last_day, target
    )


@command
def ingest_daily(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    store: str,
    quarantine: str,
) -> None:
    """Ingest request dates that have not been committed yet, with one commit per day."""
    ingest.ingest_daily(
        *_read_raw_responses(spark, flight_landing, weather_landing),
        Destination(store, quarantine),
    )


@command
def go_live(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    airports: str,
    first_day: date,
    last_day: date,
    expired_until: datetime,
    daily_until: date,
    folder: str,
) -> None:
    """Backfill, compact, expire, recover actual delays and catch up with the feed, then print the live store's path."""
    config = launching.Launch(first_day, last_day, expired_until, daily_until)
    stores = launching.Stores.below(folder)
    print(
        launching.go_live(
            spark,
            flight_landing,
            weather_landing,
            _build_airports_df(spark, airports),
            config,
            stores,
        ).path
    )


@command
def append_new(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    store: str,
    quarantine: str,
) -> None:
    """Append reported flights that are not already in the store."""
    ingest.append_new_flights(
        *_read_raw_responses(spark, flight_landing, weather_landing),
        Destination(store, quarantine),
    )


@command
def upsert(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    store: str,
    quarantine: str,
) -> None:
    """Upsert flight reports into the store, keeping the latest record for each reported flight."""
    ingest.upsert_flight_status(
        *_read_raw_responses(spark, flight_landing, weather_landing),
        Destination(store, quarantine),
    )


@command
def triage(
    spark: SparkSession, flight_landing: str, weather_landing: str, quarantine: str
) -> None:
    """Quarantine invalid responses and show counts by verdict, without writing to the store."""
    flight_audit_df = audit.audit_flight_payloads(
        spark, flight_landing, f"{quarantine}/flight_responses"
    )
    weather_audit_df = audit.audit_weather_payloads(
        spark, weather_landing, f"{quarantine}/weather"
    )
    for audit_df in (flight_audit_df, weather_audit_df):
        audit_df.groupBy("verdict").count().show()


@command
def plan_requests(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    airports: str,
    first_day: date,
    last_day: date,
    output: str,
) -> None:
    """Write the flight and weather requests still needed to complete a backfill."""
    raw_flights_df, raw_weather_df = _read_raw_responses(
        spark, flight_landing, weather_landing
    )
    audit.plan_flight_requests(
        raw_flights_df,
        _build_airports_df(spark, airports),
        first_day,
        last_day,
        f"{output}/flights",
    )
    audit.plan_weather_requests(raw_flights_df, raw_weather_df, f"{output}/weather")


@command
def load_flights(spark: SparkSession, source: str, store: str) -> None:
    """Load a Parquet table of flight records into a partitioned store."""
    ingest.load_flights(read_path(spark, source), store)


@command
def import_documents(
    spark: SparkSession, export: str, store: str, quarantine: str
) -> None:
    """Load a JSON Lines export of flight documents into a store."""
    ingest.import_documents(spark, export, Destination(store, quarantine))


@command
def export_documents(spark: SparkSession, store: str, output: str) -> None:
    """Export a store as JSON Lines documents."""
    maintenance.export_documents(read_path(spark, store), output)


@command
def load_airports(
    spark: SparkSession,
    csv: str,
    output: str,
    code_column: str = "iata",
    name_column: str = "airport_name",
) -> None:
    """Build the airport dimension table from a CSV file."""
    ingest.load_airports(spark, csv, output, code_column, name_column)


@command
def compact(spark: SparkSession, store: str, output: str) -> None:
    """Write a deduplicated copy of a store."""
    maintenance.compact_store(read_path(spark, store), output)


@command
def expire(
    spark: SparkSession, store: str, now: datetime, seconds_to_live: int, output: str
) -> None:
    """Write a copy of a store, dropping flights whose departure is older than the TTL at the given time."""
    maintenance.expire_flights(
        read_path(spark, store), now, timedelta(seconds=seconds_to_live), output
    )


@command
def tidy(spark: SparkSession, store: str, now: datetime, seconds_to_live: int) -> None:
    """Remove duplicate and expired flights in place, rewriting only the affected date partitions."""
    tidying.compact_and_expire(spark, store, now, timedelta(seconds=seconds_to_live))


@command
def repair_weather(
    spark: SparkSession, store: str, weather_landing: str, output: str
) -> None:
    """Write a copy of a store with missing weather data backfilled."""
    maintenance.repair_weather(
        read_path(spark, store),
        read_landing_zone(spark, weather_landing, WEATHER_PAYLOADS),
        output,
    )


@command
def recover_lateness(spark: SparkSession, store: str, output: str) -> None:
    """Write a copy of a store with scheduled times and actual delays for every flight."""
    maintenance.recover_true_lateness(read_path(spark, store), output)


@command
def merge_summary(
    spark: SparkSession, new_flights: str, batch: str, summary: str
) -> None:
    """Merge a named batch of flight records into the daily delay summary, skipping it if already merged."""
    maintenance.merge_daily_summary(
        read_path(spark, new_flights), Batch(batch), summary
    )


@command
def update_summary(spark: SparkSession, store: str, summary: str) -> None:
    """Incrementally update a store's daily delay summary, reading only the changes since the last update."""
    maintenance.update_daily_summary(spark, store, summary)


@command
def refresh_dashboard(
    spark: SparkSession,
    store: str,
    airports: str,
    output: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    delay: str = STORED_DELAY_COLUMN,
) -> None:
    """Rebuild the dashboard tables from a store and the airport dimension."""
    dashboard.refresh_dashboard(
        read_path(spark, store), read_path(spark, airports), cutoff, output, delay
    )


@command
def airport_history(
    spark: SparkSession,
    store: str,
    airports: str,
    airport_name: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    output: str | None = None,
) -> None:
    """List historical departures for the named airport. Preview the result or write it to Parquet."""
    _show_or_write(
        build_history_pages(
            read_path(spark, store), read_path(spark, airports), cutoff, airport_name
        ),
        output,
    )


@command
def train_forest(
    spark: SparkSession,
    store: str,
    model_root: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    trees: int = DEFAULT_FOREST_CONFIG.trees,
    max_depth: int = DEFAULT_FOREST_CONFIG.max_depth,
    label: str = STORED_DELAY_COLUMN,
) -> None:
    """Train a random forest on historical flights, save it, and print the model version."""
    config = ForestSettings(trees, max_depth)
    print(
        training.train_forest(
            read_path(spark, store), cutoff, model_root, config, label
        ).model_version
    )


@command
def train_linear(
    spark: SparkSession, store: str, run_folder: str, label: str = STORED_DELAY_COLUMN
) -> None:
    """Train the linear model on all flights, log the run, and print the run ID."""
    print(training.train_linear(read_path(spark, store), run_folder, label).run_id)


@command
def train_lateness(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    test_from: datetime,
    model_root: str,
) -> None:
    """Train a random forest on raw responses to predict actual delays, save it, and print the model version."""
    raw_flights_df, raw_weather_df = _read_raw_responses(
        spark, flight_landing, weather_landing
    )
    print(
        training.train_lateness(
            raw_flights_df, raw_weather_df, test_from, model_root
        ).model_version
    )


@command
def tune_forest(
    spark: SparkSession,
    store: str,
    depths: str,
    validation_from: datetime,
    test_from: datetime,
    run_folder: str,
) -> None:
    """Tune the random forest's max depth on a validation period, given a comma-separated list of candidates."""
    candidate_depths = [int(depth) for depth in depths.split(",")]
    experiments.tune_forest(
        read_path(spark, store),
        candidate_depths,
        validation_from,
        test_from,
        run_folder,
    ).show()


@command
def walk_forward(
    spark: SparkSession, store: str, first_week: date, weeks: int, run_folder: str
) -> None:
    """Run walk-forward validation of the linear model with weekly retraining."""
    week_starts = [first_week + timedelta(weeks=week) for week in range(weeks)]
    experiments.run_walk_forward_validation(
        read_path(spark, store), week_starts, run_folder
    ).show(weeks)


@command
def choose_model(spark: SparkSession, model_root: str, version: int) -> None:
    """Promote a model version to serving, making it the default when no version is specified."""
    ModelRoot(spark, model_root).serve(version)


@command
def score(
    spark: SparkSession,
    landing: str,
    model_root: str,
    output: str,
    version: int | None = None,
) -> None:
    """Score prediction requests from the landing zone with a registered model version."""
    scoring.score_requests(spark, landing, model_root, version, output)


@command
def score_by_run(
    spark: SparkSession, landing: str, run_folder: str, run_id: str, output: str
) -> None:
    """Score prediction requests from the landing zone with the model from a logged run."""
    scoring.score_requests_by_run(
        read_landing_zone(spark, landing, PREDICTION_REQUESTS),
        run_folder,
        run_id,
        output,
    )


@command
def score_one(
    spark: SparkSession,
    request: str,
    model_root: str,
    version: int | None = None,
    run_id: str | None = None,
) -> None:
    """Score one JSON request and print the prediction. If a run ID is given, the model root is its run folder."""
    model = (
        RunLog(spark, model_root).load(run_id)
        if run_id
        else ModelRoot(spark, model_root).load(version)
    )
    result = scoring.score_single_request(spark, request, model)
    if result.bad_fields:
        raise SystemExit(json.dumps({"bad_fields": result.bad_fields}))
    print(json.dumps({"prediction_delay": result.prediction_delay}))


@command
def forecast(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    model_root: str,
    output: str,
    version: int | None = None,
) -> None:
    """Forecast delays for flights reported before arrival using point-in-time weather, and show error by lead time."""
    responses = _read_raw_responses(spark, flight_landing, weather_landing)
    forecasts_df = forecasting.forecast_pending_flights(
        *responses, model_root, version, output
    )
    forecasting.compute_error_by_lead_time(forecasts_df).orderBy("lead_hours").show()


@command
def backtest(
    spark: SparkSession,
    store: str,
    model_root: str,
    output: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    version: int | None = None,
) -> None:
    """Backtest a model on flights at or after the cutoff, writing predictions alongside actuals."""
    scoring.backtest(read_path(spark, store), cutoff, model_root, version, output)


@command
def predict_flight(
    spark: SparkSession,
    store: str,
    airports: str,
    model_root: str,
    origin: str,
    destination: str,
    departure: datetime,
    cutoff: datetime = DEFAULT_CUTOFF,
    version: int | None = None,
) -> None:
    """Show the weather and predicted and actual delay for a flight, given airport names and local departure time."""
    flights_df = read_path(spark, store)
    airports_df = read_path(spark, airports)
    selection = Choice(origin, destination, departure)
    scoring.build_prediction_pages(
        flights_df, airports_df, cutoff, model_root, version, selection
    ).show(truncate=False, vertical=True)


@command
def evaluate_served(
    spark: SparkSession,
    landing: str,
    store: str,
    model_root: str,
    output: str,
    version: int | None = None,
    max_hours: float = 48.0,
) -> None:
    """Join predictions for requests in the landing zone to the matching flights and compute the daily error."""
    requests_df = read_landing_zone(spark, landing, PREDICTION_REQUESTS)
    flights_df = read_path(spark, store)
    scoring.evaluate_served_predictions(
        requests_df, flights_df, model_root, version, output, timedelta(hours=max_hours)
    )


@command
def refresh_and_retrain(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    airports: str,
    first_day: date,
    last_day: date,
    store: str,
    quarantine: str,
    model_root: str,
    run_folder: str,
) -> None:
    """Merge a date range into the store, retrain, and promote the new model if it performs at least as well."""
    config = refresh.Refresh(
        first_day, last_day, Destination(store, quarantine), model_root, run_folder
    )
    raw_flights_df, raw_weather_df = _read_raw_responses(
        spark, flight_landing, weather_landing
    )
    refresh.refresh_and_retrain(
        raw_flights_df, raw_weather_df, _build_airports_df(spark, airports), config
    ).orderBy("step_no").show()


@command
def stream_weather(
    spark: SparkSession,
    landing: str,
    hours: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Continuously update the hourly weather table."""
    weather_stream = stream_landing_zone(spark, landing, WEATHER_PAYLOADS)
    weather.maintain_hourly_weather(
        weather_stream, hours, quarantine, Schedule(checkpoint, interval)
    ).awaitTermination()


@command
def stream_ingest(
    spark: SparkSession,
    landing: str,
    hours: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream flight responses into the store, enriching them from the hourly weather table."""
    flight_stream = stream_landing_zone(spark, landing, FLIGHT_PAYLOADS)
    target = Destination(store, quarantine)
    flights.ingest_flights(
        flight_stream, hours, target, Schedule(checkpoint, interval)
    ).awaitTermination()


@command
def stream_board(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Continuously update the status board with the latest status of each flight."""
    flight_stream = stream_landing_zone(spark, landing, FLIGHT_PAYLOADS)
    flights.maintain_status_board(
        flight_stream, output, Schedule(checkpoint, interval)
    ).awaitTermination()


@command
def stream_late_weather(
    spark: SparkSession,
    flight_landing: str,
    weather_landing: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Join streaming flight reports with departure weather, regardless of which arrives first."""
    flight_stream = stream_landing_zone(spark, flight_landing, FLIGHT_PAYLOADS)
    weather_stream = stream_landing_zone(spark, weather_landing, WEATHER_PAYLOADS)
    weather.match_departure_weather(
        flight_stream, weather_stream, output, Schedule(checkpoint, interval)
    ).awaitTermination()


@command
def stream_delays(
    spark: SparkSession,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    layout: str = "store",
) -> None:
    """Continuously update hourly delay metrics per departure airport. The input layout is "store" or "parquet"."""
    flight_stream = delays.stream_stored_flights(spark, store, layout)
    delays.keep_hourly_delays(
        flight_stream, output, Schedule(checkpoint, interval)
    ).awaitTermination()


@command
def stream_episodes(
    spark: SparkSession,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    layout: str = "store",
) -> None:
    """Continuously update the disruption episodes table. The input layout is "store" or "parquet"."""
    flight_stream = delays.stream_stored_flights(spark, store, layout)
    delays.keep_disruption_episodes(
        flight_stream, output, Schedule(checkpoint, interval)
    ).awaitTermination()


@command
def stream_score(
    spark: SparkSession,
    landing: str,
    model_root: str,
    output: str,
    checkpoint: str,
    version: int | None = None,
    interval: str | None = None,
) -> None:
    """Score prediction requests as they arrive in the landing zone."""
    request_stream = stream_landing_zone(spark, landing, PREDICTION_REQUESTS)
    requests.score_requests(
        request_stream, model_root, version, output, Schedule(checkpoint, interval)
    ).awaitTermination()


@command
def stream_health(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Continuously track the scoring service's request volume and rejection rate."""
    request_stream = stream_landing_zone(spark, landing, PREDICTION_REQUESTS)
    requests.maintain_request_health(
        request_stream, output, Schedule(checkpoint, interval)
    ).awaitTermination()


def _get_converter(annotation: type) -> Callable[[str], object]:
    """Return the argparse converter for a type annotation. Lists are comma-separated and durations are in seconds."""
    value_type, *_ = get_args(annotation) or [annotation]
    converter = _CONVERTERS.get(value_type, value_type)
    return (
        (lambda text: [*map(converter, text.split(","))])
        if get_origin(annotation) is Sequence
        else converter
    )


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, skip: int
) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[skip:]:
        if parameter.kind is not inspect.Parameter.VAR_KEYWORD:
            is_required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_converter(parameter.annotation),
                required=is_required,
                default=None if is_required else parameter.default,
                help=None if is_required else "default: %(default)s",
            )


def build_parser(query_name: str | None = None) -> argparse.ArgumentParser:
    """Build the CLI parser, adding the parameters of ``query_name`` as options of the ``query`` subcommand."""
    parser = argparse.ArgumentParser(
        "gatewind", description="Flight delay and weather analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _add_options(subparser, function, skip=1)
        if function is query and query_name in all_queries():
            _add_options(subparser, all_queries()[query_name], skip=2)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command, reusing the active Spark session if there is one."""
    query_name_parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    query_name_parser.add_argument("--name")
    options = vars(
        build_parser(query_name_parser.parse_known_args(argv)[0].name).parse_args(argv)
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gatewind").setLevel(logging.INFO)
    command_name = options.pop("command")
    _COMMANDS[command_name](
        SparkSession.getActiveSession() or build_session(f"gatewind {command_name}"),
        **options,
    )
