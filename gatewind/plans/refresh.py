"""Scheduled job that ingests new payloads, retrains, and promotes the new model if it is no worse than the served one.

Each completed step is recorded in a journal under the run name. Restarting the same run skips those steps, and the
steps are idempotent, so an interrupted one is safe to retry.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from gatewind.models.estimators import (
    DEFAULT_FOREST_CONFIG,
    FOREST_MODEL_TYPE,
    ForestSettings,
)
from gatewind.models.registry import ModelRoot, RunLog
from gatewind.operators import evaluation
from gatewind.operators.coverage import filter_payloads_to_grid
from gatewind.operators.flights import filter_recent
from gatewind.operators.relational import create_literal_df
from gatewind.plans.ingest import Destination, upsert_flight_status
from gatewind.plans.scoring import compare_with_model
from gatewind.plans.training import load_metrics, train_forest
from gatewind.schemas import STORED_DELAY_COLUMN
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.store import open_store
from gatewind.sources.tables import rebalance_partitions

JOURNAL_SCHEMA = """
    run_name string, step_no int, step string, outcome string, flights bigint,
    model_version bigint, model_mse double, previous_version bigint, previous_mse double"""


@dataclass(frozen=True)
class Refresh:
    """Configuration for one scheduled run: its request-day range and the store, model registry and run log paths.

    The last ``trial_days`` of the range are held out from training and used to compare the new and served models.
    """

    first_day: date
    last_day: date
    destination: Destination
    model_root: str
    run_folder: str
    trial_days: int = 1
    settings: ForestSettings = DEFAULT_FOREST_CONFIG

    @property
    def name(self) -> str:
        """The name that identifies this run in the journal."""
        return f"{self.first_day}/{self.last_day}"

    @property
    def run_id(self) -> str:
        """The deterministic training run id, stable across restarts."""
        return uuid.uuid5(uuid.NAMESPACE_URL, f"{self.run_folder}/{self.name}").hex

    @property
    def cutoff(self) -> datetime:
        """The start of the holdout period."""
        return datetime.combine(self.last_day, time.min) - timedelta(
            days=self.trial_days - 1
        )


def refresh_and_retrain(
    flight_payloads: DataFrame,
    weather_payloads: DataFrame,
    airports: DataFrame,
    config: Refresh,
) -> DataFrame:
    """Run any incomplete ``merge``, ``retrain`` and ``switch`` steps, and return this run's journal entries."""
    spark = flight_payloads.sparkSession
    journal = TransactionalTable(
        spark, f"{config.run_folder}/journal", schema=JOURNAL_SCHEMA
    )

    def read_journal_entries() -> DataFrame:
        return journal.read().filter(col("run_name") == config.name)

    def read_stored_flights() -> DataFrame:
        return open_store(spark, config.destination.store).read()

    steps: dict[str, Callable[[], dict]] = {
        "merge": lambda: _run_merge_step(
            flight_payloads, weather_payloads, airports, config
        ),
        "retrain": lambda: _run_retrain_step(read_stored_flights(), config),
        "switch": lambda: _run_switch_step(
            read_stored_flights(),
            read_journal_entries().filter(col("step") == "retrain").first(),
            config,
        ),
    }
    completed_steps = {
        step for (step,) in read_journal_entries().select("step").collect()
    }
    for step_no, (step, run_step) in enumerate(steps.items(), start=1):
        if step not in completed_steps:
            entry = run_step() | {
                "run_name": config.name,
                "step_no": step_no,
                "step": step,
            }
            journal.append(create_literal_df(spark, [entry], JOURNAL_SCHEMA))
    return read_journal_entries()


def _run_merge_step(
    flight_payloads: DataFrame,
    weather_payloads: DataFrame,
    airports: DataFrame,
    config: Refresh,
) -> dict:
    in_scope_payloads = filter_payloads_to_grid(
        flight_payloads, airports, config.first_day, config.last_day
    )
    store = upsert_flight_status(
        in_scope_payloads, weather_payloads, config.destination
    )
    return {"outcome": "merged", "flights": store.read().count()}


def _run_retrain_step(flights: DataFrame, config: Refresh) -> dict:
    """Train on the served model's label, unless an interrupted attempt of this run already published a model."""
    spark = flights.sparkSession
    run_id = config.run_id
    registry = ModelRoot(spark, config.model_root)
    served_version = registry.served_version()
    version = registry.version_of(run_id)
    if version is None:
        label = (
            STORED_DELAY_COLUMN
            if served_version is None
            else registry.label_of(served_version)
        )
        run = train_forest(
            flights,
            config.cutoff,
            config.model_root,
            config.settings,
            label,
            run_id=run_id,
        )
        version = run.model_version
    metrics = load_metrics(spark, registry.path_of(version))
    run_metadata = {
        "run_id": run_id,
        "model_type": FOREST_MODEL_TYPE,
        "model_version": version,
        "settings": json.dumps(
            {"refresh": config.name, "cutoff": config.cutoff.isoformat()}
        ),
        "artifact_path": registry.path_of(version),
    }
    RunLog(spark, config.run_folder).record(metrics | run_metadata)
    return {
        "outcome": "trained",
        "flights": metrics["pairs"],
        "model_version": version,
        "model_mse": metrics["mean_squared_error"],
        "previous_version": served_version,
    }


def _run_switch_step(flights: DataFrame, retrain_entry: Row, config: Refresh) -> dict:
    """Promote the new version if no model is served, or if it performs at least as well on the holdout period."""
    registry = ModelRoot(flights.sparkSession, config.model_root)

    def evaluate_on_holdout(model_version: int) -> dict:
        comparisons = compare_with_model(
            rebalance_partitions(filter_recent(flights, config.cutoff)),
            registry.load(model_version),
        )
        return (
            evaluation.pairs(comparisons)
            .agg(*evaluation.error_metrics())
            .first()
            .asDict()
        )

    version = retrain_entry.model_version
    previous_version = retrain_entry.previous_version
    metrics = evaluate_on_holdout(version)
    model_mse = metrics["mean_squared_error"]
    previous_mse = (
        None
        if previous_version is None
        else evaluate_on_holdout(previous_version)["mean_squared_error"]
    )
    should_promote = previous_version is None or (
        model_mse is not None and model_mse <= previous_mse
    )
    if should_promote:
        registry.serve(version)
    return {
        "outcome": "switched" if should_promote else "kept",
        "flights": metrics["pairs"],
        "model_version": version,
        "model_mse": model_mse,
        "previous_version": previous_version,
        "previous_mse": previous_mse,
    }
