"""Model storage: a registry of numbered version directories and a run log keyed by run ID."""

import uuid
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from gatewind.models.estimators import MANIFEST_FILE, DelayModel
from gatewind.operators.relational import create_literal_df
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.files import HadoopDirectory

RUN_SCHEMA = """
    run_id string, model_type string, model_version bigint, pairs bigint,
    mean_squared_error double, mean_absolute_error double, r2_score double,
    settings string, artifact_path string, recorded_at timestamp"""
_PREDICTION_SCHEMA = (
    "run_id string, record_id bigint, predicted_s double, actual_s double"
)


class UnknownModelError(LookupError):
    """Raised when no fully saved model exists for a version or run ID."""


def generate_run_id() -> str:
    """Return a random 32-character hexadecimal run ID."""
    return uuid.uuid4().hex


class ModelRoot:
    """A directory of models versioned from 1. Each is staged in a draft directory and published by a single rename."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)

    def path_of(self, version: int) -> str:
        """Return the directory path of a model version."""
        return f"{self._folder.path}/{version}"

    def versions(self) -> list[int]:
        """Return the loadable model versions in ascending order."""
        version_dirs = [name for name in self._folder.names() if name.isdecimal()]
        return sorted(
            int(name)
            for name in version_dirs
            if self._folder.has(f"{name}/{MANIFEST_FILE}")
        )

    def new_draft(self) -> str:
        """Return a unique staging path for a model and its reports."""
        return f"{self._folder.path}/drafts/{uuid.uuid4().hex}"

    def publish(self, draft_path: str, run_id: str | None = None) -> int:
        """Publish a draft as the lowest unused version and record its run ID. Existing versions are never modified."""
        existing = set(self._folder.names())
        draft_dir = draft_path.removeprefix(f"{self._folder.path}/")
        if run_id:
            self._folder.write_json(
                f"{draft_dir}/run-{run_id}.json", {"run_id": run_id}
            )
        return next(
            n
            for n in count(1)
            if str(n) not in existing and self._folder.rename_if_free(draft_dir, str(n))
        )

    def version_of(self, run_id: str) -> int | None:
        """Return the version published by a run, or None if there is none."""
        return next(
            (
                version
                for version in self.versions()
                if self._folder.has(f"{version}/run-{run_id}.json")
            ),
            None,
        )

    def save(self, model: DelayModel) -> int:
        """Save a model as a new version."""
        draft_path = self.new_draft()
        model.save(draft_path)
        return self.publish(draft_path)

    def resolve(self, version: int | None = None) -> int:
        """Return the given version, defaulting to the served one. Raise if it is missing or incomplete."""
        resolved_version = self.served_version() if version is None else version
        self._require(resolved_version)
        return resolved_version

    def load(self, version: int | None = None) -> DelayModel:
        """Load a model version, defaulting to the served one."""
        return DelayModel.load(self.spark, self.path_of(self.resolve(version)))

    def label_of(self, version: int) -> str:
        """Return a version's label column without loading the model."""
        return self._folder.read_json(f"{self.resolve(version)}/{MANIFEST_FILE}")[
            "label"
        ]

    def serve(self, version: int) -> None:
        """Set the served version, which is used when no version is specified."""
        self._require(version)
        self._served().replace(
            create_literal_df(
                self.spark, [{"model_version": version}], "model_version bigint"
            )
        )

    def served_version(self) -> int | None:
        """Return the served version, or None if it has not been set."""
        served_table = self._served()
        return (
            served_table.read().first().model_version if served_table.version else None
        )

    def _served(self) -> TransactionalTable:
        return TransactionalTable(self.spark, f"{self._folder.path}/served")

    def _require(self, version: int | None) -> None:
        if version is None or not self._folder.has(f"{version}/{MANIFEST_FILE}"):
            requested = (
                "served model" if version is None else f"model version {version}"
            )
            raise UnknownModelError(
                f"{self._folder.path} has no {requested}; its versions are {self.versions()}"
            )


class RunLog:
    """A table of runs and their metrics, with an artifact directory per run. Recording a run is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _table(self) -> TransactionalTable:
        return TransactionalTable(self.spark, f"{self.path}/runs", schema=RUN_SCHEMA)

    def artifact_path(self, run_id: str) -> str:
        """Return the directory for a run's model and reports."""
        return f"{self.path}/artifacts/{run_id}"

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        return self._table().read()

    def pairs(self) -> TransactionalTable:
        """Return the table of test set predictions and actual delays, partitioned by run ID."""
        return TransactionalTable(
            self.spark, f"{self.path}/predictions", "run_id", _PREDICTION_SCHEMA
        )

    def unrecorded(self, runs: DataFrame) -> list[str]:
        """Collect the run IDs not yet recorded. The result is small: one ID per training run, not per flight."""
        run_ids = runs.select("run_id").dropna().distinct()
        return [
            run_id
            for (run_id,) in run_ids.join(self.runs(), "run_id", "left_anti").collect()
        ]

    def record(self, *runs: Mapping[str, object]) -> None:
        """Record finished runs, each given as a mapping of ``RUN_SCHEMA`` columns to values."""
        self.record_all(create_literal_df(self.spark, runs, RUN_SCHEMA))

    def record_all(self, runs: DataFrame) -> None:
        """Record a DataFrame of finished runs, filling missing columns with null."""
        table = self._table()
        aligned_runs = table.read(()).unionByName(runs, allowMissingColumns=True)
        table.append_missing(
            aligned_runs.withColumn("recorded_at", current_timestamp()), ["run_id"]
        )

    def load(self, run_id: str) -> DelayModel:
        """Load the model of a recorded run."""
        run = (
            self.runs().filter(col("run_id") == run_id).select("artifact_path").first()
        )
        if run is None or run.artifact_path is None:
            raise UnknownModelError(
                f"{self.path} records no run {run_id} with a saved model"
            )
        return DelayModel.load(self.spark, run.artifact_path)
