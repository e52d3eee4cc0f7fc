"""Parquet tables with atomic, idempotent commits.

Spark's save modes are not safe for restartable jobs: ``append`` duplicates rows on retry, and ``overwrite``
deletes the old rows before the new ones are durable. Here each change is written to a new directory, and a small
commit file then lists the directories that make up the table::

    table/_commits/0000000002.json
    table/write_id=w1f0c.../departure_date=2024-10-03/part-....parquet

A failure before the commit leaves the table unchanged. Appends trigger tiered compaction, so a partition's directory
count grows only logarithmically with the number of appends. Nothing is ever deleted; see ``unused_folders``.
"""

import logging
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from gatewind.session import cached
from gatewind.sources.files import HadoopDirectory

logger = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"
_DEFAULT_PARTITION = "sole_partition"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Once a partition has this many directories in one tier, they are compacted into one directory in the next tier.
DIRS_PER_TIER = 8


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed to the table since this job opened it."""


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write, making replays a no-op. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class _PartMetadata(NamedTuple):
    """Metadata for a data directory: its partition, compaction tier, and min/max ``noted_date`` values."""

    partition: str
    tier: int = 0
    first_day: int | None = None
    last_day: int | None = None


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    folders: dict[str, _PartMetadata]
    schema: StructType

    @property
    def partitions(self) -> set[str]:
        """The partitions that contain staged rows."""
        return {part.partition for part in self.folders.values()}


@dataclass(frozen=True)
class _Commit:
    """The contents of a commit file: a full table snapshot, plus the directories of inserted and deleted rows."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, _PartMetadata] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)
    withdrawn: list[str] = field(default_factory=list)

    @classmethod
    def from_json(cls, content: dict) -> "_Commit":
        return cls(
            **content
            | {
                "folders": {
                    folder: _PartMetadata(*part)
                    for folder, part in content["folders"].items()
                }
            }
        )


def _commit_file_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:010d}.json"


class TransactionalTable:
    """A snapshot of a table taken when it is opened, plus any changes committed through this instance.

    ``partition_by`` names a date or simple ID column; partition values are passed as strings. Without a ``schema``, the
    table uses the schema of the written data. ``noted_date`` names the date column ``read_dated`` uses for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
        noted_date: str | None = None,
    ):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._partition_by = partition_by
        self._noted_date = noted_date
        self._declared = StructType.fromDDL(schema) if schema else None
        self._head = self._load(self._latest_version())

    def _load(self, version: int) -> _Commit:
        return (
            _Commit.from_json(self._folder.read_json(_commit_file_path(version)))
            if version
            else _Commit()
        )

    def rewind(self, version: int) -> None:
        """Reset this snapshot to an earlier version. The next commit builds on it, using the next version number."""
        if version != self.version:
            self._head = replace(self._load(version), number=self.version)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so a long log needs few probes."""
        upper_bound = 1
        while self._folder.has(_commit_file_path(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._folder.has(_commit_file_path(n)),
        )

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head.number

    @property
    def exists(self) -> bool:
        """Whether any job has written to this path, even without committing."""
        return self.version > 0 or bool(self._folder.names("write_id=*"))

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions."""
        return {part.partition for part in self._head.folders.values()}

    @property
    def batches(self) -> dict[str, int]:
        """The last committed batch number for each source."""
        return dict(self._head.batches)

    @property
    def schema(self) -> StructType | None:
        """The declared columns followed by any additional committed columns, or None if the schema is unknown."""
        fields = (
            StructType.fromJson(self._head.schema).toNullable().fields
            if self._head.schema
            else []
        )
        if self._declared:
            fields = [
                *self._declared,
                *[
                    column
                    for column in fields
                    if column.name not in self._declared.names
                ],
            ]
        return StructType(fields) or None

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None
            and self._head.batches.get(batch.source, -1) >= batch.number
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``. They are dates, so there are few enough to collect."""
        return {
            partition
            for (partition,) in df.select(self._partition_by)
            .distinct()
            .select(self._partition_name())
            .collect()
        }

    def _partition_name(self) -> Column:
        return coalesce(col(self._partition_by).cast("string"), lit(_NULL_PARTITION))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read committed rows from the given partitions (all by default)."""
        return self._read_folders(self.folders(partitions))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read committed rows from the partitions in ``df``, the only ones that could contain duplicates of its rows."""
        return self.read(self.partitions_of(df) if self._partition_by else None)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the given partitions (all by default)."""
        selected_partitions = self.partitions if partitions is None else set(partitions)
        return [
            folder
            for folder, part in self._head.folders.items()
            if part.partition in selected_partitions
        ]

    def read_dated(self, dates: Collection[date]) -> DataFrame:
        """Read rows whose ``noted_date`` is in ``dates``, skipping directories based on their min/max statistics."""
        epoch_days = [(day - date(1970, 1, 1)).days for day in dates]
        folders = [
            folder
            for folder, part in self._head.folders.items()
            if part.first_day is None
            or any(part.first_day <= day <= part.last_day for day in epoch_days)
        ]
        return self._read_folders(folders).filter(
            col(self._noted_date).isin(list(dates))
        )

    def _read_folders(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        if not (schema := schema or self.schema):
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        if not folders:
            return self.spark.range(0).select(
                *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def stream_commits(self, commits_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame with the ``number`` of each commit."""
        reader = self.spark.readStream.schema("number bigint")
        reader = (
            reader.option("maxFilesPerTrigger", commits_per_batch)
            if commits_per_batch
            else reader
        )
        return reader.json(f"{self.path}/{_COMMITS_DIR}/*.json")

    def read_changes(self, after_version: int, until_version: int) -> DataFrame:
        """Read the change feed between two versions, with ``sign`` 1 for inserted rows and -1 for deleted rows."""
        changes = [
            (commit.added, commit.withdrawn)
            for commit in map(self._load, range(after_version + 1, until_version + 1))
        ]
        inserted_df, deleted_df = (
            self._read_folders(
                [folder for change in changes for folder in change[index]]
            ).withColumn("sign", lit(sign))
            for index, sign in enumerate((1, -1))
        )
        return inserted_df.unionByName(deleted_df)

    def stage(self, df: DataFrame, tier: int = 0) -> StagedWrite:
        """Write ``df`` to a new directory, invisible to readers until ``commit``. Empty input writes no data files."""
        df = df.to(self.schema) if self._declared else df
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        output_df = self._lay_out(df)
        observation = Observation()
        if self._noted_date:
            # Collect each partition's distinct dates during the write to avoid reading the files back.
            dates = collect_set(
                struct(self._partition_name(), unix_date(self._noted_date))
            )
            output_df = output_df.observe(observation, dates.alias("dates"))
        output_df.write.parquet(
            f"{self.path}/{write_dir}",
            partitionBy=self._partition_by or _DEFAULT_PARTITION,
        )
        leaf_partitions = {
            leaf: leaf.rpartition("=")[2] for leaf in self._leaves(write_dir)
        }
        date_ranges = (
            self._noted_ranges(observation)
            if self._noted_date and leaf_partitions
            else {}
        )
        return StagedWrite(
            {
                leaf: _PartMetadata(partition, tier, *date_ranges.get(partition, ()))
                for leaf, partition in leaf_partitions.items()
            },
            df.schema,
        )

    def _lay_out(self, df: DataFrame) -> DataFrame:
        if not self._partition_by:
            return df.withColumn(_DEFAULT_PARTITION, lit("all"))
        # Rebalancing coalesces small partitions into few files and splits skewed partitions across tasks.
        return df.hint("rebalance", self._partition_by)

    def _noted_ranges(self, observation: Observation) -> dict[str, tuple[int, int]]:
        """Return each partition's min and max ``noted_date`` in epoch days, or an empty range if all are null."""
        days_by_partition = defaultdict(list)
        for partition, day in observation.get["dates"]:
            days_by_partition[partition] += [] if day is None else [day]
        return {
            partition: (min(days, default=1), max(days, default=0))
            for partition, days in days_by_partition.items()
        }

    def _leaves(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._folder.names(f"{folder}/*=*")]

    def commit(
        self,
        added: StagedWrite | None = None,
        *,
        rewritten: StagedWrite | None = None,
        replacing: Collection[str] = (),
        withdrawn: StagedWrite | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically add rows, replace the directories in ``replacing`` with ``rewritten``, and record the batch.

        Only the ``added`` and ``withdrawn`` rows appear in the change feed that downstream streams read.
        """
        replaced_folders = set(replacing)
        staged_writes = [staged for staged in (rewritten, added) if staged]
        folders = {
            folder: part
            for folder, part in self._head.folders.items()
            if folder not in replaced_folders
        }
        for staged in staged_writes:
            folders |= staged.folders
        batches = self._head.batches | ({batch.source: batch.number} if batch else {})
        has_all_columns = self.schema is not None and set(
            staged_writes[-1].schema.names
        ) <= set(self.schema.names)
        if has_all_columns and (folders, batches) == (
            self._head.folders,
            self._head.batches,
        ):
            return
        change_folders = [
            list(staged.folders) if staged else [] for staged in (added, withdrawn)
        ]
        head = _Commit(
            self.version + 1,
            staged_writes[-1].schema.jsonValue(),
            folders,
            batches,
            *change_folders,
        )
        temp_path = f"{_COMMITS_DIR}/{uuid.uuid4().hex}.draft"
        self._folder.write_json(temp_path, asdict(head))
        if not self._folder.rename_if_free(temp_path, _commit_file_path(head.number)):
            raise ConcurrentCommitError(
                f"{self.path} was changed by another job; run this one again"
            )
        self._head = head
        logger.info(
            "%s: version %d has %d folders", self.path, head.number, len(folders)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, unless the batch is already committed."""
        if not self.holds(batch):
            self.commit(self.stage(self._condense(df)), batch=batch)
            self._merge_folders()

    def _condense(self, df: DataFrame) -> DataFrame:
        return df

    def _merge_folders(self) -> None:
        tier = 0
        while tier <= max(
            (part.tier for part in self._head.folders.values()), default=-1
        ):
            tier_folders = {
                folder: part.partition
                for folder, part in self._head.folders.items()
                if part.tier == tier
            }
            folder_counts = Counter(tier_folders.values())
            if to_compact := [
                folder
                for folder, partition in tier_folders.items()
                if folder_counts[partition] >= DIRS_PER_TIER
            ]:
                self.commit(
                    rewritten=self.stage(
                        self._condense(self._read_folders(to_compact)), tier + 1
                    ),
                    replacing=to_compact,
                )
            tier += 1

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``df``, unless the batch is already committed."""
        if not self.holds(batch):
            self.commit(
                rewritten=self.stage(df),
                replacing=self.folders(partitions),
                batch=batch,
            )

    def update(
        self,
        added: DataFrame,
        outdated_df: DataFrame,
        keys: Sequence[str],
        batch: Batch | None = None,
    ) -> None:
        """Insert ``added`` and delete rows whose keys match ``outdated_df``, which must include the partition column."""
        partitions = self.partitions_of(outdated_df)
        staged_writes = {}
        if partitions:
            old_keys = outdated_df.select(struct(*keys).alias("old_key")).distinct()
            with cached(
                self.read(partitions).join(
                    old_keys, struct(*keys) == col("old_key"), "left"
                )
            ) as joined_df:
                conditions = {
                    "rewritten": isnull("old_key"),
                    "withdrawn": isnotnull("old_key"),
                }
                staged_writes = {
                    name: self.stage(joined_df.filter(condition).drop("old_key"))
                    for name, condition in conditions.items()
                }
        self.commit(
            self.stage(added),
            replacing=self.folders(partitions),
            batch=batch,
            **staged_writes,
        )
        self._merge_folders()

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Append rows whose keys are not already in the table. A key must always map to the same partition."""
        if not self.partitions:
            self.append(df, batch)
            return
        with cached(df):
            existing_keys = (
                self.read_near(df).select(struct(*keys).alias("held_key")).distinct()
            )
            self.append(
                df.join(existing_keys, struct(*keys) == col("held_key"), "left_anti"),
                batch,
            )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes``, applying ``combine`` to their existing rows and the changes."""
        if self.holds(batch):
            return
        changes = combine(changes)
        if not self.partitions:
            self.append(changes, batch)
            return
        with cached(changes):
            affected_partitions = self.partitions_of(changes)
            self.replace(
                combine(self.read(affected_partitions).unionByName(changes)),
                affected_partitions,
                batch,
            )

    def unused_folders(self) -> list[str]:
        """Return replaced or uncommitted directories. They can be deleted once no running job or stream needs them."""
        leaves = [
            leaf
            for folder in self._folder.names("write_id=*")
            for leaf in self._leaves(folder) or [folder]
        ]
        return [
            f"{self.path}/{leaf}" for leaf in leaves if leaf not in self._head.folders
        ]


class MergeOnReadTable(TransactionalTable):
    """A table for frequent small changes. Each is appended as partial rows, so write cost depends only on its size.

    ``combine`` reduces any set of partial rows to a smaller, equivalent set. It is applied on append, during
    compaction, and on read by ``current``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, partition_by, schema)
        self._combine = combine

    def _condense(self, df: DataFrame) -> DataFrame:
        return self._combine(df)

    def current(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read and combine the rows of the given partitions (all by default)."""
        return self._combine(self.read(partitions))
