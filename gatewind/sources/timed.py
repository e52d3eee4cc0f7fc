"""Tables with unique keys, where a duplicate has the same event time as its original.

A batch can only duplicate rows with the same event times, so the duplicate lookup filters on a few time ranges. Files
are sorted by time, and Parquet statistics let the scan skip all other files and pages. The lookup cost therefore
depends on the data in the batch's time ranges, not on how many batches were already written that day.

Late-arriving rows would widen the lookup. When ids are assigned on arrival, a late row still has a higher id than any
stored row, so the lookup also filters on the batch's id range.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)

from gatewind.functions.times import MICROS_PER_SECOND
from gatewind.sources.committed import Batch, TransactionalTable

# Event times are aggregated into buckets of this size, so a batch's time span bounds what is collected to the driver.
_CELL_MICROS = 600 * MICROS_PER_SECOND

# Above this limit the closest ranges are merged, which reads more rows but never misses one.
MAX_RANGES = 32


class TimeIndexedTable(TransactionalTable):
    """A transactional table whose ``append_missing`` scans only the batch's ranges of the timestamp column ``time``.

    ``serial`` optionally names an integer id column that a duplicate also shares with its original. Correctness does
    not depend on the order of the ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        time: str,
        schema: str | None = None,
        serial: str | None = None,
    ):
        super().__init__(spark, path, partition_by, schema)
        self._time = time
        self._serial = col(serial) if serial else lit(0)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the partitions, time ranges and id range of ``df``. Nulls match other nulls."""
        time = col(self._time)
        micros = unix_micros(self._time)
        serial = self._serial
        agg_exprs = [
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
            array_compact(array(F.min(serial), F.max(serial))).alias("ids"),
            collect_set(self._partition_name()).alias("partitions"),
        ]
        buckets = df.groupBy(floor(micros / _CELL_MICROS)).agg(*agg_exprs).collect()
        ranges = coalesce_ranges(
            [
                (bucket.first, bucket.last)
                for bucket in buckets
                if bucket.first is not None
            ]
        )
        predicates = [
            time.between(*[timestamp_micros(lit(bound)) for bound in bounds])
            for bounds in ranges
        ]
        predicates += [time.isNull() for bucket in buckets if bucket.first is None]
        candidates = self.read(
            {name for bucket in buckets for name in bucket.partitions}
        ).filter(reduce(or_, predicates, lit(False)))
        ids = [bound for bucket in buckets for bound in bucket.ids]
        return candidates.filter(
            serial.isNull()
            | (serial.between(min(ids), max(ids)) if ids else lit(False))
        )

    def _lay_out(self, df: DataFrame) -> DataFrame:
        return super()._lay_out(df).sortWithinPartitions(self._partition_by, self._time)


class KeyLedger(TimeIndexedTable):
    """Tracks the keys ingested by another table, its ``owner``.

    A job writes new keys here first, then commits the owner's rows with ``batch``, which references this version. If
    the job stops in between or loses a commit race, the owner never references that version and its keys are ignored.
    """

    def __init__(
        self,
        owner: TransactionalTable,
        path: str,
        partition_by: str,
        time: str,
        schema: str,
        serial: str,
    ):
        super().__init__(owner.spark, path, partition_by, time, schema, serial)
        self._name, self._opened_at = self.path.rpartition("/")[2], self.version
        self.rewind(owner.batches.get(self._name, 0))

    @property
    def batch(self) -> Batch | None:
        """The batch id that the owner must commit with, or None if there are no new keys."""
        return (
            Batch(self._name, self.version) if self.version > self._opened_at else None
        )


def coalesce_ranges(
    ranges: Sequence[tuple[int, int]], limit: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``limit`` covering ranges, splitting at the widest gaps."""
    ordered = sorted(ranges)
    widest_gaps = sorted(
        range(1, len(ordered)), key=lambda i: ordered[i - 1][1] - ordered[i][0]
    )[: limit - 1]
    splits = sorted(widest_gaps)
    return [
        (ordered[start][0], ordered[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(ordered)])
        if end
    ]
