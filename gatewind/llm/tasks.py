"""Helpers for broadcasting objects to Python workers and rebatching sorted Arrow data within tasks."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Serializes a value and its class definitions with cloudpickle, and unpickles as the unwrapped value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker receives it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``min_rows`` rows, keeping each key's rows together."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            if split_index := int(np.searchsorted(keys, keys[-1])):
                yield table[:split_index]
                buffer = table[split_index:].to_batches()
                buffered_rows = buffered_rows - split_index
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
