"""Shared configuration and ``foreachBatch`` runner for the streaming jobs.

These jobs accept arbitrarily late data, so no watermark could ever evict state from Spark's state store. State lives
in the output table instead: each micro-batch appends partial results in one commit that also records its input, and
readers merge them. Spark replays the unfinished batch after a restart, and all input with a new checkpoint; writes are
idempotent, so a table ignores what it has already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatewind.sources.committed import Batch


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval, such as ``"1 minute"``.

    Without an ``interval``, the stream processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = None


def start_foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], None], schedule: Schedule
) -> StreamingQuery:
    """Start a query that calls ``handler`` with the DataFrame and batch id of each micro-batch."""
    aqe_enabled = stream.sparkSession.conf.get("spark.sql.adaptive.enabled")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        spark = batch_df.sparkSession
        # A streaming session may have adaptive execution disabled, but the batch jobs inside need it to handle skew.
        spark.conf.set("spark.sql.adaptive.enabled", aqe_enabled)
        # The query id and the batch numbers are both scoped to the checkpoint.
        handler(
            batch_df,
            Batch(
                f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
                batch_number,
            ),
        )

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", schedule.checkpoint
    )
    return writer.trigger(**trigger).start()
