"""Receipts that track what a store has ingested, even after its rows are merged, compacted or expired.

Every ingestion job checks the receipts first, so each response is stored exactly once, regardless of which jobs receive
it or in what order. The receipts are a ``KeyLedger`` inside the store's directory. They take effect only with the
store's own commit, which records just the ledger version. The status board tracks its receipts the same way.

A flight *loaded* from another table or an export is identified by its departure date and record id, and its receipt is
one bit in a bitmap. Ids are sequential, so a row with a 64-bit bitmap covers up to 64 flights.
"""

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from gatewind.operators.relational import (
    broadcast_if_small,
    create_literal_df,
    left_join_skewed,
    estimated_size_bytes,
)
from gatewind.sources.committed import Batch, TransactionalTable
from gatewind.sources.timed import KeyLedger

JobType = Literal["backfill", "daily", "stream", "append", "upsert"]

_TABLE_NAME = "receipts"

# A receipt represents a response (is_loaded if the store has only seen already processed flights from it), a block of
# loaded flights, or a day closed by the daily ingest (identified by request_date alone).
_SCHEMA = """
    payload_id bigint, fetched_at timestamp, taken_by string, is_loaded boolean,
    record_block struct<departure_date date, number bigint>, record_bits bigint, request_date date"""


def _record_block() -> Column:
    return struct("departure_date", shiftright("record_id", 6).alias("number"))


def _record_bit() -> Column:
    bit_index = zeroifnull(col("record_id").bitwiseAND(63)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _broadcast_receipts_if_small(receipts: DataFrame) -> DataFrame:
    return broadcast_if_small(receipts, receipts.agg(estimated_size_bytes()).first()[0])


class Receipts:
    """A store's ingestion receipts as of its current version.

    Write methods return the batch id that the store must commit its rows with, or None if nothing is new.
    """

    def __init__(self, store: TransactionalTable):
        self._store = store

    def _open(self) -> KeyLedger:
        return KeyLedger(
            self._store,
            f"{self._store.path}/{_TABLE_NAME}",
            "request_date",
            "fetched_at",
            _SCHEMA,
            "payload_id",
        )

    @property
    def exist(self) -> bool:
        """Whether the store has ever committed receipts."""
        return _TABLE_NAME in self._store.batches

    def read(self) -> DataFrame:
        """Read all receipts. A response receipt has payload_id, fetched_at, request_date and ``taken_by`` (the job)."""
        return self._open().read()

    def mark(
        self, responses: DataFrame, request_days: Collection[date] | None = None
    ) -> DataFrame:
        """Add ``taken_by`` (null for new responses) to rows with payload_id, fetched_at and request_date.

        Only receipts near the responses' fetch times are read. Passing ``request_days`` reads those partitions instead,
        which avoids an extra pass over the input.
        """
        ledger = self._open()
        days = None if request_days is None else [str(day) for day in request_days]
        if not ledger.folders(days):
            return responses.withColumn("taken_by", lit(None).cast("string"))
        existing = (
            ledger.read_near(responses) if days is None else ledger.read(days)
        ).filter(isnotnull("payload_id"))
        return responses.join(
            _broadcast_receipts_if_small(existing.select("payload_id", "taken_by")),
            "payload_id",
            "left",
        )

    def not_taken_in(
        self, payloads: DataFrame, request_days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the raw responses that have no receipt, without parsing their bodies."""
        dated = payloads.withColumn("request_date", col("requested_at").cast("date"))
        return (
            self.mark(dated, request_days)
            .filter(isnull("taken_by"))
            .select(*payloads.columns)
        )

    def not_loaded(self, df: DataFrame) -> DataFrame:
        """Return the store rows that were never loaded and whose response was never ingested into this store."""
        ledger = self._open()
        block_date = col("record_block.departure_date")
        if not ledger.folders():
            return df
        feed_rows = df.filter(isnotnull("payload_id"))
        existing = ledger.read_near(
            feed_rows.withColumn("fetched_at", col("inserted_at"))
        )
        unseen = feed_rows.join(
            existing.filter(isnull("is_loaded")).select("payload_id"),
            "payload_id",
            "left_anti",
        )
        candidates = (
            df.filter(isnull("payload_id"))
            .unionByName(unseen)
            .withColumn("record_block", _record_block())
        )

        min_date, max_date = df.agg(
            F.min("departure_date"), F.max("departure_date")
        ).first()
        blocks = ledger.read().filter(
            isnull("request_date")
            & (block_date.isNull() | block_date.between(min_date, max_date))
        )
        bitmaps = blocks.groupBy("record_block").agg(
            bit_or("record_bits").alias("record_bits")
        )
        is_new = zeroifnull("record_bits").bitwiseAND(_record_bit()) == 0
        return (
            left_join_skewed(
                candidates, _broadcast_receipts_if_small(bitmaps), ["record_block"]
            )
            .filter(is_new)
            .select(*df.columns)
        )

    def closed_days(self, days: Collection[date]) -> set[date]:
        """Return the subset of request days that the daily ingest has committed."""
        day_markers = (
            self._open().read([str(day) for day in days]).filter(isnull("payload_id"))
        )
        return (
            {day for (day,) in day_markers.select("request_date").collect()}
            if self.exist
            else set()
        )

    def note(
        self, responses: DataFrame, job: JobType, closing: date | None = None
    ) -> Batch | None:
        """Write missing receipts for responses (payload_id, fetched_at, request_date), and optionally close a day."""
        if closing:
            day_marker = create_literal_df(
                responses.sparkSession, [{"request_date": closing}], _SCHEMA
            )
            responses = responses.unionByName(day_marker, allowMissingColumns=True)
        ledger = self._open()
        ledger.append_missing(
            responses.withColumn("taken_by", lit(job)), ["payload_id", "request_date"]
        )
        return ledger.batch

    def note_loaded(self, df: DataFrame) -> Batch | None:
        """Write receipts for store rows loaded from an external source, and for any responses they derive from."""
        ledger = self._open()
        job = coalesce(F.min("loaded_by"), lit("load")).alias("taken_by")
        by_payload = df.filter(isnotnull("payload_id")).groupBy(
            "payload_id", "request_date"
        )
        responses = by_payload.agg(
            F.min("inserted_at").alias("fetched_at"), job, lit(True).alias("is_loaded")
        )
        if ledger.folders():
            responses = responses.join(
                ledger.read_near(responses).select("payload_id"),
                "payload_id",
                "left_anti",
            )
        blocks = df.groupBy(_record_block().alias("record_block")).agg(
            bit_or(_record_bit()).alias("record_bits")
        )
        ledger.append(blocks.unionByName(responses, allowMissingColumns=True))
        return ledger.batch

    def take_over(self, other: "Receipts") -> Batch | None:
        """Replace these receipts with another store's, before overwriting this store with that store's rows."""
        ledger = self._open()
        ledger.replace(other.read())
        return ledger.batch
