"""Assign records to weighted shards using rendezvous hashing.

Each shard gets a pseudorandom score for a record's key, and the highest-scoring shard is chosen. For a given key, the
score depends only on the shard's index and weight, so adding a shard or increasing its weight moves records only into
that shard, and only as many as its weight requires.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    input_file_name,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from gatewind.llm.rows import quoted_columns, row_hash, unique_column_name
from gatewind.operators.ordered import add_running_totals
from gatewind.session import checkpoint

_HOT_KEY_THRESHOLD = 1_000

# Duplicates of a row are distributed round-robin over this many positions in its shard.
_NUM_SALTS = 16


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return a key's shard as an index into ``weights``. Each shard receives keys in proportion to its weight.

    Keys are hashed as strings, and all null keys map to one shard. A weight of 0 disables a shard but keeps its index.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("weights must not be negative, and one must be positive")
    key_str = (col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_str, shard), 12) + 0.5) / 2**52
        return struct(
            try_divide(log(uniform), weight).alias("score"), shard.alias("shard")
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous, zero-based position within its shard.

    Rows in a shard are ordered by a hash of all columns, which gives a deterministic pseudorandom order. The hash is
    salted with the duplicate index, so up to 16 duplicates of a row are spread out rather than read consecutively in
    training. No task processes a whole shard: slots are computed from the hashes alone, and the full rows are shuffled
    once to join with them.
    """
    df = df.drop("shard", "slot")
    order_col, count_col, offsets_col = (
        unique_column_name(df, name) for name in ("order", "count", "firsts")
    )
    sharded_df = df.withColumns(
        {"shard": shard_for_key(key, weights), order_col: row_hash(df)}
    )
    offsets_df = checkpoint(
        _compute_slot_offsets(sharded_df.select("shard", order_col)).toDF(
            "shard", order_col, count_col, offsets_col
        )
    )
    total_rows, max_count = offsets_df.agg(F.sum(count_col), F.max(count_col)).first()
    skew_threshold = max(
        (total_rows or 0)
        // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _HOT_KEY_THRESHOLD,
    )

    def number_duplicates(subset_df: DataFrame) -> DataFrame:
        duplicate_index = (
            row_number()
            .over(Window.partitionBy("shard", order_col).orderBy(order_col))
            .cast("long")
            - 1
        )
        return subset_df.withColumn("slot", duplicate_index).join(
            offsets_df.hint("merge"), ["shard", order_col]
        )

    if (max_count or 0) <= skew_threshold:
        numbered_df = number_duplicates(sharded_df)
    else:
        # Safe to broadcast: each hot key exceeds the average partition size, so there are no more than partitions.
        hot_keys_df = broadcast(offsets_df.filter(col(count_col) > skew_threshold))
        non_skewed_df = number_duplicates(
            sharded_df.join(hot_keys_df, ["shard", order_col], "left_anti")
        )
        numbered_df = non_skewed_df.unionByName(
            _number_hot_key_rows(
                sharded_df.join(hot_keys_df, ["shard", order_col]), order_col
            )
        )
    slot = col(offsets_col)[(col("slot") % _NUM_SALTS).cast("int")] + floor(
        col("slot") / _NUM_SALTS
    )
    return numbered_df.withColumn("slot", slot).select(
        *quoted_columns(df), "shard", "slot"
    )


def _compute_slot_offsets(hashes_df: DataFrame) -> DataFrame:
    """Return the row count and the starting slot of each salt for every (shard, hash) pair."""
    count, salt = col("count"), col("turn")
    counts_df = hashes_df.toDF("shard", "order").groupBy("shard", "order").count()
    salted_df = counts_df.withColumn(
        "turn", explode(sequence(lit(0), least(count, lit(_NUM_SALTS)) - 1))
    )
    runs_df = salted_df.withColumns(
        {"size": ceil((count - salt) / _NUM_SALTS), "draw": xxhash64("order", "turn")}
    )
    cumulative_df = add_running_totals(
        runs_df, ["shard"], ["draw", "order", "turn"], ["size"]
    )
    salt_offset = struct("turn", (col("size_so_far") - col("size")).alias("slot"))
    return cumulative_df.groupBy("shard", "order", "count").agg(
        sort_array(collect_list(salt_offset))["slot"]
    )


def _number_hot_key_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Add each row's index among its duplicates as ``slot``, distributing identical rows across tasks."""
    packed_df = df.select(
        "shard", col(order_col).alias("order"), struct("*").alias("row")
    )
    indexed_df = checkpoint(
        packed_df.withColumns({"copy": monotonically_increasing_id(), "rows": lit(1)})
    )
    cumulative_df = add_running_totals(
        indexed_df, ["shard", "order"], ["copy"], ["rows"]
    )
    return cumulative_df.select("row.*", (col("rows_so_far") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows with ``shard`` and ``slot`` columns as Parquet under ``path/shard=N``. ``path`` must not exist.

    Each file holds a sorted range of slots. Returns the manifest: shard, file, first_slot and rows.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    grouped_by_file = written_df.select(
        "shard", "slot", input_file_name().alias("file")
    ).groupBy("shard", "file")
    return grouped_by_file.agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("rows")
    )
