"""Tests for rendezvous hashing, slot assignment and shard file output."""

import math
import struct
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from gatewind.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def get_rendezvous_shard(key: str, weights: list[float]) -> int:
    def compute_score(shard: int) -> float:
        hash_value = xxhash.xxh64_intdigest(
            struct.pack("<i", shard), xxhash.xxh64_intdigest(key.encode(), 42)
        )
        return math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    return max(
        (shard for shard, weight in enumerate(weights) if weight), key=compute_score
    )


def assert_contiguous_slots(sharded_df) -> None:
    assignments = collect_sorted(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_selects_highest_scoring_shard_in_proportion_to_weights(spark):
    weights = [1, 0, 2, 5]
    shards = [
        shard
        for _, shard in collect_sorted(
            spark.range(8000).withColumn("shard", shard_for_key("id", weights))
        )
    ]
    assert shards == [get_rendezvous_shard(str(key), weights) for key in range(8000)]
    assert Counter(shards) == pytest.approx({0: 1000, 2: 2000, 3: 5000}, rel=0.1)


def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark):
    assignments = collect_sorted(
        spark.range(9000).select(
            shard_for_key("id", [1] * 8).alias("old"),
            shard_for_key("id", [1] * 9).alias("new"),
        )
    )
    assert Counter(new for old, new in assignments if old != new) == pytest.approx(
        {8: 1000}, rel=0.1
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", weights)


def test_edge_case_rows_get_contiguous_slots_independent_of_partitioning(
    spark, configure
):
    df = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS * 20), *[(None, "a"), (3, "b")] * 3]
        )
    )
    sharded_df = assign_shards(df, [1, 1, 1])
    assert_contiguous_slots(sharded_df)
    assert set(collect_sorted(sharded_df, "order", "size", "first")) == {("mine",) * 3}
    assert len(set(collect_sorted(sharded_df, "doc_id", "shard"))) == len(
        set(collect_sorted(df, "doc_id"))
    )
    expected = collect_sorted(sharded_df, "doc_id", "text", "shard", "slot")
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted(
            assign_shards(df.repartition(5), [1, 1, 1]),
            "doc_id",
            "text",
            "shard",
            "slot",
        )
        == expected
    )
    assert assign_shards(df.limit(0), [1]).count() == 0


def test_slot_assignment_splits_skewed_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(9000).select(greatest(col("id") - 6000, lit(0)).alias("doc_id"))
    sharded_df = assign_shards(with_conflicting_columns(df), [1, 1])
    assert_contiguous_slots(sharded_df)
    assert sharded_df.count() == 9000
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in sharded_df.select(
                    spark_partition_id(), "slot"
                ).collect()
            ).values()
        )
        < 4000
    )


def test_duplicate_rows_are_rarely_adjacent(spark):
    df = spark.range(15_000).select((col("id") % 5000).alias("doc_id"))
    ordered_ids = [
        doc_id
        for _, _, doc_id in collect_sorted(
            assign_shards(df, [1] * 4), "shard", "slot", "doc_id"
        )
    ]
    assert (
        sum(first == second for first, second in pairwise(ordered_ids)) < 0.005 * 10_000
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path, as_on_a_cluster):
    manifest = write_shards(
        assign_shards(spark.range(500), [1, 1], key="id"), str(tmp_path / "shards")
    ).collect()
    assert sum(entry.rows for entry in manifest) == 500
    for entry in manifest[:3]:
        slots = [row.slot for row in spark.read.parquet(entry.file).collect()]
        assert slots == list(range(entry.first_slot, entry.first_slot + entry.rows))
