"""Near-duplicate detection with SimHash, which maps similar texts to 64-bit fingerprints that differ in few bits."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from gatewind.llm.components import connected_components
from gatewind.llm.pivots import ROWS_PER_CELL, find_near_duplicate_edges
from gatewind.llm.rows import deduplicate_by_key, text_key, unique_column_name
from gatewind.llm.words import or_empty
from gatewind.operators.relational import left_join_skewed
from gatewind.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed fingerprint in which a bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted. A text
    shorter than ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_counts = np.zeros(64, np.int64)
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), "big", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of each full text as a long column."""

    @arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_texts(or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return doc_id, text_key, fingerprint, group_key and component_id for each input row.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and each group is a
    connected component. ``component_id`` is the group's smallest doc_id, or null if all its ids are null; ``group_key``
    identifies the group even when ids are null or duplicated. Texts with no words are grouped like any others.
    Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint(
        documents_df.select("doc_id", text_key().alias("text_key"), fingerprint)
    )
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, rows_per_cell)
    ).toDF("fingerprint", "root")
    keyed_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "group_key", coalesce("root", "fingerprint")
    )
    component_ids_df = keyed_df.groupBy("group_key").agg(
        F.min("first_id").alias("component_id")
    )
    groups_df = left_join_skewed(keyed_df, component_ids_df, ["group_key"]).select(
        "fingerprint", "group_key", "component_id"
    )
    return left_join_skewed(fingerprints_df, groups_df, ["fingerprint"])


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest doc_id, breaking ties deterministically."""
    groups_df = find_near_duplicate_groups(documents_df, shingle_words, max_distance)
    key_col = unique_column_name(documents_df, "key")
    document_key = struct("doc_id", "text_key")
    candidates_df = groups_df.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys_df = (
        candidates_df.groupBy("group_key")
        .agg(F.min(document_key).alias(key_col))
        .select(key_col)
    )
    keyed_df = documents_df.withColumn(
        key_col, struct("doc_id", text_key().alias("text_key"))
    )
    return (
        deduplicate_by_key(keyed_df, [key_col])
        .join(canonical_keys_df, key_col)
        .drop(key_col)
    )
