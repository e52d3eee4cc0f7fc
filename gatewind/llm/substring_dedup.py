"""Exact substring deduplication: remove passages that occur earlier in the corpus, using difference-cover anchors.

A *window* is a fixed number of consecutive words. Shuffling a hash of every window would take one row per word.
Instead, only shorter *anchors* are hashed, and only at positions whose remainder modulo a period lies in a difference
cover. For any shift between two occurrences of a window, some offset below the period is a cover position in both, so
they share an aligned anchor. The job

1. finds the anchors that occur more than once;
2. extends each of them, word by word to the left and right, to all the windows that contain it;
3. finds the first occurrence of each such window and removes all the others from their texts.

Occurrences are never compared pairwise, and each step combines duplicates map-side, so a passage may appear in any
number of documents. Windows are compared by a 96-bit hash: for 10^12 windows, the collision probability is 10^-5.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    struct,
    unhex,
)

from gatewind.llm.arrays import (
    ranges_to_mask,
    expand_run_lengths,
    hash_windows,
    random_bits,
    is_run_start,
)
from gatewind.llm.rows import quoted_columns, text_key, unique_column_name
from gatewind.llm.words import Words, chunk_texts
from gatewind.session import checkpoint

WINDOW_WORDS = 20

_MAX_ID = np.iinfo(np.int64).max
_ANCHOR_CACHE_SIZE = 50_000

_DOCUMENT_KEYS = ["id", "key"]
_POSITIONS_SCHEMA = "id long, key long, start int"
_ANCHORS_SCHEMA = f"anchor long, {_POSITIONS_SCHEMA}, shared boolean"
_WINDOWS_SCHEMA = f"high long, low int, {_POSITIONS_SCHEMA}"
_DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class DifferenceCover:
    """A set of remainders whose pairwise differences cover every remainder modulo ``period``."""

    period: int = 13
    remainders: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        valid_remainders = [
            remainder for remainder in self.remainders if 0 <= remainder < self.period
        ]
        if len(
            {(a - b) % self.period for a in valid_remainders for b in valid_remainders}
        ) < max(self.period, 1):
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )


def remove_duplicate_substrings(
    documents_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs earlier; add n_words, n_removed and removed.

    Words are split on ASCII whitespace and must match exactly. An occurrence is earlier if it has a smaller doc_id, or
    a smaller offset in the same document, based on the original input. ``removed`` lists the half-open ranges of word
    indices that were removed, each with its trailing whitespace. The remaining text keeps its formatting, and null text
    becomes an empty string.

    Rows with the same id and text are treated as one document and get the same result. Null ids sort last, and
    different texts that share an id are ordered arbitrarily but deterministically.
    """
    if window_words < cover.period:
        raise ValueError("a window must be at least as long as the cover's period")
    steps = _Steps(window_words, cover)
    document_key = _document_key(documents_df)
    key_col, shared_col, firsts_col, result_col = (
        unique_column_name(documents_df, name)
        for name in ("document", "shared", "firsts", "cut")
    )
    keyed_df = documents_df.withColumn(key_col, document_key)

    def join_positions(positions_df: DataFrame, how: str) -> DataFrame:
        """Join on a single struct key, which forces a separate shuffle of the positions so Spark can split hot keys."""
        renamed_df = positions_df.withColumnsRenamed(
            {"shared": shared_col, "firsts": firsts_col}
        )
        rekeyed_df = renamed_df.withColumn(key_col, struct(*_DOCUMENT_KEYS)).drop(
            *_DOCUMENT_KEYS
        )
        return keyed_df.join(rekeyed_df.hint("merge"), key_col, how)

    texts_df = keyed_df.select(f"{key_col}.*", "text")
    shared_anchors_df = _find_shared_anchors(texts_df, steps)
    # An exact duplicate cannot contain a window's first occurrence, so only the originals' anchors are extended here.
    grouped_by_text = texts_df.groupBy(unhex(sha2("text", 256)))
    originals_df = grouped_by_text.agg(
        F.min(struct(*_DOCUMENT_KEYS)).alias("first")
    ).select("first.*")
    # Keep all columns so that both joins reuse the same shuffle of the documents.
    candidates_df = join_positions(
        shared_anchors_df.join(originals_df, _DOCUMENT_KEYS), "inner"
    )
    candidates_df = candidates_df.select(
        key_col, shared_col, "text", struct(*quoted_columns(documents_df.drop("text")))
    )
    windows_df = candidates_df.toDF("document", "shared", "text", "others").mapInArrow(
        steps.windows, _WINDOWS_SCHEMA
    )
    earliest_df = windows_df.groupBy("high", "low").agg(
        F.min(struct(*_DOCUMENT_KEYS, "start")).alias("first")
    )

    joined_df = join_positions(
        shared_anchors_df.join(
            _collect_positions_by_document(earliest_df.select("first.*"), "firsts"),
            _DOCUMENT_KEYS,
            "left",
        ),
        "left",
    )
    deduped_df = joined_df.withColumn(
        result_col,
        arrow_udf(steps.cut, _DEDUPED_TEXT_SCHEMA)("text", shared_col, firsts_col),
    )
    output_columns = {
        name: col(result_col)[name]
        for name in ("text", "n_words", "n_removed", "removed")
    }
    return deduped_df.withColumns(output_columns).drop(
        key_col, shared_col, firsts_col, result_col
    )


def _document_key(documents_df: DataFrame) -> Column:
    """Return a struct key that identifies a document and sorts in corpus order."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    # The text hash is only needed when ids are duplicated. A constant adds almost no shuffle cost.
    ids_are_unique = (
        documents_df.groupBy(sort_id).count().filter(col("count") > 1).isEmpty()
    )
    return struct(
        sort_id.alias("id"),
        (lit(0).cast("long") if ids_are_unique else text_key()).alias("key"),
    )


def _collect_positions_by_document(
    positions_df: DataFrame, output_col: str
) -> DataFrame:
    return positions_df.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set("start").alias(output_col)
    )


def _find_shared_anchors(texts_df: DataFrame, steps: "_Steps") -> DataFrame:
    """Return each document's positions of anchors that also occur elsewhere, omitting documents with none."""
    # An anchor's target partition depends on the preceding texts, so sort to keep task retries deterministic.
    anchors_df = texts_df.sortWithinPartitions(*_DOCUMENT_KEYS).mapInArrow(
        steps.anchors, _ANCHORS_SCHEMA
    )
    shared_df = (
        anchors_df.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_filter_shared_anchors, _POSITIONS_SCHEMA)
    )
    by_document_df = _collect_positions_by_document(shared_df, "shared")
    checkpointed_df = checkpoint(by_document_df)
    # The anchor shuffle is the largest, so clean it up now instead of waiting for garbage collection.
    by_document_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements of a sorted array that equal an adjacent element."""
    equals_previous = ~is_run_start(sorted_values)
    return equals_previous | np.roll(equals_previous, -1)


def _filter_shared_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of shared anchors from sorted batches. Each batch's last row is rechecked with the next."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        carryover = [batch[-1:]]
        is_shared = _is_duplicated(rows["anchor"].to_numpy()) | rows["shared"].to_numpy(
            zero_copy_only=False
        )
        yield rows.select(["id", "key", "start"]).filter(is_shared)


def _flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element of a list array, treating null lists as empty."""
    return (
        expand_run_lengths(lists.value_lengths().fill_null(0).to_numpy())[0],
        lists.flatten().to_numpy(),
    )


@dataclass(frozen=True)
class _Steps:
    """Executor-side steps of substring deduplication."""

    window_words: int
    positions: DifferenceCover

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash and position of every anchor, and whether this task already knows it is shared.

        One occurrence of a frequent anchor is enough to match those from other tasks. The rest get random hashes, which
        spreads them across partitions to avoid skew.
        """
        frequent_hashes = np.empty(0, np.uint64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                ids, keys, texts = batch[chunk].columns
                text_indices, starts, hashes = self._hash_anchors(Words.verbatim(texts))
                unique_hashes, first_indices, inverse, counts = np.unique_all(hashes)
                is_cached = np.isin(unique_hashes, frequent_hashes, assume_unique=True)
                shuffle_keys = random_bits(
                    len(hashes), seed=int(hashes.sum()) ^ abs(ids[0].as_py())
                )
                shuffle_keys[first_indices[~is_cached]] = unique_hashes[~is_cached]
                frequent_hashes = np.append(
                    frequent_hashes, unique_hashes[(counts > 1) & ~is_cached]
                )[-_ANCHOR_CACHE_SIZE:]
                position_columns = [
                    ids.take(text_indices),
                    keys.take(text_indices),
                    starts.astype(np.int32),
                ]
                columns = [
                    shuffle_keys.view(np.int64),
                    *position_columns,
                    (is_cached | (counts > 1))[inverse],
                ]
                yield pa.record_batch(
                    columns, ["anchor", "id", "key", "start", "shared"]
                )

    def _hash_anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of each anchor.

        The anchor length is the longest that fits in a window at every offset below the period.
        """
        anchor_length = self.window_words - self.positions.period + 1
        cover_mask = np.isin(
            np.arange(self.positions.period), self.positions.remainders
        )
        text_indices, starts = words.windows(anchor_length)
        is_anchor = (
            cover_mask[starts % len(cover_mask)]
            & (words.counts >= self.window_words)[text_indices]
        )
        text_indices = text_indices[is_anchor]
        starts = starts[is_anchor]
        return (
            text_indices,
            starts,
            hash_windows(
                words.hashes(), words.bounds[text_indices] + starts, anchor_length
            ),
        )

    def _extend(self, words: Words, anchor_positions: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a window containing one of the given anchors."""
        text_indices, starts = _flatten(anchor_positions)
        leftmost = np.maximum(starts - self.positions.period + 1, 0)
        rightmost = np.minimum(starts, words.counts[text_indices] - self.window_words)
        return ranges_to_mask(
            words.bounds[text_indices] + leftmost,
            words.bounds[text_indices] + rightmost + 1,
            len(words.starts),
        )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash and position of every window that contains a shared anchor."""
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words = Words.verbatim(batch["text"][chunk])
                hashes = words.hashes()
                starts = np.flatnonzero(self._extend(words, batch["shared"][chunk]))
                text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
                hash_high = hash_windows(
                    hashes, starts, self.window_words, seed=1
                ).view(np.int64)
                hash_low = hash_windows(
                    hashes, starts, self.window_words, seed=2
                ).astype(np.int32)
                ids, keys = batch["document"][chunk].take(text_indices).flatten()
                columns = [
                    hash_high,
                    hash_low,
                    ids,
                    keys,
                    (starts - words.bounds[text_indices]).astype(np.int32),
                ]
                yield pa.record_batch(columns, ["high", "low", "id", "key", "start"])

    def cut(
        self, texts: pa.Array, shared_anchors: pa.Array, first_occurrences: pa.Array
    ) -> pa.Array:
        """Remove the windows that contain a shared anchor, except for their first occurrences."""
        return pa.concat_arrays(
            [
                self._cut_chunk(
                    texts[chunk], shared_anchors[chunk], first_occurrences[chunk]
                )
                for chunk in chunk_texts(texts)
            ]
        )

    def _cut_chunk(
        self, texts: pa.Array, shared_anchors: pa.Array, first_occurrences: pa.Array
    ) -> pa.Array:
        words = Words.verbatim(texts)
        is_duplicate, (text_indices, starts) = self._extend(
            words, shared_anchors
        ), _flatten(first_occurrences)
        is_duplicate[words.bounds[text_indices] + starts] = False
        duplicate_starts = np.flatnonzero(is_duplicate)
        text_indices = np.searchsorted(words.bounds, duplicate_starts, side="right") - 1
        is_range_start = is_run_start(text_indices) | (
            np.diff(duplicate_starts, prepend=0) > self.window_words
        )
        text_indices = text_indices[is_range_start]
        range_starts = duplicate_starts[is_range_start]
        range_ends = duplicate_starts[np.roll(is_range_start, -1)] + self.window_words

        text_ends = words.text_starts[1:] - 1
        start_bytes = words.starts[range_starts]
        end_bytes = np.minimum(
            np.append(words.starts, len(words.data))[range_ends],
            text_ends[text_indices],
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[text_ends] = False
        for start, end in zip(start_bytes.tolist(), end_bytes.tolist()):
            keep_mask[start:end] = False
        sizes = (
            text_ends
            - words.text_starts[:-1]
            - np.bincount(text_indices, end_bytes - start_bytes, len(texts))
        )
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        data = np.frombuffer(words.data, np.uint8)[keep_mask]
        deduped_texts = pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
        )

        word_offsets = words.bounds[text_indices]
        ranges = pa.StructArray.from_arrays(
            [range_starts - word_offsets, range_ends - word_offsets], ["start", "end"]
        )
        removed = pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), ranges
        )
        columns = [
            deduped_texts,
            words.counts,
            np.bincount(text_indices, range_ends - range_starts, len(texts)).astype(
                np.int64
            ),
            removed,
        ]
        return pa.StructArray.from_arrays(
            columns, ["text", "n_words", "n_removed", "removed"]
        )
