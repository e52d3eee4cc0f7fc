"""BM25 index over a benchmark's test items, built by Spark in shards of bounded size.

Terms are word bigrams, ignoring case and punctuation. Both questions and answers are indexed, and long ones are split
into chunks (``piece`` in the schema). Each chunk's BM25 weights are normalized to sum to 1, so a score is a fraction of
the chunk's self-match score and one threshold works for all lengths. Corpus statistics are computed over all items,
independently of sharding.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, log1p

from gatewind.llm.arrays import (
    ranges_to_mask,
    find_in_sorted,
    hash_windows,
    is_run_start,
)
from gatewind.llm.wand import BlockMaxIndex
from gatewind.llm.words import Words, chunk_texts
from gatewind.operators.relational import left_join_skewed
from gatewind.session import checkpoint

FIELDS = ("question", "answer")
TERMS_PER_CHUNK = 64

_K1, _B = 1.2, 0.75
_POSTINGS_SCHEMA = (
    "shard int, item long, piece long, length long, term long, repeats long"
)


class Tokens(NamedTuple):
    """Term hashes, each with the index of its source text or passage (``owners``) and its position (``places``).

    Unigrams can be included so that one-word answers can be verified. They have no weight and are not part of n-grams.
    """

    owners: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    is_single: np.ndarray

    @classmethod
    def of(cls, words: Words, include_unigrams: bool = False) -> "Tokens":
        hashes, parts = words.hashes(), []
        for ngram_size in (2, 1) if include_unigrams else (2,):
            text_indices, positions = words.windows(ngram_size)
            terms = hash_windows(
                hashes, words.bounds[text_indices] + positions, ngram_size
            ).view(np.int64)
            parts.append(
                (text_indices, positions, terms, np.full(len(terms), ngram_size == 1))
            )
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selector: np.ndarray | slice) -> "Tokens":
        return Tokens(*(column[selector] for column in self))


class Hit(NamedTuple):
    """A passage-item match. ``covered`` lists the matched word positions in the item, question first, then answer."""

    passage: int
    item: int
    score: float
    covered: list[int]


@dataclass(frozen=True)
class Shard:
    """One index shard: item IDs, word hashes per field, the chunk index, a chunk-to-item mapping and the vocabulary."""

    items: np.ndarray
    fields: tuple[pa.ListArray, pa.ListArray]
    pieces: BlockMaxIndex
    piece_items: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, postings: pa.Table) -> "Shard":
        items = items.sort_by("item")
        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "piece", "term")]
        )
        posting_items, chunk_ids, terms, weights = (
            postings[name].to_numpy() for name in ("item", "piece", "term", "weight")
        )
        is_chunk_start = is_run_start(posting_items) | is_run_start(chunk_ids)
        chunk_indices = np.cumsum(is_chunk_start) - 1
        item_ids = items["item"].to_numpy()
        index = BlockMaxIndex.build(
            terms,
            chunk_indices,
            weights / np.bincount(chunk_indices, weights)[chunk_indices],
        )

        texts = [items[name].combine_chunks() for name in FIELDS]
        fields = [*map(Words.normalized, texts)]
        combined = Words.normalized(pc.binary_join_element_wise(*texts, " "))
        unigrams = [
            hash_windows(words.hashes(), words.bounds[:-1][words.counts == 1], 1)
            for words in fields
        ]
        vocabulary = np.union1d(
            Tokens.of(combined).terms, np.concatenate(unigrams).view(np.int64)
        )
        hashes = tuple(
            pa.ListArray.from_arrays(words.bounds, words.hashes()) for words in fields
        )
        return cls(
            item_ids,
            hashes,
            index,
            np.searchsorted(item_ids, posting_items[is_chunk_start]),
            vocabulary,
        )

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self) | {"pieces": vars(self.pieces)})

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        state = pickle.loads(content)
        return cls(**state | {"pieces": BlockMaxIndex(**state["pieces"])})

    def known(self, tokens: Tokens) -> Tokens:
        """Filter tokens to this shard's vocabulary. Other tokens cannot contribute to a score or an overlap."""
        return tokens.take(find_in_sorted(self.vocabulary, tokens.terms)[0])

    def hits(
        self, passages: Tokens, min_score: float, ngram_size: int
    ) -> Iterator[Hit]:
        """Query the index with each passage and yield the retrieved items that share at least one n-gram with it."""
        scores = {}
        for passage, chunk_idx, score in self.pieces.search(
            passages.owners, passages.terms, min_score
        ):
            pair = passage, self.piece_items[chunk_idx]
            scores[pair] = max(round(score, 9), scores.get(pair, 0))
        passages = passages.take(
            np.isin(passages.owners, [passage for passage, _ in scores])
        )
        passages = passages.take(
            np.lexsort((passages.places, passages.is_single, passages.owners))
        )
        for (passage, item_idx), score in scores.items():
            passage_tokens = passages.take(
                slice(*np.searchsorted(passages.owners, [passage, passage + 1]))
            )
            fields = [field[item_idx].values.to_numpy() for field in self.fields]
            covered = np.concatenate(
                [_coverage_mask(field, passage_tokens, ngram_size) for field in fields]
            )
            # An n-gram may also span the boundary between the question and the answer.
            covered |= _coverage_mask(
                np.concatenate(fields), passage_tokens, ngram_size
            )
            if covered.any():
                yield Hit(
                    passage,
                    int(self.items[item_idx]),
                    score,
                    np.flatnonzero(covered).tolist(),
                )


def _coverage_mask(
    word_hashes: np.ndarray, passage: Tokens, ngram_size: int
) -> np.ndarray:
    """Return a mask of the words covered by n-grams shared with the passage, compared as consecutive bigrams."""
    length = min(ngram_size, len(word_hashes))
    if length < 2:
        return np.isin(
            hash_windows(word_hashes, np.arange(length), 1).view(np.int64),
            passage.terms,
        )
    field_bigrams = hash_windows(word_hashes, np.arange(len(word_hashes) - 1), 2)
    field_ngrams = hash_windows(
        field_bigrams, np.arange(len(word_hashes) - length + 1), length - 1
    )
    passage_bigrams = passage.take(~passage.is_single)
    last_positions = passage_bigrams.places[length - 2 :]
    contiguous_starts = np.flatnonzero(
        last_positions - passage_bigrams.places[: len(last_positions)] == length - 2
    )
    starts = np.flatnonzero(
        np.isin(
            field_ngrams,
            hash_windows(
                passage_bigrams.terms.view(np.uint64), contiguous_starts, length - 1
            ),
        )
    )
    return ranges_to_mask(starts, starts + length, len(word_hashes))


def build_shards(items_df: DataFrame, min_words: int) -> DataFrame:
    """Index items (shard, item, question, answer), returning each shard's serialized ``content`` and its ``terms``.

    Each term is paired with its maximum weight in the shard. Fields shorter than ``min_words`` get no weights.
    """

    def build_shard_row(shard_items: pa.Table, postings: pa.Table) -> pa.Table:
        shard = Shard.build(shard_items, postings)
        upper_bounds = np.zeros(len(shard.vocabulary))
        upper_bounds[np.searchsorted(shard.vocabulary, shard.pieces.terms)] = (
            shard.pieces.list_maxima
        )
        terms = pa.StructArray.from_arrays(
            [shard.vocabulary, upper_bounds], ["term", "bound"]
        )
        columns = {"shard": shard_items["shard"][:1], "content": [shard.to_bytes()]}
        return pa.table(
            columns | {"terms": pa.ListArray.from_arrays([0, len(terms)], terms)}
        )

    cogrouped = items_df.groupBy("shard").cogroup(
        _build_bm25_postings(items_df, min_words).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        build_shard_row,
        "shard int, content binary, terms array<struct<term: long, bound: double>>",
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Split each field into evenly sized chunks and compute the term frequencies of each chunk."""
    for batch in batches:
        for field_idx, field in enumerate(FIELDS):
            for row_slice in chunk_texts(batch[field]):
                words = Words.normalized(batch[field][row_slice])
                text_indices, positions, terms, _ = Tokens.of(words)
                bigram_counts = words.counts[text_indices] - 1
                chunk_ids = (
                    positions
                    * -(-bigram_counts // TERMS_PER_CHUNK)
                    // bigram_counts
                    * len(FIELDS)
                    + field_idx
                )
                lengths = np.diff(
                    np.flatnonzero(
                        is_run_start(text_indices) | is_run_start(chunk_ids)
                    ),
                    append=len(chunk_ids),
                )
                keys = {
                    name: batch[name][row_slice].take(text_indices)
                    for name in ("shard", "item")
                }
                table = pa.table(
                    keys
                    | {
                        "piece": chunk_ids,
                        "length": np.repeat(lengths, lengths),
                        "term": terms,
                    }
                )
                table = table.filter(words.counts[text_indices] >= min_words)
                term_frequencies = table.group_by(
                    table.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                yield from term_frequencies.rename_columns(
                    {"count_all": "repeats"}
                ).to_batches()


def _build_bm25_postings(items_df: DataFrame, min_words: int) -> DataFrame:
    """Compute the BM25 weight of each term in each chunk."""
    postings_df = checkpoint(
        items_df.mapInArrow(
            partial(_build_postings, min_words=min_words), _POSTINGS_SCHEMA
        )
    )
    num_chunks, total_terms = postings_df.agg(
        count_distinct("item", "piece"), F.sum("repeats")
    ).first()
    idf = log1p((num_chunks - col("count") + 0.5) / (col("count") + 0.5))
    length_norm = _K1 * (1 - _B + _B * col("length") * num_chunks / (total_terms or 1))
    weight = idf * col("repeats") * (_K1 + 1) / (col("repeats") + length_norm)
    joined_df = left_join_skewed(
        postings_df, postings_df.groupBy("term").count(), ["term"]
    )
    return joined_df.select("shard", "item", "piece", "term", weight.alias("weight"))
