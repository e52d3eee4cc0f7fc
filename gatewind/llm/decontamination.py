"""Detect benchmark test items in training documents using BM25 retrieval followed by an n-gram overlap check.

Each document is split into overlapping passages, so any chunk of an item fits entirely within one passage. Each
passage is used as a query, and block-max WAND retrieves all chunks above the score threshold. The question and answer
of each retrieved item are then compared with the passage, and the matches are aggregated per document and item.

Documents are read and tokenised once, regardless of benchmark size. A small index is broadcast, which avoids shuffling
the documents. A larger index stays sharded on the executors: document terms are joined with shard terms, and each
passage is routed to the shards where its terms can reach the threshold. Both strategies produce the same result.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatewind.llm.arrays import expand_run_lengths
from gatewind.llm.item_index import (
    FIELDS,
    TERMS_PER_CHUNK,
    Hit,
    Shard,
    Tokens,
    build_shards,
)
from gatewind.llm.rows import text_key, unique_column_name
from gatewind.llm.tasks import broadcast
from gatewind.llm.words import WORD_PATTERN, Words, chunk_texts, or_empty
from gatewind.operators.relational import broadcast_if_small, estimated_size_bytes
from gatewind.session import checkpoint

logger = logging.getLogger(__name__)

_MIN_PROMPT_WORDS = 8
_DOCUMENT_KEYS = ("doc_id", "text_key")
_PASSAGE_KEYS = (*_DOCUMENT_KEYS, "passage_start")
_TOKENS_SCHEMA = "doc_id long, text_key long, place long, term long, is_single boolean"
_HITS_SCHEMA = pa.schema(
    dict.fromkeys([*_PASSAGE_KEYS, "copies", "item"], pa.int64())
    | {"score": pa.float64(), "covered": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for flagging a document as contaminated.

    A passage retrieves an item if it scores at least ``min_score`` on one of the item's chunks. The *overlap* of a
    question, answer or whole item is the fraction of its words covered by n-grams of ``run_words`` words that also
    occur in those passages. A field shorter than one n-gram cannot be distinguished from ordinary text, so it does not
    trigger retrieval and must match in full. Question and answer must both reach their minimum overlap, unless the
    whole item reaches ``sufficient_overlap`` (disabled by default). Empty fields are not required to match.

    Each index shard holds roughly ``index_bytes`` of item text.
    """

    min_score: float = 0.3
    run_words: int = 4
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    sufficient_overlap: float = math.inf
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.run_words < 2 or self.min_score <= 0:
            raise ValueError(
                "a run must have at least two words, and the least score must be positive"
            )

    def is_leak(self) -> Column:
        """Return a predicate that is true when a row's overlaps meet the contamination thresholds."""
        thresholds = zip(FIELDS, (self.min_question_overlap, self.min_answer_overlap))
        question_ok, answer_ok = (
            coalesce(col(f"{field}_overlap") >= minimum, lit(True))
            for field, minimum in thresholds
        )
        return question_ok & answer_ok | (col("overlap") >= self.sufficient_overlap)


# For use with ``build_completion_items``: matching any half of a plain passage counts as contamination.
COMPLETION_MATCH_CONFIG = MatchConfig(sufficient_overlap=0.5)


def build_completion_items(passages: DataFrame) -> DataFrame:
    """Split plain passages (item_id, text) into test items: a prompt as the question and the last third as the answer.

    The prompt takes at least eight words, so passages of up to eight words have no answer. Null text matches nothing.
    """
    words = regexp_extract_all(or_empty("text"), lit(WORD_PATTERN), 0)
    prompt_length = greatest(
        ceil(size(words) * 2 / 3).cast("int"), lit(_MIN_PROMPT_WORDS)
    )
    parts = {
        "question": F.slice(words, 1, prompt_length),
        "answer": F.slice(words, prompt_length + 1, size(words)),
    }
    return passages.select(
        "item_id", *[array_join(part, " ").alias(name) for name, part in parts.items()]
    )


def find_unsearchable_items(
    items: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the distinct items whose question and answer are both too short to search for, with their word counts."""
    return _with_word_counts(items).where(~_is_searchable(settings))


def find_contamination(
    documents: DataFrame, items: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per row of ``documents`` and test item (item_id, question, answer) found in it.

    The output columns are doc_id, text_key, item_id, passage_start, score, question_overlap, answer_overlap and
    overlap. ``passage_start`` (a word offset) and ``score`` refer to the earliest top-scoring passage. Empty or null
    fields have a null overlap. Items are deduplicated, and null ids are passed through. Logs a warning if any items
    are too short to search for; see ``find_unsearchable_items``.
    """
    indexed_items = checkpoint(
        _with_word_counts(items).withColumn("item", monotonically_increasing_id())
    )
    has_single_word_field = bool_or(
        (col("question_words") == 1) | (col("answer_words") == 1)
    )
    agg_exprs = (
        estimated_size_bytes(concat(*FIELDS)),
        has_single_word_field,
        count_if(~_is_searchable(settings)),
    )
    text_bytes, include_unigrams, num_unsearchable = indexed_items.agg(
        *agg_exprs
    ).first()
    if num_unsearchable:
        logger.warning(
            "%d test items are too short to be searched for; unsearchable_items lists them",
            num_unsearchable,
        )
    num_shards = max(math.ceil(text_bytes / settings.index_bytes), 1)
    shard_id = pmod(xxhash64("item"), lit(num_shards)).cast("int")
    shards = build_shards(
        indexed_items.withColumn("shard", shard_id), settings.run_words
    )

    texts = documents.select(
        col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    searcher = _PassageSearcher(settings, bool(include_unigrams))
    hits = (
        searcher.with_broadcast(texts, shards)
        if num_shards == 1
        else searcher.with_shuffle(texts, shards, num_shards)
    )
    return _evaluate_hits(
        hits, broadcast_if_small(indexed_items.drop(*FIELDS), text_bytes), settings
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that contain a test item and return the rest unchanged."""
    join_key = unique_column_name(documents, "key")
    contaminated = find_contamination(documents, items, settings).select(
        struct(*_DOCUMENT_KEYS).alias(join_key)
    )
    contaminated = checkpoint(contaminated.distinct())
    contaminated = broadcast_if_small(
        contaminated, contaminated.agg(estimated_size_bytes()).first()[0]
    )
    document_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
    )
    return (
        documents.withColumn(join_key, document_key)
        .join(contaminated, join_key, "left_anti")
        .drop(join_key)
    )


def _with_word_counts(items: DataFrame) -> DataFrame:
    word_count_udf = arrow_udf(_word_counts, "long")
    distinct_items = items.select(
        col("item_id").cast("long"), *[or_empty(name).alias(name) for name in FIELDS]
    ).distinct()
    return distinct_items.withColumns(
        {f"{name}_words": word_count_udf(name) for name in FIELDS}
    )


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(Words.normalized(texts).counts)


def _is_searchable(settings: MatchConfig) -> Column:
    return greatest("question_words", "answer_words") >= settings.run_words


def _evaluate_hits(
    hits: DataFrame, items: DataFrame, settings: MatchConfig
) -> DataFrame:
    """Aggregate passage hits per document and item, then apply the thresholds. Duplicate rows are evaluated once."""
    matches = hits.groupBy(*_DOCUMENT_KEYS, "item").agg(
        min_by("passage_start", struct(-col("score"), "passage_start")).alias(
            "passage_start"
        ),
        F.max("score").alias("score"),
        array_distinct(flatten(collect_set("covered"))).alias("covered"),
        (F.sum("copies") / size(collect_set("passage_start")))
        .cast("int")
        .alias("copies"),
    )
    total_covered = size("covered")
    question_covered = size(
        F.filter("covered", lambda pos: pos < col("question_words"))
    )
    overlaps = {
        "question_overlap": try_divide(question_covered, "question_words"),
        "answer_overlap": try_divide(total_covered - question_covered, "answer_words"),
        "overlap": try_divide(
            total_covered, col("question_words") + col("answer_words")
        ),
    }
    contaminated = (
        matches.join(items, "item").withColumns(overlaps).where(settings.is_leak())
    )
    exploded = contaminated.withColumn(
        "copy", explode(array_repeat(lit(True), "copies"))
    )
    return exploded.select(
        *_DOCUMENT_KEYS, "item_id", "passage_start", "score", *overlaps
    )


@dataclass(frozen=True)
class _PassageSearcher:
    """Search passages against the item index using either a broadcast or a shuffle strategy.

    A passage spans two strides of ``TERMS_PER_CHUNK`` terms, so each term belongs to the passage starting at its own
    stride and to the previous one.
    """

    settings: MatchConfig
    with_singles: bool

    def with_broadcast(self, texts: DataFrame, shards: DataFrame) -> DataFrame:
        local_shards = [
            Shard.from_bytes(row.content) for row in shards.select("content").collect()
        ]
        search_fn = partial(
            self._search_texts, shards=broadcast(texts.sparkSession, local_shards)
        )
        return texts.mapInArrow(search_fn, from_arrow_schema(_HITS_SCHEMA))

    def with_shuffle(
        self, texts: DataFrame, shards: DataFrame, num_shards: int
    ) -> DataFrame:
        shards = checkpoint(shards)
        stride_start = col("place") - col("place") % TERMS_PER_CHUNK
        matched_tokens = texts.mapInArrow(self._tokenize, _TOKENS_SCHEMA).join(
            shards.select("shard", inline("terms")), "term"
        )
        exploded = matched_tokens.withColumn(
            "passage_start",
            explode(array(stride_start, stride_start - TERMS_PER_CHUNK)),
        )
        tokens = collect_set(struct("place", "term", "is_single", "bound"))
        passages = exploded.where(col("passage_start") >= 0).groupBy(
            "shard", *_PASSAGE_KEYS
        )
        passages = passages.agg(
            tokens.alias("tokens"),
            (count("*") / size(tokens)).cast("long").alias("copies"),
        )
        score_upper_bound = aggregate(
            "tokens.bound", lit(1e-6), lambda acc, bound: acc + bound
        )

        # Replicate each shard across enough tasks to fill the cluster, and sort it ahead of its passages in each task.
        tasks_per_shard = math.ceil(
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            / num_shards
        )
        task_id = pmod(F.hash(*_PASSAGE_KEYS), lit(tasks_per_shard))
        queries = passages.where(
            score_upper_bound >= self.settings.min_score
        ).withColumn("task", task_id)
        replicas = shards.select(
            "shard",
            "content",
            explode(sequence(lit(0), lit(tasks_per_shard - 1))).alias("task"),
        )
        partitioned = replicas.unionByName(
            queries, allowMissingColumns=True
        ).repartition("shard", "task")
        sorted_rows = partitioned.sortWithinPartitions(
            "shard", "task", isnull("content")
        )
        return sorted_rows.mapInArrow(
            self._search_passages, from_arrow_schema(_HITS_SCHEMA)
        )

    def _tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words = Words.normalized(batch["text"][chunk])
                yield batch[chunk].select(_DOCUMENT_KEYS), Tokens.of(
                    words, self.with_singles
                )

    def _tokenize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_keys, (doc_indices, *token_cols) in self._tokens(batches):
            yield pa.record_batch(
                [*doc_keys.take(doc_indices).columns, *token_cols],
                [*_DOCUMENT_KEYS, "place", "term", "is_single"],
            )

    def _hits(self, shard: Shard, passages: Tokens) -> list[Hit]:
        return list(
            shard.hits(passages, self.settings.min_score, self.settings.run_words)
        )

    def _search_texts(
        self, batches: Iterator[pa.RecordBatch], shards: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        for doc_keys, tokens in self._tokens(batches):
            for shard in shards.value:
                matched = shard.known(tokens)
                overlap_indices = np.flatnonzero(matched.places >= TERMS_PER_CHUNK)
                expanded = matched.take(
                    np.append(np.arange(len(matched.places)), overlap_indices)
                )
                strides = expanded.places // TERMS_PER_CHUNK - (
                    np.arange(len(expanded.places)) >= len(matched.places)
                )
                passage_keys, passage_indices = np.unique(
                    strides * len(doc_keys) + expanded.owners, return_inverse=True
                )
                hits = self._hits(shard, expanded._replace(owners=passage_indices))
                strides, doc_indices = np.divmod(
                    passage_keys[[hit.passage for hit in hits]], len(doc_keys)
                )
                copies = np.ones(len(hits), np.int64)
                yield _hits_to_batch(
                    [
                        *doc_keys.take(doc_indices).columns,
                        strides * TERMS_PER_CHUNK,
                        copies,
                    ],
                    hits,
                )

    def _search_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            shard_rows = np.flatnonzero(batch["content"].is_valid()).tolist()
            for shard_row, end in zip([-1, *shard_rows], [*shard_rows, len(batch)]):
                shard = (
                    shard
                    if shard_row < 0
                    else Shard.from_bytes(batch["content"][shard_row].as_py())
                )
                if len(passages := batch[shard_row + 1 : end]):
                    passage_indices, _ = expand_run_lengths(
                        passages["tokens"].value_lengths().to_numpy()
                    )
                    token_cols = [
                        column.to_numpy(zero_copy_only=False)
                        for column in passages["tokens"].flatten().flatten()[:3]
                    ]
                    hits = self._hits(shard, Tokens(passage_indices, *token_cols))
                    matched = passages.select([*_PASSAGE_KEYS, "copies"]).take(
                        pa.array([hit.passage for hit in hits], pa.int64())
                    )
                    yield _hits_to_batch(matched.columns, hits)


def _hits_to_batch(passage_columns: list, hits: list[Hit]) -> pa.RecordBatch:
    hit_columns = [
        [getattr(hit, name) for hit in hits] for name in ("item", "score", "covered")
    ]
    return pa.record_batch([*passage_columns, *hit_columns], _HITS_SCHEMA)
