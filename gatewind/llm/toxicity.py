"""A toxicity classifier regularized against identity-term bias with counterfactual logit pairing.

The model is a logistic regression on counts of unigrams, word prefixes and bigrams. In labelled sentences that contain
an identity term, the term is swapped for others in its group, and the squared logit difference is added to the loss.
Insults keep their weight, while an identity term that is often targeted in the training data is not learned as toxic.

Texts of any length are scored by their highest-scoring window, in both training and inference. Windows of two sizes
slide over the text word by word, and matches are down-weighted in the longer one. Appending text therefore cannot dilute
abuse, and incidental matches far apart never accumulate. A word is counted only once per distinct preceding word.

Training uses a bounded sample, with term counting and feature selection in Spark. Scoring is one pass with no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    octet_length,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatewind.llm import logistic
from gatewind.llm.arrays import (
    expand_run_lengths,
    find_in_sorted,
    hash_slices,
    hash_windows,
    mix64,
    is_run_start,
)
from gatewind.llm.logistic import SparseRows
from gatewind.llm.rows import deduplicate_by_key
from gatewind.llm.words import Words, chunk_texts, or_empty
from gatewind.session import checkpoint

# Groups of identity terms that are interchangeable within a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("he", "she"),
)

THRESHOLD = 0.5

_PREFIX_BYTE_LENGTHS = (4, 5, 6, 7)
_DEDUP_SHINGLE_WORDS = 10
_SWAPS_PER_SENTENCE = 3
_LASSO, _RIDGE = 0.05, 6.0

# Window sizes in counted words, and the feature value of a term match in each.
_WINDOW_WORDS = np.array([64, 256])
_HIT_VALUES = np.array([1.0, 0.7])

# Labels apply to documents rather than windows, so training alternates between selecting windows and fitting weights.
_TRAINING_ROUNDS = 3

# G-test critical value at p = 0.001.
_MIN_G_STATISTIC = 10.83

_TERM_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["term", "toxic", "clean", "toxic_texts"], pa.int64())
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity model.

    The sample is limited to ``max_examples`` documents and ``max_bytes`` of text; documents are never truncated. At most
    ``max_sentences`` sentences are used for counterfactuals. ``fairness`` weights each counterfactual's squared logit
    difference relative to one example's log loss. ``miss_cost`` is the cost of a false negative relative to a false
    positive, and multiplies the odds of every score.
    """

    max_examples: int = 20_000
    max_bytes: int = 64 << 20
    max_sentences: int = 5_000
    fairness: float = 1.0
    miss_cost: float = 3.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model holding the sorted hashes of the selected terms, their weights and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def worst_windows(self, texts: pa.Array) -> SparseRows:
        """Return one row per text with the term matches in its highest-scoring window, sorted by row."""
        parts = [
            _Terms.of(texts[chunk]).worst_windows(self.terms, self.weights)
            for chunk in chunk_texts(texts)
        ]
        return SparseRows.stacked(parts, len(self.terms))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text's highest-scoring window is toxic."""
        return logistic.sigmoid(
            self.worst_windows(texts).times(self.weights) + self.bias
        )


def train(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to the documents that have a label in ``labels_df`` (doc_id, toxic).

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. The empty string is
    always added as a clean example, so a model trained without labels rejects nothing.
    """
    sample_df = _sample_training_data(documents_df, labels_df, config)
    terms, log_ratios = _select_toxic_terms(sample_df)
    model = ToxicityModel(terms, log_ratios, 0.0)
    counterfactual_diffs = _compute_counterfactual_differences(
        _collect_identity_sentences(sample_df, config), config.identity_terms, model
    )
    # Scaling by the log ratio regularizes discriminative features less, which helps when labels are scarce.
    counterfactual_diffs = counterfactual_diffs.scaled(
        log_ratios * config.fairness**0.5
    )
    for _ in range(_TRAINING_ROUNDS):
        features, is_toxic = _collect_windows(sample_df, model)
        weights, bias = logistic.fit(
            features.scaled(log_ratios), is_toxic, _LASSO, _RIDGE, counterfactual_diffs
        )
        model = ToxicityModel(terms, weights * log_ratios, bias)
    nonzero = np.flatnonzero(model.weights)
    return ToxicityModel(
        terms[nonzero], model.weights[nonzero], model.bias + math.log(config.miss_cost)
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text gets the model's base rate."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score_texts(text)


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, unchanged."""
    return documents_df.where(toxicity_score("text", model) < threshold)


class _Terms(NamedTuple):
    """The number of counted words per text, plus the text index, word position and hash of every counted term."""

    sizes: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        words = Words.normalized(texts)
        hashes, (text_ids, positions) = words.hashes(), words.windows(1)
        bigrams = mix64(mix64(np.where(positions > 0, np.roll(hashes, 1), 0)) + hashes)
        counted = np.sort(_first_occurrence_indices(text_ids, bigrams))
        word_counts = np.bincount(text_ids[counted], minlength=len(texts))

        starts = words.starts[counted]
        lengths = (words.ends - words.starts)[counted]
        has_previous = positions[counted] > 0
        features = [
            (np.arange(len(counted)), hashes[counted]),
            (np.flatnonzero(has_previous), bigrams[counted[has_previous]]),
        ]
        for length in _PREFIX_BYTE_LENGTHS:
            eligible = np.flatnonzero(lengths >= length)
            features.append(
                (
                    eligible,
                    ~hash_slices(
                        words.data, starts[eligible], np.full(len(eligible), length)
                    ),
                )
            )
        (word_indices, hashes), (text_ids, ranks) = map(
            np.concatenate, zip(*features)
        ), expand_run_lengths(word_counts)
        return cls(
            word_counts,
            text_ids[word_indices],
            ranks[word_indices],
            hashes.view(np.int64),
        )

    def worst_windows(self, terms: np.ndarray, weights: np.ndarray) -> SparseRows:
        """Return the matches of the sorted ``terms`` in each text's highest-scoring window. Windows end at a match."""
        in_vocabulary, columns = find_in_sorted(terms, self.hashes)
        positions = (self.owners[in_vocabulary] << 32) + self.ranks[in_vocabulary]
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        columns = columns[order]
        # Use fixed-point prefix sums so that rounding does not depend on earlier texts in the batch.
        prefix_sums = np.append(
            0, np.cumsum(np.round(weights[columns] * 2**24).astype(np.int64))
        )
        ends = np.flatnonzero(np.roll(is_run_start(positions), -1)) + 1
        starts = np.searchsorted(
            positions, positions[ends - 1, None] - _WINDOW_WORDS, "right"
        )
        window_scores = (prefix_sums[ends, None] - prefix_sums[starts]) * _HIT_VALUES

        text_ids = positions[ends - 1] >> 32
        order = np.lexsort((-window_scores.max(axis=1), text_ids))
        top_windows = order[is_run_start(text_ids[order])]
        size_indices = window_scores[top_windows].argmax(axis=1)
        window_ids, offsets = expand_run_lengths(
            ends[top_windows] - starts[top_windows, size_indices]
        )
        matches = starts[top_windows, size_indices][window_ids] + offsets
        shape = (len(self.sizes), len(terms))
        return SparseRows(
            text_ids[top_windows][window_ids],
            columns[matches],
            _HIT_VALUES[size_indices][window_ids],
            shape,
        )


def _first_occurrence_indices(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each (text, hash) pair."""
    return np.unique(
        mix64(text_ids.astype(np.uint64)) ^ hashes.view(np.uint64), return_index=True
    )[1]


def _sample_training_data(
    documents_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts by hash up to the limits, deduplicating so that copied words are not learned as toxic."""
    grouped_labels = labels_df.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sampled_labels_df = grouped_labels.agg(
        F.max(col("toxic").cast("boolean")).alias("is_toxic")
    )
    sampled_labels_df = sampled_labels_df.orderBy(xxhash64("doc_id")).limit(
        config.max_examples
    )
    labelled_df = documents_df.select("doc_id", or_empty("text").alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    hashed_df = labelled_df.select(
        "text",
        "is_toxic",
        xxhash64("text", "is_toxic").alias("draw"),
        octet_length("text").alias("bytes"),
        arrow_udf(_compute_min_hashes, "long")("text").alias("min_hash"),
    )
    deduplicated_df = checkpoint(
        deduplicate_by_key(
            hashed_df.where(col("bytes") <= config.max_bytes), ["min_hash", "is_toxic"]
        )
    )
    candidates = (
        deduplicated_df.select("draw", "bytes")
        .orderBy("draw")
        .limit(config.max_examples)
        .toArrow()
    )
    keys_in_budget = candidates["draw"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy()) <= config.max_bytes
    ]
    return (
        deduplicated_df.where(col("draw") <= int(keys_in_budget[-1]))
        if len(keys_in_budget)
        else deduplicated_df
    )


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Return the minimum hash over each text and its long shingles, which most of its near-duplicates share."""
    min_hashes = np.zeros(len(texts), np.uint64)
    for chunk in chunk_texts(texts):
        words = Words.verbatim(texts[chunk])
        min_hashes[chunk] = hash_slices(
            words.data, words.text_starts[:-1], np.diff(words.text_starts)
        )
        text_ids, positions = words.windows(_DEDUP_SHINGLE_WORDS)
        shingles = hash_windows(
            words.hashes(), words.bounds[text_ids] + positions, _DEDUP_SHINGLE_WORDS
        )
        np.minimum.at(min_hashes[chunk], text_ids, shingles)
    return pa.array(min_hashes.view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk, each term's counts in toxic and clean texts and its document frequency in toxic texts.

    The row with a null term holds the totals of counted words.
    """
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            word_counts, text_ids, _, hashes = _Terms.of(batch["text"][chunk])
            is_toxic = batch["is_toxic"][chunk].to_numpy(zero_copy_only=False)
            (terms, term_ids), in_toxic_text = (
                np.unique(hashes, return_inverse=True),
                is_toxic[text_ids],
            )
            first_occurrences = _first_occurrence_indices(
                text_ids[in_toxic_text], hashes[in_toxic_text]
            )
            subsets = (
                term_ids[in_toxic_text],
                term_ids[~in_toxic_text],
                term_ids[in_toxic_text][first_occurrences],
            )
            yield pa.record_batch(
                [
                    terms,
                    *(np.bincount(subset, minlength=len(terms)) for subset in subsets),
                ],
                _TERM_COUNTS_SCHEMA,
            )
            yield pa.record_batch(
                [
                    [None],
                    [word_counts[is_toxic].sum()],
                    [word_counts[~is_toxic].sum()],
                    [0],
                ],
                _TERM_COUNTS_SCHEMA,
            )


def _select_toxic_terms(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms that a G-test finds overrepresented in toxic texts, and their log frequency ratios.

    Terms associated with clean texts are excluded so that benign words cannot offset an insult.
    """
    partial_counts_df = sample_df.select("text", "is_toxic").mapInArrow(
        _count_terms, from_arrow_schema(_TERM_COUNTS_SCHEMA)
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _TERM_COUNTS_SCHEMA.names[1:]]
    )
    counts_df = checkpoint(counts_df.where(isnull("term") | (col("toxic_texts") > 1)))
    toxic_words, clean_words = counts_df.where(isnull("term")).select(
        "toxic", "clean"
    ).first() or (0, 0)
    if not toxic_words or not clean_words:
        return np.empty(0, np.int64), np.empty(0)
    toxic = col("toxic")
    clean = col("clean")
    total_words = toxic_words + clean_words

    def compute_g_component(count: Column, class_words: int) -> Column:
        return count * log(
            greatest(count, lit(1)) / (toxic + clean) * total_words / class_words
        )

    g_statistic = 2 * (
        compute_g_component(toxic, toxic_words)
        + compute_g_component(clean, clean_words)
    )
    log_ratio = log(
        (toxic / toxic_words + 1 / total_words)
        / (clean / clean_words + 1 / total_words)
    )
    significant_df = counts_df.where(
        isnotnull("term") & (log_ratio > 0) & (g_statistic >= _MIN_G_STATISTIC)
    )
    selected_terms = (
        significant_df.select("term", log_ratio.alias("log_ratio"))
        .toArrow()
        .sort_by("term")
    )
    return selected_terms["term"].to_numpy(), selected_terms["log_ratio"].to_numpy()


def _collect_windows(
    sample_df: DataFrame, model: ToxicityModel
) -> tuple[SparseRows, np.ndarray]:
    """Collect each text's highest-scoring window and label in deterministic order, then add an empty clean example."""

    @arrow_udf("array<struct<column: int, value: float>>")
    def extract_window_features(texts: pa.Array) -> pa.Array:
        matrix = model.worst_windows(texts)
        entries = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(entries, ["column", "value"])
        )

    table = (
        sample_df.select(
            "draw", "is_toxic", extract_window_features("text").alias("entries")
        )
        .toArrow()
        .sort_by("draw")
    )
    entry_lists = table["entries"].combine_chunks()
    (rows, _), entries = (
        expand_run_lengths(entry_lists.value_lengths().to_numpy()),
        entry_lists.flatten(),
    )
    columns = entries.field("column").to_numpy().astype(int)
    values = entries.field("value").to_numpy().astype(float)
    labels = np.append(table["is_toxic"].to_numpy(), 0.0)
    return SparseRows(rows, columns, values, (len(labels), len(model.terms))), labels


def _build_terms_pattern(groups: Sequence[Sequence[str]]) -> str:
    return (
        r"\b(?:"
        + "|".join(re.escape(term) for group in groups for term in group)
        + r")\b"
    )


def _collect_identity_sentences(
    sample_df: DataFrame, config: TrainingConfig
) -> list[str]:
    """Collect the sample's distinct lowercased sentences that contain an identity term."""
    if not config.identity_terms:
        return []
    sentences_df = sample_df.select(
        explode(split(lower("text"), r"[.!?\n]")).alias("sentence")
    )
    matching_df = sentences_df.where(
        col("sentence").rlike(_build_terms_pattern(config.identity_terms))
    ).distinct()
    return [
        row.sentence
        for row in matching_df.orderBy(xxhash64("sentence"))
        .limit(config.max_sentences)
        .collect()
    ]


def generate_counterfactuals(
    sentences: Sequence[str], groups: Sequence[Sequence[str]]
) -> list[tuple[str, str]]:
    """Pair each lowercase sentence with variants in which every identity term is replaced by another from its group.

    Successive variants rotate through the groups, so each term is eventually paired with every other in its group.
    """
    replacements = {
        term: [*group[i + 1 :], *group[:i]] or [term]
        for group in groups
        for i, term in enumerate(group)
    }
    pattern = re.compile(_build_terms_pattern(groups))

    def swap_terms(sentence: str, rotation: int) -> str:
        return pattern.sub(
            lambda match: replacements[match[0]][
                rotation % len(replacements[match[0]])
            ],
            sentence,
        )

    repeated = [sentence for sentence in sentences for _ in range(_SWAPS_PER_SENTENCE)]
    return [
        (sentence, swap_terms(sentence, rotation))
        for rotation, sentence in enumerate(repeated)
    ]


def _compute_counterfactual_differences(
    sentences: Sequence[str], groups: Sequence[Sequence[str]], model: ToxicityModel
) -> SparseRows:
    pairs = generate_counterfactuals(sentences, groups)
    original, counterfactual = (
        model.worst_windows(pa.array([pair[side] for pair in pairs], pa.string()))
        for side in (0, 1)
    )
    return original.minus(counterfactual)
