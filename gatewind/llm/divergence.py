"""Audit how term distributions differ between the sources of each language.

A *term* is a sequence of ASCII letters and non-ASCII characters, with A to Z lower-cased. A language's vocabulary is
the set of terms that meet a minimum document frequency. The language and each of its *groups* (the documents of one
source) assign every vocabulary term a smoothed proportion ``p = 1 + floor(scale * (count + 1) / (N + V))``, where N is
the total count of the V vocabulary terms. The divergence between two proportions is the chi-squared term
``f = floor((p - q)^2 / q)``. All arithmetic is exact, so results are reproducible across clusters.

Texts are read once and their term counts are pre-aggregated within each task. Later stages use only the non-zero
counts: all terms absent from a source have the same proportion there, so only their number is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from gatewind.llm.arrays import is_run_start
from gatewind.llm.skyband import compute_skyband
from gatewind.llm.words import Words, chunk_by_size, or_empty
from gatewind.operators.relational import broadcast_if_small, estimated_size_bytes
from gatewind.session import checkpoint, checkpoint_to_parquet

GROUP_KEYS = ("lang", "source")

_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, count long, documents long"
)
_COUNT_CHUNK_BYTES = 2 << 20

# Up to this scale, squared differences and all partial sums of divergences fit in 64 bits.
_MAX_SCALE = 1_000_000_000


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings: the minimum document frequency per language, the terms reported per group, and the scale."""

    min_documents: int = 3
    top_terms: int = 200
    scale: int = 1_000_000_000

    def __post_init__(self) -> None:
        if not 0 < self.scale <= _MAX_SCALE:
            raise ValueError(f"the scale must be from 1 to {_MAX_SCALE}")


def audit_sources(
    documents: DataFrame, settings: AuditConfig = AuditConfig()
) -> DataFrame:
    """Return two rankings per group of documents (text, lang, source), as lang, source, part, item, value and rank.

    Where part is ``pair``, item is another source of the same language and value is the divergence from that source,
    summed over the vocabulary. Where part is ``term``, item is a term overrepresented relative to the whole language
    and value is its divergence from the language. Ranks start at 1, by descending value and then item in UTF-8 order.

    A null text, lang or source is treated as an empty string, and duplicate rows count as separate documents. A group
    with no vocabulary terms still gets its pair rows. Other columns are ignored, and empty input produces no rows.
    """
    profile = TermProfile.of(documents, settings)
    pairs = profile.source_pairs().withColumn("part", lit("pair"))
    terms = profile.telling_terms().withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(*GROUP_KEYS, "part", "item", "value", "rank")


@dataclass(frozen=True)
class TermProfile:
    """Term statistics for a corpus.

    ``terms`` has one row per group and vocabulary term present in it: count, lang_count, and their proportions p and q.
    ``groups`` has each group's ``vocabulary`` size, V, and ``p_absent``, the proportion assigned to its absent terms.
    """

    terms: DataFrame
    groups: DataFrame
    group_bytes: int
    largest_vocabulary: int
    settings: AuditConfig

    @classmethod
    def of(
        cls, documents: DataFrame, settings: AuditConfig = AuditConfig()
    ) -> "TermProfile":
        """Build a profile by counting the terms in all documents."""
        counts = checkpoint_to_parquet(
            _kept_counts(documents, settings.min_documents), "term-counts"
        )
        groups = checkpoint(_compute_group_totals(counts, settings.scale))
        group_bytes, max_vocab_size = groups.agg(
            estimated_size_bytes(concat(*GROUP_KEYS)), F.max("vocabulary")
        ).first()
        terms = counts.filter(col("count") > 0).join(
            broadcast_if_small(groups, group_bytes), list(GROUP_KEYS)
        )
        p, q = (
            _scaled_proportion(col(f"{prefix}count"), f"{prefix}total", settings.scale)
            for prefix in ("", "lang_")
        )
        return cls(
            terms.withColumns({"p": p, "q": q}),
            groups,
            group_bytes,
            max_vocab_size or 0,
            settings,
        )

    def telling_terms(self) -> DataFrame:
        """Return each group's most overrepresented terms as lang, source, item, value and rank.

        A term's divergence increases with its group count and decreases with its language count, so only the
        skyband of those two counts needs to be ranked.
        """
        overrepresented = self.terms.filter(col("p") > col("q")).select(
            *GROUP_KEYS, "term", "count", "lang_count", "p", "q"
        )
        top_k = self.settings.top_terms
        candidates = compute_skyband(
            overrepresented,
            GROUP_KEYS,
            "count",
            "lang_count",
            "term",
            top_k,
            self.largest_vocabulary,
        )
        scored = candidates.select(
            *GROUP_KEYS, col("term").alias("item"), _divergence("p", "q").alias("value")
        )
        return _with_rank(scored).filter(col("rank") <= top_k)

    def source_pairs(self) -> DataFrame:
        """Return each group's divergence from every other source of its language as lang, source, item, value and rank.

        The baseline assumes every term is absent from both sources. A first correction covers the terms present in
        either source and needs only the number of terms per proportion. A second covers the terms present in both.
        Only the second requires a join on term, and its rows are partially aggregated before the next shuffle.
        """
        other_sources = self.groups.select(
            "lang", col("source").alias("item"), col("p_absent").alias("q_absent")
        )
        other_sources = broadcast_if_small(other_sources, self.group_bytes)
        is_other_source = col("source") != col("item")
        absent_divergence = _divergence("p_absent", "q_absent")
        baseline = (
            self.groups.join(other_sources, "lang")
            .filter(is_other_source)
            .withColumn("value", col("vocabulary") * absent_divergence)
        )

        proportion_counts = self.terms.groupBy(*GROUP_KEYS, "p_absent", "p").agg(
            F.count("*").alias("terms")
        )
        one_sided = _symmetrize_pairs(
            proportion_counts.join(other_sources, "lang").filter(is_other_source),
            col("terms") * (_divergence("p", "q_absent") - absent_divergence),
            col("terms")
            * (_divergence("q_absent", "p") - _divergence("q_absent", "p_absent")),
        )

        source_terms = self.terms.select("lang", "term", "source", "p", "p_absent")
        shared_terms = source_terms.join(
            source_terms.toDF("lang", "term", "item", "q", "q_absent").hint("merge"),
            ["lang", "term"],
        )
        corrections = [
            F.sum(_overlap_correction(*order)).alias(order[0]) for order in ("pq", "qp")
        ]
        pair_totals = (
            shared_terms.filter(col("source") < col("item"))
            .groupBy(*GROUP_KEYS, "item")
            .agg(*corrections)
        )
        two_sided = _symmetrize_pairs(pair_totals, col("p"), col("q"))

        contributions = (
            baseline.select(*one_sided.columns).union(one_sided).union(two_sided)
        )
        return _with_rank(
            contributions.groupBy(*GROUP_KEYS, "item").agg(
                F.sum("value").alias("value")
            )
        )


def _scaled_proportion(count: Column, total_col: str, scale: int) -> Column:
    """Return the smoothed, scaled proportion, using slower decimal arithmetic only where a long would overflow."""
    smoothed_total = greatest(col(total_col) + col("vocabulary"), lit(1))
    long_result, decimal_result = (
        call_function("div", (count.cast(dtype) + 1) * scale, smoothed_total)
        for dtype in ("long", "decimal(19, 0)")
    )
    return 1 + when(count < (2**63 - 1) // scale, long_result).otherwise(decimal_result)


def _divergence(p: str, q: str) -> Column:
    return call_function("div", (col(p) - col(q)) * (col(p) - col(q)), col(q))


def _overlap_correction(p: str, q: str) -> Column:
    """Return the correction for a term present in both sources, net of the baseline and one-sided corrections."""
    p_absent, q_absent = f"{p}_absent", f"{q}_absent"
    return (
        _divergence(p, q)
        - _divergence(p, q_absent)
        - _divergence(p_absent, q)
        + _divergence(p_absent, q_absent)
    )


def _symmetrize_pairs(
    pairs: DataFrame, forward_value: Column, reverse_value: Column
) -> DataFrame:
    """Expand each pair into two rows (lang, source, item, value), one per direction."""
    directions = [
        struct(
            col(source).alias("source"), col(item).alias("item"), value.alias("value")
        )
        for source, item, value in (
            ("source", "item", forward_value),
            ("item", "source", reverse_value),
        )
    ]
    return pairs.select("lang", inline(array(*directions)))


def _with_rank(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"), "item")
        ),
    )


def _kept_counts(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return vocabulary term counts per group and language, plus a sentinel row with count 0 for every group."""
    texts = documents.select(
        *[
            or_empty(col(name).cast("string")).alias(name)
            for name in (*GROUP_KEYS, "text")
        ]
    )
    # Counts are pre-aggregated within each task. A single shuffle then serves both the source and language sums.
    grouped = (
        texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        .repartition("lang", "term")
        .groupBy(*GROUP_KEYS, "term")
    )
    counts = grouped.agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    # Frequent terms cannot skew this window: each term has only one row per source at this point.
    term_window = Window.partitionBy("lang", "term")
    return counts.select(
        *GROUP_KEYS,
        "term",
        "count",
        F.sum("count").over(term_window).alias("lang_count"),
        (col("source") == F.min("source").over(term_window)).alias("is_first"),
        (
            (F.sum("documents").over(term_window) >= min_documents)
            | (col("count") == 0)
        ).alias("is_kept"),
    ).filter("is_kept")


def _compute_group_totals(counts: DataFrame, scale: int) -> DataFrame:
    """Return one row per group with its total and p_absent, and its language's lang_total and vocabulary size."""
    partial_vocab_size = count_if(col("is_first") & (col("count") > 0)).alias(
        "vocabulary"
    )
    groups = counts.groupBy(*GROUP_KEYS).agg(
        F.sum("count").alias("total"), partial_vocab_size
    )
    lang_window = Window.partitionBy("lang")
    totals = {
        "lang_total": F.sum("total").over(lang_window),
        "vocabulary": F.sum("vocabulary").over(lang_window),
    }
    return groups.withColumns(totals).withColumn(
        "p_absent", _scaled_proportion(lit(0), "total", scale)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per chunk and group. The empty term, never a real one, is a group sentinel."""
    for batch in batches:
        sort_order = pc.sort_indices(
            batch, [(name, "ascending") for name in GROUP_KEYS]
        )
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).take(sort_order), _COUNT_CHUNK_BYTES
        ):
            rows = batch.take(sort_order[chunk])
            key_codes = [
                pc.dictionary_encode(rows[name]).indices.to_numpy()
                for name in GROUP_KEYS
            ]
            is_group_start = is_run_start(key_codes[0]) | is_run_start(key_codes[1])
            words = Words.of_letters(rows["text"])
            groups = rows.select(GROUP_KEYS).filter(is_group_start)
            encoded_terms = pc.dictionary_encode(words.strings())
            # Sorting by term and document makes the occurrences of each (term, group) pair contiguous.
            keys = np.sort(
                encoded_terms.indices.to_numpy().astype(np.int64) * len(rows)
                + words.windows(1)[0]
            )
            term_ids = keys // len(rows)
            group_ids = (np.cumsum(is_group_start) - 1)[keys % len(rows)]
            run_starts = np.flatnonzero(
                is_run_start(term_ids) | is_run_start(group_ids)
            )
            frequencies = np.diff(run_starts, append=len(keys)), np.add.reduceat(
                is_run_start(keys), run_starts, dtype=np.int64
            )
            column_names = [*GROUP_KEYS, "term", "count", "documents"]
            zeros = np.zeros(len(groups), np.int64)
            columns = [
                *groups.take(group_ids[run_starts]).columns,
                encoded_terms.dictionary.take(term_ids[run_starts]),
                *frequencies,
            ]
            yield pa.record_batch(columns, column_names)
            yield pa.record_batch(
                [*groups.columns, pa.repeat("", len(groups)), zeros, zeros],
                column_names,
            )
