"""Tests for decontamination: retrieval versus brute-force scoring, and detection of benchmark items in synthetic text."""

import math
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from gatewind.llm.decontamination import (
    COMPLETION_MATCH_CONFIG,
    MatchConfig,
    build_completion_items,
    drop_contaminated,
    find_contamination,
    find_unsearchable_items,
)
from gatewind.llm.tables import read_table, read_test_items
from gatewind.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df
from tests.support import assert_same_rows, final_plan, collect_sorted

QUESTION = random_text(30, 101)
ANSWER = random_text(6, 102)
LONG_QUESTION = random_text(400, 103)


def items(spark, *rows: tuple):
    records = [dict(zip(("item_id", "question", "answer"), row)) for row in rows]
    return make_df(spark, "item_id long, question string, answer string", records)


def run_random_search(block_postings: int, threshold: float) -> tuple[dict, np.ndarray]:
    """Search an index with random queries and return the hits and the full query-by-entry score matrix."""
    rng = np.random.default_rng(1)
    term_probabilities = 0.6 / np.arange(1, 61)
    weights = (rng.random((300, 60)) < term_probabilities) * rng.random((300, 60)) ** 6
    query_term_mask = rng.random((80, 60)) < 0.2
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex.build(terms, entries, weights[entries, terms], block_postings)
    hits = index.search(
        *(np.tile(indexes, 2) for indexes in np.nonzero(query_term_mask)), threshold
    )
    return {
        (query, entry): score for query, entry, score in hits
    }, query_term_mask @ weights.T


@pytest.mark.parametrize("block_postings", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.001, 0.5, 1.1, 99])
def test_wand_matches_exhaustive_scoring(block_postings, threshold):
    hits, scores = run_random_search(block_postings, threshold)
    assert hits == pytest.approx(
        {
            tuple(pair): scores[*pair]
            for pair in np.argwhere(scores >= threshold).tolist()
        }
    )


def test_block_max_pruning_skips_most_postings():
    def count_scored_postings(block_postings: int) -> int:
        with patch.object(
            BlockMaxIndex, "_weights", autospec=True, side_effect=BlockMaxIndex._weights
        ) as weights_spy:
            run_random_search(block_postings, 1.1)
        return sum(len(call.args[1]) for call in weights_spy.call_args_list)

    assert count_scored_postings(4) < count_scored_postings(1000) / 2


def test_scores_are_bm25_normalized_by_item_self_score(spark):
    questions = ["a b c d a b e f", "c d e f g h", "x y z a b"]
    counts = [Counter(pairwise(question.split())) for question in questions]
    mean_length = sum(count.total() for count in counts) / 3

    def bm25_weight(term: tuple) -> float:
        doc_freq = sum(term in count for count in counts)
        term_freq = counts[0][term]
        length_norm = 1.2 * (0.25 + 0.75 * counts[0].total() / mean_length)
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    score = sum(map(bm25_weight, pairwise("abcda"))) / sum(map(bm25_weight, counts[0]))
    leaks_df = find_contamination(
        make_documents_df(spark, [(7, "q A, b c d a q")]),
        items(spark, *enumerate(questions)),
    )
    assert collect_sorted(
        leaks_df, "doc_id", "item_id", "score", "question_overlap"
    ) == [(7, 0, pytest.approx(score), 5 / 8)]


def test_finds_items_regardless_of_offset_and_index_partitioning(spark):
    questions = [random_text(length, length) for length in (4, 15, 65, 66, 200)]
    rows = [
        (
            offset,
            f"{random_text(offset, 1)} {questions[offset % 5]} {random_text(offset % 70, 2)}",
        )
        for offset in range(330)
    ]
    corpus_df = make_documents_df(spark, rows)
    benchmark_df = items(spark, *enumerate(questions))
    leaks_df = find_contamination(corpus_df, benchmark_df)
    assert collect_sorted(
        leaks_df, "doc_id", "item_id", "score", "question_overlap"
    ) == [(n, n % 5, 1, 1) for n in range(330)]
    assert_same_rows(
        find_contamination(corpus_df, benchmark_df, MatchConfig(index_bytes=1000)),
        leaks_df,
    )


def test_detects_modified_leaks_and_ignores_near_misses(spark):
    words = QUESTION.split()
    texts = {
        1: f"{random_text(50_000, 1)}\nQ: {QUESTION}?\nA: {ANSWER}",
        2: " \u2014".join(words).upper() + f" \u201c{ANSWER}\u201d",
        3: " ".join([*words[:10], "changed", *words[11:], ANSWER]),
        4: " ".join(LONG_QUESTION.split()[:240]),
        5: QUESTION,
        6: " ".join([*sorted(words), ANSWER]),
        7: " x ".join([*map(" ".join, pairwise(words)), ANSWER]),
        8: " ".join(LONG_QUESTION.split()[:100]),
    }
    corpus_df = make_documents_df(spark, texts.items())
    benchmark_df = items(spark, (1, QUESTION, ANSWER), (2, LONG_QUESTION))
    actual = collect_sorted(
        find_contamination(corpus_df, benchmark_df),
        "doc_id",
        "question_overlap",
        "answer_overlap",
    )
    assert actual == [(1, 1, 1), (2, 1, 1), (3, 29 / 30, 1), (4, 0.6, None)]
    assert collect_sorted(
        drop_contaminated(corpus_df, benchmark_df, MatchConfig(min_answer_overlap=0)),
        "doc_id",
    ) == [(6,), (7,), (8,)]


def test_plain_passage_is_matched_as_prompt_and_completion(spark):
    words = [f"w{number}" for number in range(30)]
    texts = [" ".join(words), "too short for\nan answer", None]
    passages_df = make_df(
        spark,
        "item_id long, text string",
        [{"item_id": n, "text": text} for n, text in enumerate(texts)],
    )
    benchmark_df = build_completion_items(passages_df)
    assert collect_sorted(benchmark_df)[1:] == [
        (1, "too short for an answer", ""),
        (2, "", ""),
    ]
    corpus_df = make_documents_df(
        spark,
        enumerate(
            map(" ".join, [words, words[8:], words[:16], words[8:20], words[20:]])
        ),
    )
    leaks_df = find_contamination(corpus_df, benchmark_df, COMPLETION_MATCH_CONFIG)
    assert collect_sorted(leaks_df, "doc_id", "question_overlap", "answer_overlap") == [
        (0, 1, 1),
        (1, 0.6, 1),
        (2, 0.8, 0),
    ]


def test_detects_any_span_covering_60_percent_of_sample_item(spark, medium_tables):
    rows = []
    for item_id, text in collect_sorted(read_table(spark, medium_tables, "benchmark")):
        length = math.ceil(0.6 * len(words := text.split()))
        spans = [
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        rows += [
            (item_id, f"{random_text(n * 7, item_id)} {span} {random_text(50, n)}")
            for n, span in enumerate(spans)
        ]
    leaks_df = find_contamination(
        make_documents_df(spark, rows),
        read_test_items(spark, medium_tables),
        COMPLETION_MATCH_CONFIG,
    )
    assert collect_sorted(leaks_df, "doc_id", "item_id") == [
        (item_id, item_id) for item_id, _ in rows
    ]


def build_bm25_chunks(benchmark: list[tuple]) -> list[tuple[int, dict]]:
    """Split benchmark items into chunks and return each chunk's item ID and normalized BM25 term weights."""
    chunks = []
    for item_id, *fields in benchmark:
        for terms in (
            list(pairwise(field.split())) for field in fields if len(field.split()) >= 4
        ):
            chunk_ids = [
                pos * math.ceil(len(terms) / 64) // len(terms)
                for pos in range(len(terms))
            ]
            chunks += [
                (item_id, Counter(t for t, n in zip(terms, chunk_ids) if n == chunk_id))
                for chunk_id in set(chunk_ids)
            ]
    doc_freq = Counter(term for _, chunk in chunks for term in chunk)
    mean_length = np.mean([c.total() for _, c in chunks])

    def compute_normalized_weights(chunk: Counter) -> dict:
        idf = {
            term: math.log(
                1 + (len(chunks) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in chunk
        }
        weights = {
            term: idf[term] * n / (n + 0.3 + 0.9 * chunk.total() / mean_length)
            for term, n in chunk.items()
        }
        return {
            term: weight / sum(weights.values()) for term, weight in weights.items()
        }

    return [(item_id, compute_normalized_weights(chunk)) for item_id, chunk in chunks]


def count_covered_words(
    fields: list[list[str]], passages: list[list[str]]
) -> list[int]:
    """Count the question words and answer words covered by n-grams that occur in any of the passages."""
    item_words, answer_start, covered = [*fields[0], *fields[1]], len(fields[0]), set()
    for begin, end in (
        (0, answer_start),
        (answer_start, len(item_words)),
        (0, len(item_words)),
    ):
        length = min(end - begin, 4)
        ngrams = {
            tuple(words[pos : pos + length]) for words in passages for pos in range(128)
        }
        starts = [
            pos
            for pos in range(begin, end - length + 1)
            if tuple(item_words[pos : pos + length]) in ngrams
        ]
        covered |= {pos + offset for pos in starts for offset in range(length)}
    return [
        sum(pos < answer_start for pos in covered),
        sum(pos >= answer_start for pos in covered),
    ]


def brute_force_leaks(documents: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    chunks, leaks = build_bm25_chunks(benchmark), []
    for doc_id, text in documents:
        passages = {
            start: text.split()[start : start + 129]
            for start in range(0, len(text.split()), 64)
        }
        for item_id, *fields in benchmark:
            fields, hits = [field.split() for field in fields], {}
            for start, words in passages.items():
                scores = [
                    sum(map(weights.get, {*pairwise(words)} & {*weights}))
                    for chunk_item_id, weights in chunks
                    if chunk_item_id == item_id
                ]
                if max(scores, default=0) >= 0.3 and any(
                    count_covered_words(fields, [words])
                ):
                    hits[start] = round(max(scores), 9)
            counts = count_covered_words(fields, [passages[start] for start in hits])
            overlaps = [
                count / len(field) if field else None
                for count, field in zip(counts, fields)
            ]
            total_overlap = sum(counts) / sum(map(len, fields))
            if hits and (
                total_overlap >= 0.6
                or all(overlap is None or overlap >= 0.5 for overlap in overlaps)
            ):
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        best_start := max(hits, key=hits.get),
                        hits[best_start],
                        *overlaps,
                        total_overlap,
                    )
                )
    return leaks


@pytest.mark.parametrize("index_bytes", [8 << 20, 2000])
def test_single_scan_matches_brute_force_scoring(
    spark, as_on_a_cluster, tmp_path, index_bytes
):
    rng, documents = random.Random(8), []
    lengths = [
        (question_len, answer_len)
        for question_len in (0, 2, 5, 30, 150)
        for answer_len in (0, 1, 3, 12, 90)
    ][1:]
    benchmark = [
        (n, random_text(question_len, n), random_text(answer_len, 100 + n))
        for n, (question_len, answer_len) in enumerate(lengths)
    ]
    for doc_id in range(150):
        words = [
            word if rng.random() < 0.96 else "typo"
            for word in " ".join(rng.choice(benchmark)[1:]).split()
        ]
        span = words[
            rng.choice([0, 0, len(words) // 3]) : rng.choice(
                [None, None, len(words) * 2 // 3]
            )
        ]
        documents.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(rng.randrange(200), doc_id + 0.5),
                        *span,
                        random_text(30, doc_id + 0.7),
                    ]
                ),
            )
        )
    documents = sorted(documents + documents[:20] * 2)
    make_documents_df(spark, documents).write.parquet(str(tmp_path / "documents"))
    corpus_df = spark.read.parquet(str(tmp_path / "documents"))
    settings = {"sufficient_overlap": 0.6}
    leaks_df = find_contamination(
        corpus_df,
        items(spark, *benchmark),
        MatchConfig(index_bytes=index_bytes, **settings),
    ).drop("text_key")
    expected = brute_force_leaks(documents, benchmark)
    assert len(expected) > 70
    assert collect_sorted(leaks_df) == [pytest.approx(leak) for leak in expected]
    assert final_plan(leaks_df).count("Scan parquet") == 1


def test_reports_items_too_short_to_search(spark, caplog):
    benchmark_df = items(
        spark, (1, "Why so?", ANSWER), (2, "two words", "- - - -"), (3,)
    )
    assert collect_sorted(
        find_unsearchable_items(benchmark_df),
        "item_id",
        "question_words",
        "answer_words",
    ) == [(2, 2, 0), (3, 0, 0)]
    leaks_df = find_contamination(
        make_documents_df(spark, enumerate([f"why so {ANSWER}", ANSWER, "two words"])),
        benchmark_df,
    )
    assert collect_sorted(leaks_df, "doc_id", "item_id") == [(0, 1)]
    assert "2 test items are too short" in caplog.text


def test_filters_edge_case_rows_by_text_despite_null_or_duplicate_ids(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (50, "clean"),
        (50, "clean"),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_rows, (None, QUESTION), (50, QUESTION), (50, QUESTION)]
        )
    )
    benchmark_df = items(
        spark,
        (None, QUESTION),
        (None, QUESTION),
        (2, None, ANSWER),
        (3, ""),
        (4, "two words"),
    )
    assert collect_sorted(
        find_contamination(corpus_df, benchmark_df), "doc_id", "item_id"
    ) == [(None, None), (50, None), (50, None)]
    decontaminated_df = drop_contaminated(corpus_df, benchmark_df)
    assert decontaminated_df.columns == corpus_df.columns
    assert Counter(collect_sorted(decontaminated_df, "doc_id", "text")) == Counter(
        clean_rows
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, QUESTION)]), items(spark)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), items(spark, (1, QUESTION))
        ).count()
        == 0
    )
