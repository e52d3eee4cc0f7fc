"""Tests for substring deduplication against a brute-force comparison of every window."""

import random
import re

import pytest

from gatewind.llm.substring_dedup import DifferenceCover, remove_duplicate_substrings
from gatewind.session import checkpoint_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import final_plan, collect_sorted

PASSAGE = random_text(20, 1000)


def brute_force_dedup(texts: list[str | None], window_size: int) -> list[list[str]]:
    seen, deduped = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduped.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduped


def make_overlapping_texts(count: int) -> list[str]:
    """Build texts from overlapping slices of one word sequence, part of which has only two distinct words."""
    rng = random.Random(5)
    words = random_text(1500, 1).split() + rng.choices(
        ["a", "b"], weights=[9, 1], k=300
    )
    slices = [
        words[(start := rng.randrange(len(words))) : start + rng.randrange(45)]
        for _ in range(3 * count)
    ]
    return [" ".join(sum(slices[i::count], [])) for i in range(count)]


@pytest.mark.parametrize(
    ("window", "anchors"),
    [
        (20, DifferenceCover()),
        (7, DifferenceCover(7, (1, 2, 4))),
        (3, DifferenceCover(1, (0,))),
    ],
)
def test_removes_exactly_the_words_in_later_duplicate_windows(
    spark, as_on_a_cluster, configure, window, anchors
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    texts = [*make_overlapping_texts(120), *EDGE_CASE_TEXTS, *make_overlapping_texts(5)]
    df = make_documents_df(spark, reversed(list(enumerate(texts, start=-60))))
    actual = collect_sorted(
        remove_duplicate_substrings(df, window, anchors),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    assert [words_of(text) for _, text, _, _ in actual] == brute_force_dedup(
        texts, window
    )
    assert [(n_words, n_removed) for _, _, n_words, n_removed in actual] == [
        (len(words_of(text)), len(words_of(text)) - len(words_of(deduped_text)))
        for text, (_, deduped_text, _, _) in zip(texts, actual)
    ]


def test_detects_window_length_passage_at_every_offset_and_ignores_shorter(spark):
    texts, expected = [], []
    for i in range(2 * 13 * 13):
        length = 19 + i % 2
        passage = [f"p{i}w{position}" for position in range(19 + i % 2)]
        for copy_index, offset in enumerate(divmod(i // 2, 13)):
            texts.append(
                " ".join([*[f"c{copy_index}"] * offset, *passage, f"c{copy_index}"])
            )
        expected += [0, 20 if length == 20 else 0]
    assert collect_sorted(
        remove_duplicate_substrings(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "n_removed",
    ) == [*enumerate(expected)]


def test_preserves_remaining_whitespace_and_processes_long_text_in_full(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, f"{long_text} {PASSAGE}"),
        (2, f" Title\n\n{PASSAGE}\nMiddle\tpart {PASSAGE}\n"),
        (3, long_text),
    ]
    first, second, third = collect_sorted(
        remove_duplicate_substrings(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "removed",
    )
    assert first == (*rows[0], [])
    assert second == (2, " Title\n\nMiddle\tpart ", [(1, 21), (23, 43)])
    assert third == (3, "", [(0, 200_000)])


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    other_passage = random_text(20, 2000)
    rows = [
        (None, PASSAGE),
        (5, PASSAGE),
        (5, PASSAGE),
        (6, f"a {other_passage}"),
        (6, f"b {other_passage}"),
        (None, "short"),
    ]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted(deduped_df, "doc_id", "n_removed") == [
        (None, 0),
        (None, 20),
        (5, 0),
        (5, 0),
        (6, 0),
        (6, 20),
    ]
    assert set(collect_sorted(deduped_df, "document", "shared", "cut")) == {
        ("mine",) * 3
    }


def test_keeps_one_copy_of_passage_shared_by_all_documents(spark):
    deduped_df = remove_duplicate_substrings(
        make_documents_df(
            spark, [(n, f"{'x ' * (n % 13)}s{n} {PASSAGE} e{n}") for n in range(3000)]
        )
    )
    assert collect_sorted(deduped_df.groupBy("n_removed").count()) == [
        (0, 1),
        (20, 2999),
    ]
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0


def test_shuffles_documents_only_once(spark, as_on_a_cluster):
    df = checkpoint_to_parquet(
        make_documents_df(spark, [(1, PASSAGE, "web"), (2, f"{PASSAGE} more", "web")]),
        "documents",
    )
    assert re.search(
        r"ReusedExchange \[doc_id#\d+L, text#",
        final_plan(remove_duplicate_substrings(df)),
    )


def test_rejects_settings_that_would_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))
    with pytest.raises(ValueError, match="at least as long"):
        remove_duplicate_substrings(make_documents_df(spark, []), window_words=12)
