"""Tests for closed syncmer selection, fingerprint similarity and shared span detection."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, struct

from gatewind.llm.syncmers import (
    SyncmerConfig,
    compare_texts,
    fingerprint,
    likeness,
    shared_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

TEXT = random_text(600, 1)


def to_code_points(text: str) -> np.ndarray:
    return np.array([ord(character) for character in text], np.uint32)


def measure_pairs(spark, compare_fn, pairs: list[tuple]) -> list:
    pairs_df = make_documents_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    result_df = with_conflicting_columns(pairs_df).withColumn(
        "result", compare_fn(fingerprint("text"), fingerprint("source"))
    )
    return [result for _, result in collect_sorted(result_df, "doc_id", "result")]


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(7, 6), SyncmerConfig(20, 1)]
)
@pytest.mark.parametrize("text", [TEXT, "ab" * 40, "\U0001f600" * 30, "short", ""])
def test_k_mer_selection_is_context_independent(syncmers, text):
    hashes_by_k_mer = [
        syncmers.inner_hashes(to_code_points(text[i : i + syncmers.k]))
        for i in range(len(text) - syncmers.k + 1)
    ]
    positions, hashes = syncmers.anchors(to_code_points(text))
    assert positions.tolist() == [
        i
        for i, s_mer_hashes in enumerate(hashes_by_k_mer)
        if s_mer_hashes.min() in (s_mer_hashes[0], s_mer_hashes[-1])
    ]
    assert (
        np.diff([-1, *positions, len(hashes_by_k_mer)]).max() <= syncmers.k - syncmers.s
    )
    k_mers = [text[i : i + syncmers.k] for i in positions]
    assert len(set(k_mers)) == len(set(hashes)) == len(set(zip(k_mers, hashes)))


def test_similarity_tracks_fraction_of_shared_text(spark):
    third = len(TEXT) // 3
    edited = TEXT[:-third] + random_text(600, 2)[:third]
    unrelated = random_text(600, 3)
    pairs = [
        (TEXT, TEXT),
        (TEXT, "moved " + TEXT),
        (TEXT, edited),
        (edited, TEXT),
        (TEXT, TEXT * 2),
        (TEXT, unrelated),
    ]
    assert measure_pairs(spark, likeness, pairs) == pytest.approx(
        [1, 1, 0.5, 0.5, 0.5, 0], abs=0.05
    )


def test_similarity_equals_jaccard_index_of_syncmers(spark):
    def count_syncmers(text: str) -> Counter:
        k_mers = [text[i : i + 24] for i in range(len(text) - 23)]
        hashes_by_k_mer = [
            SyncmerConfig().inner_hashes(to_code_points(k_mer)) for k_mer in k_mers
        ]
        return Counter(
            k_mer
            for k_mer, hashes in zip(k_mers, hashes_by_k_mer)
            if hashes.min() in (hashes[0], hashes[-1])
        )

    pairs = [
        (TEXT, other)
        for other in (
            TEXT[700:],
            TEXT[:900] * 3,
            TEXT.replace("ü", "u"),
            random_text(300, 5),
        )
    ]
    expected = [
        (count_syncmers(a) & count_syncmers(b)).total()
        / (count_syncmers(a) | count_syncmers(b)).total()
        for a, b in pairs
    ]
    assert measure_pairs(spark, likeness, pairs) == expected


def test_edge_case_texts_are_similar_only_if_equal(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    assert measure_pairs(spark, likeness, pairs) == [
        float((left or "") == (right or "")) for left, right in pairs
    ]
    assert (
        make_documents_df(spark, [])
        .select(likeness(fingerprint("text"), lit(None)))
        .count()
        == 0
    )


def test_compare_texts_matches_separate_fingerprint_and_similarity_steps(spark):
    df = make_documents_df(
        spark, [(0, TEXT, other) for other in (*EDGE_CASE_TEXTS, TEXT[500:])]
    )
    fingerprints = [fingerprint("text"), fingerprint("source")]
    expected_col = array(
        *[struct(other, likeness(fingerprints[0], other)) for other in fingerprints]
    )
    assert all(
        left == right
        for left, right in df.select(
            compare_texts("text", "source"), expected_col
        ).collect()
    )


def test_shared_spans_locates_swapped_halves_in_both_texts(spark):
    first, second = TEXT[:1500], TEXT[1500:]
    swapped = f"\U0001f600{second}#{first}"
    spans, *empty_results = measure_pairs(
        spark, shared_spans, [(TEXT, swapped), ("tiny", "tiny"), (None, TEXT)]
    )
    assert empty_results == [[], []]
    assert [length for _, _, length in spans] == pytest.approx(
        [len(first), len(second)], abs=40
    )
    assert all(
        TEXT[left : left + length] == swapped[right : right + length]
        for left, right, length in spans
    )


def test_rejects_lengths_that_cannot_be_encoded():
    with pytest.raises(ValueError, match="more than s"):
        SyncmerConfig(300, 4)
