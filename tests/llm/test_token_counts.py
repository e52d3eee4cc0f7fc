"""Tests that token counts match the tokenizers library."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatewind.llm.token_counts import (
    count_tokens,
    load_counter,
    count_bpe_tokens,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x85",
    "\x1f",
    "'s",
    "'LL",
    "the",
    "ing",
    "42",
    "é",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(path):
    return load_counter(path)


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_tie():
    assert (
        count_bpe_tokens(b"abc", {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"ab", b"c"): 2})
        == 2
    )
    assert count_bpe_tokens(b"aaa", {(b"a", b"a"): 0, (b"aa", b"a"): 1}) == 1
    assert count_bpe_tokens(b"aaa", {(b"a", b"a"): 0, (b"a", b"aa"): 1}) == 2
    assert count_bpe_tokens(b"", {}) == 0


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_count_matches_library_for_arbitrary_text(counter, expected, text):
    assert counter.count(text) == expected(text)


def test_count_matches_library_across_unicode_range(counter, expected):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(code_points), 500):
        text = "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 500]
        )
        assert counter.count(text) == expected(text)


def test_counts_tokens_for_edge_case_rows(spark, path, expected):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, random_text(30_000, 1)]),
        *[(99, "a<|endoftext|> b")] * 2,
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), path
    )
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (doc_id, expected(text)) for doc_id, text in rows
    ]
    assert count_tokens(make_documents_df(spark, []), path).count() == 0


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_counter(resolve_tokenizer_path("word_bpe_49k.json"))
