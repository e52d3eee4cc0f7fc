"""Test the divergence audit against Python and SQL references, and the skyband against brute-force dominator counts."""

import random
import re
import string
from collections import Counter
from unittest.mock import patch

import duckdb
import numpy as np
import pytest

from gatewind.llm import divergence, queries, skyband
from gatewind.llm.divergence import AuditConfig, audit_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, VOCABULARY, with_conflicting_columns
from tests.samples import make_df
from tests.support import assert_same_rows, collect_sorted

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus_df(spark, rows: list[tuple]):
    records = [dict(zip(("lang", "source", "text"), row)) for row in rows]
    return make_df(spark, "lang string, source string, text string", records)


def compute_rankings(
    counts: dict[tuple[str, str], Counter],
    vocab_by_lang: dict[str, list[str]],
    top_k: int,
) -> list[tuple]:
    def smoothed_distribution(term_counts: Counter, terms: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] for term in terms)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // (total + len(terms))
            for term in terms
        }

    rows = []
    for (lang, source), term_counts in counts.items():
        peers = {
            peer: smoothed_distribution(c, vocab_by_lang[lang])
            for (peer_lang, peer), c in counts.items()
            if peer_lang == lang
        }
        p, q = peers.pop(source), smoothed_distribution(
            sum(
                (c for (peer_lang, _), c in counts.items() if peer_lang == lang),
                Counter(),
            ),
            vocab_by_lang[lang],
        )
        pair_scores = {
            peer: sum((p[term] - r[term]) ** 2 // r[term] for term in p)
            for peer, r in peers.items()
        }
        term_scores = {
            term: (p[term] - q[term]) ** 2 // q[term]
            for term in p
            if term_counts[term] and p[term] > q[term]
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top_k),
        ):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            rows += [
                (lang, source, part, item, scores[item], rank)
                for rank, item in enumerate(ranked, 1)
            ]
    return sorted(rows)


def brute_force_rankings(rows: list[tuple], top_k: int) -> list[tuple]:
    counts, doc_freq = {}, Counter()
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(ASCII_LOWERCASE_TABLE)
        )
        counts.setdefault((lang, source), Counter()).update(terms)
        doc_freq.update((lang, term) for term in set(terms))
    vocab_by_lang = {
        lang: [
            term
            for (term_lang, term), n in doc_freq.items()
            if term_lang == lang and n >= 3
        ]
        for lang, _ in counts
    }
    return compute_rankings(counts, vocab_by_lang, top_k)


@pytest.mark.parametrize("top", [4, 200])
def test_audit_matches_brute_force_with_edge_cases_ties_and_conflicting_columns(
    spark, as_on_a_cluster, top
):
    rng = random.Random(1)
    words = [*VOCABULARY, "Éa", "éA", "a1b", "\uffee", "\U0001f600", "x_y"]
    sources = ["hot", "hot", "hot", "b", "\uffee", "\U0001f600", "", None]
    rows = [
        (
            rng.choice(["en", "en", "", None]),
            rng.choice(sources),
            " ".join(rng.choices(words, k=rng.randrange(30))),
        )
        for _ in range(300)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS] * 3 + [
        ("en", "mute", "123"),
        ("en", "silent", None),
    ]
    rows += [
        ("no terms", "a", "once"),
        ("no terms", "b", "once"),
        *[("one source", "a", "word")] * 3,
    ]
    audit_df = audit_sources(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        AuditConfig(top_terms=top),
    )
    assert collect_sorted(audit_df) == brute_force_rankings(rows, top)


def test_empty_corpus_returns_no_rows(spark):
    assert audit_sources(make_corpus_df(spark, [])).count() == 0


def test_counts_in_the_trillions_are_exact(spark):
    counts = {
        ("en", "a"): Counter(x=9 * 10**13 + 1, y=3),
        ("en", "b"): Counter(y=7 * 10**12, z=10**13 - 1),
    }
    lang_counts = sum(counts.values(), Counter())
    rows = [
        {
            "lang": lang,
            "source": source,
            "term": term,
            "count": n,
            "lang_count": lang_counts[term],
            "is_first": n != 3,
        }
        for (lang, source), term_counts in counts.items()
        for term, n in term_counts.items()
    ]
    counts_df = make_df(
        spark,
        "lang string, source string, term string, count long, lang_count long, is_first boolean",
        rows,
    )
    with patch.object(divergence, "_kept_counts", return_value=counts_df):
        assert collect_sorted(audit_sources(counts_df)) == compute_rankings(
            counts, {"en": list(lang_counts)}, 200
        )


def test_merged_skybands_match_brute_force_dominator_counts(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for group, size in (("large", 6000), ("small", 9)):
        high = rng.integers(30, size=size)
        low = high + rng.integers(40, size=size)
        rows += [
            {"group": group, "name": f"{n:05}", "high": high[n], "low": low[n]}
            for n in rng.permutation(size)
        ]
        expected += [
            (group, f"{n:05}")
            for n in range(size)
            if ((high[:n] >= high[n]) & (low[:n] <= low[n])).sum() < 5
        ]
    df = make_df(spark, "group string, name string, high long, low long", rows)
    with patch.multiple(skyband, ROWS_PER_MERGE=1000, SKYBANDS_PER_MERGE=3):
        skyband_df = skyband.compute_skyband(
            df, ["group"], "high", "low", "name", 5, 6000
        )
    assert collect_sorted(skyband_df, "group", "name") == expected
    assert len(expected) < 600


def test_sample_corpus_divergences_match_reference_sql(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'")
        expected = conn.sql(queries.SOURCE_DIVERGENCES_SQL).to_arrow_table()
    assert_same_rows(queries.source_divergences(spark, medium_tables), expected)
