"""Tests for URL parsing, rule matching and model-based classification. All hosts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import crc32, regexp_extract

from gatewind.llm import url_filter
from gatewind.llm.url_filter import UrlRule
from tests.llm.corpus import VOCABULARY, with_conflicting_columns
from tests.llm.test_logistic import fit_dense_reference
from tests.samples import make_df
from tests.support import collect_sorted

SCHEMA = "page_id long, url string, blocked boolean"
RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "org", "/fr/"),
]


def make_labelled_urls(count: int, seed: int) -> list[dict]:
    """Generate URLs that are labelled as blocked if the host or the path contains a spam keyword."""
    rng, rows = random.Random(seed), []
    for page_id in range(count):
        host, path = rng.choice(
            [
                ("casino", "story"),
                ("news", "buy-pills"),
                ("news", "story"),
                ("garden", "wiki"),
            ]
        )
        url = f"https://{rng.choice(VOCABULARY)}{host}{page_id}.example.com/{path}/{rng.choice(VOCABULARY)}"
        rows.append(
            {
                "page_id": page_id,
                "url": url,
                "blocked": host == "casino" or path == "buy-pills",
            }
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train(
        make_df(
            spark,
            SCHEMA,
            [
                *make_labelled_urls(300, seed=1),
                {"url": "http://a.b"},
                {"blocked": False},
            ],
        )
    )


def judge(spark, urls, model, *columns):
    pages_df = make_df(
        spark,
        SCHEMA,
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
    )
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(pages_df), model, RULES
    )
    return [row[1:] for row in collect_sorted(classified_df, "page_id", *columns)]


def test_parses_host_and_path(spark, model):
    expected = {
        "HTTPS://WWW.Éxample.COM:80/A/b?q=/x#y": ("www.Éxample.com:80", "/A/b"),
        "http://a.com?next=http://b.net/": ("a.com", ""),
        "x://user@h#/p": ("user@h", ""),
        "file:///etc/\nhosts": ("", "/etc/\nhosts"),
        "example.net/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
        "http://h/" + "p" * 300_000: ("h", "/" + "p" * 300_000),
    }
    assert judge(spark, expected, model, "host", "path") == list(expected.values())


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    expected = {
        "http://news.example.net/story/": ("net/", "block"),
        "http://casino.example.net/en/1": ("example.net/en/", "allow"),
        "http://example.net/en/": ("example.net/en/", "allow"),
        "http://counterexample.net/en/": ("net/", "block"),
        "http://casino.example.org/FR/": (None, "block"),
        "http://garden.planet/wiki/": (None, "allow"),
        None: (None, "allow"),
    }
    assert (
        judge(spark, [*expected] * 2, model, "rule", "verdict")
        == [*expected.values()] * 2
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    classified_df = url_filter.classify_urls(
        make_df(spark, SCHEMA, make_labelled_urls(400, seed=2)), model
    )
    assert classified_df.filter("blocked <> (verdict = 'block')").count() <= 4


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = make_df(spark, SCHEMA, make_labelled_urls(200, seed=3) * 2)
    first, second = (
        url_filter.train(df, max_examples=5)
        for df in (labelled_df, labelled_df.repartition(3))
    )
    assert len(first.buckets) < 5 * 200
    assert (first.weights.tolist(), first.bias) == (
        second.weights.tolist(),
        second.bias,
    )


def test_empty_training_set_blocks_nothing_and_empty_input_returns_no_rows(spark):
    empty_model = url_filter.train(make_df(spark, SCHEMA, []))
    assert judge(spark, ["http://casino.example.com/"], empty_model, "verdict") == [
        ("allow",)
    ]
    assert judge(spark, [], empty_model, "verdict") == []


def test_block_rule_takes_precedence_on_equal_length(spark, model):
    rules = [UrlRule("allow", "b.example", "/"), UrlRule("block", "example", "/en")]
    pages_df = make_df(spark, SCHEMA, [{"url": "http://b.example/en/"}])
    for ordered_rules in (rules, rules[::-1]):
        assert collect_sorted(
            url_filter.classify_urls(pages_df, model, ordered_rules), "rule", "verdict"
        ) == [("example/en", "block")]


def test_scores_match_dense_reference_on_unhashed_ngrams(spark):
    def extract_ngrams(url: str) -> Counter:
        ngrams = Counter()
        for part, text in enumerate(
            (url.split("/")[2], url[url.index("/", 8) :]) if url else ("", "")
        ):
            padded = f"^{text}$"
            for length in (3, 4, 5):
                for start in range(len(padded) - length + 1):
                    ngrams[part, padded[start : start + length]] += 1 / math.sqrt(
                        3 * len(padded)
                    )
        return ngrams

    train_rows = [*make_labelled_urls(24, seed=4), {"url": "", "blocked": False}]
    test_urls = [row["url"] for row in make_labelled_urls(9, seed=5)]
    vocabulary = sorted(
        {ngram for row in train_rows for ngram in extract_ngrams(row["url"])}
    )
    features = np.array(
        [
            [*map(extract_ngrams(url).__getitem__, vocabulary)]
            for url in [row["url"] for row in train_rows] + test_urls
        ]
    )
    weights, bias = fit_dense_reference(
        features[: len(train_rows)],
        np.array([row["blocked"] for row in train_rows]),
        0.0,
        0.05,
    )
    scores = [
        score
        for (score,) in judge(
            spark,
            test_urls,
            url_filter.train(make_df(spark, SCHEMA, train_rows[:-1])),
            "score",
        )
    ]
    assert scores == pytest.approx(
        1 / (1 + np.exp(-features[len(train_rows) :] @ weights - bias)), abs=0.01
    )


def test_bundled_dataset_generalizes_to_held_out_hosts(spark):
    labelled_df = url_filter.read_labelled_urls(spark)
    confusion_matrix = Counter()
    fold = crc32(regexp_extract("url", r"([\w-]+)\.example", 1)) % 5
    for test_fold in range(5):
        classified_df = url_filter.classify_urls(
            labelled_df.filter(fold == test_fold),
            url_filter.train(labelled_df.filter(fold != test_fold)),
        )
        confusion_matrix.update(collect_sorted(classified_df, "blocked", "verdict"))
    assert (
        confusion_matrix[True, "block"] + confusion_matrix[False, "allow"]
    ) / confusion_matrix.total() > 0.8
