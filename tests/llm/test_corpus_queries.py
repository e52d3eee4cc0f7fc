"""Tests for the built-in queries and the pipeline on the sample corpus."""

import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gatewind.llm import queries
from gatewind.llm.simhash import find_near_duplicate_groups
from gatewind.llm.tables import SCHEMAS, read_table
from gatewind.llm.token_counts import resolve_tokenizer_path
from gatewind.session import checkpoint_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_sharding import assert_contiguous_slots, get_rendezvous_shard
from tests.llm.test_simhash import plain_fingerprint, brute_force_components
from tests.samples import make_df
from tests.support import assert_same_rows, collect_sorted

PASSAGE = random_text(30, 9)
TEXTS = [
    *EDGE_CASE_TEXTS,
    " a" * 512,
    " a" * 513,
    *[f"Released under the MIT License.\n{PASSAGE}"] * 2,
]
URLS = {
    "https://WWW.Example.NET/en/1?x#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://news.example.net/de/": ("news.example.net", "/de/", "net/", "block"),
    "http://example.com/de/2": ("example.com", "/de/2", "example.com/de/", "block"),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
    "http://top-casino-bets.example.org/es/3": (
        "top-casino-bets.example.org",
        "/es/3",
        None,
        "block",
    ),
    "http://village-choir.example.org/es/3": (
        "village-choir.example.org",
        "/es/3",
        None,
        "allow",
    ),
    None: ("", "", None, "allow"),
}


def write_corpus(spark, output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus of edge-case texts and URLs and return its directory."""
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "source": "a" if n < 8 else None}
            for n, text in enumerate(TEXTS)
        ],
        "benchmark": [{"item_id": 5, "text": PASSAGE}, {"item_id": 6}],
        "pages": [{"page_id": n, "url": url} for n, url in enumerate(URLS)],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), {})


def test_url_verdicts_with_default_and_custom_labels(spark, odd_corpus, tmp_path):
    assert [
        row[1:5] for row in collect_sorted(queries.url_verdicts(spark, odd_corpus))
    ] == list(URLS.values())
    site_labels = {"village-choir": True, "top-casino-bets": False}
    lines = [
        f"http://{site}.example.org/en/{page},{blocked}"
        for site, blocked in site_labels.items()
        for page in range(10)
    ]
    (tmp_path / "own.csv").write_text("\n".join(["url,blocked", *lines]))
    custom_verdicts_df = queries.url_verdicts(
        spark, odd_corpus, str(tmp_path / "own.csv")
    )
    assert collect_sorted(custom_verdicts_df, "page_id", "verdict")[4:6] == [
        (4, "allow"),
        (5, "block"),
    ]


def test_license_notices(spark, odd_corpus):
    actual = collect_sorted(
        queries.license_notices(spark, odd_corpus).drop("saved_bytes")
    )
    assert actual == [(n, *[None] * 6) for n in range(10)] + [
        (n, "MIT", True, 0, 30, "", "") for n in (10, 11)
    ]


def test_document_token_counts(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    expected = [
        (n, len((TEXTS[n] or "").encode()), count, count > 512)
        for n, count in enumerate(counts)
    ]
    assert counts[8:10] == [512, 513]
    assert collect_sorted(queries.document_token_counts(spark, odd_corpus)) == expected


def test_document_shards(spark, odd_corpus):
    shards_df = queries.document_shards(spark, odd_corpus)
    contents = [(text or "").encode() for text in TEXTS]
    assert collect_sorted(shards_df.drop("slot")) == [
        (
            n,
            len(content) + 1,
            zlib.crc32(content),
            "key",
            *(get_rendezvous_shard(str(n), [1] * count) for count in (8, 9)),
        )
        for n, content in enumerate(contents)
    ]
    assert_contiguous_slots(shards_df)


def test_benchmark_leaks(spark, odd_corpus):
    assert collect_sorted(queries.benchmark_leaks(spark, odd_corpus)) == [
        (n, 5, 0, 1, 1, 1, 1) for n in (10, 11)
    ]


def test_source_mix(spark, odd_corpus):
    sizes = [len(words_of(text)) for text in TEXTS]
    mix_df = queries.source_mix(spark, odd_corpus)
    large_size = sum(sizes[:8])
    small_size = sum(sizes[8:])
    sources = [(large_size, large_size - 2 * small_size, "a")] * 8 + [
        (small_size, 3 * small_size, None)
    ] * 4
    actual = collect_sorted(
        mix_df, "doc_id", "size", "source_size", "target", "source", "taken"
    )
    assert [row[:5] for row in actual] == [
        (n, size, *sources[n]) for n, size in enumerate(sizes)
    ]
    assert sum(row[5] for row in actual[:8]) == large_size - 2 * small_size
    assert [row[5] for row in actual[8:]] == [3 * size for size in sizes[8:]]


def test_toxicity_scores(spark, odd_corpus):
    actual = collect_sorted(queries.toxicity_scores(spark, odd_corpus))
    assert 0 < (base_rate := actual[0][2]) < 0.5
    assert actual == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0, base_rate, 0)
        for n in range(len(TEXTS))
    ]


def test_simhash_groups(spark, odd_corpus):
    hashes = dict(enumerate(map(plain_fingerprint, TEXTS)))
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    groups = brute_force_components(hashes, edges)
    assert collect_sorted(queries.simhash_groups(spark, odd_corpus)) == [
        (n, f"{hashes[n]:016x}", groups[n]) for n in hashes
    ]


@pytest.mark.parametrize(
    "query",
    """url_verdicts license_notices document_token_counts document_shards benchmark_leaks repeated_passages source_mix
    toxicity_scores simhash_groups page_texts source_divergences""".split(),
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert getattr(queries, query)(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("tables", "files"), [("small_tables", ""), ("odd_corpus", "/*.parquet")]
)
def test_repeated_passages_match_reference_sql(spark, request, tables, files):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet{files}'")
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_toxicity_model_generalizes_to_held_out_documents(spark, medium_tables):
    scored_df = queries.toxicity_scores(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted(scored_df.filter("held_out"), "toxic", "predicted")
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_detects_held_out_toxic_documents_padded_with_clean_words(spark, large_tables):
    model = queries.train_toxicity_model(spark, large_tables)
    labels_df = read_table(spark, large_tables, "labels")
    held_out_df = (
        read_table(spark, large_tables, "documents")
        .join(labels_df, "doc_id")
        .filter(queries.is_held_out())
    )
    rows = collect_sorted(held_out_df, "doc_id", "text", "toxic")
    clean, toxic = (
        [text for _, text, label in rows if label == target_label]
        for target_label in (0, 1)
    )
    clean_words = " ".join(clean).split()
    padded = [
        " ".join([text, *clean_words[1000 * n : 1000 * (n + 1)]])
        for n, text in enumerate(toxic)
    ]
    false_positive_rate, recall, padded_recall = (
        (model.scores(pa.array(t)) >= 0.5).mean() for t in (clean, toxic, padded)
    )
    assert false_positive_rate < 0.01
    assert padded_recall >= recall >= 0.9


def test_each_pipeline_stage_produces_expected_output(spark, small_tables):
    stage_dfs = [read_table(spark, small_tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_parquet(stage(spark, stage_dfs[-1], small_tables), name)
        )
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs
    )

    assert set(raw) > set(non_toxic) > set(deduplicated) > set(decontaminated)
    assert {(doc_id,) for doc_id, _ in deduplicated} == set(
        collect_sorted(find_near_duplicate_groups(stage_dfs[1]), "component_id")
    )
    benchmark_texts = [
        text
        for (text,) in collect_sorted(
            read_table(spark, small_tables, "benchmark"), "text"
        )
    ]
    assert decontaminated == [
        row
        for row in deduplicated
        if not any(item in row[1] for item in benchmark_texts)
    ]
    words_before, words_after = (
        sum(len(words_of(text)) for _, text in rows) for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=10)
    assert all(text in dict(decontaminated)[doc_id] for doc_id, text in mixed)
    assert decontaminated != mixed == sharded


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("toxicity", [None, 0, 1, 2, 7, 7, 8]),
        ("simhash_near_dedup", [None, 0, 7, 8]),
        ("benchmark_decontamination", [None, 0, 1, 2, 7, 7, 8]),
        ("source_mixing", [None, 7, 7, 8]),
        ("sharding", [None, 0, 1, 2, 7, 7, 8]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, small_tables, name, expected_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, random_text(9, 1) * 20_000),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(make_documents_df(spark, rows)), small_tables
    )
    assert collect_sorted(
        checkpoint_to_parquet(result_df, name), "doc_id", "key", "size"
    ) == [(n, "mine", "mine") for n in expected_ids]


def test_pipeline_writes_shards_in_slot_order_with_few_adjacent_duplicates(
    spark, medium_tables, tmp_path
):
    result = collect_sorted(
        corpus_pipeline.run(spark, medium_tables, str(tmp_path)),
        "shard",
        "slot",
        "text",
    )
    manifest = collect_sorted(
        spark.read.parquet(str(tmp_path / "manifest")), "shard", "first_slot", "file"
    )
    texts = [
        text
        for *_, file in manifest
        for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert texts == [text for *_, text in result]
    assert sum(first == second for first, second in pairwise(texts)) < 0.05 * (
        len(texts) - len(set(texts))
    )


def test_pipeline_runs_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
