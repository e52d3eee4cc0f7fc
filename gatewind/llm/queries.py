"""Predefined queries that each apply one operator, with production settings, to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from gatewind.llm import (
    decontamination,
    divergence,
    licenses,
    main_text,
    mixing,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from gatewind.llm.tables import read_table, read_test_items
from gatewind.llm.url_filter import UrlRule
from gatewind.llm.words import WHITESPACE_PATTERN, or_empty
from gatewind.sources.tables import ensure_min_parallelism

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SHARD_WEIGHTS = (1.0,) * 8
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Bad sites are heavily overrepresented in labelled data compared with a crawl, so blocking requires 3:1 odds.
URL_BLOCK_THRESHOLD = 0.75

# DuckDB reference implementation of repeated_passages that compares every window.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead AS length, string_agg(word, ' ') OVER ahead AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, length = 20 AND row_number() OVER (PARTITION BY wording ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
"""

# DuckDB reference implementation of source_divergences that uses the full grid of groups and retained terms.
SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), grid AS (
    SELECT lang, source, term, lang_count, coalesce(found, 0) AS n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS found FROM occurrences GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
              1 + 1000000000::HUGEINT * (lang_count + 1) // sum(lang_count + 1) OVER own AS q
    FROM grid WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources peers(lang, item) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the holdout split."""
    return toxicity.train(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Return each page's host, path, matching rule (if any), verdict and model score.

    The model is trained on the CSV file at ``labelled_urls``, or on the library's starter dataset by default.
    """
    model = url_filter.train(url_filter.read_labelled_urls(spark, labelled_urls))
    classified_df = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES, URL_BLOCK_THRESHOLD
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license notice in each document, with its position and its differences from the standard text."""
    return licenses.scan_licenses(_read_texts(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    token_counts_df = token_counts.count_tokens(
        _read_texts(spark, data_dir),
        token_counts.resolve_tokenizer_path(TOKENIZER_FILE),
    )
    n_bytes = octet_length(or_empty("text")).cast("long")
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return token_counts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte size including a newline, checksum, shard, slot, and shard after adding one more."""
    content = or_empty("text").cast("binary")
    size = (length(content).cast("long") + 1).alias("size")
    checksum = crc32(content).alias("text_crc32")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id", size, checksum, lit("key").alias("law")
    )
    grown_shard = sharding.shard_for_key("doc_id", (*SHARD_WEIGHTS, 1.0))
    return sharding.assign_shards(records_df, SHARD_WEIGHTS).withColumn(
        "grown_shard", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and evidence. Clean documents are omitted."""
    texts_df = _read_texts(spark, data_dir)
    items_df = read_test_items(spark, data_dir)
    return decontamination.find_contamination(
        texts_df, items_df, decontamination.COMPLETION_MATCH_CONFIG
    ).drop("text_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates, and a digest of the rest joined by spaces."""
    normalized_text = trim(regexp_replace("text", f"{WHITESPACE_PATTERN}+", " "))
    deduped_df = substring_dedup.remove_duplicate_substrings(
        _read_texts(spark, data_dir)
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix whose source weights cycle through 1, 2, 3."""
    documents_df = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        documents_df, mixing.assign_cyclic_weights(documents_df)
    ).taken()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, and whether it was held out of training."""
    score = toxicity.toxicity_score("text", train_toxicity_model(spark, data_dir))
    scored_df = _read_texts(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, without menus, ads and other boilerplate, and its length in code points."""
    extracted_df = main_text.extract_main_text(
        ensure_min_parallelism(read_table(spark, data_dir, "pages"))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language, each source's divergence from every other source and its top 200 overrepresented terms."""
    documents_df = read_table(spark, data_dir, "documents").select(
        "lang", "source", "text"
    )
    return divergence.audit_sources(ensure_min_parallelism(documents_df))
