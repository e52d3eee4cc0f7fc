"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.samples import make_df

VOCABULARY = [
    a + b + c
    for a in ("", "b", "gr", "sch", "ñ")
    for b in "aeiouéü"
    for c in ("", "n", "lt", "rkenheit")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "no\u00a0break\u2003here \x1c \x00 ÀÉ İ ß \U0001f600",
    "x" * 30_000,
    "again " * 4_000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    key order rank slice size first count document shared firsts cut fingerprint component_id text_key group_key
    Shard slot pool row_no stretches excerpt tokens weight score rule host notices n_tokens n_words copy rows row part
""".split()

# Lower the AQE thresholds so that a few thousand rows with the same key count as skewed.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return make_df(spark, "doc_id long, text string, source string", records).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus a dotted name and an unhashable map column."""
    edge_case_columns = {"a.b": lit(1), "tags": create_map(lit("k"), lit(1))}
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")) | edge_case_columns
    )
