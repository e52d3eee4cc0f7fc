"""Schemas and readers for a corpus's Parquet tables, which are stored in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from gatewind.llm.decontamination import build_completion_items

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark as test items, splitting each item's passage into a prompt and its completion."""
    return build_completion_items(read_table(spark, data_dir, "benchmark"))
