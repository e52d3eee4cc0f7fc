"""Pipeline that turns raw documents into filtered, mixed and sharded training data.

Each stage takes the Spark session, the previous stage's output and the directory containing the corpus tables.
All stages treat null text as empty, process text without truncation, pass extra columns through unchanged, and
return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gatewind.llm import decontamination, mixing, sharding, simhash, toxicity
from gatewind.llm.queries import SHARD_WEIGHTS, train_toxicity_model
from gatewind.llm.tables import read_table, read_test_items
from gatewind.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Only the text is scored. Empty text gets the model's base rate. If there are no labels, all rows are kept.
    """
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the first document in each near-duplicate cluster.

    Exactly one row is kept per cluster, even if rows are identical. Null IDs sort last, and texts with no words
    form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Matching uses only each row's text."""
    return decontamination.drop_contaminated(
        docs, read_test_items(spark, sf_dir), decontamination.COMPLETION_MATCH_CONFIG
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights: repeat documents from small sources and sample blocks from large ones.

    Null is treated as its own source, duplicate rows count as separate documents, and texts with no words belong to
    no block. A partially sampled document keeps only the sampled text, and ``n_chars`` is recomputed to match.
    """
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    return mixing.build_mixed_documents(docs, mix_plan).withColumn(
        "n_chars", length("text").cast("long")
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within it, overwriting any existing columns with those names.

    Rows with the same ID (including null) share a shard but get distinct slots. Copies of a document created by
    upsampling are placed far apart.
    """
    return sharding.assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's result is written under ``output`` (by default, a new subdirectory of the shared work directory) and
    read back. Training files go to ``shards``, sorted by shard and slot, and are listed in the ``manifest`` table.
    """
    output_dir = output or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    sharding.write_shards(docs, f"{output_dir}/shards").write.parquet(
        f"{output_dir}/manifest"
    )
    return docs
