"""Row hashing and deduplication helpers that handle null or duplicate ids and arbitrary column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def text_key() -> Column:
    """Return a non-null hash of a document's id and text, used to distinguish documents that share an id."""
    return xxhash64(col("doc_id").cast("long"), "text")


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns, of any type, that also encodes which of them are null."""
    hash_inputs = []
    for column, field in zip(quoted_columns(df), df.schema):
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [column.isNull(), to_json(column) if is_nested else column]
    return xxhash64(*hash_inputs)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deterministically keep one row per key. Spark drops duplicates before the shuffle, so hot keys are safe."""
    order_col = unique_column_name(df, "order")
    rank_col = unique_column_name(df, "rank")
    hashed_df = df.withColumn(order_col, row_hash(df))
    ranked_df = hashed_df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    )
    return ranked_df.filter(col(rank_col) == 1).drop(order_col, rank_col)
