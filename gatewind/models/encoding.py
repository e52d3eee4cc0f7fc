"""Feature encodings that are fitted on one DataFrame and can then vectorize any other.

Numeric features are min-max scaled. Categories are looked up in a vocabulary DataFrame, which is broadcast when its
measured size allows and shuffle-joined otherwise, so there is no cardinality limit on airports, routes or flight numbers.
Categories are matched as exact strings, and null is a category of its own.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from itertools import accumulate
from typing import Self, TypedDict

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from gatewind.models.features import CATEGORICAL_FEATURES, NUMERIC, Feature
from gatewind.operators.ordered import add_running_totals
from gatewind.operators.relational import broadcast_if_small, estimated_size_bytes
from gatewind.schemas import ROUTE_KEY
from gatewind.session import checkpoint
from gatewind.sources.files import HadoopDirectory

# Origin and destination combined into a single categorical feature.
ROUTE_FEATURE = Feature("route", "Route", "string")

# Pseudo-count of average flights used to shrink each category's mean towards the overall mean.
_SMOOTHING_WEIGHT = 2

# Training rows are target-encoded with out-of-fold means.
_NUM_FOLDS = 5

SCALED_COLUMNS = [f"{feature.column}_scaled" for feature in NUMERIC]


class CategoryList(TypedDict):
    """Vocabulary statistics for one categorical feature: its column, cardinality and size in bytes."""

    column: str
    count: int
    bytes: int


def compute_feature_ranges(df: DataFrame) -> DataFrame:
    """Return one row per numeric feature with its non-null count, null count, minimum and maximum."""
    feature_stats = [
        struct(
            lit(feature.field).alias("feature"),
            lit(feature_no).alias("feature_no"),
            F.count(feature.column).alias("value_count"),
            (F.count("*") - F.count(feature.column)).alias("missing_count"),
            _min_max(feature)[0].alias("min_value"),
            _min_max(feature)[1].alias("max_value"),
        )
        for feature_no, feature in enumerate(NUMERIC)
    ]
    return df.agg(array(*feature_stats).alias("lines")).select(inline("lines"))


@dataclass(frozen=True)
class Encoding:
    """Min-max scaling for numeric features and a code for each category.

    ``ranges`` maps each numeric field to its minimum and maximum. ``vocabulary`` has one row per ``feature`` and
    ``category``, with its ``flights`` count and ``code``. ``categories`` maps the categorical fields, in order, to stats.
    """

    ranges: dict[str, list[float | None]]
    categories: dict[str, CategoryList]
    vocabulary: DataFrame

    @property
    def code_columns(self) -> list[str]:
        return [f"{stats['column']}_code" for stats in self.categories.values()]

    @property
    def columns(self) -> list[str]:
        """The feature columns that are encoded."""
        return [
            *[f.column for f in NUMERIC],
            *ROUTE_KEY,
            *[stats["column"] for stats in self.categories.values()],
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled``, which is never clipped, and ``<column>_code``, which is null for unseen categories."""
        scaled = {
            name: self._scaled(feature, col(feature.column))
            for name, feature in zip(SCALED_COLUMNS, NUMERIC)
        }
        df = _with_route(df).withColumns(scaled)
        for (field, stats), code_column in zip(
            self.categories.items(), self.code_columns
        ):
            df = self._with_code(df, field, col(stats["column"]), code_column)
        return df.drop(ROUTE_FEATURE.column)

    def inputs(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        unseen_code: float,
        prefix: str,
    ) -> tuple[DataFrame, dict[int, Column]]:
        """Encode the given feature values as expressions keyed by input index (scaled numerics first, then codes).

        The expressions must be evaluated on the returned DataFrame, which holds the codes in columns starting with
        ``prefix``. Overriding either airport also recomputes the route.
        """
        if values.keys() & set(ROUTE_KEY):
            values = {
                **values,
                ROUTE_FEATURE.column: _route_key(
                    *[values.get(key, col(key)) for key in ROUTE_KEY]
                ),
            }
        inputs = {
            index: self._scaled(f, values[f.column])
            for index, f in enumerate(NUMERIC)
            if f.column in values
        }
        for index, (field, stats) in enumerate(
            self.categories.items(), start=len(NUMERIC)
        ):
            if stats["column"] in values:
                df = self._with_code(
                    df, field, values[stats["column"]], f"{prefix}_{index}"
                )
                inputs[index] = coalesce(f"{prefix}_{index}", lit(unseen_code))
        return df, inputs

    def _with_code(
        self, df: DataFrame, field: str, category: Column, code_column: str
    ) -> DataFrame:
        lookup_df = self.vocabulary.filter(col("feature") == field)
        lookup_df = lookup_df.select(
            col("category").alias("known"), col("code").alias(code_column)
        )
        lookup_df = broadcast_if_small(lookup_df, self.categories[field]["bytes"])
        return df.join(lookup_df, category.eqNullSafe(col("known")), "left").drop(
            "known"
        )

    def _scaled(self, feature: Feature, value: Column) -> Column:
        min_value, max_value = self.ranges[feature.field]
        if min_value is None:
            return lit(None).cast("double")
        return (value - min_value) / (max_value - min_value or 1.0)

    def save(self, path: str) -> None:
        """Write the encoding to a new directory."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        values = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "vocabulary"
        }
        metadata = {
            "kind": type(self).__name__,
            "schema": self.vocabulary.schema.toDDL(),
            "values": values,
        }
        HadoopDirectory(self.vocabulary.sparkSession, path).write_json(
            "encoding.json", metadata
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoding":
        """Load a saved encoding of any type."""
        metadata = HadoopDirectory(spark, path).read_json("encoding.json")
        classes_by_name = {
            encoding_cls.__name__: encoding_cls
            for encoding_cls in (Encoding, IndicatorEncoding, MeanEncoding)
        }
        vocabulary = spark.read.schema(metadata["schema"]).parquet(f"{path}/vocabulary")
        return classes_by_name[metadata["kind"]](
            vocabulary=vocabulary, **metadata["values"]
        )


@dataclass(frozen=True)
class IndicatorEncoding(Encoding):
    """One indicator per category; unseen categories encode as all zeros.

    A category's ``code`` is the index of its indicator, ordered by feature and then by code point, with nulls last.
    """

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[Feature] = CATEGORICAL_FEATURES
    ) -> Self:
        """Fit the numeric ranges and the vocabulary on ``df``."""
        counts_df, categories = _count_categories(df, features)
        order_by = [asc_nulls_last("category")]
        indexed_df = add_running_totals(
            counts_df.withColumn("place", lit(1)), ["feature"], order_by, ["place"]
        )
        offset = map_from_arrays(
            lit(list(categories)), lit(_category_offsets(categories))
        )[col("feature")]
        code = (offset + col("place_so_far") - 1).cast("int").alias("code")
        ranges = df.agg(_numeric_ranges()).first()[0].asDict()
        return cls(
            ranges,
            categories,
            checkpoint(indexed_df.select("feature", "category", "flights", code)),
        )

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(NUMERIC) + sum(stats["count"] for stats in self.categories.values())

    def indicators(self) -> DataFrame:
        """Return the vocabulary with each indicator's position and name, ``<feature>_<category>``."""
        name = concat_ws("_", "feature", coalesce("category", lit("None"))).alias(
            "indicator_name"
        )
        return self.vocabulary.select(
            col("code").alias("indicator_position"),
            "feature",
            "category",
            name,
            "flights",
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` and add a ``features`` vector, scaled numerics first. Missing numeric values become NaN."""
        blocks = [
            (col(code) - offset, stats["count"])
            for code, offset, stats in zip(
                self.code_columns,
                _category_offsets(self.categories),
                self.categories.values(),
            )
            if stats["count"]
        ]
        return _assemble_features(self.encode(df), SCALED_COLUMNS, blocks)


@dataclass(frozen=True)
class MeanEncoding(Encoding):
    """Encodes each category as its mean ``label``, falling back to the overall mean for unseen categories.

    This suits tree models: a single split separates all slow routes from all fast ones, whereas one-hot encoding needs
    a split per route, and training cost does not grow with the number of airports.
    """

    overall_mean: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        examples: DataFrame,
        features: Sequence[Feature] = CATEGORICAL_FEATURES,
    ) -> tuple[Self, DataFrame]:
        """Fit ranges and category means on the labelled ``df``. Also returns ``examples`` vectorized for training.

        Examples are encoded with out-of-fold means to prevent target leakage. Trees would otherwise learn to recover
        the label from the mean of a rare route.
        """
        labels = [
            *[when(col("fold") != fold, col("label")) for fold in range(_NUM_FOLDS)],
            col("label"),
        ]
        df = df.withColumn("fold", _fold_id())
        ranges, priors = df.agg(
            _numeric_ranges(), array(*[coalesce(avg(y), lit(0.0)) for y in labels])
        ).first()
        smoothed_means = [
            (coalesce(F.sum(label), lit(0.0)) + _SMOOTHING_WEIGHT * prior)
            / (F.count(label) + _SMOOTHING_WEIGHT)
            for label, prior in zip(labels, priors)
        ]
        vocabulary, categories = _count_categories(
            df, features, array(*smoothed_means).alias("code")
        )
        fold_encoding = cls(ranges.asDict(), categories, vocabulary, priors[-1])
        train_df = _with_feature_vector(
            fold_encoding.encode(examples),
            [col(code)[_fold_id()] for code in fold_encoding.code_columns],
        )
        return (
            replace(
                fold_encoding,
                vocabulary=vocabulary.withColumn("code", col("code")[_NUM_FOLDS]),
            ),
            train_df,
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` and add a ``features`` vector, scaled numerics first. Missing numeric values become NaN."""
        means = [coalesce(code, lit(self.overall_mean)) for code in self.code_columns]
        return _with_feature_vector(self.encode(df), means)


def _with_feature_vector(encoded_df: DataFrame, means: Sequence[Column]) -> DataFrame:
    # Coalesce each element separately: a higher-order function over the array would exclude the scaling from codegen.
    values = array(
        *[coalesce(value, lit(math.nan)) for value in (*SCALED_COLUMNS, *means)]
    )
    return encoded_df.withColumn("features", array_to_vector(values))


def _assemble_features(
    df: DataFrame, numeric_columns: Sequence[str], blocks: Sequence[tuple[Column, int]]
) -> DataFrame:
    """Add a ``features`` vector made of ``numeric_columns`` followed by one-hot blocks.

    Each block is an ``(index, size)`` pair, where ``index`` selects the indicator to set and null sets none.
    """
    index_columns = [f"place_{i}" for i in range(len(blocks))]
    one_hot_columns = [f"indicators_{i}" for i in range(len(blocks))]
    # The metadata saves OneHotEncoder a pass over the data. The extra last category is the one that it drops.
    nominal_exprs = [
        coalesce(index, lit(size)).alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
        )
        for name, (index, size) in zip(index_columns, blocks)
    ]
    df = df.select("*", *nominal_exprs)
    if blocks:
        df = (
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns)
            .fit(df)
            .transform(df)
        )
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, *one_hot_columns],
        outputCol="features",
        handleInvalid="keep",
    )
    # VectorAssembler lists every indicator in the column metadata. Clear it so that it is not serialized with every task.
    return (
        assembler.transform(df)
        .drop(*index_columns, *one_hot_columns)
        .withMetadata("features", {"ml_attr": {}})
    )


def _route_key(origin: Column | str, destination: Column | str) -> Column:
    return concat(length(origin).cast("string"), lit(":"), origin, destination)


def _with_route(df: DataFrame) -> DataFrame:
    return df.withColumn(ROUTE_FEATURE.column, _route_key(*ROUTE_KEY))


def _category_offsets(categories: dict[str, CategoryList]) -> list[int]:
    return list(
        accumulate([stats["count"] for stats in categories.values()], initial=0)
    )[:-1]


def _min_max(feature: Feature) -> Column:
    return array(F.min(feature.column), F.max(feature.column)).cast("array<double>")


def _numeric_ranges() -> Column:
    return struct(*[_min_max(feature).alias(feature.field) for feature in NUMERIC])


def _fold_id() -> Column:
    return pmod(xxhash64("record_id"), lit(_NUM_FOLDS)).cast("int")


def _count_categories(
    df: DataFrame, features: Sequence[Feature], *extra_aggregates: Column
) -> tuple[DataFrame, dict[str, CategoryList]]:
    """Count rows per category for all features in a single pass, and measure each feature's vocabulary size."""
    values = [
        struct(lit(f.field).alias("feature"), col(f.column).alias("category"))
        for f in features
    ]
    counts_df = checkpoint(
        _with_route(df)
        .select("*", inline(array(*values)))
        .groupBy("feature", "category")
        .agg(F.count("*").alias("flights"), *extra_aggregates)
    )
    sizes = (
        counts_df.groupBy("feature")
        .agg(F.count("*"), estimated_size_bytes("category"))
        .collect()
    )
    stats_by_field = {
        field: {"count": count, "bytes": size} for field, count, size in sizes
    }
    return counts_df, {
        f.field: {
            "column": f.column,
            **stats_by_field.get(f.field, {"count": 0, "bytes": 0}),
        }
        for f in features
    }
