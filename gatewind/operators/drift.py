"""Feature drift between training history and scoring requests. Both inputs must contain the feature columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from gatewind.models.features import CATEGORICAL_FEATURES, NUMERIC, Feature
from gatewind.operators.ordered import add_running_totals
from gatewind.operators.relational import append_null_row


def _unpivot_features(
    df: DataFrame,
    features: Sequence[Feature],
    data_type: str,
    value_col: str,
    *id_cols: str,
) -> DataFrame:
    wide_df = df.select(
        *id_cols,
        *[
            col(feature.column).cast(data_type).alias(feature.field)
            for feature in features
        ],
    )
    return wide_df.unpivot(
        list(id_cols), [feature.field for feature in features], "feature", value_col
    )


def compute_numeric_drift(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each numeric feature's counts and means, the fraction of requests outside the historical range, and the
    exact Kolmogorov-Smirnov distance. The empirical CDFs are compared over distinct values, one range at a time.
    """
    columns = [feature.column for feature in NUMERIC]
    datasets = {"history": history, "request": requests}
    tagged_dfs = [
        df.select(lit(side).alias("side"), *columns) for side, df in datasets.items()
    ]
    values = _unpivot_features(
        append_null_row(tagged_dfs[0].unionByName(tagged_dfs[1])),
        NUMERIC,
        "double",
        "value",
        "side",
    )
    value_counts = values.groupBy("feature", "value").agg(
        *[
            count(when(col("side") == side, col("value"))).alias(side)
            for side in datasets
        ]
    )

    def empirical_cdf(side: str) -> Column:
        return try_divide(f"{side}_so_far", f"{side}_total")

    is_below_history = col("history_so_far") == 0
    is_above_history = col("history_so_far") - col("history") == col("history_total")
    out_of_range_count = F.sum(
        when(is_below_history | is_above_history, col("request")).otherwise(0)
    )
    return (
        add_running_totals(value_counts, ["feature"], ["value"], list(datasets))
        .groupBy("feature")
        .agg(
            *[F.sum(side).alias(f"{side}_count") for side in datasets],
            *[
                try_divide(F.sum(col("value") * col(side)), F.sum(side)).alias(
                    f"{side}_mean"
                )
                for side in datasets
            ],
            when(
                F.sum("history") > 0, try_divide(out_of_range_count, F.sum("request"))
            ).alias("outside_share"),
            F.max(F.abs(empirical_cdf("history") - empirical_cdf("request"))).alias(
                "ks_distance"
            ),
        )
    )


def find_unseen_categories(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each feature's categories found in requests but not in history, with counts and first/last seen times."""
    known_categories = _unpivot_features(
        history, CATEGORICAL_FEATURES, "string", "category"
    ).distinct()
    return (
        _unpivot_features(
            requests, CATEGORICAL_FEATURES, "string", "category", "received_at"
        )
        .groupBy("feature", "category")
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .join(known_categories, ["feature", "category"], "left_anti")
    )
