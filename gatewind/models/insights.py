"""Model interpretation: feature importance, weekday sensitivity and per-airport effects on delay."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    get,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from gatewind.functions.numbers import finite
from gatewind.models import least_squares
from gatewind.models.estimators import DelayModel
from gatewind.models.features import CALENDAR_FEATURES, FEATURES, Feature
from gatewind.operators.ordered import add_running_totals
from gatewind.operators.relational import create_literal_df
from gatewind.operators.requests import build_requests
from gatewind.schemas import ROUTE_KEY, SIDES, STORED_DELAY_COLUMN
from gatewind.session import checkpoint
from gatewind.sources.tables import rebalance_partitions, ensure_min_parallelism

_IMPORTANCE_SCHEMA = "place int, feature string, feature_group string, importance double, group_importance double"

# Feature values are permuted by a cyclic shift within random groups of about this many flights.
_PERMUTATION_GROUP_SIZE = 200


def compute_permutation_importance(model: DelayModel, test_df: DataFrame) -> DataFrame:
    """Rank the 22 features by the increase in test MSE when each feature's values are permuted.

    ``importance`` is a feature's share of the total increase, or null if the total is zero. ``feature_group`` is
    ``route``, ``weather`` or ``calendar``.
    """
    mse_by_field = dict(_compute_permuted_mse(model, test_df).collect())
    mse_increase = {
        feature: max(
            mse_by_field.get(feature.field, 0.0) - mse_by_field.get("", 0.0), 0.0
        )
        for feature in FEATURES
    }
    total_increase = sum(mse_increase.values())

    def get_importance(*features: Feature) -> float | None:
        return (
            sum(map(mse_increase.get, features)) / total_increase
            if total_increase
            else None
        )

    ranking = [
        {
            "place": rank,
            "feature": feature.field,
            "feature_group": _get_feature_group(feature),
            "importance": get_importance(feature),
            "group_importance": get_importance(
                *[
                    other
                    for other in FEATURES
                    if _get_feature_group(other) == _get_feature_group(feature)
                ]
            ),
        }
        for rank, feature in enumerate(
            sorted(FEATURES, key=mse_increase.get, reverse=True), start=1
        )
    ]
    return create_literal_df(test_df.sparkSession, ranking, _IMPORTANCE_SCHEMA)


def _compute_permuted_mse(model: DelayModel, test_df: DataFrame) -> DataFrame:
    """Return the MSE with each field permuted in turn, plus the baseline MSE under an empty field name."""
    group_id = pmod(
        xxhash64(lit("circle"), "record_id"),
        lit(math.ceil(test_df.count() / _PERMUTATION_GROUP_SIZE) or 1),
    )
    window = Window.partitionBy(group_id).orderBy(xxhash64(lit("turn"), "record_id"))
    values = struct(*[feature.column for feature in FEATURES])
    paired_df = test_df.withColumn(
        "other", coalesce(lead(values).over(window), first(values).over(window))
    )
    fields = lit(["", *[feature.field for feature in FEATURES]])
    variants = [{feature.column: col("other")[feature.column]} for feature in FEATURES]
    scored_df = model.predict_variants(
        ensure_min_parallelism(checkpoint(paired_df)), variants
    )
    exploded_df = scored_df.select(
        "label", posexplode("predictions").alias("variant", "predicted_s")
    )
    error = col("predicted_s") - col("label")
    mse_df = exploded_df.groupBy("variant").agg(avg(error * error).alias("error"))
    return mse_df.select(get(fields, "variant"), "error")


def _get_feature_group(feature: Feature) -> str:
    if feature.column in ROUTE_KEY:
        return "route"
    return "calendar" if feature in CALENDAR_FEATURES else "weather"


def compute_weekday_shift_impact(model: DelayModel, flights: DataFrame) -> DataFrame:
    """Measure, per departure weekday, how much predictions change when weekdays are 1-based instead of 0-based."""
    weekday_columns = [f"{side}_day_of_week" for side in SIDES]
    requests_df = build_requests(rebalance_partitions(flights)).filter("is_complete")
    change_min = F.abs(col("predictions")[1] - col("predictions")[0]) / 60
    return (
        model.predict_variants(
            requests_df, [{name: col(name) + 1 for name in weekday_columns}]
        )
        .select(
            col(weekday_columns[0]).alias("day_of_week"), change_min.alias("change_min")
        )
        .groupBy("day_of_week")
        .agg(
            count("*").alias("flights"),
            count_if(col("change_min") > 0).alias("changed_flights"),
            avg("change_min").alias("mean_change_min"),
            F.max("change_min").alias("max_change_min"),
        )
    )


def estimate_airport_effects(
    flights: DataFrame, penalty: float = 10.0, delay_column: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Estimate each origin's and destination's additive effect on mean delay, in minutes, using ridge regression.

    Flights on the same route have identical predictors, so the regression runs on route means weighted by flight count.
    """
    routes_df = checkpoint(
        flights.dropna(subset=list(ROUTE_KEY))
        .filter(finite(delay_column).isNotNull())
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("flights"), (F.sum(delay_column) / 60).alias("minutes"))
    )
    airports_df = _index_airport_totals(routes_df)
    mean_delay = (col("minutes") / col("flights")).alias("mean_delay_min")
    total_flights, total_minutes = routes_df.agg(*_total_aggregates()).first()
    if not total_flights:
        return airports_df.select(
            "side", "airport", "flights", mean_delay, lit(0.0).alias("effect_min")
        )
    for side, join_key in zip(SIDES, ROUTE_KEY):
        routes_df = routes_df.join(
            airports_df.filter(col("side") == side)
            .select("airport", "place")
            .toDF(join_key, side),
            join_key,
        )
    residuals_df = routes_df.withColumn(
        "label", mean_delay - total_minutes / total_flights
    )
    effects_df = least_squares.solve_ridge(
        residuals_df, [], SIDES, col("flights"), penalty, has_intercept=False
    ).effects
    effect = col("effect").alias("effect_min")
    return airports_df.join(effects_df, "place").select(
        "side", "airport", "flights", mean_delay, effect
    )


def _total_aggregates() -> list[Column]:
    return [F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes")]


def _index_airport_totals(routes_df: DataFrame) -> DataFrame:
    """Aggregate totals by ``side`` and ``airport``, and assign each row a global zero-based index in ``place``."""
    unpivoted_df = routes_df.withColumnsRenamed(dict(zip(ROUTE_KEY, SIDES))).unpivot(
        ["flights", "minutes"], SIDES, "side", "airport"
    )
    totals_df = (
        unpivoted_df.groupBy("side", "airport")
        .agg(*_total_aggregates())
        .withColumn("one", lit(1))
    )
    indexed_df = add_running_totals(totals_df, [], ["side", "airport"], ["one"])
    return checkpoint(indexed_df.withColumn("place", col("one_so_far") - 1))
