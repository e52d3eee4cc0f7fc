"""Evaluate predictions against actual delays.

A *comparison* is a row with ``predicted_s`` (clipped at 0) and ``actual_s`` (not clipped). It is a *pair* if both
are non-null. Errors are measured in minutes.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from gatewind.functions.delays import (
    hours_and_minutes,
    mean_minutes,
    non_negative,
    classify_prediction,
    rounded_minutes,
)
from gatewind.functions.numbers import finite, has_multiple_values
from gatewind.operators.relational import left_join_skewed
from gatewind.schemas import ROUTE_KEY, STORED_DELAY_COLUMN
from gatewind.sources.store import get_row_key

METRICS = ("mean_squared_error", "mean_absolute_error", "r2_score")

# Number of runs to compare against per aggregation. Batching keeps the generated code small for any number of runs.
_COMPARISON_BATCH_SIZE = 12


def _error_minutes() -> Column:
    return (col("predicted_s") - col("actual_s")) / 60


def compare_predictions(
    predictions: DataFrame, flights: DataFrame, label_col: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Return one comparison per run and flight, including the flight's route.

    The join key is every column of the store's row key that is present in both inputs. ``actual_s`` is null for
    flights that are no longer in the store.
    """
    join_keys = [name for name in get_row_key(predictions) if name in flights.columns]
    predicted_s = non_negative(F.max(finite("raw_prediction"))).alias("predicted_s")
    predicted = predictions.groupBy("run_id", *join_keys).agg(predicted_s)
    aliased_keys = [col(name).alias(f"flown_{name}") for name in join_keys]
    actuals = flights.select(
        *aliased_keys, *ROUTE_KEY, finite(label_col).alias("actual_s")
    )
    join_condition = [col(name).eqNullSafe(col(f"flown_{name}")) for name in join_keys]
    return predicted.join(actuals, join_condition, "left").drop(
        *[f"flown_{name}" for name in join_keys]
    )


def pairs(comparisons: DataFrame) -> DataFrame:
    """Return the comparisons where both ``predicted_s`` and ``actual_s`` are non-null."""
    return comparisons.filter(
        col("predicted_s").isNotNull() & col("actual_s").isNotNull()
    )


def error_metrics() -> list[Column]:
    """Return aggregate expressions for the pair count and ``METRICS``. R squared is null if the actuals are constant."""
    mse = avg(_error_minutes() * _error_minutes())
    r2 = 1 - try_divide(mse, var_pop(col("actual_s") / 60))
    return [
        count("*").alias("pairs"),
        mse.alias("mean_squared_error"),
        avg(F.abs(_error_minutes())).alias("mean_absolute_error"),
        when(has_multiple_values("actual_s"), r2).alias("r2_score"),
    ]


def compute_run_metrics(comparisons: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the error metrics for each run in ``runs``, keeping runs that have no pairs."""
    metrics = pairs(comparisons).groupBy("run_id").agg(*error_metrics())
    return (
        runs.select("run_id", "model_type", "model_version")
        .join(metrics, "run_id", "left")
        .fillna({"pairs": 0})
    )


def preview(comparisons: DataFrame, rows_per_run: int = 5) -> DataFrame:
    """Return each run's first pairs by ``record_id``, in minutes. Spark applies the per-run limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("record_id"))
    first_pairs = (
        pairs(comparisons)
        .withColumn("place", row_number)
        .filter(col("place") <= rows_per_run)
    )
    minute_cols = [
        rounded_minutes(col(f"{prefix}_s")).alias(f"{prefix}_min")
        for prefix in ("actual", "predicted")
    ]
    return first_pairs.select("run_id", "place", "record_id", *minute_cols)


def comparison_display_columns(*prefixes: str) -> list[Column]:
    """Return seconds, minutes and ``HH:MM`` columns for each prefix (``predicted``, ``actual``), then ``verdict``."""
    columns = []
    for prefix in prefixes:
        seconds = col(f"{prefix}_s")
        minutes = rounded_minutes(seconds)
        hhmm = hours_and_minutes(seconds)
        columns += [
            seconds,
            minutes.alias(f"{prefix}_min"),
            hhmm.alias(f"{prefix}_hhmm"),
        ]
    return [
        *columns,
        classify_prediction(col("predicted_s"), col("actual_s")).alias("verdict"),
    ]


def compute_error_by_route(comparisons: DataFrame) -> DataFrame:
    """Compute over- and under-prediction counts and error statistics per run and route."""
    return (
        pairs(comparisons)
        .dropna(subset=list(ROUTE_KEY))
        .groupBy("run_id", *ROUTE_KEY)
        .agg(
            count("*").alias("pairs"),
            count_if(_error_minutes() > 0).alias("over_count"),
            count_if(_error_minutes() < 0).alias("under_count"),
            mean_minutes("predicted_s").alias("mean_predicted_min"),
            mean_minutes("actual_s").alias("mean_actual_min"),
            avg(F.abs(_error_minutes())).alias("mae_min"),
            F.max(F.abs(_error_minutes())).alias("worst_min"),
        )
    )


def compute_calibration(comparisons: DataFrame, bin_width_min: int = 60) -> DataFrame:
    """Compute the mean predicted and mean actual delay per run and bin of predicted minutes."""
    bin_start = (
        floor(col("predicted_s") / (60 * bin_width_min)).cast("double") * bin_width_min
    )
    return (
        pairs(comparisons)
        .groupBy("run_id", bin_start.alias("band_start_min"))
        .agg(
            count("*").alias("pairs"),
            mean_minutes("predicted_s").alias("mean_predicted_min"),
            mean_minutes("actual_s").alias("mean_actual_min"),
            avg(F.abs(_error_minutes())).alias("mae_min"),
        )
    )


def compare_runs_pairwise(
    comparisons: DataFrame, runs: DataFrame, tolerance_min: float = 1e-6
) -> DataFrame:
    """Compute mean absolute errors and win counts for every two runs, over the test flights they share.

    Each flight's errors are pivoted to one column per run, and each error is then aggregated against those columns.
    This avoids materialising a row per flight for every combination of runs.
    """
    run_ids = sorted(run_id for (run_id,) in runs.select("run_id").collect())
    error_cols = {run_id: f"error_{index}" for index, run_id in enumerate(run_ids)} or {
        "": "error_0"
    }
    pivoted = (
        pairs(comparisons.filter(col("run_id").isin(run_ids)))
        .groupBy("record_id")
        .agg(
            *[
                F.max(when(col("run_id") == run, F.abs(_error_minutes()))).alias(name)
                for run, name in error_cols.items()
            ]
        )
    )
    error_structs = [
        struct(lit(run).alias("run_a"), col(name).alias("error"))
        for run, name in error_cols.items()
    ]
    exploded = pivoted.select(
        inline(array(*error_structs)), *error_cols.values()
    ).filter(col("error").isNotNull())
    run_errors = exploded.unionByName(
        runs.select(col("run_id").alias("run_a")), allowMissingColumns=True
    )
    results = [
        _compare_run_batch(run_errors, batch, tolerance_min)
        for batch in batched(error_cols.items(), _COMPARISON_BATCH_SIZE)
    ]
    return reduce(DataFrame.unionByName, results).filter(col("run_a") < col("run_b"))


def _compare_run_batch(
    run_errors: DataFrame, batch: Sequence[tuple[str, str]], tolerance_min: float
) -> DataFrame:
    aggregates = []
    for run_id, error_col in batch:
        error_a = col("error")
        error_b = col(error_col)
        is_shared = error_a.isNotNull() & error_b.isNotNull()
        aggregates.append(
            struct(
                lit(run_id).alias("run_b"),
                count_if(is_shared).alias("shared_flights"),
                avg(when(is_shared, error_a)).alias("mae_a"),
                avg(when(is_shared, error_b)).alias("mae_b"),
                count_if(error_b - error_a > tolerance_min).alias("wins_a"),
                count_if(error_a - error_b > tolerance_min).alias("wins_b"),
            )
        )
    return (
        run_errors.groupBy("run_a")
        .agg(array(*aggregates).alias("totals"))
        .select("run_a", inline("totals"))
    )


def evaluate_route_mean_baseline(
    history: DataFrame, flights: DataFrame, label_col: str = STORED_DELAY_COLUMN
) -> DataFrame:
    """Compare each flight with its route's mean in ``history``, falling back to the overall mean."""
    route_totals = history.groupBy(*ROUTE_KEY).agg(
        F.sum(finite(label_col)).alias("total"), count(finite(label_col)).alias("known")
    )
    overall_mean = route_totals.agg(try_divide(F.sum("total"), F.sum("known"))).scalar()
    route_means = route_totals.select(
        *ROUTE_KEY, try_divide("total", "known").alias("route_mean")
    )
    return left_join_skewed(
        flights.select("record_id", *ROUTE_KEY, label_col), route_means, ROUTE_KEY
    ).select(
        "record_id",
        when(col("route_mean").isNull(), "overall").otherwise("route").alias("basis"),
        non_negative(coalesce("route_mean", overall_mean)).alias("predicted_s"),
        finite(label_col).alias("actual_s"),
    )
