"""Queries for feature engineering and scoring request validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gatewind.functions.numbers import finite
from gatewind.models.encoding import Encoding, IndicatorEncoding, compute_feature_ranges
from gatewind.models.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC,
    is_test_flight,
    add_features,
)
from gatewind.operators import drift, requests
from gatewind.plans import scoring
from gatewind.queries.inputs import read_history, read_recent
from gatewind.schemas import STORED_DELAY_COLUMN
from gatewind.session import new_work_dir
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.landing import land
from gatewind.sources.tables import read_table, ensure_min_parallelism


def _read_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_features(read_history(spark, data_dir))


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.filter_valid(
        requests.validate(read_table(spark, data_dir, "prediction_requests"))
    )


def _fit_and_reload_encoding(spark: SparkSession, data_dir: str) -> IndicatorEncoding:
    """Fit the one-hot encoding and scaling on historical flights, then save and reload them."""
    path = new_work_dir(spark, "encoding")
    IndicatorEncoding.fit(_read_history_features(spark, data_dir)).save(path)
    return Encoding.load(spark, path)


def _write_and_reload(rows: DataFrame, dir_label: str) -> DataFrame:
    table = TransactionalTable(
        rows.sparkSession, new_work_dir(rows.sparkSession, dir_label)
    )
    table.replace(rows)
    return table.read()


def _encoded_columns() -> list[Column]:
    scaled_cols = [
        col(f"{feature.column}_scaled").alias(feature.column) for feature in NUMERIC
    ]
    return scaled_cols + [
        col(f"{feature.column}_code").alias(f"{feature.column}_position")
        for feature in CATEGORICAL_FEATURES
    ]


def build_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 typed scoring fields for each recent flight, and write the complete requests as JSON Lines."""
    requests_df = requests.build_requests(read_recent(spark, data_dir))
    land(requests.to_service_fields(requests_df), new_work_dir(spark, "requests"))
    return requests_df.select(
        "record_id", *[feature.column for feature in FEATURES], "is_complete"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its parsed features and invalid fields, and quarantine the invalid requests."""
    raw_requests = read_table(spark, data_dir, "prediction_requests")
    return scoring.check_requests(
        raw_requests, new_work_dir(spark, "checked-requests")
    ).drop("received_at")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved one-hot vocabulary for the four categorical features, fitted on historical flights."""
    return _fit_and_reload_encoding(spark, data_dir).indicators()


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the minimum and maximum of each numeric feature over historical flights."""
    return _write_and_reload(
        compute_feature_ranges(_read_history_features(spark, data_dir)), "ranges"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode historical flights as scaled features, one-hot indices and a label. The saved table also has the vectors."""
    features_df = _read_history_features(spark, data_dir)
    vectorized_df = IndicatorEncoding.fit(features_df).vectorize(
        ensure_min_parallelism(features_df)
    )
    matrix_df = vectorized_df.select(
        "record_id",
        *_encoded_columns(),
        finite(STORED_DELAY_COLUMN).alias("label_s"),
        "features",
    )
    return _write_and_reload(matrix_df, "feature-matrix").drop("features")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical flights with an ``is_test`` flag for a deterministic 80/20 train/test split."""
    departure_date = col("departure_time_local").cast("date").alias("departure_date")
    is_test = is_test_flight().alias("is_test")
    return read_history(spark, data_dir).select(
        "record_id", "departure_airport", departure_date, is_test
    )


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid requests using the scaling and one-hot encoding fitted on historical flights."""
    encoded_df = _fit_and_reload_encoding(spark, data_dir).encode(
        _read_valid_requests(spark, data_dir)
    )
    return encoded_df.select("request_id", *_encoded_columns())


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between historical flights and scoring requests."""
    return drift.compute_numeric_drift(
        _read_history_features(spark, data_dir), _read_valid_requests(spark, data_dir)
    )


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports and weather conditions that appear in requests but not in historical flights."""
    return drift.find_unseen_categories(
        _read_history_features(spark, data_dir), _read_valid_requests(spark, data_dir)
    )
