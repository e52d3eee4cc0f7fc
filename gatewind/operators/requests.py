"""Build, validate and aggregate requests to the scoring service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    struct,
    to_json,
    when,
    window,
)

from gatewind.functions import bodies
from gatewind.functions.numbers import finite, whole
from gatewind.functions.times import utc_month
from gatewind.models.features import FEATURES, Feature, add_features
from gatewind.operators.relational import filter_without_pushdown

MALFORMED_BODY_FIELD = "body"


def _null_field_names(features: Sequence[Feature]) -> Column:
    sorted_features = sorted(features, key=lambda feature: feature.field)
    return concat_ws(
        ",",
        *[
            when(col(feature.column).isNull(), feature.field)
            for feature in sorted_features
        ],
    )


def build_requests(flights: DataFrame, weekday_base: int = 0) -> DataFrame:
    """Add the 22 typed scoring fields to flights, plus ``is_complete``, which is true if none of them is null."""
    return add_features(flights, weekday_base).withColumn(
        "is_complete", _null_field_names(FEATURES) == ""
    )


def to_service_fields(requests: DataFrame) -> DataFrame:
    """Select the complete requests and rename their columns to the scoring service's field names."""
    return requests.filter("is_complete").select(
        *[col(feature.column).alias(feature.field) for feature in FEATURES]
    )


def to_request_json(features: Sequence[Feature] = FEATURES) -> Column:
    """Serialise a request to the JSON body that a client would send. Null features are omitted."""
    fields = struct(*[col(feature.column).alias(feature.field) for feature in features])
    return to_json(fields, {"ignoreNullFields": "true"})


def validate(
    requests: DataFrame,
    features: Sequence[Feature] = FEATURES,
    optional: Sequence[Feature] = (),
) -> DataFrame:
    """Return one row per ``request_id`` with each feature cast to its type, or null if the field is invalid.

    A categorical feature must be a JSON string. Numeric strings are accepted as numbers, and an integer must have
    no fractional part. There are no range checks, and extra fields are ignored. ``bad_fields`` lists the invalid
    fields by name, or is ``body`` if the body is not a JSON object; ``rejected_text`` holds the body of an invalid
    request. ``optional`` features are cast too, but never make a request invalid.
    """
    body, document = col("body"), col("document")
    bad_fields = when(col("fields").isNull(), MALFORMED_BODY_FIELD).otherwise(
        _null_field_names(features)
    )
    features = list(dict.fromkeys([*features, *optional]))
    fields_ddl = ", ".join(f"{feature.field}: variant" for feature in features)
    fields = when(
        bodies.is_valid_json(document, body),
        bodies.extract_json_path(document, "", f"struct<{fields_ddl}>"),
    )
    is_valid = col("bad_fields") == ""
    string_columns = {
        f.column: bodies.as_string(col(f"fields.{f.field}"))
        for f in features
        if f.kind == "string"
    }
    numeric_features = [f for f in features if f.kind != "string"]
    raw_numbers = array(*[f"fields.{f.field}" for f in numeric_features]).cast(
        "array<variant>"
    )
    parsed = requests.withColumn("document", bodies.parse_json_body(body)).withColumn(
        "fields", fields
    )
    converters = {"int": whole, "double": finite}
    numeric_columns = {
        f.column: converters[f.kind](get("numbers", i))
        for i, f in enumerate(numeric_features)
    }
    typed = parsed.withColumns(
        string_columns | {"numbers": bodies.as_lenient_numbers(raw_numbers)}
    ).withColumns(numeric_columns)
    validated = typed.withColumn("bad_fields", bad_fields).select(
        "request_id",
        "received_at",
        is_valid.alias("is_valid"),
        "bad_fields",
        *[feature.column for feature in features],
        when(~is_valid, body).alias("rejected_text"),
    )
    # Rows with the same id are exact duplicates. Deduplicating after parsing keeps the large bodies out of the shuffle.
    return validated.distinct()


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid requests."""
    return filter_without_pushdown(validated, col("is_valid"))


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their ``bad_fields`` and body."""
    invalid = filter_without_pushdown(validated, ~col("is_valid"))
    return invalid.select(
        "request_id", "received_at", "bad_fields", col("rejected_text").alias("body")
    )


def aggregate_health_counts(validated: DataFrame) -> DataFrame:
    """Return partial request counts per one-hour sliding window.

    A window starts every 15 minutes (UTC), so each request falls in four windows.
    """
    window_start = window("received_at", "60 minutes", "15 minutes")["start"]
    partial_counts = validated.select(
        window_start.alias("period_start"),
        lit(1).cast("bigint").alias("requests"),
        (col("bad_fields") != "").cast("bigint").alias("invalid_requests"),
        (col("bad_fields") == MALFORMED_BODY_FIELD)
        .cast("bigint")
        .alias("unreadable_requests"),
    )
    return partial_counts.withColumn("month", utc_month(col("period_start")))


def combine_health_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial counts into one row per sliding window. The result can be merged again with later counts."""
    count_columns = ("requests", "invalid_requests", "unreadable_requests")
    return tallies.groupBy("period_start", "month").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def compute_health_metrics(tallies: DataFrame) -> DataFrame:
    """Add the share of invalid requests to the merged counts."""
    return tallies.withColumn(
        "invalid_share", col("invalid_requests") / col("requests")
    ).drop("month")
