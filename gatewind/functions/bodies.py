"""Strict parsing of JSON bodies using Spark's VARIANT type.

``from_json`` coerces numbers to strings, accepts truncated input and lets one malformed array element invalidate
the others. A variant preserves each value's JSON type, so fields can be validated independently. Objects with
duplicate keys are valid only in sessions configured with ``session.allow_duplicate_json_keys``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    schema_of_variant,
    split,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_FIRST_ERROR_STATUS = 400
_PADDED_JSON_NUMBER = r"\A *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *\z"
_ARRAY_OF_BARE_NUMBERS = r"\A\[([-\d.E,]+)\]\z"


def parse_json_body(body: Column) -> Column:
    """Parse a JSON body into a variant for use with ``is_valid_json`` and ``extract_json_path``.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped as
    ``[body, checksum]``: the checksum is the second element only if the body is exactly one JSON value.
    """
    return try_parse_json(
        concat(lit("["), body, lit(","), xxhash64(body).cast("string"), lit("]"))
    )


def is_valid_json(parsed_body: Column, body: Column) -> Column:
    """Return whether the entire ``body`` is valid JSON, given its ``parsed_body`` from ``parse_json_body``."""
    return try_variant_get(parsed_body, "$[1]", "bigint").eqNullSafe(xxhash64(body))


def extract_json_path(parsed_body: Column, path: str, data_type: str) -> Column:
    """Extract the value at ``path`` (e.g. ``.a.b``) as ``data_type``. Parts that cannot be cast become null."""
    return try_variant_get(parsed_body, f"$[0]{path}", data_type)


def is_blank(text: Column) -> Column:
    """Return whether a string is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | (ltrim(text, lit(" \t\r\n")) == "")


def classify_response_error(
    is_corrupt_record: Column, status_code: Column, body: Column, parsed_body: Column
) -> Column:
    """Classify a response error as ``torn_line``, ``failed``, ``empty`` or ``bad_json``; null if there is no error."""
    return (
        when(is_corrupt_record, "torn_line")
        .when(status_code.isNull() | (status_code >= _FIRST_ERROR_STATUS), "failed")
        .when(is_valid_json(parsed_body, body), None)
        .when(is_blank(body), "empty")
        .otherwise("bad_json")
    )


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string or integer; otherwise return null."""
    variant_type = schema_of_variant(value)
    return when(
        variant_type.isin("STRING", "BIGINT") | variant_type.like("DECIMAL(%,0)"),
        value.try_cast("string"),
    )


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    return when(_is_not_string_or_boolean(value), value.try_cast("double"))


def as_lenient_number(value: Column) -> Column:
    """Cast a JSON number or numeric string (optionally space-padded) to double; return null for other variants."""
    is_number = _is_not_string_or_boolean(value) | value.try_cast("string").rlike(
        _PADDED_JSON_NUMBER
    )
    return when(is_number, value.try_cast("double"))


def as_lenient_numbers(values: Column) -> Column:
    """Apply ``as_lenient_number`` to each element of a variant array.

    Spark builds a new cast for every variant it converts. To avoid that overhead, arrays containing only JSON numbers
    take a fast path that parses the serialized array directly and produces the same doubles.
    """
    numbers_csv = get(
        regexp_extract_all(to_json(values), lit(_ARRAY_OF_BARE_NUMBERS)), 0
    )
    return coalesce(
        split(numbers_csv, ",").cast("array<double>"),
        transform(values, as_lenient_number),
    )


def _is_not_string_or_boolean(value: Column) -> Column:
    """Exclude strings and booleans, the only non-numeric JSON types that can be cast to double."""
    return ~schema_of_variant(value).isin("STRING", "BOOLEAN")
