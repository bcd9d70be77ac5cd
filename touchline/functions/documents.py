"""Strict JSON parsing.

Spark's parsers stop after the first value, so they accept `{} trailing text`. To reject this, the
input is parsed inside a wrapper object whose last key, `seal`, is reached only if the input is one
complete value. That key holds a checksum of the input, so input that closes the wrapper early
can't forge it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ARRAY_ITEM_WRAPPER = ('{"items":[', '],"seal":')
_OBJECT_MEMBER_WRAPPER = ('{"member":', ',"seal":')


def _parse_wrapped(text: Column, wrapper: tuple[str, str], *fields: str) -> Column:
    prefix, suffix = wrapper
    schema = ", ".join([*fields, "seal bigint", "corrupt string"])
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit(prefix), text, lit(suffix), checksum, lit("}"))
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type; false for null.

    Only a single JSON value is valid both as an array item and as an object member's value.
    """
    expected = struct(
        xxhash64(text).alias("seal"), lit(None).cast("string").alias("corrupt")
    )
    is_valid_member = _parse_wrapped(text, _OBJECT_MEMBER_WRAPPER).eqNullSafe(expected)
    return is_valid_member & _parse_wrapped(text, _ARRAY_ITEM_WRAPPER).eqNullSafe(
        expected
    )


def with_document(rows: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add `document` (null unless `text` is one JSON value matching `schema`) and `is_json`.

    The parsed value goes through `explode` because Spark inlines a projected expression into
    every filter that uses it, which would parse each string several times. Only strings that don't
    match the schema are parsed again, to distinguish schema mismatches from malformed JSON.
    """
    wrapped = _parse_wrapped(text, _ARRAY_ITEM_WRAPPER, f"items array<{schema}>")
    checksum_matches = col("wrapped.seal") == xxhash64(text)
    matches_schema = checksum_matches & expr(
        "wrapped.corrupt IS NULL AND size(wrapped.items) = 1"
    )
    return (
        rows.withColumn("wrapped", wrapped)
        .withColumn("wrapped", explode(array("wrapped")))
        .withColumns(
            {
                "document": when(matches_schema, get("wrapped.items", 0)),
                "is_json": when(matches_schema, True).otherwise(is_json(text)),
            }
        )
        .drop("wrapped")
    )
