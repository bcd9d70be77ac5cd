"""Deterministic, format-preserving pseudonymisation of PII.

Card, bank account, phone and social security numbers, network addresses, dates, the names in e-mail
addresses and credentials are validated, and then encrypted with a format-preserving permutation. A
pseudonym depends only on the value and the key, so no lookup table or shuffle is needed, and anyone
with the key can reverse it. The whole step is a single SQL expression. That expression embeds a
hash of the key, so query plans and event logs are as sensitive as the key itself.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from touchline.llm.corpus import let, alias_passthrough_columns, restore_columns
from touchline.llm.feistel import permute
from touchline.llm.personal_formats import PII_FORMATS, replace_matches

KEY_SETTING = "spark.touchline.pseudonyms.secret"
DEMO_KEY = "a public key for trials"
_INTEGER_TYPES = ("int", "bigint")

# A match can't start or end inside a word, except that a time of day may follow a date.
_CANDIDATE_PATTERN = (
    f"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})"
    r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"
)

log = logging.getLogger(__name__)


def get_session_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to the insecure public demo key."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return DEMO_KEY


def pseudonymise(docs_df: DataFrame, key: str, decrypt: bool = False) -> DataFrame:
    """Replace PII and return `doc_id`, the new `text`, `n_replaced` and the PII `kinds` in order.

    Candidates that fail validation, such as a number with a wrong check digit or 30 February, are
    left unchanged. Null text stays null, with no replacements. Rows are independent, so ids may be
    null or duplicated. `decrypt` restores the original values, except for leading zeros in dates
    and addresses and the case of hexadecimal digits.
    """
    df = alias_passthrough_columns(docs_df, "doc_id", "text").select(
        "doc_id", col("text").cast("string")
    )
    df = df.withColumn("found", _build_replacements(col("text"), key, decrypt))
    kinds = coalesce(array_compact("found.kind"), array())
    return df.select(
        "doc_id",
        _apply_replacements(col("text"), col("found")).alias("text"),
        size(kinds).cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def with_pseudonyms(docs_df: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` as `pseudonymise` does, preserving all rows and columns.

    Pseudonymising an address can change its length, so an integer `n_chars` column is adjusted too.
    """
    length_cols = (
        ["n_chars"]
        if dict(reversed(docs_df.dtypes)).get("n_chars") in _INTEGER_TYPES
        else []
    )
    text = col("text").cast("string")
    df = alias_passthrough_columns(docs_df, "text", *length_cols).withColumn(
        "found", _build_replacements(text, key, False)
    )
    df = df.withColumn("new_text", _apply_replacements(text, col("found")))
    length_delta = zeroifnull(length("new_text") - length(text))
    updates = {
        "text": col("new_text"),
        **{name: col(name) + length_delta for name in length_cols},
    }
    return restore_columns(df.withColumns(updates), docs_df, "text", *length_cols)


def _apply_replacements(text: Column, replacements: Column) -> Column:
    return when(
        size(replacements) > 0,
        replace_matches(text, _CANDIDATE_PATTERN, replacements["value"]),
    ).otherwise(text)


def _build_replacements(text: Column, key: str, decrypt: bool) -> Column:
    """Return the `kind` (null if invalid) and replacement `value` of each candidate in `text`."""

    def replace_candidate(value: Column) -> Column:
        format_matches = (value.rlike(f"^(?:{fmt.pattern})$") for fmt in PII_FORMATS)
        format_index = coalesce(
            *(when(is_match, i) for i, is_match in enumerate(format_matches))
        )
        return let(
            format_index, lambda index: _build_replacement(value, index, key, decrypt)
        )

    return transform(
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), replace_candidate
    )


def _build_replacement(
    value: Column, format_index: Column, key: str, decrypt: bool
) -> Column:
    def select_by_format(results: list[Column]) -> Column:
        return coalesce(
            *(when(format_index == i, result) for i, result in enumerate(results))
        )

    kind = get(lit([fmt.name for fmt in PII_FORMATS]), format_index)
    digits = select_by_format([fmt.digits(value) for fmt in PII_FORMATS])
    permuted_digits = let(
        select_by_format([fmt.radices(value) for fmt in PII_FORMATS]),
        lambda radices: permute(digits, radices, kind, key, decrypt),
    )
    formatted = let(
        permuted_digits,
        lambda new_digits: select_by_format(
            [fmt.written(value, new_digits) for fmt in PII_FORMATS]
        ),
    )
    is_valid = select_by_format([fmt.valid(value) for fmt in PII_FORMATS])
    unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("value"))
    return when(
        is_valid, struct(kind.alias("kind"), formatted.alias("value"))
    ).otherwise(unchanged)
