"""Value conversions and sums that treat null as zero."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
    unix_seconds,
)

# Matches semicolon-terminated strings that are empty or in plain decimal notation. The limit on
# integer digits prevents overflow when casting to double.
_DECIMAL_LIST_PATTERN = (
    r"^(?:[+-]?+[0-9]{1,308}+(?:;|\.[0-9]*+;)|[+-]?+\.[0-9]++;|;)*+\z"
)

_SECONDS_PER_DAY = 86_400
_METRIC_SUM_DIGITS = 10


def full_name(first_name: Column | str, second_name: Column | str) -> Column:
    """Concatenate the two names with a space; null if either is null."""
    return concat(first_name, lit(" "), second_name)


def all_decimal(*arrays: Column | str) -> Column:
    """Check whether every string in the arrays is null, empty or a decimal number.

    One regex match over the concatenated strings is several times faster than one per element.
    """
    has_semicolon = concat_ws("", *arrays).contains(";")
    return ~has_semicolon & concat_ws(";", *arrays, lit("")).rlike(
        _DECIMAL_LIST_PATTERN
    )


def parse_metrics(raw_metrics: Column) -> Column:
    """Cast an array of decimal strings to doubles; empty strings become null.

    The cast is element-wise because casting eight whole arrays generates a method too large for
    the JVM to compile.
    """
    return transform(raw_metrics, lambda value: value.try_cast("double"))


def flags_to_ints(flags: Column) -> Column:
    """Cast an array of booleans to ones and zeros."""
    return flags.cast("array<int>")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def lookup_by_position(
    values: Mapping[int, int], position: Column | str = "position"
) -> Column:
    """Look up the value for `position`; null for an unknown position."""
    lookup_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return try_element_at(lookup_map, position)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum `value`, returning zero when there are no non-null values."""
    return zero_if_null(F.sum(value))


def metric_total(metric: Column | str) -> Column:
    """Return a metric's `total`, rounded so floating-point error doesn't affect equality."""
    return F.round(total(metric), _METRIC_SUM_DIGITS)
