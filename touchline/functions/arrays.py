"""Column expressions for the array fields of a response."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    get,
    lit,
    sort_array,
)


def distinct_ids(ids: Column | str) -> Column:
    """Return the distinct non-null values in an array of ids."""
    return array_except(ids, array(lit(None).cast("bigint")))


def ids_where_positive(ids: str, values: str) -> Column:
    """Return the distinct non-null ids whose entry in the parallel array `values` is positive."""
    return distinct_ids(F.filter(ids, lambda _, index: get(values, index) > 0))


def lookup(ids: Column | str, values: Column | str, target_id: Column) -> Column:
    """Return the element of `values` at the first index of `target_id` in `ids`, or null."""
    return get(values, (array_position(ids, target_id) - 1).cast("int"))


def format_ids(ids: Column | str) -> Column:
    """Format ids as a comma-separated string in ascending numeric order."""
    return array_join(sort_array(ids).cast("array<string>"), ",")
