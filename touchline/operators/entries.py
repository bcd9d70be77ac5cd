"""Explode responses into one row per entry."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, arrays_zip, col, posexplode


def explode_entries(
    responses: DataFrame, keep_cols: Sequence[str], array_cols: Mapping[str, str]
) -> DataFrame:
    """Explode parallel arrays into rows; `array_cols` maps each output column to its source array.

    In addition to `keep_cols`, each row has `seq`, its zero-based index, and `is_first`, which
    marks the first occurrence of its value in the first array (null if that value is null). Each
    response is a single row, so detecting its duplicate entries needs no shuffle.
    """
    id_col, ids_col = next(iter(array_cols.items()))
    zipped = arrays_zip(*(col(array).alias(name) for name, array in array_cols.items()))
    entries = responses.select(
        *keep_cols,
        col(ids_col).alias("all_ids"),
        posexplode(zipped).alias("seq", "entry"),
    )
    is_first = array_position("all_ids", col("entry")[id_col]) == col("seq") + 1
    return entries.select(*keep_cols, "seq", "entry.*", is_first.alias("is_first"))


def get_array_columns(*fields: str) -> dict[str, str]:
    """Map each field to the name of its array column in a packed response."""
    return {field: f"{field}_list" for field in fields}


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry for each non-null id."""
    return entries.where("is_first").drop("seq", "is_first")
