"""Promote any number of undeclared statistics in the `other_stats` map to typed columns."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    lit,
    try_element_at,
    when,
)

# A statistic with one of these names would overwrite an existing column.
RESERVED_KEYS = ("id", "gameweek")

# The inferred data type for each stat key, or None if all its values are null.
StatTypes = Mapping[str, str | None]


def profile_stat_keys(df: DataFrame) -> DataFrame:
    """Return each `stat_key` with its row count (`lines`) and inferred `data_type`."""
    value = col("value")
    data_type = (
        when(count(value) == 0, None)
        .when(
            bool_and(value.try_cast("bigint").cast("string").eqNullSafe(value)),
            "bigint",
        )
        .when(bool_and(value.isin("true", "false")), "boolean")
        .otherwise("string")
    )
    return (
        df.select(explode("other_stats").alias("stat_key", "value"))
        .groupBy("stat_key")
        .agg(count("*").alias("lines"), data_type.alias("data_type"))
    )


def collect_stat_types(key_profiles: DataFrame) -> StatTypes:
    """Collect the types from `profile_stat_keys` to the driver, skipping reserved keys.

    The result is small, with one entry per output column.
    """
    return {
        row.stat_key: row.data_type
        for row in key_profiles.collect()
        if row.stat_key not in RESERVED_KEYS
    }


def infer_stat_types(df: DataFrame) -> StatTypes:
    """Infer the types of the undeclared statistics in `df`; empty if it has no `other_stats`."""
    return (
        collect_stat_types(profile_stat_keys(df)) if "other_stats" in df.columns else {}
    )


def merge_stat_types(left: StatTypes, right: StatTypes) -> StatTypes:
    """Merge two type mappings, widening conflicting types to string."""
    types_by_key = {
        key: {left.get(key), right.get(key)} - {None} for key in {*left, *right}
    }
    return {
        key: "string" if len(types) > 1 else min(types, default=None)
        for key, types in types_by_key.items()
    }


def with_stat_columns(df: DataFrame, stat_types: StatTypes) -> DataFrame:
    """Add a typed column for each stat key, null where the key is missing."""
    return df.select(
        "*",
        *(
            try_element_at("other_stats", lit(key))
            .cast(stat_types[key] or "string")
            .alias(name)
            for key, name in column_names(stat_types, df.columns).items()
        ),
    )


def column_names(keys: Iterable[str], existing_cols: Iterable[str]) -> dict[str, str]:
    """Map each key to a unique, sanitized column name.

    Keys are case-sensitive, but Spark column names are not.
    """
    used_names = {name.lower() for name in existing_cols}
    names = {}
    for key in sorted(keys):
        name = re.sub(r"\W", "_", key, flags=re.ASCII) or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[key] = name
    return names
