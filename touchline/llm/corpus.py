"""Shared Spark helpers for input columns, shard sizing and common column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, transform

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet dataset `<name>.parquet` from `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def alias_passthrough_columns(df: DataFrame, *required: str) -> DataFrame:
    """Give all but the `required` columns positional aliases to avoid name collisions."""
    names = df.columns
    if missing := [name for name in required if name not in names]:
        raise ValueError(f"the input lacks the columns {missing}")
    required_indices = {names.index(name) for name in required}
    return df.toDF(
        *(
            name if i in required_indices else f"aside_{i}"
            for i, name in enumerate(names)
        )
    )


def restore_columns(df: DataFrame, original: DataFrame, *required: str) -> DataFrame:
    """Undo `alias_passthrough_columns(original, *required)`, dropping any columns added since."""
    return df.select(alias_passthrough_columns(original, *required).columns).toDF(
        *original.columns
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with the empty string."""
    return alias_passthrough_columns(docs, "doc_id", "text").select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def compute_num_shards(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of about `shard_bytes` needed for the texts, at least one."""
    total_bytes = texts.agg(F.sum(octet_length("text") + lit(16))).first()[0]
    return (total_bytes or 0) // shard_bytes + 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once, even if reused or referenced in loops."""
    return transform(array(value), lambda bound: body(bound))[0]
