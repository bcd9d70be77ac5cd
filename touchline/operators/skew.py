"""Join and grouping helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    pmod,
    struct,
    xxhash64,
)

from touchline.functions.gameweeks import ascending_sequence

BROADCAST_ROWS = 100_000

# Target number of rows for a task to sort or group after exploding its responses.
UNPACKED_ROWS_PER_TASK = 500_000


def adaptive_skew_join(
    skewed: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a hot key only if both inputs come directly from a shuffle and no downstream step
    relies on the join's partitioning. Adding one bit of the keys' hash to the join key leaves the
    result unchanged, but gives the join a partitioning that no adjacent step shares. There is no
    broadcast hint: Spark broadcasts `other` if it is small enough, and shuffles it otherwise.
    """
    key_hash = xxhash64(*(col(key).cast("string") for key in keys)) > 0
    return (
        skewed.withColumn("key_hash", key_hash)
        .join(other.withColumn("key_hash", key_hash), [*keys, "key_hash"], how)
        .drop("key_hash")
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def broadcast_semi_join(df: DataFrame, requests: DataFrame, column: str) -> DataFrame:
    """Semi join on season and `column`. Assumes few enough seasons to broadcast an array each."""
    season_values = requests.groupBy(col("season_id").alias("listed_season"))
    season_values = broadcast(season_values.agg(collect_set(column).alias("listed")))
    join_condition = expr(
        f"season_id = listed_season AND array_contains(listed, {column})"
    )
    return df.join(season_values, join_condition, "semi")


def compute_shard_counts(
    df: DataFrame, keys: Sequence[str], shard_size: int
) -> DataFrame:
    """Count each group's `members` and the `shards` needed at about `shard_size` rows each."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("members"))
    return group_sizes.withColumn(
        "shards", ceil(col("members") / shard_size).cast("int")
    )


def assign_shards(
    df: DataFrame, shard_counts: DataFrame, keys: Sequence[str], hash_col: str
) -> DataFrame:
    """Salt each row with a `shard` by hashing `hash_col`, so task retries are deterministic."""
    shard = pmod(xxhash64(hash_col), "shards").cast("int")
    return adaptive_skew_join(df, shard_counts, keys).withColumn("shard", shard)


def replicate_to_shards(
    df: DataFrame, shard_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once for every `shard` of its group."""
    # Fresh aliases let Spark cogroup the result with rows salted from the same shard counts.
    shard_counts = shard_counts.toDF(*shard_counts.columns)
    shard = explode(ascending_sequence(0, col("shards") - 1))
    return adaptive_skew_join(df, shard_counts, keys).withColumn("shard", shard)


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], exploded_row_count: int = 0
) -> DataFrame:
    """Repartition by `keys` so AQE doesn't coalesce small but compute-heavy partitions.

    If `exploded_row_count` is given, the partition count scales with it to limit task size.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, exploded_row_count // UNPACKED_ROWS_PER_TASK), *keys
    )


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` for a NumPy kernel, distributing the groups across all tasks."""
    return repartition_for_compute(df, keys).groupBy(*keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    tile_size: int,
    exploded_row_count: int = 0,
) -> DataFrame:
    """Run a salted many-to-many join, splitting each key into tiles of about `tile_size` left rows.

    AQE detects skew from input sizes only, so it misses keys with a large output fan-out.
    """
    shard_counts = compute_shard_counts(left, keys, tile_size)
    tile = struct(*keys, "shard").alias("tile")
    salted = assign_shards(left, shard_counts, keys, hash_col).select(
        *left.columns, tile
    )
    replicated = replicate_to_shards(right, shard_counts, keys).select(
        *right.drop(*keys).columns, tile
    )
    return (
        repartition_for_compute(salted, ["tile"], exploded_row_count)
        .join(replicated.hint("merge"), "tile")
        .drop("tile")
    )
