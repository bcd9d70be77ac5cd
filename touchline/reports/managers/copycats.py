"""Detection of managers with near-duplicate squad histories.

A manager's `record` is the set of (gameweek, player) pairs in their squads for a season.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
)

from touchline.game import MANAGER_KEY
from touchline.operators.minhash import compute_lsh_buckets
from touchline.operators.skew import adaptive_skew_join, tiled_join
from touchline.operators.squads import filter_valid_squads
from touchline.sources.feeds import PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint

MIN_SIMILARITY = 0.8
TILE_SIZE = 512


def similar_managers(
    spark: SparkSession, source: Source, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find manager pairs in each season whose records have a Jaccard similarity of at least 0.8.

    Identical records are deduplicated before the MinHash LSH search and are always matched. For
    other pairs, the expected false negative rate is at most 0.4%. Every returned pair is verified
    exactly.
    """
    records = checkpoint(
        _build_manager_records(
            filter_valid_squads(Landing.of(spark, source).current(PICKS))
        )
    )
    distinct_records = checkpoint(
        records.groupBy("season_id", "digest")
        .agg(first("record").alias("record"), count("*").alias("copies"))
        .withColumn("buckets", compute_lsh_buckets("record"))
    )
    exact_matches = distinct_records.where("copies > 1").selectExpr(
        "digest AS digest_a",
        "digest AS digest_b",
        "size(record) AS shared",
        "1D AS similarity",
    )
    near_matches = _verify_candidate_pairs(
        _find_candidate_pairs(distinct_records, tile_size), distinct_records
    )
    matches = checkpoint(
        adaptive_skew_join(
            _select_with_suffix(records, "a", "manager_id"),
            exact_matches.unionByName(near_matches),
            ["digest_a"],
        )
    )
    managers_b = _select_with_suffix(records, "b", "manager_id", "season_id")
    pairs = tiled_join(matches, managers_b, ["digest_b"], "manager_id_a", tile_size)
    return pairs.where("digest_a <> digest_b OR manager_id_a < manager_id_b").select(
        col("season_id_b").alias("season_id"),
        least("manager_id_a", "manager_id_b").alias("manager_a"),
        greatest("manager_id_a", "manager_id_b").alias("manager_b"),
        col("shared").cast("bigint"),
        "similarity",
    )


def _build_manager_records(squads: DataFrame) -> DataFrame:
    """Build each manager's sorted `record` and a SHA-256 `digest` of the season id and record."""
    tokens = transform("held", lambda player_id: concat_ws(":", "gameweek", player_id))
    digest = unhex(sha2(concat_ws(" ", "season_id", "record"), 256))
    return (
        squads.where(size("held") > 0)
        .groupBy(*MANAGER_KEY)
        .agg(sort_array(flatten(collect_list(tokens))).alias("record"))
        .withColumn("digest", digest)
    )


def _select_with_suffix(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.select(
        *(col(name).alias(f"{name}_{side}") for name in ("digest", *columns))
    )


def _find_candidate_pairs(distinct_records: DataFrame, tile_size: int) -> DataFrame:
    bucket_keys = ["season_id", "bucket"]
    entries = distinct_records.select(
        "season_id", explode("buckets").alias("bucket"), "digest"
    )
    collision_buckets = (
        entries.groupBy(*bucket_keys).count().where("count > 1").drop("count")
    )
    entries = checkpoint(
        adaptive_skew_join(entries, collision_buckets, bucket_keys, "semi")
    )
    left, right = (
        entries.withColumnRenamed("digest", f"digest_{side}") for side in "ab"
    )
    pairs = tiled_join(left, right, bucket_keys, "digest_a", tile_size)
    return pairs.where("digest_a < digest_b").select("digest_a", "digest_b").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, distinct_records: DataFrame
) -> DataFrame:
    for side in "ab":
        records = _select_with_suffix(distinct_records, side, "record")
        candidates = adaptive_skew_join(candidates, records, [f"digest_{side}"])
    union_size = size("record_a") + size("record_b") - col("shared")
    return (
        candidates.withColumn("shared", size(array_intersect("record_a", "record_b")))
        .withColumn("similarity", col("shared") / union_size)
        .where(col("similarity") >= MIN_SIMILARITY)
        .drop("record_a", "record_b")
    )
