"""Player co-ownership reports: pairs and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from touchline.functions.arrays import format_ids
from touchline.game import GAMEWEEK_KEY, SQUAD_KEY
from touchline.operators.holdings import (
    MANAGERS_PER_SHARD,
    count_co_ownership,
    compute_manager_shard_counts,
)
from touchline.operators.itemsets import SQUADS_PER_SHARD, find_frequent_itemsets
from touchline.operators.squads import filter_valid_squads
from touchline.sources.feeds import PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint

# Minimum number of a season's squads that must contain a pair for it to be reported.
MIN_SQUADS_TOGETHER = 20

# A template is a frequent itemset of up to five players, with a minimum support of 5 squads and
# 30% of the gameweek's squads.
MIN_TEMPLATE_OWNERS = 5
MIN_TEMPLATE_PERCENT = 30
MAX_TEMPLATE_SIZE = 5


def co_owned_pairs(
    spark: SparkSession, source: Source, shard_size: int = MANAGERS_PER_SHARD
) -> DataFrame:
    """Find frequently co-owned player pairs in each season and compute their `lift`."""
    picks = Landing.of(spark, source).current(PICKS)
    squads = checkpoint(filter_valid_squads(picks).select(*SQUAD_KEY, "held"))
    pairs = count_co_ownership(squads, compute_manager_shard_counts(squads, shard_size))

    # A player's self-pair holds their squad count, which is the maximum over all of their pairs.
    player_squad_counts = {
        f"squads_{side}": F.max("together").over(
            Window.partitionBy("season_id", f"id_{side}")
        )
        for side in "ab"
    }
    squad_count_product = col("squads_a").cast("double") * col("squads_b")
    return (
        pairs.where(col("together") >= MIN_SQUADS_TOGETHER)
        .withColumns(player_squad_counts)
        .where("id_a < id_b")
        .join(squads.groupBy("season_id").count(), "season_id")
        .withColumn(
            "lift", col("together").cast("double") * col("count") / squad_count_product
        )
        .drop("count")
    )


def frequent_player_sets(
    spark: SparkSession, source: Source, shard_size: int = SQUADS_PER_SHARD
) -> DataFrame:
    """Find all frequent itemsets of two to five players in each gameweek's squads."""
    squads = filter_valid_squads(Landing.of(spark, source).current(PICKS))
    itemsets = find_frequent_itemsets(
        squads, MIN_TEMPLATE_OWNERS, MIN_TEMPLATE_PERCENT, MAX_TEMPLATE_SIZE, shard_size
    )
    return itemsets.select(
        *GAMEWEEK_KEY,
        format_ids("ids").alias("player_ids"),
        size("ids").alias("set_size"),
        "owners",
        "squads",
    )
