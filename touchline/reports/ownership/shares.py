"""Player ownership rates. Pick counts are pre-aggregated within each task before any shuffle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    try_divide,
)

from touchline.functions.values import zero_if_null
from touchline.game import GAMEWEEK_KEY, STAT_LINE_KEY, MANAGER_KEY, PLAYER_KEY
from touchline.operators.ranking import build_rank_histogram
from touchline.operators.scoring import compute_squad_scores, join_live_stats
from touchline.operators.skew import adaptive_skew_join
from touchline.operators.squads import (
    count_owners,
    filter_valid_squads,
    with_previous_squad,
)
from touchline.operators.stats import get_stat_lines_with_points
from touchline.sources.feeds import LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint
from touchline.storage.warehouse import Warehouse

# The highest-ranked 1 / TOP_FRACTION of managers count as top managers.
TOP_FRACTION = 10

# 2**14 registers: at most 16 KB per sketch, for a standard error under one percent.
_SKETCH_PRECISION = 14


def player_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's ownership rates and owner, starter and captain counts per gameweek."""
    landing = Landing.of(spark, source)
    counts = count_owners(
        filter_valid_squads(landing.current(PICKS)), landing.responses(PICKS).count()
    )
    return counts.where(isnotnull("id")).select(
        *STAT_LINE_KEY,
        "squads",
        "owners",
        "starters",
        "captains",
        (col("owners") / col("squads")).alias("ownership"),
        (col("multipliers") / col("squads")).alias("effective_ownership"),
    )


def player_net_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Count each player's transfers in and out by managers with squads in consecutive gameweeks."""
    landing = Landing.of(spark, source)
    squads = with_previous_squad(
        filter_valid_squads(landing.current(PICKS)), "gameweek", "held"
    )
    is_held = array_contains("held", col("id"))
    was_held = array_contains("previous_held", col("id"))
    transfer_counts = (
        squads.where("previous_gameweek = gameweek - 1")
        .withColumn("id", explode(array_union("held", "previous_held")))
        .groupBy(*STAT_LINE_KEY)
        .agg(
            count_if(~was_held).alias("bought"),
            count_if(~is_held).alias("sold"),
            count_if(is_held & was_held).alias("kept"),
        )
        .withColumn("net", col("bought") - col("sold"))
    )
    previous_points = get_stat_lines_with_points(landing.current(LIVE)).withColumn(
        "gameweek", col("gameweek") + 1
    )
    return transfer_counts.join(previous_points, STAT_LINE_KEY, "left").select(
        *transfer_counts.columns, zero_if_null("points").alias("previous_points")
    )


def top_manager_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Compare player ownership between the top 10% of managers and the rest.

    Managers are ranked by their total score before each gameweek.
    """
    landing = Landing.of(spark, source)
    squads = filter_valid_squads(landing.current(PICKS))
    scores = compute_squad_scores(
        join_live_stats(squads, landing.current(LIVE), keep_unplayed=True), "held"
    )
    cumulative_window = Window.partitionBy(*MANAGER_KEY).orderBy("gameweek")
    previous_total = (F.sum("score").over(cumulative_window) - col("score")).alias(
        "standing"
    )
    standings = checkpoint(scores.select(*GAMEWEEK_KEY, previous_total, "held"))

    thresholds = (
        build_rank_histogram(standings, GAMEWEEK_KEY, "standing")
        .where(col("ahead") * TOP_FRACTION < col("field"))
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            F.min("standing").alias("cut_off"),
            F.sum("tied").alias("top_squads"),
            (F.max("field") - F.sum("tied")).alias("rest_squads"),
        )
    )
    is_top = col("standing") >= col("cut_off")
    share_columns = {
        "top_share": try_divide("top_owners", "top_squads"),
        "rest_share": try_divide("rest_owners", "rest_squads"),
    }
    return (
        adaptive_skew_join(standings, thresholds, GAMEWEEK_KEY, "left")
        .withColumn("id", explode("held"))
        .groupBy(*STAT_LINE_KEY, "top_squads", "rest_squads")
        .agg(
            count_if(is_top).alias("top_owners"), count_if(~is_top).alias("rest_owners")
        )
        .where(col("top_owners") > 0)
        .withColumns(share_columns)
    )


def store_owner_sketches(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Store a HyperLogLog sketch of each player's owners per gameweek, and read them back."""
    sketches = (
        filter_valid_squads(landing.current(PICKS))
        .withColumn("id", explode("held"))
        .groupBy(*STAT_LINE_KEY)
        .agg(hll_sketch_agg("manager_id", _SKETCH_PRECISION).alias("owners"))
    )
    path = f"{warehouse.root}/owner_sketches"
    sketches.write.mode("overwrite").parquet(path)
    return warehouse.spark.read.schema(sketches.schema).parquet(path)


def approx_distinct_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each player's cumulative distinct owner count from stored HyperLogLog sketches."""
    sketches = store_owner_sketches(Landing.of(spark, source), Warehouse.trial(spark))
    cumulative_sketch = hll_union_agg("owners").over(
        Window.partitionBy(*PLAYER_KEY).orderBy("gameweek")
    )
    return sketches.select(
        *STAT_LINE_KEY, hll_sketch_estimate(cumulative_sketch).alias("owners_so_far")
    )
