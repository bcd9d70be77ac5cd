"""Reports on transfers and other squad changes.

A gameweek without a squad is skipped rather than treated as selling every player.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    equal_null,
    explode,
    isnotnull,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from touchline.functions.arrays import lookup
from touchline.functions.gameweeks import ascending_sequence
from touchline.functions.values import zero_if_null, total
from touchline.game import HORIZON, STAT_LINE_KEY, MANAGER_KEY, SQUAD_KEY, SQUAD_SIZE
from touchline.operators.scoring import score_picks, join_live_stats
from touchline.operators.skew import adaptive_skew_join, repartition_for_compute
from touchline.operators.squads import (
    derive_transfers,
    filter_valid_squads,
    with_previous_squad,
)
from touchline.operators.stats import (
    select_stats,
    collect_played_gameweeks,
    compute_rolling_points,
)
from touchline.sources.feeds import LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint


def squad_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each manager's transfers by comparing successive squads."""
    return derive_transfers(
        filter_valid_squads(Landing.of(spark, source).current(PICKS))
    )


def transfer_payoff(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the points of each squad's incoming and outgoing players over five gameweeks."""
    landing = Landing.of(spark, source)
    live = checkpoint(select_stats(landing.current(LIVE), ["total_points"]))
    transfers = derive_transfers(filter_valid_squads(landing.current(PICKS)))
    is_incoming = col("direction") == "in"
    payoffs = (
        adaptive_skew_join(
            transfers,
            compute_rolling_points(live, 0, HORIZON - 1),
            STAT_LINE_KEY,
            "left",
        )
        .groupBy(*SQUAD_KEY)
        .agg(
            count_if(is_incoming).alias("players_in"),
            count_if(~is_incoming).alias("players_out"),
            total(when(is_incoming, col("points"))).alias("points_in"),
            total(when(~is_incoming, col("points"))).alias("points_out"),
        )
        .withColumn("gain", col("points_in") - col("points_out"))
    )
    played_in_horizon = array_intersect(
        "played", ascending_sequence(col("gameweek"), col("gameweek") + HORIZON - 1)
    )
    return adaptive_skew_join(
        payoffs, collect_played_gameweeks(live), ["season_id"], "left"
    ).select(
        *payoffs.columns,
        zero_if_null(array_size(played_in_horizon))
        .cast("bigint")
        .alias("gameweeks_judged")
    )


def holding_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each continuous period in which a manager owned a player, with the points earned."""
    landing = Landing.of(spark, source)
    squads = filter_valid_squads(landing.current(PICKS))
    picks = score_picks(
        join_live_stats(squads, landing.current(LIVE), keep_unplayed=True)
    )
    picks = repartition_for_compute(
        picks, MANAGER_KEY, SQUAD_SIZE * landing.responses(PICKS).count()
    )
    manager_window = Window.partitionBy(*MANAGER_KEY)
    manager_player_window = Window.partitionBy(*MANAGER_KEY, "id")
    squad_number = dense_rank().over(manager_window.orderBy("gameweek"))
    times_held = dense_rank().over(manager_player_window.orderBy("gameweek"))
    # Gaps and islands: the number of earlier squads without the player is constant within a period.
    picks_with_period = picks.withColumns(
        {
            "squads_missed": squad_number - times_held,
            "in_last_squad": col("gameweek") == F.max("gameweek").over(manager_window),
        }
    )
    return (
        picks_with_period.where(isnotnull("id"))
        .groupBy(*MANAGER_KEY, "id", "squads_missed")
        .agg(
            F.min("gameweek").alias("first_gameweek"),
            F.max("gameweek").alias("last_gameweek"),
            count_if("is_first").alias("squads"),
            F.sum("earned").alias("earned"),
            bool_or("in_last_squad").alias("still_held"),
        )
        .drop("squads_missed")
    )


def manager_activity_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Count managers who change players or captain each gameweek, by starting-gameweek cohort."""
    squads = filter_valid_squads(Landing.of(spark, source).current(PICKS))
    selection = array(sort_array("held"), sort_array("captained")).alias("choice")
    activity_counts = (
        with_previous_squad(squads.select(*SQUAD_KEY, selection), "choice")
        .withColumn("cohort", F.min("gameweek").over(Window.partitionBy(*MANAGER_KEY)))
        .groupBy("season_id", "cohort", "gameweek")
        .agg(
            count("*").alias("with_squad"),
            count_if(~equal_null("choice", "previous_choice")).alias("active"),
        )
    )
    cohorts = (
        activity_counts.withColumn(
            "last", F.max("gameweek").over(Window.partitionBy("season_id"))
        )
        .groupBy("season_id", "cohort", "last")
        .agg(
            min_by("with_squad", "gameweek").alias("cohort_size"),
            collect_list(struct("gameweek", "with_squad", "active")).alias("counts"),
        )
    )
    gameweek_counts = lookup("counts.gameweek", "counts", col("gameweek"))
    return cohorts.withColumn("gameweek", explode(sequence("cohort", "last"))).select(
        "season_id",
        "cohort",
        "gameweek",
        "cohort_size",
        zero_if_null(gameweek_counts["with_squad"]).alias("with_squad"),
        zero_if_null(gameweek_counts["active"]).alias("active"),
        (zero_if_null(gameweek_counts["active"]) / col("cohort_size")).alias(
            "active_share"
        ),
    )
