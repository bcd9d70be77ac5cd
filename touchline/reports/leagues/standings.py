"""Mini-league standings.

One league may contain most of a season's managers, so ranking avoids sorting a whole league.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_intersect, col, desc, max_by, size

from touchline.functions.arrays import format_ids
from touchline.game import LEAGUE_KEY, MANAGER_KEY
from touchline.operators.ranking import top_n_per_group, with_rank_stats
from touchline.operators.scoring import (
    compute_running_totals,
    collect_score_histories,
    compute_squad_scores,
    join_live_stats,
)
from touchline.operators.skew import adaptive_skew_join
from touchline.operators.squads import filter_valid_squads
from touchline.operators.stats import select_stats
from touchline.sources.feeds import LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint


def get_memberships(landing: Landing) -> DataFrame:
    """Return the distinct managers in each league."""
    raw_members = landing.table("mini_league_members")
    return raw_members.select(*LEAGUE_KEY, "manager_id").dropna().distinct()


def mini_league_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each league's standings after every played gameweek, with the gap to the leader."""
    landing = Landing.of(spark, source)
    live = checkpoint(select_stats(landing.current(LIVE), ["total_points"]))
    scores = compute_squad_scores(
        join_live_stats(filter_valid_squads(landing.current(PICKS)), live)
    )
    members = adaptive_skew_join(
        get_memberships(landing), collect_score_histories(scores), MANAGER_KEY, "left"
    )
    group_keys = [*LEAGUE_KEY, "gameweek"]
    return with_rank_stats(
        compute_running_totals(members, live).drop("entered"), group_keys, "total"
    ).select(
        *group_keys,
        "manager_id",
        "score",
        "total",
        (col("ahead") + 1).alias("league_rank"),
        (col("best") - col("total")).alias("behind"),
    )


def mini_league_leader_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each member's total points and squad with those of the league leader."""
    landing = Landing.of(spark, source)
    squads = join_live_stats(
        filter_valid_squads(landing.current(PICKS)), landing.current(LIVE)
    )
    manager_totals = (
        compute_squad_scores(squads, "held")
        .groupBy(*MANAGER_KEY)
        .agg(F.sum("score").alias("total"), max_by("held", "gameweek").alias("held"))
    )
    members = checkpoint(
        adaptive_skew_join(get_memberships(landing), manager_totals, MANAGER_KEY)
    )
    leaders = top_n_per_group(
        members, LEAGUE_KEY, [desc("total"), "manager_id"], 1
    ).selectExpr(
        *LEAGUE_KEY,
        "manager_id AS leader_id",
        "total AS leader_total",
        "held AS leader_held",
    )
    non_leaders = adaptive_skew_join(members, leaders, LEAGUE_KEY).where(
        "manager_id <> leader_id"
    )
    return non_leaders.select(
        *LEAGUE_KEY,
        "manager_id",
        "leader_id",
        (col("leader_total") - col("total")).alias("behind"),
        size(array_intersect("held", "leader_held")).cast("bigint").alias("shared"),
        format_ids(array_except("leader_held", "held")).alias("leader_only"),
        format_ids(array_except("held", "leader_held")).alias("member_only"),
    )
