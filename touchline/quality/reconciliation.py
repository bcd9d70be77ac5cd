"""Reconciliation checks across feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, expr, isnull, when

from touchline.functions.values import total
from touchline.game import GAMEWEEK_KEY, PLAYER_KEY, TEAM_GAMEWEEK_KEY
from touchline.operators.players import get_unique_players
from touchline.operators.schedule import (
    is_finished,
    explode_match_sides,
    deduplicate_matches,
)
from touchline.operators.stats import select_stats, get_stat_lines
from touchline.operators.unions import union_by_name
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint_all


def goal_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile total player goals against match scores per played gameweek and team.

    Players are attributed to their current team, and unknown players are grouped under a null team.
    Own goals and transfers are therefore reported as a `mismatch`, as are errors in either feed.
    """
    landing = Landing.of(spark, source)
    stats = ["goals_scored", "minutes"]
    live, fixtures = checkpoint_all(
        select_stats(landing.current(LIVE), stats), landing.current(FIXTURES)
    )
    player_teams = get_unique_players(landing.current(BOOTSTRAP)).select(
        *PLAYER_KEY, "team_id"
    )
    lines = get_stat_lines(live, stats).join(player_teams, PLAYER_KEY, "left")
    sides = explode_match_sides(deduplicate_matches(fixtures)).withColumnRenamed(
        "event", "gameweek"
    )
    sides = sides.join(live, GAMEWEEK_KEY, "semi").withColumn("finished", is_finished())

    team_totals = union_by_name([lines, sides]).groupBy(*TEAM_GAMEWEEK_KEY)
    team_totals = team_totals.agg(
        count("finished").alias("matches"),
        total(when(col("finished"), col("goals_for"))).alias("match_goals"),
        total("goals_scored").alias("player_goals"),
        total("minutes").alias("minutes"),
        bool_and("finished").alias("finished"),
    )
    status = (
        when(isnull("team_id"), "no_team")
        .when(isnull("listed"), "no_fixtures")
        .when(~col("finished"), "unfinished")
        .when(expr("minutes > 0 AND matches = 0"), "no_match")
        .when(expr("player_goals <> match_goals"), "mismatch")
        .otherwise("ok")
    )
    events = fixtures.selectExpr("season_id", "event AS gameweek", "true AS listed")
    reconciled = team_totals.join(events, GAMEWEEK_KEY, "left").withColumn(
        "status", status
    )
    return reconciled.drop("finished", "listed")
