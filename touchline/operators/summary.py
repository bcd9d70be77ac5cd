"""Build the wide player-by-gameweek table from stats, players, picks and fixtures.

All joins are left equi-joins: unmatched rows get nulls, null ids never match, and duplicate ids
fan out rather than being silently merged. Join keys cannot be skewed, because the rows for each
key come from at most one response per gameweek.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from touchline.game import GAMEWEEK_KEY, PLAYER_KEY, TEAM_KEY
from touchline.operators.players import explode_teams
from touchline.operators.schedule import (
    aggregate_team_names,
    explode_lookahead,
    explode_match_sides,
    with_opponent_name,
    build_opponent_lists,
    build_team_schedules,
    with_opponents,
)
from touchline.operators.squads import ROLE_COLUMNS

WRITTEN = "written"


def build_summary_opponents(fixtures: DataFrame, bootstrap: DataFrame) -> DataFrame:
    """Build each team's opponent list per event, formatted for the summary."""
    teams = aggregate_team_names(explode_teams(bootstrap))
    return build_opponent_lists(
        with_opponent_name(explode_match_sides(fixtures), teams)
    )


def with_status(
    gameweeks: DataFrame, bootstrap: DataFrame, opponents: DataFrame
) -> DataFrame:
    """Add each gameweek's summary `status`: either `written` or a rejection reason."""
    bootstrap_seasons = bootstrap.select("season_id", lit(True).alias("described"))
    unknown_opponent_gameweeks = (
        explode_lookahead(opponents.where(isnull("team_to_play")))
        .select(*GAMEWEEK_KEY, lit(True).alias("unnamed_ahead"))
        .distinct()
    )
    status = (
        when(isnull("described"), "no_bootstrap")
        .when(col("unnamed_ahead"), "unknown_opponent")
        .otherwise(WRITTEN)
    )
    return (
        gameweeks.join(bootstrap_seasons, "season_id", "left")
        .join(unknown_opponent_gameweeks, GAMEWEEK_KEY, "left")
        .select(*gameweeks.columns, status.alias("status"))
    )


def with_players(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Add each player's current name, team and position."""
    return stats.join(players, PLAYER_KEY, "left")


def with_players_and_opponents(
    stats: DataFrame, players: DataFrame, opponents: DataFrame
) -> DataFrame:
    """Add the `with_players` columns and the team's opponents for the next five gameweeks.

    Schedules are joined to players first, so the stats are shuffled only once. The merge hint
    prevents a broadcast, because Spark's size estimate doesn't account for the schedules.
    """
    players_with_schedule = players.join(
        build_team_schedules(opponents), TEAM_KEY, "left"
    )
    return with_opponents(with_players(stats, players_with_schedule.hint("merge")))


def with_roles(df: DataFrame, my_picks: DataFrame | None) -> DataFrame:
    """Add each player's role in one manager's squad; null, not zero, for players outside it."""
    if my_picks is None:
        return df.withColumns(dict.fromkeys(ROLE_COLUMNS, lit(None).cast("int")))
    picks = my_picks.selectExpr(
        "season_id AS pick_season",
        "id AS pick_id",
        "gameweek AS pick_gameweek",
        *ROLE_COLUMNS
    )
    # Comparing by subtraction keeps the gameweek out of the join key. Rows already partitioned and
    # sorted by player avoid another shuffle and sort, and only scan that player's few picks.
    join_condition = expr(
        "season_id = pick_season AND id = pick_id AND gameweek - pick_gameweek = 0"
    )
    return df.join(picks, join_condition, "left").select(*df.columns, *ROLE_COLUMNS)
