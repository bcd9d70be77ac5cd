"""Views from bootstrap responses to the player snapshot. Null and duplicate IDs are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from touchline.game import PLAYER_KEY, TEAM_KEY
from touchline.operators.players import (
    PLAYER_COLUMNS,
    build_player_dimension,
    explode_players,
    explode_teams,
)
from touchline.sources.feeds import BOOTSTRAP
from touchline.sources.landing import Landing, Source


def scan_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw player entries from each season's current bootstrap response."""
    return (
        Landing.of(spark, source)
        .current(BOOTSTRAP)
        .select("season_id", inline("elements"))
    )


def scan_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw team entries from each season's current bootstrap response."""
    return (
        Landing.of(spark, source)
        .current(BOOTSTRAP)
        .select("season_id", inline("teams"))
    )


def project_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return player entries with columns renamed to match the snapshot schema."""
    players = explode_players(Landing.of(spark, source).current(BOOTSTRAP))
    return players.select("season_id", *PLAYER_COLUMNS)


def project_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Return team entries with columns renamed to match the snapshot schema."""
    return explode_teams(Landing.of(spark, source).current(BOOTSTRAP)).select(
        *TEAM_KEY, "team_name"
    )


def full_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's full name, or null if the first or last name is missing."""
    return project_players(spark, source).select(*PLAYER_KEY, "full_name")


def join_player_team(spark: SparkSession, source: Source) -> DataFrame:
    """Join players to their team names, producing the snapshot without writing it."""
    return build_player_dimension(Landing.of(spark, source).current(BOOTSTRAP))
