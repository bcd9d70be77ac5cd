"""Extract players and teams from decoded bootstrap responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from touchline.functions.arrays import lookup
from touchline.functions.values import full_name
from touchline.game import TEAM_KEY
from touchline.operators.entries import deduplicate_entries, explode_entries

PLAYER_COLUMNS = ["id", "first_name", "second_name", "full_name", "team_id", "position"]

# Maps each player column to its source field in the response.
PLAYER_FIELDS = {
    "id": "elements.id",
    "first_name": "elements.first_name",
    "second_name": "elements.second_name",
    "team_id": "elements.team",
    "position": "elements.element_type",
    "now_cost": "elements.now_cost",
}


def explode_players(bootstrap: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per player entry, including null and duplicate ids."""
    entries = explode_entries(bootstrap, ["season_id", *keep_cols], PLAYER_FIELDS)
    return entries.withColumn("full_name", full_name("first_name", "second_name"))


def explode_teams(bootstrap: DataFrame) -> DataFrame:
    """Return one row per team entry, including null and duplicate ids."""
    return explode_entries(
        bootstrap, ["season_id"], {"team_id": "teams.id", "team_name": "teams.name"}
    )


def build_player_dimension(bootstrap: DataFrame) -> DataFrame:
    """Join every player entry to its team name. Duplicate ids fan out into multiple rows."""
    team_names = explode_teams(bootstrap).select(*TEAM_KEY, "team_name")
    joined = explode_players(bootstrap).join(team_names, TEAM_KEY, "left")
    return joined.select("season_id", *PLAYER_COLUMNS, "team_name")


def get_unique_players(bootstrap: DataFrame) -> DataFrame:
    """Return one row per player id, with price and team name; safe to join without fan-out."""
    team_name = lookup("teams.id", "teams.name", col("team_id"))
    return deduplicate_entries(explode_players(bootstrap, "teams")).select(
        "season_id", *PLAYER_COLUMNS, "now_cost", team_name.alias("team_name")
    )


def get_players_with_position(bootstrap: DataFrame) -> DataFrame:
    """Return the deduplicated players with a non-null position."""
    return get_unique_players(bootstrap).where(isnotnull("position"))


def get_unique_teams(bootstrap: DataFrame) -> DataFrame:
    """Return one row per team id, with its name; safe to join without fan-out."""
    return deduplicate_entries(explode_teams(bootstrap))
