"""Views of the steps from fixtures responses to the summary's five opponent columns."""

from pyspark.sql import DataFrame, SparkSession

from touchline.game import STAT_LINE_KEY, TEAM_GAMEWEEK_KEY
from touchline.operators.players import build_player_dimension, explode_teams
from touchline.operators.schedule import (
    OPPONENT_COLUMNS,
    aggregate_team_names,
    is_at_offset,
    explode_lookahead,
    explode_matches,
    explode_match_sides,
    with_opponent_name,
    pivot_upcoming_opponents,
)
from touchline.operators.stats import explode_stats
from touchline.operators.summary import (
    build_summary_opponents,
    with_players_and_opponents,
)
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint


def scan_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw matches in each event's current response, with their array positions."""
    return explode_matches(Landing.of(spark, source).current(FIXTURES))


def unpivot_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each match into two rows, one per team."""
    match_sides = explode_match_sides(Landing.of(spark, source).current(FIXTURES))
    return match_sides.drop("goals_for", "goals_against")


def lookahead_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each gameweek with the team fixtures of the next five gameweeks and their offsets."""
    return explode_lookahead(unpivot_fixtures(spark, source))


def join_opponent_name(spark: SparkSession, source: Source) -> DataFrame:
    """Add the opponent's summary display name to each team fixture, or null if unavailable."""
    landing = Landing.of(spark, source)
    teams = aggregate_team_names(explode_teams(landing.current(BOOTSTRAP)))
    return with_opponent_name(unpivot_fixtures(spark, landing), teams)


def shape_fixture_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return upcoming fixtures in long format: gameweek, team, offset and opponent name."""
    upcoming = explode_lookahead(join_opponent_name(spark, source))
    return upcoming.select(*TEAM_GAMEWEEK_KEY, "gw_to_play", "team_to_play")


def fixtures_at_offset(
    spark: SparkSession, source: Source, offset: int = 1
) -> DataFrame:
    """Return each team's opponents exactly `offset` gameweeks after each gameweek."""
    return shape_fixture_columns(spark, source).where(is_at_offset(offset))


def list_opponents(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per team and event, concatenating the opponents of a double gameweek."""
    landing = Landing.of(spark, source)
    return build_summary_opponents(
        landing.current(FIXTURES), landing.current(BOOTSTRAP)
    )


def pivot_upcoming(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot opponents into five columns for each gameweek and team with an upcoming match."""
    return pivot_upcoming_opponents(list_opponents(spark, source))


def join_upcoming(spark: SparkSession, source: Source) -> DataFrame:
    """Join live entries to their team's upcoming opponents, even in gameweeks the job rejects."""
    landing = Landing.of(spark, source)
    bootstrap = checkpoint(landing.current(BOOTSTRAP))
    entries = with_players_and_opponents(
        explode_stats(landing.current(LIVE), []),
        build_player_dimension(bootstrap),
        build_summary_opponents(landing.current(FIXTURES), bootstrap),
    )
    return entries.select(*STAT_LINE_KEY, "team_id", *OPPONENT_COLUMNS)
