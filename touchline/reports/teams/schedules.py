"""Team fixture schedules and upcoming opponents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, when

from touchline.functions.gameweeks import explode_gameweeks
from touchline.game import TEAM_GAMEWEEK_KEY, TEAM_KEY
from touchline.operators.players import get_unique_teams
from touchline.operators.schedule import (
    OPPONENT_COLUMNS,
    with_match_counts,
    explode_match_sides,
    with_opponent_name,
    build_opponent_lists,
    pivot_upcoming_opponents,
)
from touchline.sources.feeds import BOOTSTRAP, FIXTURES
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint


def team_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Return team schedules as one home and one away row per match, with the opponent's name."""
    landing = Landing.of(spark, source)
    match_sides = explode_match_sides(landing.current(FIXTURES))
    return with_opponent_name(
        match_sides, get_unique_teams(landing.current(BOOTSTRAP))
    ).select(
        *FIXTURES.request,
        "seq",
        "venue",
        "team_id",
        "team_against_id",
        "team_to_play",
        "goals_for",
        "goals_against",
    )


def upcoming_opponents(spark: SparkSession, source: Source) -> DataFrame:
    """List the opponents in the next five gameweeks for each team and gameweek.

    If any opponent's name can't be resolved, `complete` is false and all opponent columns are null.
    """
    landing = Landing.of(spark, source)
    teams = checkpoint(get_unique_teams(landing.current(BOOTSTRAP)))
    opponents = pivot_upcoming_opponents(
        build_opponent_lists(
            with_opponent_name(explode_match_sides(landing.current(FIXTURES)), teams)
        )
    )
    is_complete = coalesce("complete", lit(True))
    return (
        teams.select(*TEAM_KEY, explode_gameweeks().alias("gameweek"))
        .join(opponents, TEAM_GAMEWEEK_KEY, "left")
        .select(
            *TEAM_GAMEWEEK_KEY,
            *(when(is_complete, col(name)).alias(name) for name in OPPONENT_COLUMNS),
            is_complete.alias("complete"),
        )
    )


def double_blank_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each team's gameweeks by match count and find its next double and blank gameweeks.

    A gameweek with missing fixture data is `unknown`, not `blank`.
    """
    landing = Landing.of(spark, source)
    teams = get_unique_teams(landing.current(BOOTSTRAP))
    calendar = teams.select(
        *TEAM_KEY, explode_gameweeks().alias("gameweek"), "team_name"
    )
    kind = (
        when(isnull("matches"), "unknown")
        .when(col("matches") == 0, "blank")
        .when(col("matches") == 1, "single")
        .otherwise("double")
    )
    descending_window = Window.partitionBy(*TEAM_KEY).orderBy(desc("gameweek"))
    future_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_occurrence_columns = {
        f"next_{target_kind}": F.min(
            when(col("kind") == target_kind, col("gameweek"))
        ).over(future_window)
        for target_kind in ("double", "blank")
    }
    match_counts = with_match_counts(landing.current(FIXTURES), calendar)
    return (
        match_counts.drop("home_matches")
        .withColumn("kind", kind)
        .withColumns(next_occurrence_columns)
    )
