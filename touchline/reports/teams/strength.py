"""Team strength and fixture difficulty reports."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lead,
    rank,
)

from touchline.functions.gameweeks import count_gameweeks, ascending_sequence
from touchline.functions.values import total
from touchline.game import (
    GAMEWEEK_KEY,
    LAST_GAMEWEEK,
    PLAYER_KEY,
    TEAM_GAMEWEEK_KEY,
    TEAM_KEY,
)
from touchline.operators.players import get_unique_teams, get_players_with_position
from touchline.operators.schedule import (
    get_distinct_results,
    filter_finished,
    explode_lookahead,
    explode_match_sides,
)
from touchline.operators.skew import repartition_and_group
from touchline.operators.stats import expand_to_gameweeks, get_stat_lines_with_points
from touchline.operators.unions import union_by_name
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint

POINTS_PER_WIN = 3

_RATINGS_SCHEMA = "season_id bigint, team_id bigint, matches bigint, wins bigint, losses bigint, rating double"


def league_table(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each season's teams by points to date, then goal difference, then goals scored.

    Duplicate matches are counted once, and teams without results have zero totals.
    """
    landing = Landing.of(spark, source)
    teams = get_unique_teams(landing.current(BOOTSTRAP))
    results_and_teams = union_by_name(
        [get_distinct_results(landing.current(FIXTURES)), teams]
    )
    goal_difference = col("goals_for") - col("goals_against")
    team_totals = results_and_teams.groupBy(*TEAM_KEY).agg(
        F.max("team_name").alias("team_name"),
        count("event").alias("played"),
        count_if(goal_difference > 0).alias("wins"),
        count_if(goal_difference == 0).alias("draws"),
        count_if(goal_difference < 0).alias("losses"),
        total("goals_for").alias("goals_for"),
        total("goals_against").alias("goals_against"),
    )
    points = POINTS_PER_WIN * col("wins") + col("draws")
    rank_window = Window.partitionBy("season_id").orderBy(
        -points, -goal_difference, desc("goals_for")
    )
    return team_totals.withColumns(
        {"points": points, "place": rank().over(rank_window)}
    )


def points_conceded(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the fantasy points each opponent concedes, by the scorer's position and venue.

    Double gameweeks are excluded because a gameweek's points can't be split between its matches.
    """
    landing = Landing.of(spark, source)
    single_matches = (
        explode_match_sides(landing.current(FIXTURES))
        .withColumnRenamed("event", "gameweek")
        .withColumn("matches", count("*").over(Window.partitionBy(*TEAM_GAMEWEEK_KEY)))
        .where("matches = 1 AND team_against_id IS NOT NULL")
    )
    return (
        get_stat_lines_with_points(landing.current(LIVE), ["minutes"])
        .where(col("minutes") > 0)
        .join(get_players_with_position(landing.current(BOOTSTRAP)), PLAYER_KEY)
        .join(single_matches, TEAM_GAMEWEEK_KEY)
        .groupBy("season_id", "team_against_id", "position", "venue")
        .agg(
            count_gameweeks().alias("gameweeks"),
            count("*").alias("lines"),
            F.sum("points").alias("points"),
            avg("points").alias("mean_points"),
        )
    )


def fixture_difficulty(spark: SparkSession, source: Source) -> DataFrame:
    """Rate each team's next five gameweeks by its opponents' goal averages as of each gameweek."""
    landing = Landing.of(spark, source)
    match_sides = explode_match_sides(checkpoint(landing.current(FIXTURES)))
    difficulty = (
        explode_lookahead(match_sides)
        .join(
            _compute_running_goal_averages(match_sides),
            [*GAMEWEEK_KEY, "team_against_id"],
            "left",
        )
        .groupBy(*TEAM_GAMEWEEK_KEY)
        .agg(
            count("*").alias("matches_ahead"),
            count_if(col("venue") == "home").alias("home_ahead"),
            count("scoring").alias("rated"),
            avg("scoring").alias("opponent_scoring"),
            avg("conceding").alias("opponent_conceding"),
        )
    )
    return (
        expand_to_gameweeks(
            get_unique_teams(landing.current(BOOTSTRAP)), landing.usable(LIVE)
        )
        .select(*TEAM_GAMEWEEK_KEY)
        .join(difficulty, TEAM_GAMEWEEK_KEY, "left")
        .fillna(0, ["matches_ahead", "home_ahead", "rated"])
    )


def _compute_running_goal_averages(match_sides: DataFrame) -> DataFrame:
    """Compute each team's running averages of goals scored and conceded per match.

    The averages are forward-filled to every gameweek from the team's first result onward.
    """
    event_totals = (
        filter_finished(match_sides)
        .groupBy(*TEAM_KEY, "event")
        .agg(
            count("*").alias("matches"),
            F.sum("goals_for").alias("scored"),
            F.sum("goals_against").alias("conceded"),
        )
    )
    cumulative_window = Window.partitionBy(*TEAM_KEY).orderBy("event")
    matches_played = F.sum("matches").over(cumulative_window)
    valid_to = lead("event", default=LAST_GAMEWEEK + 1).over(cumulative_window) - 1
    averages = event_totals.select(
        "season_id",
        col("team_id").alias("team_against_id"),
        ascending_sequence(col("event"), valid_to).alias("gameweeks"),
        (F.sum("scored").over(cumulative_window) / matches_played).alias("scoring"),
        (F.sum("conceded").over(cumulative_window) / matches_played).alias("conceding"),
    )
    return averages.withColumn("gameweek", explode("gameweeks")).drop("gameweeks")


def team_strength_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute team ratings adjusted for opponent strength, using Colley's method.

    Spark aggregates each season to one row per team and opponent. This leaves one small linear
    system per season, and the seasons are solved in parallel.
    """
    results = filter_finished(
        explode_match_sides(Landing.of(spark, source).current(FIXTURES))
    )
    pairings = (
        results.where("team_id <> team_against_id")
        .groupBy(*TEAM_KEY, "team_against_id")
        .agg(
            count("*").alias("matches"),
            count_if(expr("goals_for > goals_against")).alias("wins"),
            count_if(expr("goals_for < goals_against")).alias("losses"),
        )
    )
    return repartition_and_group(pairings, ["season_id"]).applyInPandas(
        _solve_ratings, _RATINGS_SCHEMA
    )


def _solve_ratings(pairings: pd.DataFrame) -> pd.DataFrame:
    teams = pairings.groupby(TEAM_KEY, as_index=False)[
        ["matches", "wins", "losses"]
    ].sum()
    team_indices = teams["team_id"].searchsorted(pairings["team_id"])
    opponent_indices = teams["team_id"].searchsorted(pairings["team_against_id"])
    colley_matrix = np.diag(2.0 + teams["matches"])
    colley_matrix[team_indices, opponent_indices] = -pairings["matches"]
    return teams.assign(
        rating=np.linalg.solve(colley_matrix, 1 + (teams["wins"] - teams["losses"]) / 2)
    )
