"""Player performance reports by gameweek."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lead,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from touchline.functions.values import zero_if_null
from touchline.game import (
    FORM_WINDOW,
    GAMEWEEK_KEY,
    METRICS,
    MAX_STARTERS,
    PLAYER_KEY,
    POSITIONS,
)
from touchline.operators.lineups import with_best_eleven
from touchline.operators.players import get_players_with_position
from touchline.operators.ranking import top_n_per_group
from touchline.operators.stats import get_stat_lines, get_stat_lines_with_points
from touchline.sources.feeds import BOOTSTRAP, LIVE
from touchline.sources.landing import Landing, Source

LEADERBOARD_SIZE = 5


def player_form(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling five-gameweek form, trend and cumulative points for each stat line.

    The window is range-based on gameweek number, so missing stat lines reduce its row count.
    """
    stat_lines = get_stat_lines_with_points(
        Landing.of(spark, source).current(LIVE), ["minutes", "ict_index"]
    )
    cumulative_window = Window.partitionBy(*PLAYER_KEY).orderBy("gameweek")
    recent_window = cumulative_window.rangeBetween(1 - FORM_WINDOW, 0)
    previous_window = cumulative_window.rangeBetween(1 - 2 * FORM_WINDOW, -FORM_WINDOW)
    points_sum = F.sum("points")
    return stat_lines.select(
        *PLAYER_KEY,
        "gameweek",
        "points",
        count("*").over(recent_window).alias("window_lines"),
        points_sum.over(recent_window).alias("form_points"),
        zero_if_null(F.sum("minutes").over(recent_window)).alias("form_minutes"),
        avg("ict_index").over(recent_window).alias("form_ict"),
        (
            points_sum.over(recent_window)
            - zero_if_null(points_sum.over(previous_window))
        ).alias("trend"),
        points_sum.over(cumulative_window).alias("season_points"),
    )


def gameweek_top_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five players by points per gameweek and position, among those who played."""
    landing = Landing.of(spark, source)
    stat_lines = get_stat_lines_with_points(
        landing.current(LIVE), ["minutes", "ict_index"]
    )
    players = get_players_with_position(landing.current(BOOTSTRAP))
    appearances = stat_lines.where(col("minutes") > 0).join(players, PLAYER_KEY)
    group_keys = [*GAMEWEEK_KEY, "position"]
    sort_order = [desc("points"), desc_nulls_last("ict_index"), "id"]
    return top_n_per_group(
        appearances, group_keys, sort_order, LEADERBOARD_SIZE
    ).select(
        *group_keys, "place", "id", "full_name", "team_name", "points", "ict_index"
    )


def team_of_the_week(spark: SparkSession, source: Source) -> DataFrame:
    """Select each gameweek's highest-scoring eleven in a valid formation, if one exists."""
    landing = Landing.of(spark, source)
    players = get_players_with_position(landing.current(BOOTSTRAP))
    candidates = get_stat_lines_with_points(landing.current(LIVE)).join(
        players.where(col("position").isin(*POSITIONS)), PLAYER_KEY
    )
    top_candidates = top_n_per_group(
        candidates,
        [*GAMEWEEK_KEY, "position"],
        [desc("points"), "id"],
        max(MAX_STARTERS.values()),
    )
    starters = with_best_eleven(top_candidates, GAMEWEEK_KEY, "points").where(
        "starts AND is_legal"
    )
    eleven_points = F.sum("points").over(Window.partitionBy(*GAMEWEEK_KEY))
    return starters.select(
        *GAMEWEEK_KEY,
        "id",
        "position",
        "full_name",
        "points",
        eleven_points.alias("eleven_points"),
    )


def metric_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each metric of an appearance with the next gameweek's points, per position."""
    landing = Landing.of(spark, source)
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("gameweek")
    lead_columns = {
        "next_gameweek": lead("gameweek").over(player_window),
        "next_points": lead("total_points").over(player_window),
    }
    pairs = (
        get_stat_lines(landing.current(LIVE), ["minutes", "total_points", *METRICS])
        .withColumns(lead_columns)
        .where("minutes > 0 AND next_gameweek = gameweek + 1")
        .join(get_players_with_position(landing.current(BOOTSTRAP)), PLAYER_KEY)
        .unpivot(["position", "next_points"], METRICS, "metric", "value")
    )
    # Floating-point error from merging partial aggregates can give a constant column a tiny nonzero
    # variance, so detect constants by comparing min and max.
    both_non_null = isnotnull("value") & isnotnull("next_points")
    value, points = (
        when(both_non_null, col(name)) for name in ("value", "next_points")
    )
    both_vary = (F.min(value) < F.max(value)) & (F.min(points) < F.max(points))
    denominator = sqrt(
        regr_sxx("next_points", "value") * regr_syy("next_points", "value")
    )
    correlation = try_divide(regr_sxy("next_points", "value"), denominator)
    return pairs.groupBy("position", "metric").agg(
        regr_count("next_points", "value").alias("pairs"),
        when(both_vary, correlation).alias("correlation"),
    )
