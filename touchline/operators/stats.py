"""Player statistics per gameweek, derived from packed live responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from touchline.functions.gameweeks import ascending_sequence
from touchline.functions.values import metric_total, zero_if_null, total
from touchline.game import (
    FORM_WINDOW,
    GAMEWEEK_KEY,
    STAT_LINE_KEY,
    PLAYER_KEY,
    REGULAR_MINUTES,
    STATS,
)
from touchline.operators.entries import (
    deduplicate_entries,
    get_array_columns,
    explode_entries,
)
from touchline.operators.skew import adaptive_skew_join

# Playing style metrics and their per-90-minute rates.
STYLE_METRICS = ("influence", "creativity", "threat")
STYLE_RATES = [f"{metric}_per_90" for metric in STYLE_METRICS]


def select_stats(live: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Select only the given statistics from packed responses to reduce checkpoint or table size."""
    return live.select(
        *GAMEWEEK_KEY,
        "fetch_id",
        "fetched_at",
        *get_array_columns("id", *stats).values(),
    )


def explode_stats(
    live: DataFrame, stats: Sequence[str] = STATS, *keep: str
) -> DataFrame:
    """Explode responses into one row per entry, including null and duplicate ids."""
    return explode_entries(
        live, [*GAMEWEEK_KEY, "fetch_id", *keep], get_array_columns("id", *stats)
    )


def get_stat_lines(live: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Return *stat lines*: one row per gameweek and player id, keeping each id's first entry."""
    return deduplicate_entries(explode_stats(live, stats)).select(
        *STAT_LINE_KEY, *stats, "fetch_id"
    )


def get_stat_lines_with_points(live: DataFrame, stats: Sequence[str] = ()) -> DataFrame:
    """Return stat lines with `points`, defaulting to zero where `total_points` is null."""
    stat_lines = get_stat_lines(live, ["total_points", *stats])
    return stat_lines.select(
        *STAT_LINE_KEY, zero_if_null("total_points").alias("points"), *stats
    )


def compute_rolling_points(
    live: DataFrame,
    first_offset: int,
    last_offset: int,
    target_gameweeks: DataFrame | None = None,
) -> DataFrame:
    """Sum each player's `points` from `gameweek + first_offset` to `gameweek + last_offset`.

    The player doesn't need a stat line in the gameweek itself. A missing row means zero points.
    If given, `target_gameweeks` limits the output to the gameweeks in each season's `wanted` array.
    """
    output_gameweeks = ascending_sequence(
        col("gameweek") - last_offset, col("gameweek") - first_offset
    )
    stat_lines = get_stat_lines_with_points(live)
    if target_gameweeks is not None:
        output_gameweeks = array_intersect(output_gameweeks, "wanted")
        filtered_live = live.join(target_gameweeks, "season_id").where(
            size(output_gameweeks) > 0
        )
        stat_lines = get_stat_lines_with_points(filtered_live).join(
            target_gameweeks, "season_id"
        )
    return (
        stat_lines.where(col("points") != 0)
        .withColumn("gameweek", explode(output_gameweeks))
        .groupBy(*STAT_LINE_KEY)
        .agg(F.sum("points").alias("points"))
    )


def compute_recent_form(
    live: DataFrame, target_gameweeks: DataFrame | None = None
) -> DataFrame:
    """Compute `form`, a player's points over the five-gameweek window ending at each gameweek."""
    return compute_rolling_points(
        live, 1 - FORM_WINDOW, 0, target_gameweeks
    ).withColumnRenamed("points", "form")


def build_style_profiles(live: DataFrame) -> DataFrame:
    """Compute each regular player's influence, creativity and threat per 90 minutes by season."""
    totals = (
        get_stat_lines(live, ["minutes", *STYLE_METRICS])
        .groupBy(*PLAYER_KEY)
        .agg(
            total("minutes").alias("minutes"),
            *(metric_total(metric).alias(metric) for metric in STYLE_METRICS),
        )
    )
    rates = [
        (col(metric) * 90 / col("minutes")).alias(rate)
        for metric, rate in zip(STYLE_METRICS, STYLE_RATES, strict=True)
    ]
    return totals.where(col("minutes") >= REGULAR_MINUTES).select(*PLAYER_KEY, *rates)


def collect_played_gameweeks(live: DataFrame) -> DataFrame:
    """Collect each season's played gameweeks into an ascending `played` array (38 entries max)."""
    return live.groupBy("season_id").agg(
        sort_array(collect_set("gameweek")).alias("played")
    )


def expand_to_gameweeks(df: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Replicate each row for every distinct `gameweek` of its season in `gameweeks`."""
    joined = adaptive_skew_join(df, collect_played_gameweeks(gameweeks), ["season_id"])
    return joined.withColumn("gameweek", explode("played")).drop("played")
