"""Scoring for picks and squads.

Each packed squad is joined to the single packed live response for its gameweek, and pick points are
looked up in that response. This shuffles one row per squad instead of fifteen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    lit,
    struct,
    when,
)

from touchline.functions.arrays import lookup
from touchline.functions.values import zero_if_null
from touchline.game import GAMEWEEK_KEY, MANAGER_KEY, SQUAD_KEY
from touchline.operators.skew import adaptive_skew_join
from touchline.operators.squads import explode_picks
from touchline.operators.stats import expand_to_gameweeks


def join_live_stats(
    squads: DataFrame, live: DataFrame, keep_unplayed: bool = False
) -> DataFrame:
    """Join each squad to its gameweek's live response, adding `live_fetch_id` and stat arrays."""
    live_stats = live.drop("fetched_at", "landed_at").withColumnsRenamed(
        {"fetch_id": "live_fetch_id", "id_list": "live_id_list"}
    )
    return adaptive_skew_join(
        squads, live_stats, GAMEWEEK_KEY, "left" if keep_unplayed else "inner"
    )


def score_picks(
    squads_with_live: DataFrame,
    roles: Sequence[str] = (),
    stats: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pick with the player's `points` and `earned` (points times multiplier)."""
    stats = ["total_points", *stats]
    array_cols = ["live_id_list", *(f"{stat}_list" for stat in stats)]
    picks = explode_picks(
        squads_with_live, ["multiplier", *roles], [*keep, *array_cols]
    )
    stat_exprs = {
        stat: lookup("live_id_list", f"{stat}_list", col("id")) for stat in stats
    }
    points = zero_if_null("total_points")
    return (
        picks.withColumns(stat_exprs)
        .withColumns({"points": points, "earned": zero_if_null("multiplier") * points})
        .drop("total_points", *array_cols)
    )


def compute_squad_scores(squads_with_live: DataFrame, *keep: str) -> DataFrame:
    """Return one row per squad with its `score`. Picks are pre-aggregated before the shuffle."""
    picks = score_picks(squads_with_live, keep=keep)
    return picks.groupBy(*SQUAD_KEY, *keep).agg(F.sum("earned").alias("score"))


def collect_score_histories(scores: DataFrame) -> DataFrame:
    """Collect gameweek scores into a `history` array per season and manager (38 entries max)."""
    history = collect_list(struct("gameweek", "score")).alias("history")
    return scores.groupBy(*MANAGER_KEY).agg(history)


def compute_running_totals(histories: DataFrame, live: DataFrame) -> DataFrame:
    """Expand each `history` into one row per played gameweek of its season.

    Each row has the gameweek's `score`, the running `total`, and an `entered` flag that is true
    once the manager has a recorded score. A null history is treated as a season without a squad.
    """

    def accumulate_score(acc: Column, entry: Column) -> Column:
        return acc + when(
            entry["gameweek"] <= col("gameweek"), entry["score"]
        ).otherwise(0)

    standing_exprs = {
        "score": zero_if_null(
            lookup("history.gameweek", "history.score", col("gameweek"))
        ),
        "total": zero_if_null(
            aggregate("history", lit(0).cast("bigint"), accumulate_score)
        ),
        "entered": col("gameweek") >= array_min("history.gameweek"),
    }
    return (
        expand_to_gameweeks(histories, live).withColumns(standing_exprs).drop("history")
    )
