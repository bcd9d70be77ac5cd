"""Retrospective squad optimisation under the budget constraint."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from touchline.functions.values import zero_if_null
from touchline.game import BUDGET, PLAYER_KEY, POSITIONS, SQUAD_QUOTAS
from touchline.operators.players import get_unique_players
from touchline.operators.ranking import top_n_per_group
from touchline.operators.skew import repartition_and_group
from touchline.operators.stats import get_stat_lines_with_points
from touchline.sources.feeds import BOOTSTRAP, LIVE
from touchline.sources.landing import Landing, Source

_SQUAD_SCHEMA = "season_id bigint, points bigint, cost bigint, player_ids array<bigint>"


def best_budget_squad(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's highest-scoring valid squad within budget; lowest cost breaks ties.

    A squad has at most five players per position, so candidates are pruned to the top five per
    position and price. The budget therefore bounds each task's input, which is solved exactly.
    """
    landing = Landing.of(spark, source)
    stat_lines = get_stat_lines_with_points(landing.current(LIVE))
    candidates = (
        get_unique_players(landing.current(BOOTSTRAP))
        .where(col("position").isin(*POSITIONS) & col("now_cost").between(0, BUDGET))
        .join(
            stat_lines.groupBy(*PLAYER_KEY).agg(F.sum("points").alias("worth")),
            PLAYER_KEY,
            "left",
        )
        .select(
            *PLAYER_KEY, "position", "now_cost", zero_if_null("worth").alias("worth")
        )
    )
    group_cols = ["season_id", "position", "now_cost"]
    top_candidates = top_n_per_group(
        candidates, group_cols, [desc("worth"), "id"], max(SQUAD_QUOTAS.values())
    )
    return repartition_and_group(top_candidates, ["season_id"]).applyInPandas(
        _solve_knapsack, _SQUAD_SCHEMA
    )


def _solve_knapsack(key: tuple, candidates: pd.DataFrame) -> pd.DataFrame:
    """Select a squad by dynamic programming over positions, maximising points per exact cost."""
    best_points = np.r_[0.0, np.full(BUDGET, -np.inf)]
    decisions = {}
    for position, quota in SQUAD_QUOTAS.items():
        dp_table = np.vstack([best_points, np.full((quota, BUDGET + 1), -np.inf)])
        decisions[position] = []
        for player in (
            candidates[candidates["position"] == position]
            .sort_values("id")
            .itertuples()
        ):
            with_player = np.full_like(dp_table, -np.inf)
            previous_points = dp_table[:-1, : BUDGET + 1 - player.now_cost]
            with_player[1:, player.now_cost :] = previous_points + player.worth
            decisions[position].append((player, with_player > dp_table))
            dp_table = np.maximum(dp_table, with_player)
        best_points = dp_table[quota]

    cost = int(best_points.argmax())
    squads = []
    if np.isfinite(best_points[cost]):
        squads.append(
            (*key, int(best_points[cost]), cost, _backtrack_squad(decisions, cost))
        )
    return pd.DataFrame(squads, columns=["season_id", "points", "cost", "player_ids"])


def _backtrack_squad(decisions: dict[int, list], cost: int) -> list[int]:
    """Return the sorted player ids of the optimal squad with the given total cost."""
    player_ids = []
    for position, open_slots in reversed(SQUAD_QUOTAS.items()):
        for player, is_selected in reversed(decisions[position]):
            if is_selected[open_slots, cost]:
                player_ids.append(player.id)
                open_slots = open_slots - 1
                cost = cost - player.now_cost
    return sorted(player_ids)
