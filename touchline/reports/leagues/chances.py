"""Win probabilities for mini-league members."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from touchline.functions.gameweeks import ascending_sequence
from touchline.game import GAMEWEEK_KEY, LAST_GAMEWEEK, LEAGUE_KEY, MANAGER_KEY
from touchline.operators.contests import RemainingPointsDistribution
from touchline.operators.scoring import (
    compute_running_totals,
    collect_score_histories,
    compute_squad_scores,
    join_live_stats,
)
from touchline.operators.skew import adaptive_skew_join, repartition_for_compute
from touchline.operators.squads import filter_valid_squads
from touchline.operators.stats import select_stats
from touchline.reports.leagues.standings import get_memberships
from touchline.sources.feeds import LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint

# A gameweek's leagues are hashed into this many shards; each computes the points distribution once.
SHARDS_PER_GAMEWEEK = 32

_STANDINGS_KEY = [*LEAGUE_KEY, "gameweek"]
_CHANCES_SCHEMA = (
    "season_id bigint, league_id bigint, gameweek int, total bigint, win_chance double"
)


def mini_league_win_chances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each scoring member's probability of winning the league after each played gameweek.

    Each remaining gameweek's score is modeled as a random draw from all of the season's squad
    scores so far. Tied leaders all win. League totals and score pools are shuffled as histograms,
    whose size depends on the range of points and not on the number of managers.
    """
    landing = Landing.of(spark, source)
    live = checkpoint(select_stats(landing.current(LIVE), ["total_points"]))
    scores = checkpoint(
        compute_squad_scores(
            join_live_stats(filter_valid_squads(landing.current(PICKS)), live)
        )
    )
    members = adaptive_skew_join(
        get_memberships(landing), collect_score_histories(scores), MANAGER_KEY
    )
    standings = compute_running_totals(members, live).where("entered")
    standings = checkpoint(standings.select(*_STANDINGS_KEY, "manager_id", "total"))

    gameweeks_onward = explode(ascending_sequence(col("gameweek"), LAST_GAMEWEEK))
    score_counts = (
        scores.groupBy(*GAMEWEEK_KEY, "score")
        .count()
        .withColumn("gameweek", gameweeks_onward)
    )
    score_histograms = _build_histograms(score_counts, GAMEWEEK_KEY, "score")
    league_histograms = _build_histograms(
        standings.withColumn("count", lit(1)), _STANDINGS_KEY, "total"
    )
    shard = pmod(xxhash64("league_id"), lit(SHARDS_PER_GAMEWEEK))
    model_inputs = adaptive_skew_join(
        league_histograms, score_histograms, GAMEWEEK_KEY
    ).withColumn("shard", shard)
    model_inputs = repartition_for_compute(
        model_inputs, [*GAMEWEEK_KEY, "shard"]
    ).sortWithinPartitions(*GAMEWEEK_KEY)

    member_chances = adaptive_skew_join(
        standings,
        model_inputs.mapInPandas(_compute_batch_win_chances, _CHANCES_SCHEMA),
        [*_STANDINGS_KEY, "total"],
    )
    return member_chances.select(*standings.columns, "win_chance")


def _build_histograms(
    counts: DataFrame, group_keys: list[str], points: str
) -> DataFrame:
    """Return each group's distinct `points` and their `<points>_counts` as parallel arrays."""
    bins = counts.groupBy(*group_keys, points).agg(F.sum("count").alias("count"))
    sorted_bins = sort_array(collect_list(struct(points, "count"))).alias("bars")
    histograms = bins.groupBy(*group_keys).agg(sorted_bins)
    return histograms.selectExpr(
        *group_keys, f"bars.{points}", f"bars.count AS {points}_counts"
    )


def _compute_batch_win_chances(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        chances, cached_key = [], None
        for league in batch.itertuples():
            if cached_key != (league.season_id, league.gameweek):
                cached_key = league.season_id, league.gameweek
                remaining_gameweeks = LAST_GAMEWEEK - league.gameweek
                distribution = RemainingPointsDistribution(
                    league.score, league.score_counts, remaining_gameweeks
                )
            chances.append(distribution.win_chances(league.total, league.total_counts))
        totals = (
            batch[[*_STANDINGS_KEY, "total"]]
            .explode("total")
            .astype({"total": "int64"})
        )
        yield totals.assign(win_chance=np.concatenate(chances))
