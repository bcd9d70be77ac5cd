"""Recommend players to managers using item-based collaborative filtering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    lit,
    size,
    when,
)

from touchline.functions.values import total
from touchline.game import MANAGER_KEY
from touchline.models import LAST_TRAINING_GAMEWEEK
from touchline.operators.holdings import (
    MANAGERS_PER_SHARD,
    SHARD_KEY,
    group_by_manager_shard,
    count_co_ownership,
    flatten_held_ids,
    compute_manager_shard_counts,
)
from touchline.operators.skew import replicate_to_shards, adaptive_skew_join
from touchline.operators.squads import filter_valid_squads
from touchline.sources.feeds import PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint
from touchline.storage.warehouse import Warehouse

RECOMMENDATION_QUALITY_TABLE = "recommendation_quality"
NUM_RECOMMENDATIONS = 5

# Cap the matrix width, because picks may contain any number of unknown ids.
IDS_PER_BLOCK = 1024

_SCHEMA = "season_id bigint, manager_id bigint, place int, id bigint, affinity double, candidates bigint"
_AFFINITY_DIGITS = 12


def recommend_players(
    landing: Landing, warehouse: Warehouse, shard_size: int = MANAGERS_PER_SHARD
) -> DataFrame:
    """Recommend five new players per manager from the training squads, and report the hit count.

    A candidate's `affinity` is the fraction of a held player's owners who also held the candidate,
    averaged over all players that the manager held. Later squads are only used to compute `hit`.
    """
    managers = checkpoint(
        _split_train_test_holdings(filter_valid_squads(landing.current(PICKS)))
    )
    # Treat all of a manager's training holdings as a single squad.
    train_df = managers.select(*MANAGER_KEY, lit(1).alias("gameweek"), "held")
    shard_counts = compute_manager_shard_counts(train_df, shard_size)
    model = replicate_to_shards(
        count_co_ownership(train_df, shard_counts), shard_counts, ["season_id"]
    )
    ranked = (
        group_by_manager_shard(train_df, shard_counts)
        .cogroup(model.drop("together", "members", "shards").groupBy(*SHARD_KEY))
        .applyInArrow(_rank_candidates, _SCHEMA)
    )
    evaluated = checkpoint(
        ranked.join(managers, MANAGER_KEY).select(
            *ranked.columns, array_contains("bought_later", col("id")).alias("hit")
        )
    )
    warehouse.report_figures(
        RECOMMENDATION_QUALITY_TABLE, _compare_hits_to_baseline(evaluated, managers)
    )
    return evaluated.drop("candidates")


def _split_train_test_holdings(squads: DataFrame) -> DataFrame:
    """Split each manager's players into `held` (training) and `bought_later` (new afterwards).

    Managers with no training holdings are dropped.
    """
    is_train = col("gameweek") <= LAST_TRAINING_GAMEWEEK
    train_ids = flatten(collect_list(when(is_train, col("held"))))
    test_ids = flatten(collect_list(when(~is_train, col("held"))))
    managers = squads.groupBy(*MANAGER_KEY).agg(
        array_distinct(train_ids).alias("held"),
        array_except(test_ids, train_ids).alias("bought_later"),
    )
    return managers.where(size("held") > 0)


def _rank_candidates(key: tuple, managers: pa.Table, pairs: pa.Table) -> pa.Table:
    """Rank candidates for a shard's managers by season co-ownership, keeping a running top N."""
    ids = np.unique(pairs["id_a"])
    holder, held = flatten_held_ids(managers)
    top_ids, scores = np.empty((managers.num_rows, 0), np.int64), np.empty(
        (managers.num_rows, 0)
    )
    for block, affinity in _compute_affinities(
        ids, holder, np.searchsorted(ids, held), pairs
    ):
        top_ids = np.hstack([top_ids, np.broadcast_to(ids[block], affinity.shape)])
        scores = np.hstack([scores, affinity])
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :NUM_RECOMMENDATIONS]
        top_ids, scores = (
            np.take_along_axis(values, top_idx, axis=1) for values in (top_ids, scores)
        )

    manager_idx, rank_idx = np.nonzero(np.isfinite(scores))
    return pa.table(
        {
            "season_id": pa.repeat(key[0], len(manager_idx)),
            "manager_id": managers["manager_id"].take(manager_idx),
            "place": (rank_idx + 1).astype(np.int32),
            "id": top_ids[manager_idx, rank_idx],
            "affinity": scores[manager_idx, rank_idx],
            "candidates": len(ids) - np.bincount(holder)[manager_idx],
        }
    )


def _compute_affinities(
    ids: np.ndarray, holder: np.ndarray, held: np.ndarray, pairs: pa.Table
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield each candidate block and its per-manager affinities, with -inf for held players."""
    idx_a, idx_b = (np.searchsorted(ids, pairs[id_col]) for id_col in ("id_a", "id_b"))
    pair_counts = pairs["managers"].to_numpy()
    held_counts = np.bincount(holder)
    owner_counts = np.bincount(idx_a, pair_counts * (idx_a == idx_b))
    blocks = [
        range(len(ids))[i : i + IDS_PER_BLOCK]
        for i in range(0, len(ids), IDS_PER_BLOCK)
    ]
    holdings = (holder, held, np.ones(len(held)))
    co_owners = (
        np.append(idx_a, idx_b),
        np.append(idx_b, idx_a),
        np.tile(pair_counts, 2),
    )
    for candidates in blocks:
        affinity_sums = sum(
            _to_dense_block(holdings, range(len(held_counts)), block)
            @ (
                _to_dense_block(co_owners, block, candidates)
                / owner_counts[block, None]
            )
            for block in blocks
        )
        affinity = (affinity_sums / held_counts[:, None]).round(_AFFINITY_DIGITS)
        is_held = _to_dense_block(holdings, range(len(held_counts)), candidates) > 0
        yield candidates, np.where(is_held, -np.inf, affinity)


def _to_dense_block(
    coo: tuple[np.ndarray, ...], rows: range, columns: range
) -> np.ndarray:
    """Return a dense block of a sparse matrix given in COO format as (rows, columns, values)."""
    row_idx = coo[0] - rows.start
    col_idx = coo[1] - columns.start
    values = coo[2]
    in_block = (
        (row_idx >= 0)
        & (row_idx < len(rows))
        & (col_idx >= 0)
        & (col_idx < len(columns))
    )
    block = np.zeros((len(rows), len(columns)))
    block[row_idx[in_block], col_idx[in_block]] = values[in_block]
    return block


def _compare_hits_to_baseline(evaluated: DataFrame, managers: DataFrame) -> DataFrame:
    """Count actual hits and the hits expected from the same number of random candidates."""
    train_players = managers.select("season_id", explode("held").alias("id")).distinct()
    bought = managers.select(*MANAGER_KEY, explode("bought_later").alias("id"))
    possible_hits = adaptive_skew_join(
        bought, train_players, ["season_id", "id"], "semi"
    )
    joined = evaluated.join(
        possible_hits.groupBy(*MANAGER_KEY).count(), MANAGER_KEY, "left"
    )
    return joined.agg(
        count("*").alias("recommendations"),
        count_if("hit").alias("hits"),
        total(col("count") / col("candidates")).alias("hits_by_chance"),
    )


def player_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each manager's top five new players, and whether the manager later held them."""
    return recommend_players(Landing.of(spark, source), Warehouse.trial(spark))
