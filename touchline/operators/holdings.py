"""Count how often pairs of players are held by the same managers.

Picks are never exploded into pairs. Each season's managers are split into shards of bounded size,
each task counts its shard with bitwise operations, and Spark sums the partial counts. Task memory
scales with its picks and observed pairs, regardless of the number of distinct ids in the season.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from touchline.game import MANAGER_KEY, SQUAD_KEY
from touchline.operators.skew import (
    assign_shards,
    compute_shard_counts,
    repartition_and_group,
)

MANAGERS_PER_SHARD = 4096
SHARD_KEY = ["season_id", "shard"]

_PAIRS_SCHEMA = (
    "season_id bigint, id_a bigint, id_b bigint, together bigint, managers bigint"
)


def compute_manager_shard_counts(
    squads: DataFrame, shard_size: int = MANAGERS_PER_SHARD
) -> DataFrame:
    """Compute the number of manager shards needed for each season."""
    return compute_shard_counts(
        squads.select(*MANAGER_KEY).distinct(), ["season_id"], shard_size
    )


def group_by_manager_shard(squads: DataFrame, shard_counts: DataFrame) -> GroupedData:
    """Group squads by season and shard, keeping all of a manager's squads in the same shard."""
    sharded = assign_shards(squads, shard_counts, ["season_id"], "manager_id")
    return repartition_and_group(sharded.select(*SQUAD_KEY, "shard", "held"), SHARD_KEY)


def count_co_ownership(squads: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Count the squads (`together`) and `managers` holding each pair `id_a <= id_b`, per season."""
    return (
        group_by_manager_shard(squads.where(size("held") > 0), shard_counts)
        .applyInArrow(_count_pairs, _PAIRS_SCHEMA)
        .groupBy("season_id", "id_a", "id_b")
        .agg(F.sum("together").alias("together"), F.sum("managers").alias("managers"))
    )


def flatten_held_ids(squads: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the `held` lists into parallel arrays of row indices and player ids."""
    held = squads["held"].combine_chunks()
    return held.value_parent_indices().to_numpy(), held.flatten().to_numpy()


def _count_pairs(key: tuple, squads: pa.Table) -> pa.Table:
    """Count a shard's player pairs using a gameweek bitmask for each (manager, player) holding."""
    squad_idx, held_ids = flatten_held_ids(squads)
    _, manager_idx = np.unique(squads["manager_id"], return_inverse=True)
    ids, player_idx = np.unique(held_ids, return_inverse=True)
    holdings, holding_idx = np.unique(
        manager_idx[squad_idx] * len(ids) + player_idx, return_inverse=True
    )
    bitmasks = np.zeros(len(holdings), np.int64)
    np.bitwise_or.at(
        bitmasks,
        holding_idx,
        1 << squads["gameweek"].to_numpy().astype(np.int64)[squad_idx],
    )
    owner_idx, player_idx = np.divmod(holdings, len(ids))
    pairs_per_holding = np.searchsorted(owner_idx, owner_idx, side="right") - np.arange(
        len(owner_idx)
    )

    results = []
    by_player = np.split(np.argsort(player_idx), np.bincount(player_idx).cumsum()[:-1])
    for id_a, holdings_a in zip(ids, by_player, strict=True):
        sizes = pairs_per_holding[holdings_a]
        holdings_b = np.repeat(holdings_a - sizes.cumsum() + sizes, sizes) + np.arange(
            sizes.sum()
        )
        overlap = np.bitwise_count(
            np.repeat(bitmasks[holdings_a], sizes) & bitmasks[holdings_b]
        )
        players_b, pair_idx = np.unique(
            player_idx[holdings_b[overlap > 0]], return_inverse=True
        )
        squad_counts = np.bincount(pair_idx, overlap[overlap > 0]).astype(np.int64)
        columns = (id_a, ids[players_b], squad_counts, np.bincount(pair_idx))
        results.append(np.stack(np.broadcast_arrays(key[0].as_py(), *columns)))
    return pa.table(
        list(np.hstack(results)), ["season_id", "id_a", "id_b", "together", "managers"]
    )
