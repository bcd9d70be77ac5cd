"""Exact frequent itemsets of players per gameweek (Savasere, Omiecinski and Navathe, 1995).

Each gameweek's squads are split into shards of bounded size. A globally frequent itemset must be
proportionally frequent in at least one shard, so the first pass mines candidates per shard and the
second counts their support across all shards. Single-shard gameweeks skip the second pass. Within
a shard, each player has a bitset of the squads that hold them, and an itemset's support is the
number of bits set in the AND of its players' bitsets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit

from touchline.game import GAMEWEEK_KEY, SQUAD_KEY
from touchline.operators.holdings import flatten_held_ids
from touchline.operators.skew import (
    replicate_to_shards,
    assign_shards,
    compute_shard_counts,
    repartition_and_group,
)
from touchline.storage.scratch import checkpoint

SQUADS_PER_SHARD = 8192

_SHARD_KEY = [*GAMEWEEK_KEY, "members", "needed", "shard"]
_ITEMSETS_SCHEMA = (
    "season_id bigint, gameweek int, members bigint, needed bigint, "
    "ids array<bigint>, owners bigint"
)


def find_frequent_itemsets(
    squads: DataFrame,
    min_support_count: int,
    min_support_percent: int,
    max_itemset_size: int,
    shard_size: int = SQUADS_PER_SHARD,
) -> DataFrame:
    """Return each gameweek's itemsets of two or more `ids` that meet both support thresholds."""
    squads = checkpoint(squads.select(*SQUAD_KEY, "held"))
    min_support = greatest(
        lit(min_support_count), ceil(col("members") * min_support_percent / 100)
    )
    gameweeks = checkpoint(
        compute_shard_counts(squads, GAMEWEEK_KEY, shard_size)
        .withColumn("needed", min_support)
        .where("members >= needed")
    )

    def group_by_shard(shard_counts: DataFrame) -> GroupedData:
        sharded = assign_shards(squads, shard_counts, GAMEWEEK_KEY, "manager_id")
        return repartition_and_group(sharded.select(*_SHARD_KEY, "held"), _SHARD_KEY)

    def mine_shard(key: tuple, shard: pa.Table) -> pa.Table:
        return _mine_shard_itemsets(key, shard, max_itemset_size)

    itemsets = group_by_shard(gameweeks.where("shards = 1")).applyInArrow(
        mine_shard, _ITEMSETS_SCHEMA
    )
    multi_shard = gameweeks.where("shards > 1")
    if not multi_shard.isEmpty():
        local_itemsets = group_by_shard(multi_shard).applyInArrow(
            mine_shard, _ITEMSETS_SCHEMA
        )
        candidates = local_itemsets.select(*GAMEWEEK_KEY, "ids").distinct()
        global_support = (
            group_by_shard(multi_shard)
            .cogroup(
                replicate_to_shards(candidates, multi_shard, GAMEWEEK_KEY).groupBy(
                    *_SHARD_KEY
                )
            )
            .applyInArrow(_count_candidate_support, _ITEMSETS_SCHEMA)
            .groupBy(*GAMEWEEK_KEY, "members", "needed", "ids")
            .agg(F.sum("owners").alias("owners"))
        )
        itemsets = itemsets.unionByName(global_support.where("owners >= needed"))
    return itemsets.select(
        *GAMEWEEK_KEY, "ids", "owners", col("members").alias("squads")
    )


def _mine_shard_itemsets(
    key: tuple, shard: pa.Table, max_itemset_size: int
) -> pa.Table:
    """Mine a shard's frequent itemsets level by level, extending each only with larger ids."""
    _, _, total_squads, min_support, _ = (part.as_py() for part in key)
    local_min_support = -(-min_support * shard.num_rows // total_squads)
    ids, item_support = np.unique(flatten_held_ids(shard)[1], return_counts=True)
    ids = ids[item_support >= local_min_support]
    player_bits = _build_owner_bitsets(shard, ids)

    itemsets = np.arange(len(ids))[:, None]
    itemset_bits = player_bits
    levels = []
    for _ in range(1, max_itemset_size):
        parent_idx, player_idx = np.nonzero(itemsets[:, -1:] < np.arange(len(ids)))
        itemset_bits = itemset_bits[parent_idx] & player_bits[player_idx]
        support = _count_bits(itemset_bits)
        is_frequent = support >= local_min_support
        itemsets = np.column_stack(
            [itemsets[parent_idx[is_frequent]], player_idx[is_frequent]]
        )
        itemset_bits = itemset_bits[is_frequent]
        levels.append((ids[itemsets], support[is_frequent]))
    return _build_itemsets_table(key, levels)


def _count_candidate_support(
    key: tuple, shard: pa.Table, nominees: pa.Table
) -> pa.Table:
    itemsets = nominees["ids"].combine_chunks()
    sizes = itemsets.value_lengths().to_numpy()
    ids, player_idx = np.unique(itemsets.flatten().to_numpy(), return_inverse=True)
    player_bits = _build_owner_bitsets(shard, ids)
    levels = []
    for size in range(2, sizes.max(initial=2) + 1):
        candidates = player_idx[np.repeat(sizes == size, sizes)].reshape(-1, size)
        support = _count_bits(np.bitwise_and.reduce(player_bits[candidates], axis=1))
        levels.append((ids[candidates], support))
    return _build_itemsets_table(key, levels)


def _build_owner_bitsets(shard: pa.Table, ids: np.ndarray) -> np.ndarray:
    """Build a bitset for each of the sorted `ids`, with one bit per squad in the shard."""
    squad_idx, held_ids = flatten_held_ids(shard)
    is_selected = np.isin(held_ids, ids)
    ownership = np.zeros((len(ids), shard.num_rows), bool)
    ownership[np.searchsorted(ids, held_ids[is_selected]), squad_idx[is_selected]] = (
        True
    )
    return np.packbits(ownership, axis=1)


def _count_bits(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _build_itemsets_table(
    key: tuple, levels: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build an `_ITEMSETS_SCHEMA` table from an id matrix and a support vector per itemset size."""
    sizes = np.concatenate(
        [np.full(len(itemsets), itemsets.shape[1]) for itemsets, _ in levels]
    )
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(
        offsets, np.concatenate([itemsets.ravel() for itemsets, _ in levels])
    )
    key_cols = {
        name: pa.repeat(value, len(sizes)) for name, value in zip(_SHARD_KEY[:-1], key)
    }
    return pa.table(
        {**key_cols, "ids": ids, "owners": np.concatenate([n for _, n in levels])}
    )
