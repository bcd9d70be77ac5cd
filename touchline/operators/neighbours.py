"""Exact nearest neighbours by a sweep along one axis (Friedman, Baskett and Shustek, 1975).

Points are sorted by their first coordinate. The search expands outwards from each point and stops
once the distance along that axis alone exceeds the distance to its current k-th nearest neighbour.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.operators.skew import repartition_and_group

_SCHEMA = "season_id bigint, id bigint, place int, similar_id bigint, distance double"


def find_nearest_neighbours(
    players: DataFrame, group_col: str, feature_cols: Sequence[str], k: int
) -> DataFrame:
    """Find each player's `k` nearest neighbours within the same season and `group_col`.

    Ties go to the lower id. Each group is processed by one task, and is a subset of the players in
    a single response.
    """

    def search_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by(feature_cols[0])
        ids = group["id"].to_numpy()
        points = np.column_stack([group[feature] for feature in feature_cols])
        neighbours, distances = _sweep_nearest_neighbours(ids, points, k)
        player_idx, rank_idx = np.nonzero(np.isfinite(distances))
        return pa.table(
            {
                "season_id": pa.repeat(key[0], len(player_idx)),
                "id": ids[player_idx],
                "place": (rank_idx + 1).astype(np.int32),
                "similar_id": neighbours[player_idx, rank_idx],
                "distance": distances[player_idx, rank_idx],
            }
        )

    features = players.select("season_id", group_col, "id", *feature_cols)
    return repartition_and_group(features, ["season_id", group_col]).applyInArrow(
        search_group, _SCHEMA
    )


def _sweep_nearest_neighbours(
    ids: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return neighbour ids and distances per sorted point; missing neighbours have distance inf."""
    neighbours = np.zeros((len(ids), k), ids.dtype)
    distances = np.full((len(ids), k), np.inf)
    active_idx = np.arange(len(ids))
    for offset in range(1, len(ids)):
        unclipped_idx = active_idx[:, None] + [-offset, offset]
        candidate_idx = unclipped_idx.clip(0, len(ids) - 1)
        deltas = np.abs(points[candidate_idx] - points[active_idx, None])
        deltas[candidate_idx != unclipped_idx] = np.inf
        merged_ids = np.hstack([neighbours[active_idx], ids[candidate_idx]])
        merged_distances = np.hstack(
            [distances[active_idx], np.sqrt((deltas**2).sum(axis=2))]
        )
        nearest_idx = np.lexsort((merged_ids, merged_distances))[:, :k]
        neighbours[active_idx] = np.take_along_axis(merged_ids, nearest_idx, axis=1)
        distances[active_idx] = np.take_along_axis(
            merged_distances, nearest_idx, axis=1
        )
        active_idx = active_idx[
            deltas[:, :, 0].min(axis=1) <= distances[active_idx, -1]
        ]
        if not active_idx.size:
            break
    return neighbours, distances
