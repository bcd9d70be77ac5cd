"""Enrich entries after their final shuffle to avoid shuffling wide rows.

Each season has one lookup row (a *sheet*) of map columns for dimensions such as players and
schedules, built from at most one response per feed and gameweek. Packed responses are joined to it
in the task that writes them. Adjacent seasons share that task, and therefore an output file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    flatten,
    inline_outer,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from touchline.functions.arrays import distinct_ids
from touchline.functions.values import total
from touchline.game import GAMEWEEK_KEY
from touchline.operators.entries import get_array_columns
from touchline.operators.schedule import build_team_schedules, with_opponents
from touchline.operators.skew import repartition_for_compute, tiled_join
from touchline.operators.squads import ROLE_COLUMNS

SEASONS_PER_GROUP = 8
SQUADS_PER_TILE = 10_000

# Map columns that `resolve_dimensions` requires on each entry.
DIMENSION_MAPS = ["players", "schedules"]

# Comparing by subtraction keeps the season out of the join key, so a group stays in one task.
_LOOKUP_JOIN_CONDITION = (
    "season_id - sheet_season = 0 AND array_contains(gameweeks, gameweek)"
)


def build_season_map(
    df: DataFrame, map_col: str, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build a nested map per season, with one level per key and arrays of `value_cols` structs."""
    nested = df.dropna(subset=keys).groupBy("season_id", *keys)
    nested = nested.agg(collect_list(struct(*value_cols)).alias(map_col))
    for depth, key in reversed(list(enumerate(keys))):
        level_map = map_from_entries(collect_list(struct(key, map_col)))
        nested = nested.groupBy("season_id", *keys[:depth]).agg(
            level_map.alias(map_col)
        )
    return nested


def build_season_role_map(squads: DataFrame) -> DataFrame:
    """Map `roles` by gameweek and id like `build_season_map`, but without exploding the picks."""
    role_arrays = (
        col(array_col).alias(name)
        for name, array_col in get_array_columns(*ROLE_COLUMNS).items()
    )
    picks = arrays_zip(
        col("id_list").alias("id"), arrays_zip(*role_arrays).alias("role")
    )
    gameweek_picks = squads.groupBy(*GAMEWEEK_KEY).agg(
        flatten(collect_list(picks)).alias("picks")
    )
    player_ids = distinct_ids("picks.id")
    player_roles = transform(
        player_ids,
        lambda player_id: F.filter("picks", lambda pick: pick["id"] == player_id)[
            "role"
        ],
    )
    # The per-id search is only needed for squads with null or duplicate ids.
    has_unique_ids = size(player_ids) == size("picks")
    player_roles = when(
        has_unique_ids, transform("picks.role", lambda role: array(role))
    ).otherwise(player_roles)
    map_entry = struct("gameweek", map_from_arrays(player_ids, player_roles))
    roles_by_gameweek = map_from_entries(collect_list(map_entry))
    return gameweek_picks.groupBy("season_id").agg(roles_by_gameweek.alias("roles"))


def build_season_lookups(
    gameweeks: DataFrame, players: DataFrame, opponents: DataFrame, extra_map: DataFrame
) -> DataFrame:
    """Build one lookup row per season with its `gameweeks`, `DIMENSION_MAPS` and `extra_map`."""
    attribute_cols = players.drop("season_id", "id").columns
    schedules = build_team_schedules(opponents.repartition("season_id"))
    lookups = gameweeks.groupBy("season_id").agg(
        collect_set("gameweek").alias("gameweeks")
    )
    for season_map in (
        build_season_map(
            players.repartition("season_id"), "players", ["id"], attribute_cols
        ),
        build_season_map(schedules, "schedules", ["team_id"], ["schedule"]),
        extra_map,
    ):
        lookups = lookups.join(season_map.hint("merge"), "season_id", "left")
    return _with_season_group(lookups).withColumnRenamed("season_id", "sheet_season")


def join_live_to_lookups(live: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join live responses to their season's lookup row, keeping each season in one partition.

    Responses for gameweeks that the lookup row doesn't list are dropped.
    """
    partitioned = repartition_for_compute(
        _with_season_group(live), ["season_group"], _count_entries(live)
    )
    return partitioned.join(lookups.hint("merge"), "season_group").where(
        _LOOKUP_JOIN_CONDITION
    )


def join_squads_to_lookups(squads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join like `join_live_to_lookups`, but split season groups with many managers across tasks."""
    squads_with_group = _with_season_group(squads)
    pick_count = _count_entries(squads)
    joined = tiled_join(
        squads_with_group,
        lookups,
        ["season_group"],
        "manager_id",
        SQUADS_PER_TILE,
        pick_count,
    )
    return joined.where(_LOOKUP_JOIN_CONDITION)


def explode_map_lookup(df: DataFrame, map_col: str, key_col: str) -> DataFrame:
    """Replace `map_col` with its exploded values for each row's key, with left join semantics."""
    return df.select("*", inline_outer(try_element_at(map_col, key_col))).drop(map_col)


def resolve_dimensions(entries: DataFrame) -> DataFrame:
    """Replace the `DIMENSION_MAPS` with each entry's player attributes and upcoming opponents."""
    return with_opponents(
        explode_map_lookup(
            explode_map_lookup(entries, "players", "id"), "schedules", "team_id"
        )
    )


def _with_season_group(df: DataFrame) -> DataFrame:
    first_season = col("season_id") - pmod("season_id", lit(SEASONS_PER_GROUP))
    return df.withColumn("season_group", first_season)


def _count_entries(responses: DataFrame) -> int:
    return responses.agg(total(array_size("id_list"))).first()[0]
