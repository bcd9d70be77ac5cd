"""Transfer, lineup and captain planning for each manager's next five gameweeks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    explode,
    get,
    least,
    lit,
    negative,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.advice.trading import Market, find_best_transfers
from touchline.functions.arrays import format_ids
from touchline.functions.gameweeks import ascending_sequence
from touchline.functions.values import metric_total, zero_if_null
from touchline.game import (
    GAMEWEEK_KEY,
    HORIZON,
    LAST_GAMEWEEK,
    STAT_LINE_KEY,
    PLAYER_KEY,
    SQUAD_KEY,
    SQUAD_SIZE,
)
from touchline.operators.lineups import with_best_eleven
from touchline.operators.players import get_unique_players
from touchline.operators.schedule import matches_in, with_calendar
from touchline.operators.skew import (
    replicate_to_shards,
    assign_shards,
    compute_shard_counts,
    adaptive_skew_join,
    repartition_for_compute,
    repartition_and_group,
)
from touchline.operators.squads import get_latest_squads, filter_valid_squads
from touchline.operators.stats import (
    expand_to_gameweeks,
    select_stats,
    get_stat_lines_with_points,
)
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint, checkpoint_all

SQUADS_PER_SHARD = 2048

# Lookback window, in gameweeks, for a player's scoring rate.
RATE_WINDOW = 10

_TRANSFER_COLUMNS = ["transfer_out", "transfer_in", "bank"]
_STEPS_SCHEMA = pa.schema(
    {
        "season_id": pa.int64(),
        "manager_id": pa.int64(),
        "gameweek": pa.int32(),
        "step": pa.int32(),
        "held": pa.list_(pa.int64()),
        **dict.fromkeys(_TRANSFER_COLUMNS, pa.int64()),
    }
)


def transfer_plan(
    spark: SparkSession,
    source: Source,
    as_of: int = LAST_GAMEWEEK,
    allow_transfers: bool = True,
    shard_size: int = SQUADS_PER_SHARD,
) -> DataFrame:
    """Plan each manager's transfers for the five gameweeks after the season's latest played one.

    Each plan starts from the manager's latest squad in a played gameweek, regardless of its age.
    Gameweeks after `as_of` are treated as unplayed. Set `allow_transfers` to False for a
    no-transfer baseline.

    Expected points are a player's recent points per match times their team's match count: two in
    a double gameweek, zero in a blank. Each gameweek allows one same-position transfer, funded by
    the sale and earlier savings (`bank`). It is made only if it increases expected points over
    the remaining gameweeks. The plan is greedy, not optimal, and stops at the end of the season.

    Returns one row per manager and gameweek with the transfer, best starting eleven, captain,
    vice-captain and expected points.
    """
    landing = Landing.of(spark, source).where(col("gameweek") <= as_of, LIVE, PICKS)
    live, players = checkpoint_all(
        select_stats(landing.current(LIVE), ["total_points"]),
        get_unique_players(landing.current(BOOTSTRAP)),
    )
    latest_gameweeks = live.groupBy("season_id").agg(
        F.max("gameweek").alias("gameweek")
    )
    latest_squads = get_latest_squads(
        filter_valid_squads(landing.current(PICKS)), live
    ).drop("gameweek")
    latest_squads = adaptive_skew_join(latest_squads, latest_gameweeks, ["season_id"])
    squads = checkpoint(
        latest_squads.where((col("gameweek") < LAST_GAMEWEEK) & (size("held") > 0))
    )
    player_schedules = with_calendar(players, landing.current(FIXTURES))
    market = checkpoint(
        _project_player_points(
            repartition_for_compute(player_schedules, PLAYER_KEY), live, squads
        )
    )

    seasons_with_players = players.select("season_id").distinct()
    shard_counts = compute_shard_counts(squads, GAMEWEEK_KEY, shard_size).join(
        seasons_with_players, "season_id"
    )
    shard_key = [*GAMEWEEK_KEY, "shard"]

    def plan_shard(shard_squads: pa.Table, shard_players: pa.Table) -> pa.Table:
        return _plan_shard_transfers(shard_squads, shard_players, allow_transfers)

    steps = (
        repartition_and_group(
            assign_shards(squads, shard_counts, GAMEWEEK_KEY, "manager_id"), shard_key
        )
        .cogroup(
            replicate_to_shards(
                market.drop("matches"), shard_counts, GAMEWEEK_KEY
            ).groupBy(*shard_key)
        )
        .applyInArrow(plan_shard, from_arrow_schema(_STEPS_SCHEMA))
    )
    return _select_lineups(steps, market)


def _project_player_points(
    players: DataFrame, live: DataFrame, squads: DataFrame
) -> DataFrame:
    """Project each player's `matches` and `expected` points from every gameweek with a squad."""
    history_agg = collect_list(struct("gameweek", "points")).alias("record")
    points_history = (
        get_stat_lines_with_points(live).groupBy(*PLAYER_KEY).agg(history_agg)
    )
    gameweek = col("gameweek")
    recent_lines = F.filter(
        "record",
        lambda line: line["gameweek"].between(gameweek - RATE_WINDOW + 1, gameweek),
    )

    def sum_recent(value_fn: Callable[[Column], Column]) -> Column:
        return zero_if_null(
            aggregate(recent_lines, lit(0.0), lambda acc, line: acc + value_fn(line))
        )

    # Smooth the rate with one extra zero-point match so a single high score doesn't dominate.
    smoothed_matches = sum_recent(lambda line: matches_in(line["gameweek"])) + 1
    upcoming_gameweeks = ascending_sequence(
        gameweek + 1, least(gameweek + HORIZON, lit(LAST_GAMEWEEK))
    )
    return (
        expand_to_gameweeks(players.join(points_history, PLAYER_KEY, "left"), squads)
        .withColumn("rate", sum_recent(lambda line: line["points"]) / smoothed_matches)
        .withColumn("matches", transform(upcoming_gameweeks, matches_in))
        .withColumn("expected", transform("matches", lambda count: count * col("rate")))
        .select(
            *STAT_LINE_KEY, "position", "team_id", "now_cost", "matches", "expected"
        )
    )


def _plan_shard_transfers(
    squads: pa.Table, players: pa.Table, allow_transfers: bool
) -> pa.Table:
    """Plan transfers for one shard, returning one row per squad and `step`.

    Oversized squads are batched by size so they don't add padding to every other squad's arrays.
    """
    widths = np.maximum(pc.list_value_length(squads["held"]).to_numpy(), SQUAD_SIZE)
    batches = (squads.filter(widths == width) for width in np.unique(widths))
    steps = (
        step
        for batch in batches
        for step in _simulate_transfer_steps(batch, players, allow_transfers)
    )
    return pa.concat_tables([_STEPS_SCHEMA.empty_table(), *steps])


def _simulate_transfer_steps(
    squads: pa.Table, players: pa.Table, allow_transfers: bool
) -> Iterator[pa.Table]:
    held_ids = squads["held"].combine_chunks()
    market = Market.of(players, also_held=held_ids.flatten().to_numpy())
    player_indices = market.places_of(held_ids)
    bank = np.zeros(len(squads), np.int64)
    squad_indices = np.arange(len(squads))
    for step in range(market.expected.shape[1]):
        slot, replacement, has_gain = find_best_transfers(
            market, player_indices, bank, step
        )
        no_transfer = ~(has_gain & allow_transfers)
        sold = player_indices[squad_indices, slot]
        player_indices[squad_indices, slot] = bought = np.where(
            no_transfer, sold, replacement
        )
        bank = bank + market.cost[sold] - market.cost[bought]
        columns = {
            **{name: squads[name] for name in SQUAD_KEY},
            "step": np.full(len(squads), step),
            "held": market.ids_at(player_indices),
            "transfer_out": pa.array(market.ids[sold], mask=no_transfer),
            "transfer_in": pa.array(market.ids[bought], mask=no_transfer),
            "bank": bank,
        }
        yield pa.table(columns, _STEPS_SCHEMA)


def _select_lineups(steps: DataFrame, market: DataFrame) -> DataFrame:
    squad_players = adaptive_skew_join(
        steps.withColumn("id", explode("held")), market, STAT_LINE_KEY, "left"
    )
    step_columns = {name: get(name, col("step")) for name in ("matches", "expected")}
    step_key = [*SQUAD_KEY, "step"]
    is_starter = col("starts")
    matches = col("matches")
    captain_sort_key = when(is_starter, struct(negative("expected"), "id", "expected"))
    lineups = (
        with_best_eleven(squad_players.withColumns(step_columns), step_key, "expected")
        .groupBy(*step_key, *_TRANSFER_COLUMNS, "is_legal")
        .agg(
            sort_array(collect_list(captain_sort_key)).alias("eleven"),
            collect_list(when(~is_starter, col("id"))).alias("bench"),
            count_if(is_starter & (matches > 1)).alias("starters_with_double"),
            count_if(is_starter & (matches == 0)).alias("starters_with_blank"),
            metric_total(when(is_starter, col("expected"))).alias("points"),
        )
    )
    captain = get("eleven", 0)
    vice_captain = get("eleven", 1)
    return lineups.select(
        "season_id",
        "manager_id",
        (col("gameweek") + col("step") + 1).alias("gameweek"),
        *_TRANSFER_COLUMNS,
        captain["id"].alias("captain_id"),
        vice_captain["id"].alias("vice_captain_id"),
        format_ids("eleven.id").alias("starters"),
        format_ids("bench").alias("bench"),
        col("is_legal").alias("legal_formation"),
        "starters_with_double",
        "starters_with_blank",
        (col("points") + zero_if_null(captain["expected"])).alias("expected_points"),
    )
