"""Squad scores after substitutes and vice-captains replace players who did not play.

Each substitution depends on the previous ones, so a squad stays in one row and its picks are
processed in order with an array aggregate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from touchline.functions.arrays import lookup
from touchline.functions.values import lookup_by_position, zero_if_null
from touchline.game import MIN_STARTERS, KEEPER, POSITIONS, SQUAD_KEY
from touchline.operators.scoring import join_live_stats
from touchline.operators.squads import filter_valid_squads
from touchline.sources.feeds import BOOTSTRAP, LIVE, PICKS
from touchline.sources.landing import Landing, Source

_LINEUP_TYPE = (
    "struct<multipliers: array<int>, ids_in: array<bigint>, ids_out: array<bigint>>"
)


def automatic_substitutions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each squad's score before and after automatic substitutions.

    First, the vice-captain takes an absent captain's multiplier. Then each bench player who played,
    in slot order, replaces the first absent starter that the formation rules allow. `ids_in` and
    `ids_out` list those substitutions in order.
    """
    landing = Landing.of(spark, source)
    rosters = landing.current(BOOTSTRAP).selectExpr(
        "season_id",
        "elements.id AS roster_ids",
        "elements.element_type AS roster_positions",
    )
    live = landing.current(LIVE).join(rosters, "season_id", "left")
    squads = join_live_stats(filter_valid_squads(landing.current(PICKS)), live)
    # Wrap the picks expression in a generator (explode) so Spark doesn't recompute it on every use.
    squads = squads.select(
        *SQUAD_KEY, explode(array(_picks_in_slot_order())).alias("picks")
    )

    picks = col("picks")
    submitted_multipliers = col("picks.multiplier")
    captain_index, vice_index = (
        _first_true_index(picks[role]) for role in ("captains", "deputises")
    )
    appeared = picks["appeared"]
    vice_promoted = coalesce(
        ~get(appeared, captain_index) & get(appeared, vice_index), lit(False)
    )
    initial_multipliers = when(
        vice_promoted, _swap_elements(submitted_multipliers, captain_index, vice_index)
    ).otherwise(submitted_multipliers)
    lineup = aggregate(
        sequence(lit(0), size(picks) - 1),
        struct(initial_multipliers, array(), array()).cast(_LINEUP_TYPE),
        lambda acc, index: _apply_substitution(picks, acc, index),
    )
    return squads.withColumn("line_up", lineup).select(
        *SQUAD_KEY,
        _score(picks, submitted_multipliers).alias("score"),
        _score(picks, col("line_up.multipliers")).alias("final_score"),
        vice_promoted.alias("vice_promoted"),
        "line_up.ids_in",
        "line_up.ids_out",
    )


def _picks_in_slot_order() -> Column:
    def build_pick_struct(player_id: Column, seq: Column) -> Column:
        slot = get("my_team_position_list", seq)
        multiplier = get("multiplier_list", seq)
        position = lookup("roster_ids", "roster_positions", player_id)
        return struct(
            slot.isNull().alias("without_slot"),
            slot.alias("slot"),
            seq.alias("seq"),
            player_id.alias("id"),
            multiplier.alias("multiplier"),
            (get("is_captain_list", seq) * multiplier > 0).alias("captains"),
            (get("is_vice_captain_list", seq) * multiplier > 0).alias("deputises"),
            when(position.isin(*POSITIONS), position).alias("position"),
            (zero_if_null(lookup("live_id_list", "minutes_list", player_id)) > 0).alias(
                "appeared"
            ),
            zero_if_null(lookup("live_id_list", "total_points_list", player_id)).alias(
                "points"
            ),
        )

    return sort_array(transform("id_list", build_pick_struct))


def _apply_substitution(picks: Column, lineup: Column, place: Column) -> Column:
    """Return the lineup with the pick at index `place` substituted in, if eligible."""
    multipliers = lineup["multipliers"]
    substitute = picks[place]

    def is_replaceable(pick: Column, index: Column) -> Column:
        position = pick["position"]
        position_starters = F.filter(
            multipliers, lambda m, i: (m > 0) & (picks[i]["position"] == position)
        )
        both_outfield = (position != KEEPER) & (substitute["position"] != KEEPER)
        can_change_formation = both_outfield & (
            size(position_starters) > lookup_by_position(MIN_STARTERS, position)
        )
        is_absent_starter = (multipliers[index] > 0) & ~pick["appeared"]
        return is_absent_starter & (
            (position == substitute["position"]) | can_change_formation
        )

    def replace_starter(starter_index: Column) -> Column:
        ids_in = array_append(lineup["ids_in"], substitute["id"])
        ids_out = array_append(lineup["ids_out"], picks[starter_index]["id"])
        updated_lineup = struct(
            _swap_elements(multipliers, place, starter_index), ids_in, ids_out
        ).cast(_LINEUP_TYPE)
        return when(starter_index >= 0, updated_lineup).otherwise(lineup)

    next_lineup = transform(
        array(_first_true_index(transform(picks, is_replaceable))), replace_starter
    )[0]
    return when(
        (multipliers[place] == 0) & substitute["appeared"], next_lineup
    ).otherwise(lineup)


def _first_true_index(flags: Column) -> Column:
    """Return the zero-based index of the first true flag, or -1 if there is none."""
    return (array_position(flags, True) - 1).cast("int")


def _swap_elements(values: Column, index_a: Column, index_b: Column) -> Column:
    def get_swapped_value(value: Column, index: Column) -> Column:
        return (
            when(index == index_a, values[index_b])
            .when(index == index_b, values[index_a])
            .otherwise(value)
        )

    return transform(values, get_swapped_value)


def _score(picks: Column, multipliers: Column) -> Column:
    weighted_points = zip_with(
        picks["points"],
        multipliers,
        lambda points, multiplier: points * zero_if_null(multiplier),
    )
    return aggregate(weighted_points, lit(0).cast("bigint"), lambda acc, x: acc + x)
