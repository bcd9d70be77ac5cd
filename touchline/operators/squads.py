"""Squad and pick transformations on packed picks responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    count_if,
    desc,
    explode,
    lag,
    when,
)

from touchline.functions.arrays import distinct_ids, ids_where_positive
from touchline.functions.values import total
from touchline.game import (
    GAMEWEEK_KEY,
    STAT_LINE_KEY,
    MANAGER_KEY,
    SQUAD_KEY,
    SQUAD_SIZE,
)
from touchline.operators.entries import get_array_columns, explode_entries
from touchline.operators.ranking import top_n_per_group
from touchline.operators.skew import adaptive_skew_join, repartition_for_compute
from touchline.sources.feeds import SQUAD_OK

# Pick columns that describe a player's role in the squad.
ROLE_COLUMNS = ["my_team_position", "multiplier", "is_captain", "is_vice_captain"]


def with_holdings(picks: DataFrame) -> DataFrame:
    """Add `held` and `captained` arrays of distinct ids; null if there is no valid squad."""
    is_valid_squad = col("verdict") == SQUAD_OK
    return picks.withColumns(
        {
            "held": when(is_valid_squad, distinct_ids("id_list")),
            "captained": when(
                is_valid_squad, ids_where_positive("id_list", "is_captain_list")
            ),
        }
    )


def filter_valid_squads(picks: DataFrame) -> DataFrame:
    """Keep the responses that contain a valid squad and add their holdings."""
    return with_holdings(picks.where(col("verdict") == SQUAD_OK))


def explode_picks(
    squads: DataFrame, roles: Sequence[str] = ROLE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode squads into one row per pick, including null and duplicate ids."""
    return explode_entries(squads, [*SQUAD_KEY, *keep], get_array_columns("id", *roles))


def explode_valid_picks(picks: DataFrame, *keep: str) -> DataFrame:
    """Explode the responses that contain a valid squad into one row per pick."""
    entries = explode_picks(filter_valid_squads(picks), keep=keep)
    return entries.select(*SQUAD_KEY, "seq", "id", *ROLE_COLUMNS, *keep)


def with_previous_squad(squads: DataFrame, *columns: str) -> DataFrame:
    """Add `previous_<column>` from the manager's previous squad in the same season.

    Each window partition has at most 38 squads, regardless of the manager's response count.
    """
    window = Window.partitionBy(*MANAGER_KEY).orderBy("gameweek")
    return squads.withColumns(
        {f"previous_{name}": lag(name).over(window) for name in columns}
    )


def derive_transfers(squads: DataFrame) -> DataFrame:
    """Return one row per player transferred `in` or `out` between consecutive squads."""
    transferred_ids = concat(
        array_except("held", "previous_held"), array_except("previous_held", "held")
    )
    direction = when(array_contains("held", col("id")), "in").otherwise("out")
    return (
        with_previous_squad(squads, "gameweek", "held")
        .withColumn("id", explode(transferred_ids))
        .select(*SQUAD_KEY, "id", direction.alias("direction"), "previous_gameweek")
    )


def count_owners(squads: DataFrame, max_squads: int = 0) -> DataFrame:
    """Compute ownership counts per gameweek and owned player, plus the gameweek's total `squads`.

    A squad counts once in `owners`, `starters` and `captains`; `multipliers` sums all its picks.
    Picks without a player produce a row with a null id and no owners. `max_squads` is an upper
    bound on the squad count, used to limit the aggregation state per task.
    """
    squads = repartition_for_compute(squads, SQUAD_KEY, SQUAD_SIZE * max_squads)
    squads_with_starters = squads.withColumn(
        "started", ids_where_positive("id_list", "multiplier_list")
    )
    picks = explode_picks(
        squads_with_starters, ["multiplier"], ["started", "captained"]
    )
    is_first = col("is_first")
    # Count each squad at its first pick to avoid a second pass over the squads.
    counts = picks.groupBy(*STAT_LINE_KEY).agg(
        count_if(col("seq") == 0).alias("opens"),
        count_if(is_first).alias("owners"),
        count_if(is_first & array_contains("started", col("id"))).alias("starters"),
        count_if(is_first & array_contains("captained", col("id"))).alias("captains"),
        total("multiplier").alias("multipliers"),
    )
    squad_count = F.sum("opens").over(Window.partitionBy(*GAMEWEEK_KEY))
    return counts.withColumn("squads", squad_count).drop("opens")


def get_latest_squads(squads: DataFrame, live: DataFrame) -> DataFrame:
    """Return each manager's holdings for the latest played gameweek in which they have a squad."""
    played_squads = adaptive_skew_join(
        squads, live.select(*GAMEWEEK_KEY), GAMEWEEK_KEY, "semi"
    )
    return top_n_per_group(played_squads, MANAGER_KEY, [desc("gameweek")], 1).select(
        *SQUAD_KEY, "held"
    )
