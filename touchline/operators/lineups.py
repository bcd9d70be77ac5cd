"""Select a starting eleven."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, row_number

from touchline.functions.values import lookup_by_position
from touchline.game import MIN_STARTERS, MAX_STARTERS, STARTERS


def with_best_eleven(
    candidates: DataFrame, group_cols: Sequence[str], points_col: str
) -> DataFrame:
    """Add `starts` for each group's best eleven, and `is_legal` for whether its formation is valid.

    Each position's minimum is filled with its best players, and the remaining slots go to the best
    of the rest, up to each position's maximum. Valid lineups form a matroid, so this greedy
    selection is optimal. Ties go to the lower id. Groups are squads or shortlists, so are small.
    """
    group_window = Window.partitionBy(*group_cols)
    order_cols = [desc(points_col), "id"]
    position_rank = row_number().over(
        Window.partitionBy(*group_cols, "position").orderBy(*order_cols)
    )
    is_required = col("depth") <= lookup_by_position(MIN_STARTERS)
    is_eligible = coalesce(col("depth") <= lookup_by_position(MAX_STARTERS), lit(False))
    rank = row_number().over(
        group_window.orderBy(is_required.desc(), is_eligible.desc(), *order_cols)
    )
    is_valid = (
        count_if(is_required).over(group_window) == sum(MIN_STARTERS.values())
    ) & (count_if(is_eligible).over(group_window) >= STARTERS)
    return (
        candidates.repartition(*group_cols)
        .withColumn("depth", position_rank)
        .withColumns({"starts": is_eligible & (rank <= STARTERS), "is_legal": is_valid})
        .drop("depth")
    )
