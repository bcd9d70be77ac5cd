"""Rank rows within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from touchline.operators.skew import adaptive_skew_join
from touchline.storage.scratch import checkpoint


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows of each group, with their one-based row number in `place`.

    Spark also applies the limit before the shuffle, so skewed groups are reduced on the map side.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(col("place") <= n)


def build_rank_histogram(
    df: DataFrame, group_cols: Sequence[str], points_col: str
) -> DataFrame:
    """Compute rank statistics for each group and distinct value of `points_col`.

    `tied` and `ahead` count rows with equal and higher points, `field` is the group size and `best`
    its maximum. The windows run over a histogram, which grows with the range of points rather than
    the group size.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc(points_col))
    histogram = df.groupBy(*group_cols, points_col).agg(count("*").alias("tied"))
    return histogram.select(
        *group_cols,
        points_col,
        "tied",
        (F.sum("tied").over(cumulative_window) - col("tied")).alias("ahead"),
        F.sum("tied").over(group_window).alias("field"),
        F.max(points_col).over(group_window).alias("best"),
    )


def with_rank_stats(
    df: DataFrame, group_cols: Sequence[str], points_col: str
) -> DataFrame:
    """Add the `build_rank_histogram` columns to every row, without sorting a group in one task."""
    df = checkpoint(df)
    return adaptive_skew_join(
        df,
        build_rank_histogram(df, group_cols, points_col),
        [*group_cols, points_col],
        "left",
    )
