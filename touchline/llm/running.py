"""Distributed prefix sums over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: Sequence[str],
    order: str,
    **exprs: Column
) -> DataFrame:
    """Add a column for each entry in `exprs`, holding its sum over the group's preceding rows.

    Each of `bucket_cols` must be non-decreasing in `order` and partition the group more finely than
    the previous one. Buckets are summed independently, and only their totals are combined.
    Group and bucket columns must not be null.
    """
    keys = [*group_cols, *bucket_cols]
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: zeroifnull(F.sum(expr).over(window)) for name, expr in exprs.items()
    }
    if not bucket_cols:
        return df.withColumns(local_sums)

    totals_df = df.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    totals_df = with_exclusive_prefix_sums(
        totals_df,
        group_cols,
        bucket_cols[:-1],
        bucket_cols[-1],
        **{n: col(n) for n in exprs}
    )
    return (
        df.withColumns(local_sums)
        .join(totals_df.select(*keys, struct(*exprs).alias("carried")), keys)
        .withColumns({name: col(name) + col("carried")[name] for name in exprs})
        .drop("carried")
    )
