"""Distributed suffix array construction by prefix doubling, with longest common prefixes (LCP).

A suffix's rank is the number of suffixes that sort before it, as in the Larsson-Sadakane algorithm.
Each iteration therefore only splits groups of equal rank, and a fully sorted segment keeps its
ranks and is excluded from later iterations. Identical suffixes share a rank, and are pre-aggregated
into counts before the shuffle.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    expr,
    floor,
    get,
    inline,
    lead,
    least,
    lit,
    shiftright,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from touchline.llm.running import with_exclusive_prefix_sums
from touchline.operators.skew import broadcast_if_small, adaptive_skew_join
from touchline.storage.scratch import checkpoint, materialize_as_parquet

# Limit each window partition to 2^16 consecutive ranks.
BAND_BITS = 16
_END_SENTINEL = -1


def rank_suffixes(symbols_df: DataFrame) -> DataFrame:
    """Rank the suffixes of `symbols_df(owner, place, symbol, length, stretch_length)`.

    A segment is a run of `stretch_length` consecutive positions (`place`) within an `owner`. The
    suffix at a position consists of the `length` symbols up to the end of its segment. Symbols are
    64-bit hashes. The result has each suffix's final `rank`, and a `ranks` array with its rank by
    the first 1, 2, 4, ... symbols.
    """
    counts_df = (
        symbols_df.groupBy("symbol")
        .count()
        .withColumn("band", shiftright("symbol", 52))
    )
    alphabet_df = with_exclusive_prefix_sums(
        counts_df, [], ["band"], "symbol", rank=col("count")
    )
    suffixes_df = adaptive_skew_join(
        symbols_df, alphabet_df.select("symbol", "rank"), ["symbol"]
    )
    suffixes_df = suffixes_df.drop("symbol").withColumn("ranks", array("rank"))

    finished_dfs = []
    for width in (2**step for step in count()):
        lead_rank = lead("rank", width).over(
            Window.partitionBy("owner").orderBy("place")
        )
        following_rank = when(col("length") > width, lead_rank).otherwise(_END_SENTINEL)
        suffixes_df = materialize_as_parquet(
            suffixes_df.withColumn("following", following_rank)
        )
        shifts_df = _compute_rank_shifts(suffixes_df.where(col("length") >= width))
        shifts_df, shift_count = _materialize_and_count(shifts_df, "shift")
        # Converged: if doubling the width splits no group, no further doubling will.
        if not shift_count:
            break
        finished_dfs.append(suffixes_df.where(col("stretch_length") < width))
        joined_df = adaptive_skew_join(
            suffixes_df.where(col("stretch_length") >= width),
            broadcast_if_small(shifts_df, shift_count),
            ["rank", "following"],
            "left",
        )
        suffixes_df = joined_df.withColumn(
            "rank", col("rank") + zeroifnull("shift")
        ).drop("shift")
        suffixes_df = suffixes_df.withColumn(
            "ranks", array_append("ranks", col("rank"))
        )
    result_df = reduce(DataFrame.unionByName, finished_dfs, suffixes_df)
    return result_df.select("owner", "place", "length", "rank", "ranks")


def deduplicate_suffixes(suffixes_df: DataFrame) -> DataFrame:
    """Return the suffix array with one row per distinct suffix.

    Each `rank` has the suffix's occurrence count (`copies`), first occurrence (`earliest`) and
    `length`, the rank of its first symbol (`initial`), and its LCP length with the previous row
    (`lcp`) and the next row (`next_lcp`).
    """
    distinct_df = checkpoint(
        suffixes_df.groupBy("rank", "length", col("ranks")[0].alias("initial")).agg(
            F.count("*").alias("copies"),
            F.min(struct("owner", "place")).alias("earliest"),
        )
    )
    previous_df = distinct_df.selectExpr(
        "rank + copies AS rank", "rank AS previous", "earliest AS other"
    )
    adjacent_df = distinct_df.where("rank > initial").join(previous_df, "rank")
    pairs_df = adjacent_df.select(
        "rank", "previous", array("earliest", "other").alias("cursors")
    )
    lcp_entries = array(
        struct("rank", "lcp", lit(0).alias("next_lcp")),
        struct(
            col("previous").alias("rank"), lit(0).alias("lcp"), expr("lcp AS next_lcp")
        ),
    )
    lcp_df = (
        _compute_lcp(pairs_df, suffixes_df).select(inline(lcp_entries)).groupBy("rank")
    )
    lcp_df = lcp_df.agg(F.max("lcp").alias("lcp"), F.max("next_lcp").alias("next_lcp"))
    return distinct_df.join(lcp_df, "rank", "left").fillna(0, ["lcp", "next_lcp"])


def _materialize_and_count(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the number of non-null values in `column`."""
    observation = Observation()
    return (
        materialize_as_parquet(df.observe(observation, F.count(column).alias("rows"))),
        observation.get["rows"],
    )


def _compute_rank_shifts(suffixes_df: DataFrame) -> DataFrame:
    """Return the rank increase (`shift`) of each `(rank, following)` pair whose rank changes."""
    pairs_df = suffixes_df.groupBy("rank", "following").count()
    pairs_df = pairs_df.withColumn("band", shiftright("following", BAND_BITS))
    shifts_df = with_exclusive_prefix_sums(
        pairs_df, ["rank"], ["band"], "following", shift=col("count")
    )
    return shifts_df.where("shift > 0").select("rank", "following", "shift")


def _compute_lcp(pairs_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Compute the `lcp` of the two suffixes at each pair's `cursors`.

    Both cursors advance by the longest prefix width at which their ranks match. That at least
    halves the remaining common prefix, so there are no more iterations than doubling steps, and few
    pairs need more than one.
    """
    pairs_df, active_count = _materialize_and_count(
        pairs_df.withColumn("lcp", lit(0)), "cursors"
    )
    result_df = pairs_df.limit(0)
    while active_count:
        cursors_df = pairs_df.select("rank", "previous", "lcp", inline("cursors"))
        joined_df = suffixes_df.select(
            "owner", "place", struct("*").alias("suffix")
        ).join(broadcast_if_small(cursors_df, 2 * active_count), ["owner", "place"])
        grouped_df = joined_df.groupBy("rank", "previous", "lcp").agg(
            collect_list("suffix").alias("both")
        )
        advanced_df = grouped_df.select(
            "rank", "previous", *_advance_cursors(col("both"))
        )
        pairs_df, active_count = _materialize_and_count(advanced_df, "cursors")
        result_df = result_df.unionByName(pairs_df.where("cursors IS NULL"))
    return result_df.drop("cursors")


def _advance_cursors(suffix_pair: Column) -> list[Column]:
    """Return the updated `lcp` and the next `cursors`, which are null once the comparison ends."""
    left, right = suffix_pair[0], suffix_pair[1]
    matching_levels = size(
        F.filter(left["ranks"], lambda rank, level: rank == get(right["ranks"], level))
    )
    step_size = when(left["rank"] == right["rank"], left["length"])
    step_size = step_size.otherwise(floor(F.pow(lit(2), matching_levels - 1))).cast(
        "int"
    )
    next_cursors = transform(
        suffix_pair,
        lambda suffix: struct(
            suffix["owner"].alias("owner"), (suffix["place"] + step_size).alias("place")
        ),
    )
    should_continue = (step_size > 0) & (
        step_size < least(left["length"], right["length"])
    )
    return [
        (col("lcp") + step_size).alias("lcp"),
        when(should_continue, next_cursors).alias("cursors"),
    ]
