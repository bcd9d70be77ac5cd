"""Deduplicate repeated runs of lines using a suffix array over line ids.

A line id is the line's 64-bit hash. A unique line can't be part of a repeat, so it ends a candidate
run, and only runs of recurring lines are sorted. Suffixes that share their first `min_lines` lines
form an interval of the suffix array, delimited by the longest common prefix (LCP) values. In each
interval the earliest suffix is the first occurrence and all others start a duplicate; consecutive
duplicates are merged into maximal repeated runs. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from touchline.llm.corpus import WHITESPACE, let, select_texts
from touchline.llm.running import with_exclusive_prefix_sums
from touchline.llm.suffix_array import BAND_BITS, deduplicate_suffixes, rank_suffixes
from touchline.operators.skew import adaptive_skew_join
from touchline.storage.scratch import checkpoint

_MAX_ID_SENTINEL = 2**63 - 1


def remove_repeated_line_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove repeated runs of at least `min_lines` lines, keeping the first occurrence.

    Occurrences are ordered by document id, then by position. Lines are trimmed before comparison.
    Blank lines are ignored when matching and are removed only when inside a removed run.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_removed`, the
    half-open `removed` intervals of line numbers, and `longest_repeat`, the length of the
    document's longest run that also occurs elsewhere (0 if shorter than `min_lines`).

    Null text is returned as an empty string and counts as one blank line. Duplicate rows count once
    and get the same result. Null ids sort last, and ties on id are broken by the text hash.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    doc_key = struct(
        coalesce("doc_id", lit(_MAX_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("version"),
    )
    texts = select_texts(docs).withColumn("owner", doc_key)
    suffixes = rank_suffixes(checkpoint(_find_candidate_runs(texts, min_lines)))
    repeats = adaptive_skew_join(
        suffixes, _find_repeats(deduplicate_suffixes(suffixes), min_lines), ["rank"]
    )
    duplicate_start = when(struct("owner", "place") != col("original"), col("place"))
    repeats_by_doc = repeats.groupBy("owner").agg(
        sort_array(collect_list(duplicate_start)).alias("starts"),
        F.max("longest").alias("longest"),
    )
    return _remove_lines(texts.join(repeats_by_doc, "owner", "left"), min_lines)


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def _find_candidate_runs(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return the non-blank lines that belong to a run of at least `min_lines` recurring lines."""
    non_blank_lines = F.filter(
        transform(split("text", "\n"), _trim_line), lambda line: line != ""
    )
    line_ids = transform(non_blank_lines, lambda line: xxhash64(line))
    lines = checkpoint(
        texts.select("owner", posexplode(line_ids).alias("place", "symbol"))
    )
    recurring = lines.groupBy("symbol").count().where("count > 1").select("symbol")

    doc_window = Window.partitionBy("owner").orderBy("place")
    run_window = Window.partitionBy("owner", "skipped")
    return (
        adaptive_skew_join(lines, recurring, ["symbol"])
        .distinct()
        .withColumn("skipped", col("place") - row_number().over(doc_window))
        .withColumn("length", F.max("place").over(run_window) - col("place") + 1)
        .withColumn("stretch_length", count("*").over(run_window))
        .where(col("stretch_length") >= min_lines)
        .drop("skipped")
    )


def _find_repeats(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return the `longest` repeat and first occurrence (`original`) for each repeating `rank`."""
    longest = when(col("copies") > 1, col("length")).otherwise(
        greatest("lcp", "next_lcp")
    )
    suffixes = suffixes.withColumn("longest", longest).where(
        col("longest") >= min_lines
    )
    suffixes = suffixes.withColumn("band", shiftright("rank", BAND_BITS))
    is_interval_end = (col("next_lcp") < min_lines).cast("int")
    suffixes = checkpoint(
        with_exclusive_prefix_sums(
            suffixes, ["initial"], ["band"], "rank", interval=is_interval_end
        )
    )
    first_occurrences = suffixes.groupBy("initial", "interval").agg(
        F.min("earliest").alias("original")
    )
    joined = adaptive_skew_join(suffixes, first_occurrences, ["initial", "interval"])
    return joined.select("rank", "longest", "original")


def _remove_lines(texts: DataFrame, min_lines: int) -> DataFrame:
    lines, removed = col("lines"), col("removed")
    runs = when(
        size("starts") > 0, _merge_line_intervals(lines, col("starts"), min_lines)
    )
    retained_slices = zip_with(
        array_prepend(removed["end"], 0),
        array_append(removed["start"], size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    n_removed = aggregate(
        removed, lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return (
        texts.withColumn("lines", split("text", "\n"))
        .withColumn("removed", runs.otherwise(array()))
        .select(
            "doc_id",
            array_join(flatten(retained_slices), "\n").alias("text"),
            size(lines).cast("long").alias("n_lines"),
            n_removed.cast("long").alias("n_removed"),
            "removed",
            zeroifnull("longest").cast("long").alias("longest_repeat"),
        )
    )


def _merge_line_intervals(lines: Column, starts: Column, min_lines: int) -> Column:
    """Merge the duplicate runs at `starts` into maximal intervals of line numbers."""

    def is_boundary(position: Column, neighbor: Column) -> Column:
        return neighbor.isNull() | (F.abs(position - neighbor) > min_lines)

    first_starts = F.filter(
        starts, lambda position, i: is_boundary(position, get(starts, i - 1))
    )
    last_starts = F.filter(
        starts, lambda position, i: is_boundary(position, get(starts, i + 1))
    )
    non_blank_indices = array_compact(
        transform(lines, lambda line, i: when(_trim_line(line) != "", i))
    )
    return let(
        non_blank_indices,
        lambda line_numbers: zip_with(
            first_starts,
            last_starts,
            lambda first, last: struct(
                line_numbers[first].alias("start"),
                (line_numbers[last + min_lines - 1] + 1).alias("end"),
            ),
        ),
    )
