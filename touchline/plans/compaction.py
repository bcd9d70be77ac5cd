"""Write a compacted copy of the feeds with one response per request, all that the summary needs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from touchline.functions.values import zero_if_null
from touchline.operators.responses import current, get_latest_responses
from touchline.operators.unions import union_by_name
from touchline.session import run_concurrently
from touchline.sources.feeds import FEEDS, Feed
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint, new_scratch_path


def compact(landing: Landing, target: str) -> DataFrame:
    """Write the four compacted tables to a new `target` directory and return reconciliation counts.

    An existing table is never overwritten, so a mistyped target can't destroy the input.
    """
    tasks = (partial(_compact_feed, landing, feed, target) for feed in FEEDS)
    return union_by_name(run_concurrently(landing.spark, *tasks))


def _compact_feed(landing: Landing, feed: Feed, target: str) -> DataFrame:
    """Compact one feed and return its reconciliation counts per season.

    Each body is parsed once, keeping only the validation result. The current responses are then
    copied without being parsed again.
    """
    validation_results = checkpoint(
        landing.decoded(feed)
        .groupBy(*feed.request, "fetch_id", "fetched_at", "fault")
        .agg(count("*").alias("copies"))
    )
    current_fetch_ids = current(validation_results, feed).select("fetch_id")
    path = f"{target}/{feed.table}.parquet"
    deduplicated = get_latest_responses(landing.responses(feed), ["fetch_id"])
    deduplicated.join(current_fetch_ids, "fetch_id", "semi").write.mode(
        "errorifexists"
    ).parquet(path)

    compacted = landing.spark.read.schema(feed.schema).parquet(path)
    output_counts = compacted.groupBy("season_id").agg(count("*").alias("kept"))
    input_counts = validation_results.groupBy("season_id").agg(
        F.sum("copies").alias("rows_in"),
        F.sum(col("copies") - 1).alias("repeats"),
        count("fault").alias("unusable"),
        count_if(isnull("fault")).alias("usable"),
    )
    return input_counts.join(output_counts, "season_id", "left").select(
        lit(feed.name).alias("feed"),
        "season_id",
        "rows_in",
        "repeats",
        "unusable",
        (col("usable") - zero_if_null("kept")).alias("superseded"),
        zero_if_null("kept").alias("kept"),
    )


def compact_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run compaction, counting duplicate, unusable, superseded and kept rows.

    Returns one row per feed and season.
    """
    return compact(
        Landing.of(spark, source), new_scratch_path(spark, "compact-landing")
    )
