"""Feed ingestion, the first step of a job: parse each response once and report invalid ones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from touchline.operators.responses import (
    select_current_and_invalid,
    faulty_rows,
    get_latest_responses,
    usable,
)
from touchline.operators.squads import explode_valid_picks
from touchline.operators.stats import get_stat_lines
from touchline.operators.unions import union_by_name
from touchline.session import run_concurrently
from touchline.sources.columnar import decode_in_batches
from touchline.sources.feeds import LIVE, PICKS, Feed
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint
from touchline.storage.warehouse import Warehouse

REJECTED_RESPONSES = "rejected_responses"


def validate_feeds(
    landing: Landing, *feeds: Feed, unused: Sequence[str] = ()
) -> tuple[list[DataFrame], DataFrame]:
    """Return each feed's current responses and the union of all invalid responses.

    Results are checkpointed without the `unused` columns to avoid reparsing downstream.
    """

    def validate_feed(feed: Feed) -> DataFrame:
        decoded = decode_in_batches(feed, landing.responses(feed), unused)
        return checkpoint(select_current_and_invalid(decoded, feed))

    validated = run_concurrently(
        landing.spark, *(partial(validate_feed, feed) for feed in feeds)
    )
    return list(map(usable, validated)), union_by_name(
        map(faulty_rows, validated, feeds)
    )


def validate_mixed_feeds(
    decoded: DataFrame, *feeds: Feed
) -> tuple[list[DataFrame], DataFrame]:
    """Like `validate_feeds`, but in a single pass over decoded responses with a `feed` column."""
    request_columns = dict.fromkeys(column for feed in feeds for column in feed.request)
    invalid_fetch_id = when(isnotnull("fault"), col("fetch_id"))
    latest = checkpoint(
        get_latest_responses(decoded, [*request_columns, "feed", invalid_fetch_id])
    )
    validated = [latest.where(col("feed") == feed.name).drop("feed") for feed in feeds]
    return list(map(usable, validated)), union_by_name(
        map(faulty_rows, validated, feeds)
    )


def ingest_feeds(
    landing: Landing, warehouse: Warehouse, *feeds: Feed
) -> list[DataFrame]:
    """Validate the feeds, report invalid responses, and return each feed's current responses."""
    current, invalid = validate_feeds(landing, *feeds)
    warehouse.report(REJECTED_RESPONSES, invalid)
    return current


def stat_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return typed stats per player and gameweek, the base table for all analysis."""
    (live,) = ingest_feeds(Landing.of(spark, source), Warehouse.trial(spark), LIVE)
    return get_stat_lines(live)


def squad_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Return every manager's picks as a flat table. Malformed squads are dropped entirely."""
    (picks,) = ingest_feeds(Landing.of(spark, source), Warehouse.trial(spark), PICKS)
    return explode_valid_picks(picks)
