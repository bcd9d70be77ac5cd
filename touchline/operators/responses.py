"""Select and deduplicate the responses to each request.

Responses are ordered by `fetched_at`, then `fetch_id`, regardless of ingestion time. A request's
*current* response is its latest valid one, so a failed refetch never replaces a valid response.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from touchline.operators.ranking import top_n_per_group
from touchline.sources.feeds import UNPLAYED, Feed


def response_order() -> Column:
    """Return a sort key that orders responses from earliest to latest."""
    return struct("fetched_at", "fetch_id")


def get_latest_responses(
    responses: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest response in each group. Each task shuffles at most one row per group."""
    latest_first = [desc("fetched_at"), desc("fetch_id")]
    return top_n_per_group(responses, group_cols, latest_first, 1).drop("place")


def usable(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded responses, those with a null `fault`."""
    return decoded.where(isnull("fault")).drop("fault")


def current(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid response for each request that has one."""
    return get_latest_responses(usable(decoded), feed.request)


def select_current_and_invalid(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return current responses and deduplicated invalid ones. Only the latter keep their `body`."""
    is_invalid = isnotnull("fault")
    projected = decoded.drop("document")
    if "body" in projected.columns:
        projected = projected.withColumn("body", when(is_invalid, col("body")))
    return get_latest_responses(
        projected, [*feed.request, when(is_invalid, col("fetch_id"))]
    )


def faulty_rows(responses: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the decoded responses that failed, labelled with their feed, request and `reason`.

    The empty response for an unplayed gameweek is unusable, but does not count as a failure.
    """
    feed_col, *request_cols = feed.request_labels()
    failed = responses.where(col("fault") != UNPLAYED)
    return failed.select(
        feed_col, "fetch_id", *request_cols, col("fault").alias("reason"), *columns
    )


def build_request_log(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Summarize each request: `attempts`, `last_attempt`, `last_fault` and `answered`.

    `answered` is true if any attempt returned a valid response.
    """
    responses = decoded.select(
        *feed.request, "fetch_id", "fetched_at", "fault"
    ).distinct()
    return responses.groupBy(*feed.request).agg(
        count("*").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        max_by("fault", response_order()).alias("last_fault"),
        bool_or(isnull("fault")).alias("answered"),
    )
