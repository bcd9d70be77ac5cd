"""Quarantine invalid responses so that they can be inspected and never fail a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from touchline.operators.responses import (
    select_current_and_invalid,
    faulty_rows,
    response_order,
    usable,
)
from touchline.operators.skew import adaptive_skew_join
from touchline.operators.unions import union_by_name
from touchline.sources.feeds import FEEDS, Feed
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint_all
from touchline.storage.warehouse import Warehouse


def set_aside(validated: dict[Feed, DataFrame], warehouse: Warehouse) -> None:
    """Upsert invalid responses and their bodies into the quarantine table, avoiding duplicates."""
    raw_columns = ("fetched_at", "landed_at", "body")
    invalid = union_by_name(
        faulty_rows(df, feed, *raw_columns) for feed, df in validated.items()
    )
    warehouse.quarantine.replace(invalid, keys=invalid)


def quarantine_responses(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Validate all feeds, then quarantine and return the invalid responses.

    `recovered` indicates whether the same request has a later valid response.
    """

    def validate_feed(feed: Feed) -> DataFrame:
        responses = landing.decoded(feed).select(
            *landing.responses(feed).columns, "fault"
        )
        return select_current_and_invalid(responses, feed)

    validated = dict(
        zip(FEEDS, checkpoint_all(*map(validate_feed, FEEDS)), strict=True)
    )
    set_aside(validated, warehouse)
    return union_by_name(
        _with_recovered_flag(df, feed) for feed, df in validated.items()
    )


def _with_recovered_flag(validated: DataFrame, feed: Feed) -> DataFrame:
    valid_responses = usable(validated).select(
        *feed.request, response_order().alias("answer")
    )
    recovered = coalesce(col("answer") > response_order(), lit(False))
    joined = adaptive_skew_join(validated, valid_responses, feed.request, "left")
    return faulty_rows(joined.withColumn("recovered", recovered), feed, "recovered")


def response_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Return every response that would fail a run, with the reason and a `recovered` flag."""
    return quarantine_responses(Landing.of(spark, source), Warehouse.trial(spark))
