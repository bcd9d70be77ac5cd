"""Daily health metrics for the four feeds: volume, malformed JSON and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.documents import is_json
from touchline.functions.values import to_utc_date
from touchline.operators.unions import union_by_name
from touchline.sources.feeds import FEEDS, Feed
from touchline.storage.pointer import Snapshot
from touchline.storage.tables import create_empty_df
from touchline.storage.warehouse import Warehouse
from touchline.streaming.inbox import StreamSource, get_checkpoint_location

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_SCHEMA = (
    "feed string, fetch_day date, responses bigint, not_json bigint, late bigint, "
    "last_landed_at timestamp"
)


def read_stored_health(warehouse: Warehouse) -> DataFrame:
    """Read the current response counts per feed and UTC fetch date."""
    snapshot = _get_health_snapshot(warehouse)
    return (
        snapshot.read()
        if snapshot.exists()
        else create_empty_df(warehouse.spark, _SCHEMA)
    )


def follow_health(inbox: StreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that counts deduplicated responses by fetch date, however late they arrive.

    State is stored on disk and holds one key per response, without the body. The output has only
    four rows per day, so each micro-batch writes a complete new snapshot.
    """
    daily_counts_df = (
        union_by_name(_read_deliveries(inbox, feed) for feed in FEEDS)
        .dropDuplicates(["feed", "fetch_id"])
        .groupBy("feed", "fetch_day")
        .agg(
            count("*").alias("responses"),
            count_if("not_json").alias("not_json"),
            count_if("late").alias("late"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _get_health_snapshot(warehouse).write(batch_df)

    return inbox.follow(
        daily_counts_df,
        process_batch,
        get_checkpoint_location(warehouse, "health"),
        "complete",
    )


def _read_deliveries(inbox: StreamSource, feed: Feed) -> DataFrame:
    return inbox.responses(feed).select(
        lit(feed.name).alias("feed"),
        "fetch_id",
        "landed_at",
        to_utc_date("fetched_at").alias("fetch_day"),
        (~is_json(col("body"))).alias("not_json"),
        expr(f"landed_at > fetched_at + {LATENESS_THRESHOLD}").alias("late"),
    )


def _get_health_snapshot(warehouse: Warehouse) -> Snapshot:
    return Snapshot(warehouse.spark, f"{warehouse.root}/feed_health")
