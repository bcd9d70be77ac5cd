"""Backfill selected gameweeks after data corrections or logic changes.

The snapshot keeps no history, so a backfilled gameweek shows each player in their current team.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from touchline.functions.gameweeks import gameweek_from_key
from touchline.game import GAMEWEEK_KEY
from touchline.plans.summary import rebuild_summary, read_stored_summary
from touchline.sources.landing import Landing, Source
from touchline.storage.warehouse import Warehouse

REJECTED_KEYS = "rejected_gameweek_keys"


def with_gameweek(requests: DataFrame) -> DataFrame:
    """Add `gameweek`, parsed from each request's `gameweek_key`; null if the key is invalid."""
    return requests.withColumn("gameweek", gameweek_from_key(col("gameweek_key")))


def get_requested_gameweeks(requests: DataFrame) -> DataFrame:
    """Return the distinct valid gameweeks in `requests`."""
    return with_gameweek(requests).select(*GAMEWEEK_KEY).dropna().distinct()


def run_backfill(landing: Landing, warehouse: Warehouse, requests: DataFrame) -> None:
    """Refresh the snapshot, then overwrite the requested gameweeks in a single write.

    Only the responses needed for those gameweeks are parsed.
    """
    rejected = (
        with_gameweek(requests).where(isnull("gameweek")).drop("gameweek").distinct()
    )
    warehouse.report(REJECTED_KEYS, rejected)
    rebuild_summary(landing.for_gameweeks(get_requested_gameweeks(requests)), warehouse)


def backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the pending backfill requests and return only the rows they would write."""
    landing = Landing.of(spark, source)
    warehouse = Warehouse.trial(spark)
    run_backfill(landing, warehouse, landing.table("backfill_requests"))
    return read_stored_summary(warehouse)
