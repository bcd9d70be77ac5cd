"""Schema evolution: expose statistics outside the declared schema without a code change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_filter

from touchline.game import STAT_LINE_KEY, STATS
from touchline.operators.stat_columns import (
    RESERVED_KEYS,
    profile_stat_keys,
    collect_stat_types,
    with_stat_columns,
)
from touchline.operators.stats import get_stat_lines
from touchline.plans.intake import ingest_feeds
from touchline.sources.feeds import OPEN_LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.pointer import Snapshot
from touchline.storage.scratch import checkpoint
from touchline.storage.warehouse import Warehouse

CLASHING_KEYS = "clashing_stat_keys"


def store_open_lines(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stat lines with a column per discovered key, and read them back.

    A column is null both for a missing key and for a null value; the `other_stats` map
    distinguishes the two. Keys that collide with reserved column names are reported and excluded.
    """
    (live,) = ingest_feeds(landing, warehouse, OPEN_LIVE)
    key_profile = checkpoint(profile_stat_keys(get_stat_lines(live, ["other_stats"])))
    warehouse.report(
        CLASHING_KEYS, key_profile.where(col("stat_key").isin(*RESERVED_KEYS))
    )

    allowed_stats = map_filter("other_stats", lambda key, _: ~key.isin(*RESERVED_KEYS))
    lines = with_stat_columns(
        get_stat_lines(live, [*STATS, "other_stats"]), collect_stat_types(key_profile)
    )
    snapshot = Snapshot(warehouse.spark, f"{warehouse.root}/open_stat_lines")
    snapshot.write(lines.withColumn("other_stats", allowed_stats))
    return snapshot.read()


def open_stat_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per stat line and undeclared statistic, with the value as a string."""
    stored = store_open_lines(Landing.of(spark, source), Warehouse.trial(spark))
    return stored.select(
        *STAT_LINE_KEY, explode("other_stats").alias("stat_key", "stat_value")
    )
