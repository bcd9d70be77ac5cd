"""Views of persisted job output, each produced in an isolated trial warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    count,
    map_entries,
    sort_array,
    transform,
)

from touchline.game import GAMEWEEK_KEY
from touchline.plans.publish import publish
from touchline.plans.snapshot import player_info
from touchline.plans.summary import gameweek_summary, rebuild_summary
from touchline.sources.landing import Landing, Source
from touchline.storage.warehouse import Warehouse


def write_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Run the snapshot job and return the stored row count per season."""
    return (
        player_info(spark, source)
        .groupBy("season_id")
        .agg(count("*").alias("stored_rows"))
    )


def read_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored snapshots of the configured seasons, with each season's title."""
    landing = Landing.of(spark, source)
    titles = landing.table("seasons").select("season_id", "title")
    return player_info(spark, landing).join(titles, "season_id")


def write_gameweeks(spark: SparkSession, source: Source) -> DataFrame:
    """Run the summary job and return the stored row count per gameweek."""
    summary = gameweek_summary(spark, source)
    return summary.groupBy(*GAMEWEEK_KEY).agg(count("*").alias("stored_rows"))


def read_stored_gameweeks(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the summary and read all gameweeks, with `other_stats` serialized as a string."""
    warehouse = Warehouse.trial(spark)
    rebuild_summary(Landing.of(spark, source), warehouse)
    return _serialize_other_stats(warehouse.summary.read())


def read_published_table(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the season table and read it by name, with `other_stats` serialized as a string."""
    warehouse = Warehouse.trial(spark)
    rebuild_summary(Landing.of(spark, source), warehouse)
    publish(warehouse)
    published = spark.table(warehouse.season_table)
    return _serialize_other_stats(published.select(*warehouse.summary.columns))


def _serialize_other_stats(summary: DataFrame) -> DataFrame:
    entries = sort_array(map_entries("other_stats"))
    pairs = transform(entries, lambda stat: concat_ws("=", stat["key"], stat["value"]))
    return summary.withColumn("other_stats", array_join(pairs, ","))
