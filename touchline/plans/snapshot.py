"""The player snapshot: each season's current players, overwritten on every run."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.players import build_player_dimension
from touchline.plans.intake import ingest_feeds
from touchline.sources.feeds import BOOTSTRAP
from touchline.sources.landing import Landing, Source
from touchline.storage.warehouse import Warehouse


def store_players(bootstrap: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the snapshot of each season in `bootstrap`, leaving other seasons unchanged."""
    warehouse.player_info.replace(build_player_dimension(bootstrap), keys=bootstrap)


def refresh_players(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Rebuild the snapshot of each season with a valid bootstrap response; return the responses."""
    (bootstrap,) = ingest_feeds(landing, warehouse, BOOTSTRAP)
    store_players(bootstrap, warehouse)
    return bootstrap


def player_info(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's players with their team names, read back from the stored snapshot."""
    warehouse = Warehouse.trial(spark)
    refresh_players(Landing.of(spark, source), warehouse)
    return warehouse.player_info.read()
