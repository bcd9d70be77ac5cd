"""Publish the season table that SQL users query. It holds all seasons, identified by `season_id`."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.summary import rebuild_summary
from touchline.sources.landing import Landing, Source
from touchline.storage.drift import read_with_schema_drift
from touchline.storage.pointer import Pointer
from touchline.storage.scratch import checkpoint
from touchline.storage.warehouse import SUMMARY_SCHEMA, Warehouse

GAMEWEEK_TOTALS_SQL = """
    SELECT season_id,
           gameweek,
           count(*) AS row_count,
           count(DISTINCT id) AS players,
           count(is_captain) AS picked_rows,
           count(team_to_play_1) AS rows_with_next_match,
           coalesce(sum(total_points), 0) AS total_points,
           coalesce(sum(expected_goals), 0) AS expected_goals
    FROM {season_table}
    GROUP BY season_id, gameweek
"""


def publish(warehouse: Warehouse) -> None:
    """Reload the season table from all stored gameweeks. Blocks until loaded; raises on failure."""
    version = warehouse.summary.version()
    warehouse.published.replace_all(
        warehouse.summary.read(), warehouse.summary.is_arranged()
    )
    warehouse.published.note_store_version(version)


def publish_changes(warehouse: Warehouse) -> None:
    """Reload only the seasons with a gameweek written by any job since the last publish."""
    store = warehouse.summary
    table = warehouse.published
    if not table.exists():
        publish(warehouse)
    elif (version := store.version()) != (published_version := table.store_version()):
        changed_seasons = checkpoint(store.seasons_written_after(published_version))
        table.replace_seasons(
            store.read_near(changed_seasons).join(changed_seasons, "season_id", "semi")
        )
        table.note_store_version(version)


def publish_drifted(folder: str, warehouse: Warehouse) -> None:
    """Reload the season table from legacy or external gameweek files, allowing for schema drift."""
    if Pointer(warehouse.spark, folder).read()["version"]:
        raise ValueError(
            f"{folder} is a store whose files hold superseded rows; use `publish`"
        )
    warehouse.published.replace_all(
        read_with_schema_drift(warehouse.spark, folder, SUMMARY_SCHEMA)
    )


def read_published_summary(warehouse: Warehouse) -> DataFrame:
    """Read the season table from the catalog, selecting the declared summary columns it has."""
    df = warehouse.spark.table(warehouse.season_table).drop("other_stats")
    return df.select([name for name in warehouse.summary.columns if name in df.columns])


def compute_published_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for each published gameweek."""
    return warehouse.spark.sql(
        GAMEWEEK_TOTALS_SQL.format(season_table=warehouse.season_table)
    )


def publish_season(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the season table twice and return control totals. The reload must be idempotent."""
    warehouse = Warehouse.trial(spark)
    rebuild_summary(Landing.of(spark, source), warehouse)
    publish(warehouse)
    publish(warehouse)
    return compute_published_totals(warehouse)
