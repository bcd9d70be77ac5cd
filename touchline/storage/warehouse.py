"""Storage for one environment: its tables, reports and SQL database."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp

from touchline.game import COUNTS, GAMEWEEK_KEY, METRICS
from touchline.operators.schedule import OPPONENT_COLUMNS
from touchline.operators.squads import ROLE_COLUMNS
from touchline.storage.scratch import new_scratch_path
from touchline.storage.season_table import SeasonTable
from touchline.storage.tables import SEASONS_PER_FOLDER, KeyedTable

log = logging.getLogger(__name__)


def build_columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


STATS_SCHEMA = (
    f"{build_columns_ddl(COUNTS, 'bigint')}, {build_columns_ddl(METRICS, 'double')}"
)
_NAMES_DDL = "first_name string, second_name string"
_PLAYER_DDL = "full_name string, team_id bigint, position int, team_name string"
_ROLES_DDL = build_columns_ddl(ROLE_COLUMNS, "int")
_OPPONENTS_DDL = build_columns_ddl(OPPONENT_COLUMNS, "string")

PLAYER_INFO_SCHEMA = f"season_id bigint, id bigint, {_NAMES_DDL}, {_PLAYER_DDL}"
SUMMARY_SCHEMA = (
    f"season_id bigint, id bigint, gameweek int, {STATS_SCHEMA}, {_NAMES_DDL}, {_PLAYER_DDL}, "
    f"{_ROLES_DDL}, {_OPPONENTS_DDL}, other_stats map<string, string>"
)
MANAGER_SUMMARY_SCHEMA = (
    "season_id bigint, manager_id bigint, id bigint, gameweek int, minutes bigint, "
    f"total_points bigint, {_PLAYER_DDL}, {_ROLES_DDL}, {_OPPONENTS_DDL}"
)
QUARANTINE_SCHEMA = (
    "feed string, fetch_id bigint, season_id bigint, gameweek int, manager_id bigint, "
    "reason string, fetched_at timestamp, landed_at timestamp, body string"
)


@dataclass(frozen=True)
class Warehouse:
    """A storage root at any Spark-writable path, paired with a catalog database."""

    spark: SparkSession
    root: str
    database: str
    seasons_per_folder: int = SEASONS_PER_FOLDER

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse for running a job without affecting any environment."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"touchline_trial_{uuid4().hex}",
        )

    def table(
        self, name: str, schema: str, key: Sequence[str], cluster_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return the keyed table `name` under the warehouse root."""
        path = f"{self.root}/{name}"
        return KeyedTable(
            self.spark, path, schema, key, cluster_by, self.seasons_per_folder
        )

    @property
    def player_info(self) -> KeyedTable:
        """The current players for each season, without history."""
        return self.table("player_info", PLAYER_INFO_SCHEMA, ["season_id"])

    @property
    def summary(self) -> KeyedTable:
        """One row per player and gameweek. `other_stats` holds statistics not in the schema."""
        return self.table(
            "gameweek_summary", SUMMARY_SCHEMA, GAMEWEEK_KEY, ["gameweek"]
        )

    @property
    def manager_summary(self) -> KeyedTable:
        """Summary rows for the players in each manager's squad."""
        return self.table(
            "manager_summary", MANAGER_SUMMARY_SCHEMA, GAMEWEEK_KEY, ["gameweek"]
        )

    @property
    def quarantine(self) -> KeyedTable:
        """Invalid responses with their raw bodies."""
        key = ["season_id", "feed", "fetch_id"]
        return self.table("quarantine", QUARANTINE_SCHEMA, key, ["feed"])

    @property
    def published(self) -> SeasonTable:
        """The catalog table that exposes the summary to SQL users."""
        return SeasonTable(self.spark, self.database, f"{self.root}/published")

    @property
    def season_table(self) -> str:
        """The database-qualified name of the published summary table."""
        return self.published.name

    def report(self, name: str, df: DataFrame) -> None:
        """Append `df` to a report and log a warning if it has any rows."""
        path, metrics = self._add_to_report(name, df, count("*").alias("rows"))
        if metrics["rows"]:
            log.warning("%s: %d, listed in %s", name, metrics["rows"], path)

    def report_figures(self, name: str, metrics_df: DataFrame) -> None:
        """Append a single row of metrics to a report and log the values."""
        agg_exprs = (F.max(column).alias(column) for column in metrics_df.columns)
        path, metrics = self._add_to_report(name, metrics_df, *agg_exprs)
        log.info("%s: %s, kept in %s", name, metrics, path)

    def read_report(self, name: str) -> DataFrame:
        """Read the report `name` across all runs."""
        return self.spark.read.parquet(
            f"{self.root}/reports/{name}", recursiveFileLookup=True
        )

    def _add_to_report(
        self, name: str, df: DataFrame, *agg_exprs: Column
    ) -> tuple[str, dict]:
        """Append `df` to a report and return the output path and observed metrics.

        Each call writes to its own directory, so concurrent jobs can share a report.
        """
        path = f"{self.root}/reports/{name}/{uuid4().hex}"
        observation = Observation()
        report_df = df.withColumn("reported_at", current_timestamp()).hint("rebalance")
        report_df.observe(observation, *agg_exprs).write.parquet(path)
        return path, observation.get
