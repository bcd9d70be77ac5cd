"""The catalog table that SQL users query, partitioned by season.

Each load is written to a new directory, and its row count is validated before the catalog is
updated. A failed load therefore leaves the existing data readable, and loading a subset of seasons
does not touch the files of the others.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from touchline.game import STAT_LINE_KEY
from touchline.operators.stat_columns import (
    StatTypes,
    column_names,
    infer_stat_types,
    merge_stat_types,
    with_stat_columns,
)
from touchline.operators.unions import union_by_name
from touchline.storage.filesystem import (
    configure_listing_parallelism,
    glob_paths,
    qualify_path,
)
from touchline.storage.writing import get_statistics_options, get_no_checksum_options

_STAT_COLUMNS_PROPERTY = "touchline.statColumns"
_STORE_VERSION_PROPERTY = "touchline.storeVersion"

# The catalog relocates one partition per call. Above this many seasons, swap in a new table.
MAX_SINGLE_PARTITION_SWAPS = 32
_PARTITIONS_PER_CALL = 500


@dataclass(frozen=True)
class SeasonTable:
    """The `season_summary` table in `database`, with its data files under `folder`.

    Each key of an `other_stats` map is also exposed as a column, null where the key is missing.
    """

    spark: SparkSession
    database: str
    folder: str

    @property
    def name(self) -> str:
        """The database-qualified table name."""
        return f"`{self.database}`.season_summary"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def store_version(self) -> int:
        """Return the latest fully published version of the summary store."""
        return (
            int(self._properties().get(_STORE_VERSION_PROPERTY, 0))
            if self.exists()
            else 0
        )

    def note_store_version(self, version: int) -> None:
        """Record `version` as the latest fully published version of the summary store."""
        self._set_property(self.name, _STORE_VERSION_PROPERTY, str(version))

    def replace_all(self, df: DataFrame, arranged: bool = False) -> None:
        """Create the table, or overwrite both its data and its schema.

        Set `arranged` to skip the shuffle when each season is already in a single Spark partition.
        """
        stat_types = infer_stat_types(df)
        wide_df = with_stat_columns(df, stat_types)
        location = self._load(wide_df, arranged)
        staging_table = f"{self.name}_{uuid4().hex}"
        db_location = _to_sql_literal(qualify_path(self.spark, self.folder))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {db_location}"
        )
        partition_clause = (
            "PARTITIONED BY (season_id)" if "season_id" in df.columns else ""
        )
        ddl = f"({_to_ddl(wide_df.schema)}) USING parquet {partition_clause}"
        self.spark.sql(
            f"CREATE TABLE {staging_table} {ddl} LOCATION {_to_sql_literal(location)}"
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(staging_table)
        self._note_stats(
            staging_table, stat_types, column_names(stat_types, df.columns)
        )
        self._take_over(staging_table)

    def replace_seasons(self, df: DataFrame) -> None:
        """Overwrite the season partitions present in `df`, adding any new columns to the schema.

        Other partitions are rewritten only if a published column must change its type or name.
        """
        if not self.exists():
            self.replace_all(df)
            return
        published_df = self.spark.table(self.name)
        published_stats = json.loads(
            bytes.fromhex(self._properties().get(_STAT_COLUMNS_PROPERTY, "")) or "{}"
        )
        existing_df = published_df.drop(*(name for name, _ in published_stats.values()))
        stat_types = merge_stat_types(
            {key: dtype for key, (_, dtype) in published_stats.items()},
            infer_stat_types(df),
        )
        df = union_by_name([existing_df.limit(0), df])
        wide_df = with_stat_columns(df, stat_types)
        stat_cols = column_names(stat_types, df.columns)

        has_renames = any(
            stat_cols[key] != name for key, (name, _) in published_stats.items()
        )
        is_partitioned = published_df.columns[-1] == "season_id"
        if (
            has_renames
            or not is_partitioned
            or set(published_df.dtypes) - set(wide_df.dtypes)
        ):
            existing_df = union_by_name([df.limit(0), existing_df])
            existing_df = existing_df.join(
                df.select("season_id").distinct(), "season_id", "anti"
            )
            self.replace_all(df.unionByName(existing_df))
            return

        location = self._load(wide_df)
        if new_fields := [
            field for field in wide_df.schema if field.name not in published_df.columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_to_ddl(new_fields)})"
            )
        self._note_stats(self.name, stat_types, stat_cols)
        partition_paths = {
            _to_partition_spec(path): path
            for path in glob_paths(self.spark, f"{location}/*=*")
        }
        if len(partition_paths) > MAX_SINGLE_PARTITION_SWAPS:
            self._switch_together(partition_paths, location)
            return
        for spec, path in partition_paths.items():
            for clause in (f"ADD IF NOT EXISTS {spec}", f"{spec} SET"):
                self.spark.sql(
                    f"ALTER TABLE {self.name} {clause} LOCATION {_to_sql_literal(path)}"
                )

    def _switch_together(
        self, partition_paths: Mapping[str, str], location: str
    ) -> None:
        """Swap in a new table that uses `partition_paths` and keeps all other partitions as is."""
        published_df = self.spark.table(self.name)
        staging_table = f"{self.name}_{uuid4().hex}"
        existing_paths = {
            unquote(file).rpartition("/")[0] for file in published_df.inputFiles()
        }
        partition_paths = {
            **{_to_partition_spec(path): path for path in existing_paths},
            **partition_paths,
        }
        ddl = (
            f"({_to_ddl(published_df.schema)}) USING parquet PARTITIONED BY (season_id)"
        )
        self.spark.sql(
            f"CREATE TABLE {staging_table} {ddl} LOCATION {_to_sql_literal(location)}"
        )
        clauses = [
            f"{spec} LOCATION {_to_sql_literal(path)}"
            for spec, path in partition_paths.items()
        ]
        for start in range(0, len(clauses), _PARTITIONS_PER_CALL):
            batch_sql = " ".join(clauses[start : start + _PARTITIONS_PER_CALL])
            self.spark.sql(f"ALTER TABLE {staging_table} ADD IF NOT EXISTS {batch_sql}")
        for key, value in self._properties().items():
            if key in (_STAT_COLUMNS_PROPERTY, _STORE_VERSION_PROPERTY):
                self._set_property(staging_table, key, value)
        self._take_over(staging_table)

    def _take_over(self, staging_table: str) -> None:
        """Replace the table with `staging_table`. Both are external, so only metadata changes."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")

    def _load(self, df: DataFrame, arranged: bool = False) -> str:
        """Write `df` to a new directory, validate the row count and return the location.

        A season has at most 38 responses, so one task writes it to a single file. Rebalancing would
        split a large shuffle partition and write one file per split for every season in it.
        """
        location = qualify_path(
            self.spark, f"{self.folder}/season_summary/{uuid4().hex}"
        )
        partition_cols = [name for name in ["season_id"] if name in df.columns]
        if not arranged:
            df = (
                df.repartition(*partition_cols)
                if partition_cols
                else df.hint("rebalance")
            )
        df = df.observe(observation := Observation(), count("*").alias("rows"))
        options = get_statistics_options(STAT_LINE_KEY) | get_no_checksum_options(
            self.spark
        )
        df.write.options(**options).partitionBy(*partition_cols).parquet(location)
        configure_listing_parallelism(self.spark)
        reader = self.spark.read.schema(df.schema)
        actual_count = reader.parquet(location, recursiveFileLookup=True).count()
        if actual_count != observation.get["rows"]:
            raise RuntimeError(
                f"{location} has {actual_count} rows instead of {observation.get['rows']}"
            )
        return location

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _set_property(self, table: str, key: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{key}' = {_to_sql_literal(value)})"
        )

    def _note_stats(
        self, table: str, stat_types: StatTypes, stat_cols: Mapping[str, str]
    ) -> None:
        # Hex-encode the value, because Spark redacts properties containing e.g. "token" or "url".
        columns_json = json.dumps(
            {key: (stat_cols[key], stat_types[key]) for key in stat_types}
        )
        self._set_property(table, _STAT_COLUMNS_PROPERTY, columns_json.encode().hex())


def _to_partition_spec(path: str) -> str:
    return f"PARTITION ({path.rpartition('/')[2]})".replace(
        "__HIVE_DEFAULT_PARTITION__", "null"
    )


def _to_ddl(fields: Iterable[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()


def _to_sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
