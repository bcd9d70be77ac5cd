"""Merge-on-read Parquet tables, where the cost of an upsert depends only on the changed data.

Each write appends a *segment* containing the new rows and the keys they replace, without reading
or rewriting existing data. Readers filter out rows whose key appears in a later segment's keys.

    <path>/<segment>/rows/season_block=<n>/*.parquet
    <path>/<segment>/keys/season_block=<n>/*.parquet
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from touchline.operators.skew import BROADCAST_ROWS
from touchline.session import run_concurrently
from touchline.storage.filesystem import glob_paths
from touchline.storage.pointer import Pointer, make_version_folder_name
from touchline.storage.writing import get_statistics_options

SEASONS_PER_FOLDER = 128

# Above this many segments, the newest are compacted to keep reads cheap.
MOST_SEGMENTS = 16

# Reads that need more season blocks than this skip partition pruning and scan all blocks.
MAX_NAMED_BLOCKS = 1000

# Replaced gameweeks are broadcast as one array per season and version, about 50 MB at this limit.
MOST_LISTED_KEYS = 2_000_000


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))").limit(
        0
    )


class Segment(NamedTuple):
    """Metadata for one write: its directory, resulting table version, and row and key counts."""

    folder: str
    version: int
    rows: int
    keys: int
    arranged: bool = False


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as segments. Supports one writer at a time and concurrent readers.

    A gameweek has only a few hundred rows per season, so partitioning at that level would create
    too many small files. Instead, adjacent seasons share a partition, sorted by `cluster_by` and
    the key to enable Parquet data skipping. The key must include `season_id` and the `cluster_by`
    columns. Do not change `seasons_per_folder` for an existing table.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    cluster_by: Sequence[str] = ()
    seasons_per_folder: int = SEASONS_PER_FOLDER

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self._fields.names

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first. Unreferenced directories may be expired."""
        return [Segment(*entry) for entry in self._pointer.read().get("segments", [])]

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with each commit."""
        return self._pointer.read()["version"]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def is_arranged(self) -> bool:
        """Return whether the table is a single segment of rows pre-partitioned by season."""
        return [segment.arranged for segment in self.segments()] == [True]

    def read(self, seasons: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `seasons` with partition pruning."""
        if seasons is None:
            return self._standing(self.segments()).drop("version")
        blocks = {season - season % self.seasons_per_folder for season in seasons}
        df = self._standing(self.segments(), sorted(blocks))
        return df.where(col("season_id").isin(*seasons)).drop("version")

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys`.

        Prunes by season block and by any `cluster_by` columns present in `keys`.
        """
        segments = self.segments()
        if not segments:
            return create_empty_df(self.spark, self.schema)
        cluster_cols = [name for name in self.cluster_by if name in keys.columns]
        blocks_df = keys.groupBy(self._block()).agg(
            count("*"), *map(collect_set, cluster_cols)
        )
        block_rows = blocks_df.orderBy("season_block").take(MAX_NAMED_BLOCKS + 1)
        if len(block_rows) > MAX_NAMED_BLOCKS:
            return self._standing(segments).drop("version")
        df = self._standing(segments, [row.season_block for row in block_rows])
        for i, name in enumerate(cluster_cols, start=2):
            df = df.where(
                col(name).isin({value for row in block_rows for value in row[i]})
            )
        return df.drop("version")

    def seasons_written_after(self, version: int) -> DataFrame:
        """Return the distinct `season_id` values of rows written after table version `version`."""
        df = self._scan(
            [segment for segment in self.segments() if segment.version > version],
            "rows",
        )
        return df.where(col("version") > version).select("season_id").distinct()

    def replace(self, df: DataFrame, keys: DataFrame) -> None:
        """Atomically replace all rows matching `keys` with `df`, leaving other keys unchanged.

        `keys` must cover every row in `df` that replaces stored rows. Keys with no rows in `df`
        are deleted.
        """
        self._replace(df, keys, arranged=False)

    def replace_arranged(self, df: DataFrame, keys: DataFrame) -> None:
        """Like `replace`, but skip the shuffle for data already partitioned by season range."""
        self._replace(df, keys, arranged=True)

    def _replace(self, df: DataFrame, keys: DataFrame, arranged: bool) -> None:
        segments = self.segments()
        version = lit(_next_version(segments)).cast("bigint").alias("version")
        casts = (col(field.name).cast(field.dataType) for field in self._fields)
        keys = keys.select(*self.key, version).distinct()
        self._append(segments, segments, df.select(*casts, version), keys, arranged)
        if len(segments := self.segments()) > MOST_SEGMENTS:
            self.compact(keep=_count_segments_to_skip(segments))

    def compact(self, keep: int = 0) -> None:
        """Merge all but the oldest `keep` segments into one, without their superseded rows."""
        segments = self.segments()
        if len(segments_to_merge := segments[keep:]) > 1:
            keys = self._scan(segments_to_merge if keep else [], "keys").groupBy(
                *self.key
            )
            keys = keys.agg(F.max("version").alias("version"))
            self._append(
                segments, segments[:keep], self._standing(segments_to_merge), keys
            )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _pointer(self) -> Pointer:
        return Pointer(self.spark, self.path)

    def _block(self) -> Column:
        first_season = col("season_id") - pmod(
            "season_id", lit(self.seasons_per_folder)
        )
        return first_season.alias("season_block")

    def _scan(
        self, segments: list[Segment], part: str, blocks: Sequence[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        paths = [f"{self.path}/{segment.folder}/{part}" for segment in segments]
        if blocks is not None:
            block_glob = f"season_block={{{','.join(map(str, blocks))}}}"
            paths = [
                path
                for base in paths
                for path in glob_paths(self.spark, f"{base}/{block_glob}")
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _standing(
        self, segments: list[Segment], blocks: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the rows in `segments` that are not superseded by a later segment in the list."""
        df = self._scan(segments, "rows", blocks)
        if len(segments) < 2:
            return df
        keys_df = self._scan(segments[1:], "keys", blocks)
        # Choose the join strategy by key count: keys compress so well that file size is misleading.
        key_count = sum(segment.keys for segment in segments[1:])
        if BROADCAST_ROWS < key_count <= MOST_LISTED_KEYS and self._makes_few_lists(
            keys_df
        ):
            return self._without_listed(df, keys_df)
        keys_df = keys_df.select(struct(*self.key, "version").alias("later"))
        keys_df = keys_df.hint("broadcast" if key_count <= BROADCAST_ROWS else "merge")
        key_conditions = [
            col(name).eqNullSafe(col(f"later.{name}")) for name in self.key
        ]
        return df.join(
            keys_df, [*key_conditions, expr("version < later.version")], "anti"
        )

    def _makes_few_lists(self, keys: DataFrame) -> bool:
        """Return whether `keys` can be broadcast as one array per season and version.

        The key must be `season_id` plus `cluster_by`, with at most `BROADCAST_ROWS` arrays.
        """
        if set(self.key) - set(self.cluster_by) != {"season_id"} or not self.cluster_by:
            return False
        return keys.select("season_id", "version").distinct().count() <= BROADCAST_ROWS

    def _without_listed(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Drop rows superseded by `keys`, using a broadcast anti join to avoid shuffling `df`."""
        cluster_key = struct(*self.cluster_by)
        key_arrays_df = keys.groupBy("season_id", "version").agg(
            collect_list(cluster_key).alias("places")
        )
        key_arrays_df = broadcast(key_arrays_df.select(struct("*").alias("later")))
        has_later_write = expr(
            "season_id <=> later.season_id AND version < later.version"
        )
        return df.join(
            key_arrays_df,
            has_later_write & array_contains("later.places", cluster_key),
            "anti",
        )

    def _append(
        self,
        current_segments: list[Segment],
        retained_segments: list[Segment],
        df: DataFrame,
        keys: DataFrame,
        arranged: bool = False,
    ) -> None:
        """Write a new segment and commit it together with `retained_segments`.

        The oldest segment supersedes nothing, so it stores no keys.
        """
        version = _next_version(current_segments)
        folder = make_version_folder_name(version)
        counts = run_concurrently(
            self.spark,
            lambda: self._write(df, f"{folder}/rows", arranged),
            lambda: self._write(keys, f"{folder}/keys") if retained_segments else 0,
        )
        if sum(counts) or not current_segments or retained_segments != current_segments:
            segment = Segment(folder, version, *counts, arranged)
            self._pointer.write(version, segments=[*retained_segments, segment])

    def _write(self, df: DataFrame, folder: str, arranged: bool = False) -> int:
        """Write `df` partitioned by season block and return the row count.

        Rebalancing writes a small block to one file and splits a large one across many tasks.
        """
        sort_cols = ["season_block", *self.cluster_by]
        df = df.select("*", self._block())
        (
            (df if arranged else df.hint("rebalance", "season_block"))
            .sortWithinPartitions(*dict.fromkeys([*sort_cols, *self.key]))
            .observe(observation := Observation(), count("*").alias("rows"))
            .write.options(**get_statistics_options([*self.key, "version"]))
            .partitionBy("season_block")
            .parquet(f"{self.path}/{folder}")
        )
        return observation.get["rows"]


def _next_version(segments: list[Segment]) -> int:
    return segments[-1].version + 1 if segments else 1


def _count_segments_to_skip(segments: list[Segment]) -> int:
    """Count the oldest segments to skip in compaction: those larger than all later ones combined.

    A row then only moves into a segment twice the size, so it is rewritten O(log n) times.
    """
    sizes = [segment.rows + segment.keys for segment in segments]
    candidate_indices = (
        i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
    )
    return next(candidate_indices, len(sizes) - 2)
