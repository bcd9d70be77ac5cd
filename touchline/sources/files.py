"""Read and write responses landed as raw files. A landing directory may mix two layouts.

Bundles contain one JSON line per response, with the same columns as the response tables::

    <landing_dir>/<feed>/bundles/*.json[.gz]

Single files contain one raw body, with the request key encoded in the path::

    <landing_dir>/bootstrap/season_id=7/response.json
    <landing_dir>/live/season_id=7/gameweek=3/20220823T101500.250000Z_9041.json
    <landing_dir>/fixtures/season_id=7/event=4/response.json
    <landing_dir>/picks/season_id=7/manager_id=12/gameweek=3/response.json

Refetches of a request are ordered by file names of the form `<fetched_at>_<fetch_id>.json`, or by
modification time for any other name. A zero-byte file is a response with an empty body. Prefer
bundles for large feeds: the listing cost per file is the same regardless of its size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    regexp_extract,
    try_to_timestamp,
    when,
    xxhash64,
)

from touchline.operators.unions import union_by_name
from touchline.sources.feeds import REQUEST_TYPES, Feed
from touchline.sources.landing import Landing
from touchline.storage.filesystem import (
    ArrowFileSystemCache,
    exists,
    glob_exists,
    glob_paths,
)
from touchline.storage.tables import create_empty_df

_BUNDLE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_FILE_NAME_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"
_FILE_NAME_PATTERN = r"/(\d{8}T\d{6}(?:\.\d{1,6})?Z)_(-?\d+)\.json$"


def landing_from_files(settings: Landing, landing_dir: str) -> Landing:
    """Build a landing with responses from `landing_dir` and the other tables from `settings`."""
    return settings.with_responses(
        lambda feed: read_landed_files(settings.spark, landing_dir, feed)
    )


def read_landed_files(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's files with its response schema. The result is empty if nothing has landed.

    A corrupt line or a path without a request key yields a row with a null body, which jobs report.
    """
    feed_dir = f"{landing_dir}/{feed.name}"
    dfs = [create_empty_df(spark, feed.schema)]
    if exists(spark, f"{feed_dir}/bundles"):
        dfs.append(_read_bundles(spark, f"{feed_dir}/bundles", feed))
    if glob_exists(spark, f"{feed_dir}/season_id=*"):
        dfs.append(_read_single_files(spark, feed_dir, feed))
    has_metadata = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*feed.request, "fetched_at"))
    )
    return union_by_name(dfs).withColumn("body", when(has_metadata, col("body")))


def write_bundles(responses: DataFrame, landing_dir: str, feed: Feed) -> None:
    """Append responses to `landing_dir` as bundles, gzipped because bodies are repetitive."""
    responses.write.mode("append").json(
        f"{landing_dir}/{feed.name}/bundles",
        compression="gzip",
        timestampFormat=_BUNDLE_TIMESTAMP_FORMAT,
    )


def _read_bundles(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    df = spark.read.json(
        path,
        schema=f"{feed.schema}, damaged string",
        timestampFormat=_BUNDLE_TIMESTAMP_FORMAT,
        columnNameOfCorruptRecord="damaged",
    )
    return df.withColumns(
        {
            "fetch_id": coalesce("fetch_id", xxhash64(*df.columns)),
            "body": when(isnull("damaged"), col("body")),
        }
    ).drop("damaged")


def _read_single_files(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    season_glob = f"{feed_dir}/season_id=*"
    non_empty_files = spark.read.text(
        season_glob, wholetext=True, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified",
        "value",
    )
    files = non_empty_files.unionByName(
        _list_empty_files(spark, season_glob).withColumn("value", lit(""))
    )

    def extract_from_path(pattern: str, group: int = 1) -> Column:
        return regexp_extract("path", pattern, group)

    request_key = {
        name: extract_from_path(f".*/{name}=([^/]*)/") for name in feed.request
    }
    file_name_timestamp = try_to_timestamp(
        extract_from_path(_FILE_NAME_PATTERN), lit(_FILE_NAME_TIMESTAMP_FORMAT)
    )
    return files.select(
        coalesce(
            extract_from_path(_FILE_NAME_PATTERN, 2).try_cast("bigint"),
            xxhash64("path"),
        ).alias("fetch_id"),
        *(
            value.try_cast(REQUEST_TYPES[name]).alias(name)
            for name, value in request_key.items()
        ),
        coalesce(file_name_timestamp, "modified").alias("fetched_at"),
        col("modified").alias("landed_at"),
        col("value").alias("body"),
    )


def _list_empty_files(spark: SparkSession, dir_glob: str) -> DataFrame:
    """List zero-byte files, which Spark's readers skip. The listing runs on executors."""

    def find_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = ArrowFileSystemCache()
        for directory in (
            directory for batch in batches for directory in batch["folder"].to_pylist()
        ):
            filesystem, path = fs_cache.locate(directory)
            file_infos = filesystem.get_file_info(FileSelector(path, recursive=True))
            empty_files = [
                info
                for info in file_infos
                if info.size == 0 and info.base_name[0] not in "._"
            ]
            yield pa.record_batch(
                {
                    "path": pa.array([info.path for info in empty_files], pa.string()),
                    "modified": pa.array(
                        [info.mtime for info in empty_files], pa.timestamp("us", "UTC")
                    ),
                }
            )

    directories = spark.createDataFrame(
        pa.table({"folder": glob_paths(spark, dir_glob)})
    )
    return directories.mapInArrow(find_empty_files, "path string, modified timestamp")
