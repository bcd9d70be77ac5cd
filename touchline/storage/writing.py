"""Per-write options that reduce the cost of large Parquet writes without changing the data."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

_STATISTICS_ENABLED_KEY = "parquet.column.statistics.enabled"
_LOCAL_FS_IMPL_KEY = "fs.file.impl"


def get_statistics_options(columns: Iterable[str]) -> dict[str, str]:
    """Return options that limit min/max statistics to the `columns` used for data skipping."""
    column_options = {
        f"{_STATISTICS_ENABLED_KEY}#{column}": "true" for column in columns
    }
    return {
        "parquet.size.statistics.enabled": "false",
        _STATISTICS_ENABLED_KEY: "false",
        **column_options,
    }


def get_no_checksum_options(spark: SparkSession) -> dict[str, str]:
    """Return options that disable `.crc` files on `file:` paths, unless `fs.file.impl` is set.

    Without its native library, Hadoop spawns subprocesses for every file it creates, which costs
    more than writing the data of a small file. Parquet's own page checksums are still written.
    """
    if spark._jsc.hadoopConfiguration().get(_LOCAL_FS_IMPL_KEY):
        return {}
    return {
        _LOCAL_FS_IMPL_KEY: "org.apache.hadoop.fs.RawLocalFileSystem",
        f"{_LOCAL_FS_IMPL_KEY}.disable.cache": "true",
    }
