"""Filesystem helpers for any path that Spark can access. None of them delete files."""

from urllib.parse import urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class ArrowFileSystemCache:
    """Resolves fully qualified URIs inside a task, reusing one connection per filesystem."""

    def __init__(self):
        self._roots = {}

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Return the Arrow filesystem for `uri` and the path within it."""
        parts = urlsplit(uri, allow_fragments=False)
        root = f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
        if root not in self._roots:
            self._roots[root] = FileSystem.from_uri(root)
        filesystem, base_path = self._roots[root]
        return filesystem, base_path.rstrip("/") + parts.path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, since the catalog resolves relative paths differently."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery to a few tasks per core instead of one task per directory.

    An existing session value is kept. The setting is not reverted, as listing happens at query time.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism
        )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
