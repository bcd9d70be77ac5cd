"""RocksDB-backed streaming state, stored on disk so that it can exceed executor memory."""

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Disables the file source's `maxFileAge` limit. The default skips files over a week older than the
# newest one seen, such as files moved or copied in with their modification time preserved.
UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Avoid preallocating several megabytes of disk per partition regardless of state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


def start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter, keep_loaded: bool = False
) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, then restore the session config.

    The query copies the config at startup, and its checkpoint records the state store provider.
    Executors unload state after each micro-batch unless `keep_loaded` is set for frequent batches.
    """
    overrides = {
        **_ROCKSDB_CONFIG,
        f"{_STATE_STORE_PREFIX}.unloadOnCommit": not keep_loaded,
    }
    with _stream_start_lock:
        original_config = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            return writer.start()
        finally:
            for key, value in original_config.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
