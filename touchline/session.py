"""Spark session setup tuned for the feeds, and a helper for running actions concurrently."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings that Spark reads only at startup.
STARTUP_CONFIG = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming micro-batches repeat the same plans; these settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that the cluster configuration can override. They do not affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet compresses JSON about 20x, so even a small split makes a long-running task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # A live body can exceed 200 KB, so the default batch of 4,096 rows would take about 1 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Responses are shuffled as packed arrays and expand afterwards.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Avoid launching a job just to list or gather stats for a few hundred season partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] = {}
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**STARTUP_CONFIG, **config}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    context = spark.sparkContext
    defaults = dict(TUNING_CONFIG)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    spark_conf = context.getConf()
    for key, value in defaults.items():
        if key not in config and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all of its tasks in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise if any failed."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
