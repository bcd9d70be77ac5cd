"""Checkpointing and scratch storage that survive executor loss."""

import tempfile
from functools import partial
from threading import Lock
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.session import is_local_mode, run_concurrently

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_dir
        ).rstrip("/")
        if not checkpoint_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="touchline-")
        if not current_dir or urlsplit(checkpoint_dir).path not in current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that later steps avoid recomputing them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so that Spark has accurate size statistics.

    Use this instead of `checkpoint` in loops. A checkpoint inherits its plan's size estimate, and
    joins multiply estimates. After a dozen iterations, the estimate has millions of digits and
    exhausts the planner's memory.
    """
    rows.write.parquet(path := new_scratch_path(rows.sparkSession, "step"))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpoint, df) for df in dfs)
    )
