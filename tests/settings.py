"""Context managers that temporarily override Spark session configuration in tests."""

from contextlib import contextmanager


@contextmanager
def settings(spark, **values):
    """Temporarily set `spark.sql.<name>` options, replacing underscores in each name with dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    return settings(
        spark, adaptive_coalescePartitions_enabled=False, autoBroadcastJoinThreshold=-1
    )
