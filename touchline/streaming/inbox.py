"""Streaming file sources for the response tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.feeds import Feed
from touchline.sources.landing import Landing
from touchline.storage.warehouse import Warehouse
from touchline.streaming.state import UNLIMITED_FILE_AGE, start_with_rocksdb_state


@dataclass(frozen=True)
class StreamSource:
    """A landing directory whose `<table>.parquet` subdirectories continually receive files.

    If `poll_every` is set to a trigger interval such as "1 minute", queries run until stopped.
    Otherwise they process all available data and terminate, resuming from there on the next run.
    """

    spark: SparkSession
    folder: str
    poll_every: str | None = None
    files_per_batch: int | None = None

    def responses(self, feed: Feed) -> DataFrame:
        """Read the feed's responses as a streaming DataFrame."""
        reader = self.spark.readStream.schema(feed.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{feed.table}.parquet")

    def follow(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_location: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a `foreachBatch` query on `stream_df`, or resume it from `checkpoint_location`."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
        )
        return start_with_rocksdb_state(
            self.spark, writer, keep_loaded=bool(self.poll_every)
        )


def get_checkpoint_location(warehouse: Warehouse, stream_name: str) -> str:
    """Return a stream's checkpoint location, colocated with the tables whose state it tracks."""
    return f"{warehouse.root}/streams/{stream_name}/progress"


def landing_from_batches(
    spark: SparkSession, batches: Mapping[Feed, DataFrame]
) -> Landing:
    """Wrap per-feed micro-batches in a `Landing` so that batch jobs can read them."""
    tables = {feed.table: batch_df for feed, batch_df in batches.items()}
    return Landing(spark, tables.__getitem__)
