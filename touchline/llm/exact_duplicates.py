"""Exact deduplication as a stateful stream over an append-only directory of Parquet documents.

The stream keeps one RocksDB entry per digest, with no expiry: its occurrence count, and the id and
locator (file and row number) of the canonical row. Texts are never stored in the state, and each
task pre-aggregates its duplicates before the shuffle. Digests can collide, so on a match both
texts are fetched by their locators and compared byte by byte. Everything runs in the JVM.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    zeroifnull,
)

from touchline.llm.corpus import WHITESPACE, alias_passthrough_columns, text_or_empty
from touchline.operators.skew import adaptive_skew_join
from touchline.storage.filesystem import exists
from touchline.storage.scratch import checkpoint, new_scratch_path
from touchline.streaming.state import UNLIMITED_FILE_AGE, start_with_rocksdb_state


def sha256(content: Column) -> Column:
    """Compute the default digest: SHA-256 as lowercase hex."""
    return sha2(content, 256)


@dataclass(frozen=True)
class DigestIndex:
    """Tracks duplicates in the Parquet files at `corpus`, using the shared directory `state`.

    Texts are duplicates if they match after removing whitespace; null is treated as empty. Each
    group's canonical row is chosen by longest text, then lowest `doc_id` (nulls last), then file
    order, so exactly one is kept even among identical rows. Files may be added between calls but
    not modified. The result is independent of arrival order and batching.
    """

    spark: SparkSession
    corpus: str
    state: str
    files_per_batch: int = 10_000
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> None:
        """Process any new files, resuming from the checkpoint after an interruption."""
        reader = self.spark.readStream.schema(self._files().schema)
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        # The streaming file source accepts a single file only if its path is a glob pattern.
        pattern = re.sub(r"([^/]+)/*$", r"{\1}", self.corpus)
        writer = (
            self._entries(reader.parquet(pattern))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.state}/stream")
            .foreachBatch(self._log_changes)
            .trigger(availableNow=True)
        )
        start_with_rocksdb_state(self.spark, writer).awaitTermination()

    def verdicts(self) -> DataFrame:
        """Update the index and return the deduplication result for each row.

        The output columns are `doc_id`, `locator`, `digest`, `keep_id`, `group_size` and `kept`.
        """
        self.catch_up()
        df = checkpoint(
            adaptive_skew_join(self._claims(self._files()), self._latest(), ["digest"])
        )
        collisions = checkpoint(self._impostors(df.where("copies > 1")))
        if not collisions.isEmpty():
            df = _resolve_hash_collisions(df, collisions)
        return df.select(
            "claim.doc_id",
            "locator",
            "digest",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Update the index and return the deduplicated rows with all their columns."""
        duplicates = checkpoint(self.verdicts().where("NOT kept").select("locator"))
        docs = self._files()
        return (
            _with_locator(docs)
            .join(duplicates, "locator", "anti")
            .drop("locator")
            .toDF(*docs.columns)
        )

    def _files(self) -> DataFrame:
        return self.spark.read.parquet(self.corpus)

    def _claims(self, docs: DataFrame) -> DataFrame:
        """Compute each row's digest and ranking key (`claim`); the lowest key is canonical."""
        rank_key = struct(
            (-length(text_or_empty())).alias("brevity"),
            col("doc_id").isNull().alias("nameless"),
            col("doc_id").cast("long").alias("doc_id"),
            "locator",
        )
        # Make the digest non-nullable so that joins don't recompute it for a null check.
        digest = coalesce(
            self.digest(_text_without_whitespace()).cast("string"), lit("")
        ).alias("digest")
        return _with_locator(docs).select(digest, "locator", rank_key.alias("claim"))

    def _entries(self, docs: DataFrame) -> DataFrame:
        by_digest = self._claims(docs).groupBy("digest")
        return by_digest.agg(F.min("claim").alias("keeper"), count("*").alias("copies"))

    def _log_changes(self, entries: DataFrame, batch_id: int) -> None:
        entries.write.mode("append").parquet(f"{self.state}/changes")

    def _latest(self) -> DataFrame:
        """Return the current entries. Updates are monotonic, so replaying a batch is idempotent."""
        if not exists(self.spark, f"{self.state}/changes"):
            return self._entries(self._files()).limit(0)
        changes = self.spark.read.parquet(f"{self.state}/changes").groupBy("digest")
        return changes.agg(
            F.min("keeper").alias("keeper"), F.max("copies").alias("copies")
        )

    def _impostors(self, candidates: DataFrame) -> DataFrame:
        """Find hash collisions: rows whose `content` differs from their digest's canonical row."""
        texts = _with_locator(self._files()).select("locator", "text")
        with_content = candidates.join(texts, "locator").withColumn(
            "content", _text_without_whitespace().cast("binary")
        )
        with_content = checkpoint(with_content.drop("text"))
        is_canonical = col("locator") == col("keeper.locator")
        canonical = with_content.where(is_canonical).select(
            "digest", col("content").alias("original")
        )
        pairs = adaptive_skew_join(
            with_content.where(~is_canonical), canonical, ["digest"]
        )
        return pairs.where("content <> original").select(
            "digest", "locator", "claim", "content"
        )


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return per-row deduplication results for `docs(doc_id, text)` using a new `DigestIndex`."""
    return _create_index(docs).verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` using a new `DigestIndex`, preserving all columns."""
    deduplicated = _create_index(docs).survivors()
    restored_columns = (
        lit(None) if dtype == "void" else deduplicated[i]
        for i, (_, dtype) in enumerate(docs.dtypes)
    )
    return deduplicated.select(*restored_columns).toDF(*docs.columns)


def _create_index(docs: DataFrame) -> DigestIndex:
    spark = docs.sparkSession
    return DigestIndex(
        spark, _ensure_parquet_path(docs), new_scratch_path(spark, "digests")
    )


def _ensure_parquet_path(docs: DataFrame) -> str:
    """Return a Parquet path for `docs`: its source if read directly, or else a new scratch copy."""
    spark = docs.sparkSession
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        path = plan.relation().options().get("path")
        if path.isDefined() and docs.sameSemantics(spark.read.parquet(path.get())):
            return path.get()
    df = alias_passthrough_columns(docs, "doc_id", "text")
    void_casts = {
        name: col(name).cast("string") for name, dtype in df.dtypes if dtype == "void"
    }
    df.withColumns(void_casts).write.parquet(
        scratch_path := new_scratch_path(spark, "documents")
    )
    return scratch_path


def _with_locator(docs: DataFrame) -> DataFrame:
    """Add each row's `locator` (file path and row index) and alias the passthrough columns."""
    metadata = docs.metadataColumn("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return docs.select("*", locator).toDF(
        *alias_passthrough_columns(docs, "doc_id", "text").columns, "locator"
    )


def _text_without_whitespace() -> Column:
    """Remove all whitespace from the text. Six literal replacements are faster than one regex."""
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, text_or_empty()
    )


def _resolve_hash_collisions(df: DataFrame, collisions: DataFrame) -> DataFrame:
    """Remove colliding rows from their digest groups and regroup them by full content."""
    content_groups = collisions.groupBy("content").agg(
        F.min("claim").alias("own_keeper"), count("*").alias("own_copies")
    )
    regrouped = adaptive_skew_join(
        collisions.select("locator", "content"), content_groups, ["content"]
    )
    collision_counts = collisions.groupBy("digest").agg(count("*").alias("lost"))
    df = adaptive_skew_join(df, collision_counts, ["digest"], "left").join(
        regrouped, "locator", "left"
    )
    return df.withColumns(
        {
            "keeper": coalesce("own_keeper", "keeper"),
            "copies": coalesce("own_copies", col("copies") - zeroifnull("lost")),
        }
    )
