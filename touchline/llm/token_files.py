"""Write and read a tokenized corpus as bit-packed files sorted by `doc_id`.

    <dir>/ids/<part>-<attempt>.bits   token ids in the `bit_packing` format
    <dir>/documents/                  Parquet: each document's file, token offset in it, and length
    <dir>/files/                      Parquet: each file and its global token offset

Each task attempt writes to a unique file name, and a file becomes part of the corpus only once
Spark commits the index that references it. A lost executor thus leaves at most an orphaned file.
The directory must be accessible to both Spark and PyArrow, e.g. on a shared mount, HDFS or S3.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from touchline.llm.bit_packing import IDS_PER_BLOCK, PackedReader, PackedWriter
from touchline.llm.corpus import compute_num_shards, select_texts
from touchline.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    slice_by_size,
    rebatch_by_text_size,
)
from touchline.llm.running import with_exclusive_prefix_sums
from touchline.llm.tokens import SharedTokenizer, get_max_token_id, library_encoder
from touchline.operators.skew import repartition_for_compute
from touchline.storage.filesystem import ArrowFileSystemCache, qualify_path

TEXT_BYTES_PER_FILE = 64 << 20


def write_token_files(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    output_dir: str,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Write each document's token ids followed by `end_id`. Fails if `output_dir` holds a corpus.

    Null or empty text is written as just `end_id`. No rows are dropped: those with a null `doc_id`
    come first, and those with the same `doc_id` are adjacent and ordered by text hash.
    """
    spark = docs_df.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    bit_width = max(get_max_token_id(tokenizer.definition), end_id, 1).bit_length()
    ids_uri = qualify_path(spark, f"{output_dir}/ids")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = tokenizer.encoder(library_encoder)
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid4().hex}.bits"
        filesystem, path = ArrowFileSystemCache().locate(ids_uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            writer = PackedWriter(file, bit_width, block_ids)
            for batch in rebatch_by_text_size(chain([first_batch], batches)):
                ids, offsets = encoder.encode(batch["text"], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": np.full(len(batch), partition_id),
                        "file": pa.repeat(file_name, len(batch)),
                        "first": writer.count + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                writer.append(ids)
            writer.finish()

    texts_df = select_texts(docs_df)
    sort_keys = ["doc_id", xxhash64("text")]
    num_partitions = max(
        compute_num_shards(texts_df, TEXT_BYTES_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_df = sorted_df.mapInArrow(
        write_partition,
        "doc_id long, part long, file string, first long, n_tokens long",
    )
    index_df.write.parquet(f"{output_dir}/documents")

    files_df = spark.read.parquet(f"{output_dir}/documents").groupBy("part", "file")
    files_df = files_df.agg(F.sum("n_tokens").alias("ids")).withColumn(
        "band", expr("part DIV 1024")
    )
    files_df = with_exclusive_prefix_sums(
        files_df, [], ["band"], "part", ids_before=col("ids")
    )
    files_df.select("file", "ids_before").write.parquet(f"{output_dir}/files")


def read_token_files(
    spark: SparkSession, input_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and token `ids`.

    The ids are returned as little-endian 32-bit integers. Given a `predicate` on `doc_id`, only the
    blocks containing matching documents are read.
    """
    ids_uri = qualify_path(spark, f"{input_dir}/ids")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = ArrowFileSystemCache().locate(ids_uri)
        for file_name, file_batches in groupby(
            _batch_by_file(batches), lambda batch: batch["file"][0].as_py()
        ):
            with filesystem.open_input_file(f"{path}/{file_name}") as file:
                reader = PackedReader(file)
                for batch in file_batches:
                    ids = map(
                        reader.read,
                        batch["first"].to_pylist(),
                        batch["n_tokens"].to_pylist(),
                    )
                    ids = to_binary_array(
                        np.concatenate(list(ids)),
                        sizes_to_offsets(batch["n_tokens"].to_numpy()),
                    )
                    yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", ids
                    )

    index_df = spark.read.parquet(f"{input_dir}/documents")
    if predicate is not None:
        index_df = index_df.where(predicate)
    index_df = index_df.join(spark.read.parquet(f"{input_dir}/files"), "file")
    index_df = index_df.withColumn("start", col("ids_before") + col("first"))
    sorted_df = repartition_for_compute(index_df, ["file"]).sortWithinPartitions(
        "file", "first"
    )
    return sorted_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _batch_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split index rows into batches that each cover one file and a bounded number of tokens."""
    for batch in batches:
        file_starts = np.flatnonzero(run_start_mask(batch["part"].to_numpy())).tolist()
        for start, end in pairwise([*file_starts, len(batch)]):
            rows = batch[start:end]
            yield from (
                rows[row_slice]
                for row_slice in slice_by_size(4 * rows["n_tokens"].to_numpy())
            )
