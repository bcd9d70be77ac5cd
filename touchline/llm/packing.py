"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A chunk is in size class k if k such chunks fit into a sequence but k + 1 don't, and a class-k
sequence holds exactly k chunks. A chunk's position follows from its rank within its class, with no
search or shared state: chunks are hash-partitioned into shards, and each fills its own sequences.

Two refinements keep padding below one percent. A chunk that would leave much of its slot empty is
split to fill the next smaller slot exactly, and the chunks in a shard's incomplete sequences (at
most one sequence per class) are repacked together using first-fit decreasing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from touchline.llm.corpus import (
    alias_passthrough_columns,
    compute_num_shards,
    select_texts,
)
from touchline.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    rebatch_by_text_size,
)
from touchline.llm.tokens import SharedTokenizer, library_encoder

SHARD_BYTES = 8 << 20


def pack(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = 2048,
    slack: int = 64,
    with_ids: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences. Every token is in exactly one chunk.

    Returns one row per chunk: `doc_id`, its `start` in the document, `length`, the `ids_crc32`
    checksum, the document's token count `doc_tokens`, `sequence_id`, its `offset` in the sequence,
    and the token `ids` as little-endian 32-bit integers. With `with_ids=False`, only the layout is
    returned and no tokens are shuffled. A chunk is split further if a sequence of such chunks would
    waste over `slack` tokens of their slots, so `slack=capacity` splits only oversized documents.

    Null or empty text is encoded as just `eos_id`. Every row is packed, including duplicates and
    rows with a null `doc_id`. Sequence ids are unique but not contiguous, and don't depend on the
    input partitioning.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("the capacity must be positive, and the slack not negative")
    shared_tokenizer = SharedTokenizer(docs.sparkSession, tokenizer)
    texts = select_texts(docs)
    num_shards = compute_num_shards(texts, shard_bytes)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer.encoder(library_encoder)
        for batch in rebatch_by_text_size(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"], eos_id)
            chunk_offsets = compute_piece_offsets(doc_offsets, capacity, slack)
            doc_indices = owners(chunk_offsets[:-1], doc_offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "ids": to_binary_array(token_ids.astype("<u4"), chunk_offsets),
                }
            )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_cols = ("length", "doc_id", "start", "ids_crc32", "doc_tokens")
        shard = shard.sort_by([(name, "ascending") for name in sort_cols])
        sequence_ids, offsets = harmonic_bin_pack(shard["length"].to_numpy(), capacity)
        shard = shard.append_column(
            "sequence_id", [sequence_ids * num_shards + shard["shard"].to_numpy()]
        )
        return shard.append_column("offset", [offsets])

    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    payload_cols = ["ids"] if with_ids else []
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).select(
        *metadata_cols,
        *payload_cols,
        pmod(xxhash64(*metadata_cols), lit(num_shards)).alias("shard"),
    )
    packed = chunks.groupBy("shard").applyInArrow(
        pack_shard, f"{chunks.schema.toDDL()}, sequence_id long, offset long"
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's `ids` padded to `capacity`, and chunk `lengths` for attention masks."""
    chunks = alias_passthrough_columns(chunks, "sequence_id", "offset", "length", "ids")
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def compute_piece_offsets(
    doc_offsets: np.ndarray, capacity: int, slack: int
) -> np.ndarray:
    """Return split offsets for concatenated documents: full sequences, then slot-sized chunks."""
    starts, ends = doc_offsets[:-1], doc_offsets[1:]
    num_full, remaining = np.divmod(ends - starts, capacity)
    split_points = [
        np.repeat(starts, num_full)
        + capacity * concat_ranges(np.zeros_like(num_full), num_full),
        ends[-1:],
    ]
    while remaining.any():
        ends = ends[remaining > 0]
        remaining = remaining[remaining > 0]
        split_points.append(ends - remaining)
        size_class = capacity // remaining
        within_slack = size_class * (capacity // size_class - remaining) <= slack
        remaining = np.where(within_slack, 0, remaining - capacity // (size_class + 1))
    return np.sort(np.concatenate(split_points))


def harmonic_bin_pack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset. `lengths` must be sorted in ascending order."""
    size_class = capacity // lengths
    class_starts = np.flatnonzero(run_start_mask(size_class))
    rank = concat_ranges(
        np.zeros_like(class_starts), np.diff(class_starts, append=len(size_class))
    )
    sequence_ids = np.cumsum(rank % size_class == 0) - 1
    sequence_starts = np.flatnonzero(rank % size_class == 0)
    prefix_sums = sizes_to_offsets(lengths)[:-1]
    offsets = prefix_sums - prefix_sums[sequence_starts][sequence_ids]

    is_incomplete = np.bincount(sequence_ids) < size_class[sequence_starts]
    open_bins = np.flatnonzero(is_incomplete)
    bin_loads = np.zeros(is_incomplete.sum(), np.int64)
    for i in np.flatnonzero(is_incomplete[sequence_ids])[::-1]:
        first_fit = np.argmax(bin_loads + lengths[i] <= capacity)
        sequence_ids[i], offsets[i] = open_bins[first_fit], bin_loads[first_fit]
        bin_loads[first_fit] += lengths[i]
    return sequence_ids, offsets
