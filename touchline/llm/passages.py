"""Remove passages that occur more than once in a corpus by hashing sliding windows of words.

There is a window for nearly every word, so the plan minimizes the bytes shuffled per window:

1. Partition texts into shards of bounded size. Each shard hashes its windows and emits its distinct
   hashes as one packed row (a packet) per bucket. However common a passage is, its bucket receives
   it at most once per shard.
2. Each bucket finds its duplicate hashes and returns their indices within each shard's packet.
3. Each shard rehashes its windows, which avoids shuffling word positions, and removes the repeats.

A second, independent hash selects the bucket, and the bucket count scales with the corpus. A window
can therefore collide only with the few million in its own bucket: a probability of about 1 in
5 * 10^12 at any corpus size. Packets depend only on a shard's texts, so retries are deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from touchline.llm.corpus import compute_num_shards, select_texts
from touchline.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    interval_mask,
    to_list_array,
    duplicate_mask,
    owners,
    run_start_mask,
    segment_sums,
)
from touchline.llm.words import WordBatch
from touchline.operators.skew import repartition_and_group

SHARD_BYTES = 8 << 20
# Counting needs far less memory per window than hashing does.
SHARDS_PER_BUCKET = 3

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window of `width` words that occurs more than once.

    All occurrences are removed, including the first and repeats within one document. Returns one
    row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed`, and the maximal
    half-open `removed` intervals of word indices. Each word is removed with its trailing
    whitespace; all other whitespace is preserved.

    Null text is returned as an empty string, and texts shorter than a window are unchanged. Ids are
    passed through, so they may be null or non-unique; duplicate rows count as repeats.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        compute_num_shards(texts, shard_bytes), SHARDS_PER_BUCKET * parallelism
    )
    num_buckets = num_shards // SHARDS_PER_BUCKET

    def bucket_window_hashes(shard: pa.Table) -> pa.Table:
        return _ShardWindows(shard, width, num_buckets).packets()

    def remove_repeats(shard: pa.Table, matches: pa.Table) -> pa.Table:
        windows = _ShardWindows(shard, width, num_buckets)
        return _remove_words(
            shard["doc_id"], windows.words, windows.repeated_words(matches)
        )

    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards))
    sharded = repartition_and_group(texts.withColumn("shard", shard_id), ["shard"])
    packets = sharded.applyInArrow(
        bucket_window_hashes, "shard long, bucket long, hashes binary"
    )
    matches = packets.groupBy("bucket").applyInArrow(
        _find_shared_hashes, "shard long, bucket long, places binary"
    )
    return sharded.cogroup(matches.groupBy("shard")).applyInArrow(
        remove_repeats, _RESULT_SCHEMA
    )


class _ShardWindows:
    """A shard's word windows, sorted by bucket and hash."""

    def __init__(self, shard: pa.Table, width: int, num_buckets: int):
        self.shard = shard["shard"][0]
        self.width = width
        self.words = WordBatch(shard["text"])
        starts = self.words.window_starts(width)
        hashes = self.words.hashes(starts, starts + width)
        bucket = self.words.hashes(starts, starts + width, seed=1) % np.uint64(
            num_buckets
        )
        bucket = bucket.astype(np.min_scalar_type(num_buckets))
        order = np.argsort(hashes)
        order = order[np.argsort(bucket[order], kind="stable")]
        self.starts = starts[order]
        hashes = hashes[order]
        bucket = bucket[order]

        distinct_indices = np.flatnonzero(run_start_mask(bucket, hashes))
        self.hashes = hashes[distinct_indices]
        self.bucket = bucket[distinct_indices]
        self.copies = np.diff(distinct_indices, append=len(order))

    def packets(self) -> pa.Table:
        """Return the distinct hashes, packed into one row per bucket."""
        bucket_starts = np.flatnonzero(run_start_mask(self.bucket))
        return pa.table(
            {
                "shard": pa.repeat(self.shard, len(bucket_starts)),
                "bucket": self.bucket[bucket_starts].astype(np.int64),
                "hashes": to_binary_array(
                    self.hashes, np.append(bucket_starts, len(self.hashes))
                ),
            }
        )

    def repeated_words(self, matches: pa.Table) -> np.ndarray:
        """Return a mask of the words covered by a window repeated within or across shards."""
        is_repeated = self.copies > 1
        if matches.num_rows:
            index_bytes, offsets = get_bytes_and_offsets(matches["places"])
            packet_starts = np.searchsorted(self.bucket, matches["bucket"].to_numpy())
            is_repeated[
                np.repeat(packet_starts, np.diff(offsets) // 4)
                + index_bytes.view("<u4")
            ] = True
        starts = self.starts[np.repeat(is_repeated, self.copies)]
        return interval_mask(starts, starts + self.width, len(self.words.ids))


def _find_shared_hashes(packets: pa.Table) -> pa.Table:
    """For each packet in a bucket, return the indices of hashes also found in another packet."""
    data, offsets = get_bytes_and_offsets(packets["hashes"])
    offsets = offsets // 8
    duplicate_indices = np.flatnonzero(duplicate_mask(data.view(np.uint64)))
    match_offsets = np.searchsorted(duplicate_indices, offsets)
    local_indices = (
        duplicate_indices - offsets[owners(duplicate_indices, offsets)]
    ).astype("<u4")
    matches = packets.drop_columns("hashes").append_column(
        "places", to_binary_array(local_indices, match_offsets)
    )
    return matches.filter(np.diff(match_offsets) > 0)


def _remove_words(
    doc_ids: pa.ChunkedArray, words: WordBatch, removal_mask: np.ndarray
) -> pa.Table:
    """Merge the masked words into maximal intervals and remove them from the texts."""
    doc_indices = np.repeat(np.arange(len(doc_ids)), words.counts)
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(doc_indices, removal_mask)), len(removal_mask)
    )
    starts, ends = (
        bounds[removal_mask[run_offsets[:-1]]]
        for bounds in (run_offsets[:-1], run_offsets[1:])
    )
    span_offsets = np.searchsorted(starts, words.bounds)

    word_byte_offsets = np.append(words.first_bytes, len(words.data))
    byte_starts = word_byte_offsets[starts]
    byte_ends = np.minimum(
        word_byte_offsets[ends], words.byte_bounds[doc_indices[starts] + 1]
    )
    remaining_bytes = words.data[
        ~interval_mask(byte_starts, byte_ends, len(words.data))
    ]
    remaining_offsets = (
        words.byte_bounds - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    doc_starts = words.bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "text": to_binary_array(remaining_bytes, remaining_offsets).view(
                pa.string()
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(ends - starts, span_offsets),
            "removed": to_list_array(spans, span_offsets),
        }
    )
