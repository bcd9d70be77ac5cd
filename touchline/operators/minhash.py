"""Find near-duplicate sets without an all-pairs comparison, using MinHash LSH (Broder, 1997).

Two sets with Jaccard similarity s share a bucket with probability 1 - (1 - s**10)**50. That is
99.7 percent at 0.8, but 3 in 10,000 at 0.3, so unrelated sets are almost never compared.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, transform, xxhash64

BANDS = 50
HASHES_PER_BAND = 10
_SEED = 38
# Sets are hashed in chunks of about this many tokens so that each chunk fits in the CPU cache.
_TOKENS_PER_CHUNK = 1 << 16


def compute_lsh_buckets(tokens: Column | str) -> Column:
    """Return one LSH bucket per band for a non-empty array of tokens."""
    return arrow_udf(_compute_batch_buckets, "array<bigint>")(
        transform(tokens, lambda t: xxhash64(t))
    )


def _compute_batch_buckets(sets: pa.Array) -> pa.Array:
    _, starts = np.unique(
        sets.offsets.to_numpy()[:-1] // _TOKENS_PER_CHUNK, return_index=True
    )
    chunks = [
        _compute_chunk_buckets(sets[start:end])
        for start, end in pairwise([*starts, len(sets)])
    ]
    buckets = np.concatenate([np.empty(0, np.int64), *chunks])
    return pa.ListArray.from_arrays(
        BANDS * np.arange(len(sets) + 1, dtype=np.int32), buckets
    )


def _compute_chunk_buckets(sets: pa.Array) -> np.ndarray:
    """Compute MinHash signatures for a chunk of sets and hash each band to a bucket.

    Multiplying by an odd number permutes 64-bit integers, so each multiplier is one permutation.
    """
    shape = (2, BANDS * HASHES_PER_BAND)
    multipliers, mixers = (
        np.random.default_rng(_SEED).integers(0, 2**64, shape, np.uint64) | 1
    )
    hashes = sets.flatten().to_numpy().view(np.uint64)
    starts = sets.offsets.to_numpy()[:-1]
    minhashes = [
        np.minimum.reduceat(hashes * factor, starts - starts[0])
        for factor in multipliers
    ]
    mixed = np.column_stack(minhashes) * mixers
    return mixed.reshape(-1, HASHES_PER_BAND).sum(axis=1).view(np.int64)
