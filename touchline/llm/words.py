"""Split batches of texts into words and compute Rabin-Karp hashes of word windows."""

import numpy as np
import pyarrow as pa
import xxhash

from touchline.llm.corpus import WHITESPACE
from touchline.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)

# Any odd base is invertible modulo 2^64; this one is the golden ratio constant.
_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))


class WordBatch:
    """The flattened words of a batch of texts. Text `n` spans words `bounds[n]:bounds[n + 1]`.

    `ids` holds each word's index in `vocabulary`, and `first_bytes` its byte offset in `data`.
    `data` holds the concatenated text bytes, with per-text offsets in `byte_bounds`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_bounds = get_bytes_and_offsets(texts)
        in_word = _IS_WORD_BYTE[self.data]
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.first_bytes = np.flatnonzero(in_word & ~continues_word[:-1])
        self.bounds = np.searchsorted(self.first_bytes, self.byte_bounds)
        self.counts = np.diff(self.bounds)

        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.first_bytes
        encoded = to_binary_array(
            self.data[in_word], sizes_to_offsets(lengths)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word range `[start, end)`, stable across batches.

        This is a polynomial hash of the per-word hashes, computed as a difference of prefix sums,
        so each window costs O(1) regardless of its width. Different seeds give independent hashes.
        """
        vocab_words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocab_words], np.uint64
        )
        prefix_sums = np.zeros(len(self.ids) + 1, np.uint64)
        np.cumsum(word_hashes[self.ids] * self._powers(_HASH_BASE), out=prefix_sums[1:])
        inverse_powers = self._powers(pow(_HASH_BASE, -1, 2**64))[starts]
        return _mix_hashes((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.ids), base, np.uint64))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that overlapping windows get uncorrelated hashes."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(32))
