"""The merge step of byte-pair encoding (BPE), on contiguous arrays of subword parts and ranks.

Each word is a row of parts, with a parallel row holding the merge rank of each adjacent pair. Each
step merges the lowest-ranked pair and recomputes the ranks on both sides of the merged part. Words
with the same number of parts are stacked into one matrix, so each step is vectorized across them.
"""

import heapq

import numpy as np
import pandas as pd

# Scanning is quadratic in word length, so the rare longer words use a heap.
MAX_SHORT_WORD_LENGTH = 64
TOMBSTONE = -1


class MergeTable:
    """BPE merge rules as `(left, right, merged)` rows of token ids, ordered by rank."""

    def __init__(self, merges: np.ndarray):
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._rank_of = dict(zip(self._pairs.tolist(), range(len(merges)), strict=True))
        self._merged = merges[:, 2]
        self._never = len(merges)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges per word, preserving word offsets. Unused slots hold `TOMBSTONE`."""
        tokens = np.full(len(symbols), TOMBSTONE, np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= MAX_SHORT_WORD_LENGTH
        self._merge_short(symbols, starts[is_short], lengths[is_short], tokens)
        for start, end in zip(starts[~is_short], offsets[1:][~is_short], strict=True):
            tokens[start:end] = self._merge_long(symbols[start:end].tolist())
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, self._never, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge short words in a matrix that shrinks by one column per step.

        A word is added once the matrix width matches its length. Each row ends in a `TOMBSTONE`
        sentinel that never merges. It serves as the last part's right neighbour and, at index -1,
        as the first part's left neighbour.
        """
        max_length = int(lengths.max(initial=0))
        active_starts = np.empty(0, np.int64)
        parts = ranks = np.empty((0, max_length + 1), np.int32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_parts = np.full((len(new_starts), width + 1), TOMBSTONE, np.int32)
            new_parts[:, :-1] = symbols[new_starts[:, None] + np.arange(width)]
            active_starts = np.concatenate([active_starts, new_starts])
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack(
                [ranks, self._ranks(new_parts, np.roll(new_parts, -1, axis=1))]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks.min(axis=1)
            done = min_ranks == self._never
            tokens[active_starts[done, None] + np.arange(width)] = parts[done, :-1]

            keep_mask = ~done[:, None] & (
                np.arange(width + 1) != merge_pos[:, None] + 1
            )
            parts = parts[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            active_starts = active_starts[~done]
            merge_pos = merge_pos[~done]
            rows = np.arange(len(parts))
            parts[rows, merge_pos] = self._merged[min_ranks[~done]]
            for left in (merge_pos - 1, merge_pos):
                ranks[rows, left] = self._ranks(
                    parts[rows, left], parts[rows, left + 1]
                )

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Merge one long word with a heap and a linked list, in the same order as `_merge_short`."""
        end = len(parts)
        parts = [*parts, TOMBSTONE]
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_rank(left: int) -> int:
            if parts[left] == TOMBSTONE:
                return self._never
            return self._rank_of.get(
                parts[left] << 32 | parts[next_pos[left]], self._never
            )

        heap = sorted((get_rank(left), left) for left in range(end))
        while heap[0][0] < self._never:
            min_rank, left = heapq.heappop(heap)
            if get_rank(left) == min_rank:
                right = next_pos[left]
                parts[left], parts[right] = int(self._merged[min_rank]), TOMBSTONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for neighbour in (prev_pos[left], left):
                    heapq.heappush(heap, (get_rank(neighbour), neighbour))
        return parts[:end]
