"""Task-local helpers for ragged arrays, stored as a flat array of values plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate amount of text a kernel processes at once, to bound memory usage.
SLICE_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of all occurrences of values that appear more than once."""
    order = np.argsort(values)
    repeat_indices = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Flag which of `length` positions lie in an interval. Starts must be unique, as must ends."""
    deltas = np.zeros(length + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each segment's bytes as one value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of rows totalling about `target_size` each. Oversized rows are never split."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a bounded amount of `text`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(
                np.diff(get_bytes_and_offsets(batch["text"])[1])
            )
        )
