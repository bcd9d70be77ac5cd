"""Bit-packed token id files, using only as many bits per id as the vocabulary requires.

    block 0 | block 1 | ... | byte offset of each block, plus the end offset (uint64) | trailer

Each block holds a fixed number of ids; the last may hold fewer. Id `n` of a block starts at bit
`n * width`, least significant bit first. The trailer holds the id count (uint64), the ids per block
(uint32), the bit width (uint32) and four magic bytes. All numbers are little-endian.
"""

import struct
from typing import BinaryIO

import numpy as np

IDS_PER_BLOCK = 1 << 16
MAGIC = b"IDS1"
_TRAILER_FORMAT = "<QII4s"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack the ids into `width` bits each, zero-padding the last byte."""
    if not 1 <= width <= 32 or len(ids) and (ids.min() < 0 or int(ids.max()) >> width):
        raise ValueError(f"the ids don't fit into {width} bits")
    id_groups = np.pad(ids, (0, -len(ids) % 8)).astype("<u8").reshape(-1, 8)
    packed = np.zeros((len(id_groups), width), np.uint8)
    for lane in range(8):
        offset, shift = divmod(lane * width, 8)
        size = (shift + width + 7) // 8
        shifted = id_groups[:, lane] << np.uint64(shift)
        packed[:, offset : offset + size] |= shifted.view(np.uint8).reshape(-1, 8)[
            :, :size
        ]
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_bits(packed: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids.

    Eight ids fill exactly `width` bytes, so a single strided view reads every eighth id.
    """
    id_groups = np.empty(((count + 7) // 8, 8), "<u4")
    padded = packed + bytes(width + 8)
    for lane in range(8):
        offset, shift = divmod(lane * width, 8)
        words = np.ndarray(len(id_groups), "<u8", padded, offset, (width,))
        id_groups[:, lane] = words >> np.uint64(shift) & np.uint64(2**width - 1)
    return id_groups.ravel()[:count]


class PackedWriter:
    """Writes one bit-packed file, buffering less than one block of ids between appends."""

    def __init__(self, file: BinaryIO, width: int, block_ids: int = IDS_PER_BLOCK):
        self.count = 0
        self._file = file
        self._width = width
        self._block_ids = block_ids
        self._offsets = [0]
        self._waiting = np.empty(0, np.int64)

    def append(self, ids: np.ndarray) -> None:
        """Append ids and write any full blocks."""
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the offsets and the trailer."""
        if len(self._waiting):
            self._write_block()
        self._file.write(np.array(self._offsets, "<u8").tobytes())
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT, self.count, self._block_ids, self._width, MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        self._offsets.append(
            self._offsets[-1] + self._file.write(pack_bits(block, self._width))
        )


class PackedReader:
    """Reads any range of ids from a bit-packed file, fetching only the overlapping blocks."""

    def __init__(self, file: BinaryIO):
        self._file, self._held = file, (None, None)
        trailer_offset = file.seek(0, 2) - struct.calcsize(_TRAILER_FORMAT)
        trailer = self._bytes(max(trailer_offset, 0), struct.calcsize(_TRAILER_FORMAT))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete file of packed token ids")
        self.count, self._block_ids, self.width, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        size = 8 * (-(-self.count // self._block_ids) + 1)
        self._offsets = np.frombuffer(
            self._bytes(trailer_offset - size, size), "<u8"
        ).tolist()

    def read(self, start: int, count: int) -> np.ndarray:
        """Read `count` ids starting at index `start`."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"ids {start} to {start + count} of a file that has {self.count}"
            )
        block_size = self._block_ids
        parts = [np.empty(0, "<u4")]
        for block_start in range(start - start % block_size, start + count, block_size):
            parts.append(
                self._block(block_start // block_size)[
                    max(start - block_start, 0) : start + count - block_start
                ]
            )
        return np.concatenate(parts)

    def _block(self, index: int) -> np.ndarray:
        if self._held[0] != index:
            start, end = self._offsets[index : index + 2]
            count = min(self._block_ids, self.count - index * self._block_ids)
            self._held = index, unpack_bits(
                self._bytes(start, end - start), self.width, count
            )
        return self._held[1]

    def _bytes(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
