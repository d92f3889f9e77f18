"""Elias-Fano coding of ascending integers with a select directory."""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BYTES = 64


def encode(values: np.ndarray) -> bytes:
    """``values`` (ascending, from 0 on) in about 2 + log2(greatest / number) bits each.

    Layout: number of values, width of the low part, number of directory entries
    and bytes of each (unsigned 64-bit), the directory (ones of the high part before
    each block of 64 bytes), the low parts, and the high parts in unary.
    """
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    low = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    high = np.zeros((top >> width) + n + 1, np.uint8)
    high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
    packed = np.packbits(high)
    ones = np.bitwise_count(packed).astype(np.uint64)
    directory = np.concatenate([[0], np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BYTES)).cumsum()[:-1]])
    entry = np.min_scalar_type(n).newbyteorder("<")
    return (struct.pack("<QQQQ", n, width, len(directory), entry.itemsize) + directory.astype(entry).tobytes()
            + np.packbits(low).tobytes() + packed.tobytes())


class EliasFano:
    """Reads single values, or all of them, from what ``encode`` gives."""

    def __init__(self, data: bytes):
        self.n, self.width, blocks, entry = struct.unpack_from("<QQQQ", data)
        self.directory = np.frombuffer(data, f"<u{entry}", blocks, 32)
        start, low_bytes = 32 + entry * blocks, -(-self.n * self.width // 8)
        self.low = np.frombuffer(data, np.uint8, low_bytes, start)
        self.high = np.frombuffer(data, np.uint8, offset=start + low_bytes)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        return int(self.select(i, i + 1)[0])

    def select(self, first: int, end: int) -> np.ndarray:
        """Values ``first`` to ``end`` - 1: a directory search, and only the blocks that hold them are unpacked."""
        if not 0 <= first < end <= self.n:
            raise IndexError((first, end))
        a, b = (int(np.searchsorted(self.directory, i, "right")) - 1 for i in (first, end - 1))
        ones = np.flatnonzero(np.unpackbits(self.high[a * BLOCK_BYTES:(b + 1) * BLOCK_BYTES]))
        ones = ones[first - int(self.directory[a]):end - int(self.directory[a])] + a * BLOCK_BYTES * 8
        at = first * self.width
        bits = np.unpackbits(self.low[at // 8:(end * self.width + 7) // 8])[at % 8:at % 8 + (end - first) * self.width]
        low = (bits.reshape(end - first, self.width).astype(np.int64) << np.arange(self.width)).sum(axis=1, dtype=np.int64)
        return ((ones - np.arange(first, end)) << self.width) + low
