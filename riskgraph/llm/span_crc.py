"""CRC-32 of many byte spans at once.

CRC-32 is linear up to a constant for the length: a byte adds the same 32 bits
whatever stands around it, depending only on its distance from the span's end.
``Crc32`` keeps these contributions in a table and takes their exclusive or
over each span.  A span longer than the table is cut into blocks; the value of
the blocks so far moves on by one block length before the next one is added.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64
# Bytes for which index arrays exist at a time.
AT_ONCE = 1 << 20


class Crc32:
    def __init__(self):
        zeros = [zlib.crc32(bytes(n)) for n in range(BLOCK + 1)]
        self.by_length = np.array(zeros, dtype=np.uint32)
        # At [distance * 256 + byte]: what the byte adds.
        self.added = np.array([zlib.crc32(bytes([b]) + bytes(d)) ^ zeros[d + 1] for d in range(BLOCK) for b in range(256)],
                              dtype=np.uint32)

    def _blocks(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What each span of 1 to ``BLOCK`` bytes adds, without the constant for its length."""
        ends = np.cumsum(sizes)
        nth = np.arange(ends[-1])
        firsts = ends - sizes
        at = nth + np.repeat(starts - firsts, sizes)
        distance = np.repeat(ends - 1, sizes) - nth
        return np.bitwise_xor.reduceat(self.added[distance * 256 + data[at]], firsts)

    def _moved(self, value: np.ndarray) -> np.ndarray:
        """Values after another block of zero bytes."""
        moved = np.zeros_like(value)
        for k in range(4):
            moved ^= self.added[(BLOCK - 1 - k) * 256 + (value >> np.uint32(8 * k) & np.uint32(255))]
        return moved

    def _part(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        if sizes.max() <= BLOCK:
            return self._blocks(data, starts, sizes) ^ self.by_length[sizes]
        # The first block takes what the others, all of full length, leave over.
        blocks = (sizes + BLOCK - 1) // BLOCK
        head = sizes - (blocks - 1) * BLOCK
        first = np.cumsum(blocks) - blocks
        nth = np.arange(blocks.sum()) - np.repeat(first, blocks)
        begins = np.repeat(starts, blocks) + np.where(nth > 0, np.repeat(head, blocks) + (nth - 1) * BLOCK, 0)
        each = self._blocks(data, begins, np.where(nth > 0, BLOCK, np.repeat(head, blocks)))
        value, open_ = each[first], np.flatnonzero(blocks > 1)
        k = 1
        while len(open_):
            value[open_] = self._moved(value[open_]) ^ each[first[open_] + k]
            k += 1
            open_ = open_[blocks[open_] > k]
        lengths, which = np.unique(sizes, return_inverse=True)
        return value ^ np.array([zlib.crc32(bytes(n)) for n in lengths.tolist()], dtype=np.uint32)[which]

    def of(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The CRC-32 of ``data[start:start + size]`` for each span; sizes are 1 or more and spans may overlap."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint32)
        group = np.cumsum(sizes) // AT_ONCE
        cuts = np.flatnonzero(np.diff(group)) + 1
        return np.concatenate([self._part(data, s, n) for s, n in zip(np.split(starts, cuts), np.split(sizes, cuts))])
