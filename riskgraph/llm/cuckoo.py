"""Cuckoo filters over 128-bit keys: approximate sets that support deletion."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SLOTS = 4
FULLEST = 0.9
MOVES = 500
FIRST_BUCKETS = 16


class CuckooFilter:
    """A set of 128-bit keys, each kept as 16 bits in one of two buckets of one table.

    It answers "yes" for every key it holds and for about one other key in ten
    thousand.  A key's bits can't be placed in a larger table, so a full filter takes
    no more keys: ``holding`` then makes a larger one from the keys themselves.
    """

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros((FIRST_BUCKETS, SLOTS), dtype="<u2") if table is None else table
        self.held = int(np.count_nonzero(self.table))

    @classmethod
    def holding(cls, keys: Iterable[tuple[int, int]]) -> "CuckooFilter":
        """A filter with these different keys and room for half as many more."""
        keys, buckets = list(keys), FIRST_BUCKETS
        while buckets * SLOTS * FULLEST < 1.5 * len(keys):
            buckets *= 2
        while True:
            table = cls(np.zeros((buckets, SLOTS), dtype="<u2"))
            if all(table.add(hi, lo) for hi, lo in keys):
                return table
            buckets *= 2

    @staticmethod
    def _mark(lo):
        """The 16 bits kept of a key, never 0."""
        return (lo & 0xFFFF) + ((lo & 0xFFFF) == 0)

    def _other(self, bucket, mark):
        return (bucket ^ (mark * 0x5BD1)) & (len(self.table) - 1)

    def add(self, hi: int, lo: int) -> bool:
        """Put in a key that is not there yet; False, and nothing changes, if there is no room."""
        if self.held >= FULLEST * self.table.size:
            return False
        table, mark = self.table, int(self._mark(lo))
        bucket = hi & (len(table) - 1)
        moved = []
        for step in range(MOVES):
            for at in (bucket, self._other(bucket, mark)):
                free = np.flatnonzero(table[at] == 0)
                if len(free):
                    table[at, free[0]] = mark
                    self.held += 1
                    return True
            slot = step % SLOTS
            moved.append((at, slot))
            mark, table[at, slot] = int(table[at, slot]), mark
            bucket = at
        for at, slot in reversed(moved):
            mark, table[at, slot] = int(table[at, slot]), mark
        return False

    def remove(self, hi: int, lo: int) -> None:
        """Take out a key that was added.  Another key with the same bits in the same buckets keeps its own."""
        mark = int(self._mark(lo))
        bucket = hi & (len(self.table) - 1)
        for at in (bucket, self._other(bucket, mark)):
            slots = np.flatnonzero(self.table[at] == mark)
            if len(slots):
                self.table[at, slots[0]] = 0
                self.held -= 1
                return

    def holds(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """For arrays of signed 64-bit halves, whether each key may be in the set."""
        mark = self._mark(lo)
        bucket = hi & (len(self.table) - 1)
        return np.logical_or(*((self.table[at] == mark[:, None]).any(axis=1) for at in (bucket, self._other(bucket, mark))))

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, dtype="<u2").reshape(-1, SLOTS).copy())
