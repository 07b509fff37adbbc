"""Words and their successors in a compact trie of Elias-Fano sequences.

An Elias-Fano sequence keeps sorted numbers in about two bits each more than
the average gap needs: low bits as they are, high bits as runs in one bit string.
``SuccessorTrie`` has a level of contexts and a level of the words that follow
them, joined by pointers, with a quantised log probability per follower.  All
levels lie in one block of memory, which may be a mapped file.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Steps of a log10 probability; 16 bits reach down to 10^-16.
STEPS = 4096
_ONE = np.uint64(1)


def _select(words: np.ndarray, before: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Positions of the ``nth`` set bits; ``before`` counts those before each word."""
    word = np.searchsorted(before, nth, side="right") - 1
    rest, bits, at = nth - before[word], words[word], word * 64
    for half in (32, 16, 8, 4, 2, 1):
        low = bits & np.uint64((1 << half) - 1)
        count = np.bitwise_count(low).astype(np.int64)
        above = rest >= count
        rest = rest - np.where(above, count, 0)
        bits = np.where(above, bits >> np.uint64(half), low)
        at = at + np.where(above, half, 0)
    return at


class Sequence:
    """Non-decreasing whole numbers, kept in ``block`` from ``start`` on."""

    def __init__(self, block: np.ndarray, start: int = 0):
        self.size, self.shift, n_low, n_high = (int(x) for x in block[start:start + 4])
        self.low = block[start + 4:start + 4 + n_low]
        self.high = block[start + 4 + n_low:start + 4 + n_low + n_high]
        self.end = start + 4 + n_low + n_high
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
        self.ones, self.zeros = ones, np.arange(len(ones)) * 64 - ones
        self.groups = int(self.zeros[-1])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        size = len(values)
        top = int(values[-1]) + 1 if size else 1
        shift = max(0, (top // max(size, 1)).bit_length() - 1)
        low = np.zeros((size * shift // 64 + 2) * 64, dtype=np.uint8)
        for k in range(shift):
            low[k:size * shift:shift] = values >> k & 1
        high = np.zeros(((top >> shift) + size + 1 + 63) // 64 * 64, dtype=np.uint8)
        high[(values >> shift) + np.arange(size)] = 1
        low, high = (np.packbits(bits, bitorder="little").view("<u8") for bits in (low, high))
        return np.concatenate([np.array([size, shift, len(low), len(high)], dtype="<u8"), low, high])

    def _lows(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.shift
        word, inside = bit >> 6, (bit & 63).astype(np.uint64)
        pair = self.low[word] >> inside | self.low[word + 1] << _ONE << (np.uint64(63) - inside)
        return (pair & np.uint64((1 << self.shift) - 1)).astype(np.int64)

    def values(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        return (_select(self.high, self.ones, at) - at << self.shift) + self._lows(at)

    def _group(self, high: np.ndarray) -> np.ndarray:
        """Position of the first number with at least these high bits."""
        inner = np.clip(high, 1, self.groups) - 1
        return np.where(high > 0, _select(~self.high, self.zeros, inner) - inner, 0)

    def successors(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """In each range of positions, the first whose number is not below the value; ``end`` if there is none."""
        high, low = values >> self.shift, values & (1 << self.shift) - 1
        left, right = (np.clip(self._group(h), begin, end) for h in (high, high + 1))
        while (open_ := left < right).any():
            middle = left + right >> 1
            less = self._lows(np.where(open_, middle, 0)) < low
            left, right = np.where(open_ & less, middle + 1, left), np.where(open_ & ~less, middle, right)
        return left


class SuccessorTrie:
    def __init__(self, block: np.ndarray):
        self.contexts = Sequence(block)
        self.pointers = Sequence(block, self.contexts.end)
        self.words = Sequence(block, self.pointers.end)
        self.levels = block[self.words.end:].view("<u2")

    @staticmethod
    def encode(contexts: np.ndarray, words: np.ndarray, logs: np.ndarray) -> bytes:
        """Pairs in ascending order, each once, with the log10 probability of the word after the context."""
        first = np.flatnonzero(np.diff(contexts, prepend=-1))
        pointers = np.append(first, len(contexts))
        # Within a context, words count from the last number of the context before, so that all are ascending.
        last = words[pointers[1:] - 1]
        start = np.cumsum(last) - last
        values = words + np.repeat(start, np.diff(pointers))
        levels = np.zeros((len(logs) + 3) // 4 * 4, dtype="<u2")
        levels[:len(logs)] = np.clip(np.rint(-logs * STEPS), 0, 65535)
        return np.concatenate([Sequence.encode(contexts[first]), Sequence.encode(pointers), Sequence.encode(values),
                               levels.view("<u8")]).tobytes()

    @classmethod
    def mapped(cls, data: bytes) -> "SuccessorTrie":
        """The trie in a mapped file without a name, which goes when it is no longer used."""
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            return cls(np.memmap(file, dtype="<u8", mode="r"))

    def logs(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The log10 probability of each word after its context, NaN for pairs that the trie lacks."""
        if not self.contexts.size or not len(contexts):
            return np.full(len(contexts), np.nan)
        asked, which = np.unique(contexts, return_inverse=True)
        at = self.contexts.successors(asked, np.zeros_like(asked), np.full_like(asked, self.contexts.size))
        here = np.minimum(at, self.contexts.size - 1)
        known = (at == here) & (self.contexts.values(here) == asked)
        begin = self.pointers.values(here)
        end = np.where(known, self.pointers.values(here + 1), begin)
        start = np.where(begin > 0, self.words.values(np.maximum(begin - 1, 0)), 0)
        target, stop = words + start[which], end[which]
        found = self.words.successors(target, begin[which], stop)
        inner = np.minimum(found, self.words.size - 1)
        hit = (found < stop) & (self.words.values(inner) == target)
        return np.where(hit, self.levels[inner] / -STEPS, np.nan)
