"""A cuckoo filter over 64-bit keys: a small set summary that also supports removal."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MIX = 0x5BD1E9955BD1E995


class CuckooFilter:
    """Keeps a 16-bit print of each key in one of two buckets.

    ``contains`` is never wrong about a key that was added; about one absent key
    in 8,000 is reported too. ``add`` returns False when no slot could be freed;
    the filter must then be built anew with more buckets.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` at about half load."""
        buckets = 1 << max(4, int(max(1, keys) * 2 / SLOTS).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * MIX >> 16)) & (len(self.table) - 1)

    def _places(self, key: int) -> tuple[int, int, int]:
        key &= (1 << 64) - 1
        mark, bucket = (key >> 48) or 1, key & (len(self.table) - 1)
        return mark, bucket, self._other(bucket, mark)

    def add(self, key: int) -> bool:
        mark, first, second = self._places(key)
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for step in range(500):
            slot = step % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        """Take out one copy of a key that was added."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def contains(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        mask = np.uint64(len(self.table) - 1)
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & mask
        # The product wraps at 64 bits here; only bits 16 to 47 of it are used, which are the same.
        second = (first ^ ((marks * np.uint64(MIX)) >> np.uint64(16))) & mask
        marks = marks.astype(np.uint16)[:, None]
        return ((self.table[first] == marks) | (self.table[second] == marks)).any(axis=1)
