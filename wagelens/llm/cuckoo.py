"""A cuckoo filter: a compact set of 64-bit keys that can forget them again."""

from __future__ import annotations

import numpy as np

from .words import mix

SLOTS = 4
MOVES = 200


class CuckooFilter:
    """Remembers a 16-bit mark of each key in one of two buckets.

    A key that was added is always found; another is found with a chance of about
    8 in 65,536. Only keys that were added may be removed. When a table is full, a
    new one of twice the size follows it.
    """

    def __init__(self, tables: list[np.ndarray] | None = None):
        self.tables = tables or []

    @classmethod
    def from_bytes(cls, data: bytes | None) -> CuckooFilter:
        tables, at = [], 0
        while data and at < len(data):
            size = int.from_bytes(data[at : at + 8], "little")
            tables.append(np.frombuffer(data, np.uint16, size * SLOTS, at + 8).reshape(size, SLOTS).copy())
            at += 8 + 2 * size * SLOTS
        return cls(tables)

    def to_bytes(self) -> bytes:
        return b"".join(len(table).to_bytes(8, "little") + table.tobytes() for table in self.tables)

    @staticmethod
    def _places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark and both buckets of each key; each bucket follows from the mark and the other."""
        hashes = mix(keys.view(np.uint64))
        marks = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes & np.uint64(size - 1)).astype(np.int64)
        return marks, first, first ^ _step(marks, size)

    def __contains__(self, key: int) -> bool:
        return bool(self.found(np.array([key], dtype=np.int64))[0])

    def found(self, keys: np.ndarray) -> np.ndarray:
        """For each key whether it may have been added."""
        seen = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            marks, first, second = self._places(keys, len(table))
            seen |= ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)
        return seen

    def add(self, keys: np.ndarray) -> None:
        if not self.tables and len(keys):
            self._grow(len(keys))
        while len(keys):
            table = self.tables[-1]
            places = zip(*(column.tolist() for column in self._places(keys, len(table))))
            done = next((i for i, place in enumerate(places) if not self._put(table, *place)), len(keys))
            keys = keys[done:]
            if len(keys):
                self._grow(2 * len(table) * SLOTS)

    def _grow(self, keys: int) -> None:
        size = 1 << max(3, int(keys * 1.2 / SLOTS).bit_length())
        self.tables.append(np.zeros((size, SLOTS), dtype=np.uint16))

    @staticmethod
    def _put(table: np.ndarray, mark: int, bucket: int, other: int) -> bool:
        """Place a mark, moving others to their second bucket; undone if no place is found."""
        for place in (bucket, other):
            free = np.flatnonzero(table[place] == 0)
            if len(free):
                table[place, free[0]] = mark
                return True
        moved = []
        for turn in range(MOVES):
            slot = turn % SLOTS
            moved.append((bucket, slot, int(table[bucket, slot])))
            table[bucket, slot], mark = mark, moved[-1][2]
            bucket ^= int(_step(np.array([mark], np.uint16), len(table))[0])
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        for place, slot, before in reversed(moved):
            table[place, slot] = before
        return False

    def remove(self, keys: np.ndarray) -> None:
        for key in keys:
            for table in reversed(self.tables):
                mark, first, second = (int(x[0]) for x in self._places(np.array([key], np.int64), len(table)))
                held = [(place, slot) for place in (first, second) for slot in np.flatnonzero(table[place] == mark)]
                if held:
                    table[held[0]] = 0
                    break


def _step(marks: np.ndarray, size: int) -> np.ndarray:
    """How far a mark's two buckets lie apart, as a bit pattern."""
    return (mix(marks.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
