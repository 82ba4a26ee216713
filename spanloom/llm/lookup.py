"""A hash table with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np

MISSING = -1

_FIBONACCI_MULTIPLIER = 0x9E3779B97F4A7C15


class IntegerMap:
    """Maps 64-bit integer keys to non-negative integers, using open addressing with linear probing."""

    def __init__(self) -> None:
        self._size = 0
        self._allocate(16)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._homes(keys)
        stored_keys, values = self._cells.take(slots, axis=0).T
        pending = np.flatnonzero((stored_keys != keys) & (values != MISSING))
        while len(pending):
            slots[pending] += 1
            stored_keys, stored_values = self._cells.take(
                slots[pending], axis=0, mode="wrap"
            ).T
            values[pending] = stored_values
            pending = pending[
                (stored_keys != keys[pending]) & (stored_values != MISSING)
            ]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. The keys must be distinct and not already in the table."""
        entries = np.column_stack([keys, values])
        self._size += len(entries)
        if 3 * self._size > len(self._cells):
            entries = np.vstack([self._cells[self._cells[:, 1] != MISSING], entries])
            self._allocate((3 * self._size).bit_length())
        slots = self._homes(entries[:, 0])
        while len(entries):
            is_free = self._cells[slots, 1] == MISSING
            self._cells[slots[is_free]] = entries[is_free]
            collided = ~is_free | (self._cells[slots, 0] != entries[:, 0])
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._cells)

    def _allocate(self, bits: int) -> None:
        self._shift = 64 - bits
        self._cells = np.full((1 << bits, 2), MISSING, np.int64)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _FIBONACCI_MULTIPLIER >> self._shift).view(
            np.int64
        )
