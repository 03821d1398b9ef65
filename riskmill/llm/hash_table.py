"""A compact hash table with vectorised batch lookups and inserts."""

import numpy as np

_EMPTY_KEY = 0


class HashTable:
    """An open-addressing hash table with linear probing and a maximum load factor of 0.5.

    Keys must be well-mixed 64-bit hashes.
    """

    def __init__(self, value_dtype: type | np.dtype):
        self._keys = np.zeros(2, dtype=np.uint64)
        self._values = np.zeros(2, dtype=value_dtype)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key (0 if missing) and the indices of the missing keys."""
        keys, slots = self._home(keys)
        initial_misses = pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending := pending[self._keys[slots[pending]] != _EMPTY_KEY]):
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return (
            self._values[slots],
            initial_misses[self._keys[slots[initial_misses]] == _EMPTY_KEY],
        )

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self._count += len(keys)
        if 2 * self._count > len(self._keys):
            is_occupied = self._keys != _EMPTY_KEY
            keys = np.concatenate([self._keys[is_occupied], keys])
            values = np.concatenate([self._values[is_occupied], values])
            self._keys = np.zeros(
                1 << (2 * self._count - 1).bit_length(), dtype=np.uint64
            )
            self._values = np.zeros(len(self._keys), dtype=self._values.dtype)
        # The last write to a slot wins, so insert in reverse to give earlier keys shorter probes.
        (keys, slots), values = self._home(keys[::-1]), values[::-1]
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_KEY
            self._keys[slots[is_empty]] = keys[is_empty]
            is_inserted = self._keys[slots] == keys
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) & (len(self._keys) - 1)

    def _home(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.maximum(keys, _EMPTY_KEY + 1)
        return keys, keys.view(np.int64) & (len(self._keys) - 1)
