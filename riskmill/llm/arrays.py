"""NumPy and Arrow helpers for ragged arrays, stored as a flat values array plus offsets."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Chunk size small enough for values to stay in the CPU cache between hashing steps.
_CACHED_VALUES = 1 << 14
_VECTORISED_BYTES = 64
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values.flatten()
    for start in range(0, len(mixed), _CACHED_VALUES):
        chunk = mixed[start : start + _CACHED_VALUES]
        chunk ^= chunk >> 30
        chunk *= np.uint64(0xBF58476D1CE4E5B9)
        chunk ^= chunk >> 27
        chunk *= np.uint64(0x94D049BB133111EB)
        chunk ^= chunk >> 31
    return mixed.reshape(values.shape)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row of non-negative integers."""
    multipliers = mix64(np.arange(1, len(columns) + 1, dtype=np.uint64)) | 1
    hashes = np.full(len(columns[0]), _GOLDEN_RATIO)
    for start in range(0, len(hashes), _CACHED_VALUES):
        chunk = slice(start, start + _CACHED_VALUES)
        for column, multiplier in zip(columns, multipliers):
            hashes[chunk] += column[chunk].astype(np.uint64) * multiplier
        hashes[chunk] = mix64(hashes[chunk])
    return hashes


def argsort_by_leading_bits(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit keys, ignoring the low bits needed to store an index.

    Packing each key's index into those bits and sorting is several times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


class HashGroups:
    """Groups of equal 64-bit hashes.

    ``distinct`` holds the unique hashes in ascending order, and ``examples`` holds the input index
    of one occurrence of each.
    """

    def __init__(self, hashes: np.ndarray):
        self._order = argsort_by_leading_bits(hashes)
        sorted_hashes = hashes.take(self._order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            exact_order = np.argsort(sorted_hashes, kind="stable")
            self._order = self._order.take(exact_order)
            sorted_hashes = sorted_hashes.take(exact_order)
        self._is_first = np.ones(len(hashes), dtype=bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=self._is_first[1:])
        self._firsts = np.flatnonzero(self._is_first)
        self.distinct, self.examples = sorted_hashes.take(
            self._firsts
        ), self._order.take(self._firsts)

    def numbers(self) -> np.ndarray:
        """Return the group index of each input hash."""
        group_indices = np.empty(len(self._order), dtype=np.int32)
        group_indices[self._order] = np.cumsum(self._is_first, dtype=np.int32) - 1
        return group_indices

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by group. Expects one integer per input hash."""
        prefix_sums = sizes_to_offsets(values.take(self._order))
        return np.diff(prefix_sums.take(self._firsts), append=prefix_sums[-1])


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, dtype=dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def hash_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span of ``data`` to 64 bits. Short spans are vectorised, 8 bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    seeds = sizes.astype(np.uint64) * _GOLDEN_RATIO
    hashes = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]) + seeds
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + sizes[i]])
    return mix64(hashes)


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode the lists in ``values`` as a binary column, or its rows if ``offsets`` is omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets, treating nulls as empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``keys`` so that no group spans multiple batches."""
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        if batch.num_rows:
            last_group_start = runs(*(batch[key].to_numpy() for key in keys))[-2]
            carryover = batch.slice(last_group_start)
            if last_group_start:
                yield batch.slice(0, last_group_start)
    if carryover is not None:
        yield carryover
