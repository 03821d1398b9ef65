"""Read-only maps from 64-bit hashes to integer rows, backed by sorted, memory-mapped arrays.

The hash space is divided evenly into shards, one file each. Within a shard, the leading bits of a
hash select a bucket of 8 to 16 entries, so only the next 32 bits need to be stored. This gives a
false positive rate of about 1 in 300 million lookups. Value rows are dictionary-encoded: each
distinct row is stored once and entries hold its index. Each entry takes about six bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

from riskmill.llm.arrays import (
    HashGroups,
    downcast_unsigned,
    sizes_to_offsets,
    hash_rows,
    runs,
)
from riskmill.llm.storage import created, ensure_local_copy, load_array

MAX_MAPPED_SHARDS = 20_000

_BUCKET_ENTRIES = 16
_HEADER_FIELDS = 6


@dataclass(frozen=True)
class ShardedHashMap:
    """A hash map sharded across ``prefix``-N files, with ``columns`` integers per value."""

    prefix: str
    shards: int
    columns: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard ID for each key."""
        return (keys >> 1) // self._width

    @property
    def _width(self) -> np.uint64:
        return np.uint64(-(-(1 << 63) // self.shards))

    def _within_shard(self, keys: np.ndarray, shard_id: int) -> np.ndarray:
        """Rescale a shard's keys to the full 64-bit range, preserving their order."""
        return ((keys >> 1) - np.uint64(shard_id) * self._width) * np.uint64(
            2 * self.shards
        )

    def _file(self, shard_id: int) -> str:
        return f"{self.prefix}-{shard_id:06d}"

    def write_shard(
        self, shard_id: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from its sorted, distinct ``keys`` and their ``values`` columns."""
        bucket_bits = max((len(keys) // _BUCKET_ENTRIES).bit_length(), 1)
        buckets, remainders = _split(self._within_shard(keys, shard_id), bucket_bits)
        value_groups = HashGroups(hash_rows(values))
        distinct_rows = np.stack(
            [column[value_groups.examples] for column in values], axis=1
        )
        codes = downcast_unsigned(value_groups.numbers())
        value_bytes = max(downcast_unsigned(distinct_rows).itemsize, 4)
        header = np.array(
            [
                bucket_bits,
                len(keys),
                len(distinct_rows),
                self.columns,
                value_bytes,
                codes.itemsize,
            ]
        )
        with created(self._file(shard_id)) as stream:
            stream.write(header.astype("<i8"))
            stream.write(distinct_rows.astype(f"<u{value_bytes}").ravel())
            stream.write(
                sizes_to_offsets(
                    np.bincount(buckets, minlength=1 << bucket_bits)
                ).astype("<u4")
            )
            stream.write(remainders.astype("<u4"))
            stream.write(codes.astype(f"<u{codes.itemsize}"))

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's value row, or zeros if it is missing. Shard files are read in order."""
        key_groups = HashGroups(keys)
        distinct_keys = key_groups.distinct
        results = np.zeros((len(distinct_keys), self.columns), dtype=np.int64)
        shard_ids = self.shard_of(distinct_keys)
        for start, stop in pairwise(runs(shard_ids).tolist()):
            shard_id = int(shard_ids[start])
            shard_keys = self._within_shard(distinct_keys[start:stop], shard_id)
            _load_shard(self._file(shard_id)).fill(shard_keys, results[start:stop])
        return results.take(key_groups.numbers(), axis=0)

    def value_counts(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct value rows and the number of entries for each."""
        shard = _Shard(load_array(self._file(shard_id)))
        counts = np.bincount(shard.codes, minlength=len(shard.rows))
        return shard.rows.astype(np.int64), counts


def _split(keys: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> (64 - bucket_bits)).view(np.int64), (
        keys >> (32 - bucket_bits)
    ).astype(np.uint32)


class _Shard:
    def __init__(self, content: np.ndarray):
        self._bits, num_entries, num_rows, num_columns, value_bytes, code_bytes = (
            content[: 8 * _HEADER_FIELDS].view("<i8").tolist()
        )
        layout = [
            (f"<u{value_bytes}", num_rows * num_columns),
            ("<u4", (1 << self._bits) + 1),
            ("<u4", num_entries),
            (f"<u{code_bytes}", num_entries),
        ]
        values, self._buckets, self._remainders, self.codes = _read_sections(
            content, layout
        )
        self.rows = values.reshape(num_rows, num_columns)

    def fill(self, keys: np.ndarray, out: np.ndarray) -> None:
        """Look up ``keys`` and copy the value rows of those present into ``out``."""
        if not len(self.codes):
            return
        buckets, targets = _split(keys, self._bits)
        pos = self._buckets.take(buckets).astype(np.int64)
        end = self._buckets.take(buckets + 1)
        # Vectorised binary search across buckets, halving the step size down to 1.
        for bit in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + ((1 << bit) - 1)
            pos += (
                (self._remainders.take(probe, mode="clip") < targets) & (probe < end)
            ) << bit
        hits = np.flatnonzero(
            (pos < end) & (self._remainders.take(pos, mode="clip") == targets)
        )
        out[hits] = self.rows.take(self.codes.take(pos[hits]), axis=0)


def _read_sections(
    content: np.ndarray, layout: Sequence[tuple[str, int]]
) -> Iterator[np.ndarray]:
    offset = 8 * _HEADER_FIELDS
    for dtype, count in layout:
        yield (section := np.frombuffer(content, dtype, count, offset))
        offset += section.nbytes


@lru_cache(maxsize=MAX_MAPPED_SHARDS)
def _load_shard(uri: str) -> _Shard:
    return _Shard(load_array(ensure_local_copy(uri)))
