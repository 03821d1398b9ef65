"""Sum-by-key aggregation for billions of small rows, shuffled as compressed blocks.

An encoded row takes about four bytes, several times less than a DataFrame row. Rows are
pre-aggregated on the map side, so a hot key contributes only one row per block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskmill.llm.arrays import (
    HashGroups,
    downcast_unsigned,
    argsort_by_leading_bits,
    hash_rows,
    runs,
)

BLOCKS = "shard int, rows int, planes array<array<binary>>"
ROWS_AT_ONCE = 1_500_000

_CODEC = pa.Codec("zstd", compression_level=1)
_SORTED_ID_BITS = 20


@dataclass(frozen=True)
class Tally:
    """A columnar batch of unsigned ``ids``, which form a composite key, and ``values`` to sum."""

    ids: list[np.ndarray]
    values: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.ids[0])

    @classmethod
    def empty(cls, ids: int, values: int) -> "Tally":
        """Create an empty tally with the given numbers of id and value columns."""
        return cls([np.zeros(0, np.uint8)] * ids, [np.zeros(0, np.uint8)] * values)

    @classmethod
    def summed(cls, parts: list["Tally"]) -> "Tally":
        """Sum ``parts`` into one row per key, ordered by key hash."""
        id_columns = list(map(np.concatenate, zip(*(part.ids for part in parts))))
        groups = HashGroups(hash_rows(id_columns))
        value_columns = map(np.concatenate, zip(*(part.values for part in parts)))
        return cls(
            [column.take(groups.examples) for column in id_columns],
            [downcast_unsigned(groups.sums(column)) for column in value_columns],
        )

    def keys(self) -> np.ndarray:
        """Return the 64-bit hash of each row's ids."""
        return hash_rows(self.ids)

    def blocks(self, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Encode one compressed block per shard, given each row's shard id.

        Rows are sorted by their leading id columns and stored as byte planes, so that the high
        bytes of small numbers compress to almost nothing.
        """
        sort_key = shard_ids.copy()
        free_bits = 64 - int(shard_ids.max(initial=1)).bit_length()
        for column in self.ids[:2]:
            sort_key <<= _SORTED_ID_BITS
            sort_key |= np.minimum(column, np.uint32((1 << _SORTED_ID_BITS) - 1))
            free_bits -= _SORTED_ID_BITS
        order = argsort_by_leading_bits(sort_key << free_bits)
        shard_ids = downcast_unsigned(shard_ids).take(order)
        columns = [column.take(order) for column in self.ids + self.values]
        offsets = runs(shard_ids)
        planes = [
            [_compress_byte_planes(_delta_encode(columns[0][start:stop]))]
            + [_compress_byte_planes(column[start:stop]) for column in columns[1:]]
            for start, stop in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]].astype(np.int32),
                "rows": np.diff(offsets).astype(np.int32),
                "planes": pa.array(planes, pa.list_(pa.list_(pa.binary()))),
            }
        )


def pre_aggregate(parts: Iterable[Tally]) -> Iterator[Tally]:
    """Sum ``parts`` by key in batches of about ``ROWS_AT_ONCE`` rows."""
    buffer: list[Tally] = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= ROWS_AT_ONCE:
            yield Tally.summed(buffer)
            buffer = []
    if buffer:
        yield Tally.summed(buffer)


def merge_blocks(batches: Iterable[pa.RecordBatch], ids: int, values: int) -> Tally:
    """Decode all blocks and sum them by key. ``ids`` and ``values`` are the column counts."""
    buffer = [Tally.empty(ids, values)]
    pending_rows = 0
    for batch in batches:
        for n_rows, planes in zip(batch["rows"].to_pylist(), batch["planes"]):
            deltas, *other_columns = (
                _decompress_byte_planes(column, n_rows) for column in planes.as_py()
            )
            columns = [
                downcast_unsigned(deltas.cumsum(dtype=np.uint64)),
                *other_columns,
            ]
            buffer.append(Tally(columns[:ids], columns[ids:]))
            if (pending_rows := pending_rows + n_rows) >= ROWS_AT_ONCE:
                buffer, pending_rows = [Tally.summed(buffer)], 0
    return Tally.summed(buffer)


def _delta_encode(column: np.ndarray) -> np.ndarray:
    return np.diff(column.astype(np.uint64), prepend=np.uint64(0))


def _compress_byte_planes(column: np.ndarray) -> list[bytes]:
    column = downcast_unsigned(column)
    byte_planes = column.view(np.uint8).reshape(-1, column.itemsize).T.copy()
    return [_CODEC.compress(plane, asbytes=True) for plane in byte_planes]


def _decompress_byte_planes(planes: list[bytes], rows: int) -> np.ndarray:
    byte_planes = [
        np.frombuffer(_CODEC.decompress(plane, rows), np.uint8) for plane in planes
    ]
    return np.stack(byte_planes, axis=1).view(f"u{len(planes)}").ravel()
