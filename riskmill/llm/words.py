"""Vectorised word splitting and hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskmill.llm.arrays import from_binary, hash_bytes, mix64, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_ROW_BYTES = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``slice_bytes`` of ``text``.

    An oversized row gets its own slice. Intermediate arrays are many times larger than their
    text, so the slice size bounds a task's memory usage.
    """
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """The words in a text column, indexed consecutively across rows. Null texts have no words.

    ``data`` holds the texts in UTF-8 with A-Z lower-cased, each followed by a line feed.
    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins at byte ``text_starts[t]`` and has
    the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        self.data, self.text_starts = from_binary(
            pc.binary_join_element_wise(lowercased, "", "\n")
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def line_offsets(self) -> np.ndarray:
        """Return the word offsets of every line across all texts."""
        line_ends = np.flatnonzero(self.data == 0x0A)
        return np.concatenate([[0], np.searchsorted(self.starts, line_ends)])

    def span_hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of ``sizes`` words from each word index in ``starts``.

        Each span is hashed in constant time.
        """
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        word_count = len(self.starts)
        prefix_sums = np.zeros(word_count + 1, dtype=np.uint64)
        np.cumsum(
            self.hashes * np.full(word_count, _BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(word_count + 1, _INVERSE_BASE, np.uint64).cumprod()
