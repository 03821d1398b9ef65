"""Shingle sets, MinHash LSH bands and b-bit signatures (Broder 1997; Li and König 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from riskmill.llm.arrays import mix64, sizes_to_offsets, concat_ranges, sums
from riskmill.llm.words import Words


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. Bands are tuned so that a pair exactly at the threshold shares no band with
    probability at most ``miss_chance``; the signature filter adds at most a tenth of that. Both
    false negative rates fall steeply as similarity increases. A signature keeps the low ``bits`` of
    each of the ``hashes`` MinHash values.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    bits: int = 2
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "expected shingle_words >= 1, percent <= 100 and a chance in (0, 1)"
            )
        if not 1 <= self.bits <= 8 or self.hashes < 64 or self.hashes % 64:
            raise ValueError("expected 1 to 8 bits and a multiple of 64 hashes")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The (bands, rows per band) with the longest, most selective bands at the target recall."""
        for rows_per_band in range(self.hashes, 0, -1):
            band_miss_prob = 1 - (self.percent / 100) ** rows_per_band
            for num_bands in range(1, self.hashes // rows_per_band + 1):
                if band_miss_prob**num_bands <= self.miss_chance:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.hashes} hashes cannot keep misses within {self.miss_chance}"
        )

    @cached_property
    def screen(self) -> float:
        """A candidate's minimum estimated similarity, from the binomial CDF of hash matches."""
        match_prob = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        if match_prob == 1:
            return 1.0
        n = self.hashes
        log_ratios = (
            math.log((n - k) / (k + 1) * match_prob / (1 - match_prob))
            for k in range(n)
        )
        pmf = np.exp(list(accumulate(log_ratios, initial=n * math.log(1 - match_prob))))
        return self._corrected(
            int(np.searchsorted(pmf.cumsum(), self.miss_chance / 10))
        )

    def shingle_sets(
        self, words: Words, span_starts: np.ndarray, span_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each word span, and their offsets.

        A span shorter than the shingle size produces one shingle; an empty span produces none.
        """
        widths = np.minimum(span_lengths, self.shingle_words)
        counts = np.where(span_lengths > 0, span_lengths - widths + 1, 0)
        shingles = words.span_hashes(
            concat_ranges(span_starts, counts), np.repeat(widths, counts)
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, dtype=bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], sizes_to_offsets(sums(is_new[:-1], offsets))

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values, rehashed so that their low bits are uniform."""
        hash_seeds = mix64(
            np.arange(1, self.hashes + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        multipliers = hash_seeds.astype(np.uint32) | 1
        increments = (hash_seeds >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        minima_by_hash = np.empty((self.hashes, len(non_empty)), np.uint32)
        for multiplier, increment, row in zip(multipliers, increments, minima_by_hash):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        minima = np.zeros((len(offsets) - 1, self.hashes), dtype=np.uint64)
        minima[non_empty] = minima_by_hash.T
        return mix64(minima + hash_seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return the LSH bucket key for each set and band."""
        num_bands, rows_per_band = self.banding
        return (
            minima[:, : num_bands * rows_per_band]
            .reshape(-1, num_bands, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bit planes of 64-bit words."""
        low_bytes = minima.astype(np.uint8)
        planes = [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        return np.concatenate(planes, axis=1).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions."""
        planes = np.split(left ^ right, self.bits, axis=1)
        num_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes)).sum(
            axis=1, dtype=np.int32
        )
        return self._corrected(self.hashes - num_mismatches)

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        collision_prob = 0.5**self.bits
        return (num_matches / self.hashes - collision_prob) / (1 - collision_prob)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold.

        Both shingle sets must be sorted and non-empty.
        """
        if 100 * min(len(left), len(right)) < self.percent * max(len(left), len(right)):
            return False
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each set. Equal sets have equal digests."""
    halves = [
        sums(hashes, offsets, np.uint64) for hashes in (shingles, mix64(shingles))
    ]
    return np.stack(halves, axis=1)
