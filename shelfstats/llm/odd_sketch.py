"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap for each MinHash sample. Samples shared by two sets cancel out in the XOR of
their bitmaps, so every bit is used to measure the few that differ, giving precise estimates at high similarity.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfstats.llm.words import (
    generate_hash_multipliers,
    sorted_distinct,
    split_on_whitespace,
)

_SHINGLE_BATCH_SIZE = 1_024
# A pair exactly at the threshold is rejected only if its sketch distance is this many standard deviations too high.
_MARGIN_STDDEVS = 5


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and hashing parameters for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the defaults, about three in a million pairs exactly at that threshold share no band, and
    fewer than one in a billion at 88%. For a lower threshold, use fewer ``rows`` per band.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    bands: int = 32
    rows: int = 5
    sketch_bits: int = 512

    def __post_init__(self) -> None:
        if (
            self.bands * self.rows > self.samples
            or self.sketch_bits % 64
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Bands must fit the samples, a sketch must fill 64-bit words, and percent be 1 to 100"
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return generate_hash_multipliers(
            max(self.samples, self.shingle_words), "minhash"
        )

    @cached_property
    def expected_distance(self) -> float:
        """Expected Hamming distance between the sketches of two texts exactly at the threshold."""
        differing_samples = 2 * self.samples * (1 - self.percent / 100)
        return (
            self.sketch_bits
            / 2
            * (1 - math.exp(-2 * differing_samples / self.sketch_bits))
        )

    @cached_property
    def max_distance(self) -> int:
        """Maximum plausible Hamming distance between the sketches of two near duplicates."""
        bits = self.sketch_bits
        jaccard_distance = 1 - self.percent / 100
        parity_bias = 1 - 2 * self.expected_distance / bits
        variance = (
            4
            * self.samples
            * jaccard_distance
            * (1 - jaccard_distance)
            * parity_bias**2
        )
        variance += (
            bits
            / 4
            * (1 - parity_bias**2 * (1 + 8 * self.samples * jaccard_distance / bits))
        )
        return math.ceil(self.expected_distance + _MARGIN_STDDEVS * math.sqrt(variance))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = split_on_whitespace(texts)
        weights = self._multipliers[: self.shingle_words]
        hashes = words.hashes()
        count = max(len(hashes) - len(weights) + 1, 0)
        shingles = sum(
            hashes[offset : offset + count] * weight
            for offset, weight in enumerate(weights)
        )

        def get_text_shingles(start: int, end: int) -> np.ndarray:
            if end - start >= len(weights):
                return sorted_distinct(shingles[start : end - len(weights) + 1])
            return np.cumsum(hashes[start:end] * weights[: end - start])[-1:]

        return [
            get_text_shingles(start, end)
            for start, end in pairwise(words.offsets.tolist())
        ]

    def minhashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set: its minimum under each permutation, hashed with the sample index."""
        permutations = self._multipliers[: self.samples, None].astype(np.uint32)
        minima = np.full(
            (len(shingle_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(minima, shingle_sets, strict=True):
            # Force hashes to be odd: an odd multiplier permutes the odd numbers, whereas zero would stay the minimum.
            hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (permutations * hashes32[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row,
                )
        return _mix_bits(minima + self._multipliers[: self.samples])

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return ``bands`` LSH keys per signature. Two sets share a key if all samples in that band match."""
        return (
            minhashes[:, : self.bands * self.rows]
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one parity bitmap per signature, packed into 64-bit words."""
        count, bits = len(minhashes), self.sketch_bits
        bit_indices = (minhashes % np.uint64(bits)).astype(np.int64) + bits * np.arange(
            count
        )[:, None]
        parity = np.bincount(bit_indices.ravel(), minlength=count * bits) & 1
        return np.packbits(parity).view(np.int64).reshape(count, bits // 64)

    def look_alike(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of the ``others`` whose Hamming distance from ``sketch`` is at most ``max_distance``."""
        return (
            np.bitwise_count((others ^ sketch).view(np.uint64)).sum(axis=1)
            <= self.max_distance
        )

    def are_linked(self, shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the ``others`` whose exact Jaccard similarity with ``shingles`` meets the threshold.

        All sets must be non-empty.
        """
        sizes = np.array([len(other) for other in others])
        other_shingles = np.concatenate(others)
        is_shared = (
            shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
            == other_shingles
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * n_shared >= self.percent * (len(shingles) + sizes - n_shared)
