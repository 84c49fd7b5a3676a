"""Spaced seeds: hashes of the words selected by a fixed mask, skipping the gaps (Ma, Tromp and Li, 2002)."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, expr, shiftright

from shelfstats.llm.words import split_unicode_words, generate_hash_multipliers

WINDOW_WORDS = 18
AGREEING_WORDS = 13
FEWEST_WORDS = 8
# Any arrangement of the required matching words within a window covers at least one of these masks.
MASKS = ("11111", "111011", "1101011", "10100111")
# Possible offsets from the start of a seed to another word in the same window.
ANCHOR_OFFSETS = range(min(map(len, MASKS)) - WINDOW_WORDS, WINDOW_WORDS)
# Hits are verified in passages of this many words, which bounds row size regardless of text length.
PASSAGE_WORDS = 64
PASSAGE_COLUMNS = (
    "first bigint, words array<bigint>, seeds array<bigint>, places array<bigint>"
)

_BLOOM_NUM_HASHES = 6
_BLOOM_BITS_PER_SEED = 64
_MAX_BLOOM_BITS = 1 << 29
_WORD_HASH_MULTIPLIERS = generate_hash_multipliers(FEWEST_WORDS, "seed word").view(
    np.int64
)
_EXTENSION_HASH_MULTIPLIERS = generate_hash_multipliers(
    len(ANCHOR_OFFSETS), "further word"
).view(np.int64)


class SeedHits(NamedTuple):
    """Seed hashes and their starting word positions."""

    places: np.ndarray
    seeds: np.ndarray


def min_matching_words(n_words: int) -> int:
    """Return the number of words a document must match in an item of length ``n_words``."""
    return min(max(math.ceil(4 * n_words / 5), FEWEST_WORDS), AGREEING_WORDS, n_words)


def get_seed_masks(min_matches: int) -> Sequence[str]:
    """Return the masks for an item. An item too short to allow a mismatch gets one mask covering all its words."""
    return MASKS if min_matches >= FEWEST_WORDS else ("1" * min_matches,)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a positive hash for each word and the offset of each text. Longer words get larger hashes."""
    words = split_unicode_words(texts, split_ideographs=True)
    lengths = np.minimum(pc.binary_length(words.vocabulary).to_numpy(), 15).astype(
        np.int64
    )
    return (
        lengths[words.codes] << 59 | (words.hashes() >> 5).view(np.int64),
        words.offsets,
    )


def get_mask_positions(mask: str) -> list[int]:
    """Return the word positions selected by a mask."""
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def compute_seeds(mask: str, word_hashes: np.ndarray) -> np.ndarray:
    """Compute the seed starting at each word position where the whole mask fits."""
    seeds = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), np.int64)
    for pos in get_mask_positions(mask):
        seeds += word_hashes[pos : pos + len(seeds)] * _WORD_HASH_MULTIPLIERS[pos]
    return seeds


def extend_seeds(
    seeds: np.ndarray,
    word_hashes: np.ndarray,
    starts: np.ndarray,
    *offsets: np.ndarray | int,
) -> np.ndarray:
    """Extend each seed hash with the words at the given offsets from its start."""
    return seeds + sum(
        word_hashes.take(starts + offset, mode="clip")
        * _EXTENSION_HASH_MULTIPLIERS[offset]
        for offset in offsets
    )


def build_seed_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build a Bloom filter over the ``seed`` column and broadcast it as bytes.

    The filter is capped at 64 MB; past that point, more seeds only raise the false positive rate.
    """
    n_bits = min(
        1 << (max(seeds.count(), 1_000) * _BLOOM_BITS_PER_SEED).bit_length(),
        _MAX_BLOOM_BITS,
    )
    low = col("seed").bitwiseAND(n_bits - 1)
    high = shiftright("seed", 32)
    bits = seeds.select(
        explode(
            array(*(low + probe * high for probe in range(_BLOOM_NUM_HASHES)))
        ).alias("bit")
    )
    by_word = bits.groupBy(
        shiftright(col("bit").bitwiseAND(n_bits - 1), 6).alias("word")
    )
    bitmasks = by_word.agg(
        bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def probe_seed_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that may be in a filter from ``build_seed_bloom_filter``.

    Each probe tests only the seeds that passed the previous one.
    """

    def is_set(bits: np.ndarray) -> np.ndarray:
        return (
            bloom[(bits >> 3) & (len(bloom) - 1)] >> (bits.astype(np.uint8) & 7) & 1
        ).view(bool)

    indices = np.flatnonzero(is_set(seeds))
    for probe in range(1, _BLOOM_NUM_HASHES):
        indices = indices[is_set(seeds[indices] + probe * (seeds[indices] >> 32))]
    return indices


def merge_hits(hits: Sequence[SeedHits]) -> SeedHits:
    """Merge several sets of hits, sorted by position."""
    positions, seeds = map(np.concatenate, zip(*hits, strict=True))
    order = np.argsort(positions, kind="stable")
    return SeedHits(positions[order], seeds[order])


def extract_passages(
    word_hashes: np.ndarray, offsets: np.ndarray, hits: Sequence[SeedHits]
) -> Iterator[tuple]:
    """Yield the text index and the ``PASSAGE_COLUMNS`` values for each passage in which a hit starts.

    The ``words`` column starts at position ``first`` in the text and includes one window of context on each side.
    """
    positions, seeds = merge_hits(hits)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    positions = positions - offsets[text_indices]
    group_starts = np.flatnonzero(
        np.diff(text_indices << 32 | positions // PASSAGE_WORDS, prepend=-1)
    )
    for low, high in pairwise([*group_starts, len(text_indices)]):
        text_words = word_hashes[
            offsets[text_indices[low]] : offsets[text_indices[low] + 1]
        ]
        passage_start = positions[low] - positions[low] % PASSAGE_WORDS
        start = max(passage_start - WINDOW_WORDS, 0)
        end = passage_start + PASSAGE_WORDS + WINDOW_WORDS
        yield text_indices[low], start, text_words[start:end], seeds[
            low:high
        ], positions[low:high]
