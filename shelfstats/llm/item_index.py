"""Index the seeds of test items, avoiding join fan-out from boilerplate that many items share.

A frequent seed is *shared*. Words covered by shared seeds are an item's *boilerplate*, and the rest are *specific* to
the item. Every overlap contains a seed and falls into one of three cases:

1. The seed is not shared, and is indexed unchanged.
2. The seed is shared, and a specific word also matches. At most five words in a window differ, so two of its seven
   longest specific words match, or one if it has fewer. Extending the seed with each such *anchor* makes it selective.
3. Only boilerplate matches. The document then also overlaps the item's *template*: its boilerplate, with the other
   words blanked out.

Items with the same template form a group, which is indexed as a single item at the next level. An item's *lineage* is
its text, its template, that template's template, and so on. At the last level all seeds are indexed unchanged.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    explode,
    get,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfstats.llm import seeds as spaced
from shelfstats.llm.corpus import row_key, sanitized_text
from shelfstats.llm.seeds import SeedHits
from shelfstats.llm.words import slice_batches
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize

# Seeds with more occurrences than this are treated as shared.
MAX_OCCURRENCES = 8
LEVELS = 4
_BLANK = 0
_PASSAGE_BATCH_SIZE = 1_000


class SeedFilters(NamedTuple):
    """Seed ``masks``, a Bloom filter of all ``plain`` seeds, and per-level filters of shared and extended seeds."""

    masks: Sequence[str]
    plain: Broadcast
    levels: list[tuple[Broadcast, Broadcast]]

    def hits_in(self, words: np.ndarray) -> list[SeedHits]:
        """Return the seeds of the hashed ``words`` that pass the Bloom filters. May include false positives."""
        hits = []
        for mask in self.masks:
            seeds = spaced.compute_seeds(mask, words)
            hits.append(
                SeedHits(
                    hit_indices := spaced.probe_seed_bloom_filter(
                        seeds, self.plain.value
                    ),
                    seeds[hit_indices],
                )
            )
        positions, seeds = spaced.merge_hits(hits)
        for shared_filter, extended_filter in self.levels:
            shared_indices = spaced.probe_seed_bloom_filter(seeds, shared_filter.value)[
                :, None
            ]
            for first_offset in spaced.ANCHOR_OFFSETS if len(shared_indices) else ():
                second_offsets = np.arange(
                    first_offset, min(first_offset, 0) + spaced.WINDOW_WORDS
                )
                extended = spaced.extend_seeds(
                    seeds[shared_indices],
                    words,
                    positions[shared_indices],
                    first_offset,
                    second_offsets,
                ).ravel()
                hit_indices = spaced.probe_seed_bloom_filter(
                    extended, extended_filter.value
                )
                hits.append(
                    SeedHits(
                        positions[
                            shared_indices[hit_indices // len(second_offsets), 0]
                        ],
                        extended[hit_indices],
                    )
                )
        return hits


class ItemIndex(NamedTuple):
    """A multi-level index of test items to match documents against.

    ``levels`` holds the passages of each ``node`` (an item text or a template) and its match threshold, ``needed``.
    ``members`` maps each ``item`` to its ``n_words`` and its ``lineage`` of nodes.
    """

    levels: list[DataFrame]
    members: DataFrame
    filters: SeedFilters


def _select_anchors(
    words: np.ndarray, is_boilerplate: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return anchors as sorted position pairs. A single-word anchor repeats its position and is in no other pair."""
    specific_words = np.where(is_boilerplate, _BLANK, words)
    width = min(len(words), spaced.WINDOW_WORDS)
    starts = np.flatnonzero(sliding_window_view(is_boilerplate, width).any(axis=1))
    longest = (
        np.argsort(sliding_window_view(specific_words, width)[starts])[
            :, max(min_matches - 2, 0) :
        ]
        + starts[:, None]
    )
    is_specific = specific_words[longest] != _BLANK
    all_specific = is_specific.all(axis=1)
    singles = longest[is_specific & ~all_specific[:, None]]
    pairs = np.sort(longest[all_specific])[
        :, np.transpose(np.triu_indices(longest.shape[1], 1))
    ].reshape(-1, 2)
    return np.unique(
        np.vstack(
            [pairs[~np.isin(pairs, singles).any(axis=1)], np.c_[singles, singles]]
        ),
        axis=0,
    )


def _extend_seeds(
    words: np.ndarray, shared_hits: SeedHits, anchors: np.ndarray
) -> SeedHits:
    """Extend each shared seed with every anchor that fits in the same window."""
    starts = np.searchsorted(
        shared_hits.places, anchors[:, 1] - spaced.ANCHOR_OFFSETS[-1]
    )
    counts = np.maximum(
        np.searchsorted(
            shared_hits.places, anchors[:, 0] - spaced.ANCHOR_OFFSETS[0], "right"
        )
        - starts,
        0,
    )
    indices = np.arange(counts.sum()) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )
    positions = shared_hits.places[indices]
    return SeedHits(
        positions,
        spaced.extend_seeds(
            shared_hits.seeds[indices],
            words,
            positions,
            *anchors.repeat(counts, 0).T - positions,
        ),
    )


def _extract_template(
    words: np.ndarray, is_boilerplate: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return the boilerplate words that can meet the match threshold alone, capping blank gaps at one window."""
    width = min(len(words), spaced.WINDOW_WORDS)
    meets_threshold = (
        sliding_window_view(is_boilerplate, width).sum(axis=1) >= min_matches
    )
    source_positions = np.flatnonzero(
        is_boilerplate & (np.convolve(meets_threshold, np.ones(width)) > 0)
    )
    positions = np.cumsum(
        np.minimum(
            np.diff(source_positions, prepend=source_positions[:1]), spaced.WINDOW_WORDS
        )
    )
    template = np.full(positions.max(initial=-1) + 1, _BLANK)
    template[positions] = words[source_positions]
    return template


def _index_node(
    words: np.ndarray, min_matches: int, shared_filter: np.ndarray | None
) -> Iterator[Sequence]:
    """Yield the passages of one node, given the Bloom filter of shared seeds.

    If the node has shared seeds, an extra row with a null ``first`` holds its template (possibly empty) and its
    extended seeds.
    """
    hits = []
    shared_hits = []
    is_boilerplate = np.zeros(len(words), bool)
    for mask in spaced.get_seed_masks(min_matches):
        seeds = spaced.compute_seeds(mask, words)
        covered = np.arange(len(seeds))[:, None] + spaced.get_mask_positions(mask)
        positions = np.flatnonzero((words[covered] != _BLANK).all(axis=1))
        shared_positions = (
            positions[:0]
            if shared_filter is None
            else positions[
                spaced.probe_seed_bloom_filter(seeds[positions], shared_filter)
            ]
        )
        rare_positions = np.setdiff1d(positions, shared_positions, assume_unique=True)
        is_boilerplate[covered[shared_positions]] = True
        hits.append(SeedHits(rare_positions, seeds[rare_positions]))
        shared_hits.append(SeedHits(shared_positions, seeds[shared_positions]))
    if is_boilerplate.any():
        hits.append(
            _extend_seeds(
                words,
                spaced.merge_hits(shared_hits),
                _select_anchors(words, is_boilerplate, min_matches),
            )
        )
        yield None, _extract_template(words, is_boilerplate, min_matches), hits[
            -1
        ].seeds, hits[-1].places
    for _, *passage in spaced.extract_passages(words, np.array([0, len(words)]), hits):
        yield passage


def _build_passages(
    nodes: DataFrame, shared_filter: Broadcast | None = None
) -> DataFrame:
    schema = StructType.fromDDL(f"node bigint, needed bigint, {spaced.PASSAGE_COLUMNS}")
    arrow_schema = to_arrow_schema(schema)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (node.as_py(), min_matches.as_py(), *passage)
            for batch in batches
            for node, min_matches, words in zip(*batch.columns, strict=True)
            for passage in _index_node(
                words.values.to_numpy(),
                min_matches.as_py(),
                shared_filter and shared_filter.value,
            )
        )
        for chunk in batched(rows, _PASSAGE_BATCH_SIZE):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk, strict=True), arrow_schema.types)),
                schema=arrow_schema,
            )

    return materialize(
        nodes.select("node", "needed", "words")
        .distinct()
        .mapInArrow(index_batches, schema)
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return each distinct ``item`` with its hashed ``words`` and match threshold (``needed``)."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, offsets = spaced.hash_words(batch["text"])
            min_matches = [
                spaced.min_matching_words(n_words)
                for n_words in np.diff(offsets).tolist()
            ]
            word_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), words)
            yield pa.record_batch(
                {"item": batch["key"], "needed": min_matches, "words": word_lists}
            )

    texts = (
        items.select(col("item_id").alias("doc_id"), "text")
        .select(row_key(), sanitized_text())
        .distinct()
    )
    return texts.mapInArrow(
        tokenize_batches,
        "item struct<doc_id:bigint,text_hash:bigint>, needed bigint, words array<bigint>",
    )


def _explode_seeds(passages: DataFrame) -> DataFrame:
    return passages.select(explode("seeds").alias("seed"))


def index_items(items: DataFrame, min_words: int) -> ItemIndex:
    """Build an index of the items (``item_id``, ``text``) that have at least ``min_words`` words."""

    def with_node_id(df: DataFrame, level: int) -> DataFrame:
        return df.withColumn("node", xxhash64(lit(level), "needed", "words"))

    nodes = materialize(
        with_node_id(
            _tokenize_items(items).where(size("words") >= max(min_words, 1)), 0
        )
    )
    members = nodes.select(
        "item",
        size("words").cast("bigint").alias("n_words"),
        array("node").alias("lineage"),
    )
    masks = {
        mask
        for (min_matches,) in nodes.select("needed").distinct().collect()
        for mask in spaced.get_seed_masks(min_matches)
    }
    levels = []
    plain_passages = _build_passages(nodes)
    filters = SeedFilters(
        sorted(masks or spaced.MASKS),
        spaced.build_seed_bloom_filter(_explode_seeds(plain_passages)),
        [],
    )
    for level in range(1, LEVELS):
        shared_seeds = (
            _explode_seeds(plain_passages)
            .groupBy("seed")
            .count()
            .where(col("count") > MAX_OCCURRENCES)
        )
        if shared_seeds.isEmpty():
            break
        index_rows = _build_passages(
            nodes, shared_filter := spaced.build_seed_bloom_filter(shared_seeds)
        )
        templates = index_rows.where(col("first").isNull())
        levels.append(index_rows.where(col("first").isNotNull()))
        filters.levels.append(
            (shared_filter, spaced.build_seed_bloom_filter(_explode_seeds(templates)))
        )

        nodes = with_node_id(
            templates.where(size("words") > 0).withColumnRenamed("node", "child"), level
        )
        level_members = members.withColumn("child", get("lineage", level - 1))
        joined = lookup_join(
            level_members, nodes.select("child", "node"), "child", "left"
        )
        members = joined.withColumn(
            "lineage", array_compact(array_append("lineage", col("node")))
        )
        members = materialize(members.drop("child", "node"))
        plain_passages = _build_passages(nodes)
    return ItemIndex([*levels, plain_passages], members, filters)
