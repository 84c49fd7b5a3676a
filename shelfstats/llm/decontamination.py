"""Detect test set contamination in training text, tolerating single-word substitutions.

A document *overlaps* an item if, once aligned, they match in at least 13 of 18 consecutive words. Shorter items must
match in 80% of their words, with a minimum of 8; items under 8 words must match in full. Words are lowercased runs of
letters and digits, so whitespace and punctuation are ignored. Each Chinese or Japanese character counts as one word.

Every overlapping pair shares a spaced seed, so candidates are found by joining on seeds and verified by comparing the
words around each hit. A Bloom filter of item seeds prunes nearly all document seeds before the join, and ``item_index``
prevents join fan-out from boilerplate shared by many items.

Null and empty texts never match, on either side. Items with a null ``item_id`` are included, and duplicate items count
once. Ties in matching word count go to the smallest item ID. See the package docs for the handling of long texts,
duplicate rows, empty tables and extra columns.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    get,
    inline,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfstats.frames import once, union_all
from shelfstats.llm import seeds as spaced
from shelfstats.llm.corpus import row_key, sanitized_text, exclude_rows
from shelfstats.llm.item_index import LEVELS, ItemIndex, SeedFilters, index_items
from shelfstats.llm.words import slice_batches
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize


def _find_candidate_passages(docs: DataFrame, filters: SeedFilters) -> DataFrame:
    """Return the passages where a seed that passes the Bloom filters starts, along with their document ``key``."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, offsets = spaced.hash_words(batch["text"])
            if rows := list(
                spaced.extract_passages(words, offsets, filters.hits_in(words))
            ):
                doc_indices, *values = map(pa.array, zip(*rows, strict=True))
                names = ["key", "first", "words", "seeds", "places"]
                yield pa.record_batch([batch["key"].take(doc_indices), *values], names)

    schema = f"key struct<doc_id:bigint,text_hash:bigint>, {spaced.PASSAGE_COLUMNS}"
    return materialize(
        docs.select(row_key(), sanitized_text())
        .mapInArrow(scan_batches, schema)
        .dropDuplicates(["key", "first"])
    )


def _align_passages(candidates: DataFrame, test_passages: DataFrame) -> DataFrame:
    """Join passages on seed and return the distinct pairs to verify, with the ``shift`` that aligns them."""

    def explode_hits(
        passages: DataFrame, position_col: str, *extra_cols: Column | str
    ) -> DataFrame:
        hits = arrays_zip(col("seeds").alias("seed"), col("places").alias(position_col))
        return passages.select(*extra_cols, inline(hits))

    test_seeds = explode_hits(
        test_passages, "test_place", "node", col("first").alias("test_first")
    )
    hits = lookup_join(
        explode_hits(candidates, "place", "key", "first"), test_seeds, "seed"
    )
    shift = (col("test_place") - col("place")).alias("shift")
    return hits.select("key", "first", "node", "test_first", shift).distinct()


def _verify_overlaps(candidates: DataFrame, test_passages: DataFrame) -> DataFrame:
    """Return the document ``key``, ``node`` and matching word positions (``agreeing``) of each verified overlap."""
    test_words = test_passages.select(
        "node",
        "needed",
        col("first").alias("test_first"),
        col("words").alias("test_words"),
    )
    pairs = lookup_join(
        _align_passages(candidates, test_passages), test_words, ["node", "test_first"]
    )
    pairs = pairs.join(candidates.select("key", "first", "words"), ["key", "first"])

    def position_if_match(word: Column, index: Column) -> Column:
        position = col("first") + index
        return when(
            word
            == get(
                "test_words", (position + col("shift") - col("test_first")).cast("int")
            ),
            position,
        )

    def window_if_match(position: Column, index: Column) -> Column:
        min_matches = col("needed").cast("int")
        meets_threshold = (
            get("equal", index + min_matches - 1) - position < spaced.WINDOW_WORDS
        )
        return when(meets_threshold, F.slice("equal", index + 1, min_matches))

    match_positions = array_compact(transform("words", position_if_match))
    overlap_positions = array_distinct(
        flatten(array_compact(transform("equal", window_if_match)))
    )
    overlaps = pairs.withColumn("equal", once(match_positions)).select(
        "key", "node", once(overlap_positions).alias("agreeing")
    )
    return overlaps.filter(size("agreeing") > 0)


def _collect_distinct_elements(array_col: str) -> Column:
    """Aggregate an array column into a single array of distinct elements."""
    return array_distinct(flatten(collect_list(array_col))).alias(array_col)


def _find_node_overlaps(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Aggregate ``_verify_overlaps`` by document and node. Boilerplate matches may be in the template's row only."""
    overlaps = _verify_overlaps(
        _find_candidate_passages(docs, index.filters), union_all(index.levels)
    )
    words = overlaps.select("key", "node", explode("agreeing").alias("word"))
    return materialize(
        words.groupBy("key", "node").agg(collect_set("word").alias("agreeing"))
    )


def find_overlaps(docs: DataFrame, items: DataFrame, min_words: int = 1) -> DataFrame:
    """Return one row per distinct overlapping pair of document and item (``item_id``, ``text``).

    A template match yields one row per member item. ``agreeing_words`` counts the document's matching words, which
    range from ``first_word`` to ``last_word``.
    """
    index = index_items(items, min_words)
    members = index.members.select("item", explode("lineage").alias("node"))
    pairs = (
        lookup_join(_find_node_overlaps(docs, index), members, "node")
        .groupBy("key", "item")
        .agg(_collect_distinct_elements("agreeing"))
    )
    return pairs.select(
        "key.doc_id",
        col("item.doc_id").alias("item_id"),
        array_min("agreeing").alias("first_word"),
        array_max("agreeing").alias("last_word"),
        size("agreeing").cast("bigint").alias("agreeing_words"),
    )


def flag_contamination(
    docs: DataFrame, items: DataFrame, min_words: int = 1
) -> DataFrame:
    """Return each document's ``contaminated`` flag, overlap count (``n_items``) and best-matching ``item_id``.

    ``item_words`` is that item's length, which lets callers discount trivial items; ``min_words`` excludes them up
    front. Items that share a template are counted without expanding the group into its members.
    """
    index = index_items(items, min_words)
    overlaps = _find_node_overlaps(docs, index)
    by_node = index.members.select(
        "*", posexplode("lineage").alias("level", "node")
    ).groupBy("node")
    node_stats = by_node.agg(
        count("*").alias("n_members"),
        F.min(
            struct(
                col("item.doc_id").alias("item_id"), col("n_words").alias("item_words")
            )
        ).alias("least"),
        first(F.slice("lineage", col("level") + 1, LEVELS)).alias("lineage"),
    )
    lineages = lookup_join(
        overlaps.select("key", "node"), node_stats, "node"
    ).withColumn("via", explode("lineage"))
    lineage_overlaps = lineages.join(
        overlaps.withColumnRenamed("node", "via"), ["key", "via"]
    )
    per_node = lineage_overlaps.groupBy("key", "node", "n_members", "least").agg(
        _collect_distinct_elements("agreeing"), count("*").alias("n_found")
    )

    # A template match covers all its members, so count only the topmost matching node to avoid double counting.
    n_matches = size("agreeing").cast("bigint")
    per_document = per_node.groupBy("key").agg(
        F.sum(when(col("n_found") == 1, col("n_members"))).alias("n_items"),
        F.max(n_matches).alias("agreeing_words"),
        F.min(struct(-n_matches, "least"))["least"].alias("worst"),
    )
    all_docs = (
        docs.select(row_key())
        .join(per_document, "key", "left")
        .fillna(0, ["n_items", "agreeing_words"])
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return all_docs.select(
        "key.doc_id", contaminated, "n_items", "agreeing_words", "worst.*"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, min_words: int = 1
) -> DataFrame:
    """Return the documents that overlap no item, preserving all columns.

    The most general templates are checked first, and matched documents are excluded from further comparisons.
    """
    index = index_items(items, min_words)
    candidates = _find_candidate_passages(docs, index.filters)
    contaminated_keys = []
    for test_passages in reversed(index.levels):
        contaminated_keys.append(
            materialize(
                _verify_overlaps(candidates, test_passages).select("key").distinct()
            )
        )
        candidates = candidates.join(contaminated_keys[-1], "key", "left_anti")
    return exclude_rows(docs, union_all(contaminated_keys))
