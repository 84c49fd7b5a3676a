"""Group near duplicates: MinHash LSH finds candidates, odd sketches filter them, and full shingle sets verify them.

Enumerating every pair in a bucket would be quadratic in the size of a duplicate group, so edges are found in stages:

1. Documents with identical shingle sets are linked to one representative. Only representatives continue to the later
   stages, each identified by a numeric ``node`` id.
2. Each bucket's most central member is its pivot. A document is assigned to the most central pivot with a similar
   sketch (its ``home``) and verified against that pivot only. This resolves a dense group of any size in linear time.
3. Documents not yet known to be in a bucket's largest cluster are compared by sketch with all its members, in tiles
   of bounded size. For each similar pair, one document becomes a probe for the other's pivot. A bucket with more such
   documents than fit in a tile is first replaced by buckets from ``rare_shingles``, which preserve every edge.
4. Probes are verified on full shingle sets against the documents assigned to that pivot, again in tiles.

Bucket sizes are not capped, and any two near duplicates that share a band and pass the sketch filter end up connected.

Texts that are null or have no words are never linked. Neither are rows with a null ``doc_id``, whose
``component_id`` is null. All rows that share an id count as one document, linked through any of their texts.
The smallest id in each group is kept. See the package documentation for how long texts, empty tables and extra
columns are handled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfstats.llm.corpus import keyed_rows, row_key, row_hash, sanitized_text
from shelfstats.llm.odd_sketch import SimilarityConfig
from shelfstats.llm.rare_shingles import rare_shingle_buckets
from shelfstats.llm.words import slice_batches
from shelfstats.operators.connectivity import find_connected_components
from shelfstats.operators.ordering import get_latest_per_group
from shelfstats.operators.key_filter import split_by_bloom_filter
from shelfstats.operators.skew import lookup_join, shuffle_partitions
from shelfstats.workspace import materialize

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()
# Approximate size limits for each side of a tile. The shingle limit applies only to tiles that include texts.
TILE_DOCUMENTS = 1_024
TILE_SHINGLES = 500_000

_EDGE_SCHEMA = "node bigint, other bigint"
Tile = dict[str, np.ndarray]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def sketch_documents(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Compute ``n_shingles``, a 128-bit shingle set ``fingerprint``, LSH ``buckets`` and ``sketch`` per row ``key``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = likeness.shingle_sets(batch["text"])
            signatures = likeness.minhashes(shingle_sets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "buckets": _to_list_array(likeness.band_keys(signatures)),
                    "sketch": _to_list_array(likeness.odd_sketches(signatures)),
                }
            )

    return docs.select(row_key(), sanitized_text()).mapInArrow(
        sketch_batches,
        "key struct<doc_id:bigint,text_hash:bigint>, n_shingles bigint, fingerprint binary, "
        "buckets array<bigint>, sketch array<bigint>",
    )


def _explode_buckets(rows: DataFrame, *columns: Column | str) -> DataFrame:
    return rows.select(explode("buckets").alias("bucket"), *columns)


def _select_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its ``node`` id, smallest ``key`` and number of ``copies``."""
    set_attrs = (
        any_value(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    )
    deduped = sketches.groupBy("fingerprint").agg(
        F.min("key").alias("key"), count("*").alias("copies"), *set_attrs
    )
    # Materialize the generated ids before use so that a task retry cannot reassign them.
    return materialize(deduped.withColumn("node", monotonically_increasing_id()))


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with only their shared ``buckets``, whose sizes sum to ``centrality``."""
    members = _explode_buckets(representatives, "node")
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    return (
        lookup_join(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("centrality"), collect_set("bucket").alias("buckets"))
        .join(representatives.select("node", "key", "n_shingles", "sketch"), "node")
    )


def _assign_pivots(collisions: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Add ``home``: the most central pivot with a shared bucket and a similar sketch, or else the document itself.

    Pivots that are likely near duplicates take priority, so a group keeps its own pivot next to a larger similar group.
    """
    rank = struct("centrality", "node")
    members = _explode_buckets(collisions, "node", "centrality", "sketch")
    pivots = members.groupBy("bucket").agg(
        F.max(struct(rank.alias("rank"), "sketch")).alias("pivot")
    )
    xor_words = (
        col("sketch")[i].bitwiseXOR(col("pivot.sketch")[i])
        for i in range(likeness.sketch_bits // 64)
    )
    is_likely_match = (col("distance") <= likeness.expected_distance) & (
        col("pivot.rank") != rank
    )
    best_pivots = (
        lookup_join(members, pivots, "bucket")
        .withColumn("distance", sum(map(bit_count, xor_words)))
        .filter(col("distance") <= likeness.max_distance)
        .groupBy("node")
        .agg(F.max(struct(is_likely_match, "pivot.rank"))["rank"].alias("best"))
    )
    pivot = coalesce("best", rank)
    assigned = collisions.join(best_pivots, "node", "left")
    return assigned.withColumns(
        {"home": pivot["node"], "home_centrality": pivot["centrality"]}
    ).drop("best")


def _links_to_homes(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return an edge for each document that is a verified near duplicate of its assigned pivot (``other``)."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pivot_texts = batch["home_text"].dictionary_encode()
            pivot_sets = likeness.shingle_sets(pivot_texts.dictionary)
            pairs = zip(
                likeness.shingle_sets(batch["text"]),
                pivot_texts.indices.to_numpy(),
                strict=True,
            )
            is_match = np.concatenate(
                [
                    likeness.are_linked(shingles, [pivot_sets[i]])
                    for shingles, i in pairs
                ]
            )
            yield batch.select(["node", "other"]).filter(is_match)

    members = candidates.filter(col("node") != col("home")).select(
        "node", col("home").alias("other"), "text"
    )
    pivots = candidates.select(
        col("node").alias("other"), col("text").alias("home_text")
    )
    return lookup_join(members, pivots, "other").mapInArrow(
        verify_batches, _EDGE_SCHEMA
    )


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Replicate records across their ``group``'s grid so that each probe and member share exactly one ``tile``.

    ``probe`` records are hash-partitioned over the grid's ``n_rows``, and the others over its ``n_columns``.
    """
    is_probe = col("probe")
    node_hash = xxhash64("node")
    replica = explode(
        sequence(lit(0), when(is_probe, col("n_columns")).otherwise(col("n_rows")) - 1)
    )
    grid_row = when(is_probe, pmod(node_hash, "n_rows")).otherwise(col("tile"))
    grid_column = when(is_probe, col("tile")).otherwise(pmod(node_hash, "n_columns"))
    replicated = rows.withColumn("tile", replica).withColumn(
        "tile", grid_row * col("n_columns") + grid_column
    )
    return replicated.drop("n_rows", "n_columns")


def _compare_tiles(
    rows: DataFrame, compare: Callable[[Tile], Iterable[tuple[int, int]]]
) -> DataFrame:
    """Apply ``compare`` to each tile's columns and return the resulting (``node``, ``other``) pairs.

    Most tiles have only a few rows, so they are read from a sorted stream instead of being sent to Python one by one.
    """
    names = rows.columns
    tile_key = itemgetter(names.index("group"), names.index("tile"))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        for _, members in groupby(
            (row for values in columns for row in zip(*values, strict=True)), tile_key
        ):
            tile = {
                name: _to_numpy(values)
                for name, values in zip(names, zip(*members, strict=True), strict=True)
            }
            if pairs := list(compare(tile)):
                yield pa.record_batch(
                    list(np.array(pairs, np.int64).T.copy()), names=["node", "other"]
                )

    # Tiles are very expensive relative to their size in bytes, so AQE must not coalesce the partitions.
    partitioned = rows.repartition(
        shuffle_partitions(rows.sparkSession), "group", "tile"
    )
    return partitioned.sortWithinPartitions("group", "tile").mapInArrow(
        compare_partition, _EDGE_SCHEMA
    )


def _to_numpy(values: tuple) -> np.ndarray:
    return np.array(values, object if isinstance(values[0], str) else None)


def _find_similar_sketches(
    tile: Tile, likeness: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the members that have a similar sketch and are still in another cluster (``family``)."""
    members = np.flatnonzero(~tile["probe"])
    sketches = tile["sketch"][members]
    clusters = tile["family"]
    for probe in np.flatnonzero(tile["probe"]):
        matches = members[
            likeness.look_alike(tile["sketch"][probe], sketches)
            & (clusters[members] != clusters[probe])
        ]
        if len(matches):
            yield probe, matches


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that contain multiple clusters, with the largest cluster as ``bulk``.

    ``n_rows`` and ``n_columns`` size the tile grid for comparing the other clusters with every member of the bucket.
    """
    by_bucket = members.groupBy("bucket", "family").count().groupBy("bucket")
    grids = by_bucket.agg(
        max_by("family", struct("count", "family")).alias("bulk"),
        ceil((F.sum("count") - F.max("count")) / TILE_DOCUMENTS).alias("n_rows"),
        ceil(F.sum("count") / TILE_DOCUMENTS).alias("n_columns"),
    )
    return materialize(grids.filter(col("n_rows") > 0))


def _find_unresolved_members(
    known: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members of unresolved buckets. Multi-row grids have quadratic cost, so finer buckets replace them."""
    columns = "node", "family", "home", "home_centrality", "sketch"
    members = _explode_buckets(known, *columns)
    grids = _find_unresolved_buckets(members)
    is_hot = col("n_rows") > 1
    unresolved = lookup_join(members, grids.filter(~is_hot), "bucket")
    if grids.filter(is_hot).isEmpty():
        return unresolved
    hot_nodes = (
        lookup_join(_explode_buckets(known, "node"), grids.filter(is_hot), "bucket")
        .select("node")
        .distinct()
    )
    rebucketed = rare_shingle_buckets(texts.join(hot_nodes, "node"), likeness).join(
        known.select(*columns), "node"
    )
    refined_members = _explode_buckets(materialize(rebucketed), *columns)
    return unresolved.unionByName(
        lookup_join(
            refined_members, _find_unresolved_buckets(refined_members), "bucket"
        )
    )


def _visits(
    known: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each document with every pivot (``other``) whose members may include an undiscovered near duplicate."""

    def find_candidate_pairs(tile: Tile) -> set[tuple[int, int]]:
        ids = tile["node"]
        pivots = tile["home"]
        centrality = tile["home_centrality"]
        pairs = set()
        for probe, matches in _find_similar_sketches(tile, likeness):
            # Route each pair to the more central of its two pivots, so each document has few pivots to probe.
            use_match_pivot = centrality[matches] >= centrality[probe]
            pairs.update(
                (ids[probe], pivot)
                for pivot in set(pivots[matches[use_match_pivot]].tolist())
            )
            pairs.update(
                (node, pivots[probe])
                for node in ids[matches[~use_match_pivot]].tolist()
            )
        return pairs

    roles = when(col("family") == col("bulk"), lit([False])).otherwise(
        lit([False, True])
    )
    members = (
        _find_unresolved_members(known, texts, likeness)
        .withColumn("probe", explode(roles))
        .drop("bulk")
    )
    return _compare_tiles(
        _replicate_to_tiles(members.withColumnRenamed("bucket", "group")),
        find_candidate_pairs,
    ).distinct()


def _find_cross_cluster_edges(
    pairs: DataFrame, known: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Verify probes against each pivot's members and return enough edges to connect all near duplicates found."""

    def verify_tile(tile: Tile) -> Iterator[tuple[int, int]]:
        shingle_sets = likeness.shingle_sets(pa.array(tile["text"], pa.large_string()))
        clusters = tile["family"]
        for probe, matches in _find_similar_sketches(tile, likeness):
            verified = matches[
                likeness.are_linked(
                    shingle_sets[probe], [shingle_sets[i] for i in matches]
                )
            ]
            if len(verified):
                merged = np.unique(clusters[[probe, *verified]])
                clusters[np.isin(clusters, merged)] = merged[0]
                yield from ((other, merged[0]) for other in merged[1:])

    probes = pairs.withColumnRenamed("other", "group").join(
        known.select("node", "family", "n_shingles"), "node"
    )
    members = known.select("node", col("home").alias("group"), "family", "n_shingles")
    combined = materialize(
        probes.withColumn("probe", lit(True)).union(
            members.withColumn("probe", lit(False))
        )
    )
    load = greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    load = least(load, lit(1.0)).cast("decimal(10,9)")
    grids = combined.groupBy("group").agg(
        ceil(F.sum(when(col("probe"), load))).cast("bigint").alias("n_rows"),
        ceil(F.sum(when(~col("probe"), load))).cast("bigint").alias("n_columns"),
    )
    tiles = _replicate_to_tiles(
        lookup_join(combined.drop("n_shingles"), grids.dropna(), "group")
    )
    return _compare_tiles(tiles.join(texts, "node"), verify_tile)


def _find_representative_edges(
    docs: DataFrame, representatives: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return document id pairs that connect exactly the representatives of each near-duplicate group."""
    collisions = materialize(_find_bucket_collisions(representatives))
    _, candidate_texts = split_by_bloom_filter(
        docs.select(row_key(), sanitized_text()), collisions, "key"
    )
    with_texts = _assign_pivots(collisions, likeness).join(candidate_texts, "key")
    candidates = materialize(
        with_texts.withColumn("doc_id", col("key.doc_id")).drop("key").distinct()
    )
    pivot_edges = materialize(_links_to_homes(candidates, likeness))
    # ``family`` is a cluster id: documents that share it are known to be connected.
    known = candidates.drop("text").join(pivot_edges, "node", "left")
    known = materialize(
        known.withColumn("family", coalesce("other", "node")).drop("other")
    )
    texts = candidates.select("node", "sketch", "text")
    edges = materialize(
        pivot_edges.union(
            _find_cross_cluster_edges(
                _visits(known, texts, likeness), known, texts, likeness
            )
        )
    )
    with_other_id = lookup_join(
        edges, known.select("node", "doc_id").toDF("other", "other_id"), "other"
    )
    with_both_ids = lookup_join(
        with_other_id, known.select("node", "doc_id"), "node", keys_like=edges
    )
    return with_both_ids.select("doc_id", "other_id")


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and ``root``: its group's smallest id, null if its own."""
    sketches = materialize(sketch_documents(docs, likeness)).withColumn(
        "doc_id", col("key.doc_id")
    )
    linkable = sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    deduped = _select_representatives(linkable)
    duplicated = deduped.filter(col("copies") > 1).select(
        "fingerprint", col("key.doc_id").alias("other_id")
    )
    exact_edges = lookup_join(
        linkable.select("fingerprint", "doc_id"), duplicated, "fingerprint"
    ).drop("fingerprint")
    roots = find_connected_components(
        exact_edges.union(_find_representative_edges(docs, deduped, likeness))
    ).toDF("doc_id", "root")
    return lookup_join(
        sketches.select("key", "doc_id", "n_shingles"), roots, "doc_id", "left"
    )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's group, and ``kept`` is true if that is the document's own id.
    """
    return _assign_components(docs, likeness).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one row per near-duplicate group, with all its columns. Rows with a null id are deduplicated by exact text.

    Shuffling is mostly limited to rows whose id is dropped or repeated, and only the repeated ones are grouped.
    """
    doc_id = col("key.doc_id")
    dedup_key = struct(
        doc_id, when(doc_id.isNull(), col("key.text_hash")).alias("text_hash")
    ).alias("identity")
    key_counts = (
        _assign_components(docs, likeness)
        .groupBy(dedup_key, col("root").isNull().alias("kept"))
        .count()
    )
    affected = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    unaffected, candidates = split_by_bloom_filter(
        keyed_rows(docs).select(dedup_key, "row"), affected, "identity"
    )
    deduped = unaffected.union(candidates.join(affected, "identity", "left_anti"))
    repeated = affected.filter("kept")
    if not repeated.isEmpty():
        deduped = deduped.union(
            get_latest_per_group(
                candidates.join(repeated, "identity", "left_semi"),
                ["identity"],
                [row_hash()],
            )
        )
    return deduped.select("row.*")
