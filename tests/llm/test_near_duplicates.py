"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfstats.llm import near_duplicates
from shelfstats.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from shelfstats.llm.odd_sketch import SimilarityConfig
from shelfstats.llm.rare_shingles import rare_shingle_buckets
from tests.llm.support import (
    LONG,
    EDGE_CASE_ROWS,
    PLAIN,
    documents,
    replace_words,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import make_df, collect_sorted_rows


def reference_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_duplicate_groups(texts, shingle_size):
    shingle_sets, component_ids = [
        reference_shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged_ids = {component_ids[a], component_ids[b]}
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def test_groups_match_brute_force_for_variants_chains_and_shared_passages(
    large_scale, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 25)
    rng = random.Random(0)
    original = make_random_text(10, 200)
    passage = make_random_text(11, 70)
    chain_words = make_random_text(12, 500).split()
    variants = [
        replace_words(original, rng.sample(range(200), rng.randint(1, 9)), f"c{n}_")
        for n in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    shared_passage_texts = [
        f"{passage} {make_random_text(20 + n, rng.randint(3, 40))}" for n in range(80)
    ]
    threshold_texts = [
        make_random_text(13, 103),
        make_random_text(13, 83),
        make_random_text(14, 103),
        make_random_text(14, 82),
    ]
    short_texts = ["a b", "A\tB\n", "a b c", "a b c d", "É", "é", None, "", " "]
    texts = (
        variants
        + chain
        + shared_passage_texts
        + threshold_texts
        + short_texts
        + [variants[7]] * 30
    )
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(large_scale, texts), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 4)


def test_dense_cluster_needs_one_comparison_per_document(spark, monkeypatch):
    visit_dfs = []
    original_fn = near_duplicates._visits
    monkeypatch.setattr(
        near_duplicates,
        "_visits",
        lambda *args: visit_dfs.append(original_fn(*args)) or visit_dfs[-1],
    )
    texts = [
        replace_words(make_random_text(10, 400), [n % 400], f"c{n}_")
        for n in range(600)
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_groups(documents(spark, texts)), "component_id"
        )
        == [(0,)] * 600
    )
    assert visit_dfs[0].isEmpty()


def test_dense_cluster_near_larger_cluster_links_to_own_representative(
    spark, monkeypatch
):
    edge_dfs = []
    original_fn = near_duplicates._links_to_homes
    monkeypatch.setattr(
        near_duplicates,
        "_links_to_homes",
        lambda *args: edge_dfs.append(original_fn(*args)) or edge_dfs[-1],
    )
    large_cluster_text = make_random_text(10, 500)
    small_cluster_text = f"{make_random_text(10, 420)} {make_random_text(11, 80)}"
    texts = [
        replace_words(
            large_cluster_text if n < 200 else small_cluster_text, [n], f"c{n}_"
        )
        for n in range(300)
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_groups(documents(spark, texts)), "component_id"
        )
        == [(0,)] * 200 + [(200,)] * 100
    )
    assert edge_dfs[0].count() >= 298


def test_duplicate_id_yields_one_candidate_per_text_and_merges_components(
    large_scale, monkeypatch
):
    candidate_dfs = []
    original_fn = near_duplicates._links_to_homes
    monkeypatch.setattr(
        near_duplicates,
        "_links_to_homes",
        lambda *args: candidate_dfs.append(args[0]) or original_fn(*args),
    )
    texts = [make_random_text(10 + n, 150) for n in range(200)]
    rows = (
        [(500, text) for text in texts]
        + [(n, replace_words(text, [75])) for n, text in enumerate(texts)]
        + [(501, PLAIN)]
    )
    groups_df = near_duplicate_groups(
        make_df(large_scale, "doc_id bigint, text string", rows)
    )
    assert collect_sorted_rows(groups_df, "component_id") == [(0,)] * 400 + [(501,)]
    assert candidate_dfs[0].count() == 400


def test_rare_shingle_buckets_cover_all_similar_pairs_and_exclude_boilerplate(spark):
    rng = random.Random(0)
    original = make_random_text(10, 120).split()
    boilerplate = make_random_text(11, 100)
    variants = [" ".join(original[rng.randrange(20) :]) for _ in range(120)]
    variants = [
        replace_words(text, rng.sample(range(100), rng.randrange(4)))
        for text in variants
    ]
    texts = variants + [
        f"{boilerplate} {make_random_text(20 + n, 30)}" for n in range(500)
    ]
    buckets = dict(
        collect_sorted_rows(
            rare_shingle_buckets(
                documents(spark, texts).toDF("node", "text"), SimilarityConfig()
            )
        )
    )
    shingle_sets = [reference_shingles(text, 5) for text in variants]
    pairs = combinations(range(len(variants)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 500 and all(
        set(buckets[a]) & set(buckets[b]) for a, b in similar_pairs
    )
    assert not any(buckets[doc_id] for doc_id in range(len(variants), len(texts)))


def test_sketches_estimate_high_similarity_and_accept_all_pairs_at_threshold():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)

    def sample_hamming_distances(overlap):
        hashes = rng.integers(2**64, size=(300, 200), dtype=np.uint64)
        full_sketches, subset_sketches = (
            config.odd_sketches(config.minhashes(list(shingle_sets)))
            for shingle_sets in (hashes, hashes[:, :overlap])
        )
        return np.bitwise_count((full_sketches ^ subset_sketches).view(np.uint64)).sum(
            axis=1, dtype=int
        )

    for overlap in (160, 190):
        estimates = (
            1
            + np.log1p(-2 * sample_hamming_distances(overlap) / config.sketch_bits) / 2
        )
        assert estimates.mean() == pytest.approx(overlap / 200, abs=0.01)
    assert (
        sample_hamming_distances(160).max()
        <= config.max_distance
        < sample_hamming_distances(80).min()
    )


def test_shingles_do_not_cross_document_boundaries():
    shingle_sets = SimilarityConfig(shingle_words=2).shingle_sets(
        pa.array(["a b a b", "", "a", "b a"])
    )
    assert [len(shingles) for shingles in shingle_sets] == [2, 0, 1, 1]
    assert (
        shingle_sets[3][0] in shingle_sets[0]
        and shingle_sets[2][0] not in shingle_sets[0]
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    duplicate_rows = [
        (6, replace_words(LONG, [5]), *[None] * 3),
        (9, PLAIN, *[None] * 3),
        (None, PLAIN, *[None] * 3),
    ]
    docs = make_edge_case_documents(spark, EDGE_CASE_ROWS + duplicate_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "root") == [
        (doc_id, "root") for doc_id in (None, None, 1, 2, 3, 4, 5)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_empty_documents(spark)).isEmpty()
