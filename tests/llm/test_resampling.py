"""Test importance resampling against a pure-Python reference implementation. All documents are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstats.llm.crc_matrix import crc32_of
from shelfstats.llm.resampling import (
    Features,
    Importance,
    sample_documents,
    fit_importance,
    kl_reduction,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PLAIN,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    round_trip_model,
)
from tests.support import make_df, collect_sorted_rows


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_resample(
    docs, target_texts, max_words, n_buckets, percent=10, min_words=20, seed=0
):
    """Return a Counter of the expected ``(doc_id, n_features, weight, score, rank)`` rows for (id, text) pairs."""

    def hash_ngrams(text):
        words = reference_tokenize(text)
        ngrams = (
            words[n : n + size]
            for size in range(1, max_words + 1)
            for n in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        n: math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * source_total
                / ((source_counts[n] + 1) * target_total)
            )
        )
        for n in source_counts
    }

    rows = []
    for doc_id, text in docs:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append(
            [doc_id, len(hash_ngrams(text)), weight, weight + gumbel_noise, None]
        )
    eligible = [
        row
        for row, (_, text) in zip(rows, docs, strict=True)
        if len(reference_tokenize(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@settings(deadline=None)
@given(st.lists(st.text(max_size=200)), st.integers(0, 3))
def test_crc32_matches_zlib(strings, offset):
    actual = crc32_of(pa.array(strings, pa.string())[offset:])
    assert actual.tolist() == [zlib.crc32(text.encode()) for text in strings[offset:]]


def test_crc32_matches_zlib_across_string_lengths():
    strings = [make_random_text(length, 60)[:length] for length in range(260)] + [
        make_random_text(0, 30_000)
    ]
    assert crc32_of(pa.array(strings)).tolist() == [
        zlib.crc32(text.encode()) for text in strings
    ]


@pytest.mark.parametrize(
    ("max_words", "n_buckets", "percent"),
    [(1, 10_000, 10), (2, 97, 35), (3, 5_000, 100)],
)
def test_sample_matches_reference(large_scale, max_words, n_buckets, percent):
    texts = [make_random_text(n, n % 45, "abcABÉé_-") for n in range(400)] + [
        None,
        "",
        "one",
        "語" * 500,
    ]
    target_texts = [make_random_text(-n, 30, "abé") for n in range(20)] + [None]
    docs = documents(large_scale, texts)
    importance = fit_importance(
        docs, documents(large_scale, target_texts), Features(max_words, n_buckets)
    )
    expected = reference_resample(
        list(enumerate(texts)), target_texts, max_words, n_buckets, percent, seed=7
    )
    assert (
        Counter(
            collect_sorted_rows(sample_documents(docs, importance, percent, seed=7))
        )
        == expected
    )


def test_breaks_score_ties_by_lowest_doc_id(large_scale):
    uniform_importance = Importance(1, np.zeros(5, int))
    rows = collect_sorted_rows(
        sample_documents(
            documents(large_scale, [PLAIN] * 2_000), uniform_importance, 50
        ),
        "rank",
        "score",
        "doc_id",
    )
    ranked_keys = [(-score, doc_id) for rank, score, doc_id in rows if rank]
    assert ranked_keys == sorted((-score, doc_id) for _, score, doc_id in rows)[:1_000]
    assert len({score for score, _ in ranked_keys}) < 900


def test_samples_in_proportion_to_importance_weights(spark):
    log_ratios = np.zeros(10_000, int)
    log_ratios[zlib.crc32(b"wanted") % 10_000] = round(1000 * math.log(3))
    sampled_df = resample(
        documents(spark, ["wanted", "usual"] * 20_000),
        Importance(1, log_ratios),
        2,
        min_words=1,
    )
    assert sampled_df.count() == 800 and sampled_df.filter(
        "text = 'wanted'"
    ).count() == pytest.approx(600, abs=40)


def test_fractional_percentage_produces_exact_sample_size(spark):
    scored_df = sample_documents(
        documents(spark, ["word"] * 10_000),
        Importance(1, np.zeros(1, int)),
        0.57,
        min_words=1,
    )
    assert scored_df.dropna(subset="rank").count() == 57


def test_kl_reduction_matches_reference(spark):
    def kl_divergence(corpus_df):
        counts = [
            Counter(
                [
                    *range(50),
                    *(
                        zlib.crc32(w) % 50
                        for (text,) in collect_sorted_rows(df, "text")
                        for w in reference_tokenize(text)
                    ),
                ]
            )
            for df in (target_df, corpus_df)
        ]
        target_probs, corpus_probs = (
            [count[bucket] / count.total() for bucket in range(50)] for count in counts
        )
        return sum(
            p * math.log(p / q) for p, q in zip(target_probs, corpus_probs, strict=True)
        )

    docs = documents(
        spark, [None, "", *["red green red", "one two three", "four five"] * 100]
    )
    target_df = documents(spark, ["green red"] * 30)
    features = Features(1, 50)
    sampled_df = resample(
        docs, fit_importance(docs, target_df, features), 30, min_words=1
    )
    reduction = kl_reduction(docs, sampled_df, target_df, features)
    assert (
        0.5
        < reduction
        == pytest.approx(kl_divergence(docs) - kl_divergence(sampled_df))
    )
    assert kl_reduction(docs, docs, make_empty_documents(spark), features) == 0


def test_scores_all_edge_case_rows_and_preserves_columns_in_sample(spark):
    docs = make_edge_case_documents(spark)
    importance = fit_importance(docs, documents(spark, [PLAIN, PLAIN]))
    expected = reference_resample(
        [row[:2] for row in EDGE_CASE_ROWS], [PLAIN, PLAIN], 2, 10_000, 75
    )
    assert (
        Counter(collect_sorted_rows(sample_documents(docs, importance, 75))) == expected
    )
    assert collect_sorted_rows(resample(docs, importance, 75)) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id = 4")
    )


def test_handles_empty_source_or_target(spark):
    docs = documents(spark, [PLAIN])
    empty_df = make_empty_documents(spark)
    assert sample_documents(empty_df, fit_importance(empty_df, docs)).isEmpty()
    scored_df = sample_documents(docs, fit_importance(docs, empty_df))
    assert Counter(collect_sorted_rows(scored_df)) == reference_resample(
        [(0, PLAIN)], [], 2, 10_000
    )


def test_model_round_trip_preserves_parameters(spark, tmp_path):
    loaded_model = round_trip_model(spark, Importance(2, np.array([3, -4])), tmp_path)
    assert (loaded_model.max_words, loaded_model.gains.tolist()) == (2, [3, -4])


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="buckets"):
        Features(n_buckets=0)
    with pytest.raises(ValueError, match="percentage"):
        sample_documents(
            make_df(spark, "doc_id bigint, text string", []),
            Importance(1, np.zeros(1, int)),
            101,
        )
