"""Tests for document-level quality rules and host-level filtering. Documents and host names are synthetic."""

import random
from collections import Counter

import pytest

from shelfstats.llm.quality_rules import (
    apply_quality_rules,
    fit_beta_prior,
    drop_low_quality,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import make_df, collect_sorted_rows


def reference_text_stats(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "#",
        "😀",
        "a b\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
    ] + ["a a a", "a a a a"]
    result_df = apply_quality_rules(
        documents(spark, texts).selectExpr("*", "'a' AS source")
    )
    actual = collect_sorted_rows(
        result_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (doc_id, *reference_text_stats(text)) for doc_id, text in enumerate(texts)
    ]


def test_rule_thresholds_are_inclusive(spark):
    repeated_text = make_random_text(1, 25)
    expected_by_text = {
        make_random_text(0, 50): (False, True),
        make_random_text(0, 49): (True, False),
        f"{repeated_text} {make_random_text(2, 50)} {repeated_text}": (False, True),
        f"{repeated_text} {make_random_text(2, 49)} {repeated_text}": (True, False),
        make_random_text(3, 100) + "#" * 25: (False, True),
        make_random_text(3, 100) + "#" * 26: (False, False),
        f"{make_random_text(4, 50)}\n{make_random_text(5, 50)}"
        + "\nagain" * 8: (False, True),
        f"{make_random_text(4, 50)}\n{make_random_text(5, 50)}"
        + "\nagain" * 9: (False, False),
        " ".join(f"{n:02}" for n in range(50)): (False, True),
        " ".join(f"{n:02}" for n in range(50))[1:]: (False, False),
        " ".join(f"{n:015}" for n in range(50)): (False, True),
        " ".join(f"{n:015}" for n in range(50)) + "0": (False, False),
    }
    docs = documents(spark, list(expected_by_text))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            apply_quality_rules(docs), "doc_id", "base_failed", "kept"
        )
    ] == [*expected_by_text.values()]


def test_smoothed_failure_rate_drops_spam_host_but_keeps_small_host(large_scale):
    page_counts = {f"site{n}": (18 + n % 3, 2) for n in range(60)}
    page_counts |= {
        "https://Spam.example/page": (40, 160),
        "tiny": (1, 2),
        "huge": (900, 100),
        None: (1, 30),
    }
    pages = [
        (text, host)
        for host, (n_passed, n_failed) in page_counts.items()
        for text in [make_random_text(0, 50)] * n_passed + ["short"] * n_failed
    ]
    docs = make_df(
        large_scale,
        DOCUMENTS_SCHEMA,
        [(n, text, None, host, None) for n, (text, host) in enumerate(pages)],
    )
    passed_df = (
        apply_quality_rules(docs)
        .filter("NOT failed")
        .select("host", "kept", "host_failure_rate")
        .distinct()
    )
    results_by_host = {
        host: (kept, rate) for host, kept, rate in collect_sorted_rows(passed_df)
    }
    assert [host for host, (kept, _) in results_by_host.items() if not kept] == [
        "spam.example"
    ]
    assert (
        results_by_host["tiny"][1]
        < 0.25
        < 0.6
        < results_by_host["spam.example"][1]
        < 0.8
    )
    assert results_by_host[None] == (True, None)
    assert collect_sorted_rows(drop_low_quality(docs), "doc_id") == collect_sorted_rows(
        apply_quality_rules(docs).filter("kept"), "doc_id"
    )


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = random.Random(0)
    sizes = [rng.choice([2, 10, 300]) for _ in range(5_000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    assert fit_beta_prior(
        make_df(spark, "n_documents int, n_failed int", hosts)
    ) == pytest.approx((0.2, 10), rel=0.15)


def test_filtering_edge_case_rows_preserves_columns_and_duplicates(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "host") == [
        (doc_id, "host") for doc_id in (None, 4, 4, 5)
    ]


def test_empty_table_produces_empty_result(spark):
    assert apply_quality_rules(make_empty_documents(spark)).isEmpty()
