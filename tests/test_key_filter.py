"""Test the Bloom filter used to avoid shuffling unaffected rows."""

import math

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    nullifzero,
    sha2,
    struct,
    when,
)

from shelfstats.operators import key_filter
from shelfstats.operators.key_filter import deduplicate_rows, split_by_bloom_filter
from shelfstats.workspace import materialize
from tests.support import make_df, collect_sorted_rows, measure_shuffle_bytes


def make_keyed_df(spark, n_rows):
    return spark.range(n_rows).select(
        struct(nullifzero("id").alias("doc_id")).alias("key"), "id"
    )


@pytest.mark.parametrize("blocks", [5, 1, 0], ids=["roomy", "crowded", "useless"])
def test_split_returns_each_row_once_with_no_false_negatives(
    large_scale, monkeypatch, blocks
):
    monkeypatch.setattr(key_filter, "_MAX_BLOCKS", blocks)
    df = make_keyed_df(large_scale, 50_000)
    unmatched_ids, candidate_ids = (
        [n for (n,) in collect_sorted_rows(split_df, "id")]
        for split_df in split_by_bloom_filter(df, df.filter("id % 5 = 0"), "key")
    )
    assert sorted(unmatched_ids + candidate_ids) == list(range(50_000))
    assert all(n % 5 for n in unmatched_ids)
    expected_false_positives = (
        40_000 * (1 - math.exp(-4 * 10_000 / max(32_768 * blocks, 1))) ** 4
    )
    assert len(candidate_ids) - 10_000 == pytest.approx(
        expected_false_positives, abs=4 * math.sqrt(expected_false_positives)
    )


def test_split_without_keys_leaves_all_rows_unmatched_and_preserves_columns(
    large_scale,
):
    df = make_keyed_df(large_scale, 20).withColumns(
        {name: lit(name) for name in ("row", "block", "hash", "bitmap")}
    )
    unmatched_df, candidate_df = split_by_bloom_filter(df, df.limit(0), "key")
    assert (
        collect_sorted_rows(unmatched_df) == collect_sorted_rows(df)
        and candidate_df.isEmpty()
    )


def test_split_does_not_shuffle(large_scale, capsys):
    df = make_keyed_df(large_scale, 20)
    for split_df in split_by_bloom_filter(df, df.limit(3), "key"):
        split_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_deduplicate_rows_matches_distinct(large_scale):
    # Hashing skips nulls, so the first two rows have the same fingerprint.
    values = [
        ("long text", None),
        (None, "long text"),
        (None, None),
        ("a", "b"),
        ("long text", "b"),
        ("once only", ""),
    ]
    df = make_df(
        large_scale, "row string, fingerprint string", values + values[2:5] * 3
    )
    is_long = length(coalesce("row", "fingerprint")) > 5
    assert collect_sorted_rows(deduplicate_rows(df, is_long)) == collect_sorted_rows(
        df.distinct()
    )
    assert deduplicate_rows(df.limit(0), is_long).isEmpty()


def test_long_rows_are_shuffled_only_when_duplicated(large_scale):
    text_id = when(col("id") % 3 == 0, col("id") % 30).otherwise(col("id"))
    text = concat(*(sha2(concat(text_id, lit(f" {part}")), 512) for part in range(20)))
    df = materialize(
        large_scale.range(3_000, numPartitions=2).select(text.alias("text"))
    )
    deduplicated_df = deduplicate_rows(df, lit(True))
    assert deduplicated_df.count() == 2_010
    assert measure_shuffle_bytes(deduplicated_df) < 0.03 * measure_shuffle_bytes(
        df.distinct()
    )
