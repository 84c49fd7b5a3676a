"""Tests for sampling the data used to fit models."""

import pytest
from pyspark.sql.functions import col, lit, when

from shelfstats.llm.corpus import bounded_sample
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_with_shared_id_are_sampled_proportionally(spark, shared_id):
    doc_id = when(col("id") % 3 == 0, shared_id).otherwise(col("id")).alias("doc_id")
    df = spark.range(30_000).select(
        doc_id, col("id").alias("value"), (col("id") % 2).alias("label")
    )
    sampled_rows = collect_sorted_rows(
        bounded_sample(df, ["label"], 300), "label", "draw", "doc_id"
    )
    assert [row[:2] for row in sampled_rows] == [
        (label, draw) for label in (0, 1) for draw in range(1, 301)
    ]
    assert 150 < sum(doc_id == shared_id for *_, doc_id in sampled_rows) < 250


def test_duplicate_rows_are_sampled_once_regardless_of_partitioning(spark):
    df = spark.range(40).select(
        (col("id") % 5).alias("doc_id"), lit(None).cast("int").alias("label")
    )
    sampled_rows = collect_sorted_rows(bounded_sample(df, ["label"], 10))
    assert [doc_id for doc_id, *_ in sampled_rows] == [0, 1, 2, 3, 4]
    assert (
        collect_sorted_rows(bounded_sample(df.repartition(3), ["label"], 10))
        == sampled_rows
    )
