"""Tests for operators on large and skewed data, checked against plain Spark and brute-force implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    floor,
    lag,
    lit,
    nullifzero,
    row_number,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from shelfstats.operators import branches, connectivity, skew
from shelfstats.operators.ordering import (
    SLICE_COLUMN,
    get_latest_per_group,
    with_running_totals,
    assign_slices,
    with_lag,
)
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize
from tests.support import make_df, collect_sorted_rows


def make_skewed_df(spark, num_rows=6_000):
    """Build a DataFrame in which a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 1_000)
    return spark.range(num_rows, numPartitions=4).select(
        "id", key.alias("key"), (F.hash("id") % 10).alias("amount")
    )


def max_partition_share(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_scale, how):
    facts_df = make_skewed_df(large_scale).drop("id")
    lookup_df = large_scale.range(1_400).select(
        (col("id") % 700).alias("key"), col("id").alias("label")
    )
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_fact_table_prefilters_large_lookup_table(spark, how):
    facts_df = make_skewed_df(spark, 30)
    lookup_df = spark.range(10, 3_000_000).select(col("id").alias("key"))
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(lookup_df.filter("key < 30"), "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(large_scale):
    facts_df = make_skewed_df(large_scale)
    lookup_df = large_scale.range(1_000).select(col("id").alias("key"))
    assert (
        max_partition_share(
            facts_df.join(lookup_df, "key", "left"), spark_partition_id()
        )
        > 0.4
    )
    assert (
        max_partition_share(
            lookup_join(facts_df, lookup_df, "key", "left"), spark_partition_id()
        )
        < 0.3
    )


def test_salted_join_supports_nested_map_columns(large_scale):
    facts_df = make_skewed_df(large_scale).withColumn(
        "tags", struct(create_map("id", "amount"))
    )
    assert (
        lookup_join(facts_df, large_scale.range(7, 8).toDF("key"), "key").count()
        == facts_df.filter("key = 7").count()
    )


def test_lookup_replication_stays_bounded_with_many_hot_keys(spark):
    facts_df = spark.range(100_000).select(floor(sqrt("id")).alias("key"))
    salt_count_col = skew._salts_per_key(facts_df, ["key"], partitions=2_000)
    salt_counts = dict(
        collect_sorted_rows(
            facts_df.distinct().select("key", salt_count_col.alias("parts"))
        )
    )
    assert salt_counts[0] == 1 and salt_counts[300] > 2 * salt_counts[100] > 2
    assert sum(salt_counts.values()) <= 16 * 2_000 + len(salt_counts)


def test_lookup_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_skewed_group_is_split_into_slices(large_scale):
    sliced_df = assign_slices(make_skewed_df(large_scale), ["key"], ["id"])
    assert max_partition_share(sliced_df, col(SLICE_COLUMN)) < 0.3


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_plain_window(large_scale, by):
    df = make_skewed_df(large_scale)
    order_by = [-col("amount"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected_df = df.withColumns(
        {"place": row_number().over(window), "total": F.sum("amount").over(window)}
    )
    assert collect_sorted_rows(
        with_running_totals(df, by, order_by, {"place": lit(1), "total": col("amount")})
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("size", [7, 6_000])
def test_with_lag_matches_plain_lag(large_scale, size):
    df = make_skewed_df(large_scale, size).withColumn("amount", nullifzero("amount"))
    expected_df = df.withColumn(
        "before", lag("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        with_lag(df, ["key"], ["id"], "amount", "before")
    ) == collect_sorted_rows(expected_df)


def test_latest_per_group_treats_nulls_as_oldest_without_dropping_them(spark):
    df = make_df(
        spark,
        "key int, at int, tie int",
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 3), (2, None, 4)],
    )
    assert collect_sorted_rows(get_latest_per_group(df, ["key"], ["at", "tie"])) == [
        (1, 5, 2),
        (2, None, 4),
    ]


def test_too_many_branches_raises_instead_of_collecting(spark, monkeypatch):
    monkeypatch.setattr(branches, "MAX_BRANCHES", 3)
    records_df = spark.range(10).select(
        array(col("id").cast("string")).alias("availability")
    )
    with pytest.raises(ValueError, match="more than 3 branch codes"):
        branches.branch_cover(records_df)


def compute_reachability(edges):
    reachable_pairs = set(edges)
    while (
        new_pairs := {(a, d) for a, b in reachable_pairs for c, d in edges if b == c}
        - reachable_pairs
    ):
        reachable_pairs |= new_pairs
    return reachable_pairs


@pytest.fixture
def steps(monkeypatch):
    """Capture the DataFrames that a graph algorithm materializes, one per iteration."""
    materialized_dfs = []
    monkeypatch.setattr(
        connectivity,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    return materialized_dfs


def test_connected_components_converge_quickly_on_chains_stars_and_random_graphs(
    spark, steps
):
    rng = random.Random(0)
    random_edges = [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)
    ]
    edges = (
        [(n, n + 1) for n in range(64)]
        + [(150, n) for n in range(100, 130)]
        + random_edges
        + [(300, 300)]
    )
    reachable_pairs = compute_reachability(edges + [(b, a) for a, b in edges])
    expected_roots = {
        node: min(b for a, b in reachable_pairs if a == node)
        for node, _ in reachable_pairs
    }
    actual = collect_sorted_rows(
        connectivity.find_connected_components(make_df(spark, "a int, b int", edges))
    )
    assert actual == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
    assert len(steps) <= 8


def test_transitive_closure_converges_quickly_on_chains_cycles_and_diamonds(
    spark, steps
):
    edges = [(n, n + 1) for n in range(30)] + [
        (10, 4),
        (50, 51),
        (50, 52),
        (51, 53),
        (52, 53),
        (53, 20),
        (60, 60),
    ]
    actual = collect_sorted_rows(
        connectivity.transitive_closure(
            make_df(spark, "lower int, upper int", edges + edges[:3])
        )
    )
    assert actual == sorted(compute_reachability(edges))
    assert len(steps) <= 6
