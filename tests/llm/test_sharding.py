"""Tests for shard balancing and slot map versioning."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from shelfstats.llm.sharding import (
    SlotMapStore,
    assign_slots_to_shards,
    assign_shard_positions,
    rebalance_slot_map,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import collect_sorted_rows

SIZES = [int(random.Random(slot).paretovariate(2) * 100) for slot in range(4_096)]


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, f"{tmp_path}/map")


def compute_shard_sizes(assignment, slot_sizes):
    return [
        sum(
            size
            for assigned_shard, size in zip(assignment, slot_sizes, strict=True)
            if assigned_shard == shard
        )
        for shard in set(assignment)
    ]


@pytest.mark.parametrize("n_shards", [15, 17, 32])
def test_resharding_keeps_data_movement_near_minimum(n_shards):
    before = assign_slots_to_shards(SIZES, 16, None, 0.02)
    after = assign_slots_to_shards(SIZES, n_shards, before, 0.02)
    moved_bytes = sum(
        size for size, old, new in zip(SIZES, before, after, strict=True) if old != new
    )
    assert set(after) == set(range(n_shards))
    assert max(compute_shard_sizes(after, SIZES)) < 1.02 * min(
        compute_shard_sizes(after, SIZES)
    )
    assert moved_bytes / sum(SIZES) < 1.1 * abs(n_shards - 16) / max(n_shards, 16)


def test_rebalances_only_when_skew_exceeds_tolerance():
    before = assign_slots_to_shards(SIZES, 16, None, 0.02)
    assert (
        assign_slots_to_shards(
            [size + slot % 2 for slot, size in enumerate(SIZES)], 16, before, 0.02
        )
        == before
    )
    skewed_sizes = [
        size * (2 if shard == 3 else 1)
        for size, shard in zip(SIZES, before, strict=True)
    ]
    assert (
        max(
            compute_shard_sizes(
                assign_slots_to_shards(skewed_sizes, 16, before, 0.02), skewed_sizes
            )
        )
        < 1.02 * sum(skewed_sizes) / 16
    )


def test_breaks_ties_by_lowest_slot_and_shard():
    assert assign_slots_to_shards([5, 5, 5, 5], 2, None, 0) == [0, 1, 0, 1]


def test_shards_are_balanced_with_contiguous_positions_despite_duplicates(
    large_scale, store
):
    docs = documents(
        large_scale, ["é" * (n % 97) if n % 3 else "a copy" for n in range(3_000)]
    )
    rows_by_shard = defaultdict(list)
    for shard, *rest in collect_sorted_rows(
        assign_shard_positions(docs, rebalance_slot_map(docs, store, 7)),
        "shard",
        "position",
        "text",
    ):
        rows_by_shard[shard].append(rest)
    assert all(
        [position for position, _ in rows] == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    shard_sizes = [
        sum(len(text.encode()) + 1 for _, text in rows)
        for rows in rows_by_shard.values()
    ]
    assert (len(shard_sizes), sum(map(len, rows_by_shard.values()))) == (
        7,
        3_000,
    ) and max(shard_sizes) - min(shard_sizes) < 10


@pytest.mark.parametrize("hot_id", [None, 7])
def test_distributes_hot_key_across_shards(spark, store, hot_id):
    docs = documents(spark, [f"text {n:04d}" for n in range(3_000)])
    docs = docs.withColumn(
        "doc_id", when(col("doc_id") % 3 == 0, hot_id).otherwise(col("doc_id"))
    )
    row_counts = collect_sorted_rows(
        assign_shard_positions(docs, rebalance_slot_map(docs, store, 10))
        .groupBy("shard")
        .count(),
        "count",
    )
    assert row_counts == [(300,)] * 10


def test_large_slot_is_split_across_partitions_and_written_in_order(
    large_scale, store, tmp_path
):
    docs = documents(large_scale, ["text"] * 6_000).withColumn(
        "tags", create_map(lit("kind"), "text")
    )
    slot_map = rebalance_slot_map(docs, store, 1, n_slots=1)
    sharded_df = assign_shard_positions(docs, slot_map)
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            sharded_df.select(spark_partition_id().alias("task"), "position")
        )
    )
    assert max(rows_per_partition.values()) < 2_400

    write_shards(docs, slot_map, f"{tmp_path}/shards")
    ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(tmp_path.glob("shards/*/*.parquet"))
    ]
    assert max(map(len, ids_per_file)) < 2_000
    assert list(
        enumerate(doc_id for doc_ids in ids_per_file for doc_id in doc_ids)
    ) == collect_sorted_rows(sharded_df, "position", "doc_id")


def test_slots_keyed_by_doc_id_are_stable_across_updates(spark, store):
    docs = documents(spark, ["text"] * 100)
    updated_docs = docs.select(col("doc_id").cast("int"), lit("edit").alias("text"))
    old_map = rebalance_slot_map(docs, store, 2, identity=["doc_id"])
    new_map = rebalance_slot_map(updated_docs, store, 2)
    slots = [
        collect_sorted_rows(assign_shard_positions(*args), "doc_id", "virtual_slot")
        for args in ((docs, old_map), (updated_docs, new_map))
    ]
    assert old_map == new_map and slots[0] == slots[1]


def test_retains_old_versions_and_rewrites_only_moved_slots(spark, store, tmp_path):
    docs = documents(spark, ["text"] * 500)
    old_map = rebalance_slot_map(docs, store, 3, n_slots=64)
    assert rebalance_slot_map(docs, store, 3) == old_map
    new_map = rebalance_slot_map(docs, store, 4)
    assert (store.version(1), store.latest(), len(new_map.shards)) == (
        old_map,
        new_map,
        64,
    )

    write_shards(docs, new_map, f"{tmp_path}/moved", new_map.moved_since(old_map))
    old_rows, new_rows = (
        set(
            collect_sorted_rows(
                assign_shard_positions(docs, slot_map), "doc_id", "shard"
            )
        )
        for slot_map in (old_map, new_map)
    )
    assert (
        set(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/moved"), "doc_id", "shard"
            )
        )
        == new_rows - old_rows
    )
    with pytest.raises(ValueError, match="1 to 64 shards"):
        rebalance_slot_map(docs, store, 65)


def test_assigns_positions_to_all_edge_case_rows(spark, store):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shard_positions(docs, rebalance_slot_map(docs, store, 1))
    assert collect_sorted_rows(sharded_df, "doc_id", "row") == [
        (doc_id, "row") for doc_id in EDGE_CASE_IDS
    ]
    assert collect_sorted_rows(sharded_df, "shard", "position") == [
        (0, n) for n in range(len(EDGE_CASE_IDS))
    ]


def test_empty_table_produces_complete_slot_map(spark, store):
    slot_map = rebalance_slot_map(make_empty_documents(spark), store, 4)
    assert set(slot_map.shards) == {0, 1, 2, 3}
    assert assign_shard_positions(make_empty_documents(spark), slot_map).isEmpty()
