"""Test graph maintenance on a hand-written graph, and its invariants on an edge-case dataset."""

import random

import pytest
from pyspark.sql.functions import col, concat, lit, sha2

from shelfstats.operators import catalogue, connectivity, graph, hierarchy, skew
from shelfstats.plans.sql import load_sql
from shelfstats.schemas import RECORDS, TRIPLES
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.tables import TableFolder
from shelfstats.workspace import materialize
from tests.odd_tables import write_tables
from tests.small_library import GRAPH, NOW, EXPECTED_SUMMARY
from tests.support import (
    assert_same_rows,
    make_df,
    query_duckdb,
    collect_sorted_rows,
    measure_shuffle_bytes,
)

STALE_TRIPLES = {
    ("p9", "hasNumItems", "2", "integer"),
    ("px", "hasHomeBranch", "stale", "string"),
}
UNMANAGED_TRIPLES = {triple for triple in GRAPH if triple[1] in ("recordId", "title")}


@pytest.fixture(scope="module")
def triples(spark):
    return make_df(spark, TRIPLES, GRAPH + GRAPH[:3])


@pytest.fixture(scope="module")
def records(spark):
    return make_df(
        spark, RECORDS, [(title, NOW, *values) for title, *values in EXPECTED_SUMMARY]
    )


def test_matched_publications_use_values_of_highest_title_id(triples, records):
    managed_triples = collect_sorted_rows(graph.record_triples(triples, records))
    assert [subject for subject, *_ in managed_triples] == ["p1"] * 9 + ["p2a"] * 3 + [
        "p2b"
    ] * 3 + ["p34"]
    assert managed_triples[-1] == ("p34", "hasNumItems", "3", "integer")


def test_stale_triples_of_unmatched_subjects_are_kept_by_upsert_and_dropped_by_rebuild(
    triples, records
):
    managed_triples = set(collect_sorted_rows(graph.record_triples(triples, records)))
    assert collect_sorted_rows(graph.graph_upsert(triples, records)) == sorted(
        UNMANAGED_TRIPLES | managed_triples | STALE_TRIPLES
    )
    assert collect_sorted_rows(graph.rebuild_graph(triples, records)) == sorted(
        UNMANAGED_TRIPLES | managed_triples
    )


def test_dropping_managed_triples_preserves_record_id_link(spark, triples):
    result_df = graph.drop_managed_triples_for_titles(
        triples, make_df(spark, "biblionumber bigint", [(9,)])
    )
    assert collect_sorted_rows(result_df) == sorted(
        set(GRAPH) - {("p9", "hasNumItems", "2", "integer")}
    )


def test_upsert_is_idempotent(spark, odd_folder):
    tables = TableFolder(spark, odd_folder)
    upserted_df = materialize(
        graph.graph_upsert(tables["triples"], tables["stored_records"])
    )
    assert collect_sorted_rows(
        graph.graph_upsert(upserted_df, tables["stored_records"])
    ) == collect_sorted_rows(upserted_df)


def test_applying_drift_patch_matches_rebuilt_graph(spark, odd_folder):
    tables = TableFolder(spark, odd_folder)
    triples = tables["triples"]
    records = tables["stored_records"]
    drift = materialize(graph.graph_drift(triples, records))
    additions, removals = (
        drift.filter(drift.patch_action == action).drop("patch_action")
        for action in ("add", "remove")
    )
    patched_df = materialize(triples.subtract(removals).unionByName(additions))
    assert collect_sorted_rows(patched_df) == collect_sorted_rows(
        graph.rebuild_graph(triples, records)
    )
    assert graph.graph_drift(patched_df, records).isEmpty()


def test_graph_store_reflects_updates_until_replaced(spark, triples, records, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    store.replace(triples.distinct())
    store.update(graph.get_publication_records(store.links(), records), mark=7)
    assert collect_sorted_rows(store.triples()) == collect_sorted_rows(
        graph.graph_upsert(triples, records)
    )
    store.replace(graph.clear_managed_triples(store.triples()))
    assert (collect_sorted_rows(store.triples()), store.applied()) == (
        sorted(UNMANAGED_TRIPLES),
        7,
    )


def test_long_literals_are_shuffled_only_when_duplicated(large_scale):
    text = concat(*(sha2(concat("id", lit(f" {part}")), 512) for part in range(20)))
    summaries = large_scale.range(2_000).select(
        col("id").cast("string"), lit("summary"), text, lit("string")
    )
    triples = materialize(
        make_df(large_scale, TRIPLES, GRAPH * 2)
        .union(summaries)
        .union(summaries.limit(20))
    )
    cleared_df = graph.clear_managed_triples(triples)
    assert collect_sorted_rows(cleared_df) == sorted(
        UNMANAGED_TRIPLES | set(collect_sorted_rows(summaries.toDF(*TRIPLES.names)))
    )
    assert measure_shuffle_bytes(cleared_df) < 0.05 * measure_shuffle_bytes(
        triples.distinct()
    )


@pytest.mark.parametrize(
    "short_chain", [1, 64], ids=["bundles in trees", "bundles listed"]
)
def test_rollup_does_not_double_count_with_cycles_diamonds_or_shared_titles(
    spark, tmp_path, monkeypatch, short_chain
):
    monkeypatch.setattr(hierarchy, "_SHORT_CHAIN", short_chain)
    rng = random.Random(0)
    n_parents = rng.choices([0, 1, 2], [1, 4, 1], k=400)
    edges = [
        (n, n // 25 * 25 + rng.randrange(25))
        for n, count in enumerate(n_parents)
        for _ in range(count)
    ]
    edges += [(500 + n, 500 + (n + 1) % 8) for n in range(8)] + [(3, 500), (600, 600)]
    graph_rows = [
        (f"v{child}", "belongsTo", f"v{parent}", "iri") for child, parent in edges
    ]
    graph_rows += [
        (f"v{rng.randrange(420)}", "recordId", str(rng.randrange(200)), "string")
        for _ in range(300)
    ]
    record_rows = [
        (title, NOW, title, 0, 1, None, rng.choice([None, [f"b{title % 30}", "a"]]))
        for title in range(180)
    ]
    tables = TableFolder(
        spark,
        write_tables(tmp_path, {"triples": graph_rows, "stored_records": record_rows}),
    )
    rollup = catalogue.series_rollup(tables["triples"], tables["stored_records"])
    assert_same_rows(
        rollup.toArrow(), query_duckdb(tables.path, load_sql("series_rollup"))
    )


def test_deep_chain_rollup_does_not_materialize_transitive_closure(spark, monkeypatch):
    depth, materialized_dfs = 20_000, []
    for module in (hierarchy, connectivity, skew):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(result_df := materialize(df))
            or result_df,
        )
    ids = spark.range(depth, numPartitions=1)
    edges = ids.selectExpr("string(id)", "'belongsTo'", "string(id + 1)", "'iri'")
    # The leaf's title is also linked to the midpoint of the chain.
    links = ids.selectExpr(
        "string(id)", "'recordId'", f"string(IF(id = {depth // 2}, 0, id))", "'string'"
    )
    records = ids.selectExpr(
        "id biblionumber",
        "2L items_total",
        "1L checkouts_6m",
        "array('east') availability",
    )
    rollup = catalogue.series_rollup(edges.union(links).toDF(*TRIPLES.names), records)
    expected = [
        (str(n), n + 1, min(n + 1, depth) - (n >= depth // 2))
        for n in range(1, depth + 1)
    ]
    assert collect_sorted_rows(rollup, "node", "n_members", "n_titles") == sorted(
        expected
    )
    assert (
        len(materialized_dfs) < 80
        and max(df.count() for df in materialized_dfs) <= 2 * depth + 1
    )


def test_rollup_with_two_parents_per_vertex_does_not_materialize_transitive_closure(
    spark, monkeypatch
):
    depth, materialized_dfs = 2_000, []
    for module in (hierarchy, connectivity, skew):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(result_df := materialize(df))
            or result_df,
        )
    edge_ids = spark.range(4 * depth, numPartitions=1)
    edges = edge_ids.selectExpr(
        "string(id div 2)", "'belongsTo'", "string(id div 4 * 2 + 2 + id % 2)", "'iri'"
    )
    rollup = catalogue.series_rollup(
        edges.toDF(*TRIPLES.names), make_df(spark, RECORDS, [])
    )
    assert collect_sorted_rows(rollup, "node", "n_members") == sorted(
        (str(n), n // 2 * 2 + 1) for n in range(2, 2 * depth + 2)
    )
    assert max(df.count() for df in materialized_dfs) <= 8 * depth


def test_rollup_with_redundant_ancestor_edges_does_not_materialize_transitive_closure(
    spark, monkeypatch
):
    depth, materialized_dfs = 2_000, []
    for module in (hierarchy, connectivity, skew):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(result_df := materialize(df))
            or result_df,
        )
    candidate_edges = spark.range(3 * depth, numPartitions=1).selectExpr(
        "id div 3 lower", "id div 3 + 1 + id % 3 upper"
    )
    edges = candidate_edges.filter(f"upper <= {depth}").selectExpr(
        "string(lower)", "'belongsTo'", "string(upper)", "'iri'"
    )
    rollup = catalogue.series_rollup(
        edges.toDF(*TRIPLES.names), make_df(spark, RECORDS, [])
    )
    assert collect_sorted_rows(rollup, "node", "n_members") == sorted(
        (str(n), n + 1) for n in range(1, depth + 1)
    )
    assert max(df.count() for df in materialized_dfs) <= 30 * depth


def test_removing_redundant_edges_preserves_reachability_in_cyclic_graphs(spark):
    def compute_transitive_closure(edge_set):
        reachable = {child: {child} for child, _ in edge_set}
        for _ in range(6):
            for child, parent in edge_set:
                reachable[child] |= reachable.get(parent, {parent})
        return reachable

    rng = random.Random(0)
    # Many small, dense graphs of six vertices each, plus one vertex whose parent count exceeds the search limit.
    edges = {
        (n, n // 6 * 6 + rng.randrange(6))
        for n in range(3_000)
        for _ in range(rng.randrange(5))
    }
    edges = {(child, parent) for child, parent in edges if child != parent} | {
        (-1, n) for n in range(60)
    }
    redundant_edges = set(
        collect_sorted_rows(
            hierarchy._find_redundant_edges(
                make_df(spark, "lower bigint, upper bigint", sorted(edges))
            )
        )
    )
    assert len(redundant_edges) > 300 and compute_transitive_closure(
        edges - redundant_edges
    ) == compute_transitive_closure(edges)


def test_rollup_avoids_join_explosion_for_subject_with_many_titles_and_parents(spark):
    size = 50_000
    ids = spark.range(size)
    links = ids.selectExpr("'hub'", "'recordId'", "string(id)", "'string'")
    edges = ids.selectExpr("'hub'", "'belongsTo'", "concat('series/', id)", "'iri'")
    records = ids.selectExpr(
        "id biblionumber",
        "2L items_total",
        "1L checkouts_6m",
        "array('east') availability",
    )
    rollup = catalogue.series_rollup(
        links.union(edges).toDF(*TRIPLES.names), records
    ).drop("node")
    assert collect_sorted_rows(rollup.groupBy(*rollup.columns).count()) == [
        (2, size, 2 * size, size, ["east"], size)
    ]
