"""Aggregate over all descendants of each vertex in a directed graph, at any depth, counting each vertex once.

Most vertices have one parent. Their edges form trees, where totals are additive and pointer doubling computes
them in a logarithmic number of steps with one row per vertex. The root of such a tree may be a *fork*: a vertex
with several parents, or the one at which a cycle is broken. Only a fork's total can be double-counted, so only
forks are listed under their ancestors, and forks with the same parents are grouped into one *bundle*. In deep chains
of forks, many are forks only because of a *shortcut*, a redundant edge to a grandparent, and those edges are pruned.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from shelfstats.frames import union_all
from shelfstats.operators.connectivity import (
    find_connected_components,
    transitive_closure,
)
from shelfstats.operators.skew import lookup_join
from shelfstats.session import run_concurrently
from shelfstats.workspace import materialize

Aggregator = Callable[[DataFrame, str], DataFrame]

# If every bundle chain is shorter than this, computing the full transitive closure is faster.
_SHORT_CHAIN = 8
# Only vertices with at most this many parents are checked for redundant edges. Missing one only affects performance.
_FEW_PARENTS = 32
# Sentinel bundle for every root that has no parent.
_OUTSIDE = "outside"


class _Bundles(NamedTuple):
    """In-tree jump tables (``jumps``), each parent's root bundle (``own``) and each bundle's parents (``entries``)."""

    jumps: list[DataFrame]
    own: DataFrame
    entries: DataFrame


def _apply_jump(
    rows: DataFrame, jump: DataFrame, column: str = "vertex", how: str = "inner"
) -> DataFrame:
    """Replace the vertex in ``column`` with its jump target. A left join keeps rows that have no target."""
    targets = jump.select(col("lower").alias(column), col("upper").alias("_end"))
    return (
        lookup_join(rows, targets, column, how)
        .withColumn(column, coalesce("_end", column))
        .select(rows.columns)
    )


def _build_jump_tables(parents: DataFrame) -> list[DataFrame]:
    """Build jump tables spanning 1, 2, 4, ... single-parent edges. The last is empty or points only into cycles."""
    tables = [parents]
    target_counts = [None, parents.select("upper").distinct().count()]
    while target_counts[-1] not in (0, target_counts[-2]):
        tables.append(materialize(_apply_jump(tables[-1], tables[-1], "upper")))
        target_counts.append(tables[-1].select("upper").distinct().count())
    return tables


def _find_redundant_edges(edges: DataFrame) -> DataFrame:
    """Find edges that can all be removed together without changing reachability.

    Each vertex keeps the parent that covers most of its other parents and delegates those edges to it. Delegation ends
    at a vertex that keeps the edge, unless it forms a cycle, so vertices in such a cycle keep all their edges.
    """
    low_degree = (
        edges.groupBy("lower")
        .count()
        .filter(col("count") <= _FEW_PARENTS)
        .select("lower")
    )
    parent_lists = (
        lookup_join(edges, low_degree, "lower", "left_semi")
        .groupBy("lower")
        .agg(collect_list("upper").alias("parents"))
    )
    parent_lists = materialize(parent_lists)
    fork_edges = parent_lists.filter(size("parents") > 1).withColumn(
        "upper", explode("parents")
    )
    shared_parents = array_intersect("parents", "grandparents").alias("shared")
    candidates = lookup_join(
        fork_edges, parent_lists.toDF("upper", "grandparents"), "upper"
    ).filter(size(shared_parents) > 0)
    best_parent = max_by(
        struct("upper", shared_parents), struct(size(shared_parents), "upper")
    ).alias("best")
    delegations = materialize(
        candidates.groupBy("lower").agg(best_parent).select("lower", "best.*")
    )
    cycle_vertices = (
        _build_jump_tables(delegations.select("lower", "upper"))[-1]
        .select(col("upper").alias("lower"))
        .distinct()
    )
    return materialize(
        delegations.join(cycle_vertices, "lower", "left_anti").select(
            "lower", explode("shared").alias("upper")
        )
    )


def _build_forest(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the in-tree jump tables, and each fork as ``lower`` with its ``bundle``, a 128-bit hash of its parents."""
    bundle_id = concat_ws(
        " ", *(bit_xor(xxhash64(lit(salt), "upper")) for salt in range(2))
    ).alias("bundle")
    is_fork = (count("*") > 1).alias("is_fork")
    vertices = materialize(
        edges.groupBy("lower").agg(F.min("upper").alias("upper"), is_fork, bundle_id)
    )
    parents = vertices.filter(~col("is_fork")).select("lower", "upper")
    *jumps, cycle_jumps = _build_jump_tables(parents)
    if not cycle_jumps.isEmpty():
        cycle_edges = parents.join(
            cycle_jumps.select(col("upper").alias("lower")).distinct(),
            "lower",
            "left_semi",
        )
        cycle_roots = (
            find_connected_components(cycle_edges)
            .select(col("root").alias("lower"), lit(True).alias("is_cut"))
            .distinct()
        )
        vertices = vertices.join(cycle_roots, "lower", "left").withColumn(
            "is_fork", coalesce("is_cut", "is_fork")
        )
        vertices = materialize(vertices)
        *jumps, _ = _build_jump_tables(
            vertices.filter(~col("is_fork")).select("lower", "upper")
        )
    return jumps, vertices.filter("is_fork").select("lower", "bundle")


def _propagate_to_ancestors(
    rows: DataFrame, jumps: list[DataFrame], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate each row exactly once to its ``vertex`` and all its in-tree ancestors, merging after each jump."""
    for jump in jumps:
        rows = materialize(merge(rows.unionByName(_apply_jump(rows, jump))))
    return rows


def _build_bundles(
    edges: DataFrame, jumps: list[DataFrame], forks: DataFrame
) -> _Bundles:
    roots = materialize(
        edges.select(
            col("upper").alias("vertex"), col("upper").alias("lower")
        ).distinct()
    )
    for jump in reversed(jumps):
        roots = _apply_jump(roots, jump, "lower", "left")
    bundle_parents = (
        lookup_join(edges, forks, "lower")
        .select(col("upper").alias("vertex"), "bundle")
        .distinct()
    )
    root_bundles = lookup_join(roots, forks, "lower").select("vertex", "bundle")
    return _Bundles(jumps, materialize(root_bundles), materialize(bundle_parents))


def _get_bundle_edges(bundles: _Bundles, how: str = "inner") -> DataFrame:
    """Return edges from each bundle (``lower``) to the root bundle of each of its parents' trees (``upper``)."""
    return lookup_join(
        bundles.entries.toDF("vertex", "lower"),
        bundles.own.toDF("vertex", "upper"),
        "vertex",
        how,
    )


def _get_upstream_bundles(bundles: _Bundles, closure: DataFrame) -> DataFrame:
    """Pair each ``vertex`` with every ``bundle`` that reaches its subtree, directly or through ``closure``."""
    # A title may have a very large number of parents, but it has no descendants.
    target_bundles = closure.select("upper").distinct()
    target_parents = lookup_join(
        bundles.entries.toDF("vertex", "upper"), target_bundles, "upper", "left_semi"
    )
    indirect_entries = lookup_join(closure, target_parents, "upper").select(
        "vertex", "lower"
    )
    all_entries = materialize(bundles.entries.union(indirect_entries).distinct())
    return _propagate_to_ancestors(
        all_entries, bundles.jumps, lambda rows: rows.distinct()
    )


def _try_bundle_closure(bundles: _Bundles) -> tuple[_Bundles, DataFrame | None]:
    """Return the bundles and their transitive closure. The closure is None if they form a long chain."""
    return bundles, transitive_closure(_get_bundle_edges(bundles), _SHORT_CHAIN)


def _resolve_descendant_bundles(
    bundles: _Bundles, closure: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return the bundles to sum for each vertex, the bundle containing its own tree, and the bundle jump tables.

    Bundles that form long chains are treated as vertices. A bundle with a single outgoing edge propagates its
    total through the jump tables, and only bundles that are forks are listed under everything they reach.
    """
    if closure is not None:
        return _get_upstream_bundles(bundles, closure), bundles.own, []
    lower = col("lower")
    upper = coalesce("upper", lit(_OUTSIDE))
    # Give a bundle with a self-loop a second outgoing edge so that it is treated as a fork.
    targets = when(upper == lower, array(lower, lit(_OUTSIDE))).otherwise(array(upper))
    edges = materialize(
        _get_bundle_edges(bundles, "left")
        .select(lower, explode(targets).alias("upper"))
        .distinct()
    )
    jumps, forks = _build_forest(edges)
    outer_bundles = _build_bundles(edges, jumps, forks.withColumn("bundle", lower))
    closure = _get_upstream_bundles(
        outer_bundles, transitive_closure(_get_bundle_edges(outer_bundles))
    ).toDF("upper", "lower")
    root_bundles = lookup_join(
        bundles.own.toDF("vertex", "inner"),
        outer_bundles.own.toDF("inner", "bundle"),
        "inner",
    ).drop("inner")
    return _get_upstream_bundles(bundles, closure), root_bundles, jumps


def aggregate_descendants(
    edges: DataFrame, weights: DataFrame, sum_by_key: Aggregator
) -> DataFrame:
    """For each vertex, sum the weights of all vertices that have a path to it, including itself.

    ``edges`` point from ``lower`` to ``upper``, and ``weights`` has one row per ``vertex``. ``sum_by_key`` takes rows
    of weights and a key column name, and returns the sums per key in the same columns.
    """
    edges = materialize(edges.filter(col("lower") != col("upper")).distinct())
    return _compute_totals(edges, materialize(weights), sum_by_key, seek_shortcuts=True)


def _compute_totals(
    edges: DataFrame,
    weights: DataFrame,
    sum_by_key: Aggregator,
    *,
    seek_shortcuts: bool,
) -> DataFrame:
    def sum_by_vertex(rows: DataFrame) -> DataFrame:
        return sum_by_key(rows, "vertex")

    jumps, forks = _build_forest(edges)
    subtree_totals, (bundles, closure) = run_concurrently(
        edges.sparkSession,
        lambda: _propagate_to_ancestors(weights, jumps, sum_by_vertex),
        lambda: _try_bundle_closure(_build_bundles(edges, jumps, forks)),
    )
    if (
        closure is None
        and seek_shortcuts
        and not (redundant_edges := _find_redundant_edges(edges)).isEmpty()
    ):
        pruned_edges = materialize(
            edges.join(redundant_edges, ["lower", "upper"], "left_anti")
        )
        return _compute_totals(pruned_edges, weights, sum_by_key, seek_shortcuts=False)
    descendant_bundles, root_bundles, bundle_jumps = _resolve_descendant_bundles(
        bundles, closure
    )
    fork_totals = sum_by_key(
        subtree_totals.join(forks.withColumnRenamed("lower", "vertex"), "vertex"),
        "bundle",
    )
    bundle_totals = _propagate_to_ancestors(
        fork_totals.withColumnRenamed("bundle", "vertex"), bundle_jumps, sum_by_vertex
    )
    # A vertex reachable from its own root already gets the whole tree's total, so its subtree must not be added again.
    cycle_vertices = root_bundles.join(
        descendant_bundles, ["vertex", "bundle"], "left_semi"
    ).select("vertex")
    if bundle_jumps:
        propagated_bundles = bundle_jumps[0].select(col("lower").alias("bundle"))
        already_counted = lookup_join(
            descendant_bundles.join(cycle_vertices, "vertex"),
            propagated_bundles,
            "bundle",
            "left_semi",
        )
        descendant_bundles = descendant_bundles.join(
            already_counted, ["vertex", "bundle"], "left_anti"
        )
    descendant_totals = lookup_join(
        descendant_bundles,
        bundle_totals.withColumnRenamed("vertex", "bundle"),
        "bundle",
    )
    return sum_by_vertex(
        union_all(
            [
                subtree_totals.join(cycle_vertices, "vertex", "left_anti"),
                descendant_totals,
            ]
        )
    )
