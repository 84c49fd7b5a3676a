"""Connected components and transitive closure, in a number of iterations logarithmic in the graph's depth.

Each iteration is materialized to shared storage, which truncates the query plan and survives executor loss.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. The algorithm alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    links = materialize(links.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links), keys_like=links))
    return links


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "neighbour")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _get_min_roots(links).withColumnRenamed("node", "root")
    return lookup_join(links, min_roots, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    joined = lookup_join(links, _get_min_roots(links), "node", keys_like=keys_like)
    return joined.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def transitive_closure(
    edges: DataFrame, length_limit: float = math.inf
) -> DataFrame | None:
    """Return each distinct (``lower``, ``upper``) pair connected by a directed path. Cycles are allowed.

    Each iteration joins only the frontier (the longest shortest paths) to all known paths, doubling the length covered.
    Returns None if the length of the frontier paths reaches ``length_limit``.
    """
    paths = materialize(
        edges.select("lower", "upper", lit(1).alias("length")).distinct()
    )
    frontier_length = 1
    while not (frontier := paths.filter(col("length") == frontier_length)).isEmpty():
        if frontier_length >= length_limit:
            return None
        suffixes = paths.withColumnRenamed("lower", "via")
        extended = lookup_join(
            frontier.select("lower", col("upper").alias("via")), suffixes, "via"
        )
        extended = extended.select(
            "lower", "upper", (col("length") + frontier_length).alias("length")
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("lower", "upper")
            .agg(F.min("length").alias("length"))
        )
        paths = materialize(shortest)
        frontier_length = frontier_length * 2
    return paths.drop("length")
