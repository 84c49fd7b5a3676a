"""Connected components and hierarchical rollups of publications in the catalogue graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from shelfstats.frames import union_all
from shelfstats.functions.lists import collect_sorted_codes
from shelfstats.functions.rdf import BELONGS_TO, is_link
from shelfstats.operators.connectivity import find_connected_components
from shelfstats.operators.graph import get_title_links
from shelfstats.operators.hierarchy import aggregate_descendants
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize

_COUNT_COLUMNS = ("n_members", "n_titles", "items_total", "checkouts_6m")


def find_publication_groups(triples: DataFrame) -> DataFrame:
    """Assign each linked subject to a group of subjects that share record ids, directly or transitively.

    Most subjects have one id, so connected components runs on the much smaller graph of ids linked by a subject.
    """
    links = materialize(
        triples.filter(is_link() & (col("object") != ""))
        .select("subject", "object")
        .distinct()
    )
    min_ids = links.groupBy("subject").agg(F.min("object").alias("node"))
    components = find_connected_components(
        lookup_join(links, min_ids, "subject").select("object", "node")
    )

    # Group members include both subjects and record ids; id rows have a null subject.
    ids = links.select(col("object").alias("node"))
    with_roots = lookup_join(
        union_all([min_ids, ids.distinct()]), components, "node", "left", keys_like=ids
    )
    members = materialize(
        with_roots.select("subject", coalesce("root", "node").alias("root"))
    )
    groups = members.groupBy("root").agg(
        F.min("subject").alias("group_id"),
        count("subject").alias("n_publications"),
        count_if(col("subject").isNull()).alias("n_record_ids"),
    )
    return lookup_join(members.filter(col("subject").isNotNull()), groups, "root").drop(
        "root"
    )


def _aggregate_totals(parts: DataFrame, key: str) -> DataFrame:
    """Sum the count columns and union the ``availability`` arrays per ``key``."""
    # Sum only the first exploded row of each input row, so one aggregation covers all columns without double counting.
    is_first = zeroifnull("position") == 0
    sums = (F.sum(when(is_first, col(name))).alias(name) for name in _COUNT_COLUMNS)
    return (
        parts.select("*", posexplode_outer("availability").alias("position", "branch"))
        .groupBy(key)
        .agg(*sums, collect_sorted_codes("branch").alias("availability"))
    )


def series_rollup(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate the descendant titles of each work and series. A title reachable by multiple paths counts once.

    Titles are also vertices in the hierarchy, as children of their matching subjects. A prefix marks the vertex type.
    """

    def subject_id(col_name: str) -> Column:
        return concat(lit("s"), col_name)

    title_id = concat(lit("t"), col("biblionumber").cast("string"))
    parent_links = triples.filter(
        (col("predicate") == BELONGS_TO) & (col("object_type") == "iri")
    )
    title_edges = get_title_links(triples).select(title_id, subject_id("subject"))
    edges = parent_links.select(subject_id("subject"), subject_id("object")).union(
        title_edges
    )
    members = parent_links.select(
        explode(array(subject_id("subject"), subject_id("object"))).alias("vertex")
    ).distinct()
    titles = records.select(
        title_id.alias("vertex"), "items_total", "checkouts_6m", "availability"
    )
    vertex_metrics = union_all(
        [members.withColumn("n_members", lit(1)), titles.withColumn("n_titles", lit(1))]
    )

    parents = (
        parent_links.select(col("object").alias("node"))
        .distinct()
        .withColumn("vertex", subject_id("node"))
    )
    totals = aggregate_descendants(
        edges.toDF("lower", "upper"), vertex_metrics, _aggregate_totals
    )
    return parents.join(totals, "vertex").drop("vertex").fillna(0)
