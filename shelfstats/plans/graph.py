"""Queries that read, update and export the catalogue graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfstats.functions.rdf import DEFAULT_BASE, DEFAULT_NAMESPACE
from shelfstats.jobs.exports import write_turtle
from shelfstats.jobs.followers import sync_graph
from shelfstats.operators import catalogue, graph
from shelfstats.operators.changes import find_titles_to_delete
from shelfstats.plans.common import (
    CYCLE_TIME,
    STORED_CYCLE_TIME,
    resolve_output_folder,
    open_and_refresh_store,
)
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.tables import TableFolder


def _read_graph_and_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableFolder(spark, folder)
    return tables["triples"], tables["stored_records"]


def _save_graph(triples: DataFrame, output: str | None) -> DataFrame:
    spark = triples.sparkSession
    return GraphStore(
        spark, f"{resolve_output_folder(spark, output, 'graph')}/graph"
    ).replace(triples)


def match_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Match each stored title to its publications and their current values in the graph."""
    return graph.match_publications(*_read_graph_and_records(spark, folder))


def record_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Build the expected copy-count and branch triples from the stored records."""
    return graph.record_triples(*_read_graph_and_records(spark, folder))


def graph_upsert(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the managed triples of every publication that has a stored record, and return the graph."""
    return _save_graph(
        graph.graph_upsert(*_read_graph_and_records(spark, folder)), output
    )


def graph_retract(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Remove the managed triples of publications whose title has no copies left, and return the graph."""
    tables = TableFolder(spark, folder)
    deleted_titles = find_titles_to_delete(tables["stored_records"], tables["copies"])
    return _save_graph(
        graph.drop_managed_triples_for_titles(tables["triples"], deleted_titles), output
    )


def graph_clear(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Remove all managed triples (copy counts and branches), and return the graph."""
    return _save_graph(
        graph.clear_managed_triples(TableFolder(spark, folder)["triples"]), output
    )


def graph_rebuild(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Clear all managed triples, reload them from the stored records, and return the graph."""
    return _save_graph(
        graph.rebuild_graph(*_read_graph_and_records(spark, folder)), output
    )


def graph_sync_cycle(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run a cycle, apply its changes incrementally to the publications, and return the graph."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "graph")
    graph_store = GraphStore(spark, f"{path}/graph")
    if not graph_store.is_loaded():
        graph_store.replace(graph.deduplicate_triples(tables["triples"]))
    sync_graph(open_and_refresh_store(tables, as_of, path, stored_at), graph_store)
    return graph_store.triples()


def graph_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples to add and remove to reconcile the graph with the stored records."""
    return graph.graph_drift(*_read_graph_and_records(spark, folder))


def graph_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find broken and ambiguous links between titles and publications."""
    return graph.audit_graph_links(*_read_graph_and_records(spark, folder))


def publication_documents(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write one JSON search document per publication, combining its catalogue text and its title's record."""
    path = resolve_output_folder(spark, output, "documents")
    documents = graph.build_search_documents(*_read_graph_and_records(spark, folder))
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path, mode="FAILFAST")


def export_graph_turtle(
    spark: SparkSession,
    folder: str,
    *,
    base: str = DEFAULT_BASE,
    namespace: str = DEFAULT_NAMESPACE,
    output: str | None = None,
) -> DataFrame:
    """Export the rebuilt graph as Turtle files for bulk loading into a graph store."""
    path = resolve_output_folder(spark, output, "turtle")
    write_turtle(
        graph.rebuild_graph(*_read_graph_and_records(spark, folder)),
        path,
        base,
        namespace,
    )
    return spark.read.text(path).select(col("value").alias("turtle_line"))


def publication_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of publications linked by shared record ids."""
    return catalogue.find_publication_groups(TableFolder(spark, folder)["triples"])


def series_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up copies, loans and availability for each work and series across all its descendants."""
    return catalogue.series_rollup(*_read_graph_and_records(spark, folder))
