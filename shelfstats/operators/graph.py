"""Synchronise the copy counts and branches in the catalogue graph with the title records.

The graph is a table of triples with set semantics. A subject *matches* a title if it has a ``recordId`` string
that exactly equals the title's id. Updates run in id order, so the highest id wins when several titles match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from shelfstats.frames import labelled_union, union_all
from shelfstats.functions.lists import coalesce_record_lists, coalesce_empty
from shelfstats.functions.rdf import (
    LIST_PREDICATES,
    NUM_ITEMS,
    RECORD_ID,
    is_link,
    is_managed,
    parse_title_id,
)
from shelfstats.operators.changes import is_change
from shelfstats.operators.grouping import deduplicate_partitioned
from shelfstats.operators.key_filter import deduplicate_rows
from shelfstats.operators.ordering import get_latest_per_group
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import DELETED, PUBLISHED_VALUES, RECORD_VALUES, TRIPLES
from shelfstats.workspace import materialize

# Objects of at least this size are cheaper to rescan than to shuffle.
LONG_OBJECT_BYTES = 256


def get_title_links(triples: DataFrame) -> DataFrame:
    """Return ``subject`` and ``biblionumber`` for every triple that links a subject to a title id."""
    title_id = parse_title_id(col("object")).alias("biblionumber")
    return (
        triples.filter(is_link())
        .select("subject", title_id)
        .dropna(subset="biblionumber")
    )


def join_records_to_subjects(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Join ``records``, which has one row per title, to every matching ``subject``."""
    return lookup_join(get_title_links(triples), records, "biblionumber")


def get_publication_records(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Return the record with the highest title id for each matched ``subject``."""
    return get_latest_per_group(
        join_records_to_subjects(triples, records), ["subject"], ["biblionumber"]
    )


def match_publications(triples: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the graph's managed triples for each title, with one row of nulls for a subject that has none."""
    matches = join_records_to_subjects(
        triples, titles.select("biblionumber")
    ).distinct()
    managed = triples.filter(is_managed()).distinct()
    joined = lookup_join(
        matches, managed, "subject", "left", keys_like=get_title_links(triples)
    )
    return joined.select(
        "subject", "biblionumber", "predicate", "object", "object_type"
    )


def publications_to_triples(publications: DataFrame) -> DataFrame:
    """Convert one row of published values per ``subject`` into distinct managed triples, skipping nulls."""

    def build_predicate_struct(
        predicate: str, objects: Column, object_type: str
    ) -> Column:
        return struct(
            lit(predicate).alias("predicate"),
            objects.alias("objects"),
            lit(object_type).alias("object_type"),
        )

    items_total = col("items_total")
    predicate_structs = array(
        build_predicate_struct(
            NUM_ITEMS,
            when(items_total.isNotNull(), array(items_total.cast("string"))),
            "integer",
        ),
        *(
            build_predicate_struct(predicate, array_distinct(column), "string")
            for column, predicate in LIST_PREDICATES.items()
        ),
    )
    predicate_rows = publications.select("subject", inline(predicate_structs))
    return predicate_rows.select(
        "subject", "predicate", explode("objects").alias("object"), "object_type"
    )


def record_triples(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Build the expected managed triples from the records."""
    return publications_to_triples(
        get_publication_records(
            triples, records.select("biblionumber", *PUBLISHED_VALUES)
        )
    )


def deduplicate_triples(triples: DataFrame) -> DataFrame:
    """Deduplicate triples. Long texts dominate the graph's size, so they are shuffled only if likely duplicates."""
    return deduplicate_rows(triples, octet_length("object") >= LONG_OBJECT_BYTES)


def clear_managed_triples(triples: DataFrame) -> DataFrame:
    """Remove all managed triples from both linked and unlinked subjects."""
    return deduplicate_triples(triples.filter(~is_managed()))


def _get_unmatched_managed_triples(
    triples: DataFrame, publications: DataFrame
) -> DataFrame:
    return lookup_join(
        triples.filter(is_managed()),
        publications.select("subject"),
        "subject",
        "left_anti",
    )


def _get_distinct_unmatched_managed_triples(
    triples: DataFrame, publications: DataFrame
) -> DataFrame:
    managed = triples.filter(is_managed())
    return deduplicate_partitioned(
        managed,
        TRIPLES.names,
        lambda df: _get_unmatched_managed_triples(df, publications),
    )


def drop_managed_triples_for_subjects(
    triples: DataFrame, publications: DataFrame
) -> DataFrame:
    """Drop the managed triples of the given distinct subjects. Long catalogue texts bypass the join."""
    return triples.filter(~is_managed()).unionByName(
        _get_unmatched_managed_triples(triples, publications)
    )


def drop_managed_triples_for_titles(triples: DataFrame, titles: DataFrame) -> DataFrame:
    """Drop the managed triples of subjects that match any of ``titles``."""
    subjects = (
        join_records_to_subjects(triples, titles.select("biblionumber"))
        .select("subject")
        .distinct()
    )
    return clear_managed_triples(triples).unionByName(
        _get_distinct_unmatched_managed_triples(triples, subjects)
    )


def graph_upsert(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the managed triples of every subject that matches a record."""
    publications = materialize(
        get_publication_records(
            triples, records.select("biblionumber", *PUBLISHED_VALUES)
        )
    )
    unmatched = _get_distinct_unmatched_managed_triples(triples, publications)
    return union_all(
        [
            clear_managed_triples(triples),
            unmatched,
            publications_to_triples(publications),
        ]
    )


def rebuild_graph(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Run a full load: clear all managed triples, then regenerate them from the records."""
    return clear_managed_triples(triples).unionByName(record_triples(triples, records))


def graph_drift(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Return the minimal set of triples to ``add`` and ``remove`` so that the graph matches ``rebuild_graph``."""
    combined = labelled_union(
        {
            "present": triples.filter(is_managed()),
            "wanted": record_triples(triples, records),
        },
        "side",
    )
    is_expected = col("side") == "wanted"
    return (
        combined.groupBy(*TRIPLES.names)
        .agg(
            bool_and(is_expected).alias("missing"),
            bool_and(~is_expected).alias("stale"),
        )
        .filter(col("missing") | col("stale"))
        .select(
            *TRIPLES.names,
            when(col("missing"), "add").otherwise("remove").alias("patch_action"),
        )
    )


def get_publication_updates(triples: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the final values of each subject affected by one cycle's feed. Deletes run last and take precedence."""
    matches = join_records_to_subjects(
        triples, feed.select("biblionumber", *PUBLISHED_VALUES, "change_type")
    )
    return get_latest_per_group(
        matches, ["subject"], [is_change(DELETED), "biblionumber"]
    )


def build_search_documents(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Build one search document per matched subject from its catalogue text and its highest-id title record."""

    def collect_objects(predicate: str) -> Column:
        return sort_array(
            collect_set(when(col("predicate") == predicate, col("object")))
        )

    subject_texts = (
        triples.filter(col("predicate").isin("title", "summary"))
        .groupBy("subject")
        .agg(
            collect_objects("title").alias("titles"),
            collect_objects("summary").alias("summaries"),
        )
    )
    record_values = records.withColumns(coalesce_record_lists()).select(
        "biblionumber", *RECORD_VALUES
    )
    return (
        get_publication_records(triples, record_values)
        .join(subject_texts, "subject", "left")
        .select(
            "subject",
            "biblionumber",
            coalesce_empty("titles").alias("titles"),
            coalesce_empty("summaries").alias("summaries"),
            *RECORD_VALUES,
            (size("availability") > 0).alias("is_available"),
        )
    )


def audit_graph_links(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Report broken and ambiguous links as distinct rows of ``finding``, ``subject`` and ``record_id``.

    ``no_publication``: no subject matches the title. ``dangling_link``: a record id matches no title.
    ``shared_title`` and ``several_titles``: a match is not one-to-one. ``orphan_values``: a subject has managed
    triples that no title will ever update.
    """
    titles = records.select(col("biblionumber").cast("string").alias("record_id"))
    record_ids = (
        triples.filter(col("predicate") == RECORD_ID)
        .groupBy("subject", col("object").alias("record_id"))
        .agg(
            bool_or(is_link()).alias("as_string"), bool_or(~is_link()).alias("as_other")
        )
    )
    links = materialize(
        lookup_join(
            record_ids, titles.withColumn("is_stored", lit(True)), "record_id", "left"
        ).select(
            "subject",
            "record_id",
            "as_other",
            (col("as_string") & col("is_stored").isNotNull()).alias("matches"),
        )
    )
    matches = links.filter("matches")

    def find_ambiguous(key: str) -> DataFrame:
        duplicate_keys = (
            matches.groupBy(key).count().filter(col("count") > 1).select(key)
        )
        return lookup_join(matches, duplicate_keys, key, "left_semi")

    def find_unmatched(candidates: DataFrame, key: str) -> DataFrame:
        return candidates.join(matches.select(key).distinct(), key, "left_anti")

    findings = {
        "dangling_link": links.filter(col("as_other") | ~col("matches")),
        "shared_title": find_ambiguous("record_id"),
        "several_titles": find_ambiguous("subject"),
        "no_publication": find_unmatched(titles, "record_id"),
        "orphan_values": find_unmatched(
            triples.filter(is_managed()).select("subject").distinct(), "subject"
        ),
    }
    return labelled_union(findings, "finding").select("finding", "subject", "record_id")
