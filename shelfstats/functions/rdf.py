"""RDF vocabulary of the catalogue graph, and expressions that generate SPARQL and Turtle."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    size,
    transform,
    when,
)

from shelfstats.functions.text import encode_iri_path, is_integer_text, quoted_literal

DEFAULT_BASE = "http://catalog.example/"
DEFAULT_NAMESPACE = "http://catalog.example/ontology#"

# Predicates of the catalogue ontology. Managed predicates are the ones this library writes.
RECORD_ID = "recordId"
BELONGS_TO = "belongsTo"
NUM_ITEMS = "hasNumItems"
HOME_BRANCH = "hasHomeBranch"
AVAILABLE_BRANCH = "hasAvailableBranch"
MANAGED_PREDICATES = (NUM_ITEMS, HOME_BRANCH, AVAILABLE_BRANCH)
LIST_PREDICATES = {"branches": HOME_BRANCH, "availability": AVAILABLE_BRANCH}

# Wire format of an update request to the graph store; the %s placeholder is the title id.
_DELETE_CLAUSE = "DELETE { ?pub :hasHomeBranch ?homeBranch ; :hasAvailableBranch ?availBranch ; :hasNumItems ?numItems }"
_WHERE_CLAUSE = (
    'WHERE { ?pub :recordId "%s" . OPTIONAL { ?pub :hasNumItems ?numItems } '
    "OPTIONAL { ?pub :hasHomeBranch ?homeBranch } OPTIONAL { ?pub :hasAvailableBranch ?availBranch } };"
)


def _validate_iri(iri: str) -> str:
    if re.search(r'[\x00-\x20<>"{}|^`\\]', iri):
        raise ValueError(f"{iri!r} cannot stand between angle brackets")
    return iri


def is_managed() -> Column:
    """Check whether the triple has a managed predicate (copy count or branch)."""
    return col("predicate").isin(*MANAGED_PREDICATES)


def is_link() -> Column:
    """Check whether the triple links its subject to a string-typed record id."""
    return (col("predicate") == RECORD_ID) & (col("object_type") == "string")


def parse_title_id(text: Column) -> Column:
    """Parse a title id in canonical form, or return null. The graph compares strings, so ``01`` does not match 1."""
    return when(text.rlike(r"\A(0|-?[1-9][0-9]*)\z"), text.try_cast("bigint"))


def _build_update(namespace: str, *insert_clause: Column) -> Column:
    head = lit(f"PREFIX : <{_validate_iri(namespace)}> {_DELETE_CLAUSE}")
    return concat_ws(
        " ", head, *insert_clause, format_string(_WHERE_CLAUSE, "biblionumber")
    )


def upsert_statement(namespace: str) -> Column:
    """Build the SPARQL update that upserts a record's copy count and branch lists on its publications."""
    patterns = [concat(lit(f"?pub :{NUM_ITEMS} "), col("items_total").cast("string"))]
    for col_name, predicate in LIST_PREDICATES.items():
        objects = array_join(transform(col_name, quoted_literal), ",")
        patterns.append(
            when(size(col_name) > 0, concat(lit(f"?pub :{predicate} "), objects))
        )
    return _build_update(
        namespace, concat(lit("INSERT { "), concat_ws(". ", *patterns), lit(" }"))
    )


def delete_statement(namespace: str) -> Column:
    """Build the SPARQL update that deletes the managed triples from a title's publications."""
    return _build_update(namespace)


def clear_statement(namespace: str) -> Column:
    """Build the SPARQL update that deletes all managed triples from the graph."""
    return lit(
        " ".join(
            f"DELETE WHERE {{ ?p <{_validate_iri(namespace)}{predicate}> {variable} }};"
            for predicate, variable in zip(
                MANAGED_PREDICATES, ("?n", "?b", "?b"), strict=True
            )
        )
    )


def turtle_line(base: str, namespace: str) -> Column:
    """Serialize a triple as a Turtle line, prefixing resources with ``base`` and predicates with ``namespace``."""

    def format_iri(prefix: str, col_name: str) -> Column:
        return concat(
            lit(f"<{_validate_iri(prefix)}"), encode_iri_path(col(col_name)), lit(">")
        )

    value = col("object")
    object_type = col("object_type")
    term = (
        when(object_type == "iri", format_iri(base, "object"))
        .when((object_type == "integer") & is_integer_text(value), value)
        .otherwise(quoted_literal(value))
    )
    return concat_ws(
        " ",
        format_iri(base, "subject"),
        format_iri(namespace, "predicate"),
        term,
        lit("."),
    )
