"""String escaping and integer validation for the wire formats."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    map_entries,
    replace,
    sort_array,
    transform,
    url_encode,
)

# Escape sequences for SPARQL and Turtle strings. The backslash must come first to avoid double escaping.
_LITERAL_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def _replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def is_integer_text(text: Column) -> Column:
    """Check whether the entire string is an optional sign followed by ASCII digits. Whitespace is not allowed."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def quoted_literal(text: Column) -> Column:
    """Escape and double-quote text as a SPARQL or Turtle string literal."""
    return concat(lit('"'), _replace_each(text, _LITERAL_ESCAPES), lit('"'))


def form_encode(text: Column) -> Column:
    """Form-encode text: keep letters, digits and ``-_.~``; encode spaces as ``+`` and other bytes as ``%XX``."""
    return _replace_each(url_encode(text), {"*": "%2A", "%7E": "~"})


def form_body(form: Column | str) -> Column:
    """Encode a map of field names to values as a form POST body, sorted by field name."""
    fields = sort_array(map_entries(form))
    pairs = transform(
        fields,
        lambda field: concat(field["key"], lit("="), form_encode(field["value"])),
    )
    return array_join(pairs, "&")


def encode_iri_path(text: Column) -> Column:
    """Percent-encode an IRI path, leaving letters, digits and ``-_.~/`` unchanged."""
    return _replace_each(form_encode(text), {"+": "%20", "%2F": "/"})
