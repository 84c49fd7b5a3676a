"""Parse N-Triples, the dump format of graph stores, into rows of the triples table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    decode,
    forall,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    translate,
    try_url_decode,
    unhex,
    when,
)

from shelfstats.frames import once
from shelfstats.functions.text import is_integer_text
from shelfstats.schemas import TRIPLES

XSD_INTEGER = "http://www.w3.org/2001/XMLSchema#integer"

# Terminals of the W3C grammar. A numeric escape must encode a Unicode scalar value, so surrogates are rejected.
_NUMERIC_ESCAPE = (
    r"\\(?:(?:u|U0000)(?![Dd][89A-Fa-f])|U000[1-9A-Fa-f]|U0010)[0-9A-Fa-f]{4}"
)
_IRI = rf'<(?:[^\x00-\x20<>"{{}}|^`\\]++|{_NUMERIC_ESCAPE})*+>'
_NODE = rf"{_IRI}|_:[\p{{L}}\p{{N}}_](?:[\p{{L}}\p{{N}}_.-]*[\p{{L}}\p{{N}}_-])?"
_STRING = rf""""(?:[^"\\\n\r]++|\\[tbnrf"'\\]|{_NUMERIC_ESCAPE})*+\""""
_LITERAL = rf"{_STRING}(?:\^\^{_IRI}|@[A-Za-z]++(?:-[A-Za-z0-9]++)*+)?"
_GAP, _END = r"[\x20\t]*+", r"(?s:#.*)?\z"
_STATEMENT = (
    rf"\A{_GAP}(?:{_NODE}){_GAP}{_IRI}{_GAP}(?:{_NODE}|{_LITERAL}){_GAP}\.{_GAP}{_END}"
)
_NAMED_ESCAPES = "tbnrf", "\t\b\n\r\f"


def _unescape(text: Column) -> Column:
    def decode_token(token: Column) -> Column:
        # Prepend a space while decoding so that U+FEFF is not treated as a byte order mark.
        utf32_bytes = unhex(
            concat(lit("00000020"), lpad(substr(token, lit(3)), 8, "0"))
        )
        return (
            when(~token.startswith("\\"), token)
            .when(
                length(token) == 2, translate(substring(token, 2, 1), *_NAMED_ESCAPES)
            )
            .otherwise(substring(decode(utf32_bytes, "UTF-32"), 2, 1))
        )

    tokens = regexp_extract_all(text, lit(r"\\u.{4}|\\U.{8}|\\.|[^\\]++"), 0)
    return when(
        text.contains("\\"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _extract_term_value(term: Column) -> Column:
    """What stands between a term's angle brackets or quotes; a blank node stays as it is."""
    return regexp_extract(
        term, r'(?s)\A[<"]?(.*?)(?:>|"(?:\^\^<[^"]*+|@[A-Za-z0-9-]++)?)?\z', 1
    )


def _local_name(iri: Column, prefix: str) -> Column:
    """Strip ``prefix`` and percent-decode the rest (null if malformed). IRIs without the prefix are unchanged."""
    path = substr(iri, lit(len(prefix) + 1))
    return when(
        iri.startswith(prefix), try_url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(iri)


def parse_ntriples(lines: DataFrame, base: str, namespace: str) -> DataFrame:
    """Parse each ``line`` into a triple, or return it as ``bad_line`` if malformed. Skip blank lines and comments.

    The ``base`` prefix is stripped from resources and ``namespace`` from predicates. Valid ``xsd:integer`` literals
    are typed as ``integer``, and all other literals as ``string``.
    """
    line, terms = col("line"), col("terms")
    tokens = when(
        line.rlike(_STATEMENT),
        F.slice(regexp_extract_all(line, lit(f"{_NODE}|{_LITERAL}"), 0), 1, 3),
    )
    subject, predicate, value = (col("texts")[i] for i in range(3))
    is_literal = terms[2].startswith('"')
    is_integer = terms[2].endswith(f'"^^<{XSD_INTEGER}>') & is_integer_text(value)
    fields = array(
        _local_name(subject, base),
        _local_name(predicate, namespace),
        when(is_literal, value).otherwise(_local_name(value, base)),
        when(is_integer, "integer").when(is_literal, "string").otherwise("iri"),
    )
    is_valid = forall("fields", lambda field: field.isNotNull())
    return (
        lines.filter(~line.rlike(rf"\A{_GAP}{_END}"))
        .select(line, once(tokens).alias("terms"))
        .withColumn(
            "texts", transform(transform(terms, _extract_term_value), _unescape)
        )
        .select(line, once(fields).alias("fields"))
        .select(
            when(is_valid, col("fields")).alias("fields"),
            when(~is_valid, line).alias("bad_line"),
        )
        .select(
            *(col("fields")[i].alias(name) for i, name in enumerate(TRIPLES.names)),
            "bad_line",
        )
    )
