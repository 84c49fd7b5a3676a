"""Serialisation and parsing of records as JSON documents in the record service's wire format."""

import json
import re
from functools import partial, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from shelfstats.frames import once
from shelfstats.functions.lists import coalesce_empty
from shelfstats.functions.times import parse_rfc3339
from shelfstats.operators.ordering import get_latest_per_group
from shelfstats.schemas import RECORD_COUNTS, RECORD_LINES, RECORD_LISTS, RECORDS

# Maps each record column to its JSON field name, in document order.
FIELD_NAMES = {
    "biblionumber": "Biblionumber",
    "updated": "Updated",
    "items_total": "ItemsTotal",
    "checkouts_1m": "Checkouts1m",
    "checkouts_6m": "Checkouts6m",
    "branches": "Branches",
    "availability": "Availability",
}
MAX_TITLE_ID = 2**32 - 1
# The validation error for a line that is not exactly one JSON object.
NOT_AN_OBJECT = "document"
VERSION_ORDER = ("updated", "line_id")

_STRING_OR_BRACKET_PATTERN = (
    r'(?s)"(?:[^"\\]|\\.)*+"?|(?P<opening>[\[{])|(?P<closing>[\]}])'
)
_STRING_ARRAY_PATTERN = r'^\[(?:"(?:[^"\\]++|\\.)*+",?)*+\]$'
# Well below the recursion limit of Python's JSON parser.
_MAX_DEPTH_PER_PASS = 200


def record_to_json() -> Column:
    """Serialise a record as one line of JSON. Every field is present, and an empty array is written as null."""
    values = {name: col(name) for name in FIELD_NAMES}
    values |= {name: when(F.size(name) > 0, col(name)) for name in RECORD_LISTS}
    return to_json(
        struct(*(value.alias(FIELD_NAMES[name]) for name, value in values.items())),
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        },
    )


def _may_exceed_parser_limits(text: Column) -> Column:
    """Return whether a line may exceed the limits of Spark's JSON parser.

    The parser fails at 1,000 digits, 1,000 levels of nesting or a 50,000-character name, even in an ignored field.
    """
    size = octet_length(text)
    is_near_limit = (
        (size > 45_000)
        | (regexp_count(text, lit(r"[\[{]")) > 900)
        | text.rlike("(?<![0-9])[0-9]{300}")
    )
    return text.isNotNull() & (size > 900) & is_near_limit


def _drop_unknown_fields(text: Column) -> Column:
    """Drop unknown fields from a document using a Python UDF. Returns null if it is not a JSON object."""
    known_fields = list(FIELD_NAMES.values())

    def parse_number(digits: str) -> int | float:
        """Parse a JSON number, substituting a placeholder float if it cannot be a 64-bit integer."""
        return (
            int(digits) if len(digits) <= 20 and digits.lstrip("-").isdigit() else 0.5
        )

    parse = partial(
        json.loads, parse_int=parse_number, parse_float=parse_number, parse_constant=int
    )

    def truncate_nesting(line: str) -> str:
        """Validate deeply nested values separately, innermost first, and replace them with empty objects."""
        stack, depth, offset = [[]], 0, 0
        for token in re.finditer(_STRING_OR_BRACKET_PATTERN, line):
            depth += bool(token["opening"])
            is_split_depth = depth > 0 and depth % _MAX_DEPTH_PER_PASS == 0
            if is_split_depth and token["opening"]:
                stack[-1] += line[offset : token.start()], "{}"
                stack.append([])
                offset = token.start()
            elif is_split_depth and token["closing"]:
                parse("".join([*stack.pop(), line[offset : token.end()]]))
                offset = token.end()
            depth -= bool(token["closing"])
        return "" if depth else "".join([*stack[0], line[offset:]])

    def prune_line(line: str) -> str | None:
        try:
            fields = parse(truncate_nesting(line))
        except ValueError:
            return None
        return (
            json.dumps({name: fields.get(name) for name in known_fields})
            if isinstance(fields, dict)
            else None
        )

    @arrow_udf("string")
    def prune_lines_udf(lines: pa.Array) -> pa.Array:
        return pa.array(map(prune_line, lines.to_pylist()), pa.string())

    return prune_lines_udf(make_valid_utf8(text))


def _sanitise_for_parser(lines: DataFrame) -> DataFrame:
    """Add an equivalent ``document`` that Spark can parse. Only lines near the parser limits use the Python UDF."""
    lines = lines.select(RECORD_LINES.names)
    text = col("json_text")
    safe_lines = lines.filter(~_may_exceed_parser_limits(text)).withColumn(
        "document", text
    )
    return safe_lines.union(
        lines.filter(_may_exceed_parser_limits(text)).withColumn(
            "document", _drop_unknown_fields(text)
        )
    )


def _parse_typed_fields(lines: DataFrame) -> DataFrame:
    """Parse each line once into a struct per record column, with ``is_absent`` and ``value`` (null on type mismatch).

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the text is wrapped in
    an array with its own hash as a sentinel second element; any trailing content displaces the sentinel.
    """
    sentinel = xxhash64("json_text")
    wrapped = try_parse_json(
        concat(lit("["), "document", lit(","), sentinel.cast("string"), lit("]"))
    )

    def parse_field(name: str) -> Column:
        get_as = partial(try_variant_get, "parsed", f"$[0].{FIELD_NAMES[name]}")
        value = text = get_as("string")
        # Only evaluate this on flat values: inferring a deeply nested schema overflows the executor's stack.
        data_type = schema_of_variant(get_as("variant"))
        if name in RECORD_LISTS:
            # A number that overflows a double is rendered as the string "Infinity".
            has_no_number = ~text.contains("Infinity") | (data_type == "ARRAY<STRING>")
            value = when(
                text.rlike(_STRING_ARRAY_PATTERN),
                when(has_no_number, get_as("array<string>")),
            )
        elif name != "updated":
            value = when(
                get_as("bigint").isNotNull(),
                when(data_type == "BIGINT", get_as("bigint")),
            )
        return struct(text.isNull().alias("is_absent"), value.alias("value"))

    is_single_value = (try_variant_get("parsed", "$[1]", "bigint") == sentinel).alias(
        "whole"
    )
    parsed = _sanitise_for_parser(lines).select(
        "line_id", "json_text", once(wrapped).alias("parsed")
    )
    typed = parsed.select(
        "line_id",
        "json_text",
        is_single_value,
        *(parse_field(name).alias(name) for name in FIELD_NAMES),
    )
    return typed.withColumn("instant", parse_rfc3339(col("updated.value")))


def _is_valid_field(name: str) -> Column:
    """Return whether a field from ``_parse_typed_fields`` is valid for a record. A null result means invalid."""
    if name == "biblionumber":
        return col("biblionumber.value").between(0, MAX_TITLE_ID)
    return (
        col(f"{name}.is_absent")
        | col("instant" if name == "updated" else f"{name}.value").isNotNull()
    )


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``valid`` flag and the seven record columns, which are null for an invalid line.

    Types are strict: ``"1"``, ``1.0`` and ``1e0`` are not integers. Only the id is required. When missing or null,
    counts default to 0, arrays to empty and the timestamp to null. Invalid UTF-8 bytes are read as U+FFFD.
    """
    is_valid = reduce(and_, map(_is_valid_field, FIELD_NAMES), col("whole"))
    record = struct(
        col("biblionumber.value").alias("biblionumber"),
        col("instant").alias("updated"),
        *(zeroifnull(f"{name}.value").alias(name) for name in RECORD_COUNTS),
        *(coalesce_empty(col(f"{name}.value")).alias(name) for name in RECORD_LISTS),
    )
    return (
        _parse_typed_fields(lines)
        .select("line_id", "json_text", once(when(is_valid, record)).alias("record"))
        .select(
            "line_id", "json_text", col("record").isNotNull().alias("valid"), "record.*"
        )
    )


def get_validation_errors(lines: DataFrame) -> DataFrame:
    """Return each ``line_id`` with ``faults``: its invalid fields in document order, or empty for a valid line.

    A line that is not exactly one JSON object gets the single error "document".
    """
    is_object = col("whole") & col("json_text").rlike(r"^\s*\{")
    invalid_fields = (
        when(~_is_valid_field(name).eqNullSafe(True), field)
        for name, field in FIELD_NAMES.items()
    )
    errors = when(is_object, array_compact(array(*invalid_fields))).otherwise(
        lit([NOT_AN_OBJECT])
    )
    return _parse_typed_fields(lines).select("line_id", errors.alias("faults"))


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the latest valid version of each title with its ``line_id``, breaking ties by highest ``line_id``."""
    return get_latest_per_group(
        parsed.filter("valid").select(*RECORDS.names, "line_id"),
        ["biblionumber"],
        VERSION_ORDER,
    )


def filter_newer_than_stored(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep documents (one per title) that are new or strictly newer than the stored record, and add ``is_stored``."""
    stored_times = stored.select("biblionumber", struct("updated").alias("stored"))
    joined = documents.join(stored_times, "biblionumber", "left").withColumn(
        "is_stored", col("stored").isNotNull()
    )
    return joined.filter(~col("is_stored") | (struct("updated") > col("stored"))).drop(
        "stored"
    )
