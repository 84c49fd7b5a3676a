"""Detect and redact credentials, including those whose components look harmless in isolation.

A credential has an identifier, a secret and an endpoint. *Strong* matches are unambiguous and always reported. A *weak*
match, such as a user name, a URL or a short password, is reported only if an interval join finds a complementary match
nearby in the same paragraph: a secret for an identifier or endpoint, and either of those for a secret. A weak match
contained in a strong match of the same category (secret or non-secret) is discarded. A bare hex string is usually a
commit hash or a checksum, so it does not confirm a URL.

A span covers a value, with offsets in code points and an exclusive end. Its ``match_start`` also includes the name the
value is assigned to, which is not redacted. Spans of different kinds may overlap, and those with the same start follow
the order of ``CREDENTIAL_RULES``. Null or empty text has no spans and is unchanged by redaction. Long texts, duplicate
rows, empty tables and other columns are handled as described in the package documentation. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    encode,
    explode,
    floor,
    greatest,
    inline,
    lead,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfstats.frames import once
from shelfstats.llm.corpus import keyed_rows, row_key, sanitized_text
from shelfstats.operators.key_filter import split_by_bloom_filter
from shelfstats.operators.ordering import cumulative_frame
from shelfstats.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
DEFAULT_MAX_DISTANCE = 200
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential component.

    Matches of ``pattern`` are leftmost and non-overlapping, and end in a group that captures the value. A match is
    valid only if the ``requires`` regex is found in its value. Every match contains one of the ``marks`` substrings,
    if any are given, so texts without them are skipped.
    """

    name: str
    role: str | None
    pattern: str
    weak: bool = False
    requires: str = ""
    marks: Sequence[str] = ()


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_ACCOUNT_NAMES = "(?:user|account)(?:_?name|_?id)?|login|(?:client|app|key)_?id"
_PASSCODE_NAMES = f"{_SECRET_NAMES}|passphrase|pass|pwd|pin|auth|key"
_UNQUOTED = r"""[^\s"',;]+"""
# Text after an opening quote, up to the closing quote or end of line. An apparent closing quote never opens a value.
_QUOTED = "|".join(
    rf"(?<={quote})(?![\s,;)\]}}])(?:[^{quote}\\\r\n]++|\\[^\r\n])++" for quote in "\"'"
)
# Everything up to whitespace or a double quote, excluding trailing punctuation.
_FULL_UNQUOTED_VALUE = r"""[^\s"]*[^\s"',;)\]}]"""
# At least six characters, including one not allowed in a basic value. The text must also start with a basic value,
# contain a space, or contain both a digit and a letter.
_COMPLEX_VALUE = "^(?=.{6})(?=.*[^A-Za-z0-9+/_.=-])(?:[A-Za-z0-9+/_.=-]{6}|.* |(?=.*[0-9]).*[A-Za-z])"
_WORD_START = "(?<![A-Za-z0-9])"
_SCHEME = "[A-Za-z][A-Za-z0-9+]{1,15}+://"
_ADDRESS = rf"""{_SCHEME}[^\s"'<>]+|\d{{1,3}}(?:\.\d{{1,3}}){{3}}:\d{{2,5}}"""
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_BOTH_CASES_AND_DIGIT = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
_KEY_BEGIN, _KEY_END = (
    f"-----{boundary} [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
    for boundary in ("BEGIN", "END")
)
_KEY_HEADERS = r"(?:(?:\s|\\[rn])++[A-Za-z-]++: [^\r\n\\]*+)*+"
# A truncated key is matched through its last long line.
_PRIVATE_KEY = rf"{_KEY_BEGIN}{_KEY_HEADERS}(?:[A-Za-z0-9+/=\s\\]++{_KEY_END}|(?:\s++[A-Za-z0-9+/=]{{24,}}+)++)"
_WHOLE_VALUE = f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}+({_QUOTED}|(?<![\"'])(?:{_FULL_UNQUOTED_VALUE}))"
_PASSCODE = (
    f"(?i){_WORD_START}(?:{_PASSCODE_NAMES}){_ASSIGNMENT}({_QUOTED}|{_UNQUOTED})"
)
_AUTHORIZATION = (
    f"(?i)authorization{_ASSIGNMENT}(?:bearer|basic) ++([A-Za-z0-9+/_.=~-]{{12,}}+)"
)
# Access token prefixes of well-known services.
_TOKEN_PREFIXES = (
    "AIza",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "rk_live_",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_SERVICE_TOKEN = rf"{_WORD_START}((?:{'|'.join(_TOKEN_PREFIXES)})[\w-]{{20,}}+)"

BASE_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        requires=".{6}",
        marks=":=",
    ),
    CredentialRule("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,}+)"),
    CredentialRule("hex", SECRET, "([0-9a-f]{24,}+)"),
)
CREDENTIAL_RULES = (
    *BASE_RULES,
    CredentialRule(
        "whole_value", SECRET, _WHOLE_VALUE, requires=_COMPLEX_VALUE, marks=":="
    ),
    CredentialRule(
        "url_login",
        SECRET,
        rf"""{_WORD_START}({_SCHEME}[^\s:/@]++:[^\s/@]++@[^\s/"'<>]++)""",
        marks="@",
    ),
    CredentialRule("private_key", SECRET, f"({_PRIVATE_KEY})", marks=("-----BEGIN",)),
    CredentialRule("authorization", SECRET, _AUTHORIZATION, marks=":="),
    CredentialRule(
        "web_token",
        SECRET,
        r"(?<![\w-])(eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}+)",
        marks=(".eyJ",),
    ),
    CredentialRule("service_token", SECRET, _SERVICE_TOKEN, marks=_TOKEN_PREFIXES),
    CredentialRule(
        "account",
        IDENTIFIER,
        f"(?i){_WORD_START}(?:{_ACCOUNT_NAMES}){_ASSIGNMENT}({_UNQUOTED})",
        weak=True,
        marks=":=",
    ),
    CredentialRule("passcode", SECRET, _PASSCODE, weak=True, marks=":="),
    CredentialRule(
        "opaque",
        SECRET,
        f"(?<!{_TOKEN_CHAR})({_TOKEN_CHAR}{{24,}}+=*+)",
        weak=True,
        requires=_BOTH_CASES_AND_DIGIT,
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        f"(?i){_WORD_START}(?:host(?:name)?|server){_ASSIGNMENT}({_UNQUOTED})",
        weak=True,
        marks=":=",
    ),
    CredentialRule(
        "address", ENDPOINT, f"{_WORD_START}({_ADDRESS})", weak=True, marks=":"
    ),
)
_BLANK_LINE = CredentialRule("blank_line", None, r"(\n[\x20\t\r]*+\n)")
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,match_start:bigint>>"


def _extract_matches(rule: CredentialRule) -> Column:
    text = col("text")
    should_search = lit(not rule.marks)
    for substring in rule.marks:
        should_search |= text.contains(substring)
    return when(should_search, regexp_extract_all(text, lit(rule.pattern), 0))


def _relative_match_offsets(rank: int, rule: CredentialRule) -> Column:
    """Return each match's length, value length and ``stride``, the distance from the previous match's end to its own.

    Spark returns the matched text but not its offsets. Splitting on the same pattern gives the gaps between matches.
    """
    matches = col(rule.name)
    values = regexp_extract_all("text", lit(rule.pattern), 1)
    gaps = F.slice(split("text", rule.pattern), 1, size(matches))

    def build_match_struct(entry: Column, index: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            index.alias("number"),
            length(entry["value"]).alias("length"),
            length(entry["match"]).alias("match_length"),
            (length(entry["gap"]) + length(entry["match"])).alias("stride"),
            entry["value"].rlike(rule.requires).alias("counts"),
        )

    match_structs = transform(
        arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")),
        build_match_struct,
    )
    return when(array_size(matches) > 0, match_structs).otherwise(array())


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return the candidate matches of each distinct row, with their rule ``rank``, offsets and ``scope`` (paragraph)."""
    rules = (*CREDENTIAL_RULES, _BLANK_LINE)
    has_candidate = greatest(*(array_size(rule.name) for rule in CREDENTIAL_RULES)) > 0
    with_matches = (
        docs.select(row_key(), sanitized_text())
        .withColumns({rule.name: _extract_matches(rule) for rule in CREDENTIAL_RULES})
        .withColumn(
            _BLANK_LINE.name, when(has_candidate, _extract_matches(_BLANK_LINE))
        )
    )
    matches = with_matches.select(
        "key",
        inline(
            concat(
                *(
                    _relative_match_offsets(rank, rule)
                    for rank, rule in enumerate(rules)
                )
            )
        ),
    )

    def is_matched_by(*selected_rules: CredentialRule) -> Column:
        return col("rank").isin([rules.index(rule) for rule in selected_rules])

    # Every window is partitioned by document key, so they all share a single shuffle.
    end = F.sum("stride").over(
        cumulative_frame(Window.partitionBy("key", "rank").orderBy("number"))
    )
    offset_cols = {
        "start": end - col("length"),
        "end": end,
        "match_start": end - col("match_length"),
    }
    with_offsets = matches.repartition("key").distinct().withColumns(offset_cols)
    doc_window = cumulative_frame(Window.partitionBy("key").orderBy("start", "rank"))
    role_window = cumulative_frame(
        Window.partitionBy("key", "is_secret").orderBy("start", "rank")
    )
    return (
        with_offsets.filter("counts")
        .withColumn(
            "is_weak", is_matched_by(*(rule for rule in CREDENTIAL_RULES if rule.weak))
        )
        .withColumn(
            "is_secret",
            is_matched_by(*(rule for rule in CREDENTIAL_RULES if rule.role == SECRET)),
        )
        .withColumn("scope", count_if(is_matched_by(_BLANK_LINE)).over(doc_window))
        .filter(~is_matched_by(_BLANK_LINE))
        .withColumn(
            "certain_up_to",
            F.max(when(~col("is_weak"), col("end")).otherwise(0)).over(role_window),
        )
        .filter(~col("is_weak") | (col("end") > col("certain_up_to")))
        .select("key", "scope", "rank", "is_weak", "is_secret", *offset_cols)
    )


def _explode_range_bins(start: Column, end: Column, bin_size: int) -> Column:
    """Explode an interval into one row for each bin of ``bin_size`` characters that it overlaps."""
    return explode(sequence(floor(start / bin_size), floor(end / bin_size)))


def _find_confirmed_candidates(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return all strong matches, plus weak matches within ``max_distance`` of a non-overlapping, complementary match.

    The join is on bins of the text, each holding few matches, so its cost is linear in the matches per document.
    """
    candidates = materialize(_find_candidates(docs))
    start = col("start")
    end = col("end")
    bin_size = max(max_distance, 1)
    weak = (
        candidates.filter("is_weak")
        .withColumn(
            "cell",
            _explode_range_bins(start - max_distance, end + max_distance, bin_size),
        )
        .alias("weak")
    )
    others = candidates.withColumn(
        "cell", _explode_range_bins(start, end, bin_size)
    ).alias("other")
    gap = greatest(
        col("weak.start") - col("other.end"), col("other.start") - col("weak.end")
    )
    key_conditions = [
        col(f"weak.{name}") == col(f"other.{name}") for name in ("key", "scope", "cell")
    ]
    complement_conditions = [
        col("weak.is_secret") != col("other.is_secret"),
        gap.between(0, max_distance),
    ]
    ranks = {rule.name: rank for rank, rule in enumerate(CREDENTIAL_RULES)}
    is_address_hex_pair = (col("weak.rank") == ranks["address"]) & (
        col("other.rank") == ranks["hex"]
    )
    confirmed = weak.join(
        others,
        [*key_conditions, *complement_conditions, ~is_address_hex_pair],
        "left_semi",
    ).drop("cell")
    return candidates.filter(~col("is_weak")).unionByName(confirmed)


def find_credentials(
    docs: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Return each ``doc_id`` with its sorted ``spans``: structs of ``kind``, ``start``, ``end`` and ``match_start``."""
    rule_names = lit([rule.name for rule in CREDENTIAL_RULES])
    offset_cols = ("start", "end", "match_start")
    sorted_spans = sort_array(
        collect_set(struct("start", "rank", "end", "match_start"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            rule_names[span["rank"]], *(span[name] for name in offset_cols)
        ),
    )
    spans_by_key = (
        _find_confirmed_candidates(docs, max_distance)
        .groupBy("key")
        .agg(spans.cast(_SPANS_TYPE).alias("spans"))
    )
    all_docs = docs.select(row_key()).join(spans_by_key, "key", "left")
    return all_docs.select(
        "key.doc_id", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def _unredacted_segments(spans: DataFrame) -> DataFrame:
    """For each ``key``, return the start of its ``first`` span and the segment ``kept`` after each merged span."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    gaps = spans.select(
        "key",
        "start",
        F.max("end").over(cumulative_frame(doc_window)).alias("begin"),
        lead("start").over(doc_window).alias("until"),
    )
    segment = when(
        col("until").isNull() | (col("until") > col("begin")), struct("begin", "until")
    )
    return gaps.groupBy("key").agg(
        F.min("start").alias("first"), sort_array(collect_list(segment)).alias("kept")
    )


def redact_credentials(
    docs: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE, marker: str = REDACTED
) -> DataFrame:
    """Replace each run of overlapping or adjacent spans in ``text`` with ``marker``, updating ``n_chars`` if present."""
    text = col("row.text")
    has_credentials = col("kept").isNotNull()
    segments = materialize(
        _unredacted_segments(_find_confirmed_candidates(docs, max_distance))
    )
    unmatched, candidates = split_by_bloom_filter(keyed_rows(docs), segments, "key")
    joined = candidates.join(segments, "key", "left")
    # UTF-32 uses four bytes per character, so a segment can be sliced without scanning from the start of the text.
    joined = joined.withColumn(
        "wide", once(when(has_credentials, encode(make_valid_utf8(text), "UTF-32")))
    )

    def prepend_marker(segment: Column) -> Column:
        byte_offset = 4 * segment["begin"]
        byte_length = coalesce(4 * segment["until"], length("wide")) - byte_offset
        segment_bytes = F.substring(
            "wide", (byte_offset + 1).cast("int"), byte_length.cast("int")
        )
        return decode(concat(lit(marker.encode("utf-32-be")), segment_bytes), "UTF-32")

    prefix = F.substring(make_valid_utf8(text), 1, col("first").cast("int"))
    redacted_text = concat(prefix, array_join(transform("kept", prepend_marker), ""))
    redacted_row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("clean").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(has_credentials, redacted_row).otherwise(col("row"))
    return (
        joined.withColumn("clean", once(redacted_text))
        .select(inline(array(output_row)))
        .union(unmatched.select("row.*"))
    )
