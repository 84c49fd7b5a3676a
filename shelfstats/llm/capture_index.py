"""Index a web archive by sorting all captures by URL key and timestamp, so that each URL's history is contiguous.

Each archive's captures are sorted locally, and the sorted runs are merged. A heavily captured URL is split into several
ranges like any other part of the sort order, and one summary per range carries its history across range boundaries.

Ties on key and timestamp are broken by ``page_id``, then by location in the archives. A null timestamp or id sorts
first, and a capture without a URL has an empty key. An empty table produces an empty index. Other columns are passed
through, unless the index has a column of the same name.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    from_json,
    get,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from shelfstats.frames import literal_dataframe, once
from shelfstats.functions.times import parse_rfc3339
from shelfstats.llm.archives import DAMAGED, RESPONSE, REVISIT
from shelfstats.llm.run_merge import merge_runs
from shelfstats.operators.ordering import SLICE_COLUMN
from shelfstats.schemas import BIGINT, INT, STRING, columns
from shelfstats.workspace import materialize, temporary_steps

# Matches scheme, userinfo, "www", host, port, path and query; only the last four are captured.
_URL_PATTERN = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www[0-9]*\.)?"
    r"([^/?#]*?)(?::80|:443|(:[0-9]+))?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)
_DETAILS_SCHEMA = columns(
    **dict.fromkeys(
        ("url", "digest", "mime", "length", "offset", "filename", "page_id"), STRING
    )
)
_REVISIT_MIME = "warc/revisit"
_CARRYOVER_SCHEMA = columns(
    **{SLICE_COLUMN: INT},
    _rows_before=BIGINT,
    _open_key=STRING,
    _open_captures=BIGINT,
    _open_digest=STRING,
)


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL to a SURT-style key, under which a site's pages and subdomains sort together.

    ``https://www.Example.org:443/a/?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``. Text without a host is only
    lowercased, with spaces and control characters replaced by ``%20``.
    """
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    authority = concat(array_join(reverse(split(host, r"\.")), ","), port)
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    key = concat_ws(
        "?",
        concat(authority, lit(")/"), regexp_replace(path, "^/|/$", "")),
        sorted_query,
    )
    return when(host != "", key).otherwise(normalized)


def _to_sortable_string(number: Column) -> Column:
    """Encode a 64-bit integer as an order-preserving string, with nulls first."""
    return lpad(
        F.hex(coalesce(number.cast("bigint").bitwiseXOR(-(2**63)), lit(0))), 16, "0"
    )


def _with_index_keys(captures: DataFrame) -> DataFrame:
    """Add each capture's ``url_key`` and a unique string ``_sort_key`` that defines the index order."""
    sort_cols = (
        unix_micros("captured_at"),
        col("page_id"),
        xxhash64("archive"),
        col("offset"),
    )
    sort_key = concat(
        "url_key",
        lit(" "),
        *map(_to_sortable_string, (*sort_cols, monotonically_increasing_id())),
    )
    return materialize(
        captures.withColumn("url_key", url_key("url")).withColumn("_sort_key", sort_key)
    )


def _number_captures(captures: Iterator[dict]) -> Iterator[dict]:
    """Number the captures within one range, ignoring all preceding ranges."""
    previous = {"url_key": None}
    for position, capture in enumerate(captures):
        is_same_key = capture["url_key"] == previous["url_key"]
        yield (
            previous := {
                **capture,
                "position": position,
                "capture_no": previous["capture_no"] + 1 if is_same_key else 1,
                "_previous_digest": previous["payload_digest"] if is_same_key else None,
            }
        )


def _compute_carryovers(last_rows: list[Row]) -> Iterator[tuple]:
    """For each range, yield the number of preceding rows and their final URL key, capture count and digest."""
    n_rows, key, n_captures, digest = 0, None, 0, None
    for range_id, last_row in sorted(last_rows):
        yield range_id, n_rows, key, n_captures, digest
        n_captures = last_row.capture_no + (
            n_captures if last_row.url_key == key else 0
        )
        n_rows = n_rows + last_row.position + 1
        key = last_row.url_key
        digest = last_row.payload_digest


def capture_histories(captures: DataFrame) -> DataFrame:
    """Add the ``url_key`` and zero-based index ``position`` to each capture returned by ``read_archives``.

    ``capture_no`` numbers the captures of a key from 1. ``is_change`` flags the first capture and any whose payload
    differs from the previous one.
    """
    keyed = _with_index_keys(captures.drop("position", "capture_no", "is_change"))
    base_df = keyed.drop("_sort_key")
    schema = columns(
        base_df.schema,
        **{SLICE_COLUMN: INT},
        position=BIGINT,
        capture_no=BIGINT,
        _previous_digest=STRING,
    )
    merged = materialize(merge_runs(keyed, "_sort_key", _number_captures, schema))

    last_row = F.max(struct("position", "url_key", "capture_no", "payload_digest"))
    carryovers = literal_dataframe(
        captures.sparkSession,
        _compute_carryovers(merged.groupBy(SLICE_COLUMN).agg(last_row).collect()),
        _CARRYOVER_SCHEMA,
    )
    is_same_key = col("url_key").eqNullSafe(col("_open_key"))
    capture_no = col("capture_no") + when(is_same_key, col("_open_captures")).otherwise(
        0
    )
    previous_digest = when(col("position") == 0, col("_open_digest")).otherwise(
        col("_previous_digest")
    )
    return merged.join(broadcast(carryovers), SLICE_COLUMN).select(
        *base_df.columns,
        (col("position") + col("_rows_before")).alias("position"),
        capture_no.alias("capture_no"),
        ((capture_no == 1) | ~previous_digest.eqNullSafe(col("payload_digest"))).alias(
            "is_change"
        ),
    )


def write_cdxj(captures: DataFrame, output_dir: str) -> None:
    """Write the index as CDXJ for replay tools. Lines are globally sorted when the files are read in name order."""
    details = struct(
        "url",
        concat(lit("sha256:"), "payload_digest").alias("digest"),
        when(col("record_type") == REVISIT, _REVISIT_MIME).alias("mime"),
        *(col(name).cast("string").alias(name) for name in ("length", "offset")),
        substring_index("archive", "/", -1).alias("filename"),
        col("page_id").cast("string").alias("page_id"),
    )
    utc_timestamp = expr(
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * unix_seconds(captured_at)"
    )
    line = concat_ws(
        " ", "url_key", date_format(utc_timestamp, "yyyyMMddHHmmss"), to_json(details)
    )
    with temporary_steps():
        keyed = _with_index_keys(captures.dropna(subset=["url", "captured_at"]))
        _write_merged(keyed.select("_sort_key", line.alias("line")), output_dir)


def _write_merged(lines: DataFrame, output_dir: str) -> None:
    merge_runs(lines, "_sort_key", iter, columns(line=STRING)).write.text(output_dir)


def _read_index_lines(spark: SparkSession, index_dirs: Sequence[str]) -> DataFrame:
    """Read each CDXJ ``line`` with its parsed ``key``, ``time`` and ``details``, skipping blank lines and headers."""
    lines = spark.read.text(list(index_dirs)).select(
        make_valid_utf8("value").alias("line")
    )
    entries = lines.filter(col("line").rlike(r"^\s*[^\s!]")).withColumn(
        "parts", once(split("line", " ", 3))
    )
    key, timestamp, details = (get("parts", i) for i in range(3))
    return entries.select(
        "line",
        key.alias("key"),
        timestamp.alias("time"),
        from_json(details, _DETAILS_SCHEMA).alias("details"),
    )


def merge_cdxj(spark: SparkSession, index_dirs: Sequence[str], output_dir: str) -> None:
    """Merge the CDXJ indexes of several crawls into one index in a new ``output_dir``, without opening any archive.

    Entries are copied verbatim, whichever tool wrote them, and duplicates are preserved.
    """
    sort_cols = (
        col("details.page_id").try_cast("bigint"),
        xxhash64("line"),
        monotonically_increasing_id(),
    )
    sort_key = concat_ws(
        " ", "key", "time", concat(*map(_to_sortable_string, sort_cols))
    )
    with temporary_steps():
        _write_merged(
            materialize(
                _read_index_lines(spark, index_dirs).select(
                    sort_key.alias("_sort_key"), "line"
                )
            ),
            output_dir,
        )


def read_cdxj(spark: SparkSession, *index_dirs: str) -> DataFrame:
    """Read the captures listed in CDXJ indexes, which ``capture_histories`` can use to track URLs across crawls.

    An index stores timestamps in whole seconds, and only the file name of each ``archive``. An entry without a
    parseable timestamp or URL becomes a row of type ``damaged``.
    """
    digit_pairs = "([0-9]{2})" * 5
    captured_at = parse_rfc3339(
        regexp_replace(
            "time", f"^([0-9]{{4}}){digit_pairs}[0-9]*$", "$1-$2-$3T$4:$5:$6Z"
        )
    )
    entries = _read_index_lines(spark, index_dirs).select(
        "details.*", once(captured_at).alias("captured_at")
    )
    is_damaged = col("url").isNull() | col("captured_at").isNull()
    is_revisit = col("mime") == _REVISIT_MIME
    return entries.select(
        col("filename").alias("archive"),
        *(
            col(name).try_cast("bigint").alias(name)
            for name in ("offset", "length", "page_id")
        ),
        when(is_damaged, DAMAGED)
        .when(is_revisit, REVISIT)
        .otherwise(RESPONSE)
        .alias("record_type"),
        "url",
        "captured_at",
        regexp_replace("digest", "^sha256:", "").alias("payload_digest"),
    )
