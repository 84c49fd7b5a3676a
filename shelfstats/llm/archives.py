"""Read and write web pages as WARC archives, storing each payload once and its duplicates as *revisit* records.

A *page* has a ``page_id``, a ``url`` and its ``html``. A *capture* is the row parsed from a page's record. All I/O uses
Spark's own writer and reader, so any file system the cluster supports works, and a failed task leaves no partial output.

A null ``html`` becomes an empty payload, a null or empty ``url`` ``about:blank``, and a null timestamp the Unix epoch.
Spaces, control characters and non-ASCII characters in a URL are percent-encoded. Among pages with identical payloads,
the one with the lowest id (nulls last) is the response. Duplicate rows each produce an identical record. Payloads are
never truncated. An empty table produces archives with no records. Other columns are ignored.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    unhex,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfstats import files
from shelfstats.frames import once, union_all
from shelfstats.functions.times import parse_rfc3339
from shelfstats.llm.warc_records import Member, pack_record, read_members
from shelfstats.operators.key_filter import split_by_bloom_filter
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import BIGINT, BINARY, STRING, columns
from shelfstats.workspace import materialize, temporary_steps

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"
# Below this size, a payload is smaller than the revisit headers that would reference it.
DEFAULT_MIN_REVISIT_BYTES = 100
# A task reads an entire archive at once, so this size must also fit in task memory.
DEFAULT_ARCHIVE_BYTES = 128 << 20

# Values defined by the WARC specification.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_WARCINFO_BODY = b"software: shelfstats\r\nformat: WARC File Format 1.1\r\n"
# Maps each column to the WARC header field it is read from.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_CAPTURE_SCHEMA = columns(
    columns(
        archive=STRING, offset=BIGINT, length=BIGINT, **dict.fromkeys(_FIELDS, STRING)
    ),
    payload_bytes=BIGINT,
    payload_digest=STRING,
    payload=BINARY,
    payload_header=STRING,
)
_RECORD_BATCH_SIZE = 200
_LINES_PER_ARCHIVE = 64
_MAX_CONCURRENT_RENAMES = 16


def _page_struct(captured_at: Column) -> Column:
    """Build a page struct whose sort order puts the original page (lowest id, nulls last) first."""
    page_id = col("page_id").cast("bigint")
    return struct(
        page_id.isNull().alias("is_nameless"),
        page_id.alias("page_id"),
        zeroifnull(unix_micros(captured_at.cast("timestamp"))).alias("micros"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
    )


def _with_payload_digest(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Return each ``page`` with its ``payload`` and the payload's SHA-256 ``digest``."""
    payload = make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).cast(
        "binary"
    )
    with_payload = pages.select(
        _page_struct(captured_at).alias("page"), payload.alias("payload")
    )
    return with_payload.withColumn("digest", once(unhex(sha2("payload", 256))))


def _record_identity_fields(page: dict, digest: bytes) -> tuple[str, str, str]:
    """Return a page's deterministic record id, URL and timestamp, formatted as WARC header values."""
    url = quote(page["url"] or "about:blank", safe=string.punctuation)
    timestamp = f"{(datetime(1970, 1, 1) + timedelta(microseconds=page['micros'])).isoformat()}Z"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {timestamp} {page['page_id']} {digest.hex()}"
    )
    return f"<{record_id.urn}>", url, timestamp


def _build_record(
    page: dict,
    payload: bytes,
    digest: bytes,
    original: dict | None = None,
    archived: dict | None = None,
) -> bytes:
    record_id, url, timestamp = _record_identity_fields(page, digest)
    is_revisit = archived is not None or original not in (None, page)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": timestamp,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": _HTTP_RESPONSE,
    }
    if is_revisit:
        original_id, original_url, original_timestamp = _record_identity_fields(
            archived or original, digest
        )
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            # The index of an earlier crawl has no record ids.
            "WARC-Refers-To": None if archived else original_id,
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": original_timestamp,
        }
    return pack_record(
        fields,
        _HTTP_HEADER.format(len(payload)).encode() + (b"" if is_revisit else payload),
    )


def _build_warcinfo_record(first_page: dict) -> bytes:
    record_id, _, timestamp = _record_identity_fields(first_page, b"")
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": timestamp,
    }
    return pack_record(
        {**fields, "Content-Type": "application/warc-fields"}, _WARCINFO_BODY
    )


def _members_to_line(members: bytearray) -> pa.RecordBatch:
    """Pack gzip members into one row for a text writer that uses a zero byte as its line separator.

    A member ends with the high byte of its size, normally zero, so that byte is stripped and the writer restores it.
    The byte is nonzero only for a member of 16 MB or more, in which case an empty member is appended to supply a zero.
    """
    terminated = members + zlib.compress(b"", wbits=31) if members[-1] else members
    return pa.record_batch({"line": [bytes(terminated[:-1])]})


def _archive_lines(
    batches: Iterator[pa.RecordBatch], line_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Serialize a task's records into lines of up to ``line_bytes``, starting each file with a warcinfo record."""
    rows = (
        row
        for batch in batches
        for start in range(0, batch.num_rows, _RECORD_BATCH_SIZE)
        for row in batch.slice(start, _RECORD_BATCH_SIZE).to_pylist()
    )
    members, n_lines = bytearray(), 0
    for row in rows:
        record = _build_record(**row)
        if members and len(members) + len(record) > line_bytes:
            yield _members_to_line(members)
            members, n_lines = bytearray(), n_lines + 1
        if not members and n_lines % _LINES_PER_ARCHIVE == 0:
            members += _build_warcinfo_record(row["page"])
        members += record
    if members:
        yield _members_to_line(members)


def _get_archived_digests(earlier: DataFrame) -> DataFrame:
    """Return each SHA-256 ``digest`` that has a response in ``earlier``, with that response's page as ``archived``."""
    responses = earlier.where(
        (col("record_type") == RESPONSE) & col("payload_digest").rlike("^[0-9a-f]{64}$")
    )
    by_digest = responses.groupBy(unhex("payload_digest").alias("digest"))
    return by_digest.agg(F.min(_page_struct(col("captured_at"))).alias("archived"))


def _with_originals(
    pages: DataFrame, revisit_bytes: int, earlier: DataFrame | None
) -> DataFrame:
    """Add the ``original`` or ``archived`` page of each duplicate payload. Only candidate duplicates can be shuffled."""
    by_digest = pages.where(length("payload") >= revisit_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min("page").alias("original"), count("*").alias("n_pages")
    )
    is_duplicate = col("n_pages") > 1
    if earlier is not None:
        digest_counts = digest_counts.join(
            _get_archived_digests(earlier), "digest", "left"
        )
        is_duplicate |= col("archived").isNotNull()
    originals = materialize(digest_counts.where(is_duplicate).drop("n_pages"))
    if originals.isEmpty():
        return pages
    unique, candidates = split_by_bloom_filter(pages, originals, "digest")
    resolved = lookup_join(candidates, originals, "digest", "left", keys_like=pages)
    return unique.unionByName(resolved, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    *,
    earlier: DataFrame | None = None,
    revisit_bytes: int = DEFAULT_MIN_REVISIT_BYTES,
    archive_bytes: int = DEFAULT_ARCHIVE_BYTES,
) -> None:
    """Write one record per page to ``.warc.gz`` files in ``output_dir``, which must not already exist.

    Duplicates of a payload of at least ``revisit_bytes`` become revisits. Each task rolls over to a new archive before
    exceeding ``archive_bytes``. Only individual records larger than 1/64 of that limit can push an archive past it.

    ``earlier`` holds the captures of earlier crawls, read from their archives or their index. A payload already stored
    in one of their responses is not stored again, so those archives must be retained and read together with these.
    """
    spark = pages.sparkSession
    to_lines = partial(_archive_lines, line_bytes=archive_bytes // _LINES_PER_ARCHIVE)
    with temporary_steps():
        resolved = _with_originals(
            _with_payload_digest(pages, captured_at), revisit_bytes, earlier
        )
        lines = resolved.mapInArrow(to_lines, "line binary")
        writer = lines.select(col("line").cast("string")).write.option(
            "maxRecordsPerFile", _LINES_PER_ARCHIVE
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    paths = [
        f"{output_dir}/{name}"
        for name in files.list_names(spark, output_dir)
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                partial(files.rename, spark),
                paths,
                (f"{path.removesuffix('.txt')}.warc.gz" for path in paths),
            )
        )


def _parse_captures(
    archive: str, member: Member, with_payloads: bool
) -> Iterator[dict]:
    location = {"archive": archive, "offset": member.offset, "length": member.length}
    if member.records is None:
        yield {**location, "record_type": DAMAGED}
    for record in member.records or ():
        capture = location | {
            name: record.fields.get(field) for name, field in _FIELDS.items()
        }
        if capture["record_type"] == REVISIT:
            yield capture
        elif capture["record_type"] == RESPONSE:
            header, payload = record.message()
            metadata = {
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest(),
            }
            content = (
                {"payload": payload, "payload_header": header.decode("latin-1")}
                if with_payloads
                else {}
            )
            yield capture | metadata | content


def read_records(
    spark: SparkSession, *input_dirs: str, with_payloads: bool = False
) -> DataFrame:
    """Read every response and revisit, with its location, from archives in ``input_dirs`` written by any tool.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the payload, so they are null for a revisit.
    An unreadable byte range becomes a row of type ``damaged``. A task loads an entire archive, which Spark limits to
    2 GB. ``with_payloads`` adds each ``payload`` and its HTTP header as ``payload_header``.
    """
    schema = to_arrow_schema(_CAPTURE_SCHEMA)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture
            for batch in batches
            for archive, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            )
            for member in read_members(content.as_py())
            for capture in _parse_captures(archive, member, with_payloads)
        )
        for chunk in batched(captures, _RECORD_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    archives = (
        spark.read.format("binaryFile").load(list(input_dirs)).select("path", "content")
    )
    casts = {
        "page_id": col("page_id").try_cast("bigint"),
        "captured_at": parse_rfc3339(col("captured_at")),
    }
    records = archives.mapInArrow(parse_archives, _CAPTURE_SCHEMA).withColumns(casts)
    return records if with_payloads else records.drop("payload", "payload_header")


def read_archives(
    spark: SparkSession, *input_dirs: str, with_payloads: bool = False
) -> DataFrame:
    """Like ``read_records``, but give each revisit its response's payload columns and page id (as ``refers_to``).

    A revisit that references no record id resolves to the response with the lowest page id among those declaring the
    same digest. The columns stay null if its response is not found in ``input_dirs``.
    """
    records = materialize(read_records(spark, *input_dirs, with_payloads=with_payloads))
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = col("record_type") == REVISIT
    reference = coalesce("refers_to_record", "stated_digest")
    revisits = (
        records.where(is_revisit).drop(*payload_cols).withColumn("reference", reference)
    )
    responses = records.where(col("record_type") == RESPONSE).select(
        explode(array_compact(array("record_id", "stated_digest"))).alias("reference"),
        struct(col("page_id").alias("refers_to"), *payload_cols).alias("response"),
        struct(col("page_id").isNull(), "page_id", "archive", "offset").alias("order"),
    )
    _, candidates = split_by_bloom_filter(
        responses, materialize(revisits.select("reference").distinct()), "reference"
    )
    originals = materialize(
        candidates.groupBy("reference").agg(
            min_by("response", "order").alias("response")
        )
    )
    resolved = lookup_join(
        revisits, originals.select("reference", "response.*"), "reference", "left"
    )
    return union_all([records.where(~is_revisit), resolved]).drop(
        "reference", "stated_digest"
    )
