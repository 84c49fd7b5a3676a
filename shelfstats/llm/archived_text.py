"""Decode web archive payloads to text, regardless of which crawler wrote them.

Archives store each body as the server sent it: possibly compressed, and in any charset. Spark parses the HTTP
header, and Python only decompresses and decodes.

Each capture produces one row, including duplicates. Captures without text have a null ``html`` and a reason in
``fault``. An empty payload decodes to an empty string, and undecodable bytes become U+FFFD. Text is never truncated.
Empty input produces an empty result. Other columns pass through unless an output column has the same name.
"""

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    when,
)

# Values of ``fault``.
NO_PAYLOAD = "no payload"
NOT_TEXT = "not text"
UNKNOWN_ENCODING = "unknown encoding"
BROKEN_ENCODING = "broken encoding"
TOO_LARGE = "too large"
# Guard against decompression bombs: some servers send crawlers a few kilobytes that expand to gigabytes.
DEFAULT_MAX_DECOMPRESSED_BYTES = 64 << 20

_TEXT_MIME_PATTERN = r"^text/|^application/(.*\+)?(xml|json)$"
# The zlib wbits values to try for each content encoding. Many servers send raw "deflate" without a zlib header.
_WBITS_BY_ENCODING = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets using a superset, and pages rely on that.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
_META_CHARSET = re.compile(
    rb"""(?i)<meta[^>]+charset\s*=\s*["']?(?!utf-?16)([\w.:-]+)"""
)
# HTML requires a page to declare its charset within this many leading bytes.
_META_SCAN_BYTES = 1_024


class _PayloadDecodeError(Exception):
    """Raised when a payload cannot be decoded. The message is the ``fault`` value."""


def _decompress_body(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in _WBITS_BY_ENCODING:
        raise _PayloadDecodeError(UNKNOWN_ENCODING)
    for wbits in _WBITS_BY_ENCODING[encoding]:
        decompressor = zlib.decompressobj(wbits)
        with suppress(zlib.error):
            if (
                len(decompressed := decompressor.decompress(body, max_bytes + 1))
                > max_bytes
            ):
                raise _PayloadDecodeError(TOO_LARGE)
            if decompressor.eof and not decompressor.unused_data.strip(b"\0\r\n"):
                return decompressed
    raise _PayloadDecodeError(BROKEN_ENCODING)


def _decode_body(body: bytes, charset: str) -> str:
    """Decode using the first recognised charset from the BOM, HTTP header or meta tag, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for name in (
        *bom_charsets,
        charset,
        *map(bytes.decode, _META_CHARSET.findall(body[:_META_SCAN_BYTES])),
    ):
        with suppress(LookupError, ValueError):
            text = body.decode(
                _CHARSET_SUPERSETS.get(codecs.lookup(name).name, name), "replace"
            )
            # Some codecs can produce lone surrogates, which are invalid in Spark strings.
            return text.encode(errors="replace").decode()
    return body.decode(errors="replace")


def _extract_from_header(pattern: str) -> Column:
    return regexp_extract(lower(coalesce("payload_header", lit(""))), pattern, 1)


def extract_page_texts(
    captures: DataFrame, *, max_inflated_bytes: int = DEFAULT_MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Replace the payload columns of captures read ``with_payloads`` with ``status``, ``mime``, ``html`` and ``fault``.

    Revisits use the values of their original response. A missing content type is treated as text. No shuffle is needed.
    """

    def decode_payload(payload: bytes | None, encoding: str, charset: str) -> dict:
        if payload is None:
            return {}
        try:
            return {
                "html": _decode_body(
                    _decompress_body(payload, encoding, max_inflated_bytes), charset
                )
            }
        except _PayloadDecodeError as exc:
            return {"fault": str(exc)}

    @arrow_udf("struct<html:string,fault:string>")
    def decode(payloads: pa.Array, encodings: pa.Array, charsets: pa.Array) -> pa.Array:
        pages = map(
            decode_payload,
            payloads.to_pylist(),
            encodings.to_pylist(),
            charsets.to_pylist(),
        )
        return pa.array(pages, pa.struct({"html": pa.string(), "fault": pa.string()}))

    mime = nullif(_extract_from_header(r"\ncontent-type:[ \t]*([^;\s]+)"), lit(""))
    encoding = trim(_extract_from_header(r"\ncontent-encoding:[ \t]*([^\r\n]*)"))
    charset = _extract_from_header(
        r"""\ncontent-type:[^\n]*;\s*charset=["']?([\w.:-]+)"""
    )
    is_text = mime.isNull() | mime.rlike(_TEXT_MIME_PATTERN)
    decoded = decode(when(is_text, col("payload")), encoding, charset)
    output_columns = {
        "status": _extract_from_header(r"^http/\S+ +([0-9]{3})").try_cast("int"),
        "mime": mime,
        "html": decoded["html"],
        "fault": when(col("payload").isNull(), NO_PAYLOAD)
        .when(~is_text, NOT_TEXT)
        .otherwise(decoded["fault"]),
    }
    return captures.withColumns(output_columns).drop("payload", "payload_header")
