"""Serialize and parse individual WARC 1.1 (ISO 28500) records.

Each record is a separate gzip member, so a reader can seek to any record and resume after a corrupt one.
"""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_BYTES = 16 << 10
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?i)\ntransfer-encoding:[^\n]*chunked")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")


class Record(NamedTuple):
    """A WARC record: its header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: Mapping[str, str]
    block: bytes

    def message(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header and payload. A non-HTTP block is treated entirely as payload.

        Chunked transfer encoding is decoded, because chunk boundaries vary between fetches.
        """
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, body, *_ = *_HEADER_END_PATTERN.split(self.block, maxsplit=1), b""
        return header, (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(header)
            else body
        )


class Member(NamedTuple):
    """An independently readable byte range of an archive. ``records`` is None if the member is corrupt."""

    offset: int
    length: int
    records: list[Record] | None


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers decode the body but keep the Transfer-Encoding header; such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while offset < len(body):
        if not (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)):
            return body
        if not (size := int(size_match[1], 16)):
            break
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = size_match.end() + size + len(b"\r\n")
    return b"".join(chunks)


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip one record, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def _parse_record(data: bytes, start: int) -> tuple[Record, int]:
    """Parse the uncompressed record at ``start`` and return it with its end offset."""
    if not data.startswith(b"WARC/", start):
        raise ValueError("A record does not begin with its version")
    block_start = data.index(_BLANK_LINE, start) + len(_BLANK_LINE)
    header = (
        data[start:block_start]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in header.split("\r\n")[1:-2])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    block_end = block_start + int(fields.get("content-length", ""))
    if block_end < block_start or not data.startswith(_BLANK_LINE, block_end):
        raise ValueError("A record does not end where its length says")
    return Record(fields, data[block_start:block_end]), block_end + len(_BLANK_LINE)


def _read_member(data: bytes, start: int) -> tuple[list[Record], int]:
    """Read the gzip member or single uncompressed record at ``start`` and return the records and the end offset."""
    if not data.startswith(_GZIP_MAGIC, start):
        record, end = _parse_record(data, start)
        return [record], end
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffers = []
    end = start
    while not decompressor.eof:
        if not (chunk := data[end : end + _READ_BYTES]):
            raise ValueError("A member is cut off")
        buffers.append(decompressor.decompress(chunk))
        end += len(chunk) - len(decompressor.unused_data)
    content = b"".join(buffers)
    records = []
    offset = 0
    while offset < len(content):
        record, offset = _parse_record(content, offset)
        records.append(record)
    return records, end


def read_members(data: bytes) -> Iterator[Member]:
    """Yield all members of an archive, compressed or not. A corrupt member extends to the next magic bytes."""
    magic = b"WARC/1." if data.startswith(b"WARC/") else _GZIP_MAGIC
    start = 0
    while start < len(data):
        try:
            records, end = _read_member(data, start)
        except (ValueError, zlib.error):
            next_start = data.find(magic, start + 1)
            records, end = None, next_start if next_start > 0 else len(data)
        yield Member(start, end - start, records)
        start = end
