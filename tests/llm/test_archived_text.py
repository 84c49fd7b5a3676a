"""Tests for text extraction from third-party web archives. All responses, including malformed ones, are synthetic."""

import gzip
import zlib

from pyspark.sql.functions import lit

from shelfstats.llm.archived_text import extract_page_texts
from shelfstats.llm.archives import read_archives, write_archives
from shelfstats.llm.warc_records import pack_record
from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support import make_df, collect_sorted_rows

TEXT = "<p>blåbær “syltetøy”</p>"


def make_http_response(body, *headers, status=200):
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def texts_of(spark, folder, responses, **limits):
    warc_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    records = (
        pack_record({**warc_headers, "WARC-Page-ID": page_id}, response)
        for page_id, response in enumerate(responses)
    )
    (folder / "other.warc.gz").write_bytes(b"".join(records))
    pages = extract_page_texts(
        read_archives(spark, str(folder), with_payloads=True), **limits
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            pages, "page_id", "html", "fault", "status", "mime"
        )
    ]


def test_extracts_same_text_across_encodings_and_charsets(spark, tmp_path):
    raw = TEXT.encode()
    gzipped = gzip.compress(TEXT.encode())
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    responses = [
        make_http_response(raw),
        make_http_response(
            raw,
            "Content-Encoding: identity",
            "Content-Type: text/html; charset=no-such-set",
        ),
        make_http_response(raw, "Content-Type: text/html; charset=base64"),
        make_http_response(gzipped, "CONTENT-ENCODING:GZIP "),
        make_http_response(
            chunked, "Content-Encoding: gzip", "Transfer-Encoding: chunked"
        ),
        *(
            make_http_response(
                zlib.compress(raw, wbits=wbits), "Content-Encoding: deflate"
            )
            for wbits in (15, -15)
        ),
        make_http_response(
            TEXT.encode("cp1252"),
            'Content-Type: application/xhtml+xml;charset="ISO-8859-1"',
        ),
        *(
            make_http_response(
                TEXT.encode(codec), "Content-Type: text/html; charset=koi8-r"
            )
            for codec in ("utf-16", "utf-8-sig")
        ),
        b"HTTP/1.0 200 OK\nContent-Type: text/plain\n\n" + raw,
    ]
    assert [row[:3] for row in texts_of(spark, tmp_path, responses)] == [
        (TEXT, None, 200)
    ] * len(responses)


def test_uses_meta_charset_unless_header_declares_one(spark, tmp_path):
    page = "<META charset='koi8-r'>черника"
    mislabelled_page = "<meta charset=utf-16>черника"
    responses = [
        make_http_response(page.encode("koi8-r")),
        make_http_response(
            page.encode("cp1251"), "Content-Type: text/html; charset=windows-1251"
        ),
        make_http_response(mislabelled_page.encode()),
        make_http_response(b"a\xffb"),
        make_http_response(b"+2AA-", "Content-Type: text/html; charset=utf-7"),
    ]
    assert [html for html, *_ in texts_of(spark, tmp_path, responses)] == [
        page,
        page,
        mislabelled_page,
        "a�b",
        "?",
    ]


def test_reports_fault_when_text_cannot_be_extracted(spark, tmp_path):
    gzipped = gzip.compress(b"x" * 1_000)
    gzip_header = "Content-Encoding: gzip"
    expected = {
        make_http_response(gzipped, gzip_header): ("x" * 1_000, None, 200, None),
        make_http_response(b"", gzip_header, "Content-Type: Text/HTML", status=404): (
            "",
            None,
            404,
            "text/html",
        ),
        make_http_response(gzip.compress(b"x" * 1_001), gzip_header): (
            None,
            "too large",
            200,
            None,
        ),
        make_http_response(gzipped[:-5], gzip_header): (
            None,
            "broken encoding",
            200,
            None,
        ),
        make_http_response(gzipped + gzipped, gzip_header): (
            None,
            "broken encoding",
            200,
            None,
        ),
        make_http_response(b"x", "Content-Encoding: br"): (
            None,
            "unknown encoding",
            200,
            None,
        ),
        make_http_response(b"\x89PNG", "Content-Type: image/png"): (
            None,
            "not text",
            200,
            "image/png",
        ),
    }
    (tmp_path / "hurt.warc").write_bytes(b"WARC/1.1\r\nCut")
    actual = texts_of(spark, tmp_path, expected, max_inflated_bytes=1_000)
    assert actual == [(None, "no payload", None, None), *expected.values()]


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a", TEXT * 9),
        (3, "a", TEXT * 9),
        (4, "b", TEXT * 9),
    ]
    rows.append((5, "c", TEXT * 200_000))
    write_archives(
        make_df(spark, "page_id bigint, url string, html string", rows),
        f"{tmp_path}/crawl",
        lit(None),
    )
    captures = read_archives(spark, f"{tmp_path}/crawl", with_payloads=True)
    captures = captures.withColumns(
        {
            name: lit(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "html", "mime", "fault", "decoded")
        }
    )
    actual = collect_sorted_rows(
        extract_page_texts(captures), "page_id", "html", "mime", "fault", "decoded"
    )
    assert actual == [
        (page_id, html or "", "text/html", None, "decoded") for page_id, _, html in rows
    ]
    assert extract_page_texts(captures.limit(0)).isEmpty()
