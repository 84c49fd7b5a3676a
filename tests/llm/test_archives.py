"""Tests for web archives and their index. All pages and all archive corruption are synthetic."""

import gzip
import hashlib
import json
import random
from collections import Counter
from datetime import timedelta
from email.parser import BytesParser
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from shelfstats.llm import run_merge
from shelfstats.llm.archives import read_archives, read_records, write_archives
from shelfstats.llm.capture_index import (
    capture_histories,
    merge_cdxj,
    read_cdxj,
    url_key,
    write_cdxj,
)
from shelfstats.llm.run_merge import loser_tree_merge, merge_runs
from shelfstats.llm.warc_records import Record, pack_record
from shelfstats.schemas import BIGINT, columns
from tests.llm.support import CONFLICTING_COLUMN_NAMES, make_random_text
from tests.support import make_df, collect_sorted_rows, utc

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched timestamp"
START = utc("2024-03-01 12:00:00")
SHARED_HTML = f"<p>é {make_random_text(1, 40)}</p>"


def write_test_archives(spark, folder, rows, num_partitions=3):
    pages = make_df(spark, PAGES_SCHEMA, rows).repartition(num_partitions)
    conflicting_cols = {
        name: lit(name)
        for name in (
            *CONFLICTING_COLUMN_NAMES,
            "page",
            "payload",
            "digest",
            "original",
            "line",
        )
    }
    write_archives(
        pages.withColumns(conflicting_cols), f"{folder}/archives", col("fetched")
    )
    return f"{folder}/archives"


def reference_records(pages):
    """Return the expected (page_id, payload_bytes, payload_digest, record_type, refers_to) of each (id, HTML) pair."""
    first_id_by_payload, records = {}, []
    for page_id, html in sorted(pages, key=itemgetter(0)):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return records


@pytest.fixture(scope="module")
def crawl():
    """Generate a skewed crawl in which about a third of the pages share a URL and a third share a payload."""
    rng = random.Random(0)
    return [
        (
            page_id,
            (
                "http://hot.example/"
                if rng.random() < 1 / 3
                else f"http://site{rng.randrange(150)}.example/"
            ),
            (
                SHARED_HTML
                if rng.random() < 1 / 3
                else make_random_text(rng.randrange(200), rng.choice([3, 30]))
            ),
            START + timedelta(seconds=rng.randrange(-40, 40)),
        )
        for page_id in rng.sample(range(-500, 5_000), 900)
    ]


@pytest.fixture(scope="module")
def folder(large_scale, tmp_path_factory, crawl):
    return write_test_archives(large_scale, tmp_path_factory.mktemp("crawl"), crawl)


def test_pages_round_trip(large_scale, folder, crawl):
    captures = read_archives(large_scale, folder, with_payloads=True)
    expected = sorted(
        (page_id, url, html.encode(), fetched_at)
        for page_id, url, html, fetched_at in crawl
    )
    assert (
        collect_sorted_rows(captures, "page_id", "url", "payload", "captured_at")
        == expected
    )
    actual = collect_sorted_rows(
        captures,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == reference_records((page_id, html) for page_id, _, html, _ in crawl)


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    rows = [
        (2, "http://b.example/", SHARED_HTML, START),
        (1, "http://a.example/", SHARED_HTML, START),
    ]
    locations = collect_sorted_rows(
        read_records(spark, write_test_archives(spark, tmp_path, rows, 1)),
        "page_id",
        "archive",
        "offset",
        "length",
    )
    (content,) = filter(
        None, (file.read_bytes() for file in tmp_path.glob("archives/*.warc.gz"))
    )
    decompressed = gzip.decompress(content)
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and decompressed.count(SHARED_HTML.encode()) == 1
    )

    def parse_warc_headers(offset, length):
        raw_headers, block = gzip.decompress(content[offset : offset + length]).split(
            b"\r\n\r\n", 1
        )
        headers = BytesParser().parsebytes(raw_headers.removeprefix(b"WARC/1.1\r\n"))
        assert (
            block.startswith(b"HTTP/1.1 200 OK\r\n")
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        return headers

    response, revisit = (
        parse_warc_headers(offset, length) for *_, offset, length in locations
    )
    assert (response["WARC-Type"], response["WARC-Date"]) == (
        "response",
        "2024-03-01T12:00:00Z",
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(SHARED_HTML.encode()).hexdigest()}"
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/"


def test_edge_case_pages_produce_expected_records(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        warc_like_html,
        "long " * 4_000_000,
    ]
    rows = [
        (page_id, "http://a.example/ü b\r\nX: y", html, START)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (None, None, SHARED_HTML, None),
        (20, "", SHARED_HTML, START),
        (20, "", SHARED_HTML, START),
    ]
    captures = read_archives(spark, write_test_archives(spark, tmp_path, rows, 11))
    actual = collect_sorted_rows(
        captures,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    *expected, duplicate = reference_records([*enumerate(htmls), (20, SHARED_HTML)])
    assert actual == [
        (None, *duplicate[1:3], "revisit", 20),
        *expected,
        duplicate,
        duplicate,
    ]
    assert Counter(
        collect_sorted_rows(capture_histories(captures), "url", "captured_at")
    ) == {
        ("about:blank", utc("1970-01-01")): 1,
        ("about:blank", START): 2,
        ("http://a.example/%C3%BC%20b%0D%0AX:%20y", START): len(htmls),
    }


@pytest.mark.parametrize(
    "archive_bytes",
    [200_000, 1],
    ids=["several records to a line", "oversized records"],
)
def test_single_task_splits_output_into_size_limited_archives(
    spark, tmp_path, crawl, archive_bytes
):
    pages = make_df(spark, PAGES_SCHEMA, crawl).coalesce(1)
    path = f"{tmp_path}/archives"
    write_archives(
        pages, path, col("fetched"), revisit_bytes=10**6, archive_bytes=archive_bytes
    )
    contents = [file.read_bytes() for file in tmp_path.glob("archives/*.warc.gz")]
    assert len(contents) > 2 and max(map(len, contents)) <= 200_000
    for decompressed in map(gzip.decompress, contents):
        assert (
            decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
            and decompressed.count(b"warcinfo") == 1
        )
    actual = collect_sorted_rows(
        read_records(spark, path, with_payloads=True), "page_id", "payload"
    )
    assert actual == sorted((page_id, html.encode()) for page_id, _, html, _ in crawl)


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert capture_histories(
        read_archives(spark, write_test_archives(spark, tmp_path, []))
    ).isEmpty()


def test_recovers_readable_records_from_third_party_and_corrupt_archives(
    spark, tmp_path
):
    def make_record(record_type, record_id, **extra_headers):
        headers = {
            "warc-type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Target-URI": f"\r\n  {record_id}",
            **extra_headers,
        }
        return pack_record(headers, make_random_text(0, 30).encode())

    first, second, third = (make_record("response", name) for name in "abc")
    contents = {
        "plain.warc": gzip.decompress(
            make_record("request", "ignored") + make_record("response", "plain")
        )
        + b"WARC/1.0\r\nCut",
        "solid.warc.gz": gzip.compress(
            gzip.decompress(
                make_record("response", "one") + make_record("response", "two")
            )
        ),
        "hurt.warc.gz": first
        + second[:40]
        + b"spoiled"
        + second[47:]
        + third
        + first[:-9],
        "more.warc.gz": b"".join(
            make_record("revisit", f"to {name}", **{"WARC-Refers-To": name})
            for name in "ab"
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    payload_size = len(make_random_text(0, 30))
    index = capture_histories(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(index, "record_type", "url", "payload_bytes") == [
        *[("damaged", None, None)] * 3,
        *(
            ("response", name, payload_size)
            for name in ("a", "c", "one", "plain", "two")
        ),
        ("revisit", "to a", payload_size),
        ("revisit", "to b", None),
    ]
    assert (len(first), len(second)) in collect_sorted_rows(
        index.filter("record_type = 'damaged'"), "offset", "length"
    )


@given(st.lists(st.binary(min_size=1)), st.sampled_from([b"", b" ", b";name=value"]))
def test_decoded_payload_is_independent_of_chunking(chunks, extension):
    def decode_payload(body):
        block = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + body
        return Record({"content-type": "application/http"}, block).message()[1]

    payload = b"".join(chunks)
    chunked = b"".join(
        b"%X%b\r\n%b\r\n" % (len(chunk), extension, chunk) for chunk in chunks
    )
    assert decode_payload(chunked + b"0\r\nTrailer: x\r\n\r\n") == payload
    assert decode_payload(chunked[:-3]) == payload[:-1]
    assert decode_payload(b"<p>" + payload) == b"<p>" + payload


def test_revisit_without_refers_to_is_resolved_by_declared_digest(spark, tmp_path):
    def make_record(record_type, page_id, digest, block=b""):
        return pack_record(
            {
                "WARC-Type": record_type,
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": digest,
            },
            block,
        )

    responses = [
        make_record("response", page_id, "sha1:AB", b"same") for page_id in (None, 2, 1)
    ]
    revisits = [
        make_record("revisit", page_id, digest)
        for page_id, digest in [(4, "sha1:AB"), (5, "sha1:CD"), (6, None)]
    ]
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join([*responses, make_record("response", 3, None, b"other"), *revisits])
    )
    revisits_df = read_archives(spark, str(tmp_path), with_payloads=True).filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_rows(revisits_df, "page_id", "refers_to", "payload") == [
        (4, 1, b"same"),
        (5, None, None),
        (6, None, None),
    ]


def test_recrawl_deduplicates_payloads_against_earlier_index(
    large_scale, folder, crawl, tmp_path
):
    recrawl = [
        (
            page_id + 10_000,
            url,
            html if page_id % 4 else f"{html}!",
            fetched_at + timedelta(days=1),
        )
        for page_id, url, html, fetched_at in crawl
    ]
    write_cdxj(read_archives(large_scale, folder), f"{tmp_path}/index")
    recrawl_path = f"{tmp_path}/later"
    index = read_cdxj(large_scale, f"{tmp_path}/index")
    write_archives(
        make_df(large_scale, PAGES_SCHEMA, recrawl),
        recrawl_path,
        col("fetched"),
        earlier=index,
    )

    captures = read_archives(large_scale, folder, recrawl_path, with_payloads=True)
    pages = [row[::2] for row in crawl + recrawl]
    actual = collect_sorted_rows(
        captures,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == reference_records(pages)
    assert collect_sorted_rows(captures, "page_id", "payload") == sorted(
        (page_id, html.encode()) for page_id, html in pages
    )
    _, url, _, fetched_at = min(row for row in crawl if row[2] == SHARED_HTML)
    refers_to_headers = f"WARC-Refers-To-Target-URI: {url}\r\nWARC-Refers-To-Date: {fetched_at:%Y-%m-%dT%H:%M:%S}Z"
    assert any(
        refers_to_headers.encode() in gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("later/*.warc.gz")
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://anna@www2.example.org:80": "org,example)/",
        "http://blog.example.org:8080/?": "org,example,blog:8080)/",
        "http://example.org?q=a/b c": "org,example)/?q=a/b%20c",
        "about:blank": "about:blank",
        None: "",
    }
    urls = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert (
        dict(collect_sorted_rows(urls.withColumn("key", url_key("url"))))
        == expected_keys
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9))))
def test_loser_tree_merge_matches_stable_sort(runs):
    labelled_runs = [
        [(key, run_id) for key in sorted(run)] for run_id, run in enumerate(runs)
    ]
    assert list(
        loser_tree_merge(list(map(iter, labelled_runs)), itemgetter(0))
    ) == sorted(sum(labelled_runs, []))


def test_multi_block_runs_merge_into_balanced_partitions(large_scale, monkeypatch):
    monkeypatch.setattr(run_merge, "BLOCK_ROWS", 7)
    df = large_scale.range(33_000, numPartitions=3).select(
        (col("id") * 7_919 % 33_000).alias("key")
    )
    merged = (
        merge_runs(df, "key", iter, columns(key=BIGINT))
        .select("key", spark_partition_id())
        .collect()
    )
    assert [key for key, _ in merged] == list(range(33_000))
    assert (
        max(Counter(partition_id for _, partition_id in merged).values()) < 33_000 * 0.3
    )


def test_capture_histories_match_in_memory_sort_across_many_partitions(
    large_scale, folder, crawl
):
    session = large_scale.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "17")
    sorted_pages = sorted(
        (f"example,{url[7:-9]})/", fetched_at, page_id, html)
        for page_id, url, html, fetched_at in crawl
    )
    expected = []
    for key, group in groupby(sorted_pages, itemgetter(0)):
        previous_html = None
        for capture_no, (*_, page_id, html) in enumerate(group, 1):
            expected.append(
                (len(expected), key, page_id, capture_no, html != previous_html)
            )
            previous_html = html
    index = capture_histories(
        read_archives(session, folder).withColumn("position", lit("replaced"))
    )
    assert (
        collect_sorted_rows(
            index, "position", "url_key", "page_id", "capture_no", "is_change"
        )
        == expected
    )


def test_cdxj_index_is_sorted_and_points_to_records(
    large_scale, folder, crawl, tmp_path
):
    write_cdxj(read_archives(large_scale, folder), f"{tmp_path}/index")
    part_files = sorted(tmp_path.glob("index/part-*"))
    lines = [
        line.split(" ", 2)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    expected = sorted(
        [f"example,{url[7:-9]})/", f"{fetched_at:%Y%m%d%H%M%S}"]
        for _, url, _, fetched_at in crawl
    )
    assert [line[:2] for line in lines] == expected
    for metadata in (json.loads(line[2]) for line in lines[::50]):
        with open(f"{folder}/{metadata['filename']}", "rb") as archive:
            archive.seek(int(metadata["offset"]))
            record = gzip.decompress(archive.read(int(metadata["length"]))).decode()
        assert (
            f"Target-URI: {metadata['url']}\r\n" in record
            and metadata["digest"] in record
        )


def read_index_lines(folder):
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_merged_indexes_match_histories_of_combined_crawl(
    large_scale, folder, tmp_path
):
    captures = read_archives(large_scale, folder)
    index_paths = [f"{tmp_path}/even", f"{tmp_path}/odd"]
    for remainder, index_path in enumerate(index_paths):
        write_cdxj(captures.filter(pmod("page_id", lit(2)) == remainder), index_path)
    merge_cdxj(large_scale, index_paths, f"{tmp_path}/merged")

    def sort_key(line):
        key, timestamp, metadata = line.split(" ", 2)
        return key, timestamp, int(json.loads(metadata)["page_id"])

    input_lines = read_index_lines(tmp_path / "even") + read_index_lines(
        tmp_path / "odd"
    )
    assert read_index_lines(tmp_path / "merged") == sorted(input_lines, key=sort_key)
    merged_df = read_cdxj(large_scale, f"{tmp_path}/merged")
    compare_cols = (
        "position",
        "capture_no",
        "is_change",
        *merged_df.drop("archive").columns,
    )
    assert collect_sorted_rows(
        capture_histories(merged_df), *compare_cols
    ) == collect_sorted_rows(capture_histories(captures), *compare_cols)


def test_merge_preserves_third_party_duplicate_and_malformed_entries(spark, tmp_path):
    third_party_entry = 'example,a)/ 20240301120000123 {"url": "http://a.example/", "digest": "sha1:AB", "offset": 7, "x": [1]}'
    entries = [
        "cut",
        'example,b)/ 20241301120000 {"url": "b"}',
        third_party_entry,
        "example,c)/ 20240301120000 {",
        third_party_entry,
    ]
    (tmp_path / "other.cdxj").write_text("\n".join(["!meta 0 {}", "", *entries, "  "]))
    (tmp_path / "none.cdxj").write_text("")
    merge_cdxj(spark, [f"{tmp_path}/none.cdxj"], f"{tmp_path}/empty")
    merge_cdxj(
        spark, [f"{tmp_path}/other.cdxj", f"{tmp_path}/empty"], f"{tmp_path}/merged"
    )
    assert read_index_lines(tmp_path / "merged") == sorted(entries)
    merged_df = read_cdxj(spark, f"{tmp_path}/merged")
    assert collect_sorted_rows(
        merged_df, "record_type", "captured_at", "offset", "payload_digest"
    ) == [
        *[("damaged", None, None, None)] * 2,
        ("damaged", START, None, None),
        *[("response", START, 7, "sha1:AB")] * 2,
    ]
