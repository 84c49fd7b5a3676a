"""Tests for serving record lookups while refresh cycles update the store. The requests are synthetic."""

import json
from datetime import timedelta

from shelfstats.cli import main
from shelfstats.jobs.refresh import run_cycle, stage_cycle
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import TableFolder
from shelfstats.streaming.serving import RecordService
from tests.odd_tables import write_table
from tests.small_library import (
    EARLIER,
    LATER,
    NOW,
    ROWS,
    circulation,
    make_seeded_store,
)
from tests.support import collect_sorted_rows

ONE_MICROSECOND = timedelta(microseconds=1)


def append_lookup_requests(base_dir, *requests):
    rows = [
        (request_id, request_time, "GET", path)
        for request_id, request_time, path in requests
    ]
    write_table(
        base_dir / f"lookup_requests.parquet/part-{rows[-1][0]}.parquet",
        "lookup_requests",
        rows,
    )


def replies(store, base_dir):
    """Serve pending requests and return (serving commit time, HTTP status, copy count or error body) per request."""
    responses_df = RecordService(store, f"{base_dir}/job").drain(
        TableFolder(store.spark, str(base_dir)).stream("lookup_requests")
    )
    return [
        (cycle_time, status, json.loads(body)["ItemsTotal"] if status == 200 else body)
        for _, cycle_time, status, body in collect_sorted_rows(
            responses_df, "request_id", "cycle_time", "http_status", "body"
        )
    ]


def test_deleted_and_reinserted_title_is_served_as_of_request_time(
    large_scale, tmp_path
):
    store = make_seeded_store(large_scale, tmp_path)
    updated_copies = [*ROWS["copies"], (901, 9, *ROWS["copies"][0][2:])]
    for as_of, copies in [(NOW, ROWS["copies"]), (LATER, updated_copies)]:
        run_cycle(store, circulation(large_scale, copies=copies), as_of)
    request_times = [None, EARLIER - ONE_MICROSECOND, NOW - ONE_MICROSECOND, NOW, LATER]
    append_lookup_requests(
        tmp_path,
        *(
            (n, request_time, "/record/9")
            for n, request_time in enumerate(request_times)
        ),
        (7, LATER, "/record/4"),
    )
    append_lookup_requests(tmp_path, (8, NOW, "/record/x"), (9, LATER, None))
    assert replies(store, tmp_path) == [
        *[(EARLIER, 200, 2)] * 3,
        (NOW, 404, "not found\n"),
        (LATER, 200, 1),
        (LATER, 200, 3),
        (NOW, 400, "record ID must be an integer\n"),
        (LATER, 404, "not found\n"),
    ]


def test_uncommitted_cycle_is_not_served_and_duplicate_request_keeps_original_response(
    spark, tmp_path
):
    store = make_seeded_store(spark, tmp_path)
    staged_cycle = stage_cycle(store, store.latest(), circulation(spark), NOW)
    append_lookup_requests(tmp_path, (1, LATER, "/record/5"))
    path_args = [
        "--store",
        store.path,
        "--tables",
        str(tmp_path),
        "--replies",
        f"{tmp_path}/job",
    ]
    assert main(["serve", *path_args, "--once"]) == 0
    store.commit(staged_cycle)
    append_lookup_requests(tmp_path, (1, LATER, "/record/5"), (2, LATER, "/record/5"))
    assert replies(store, tmp_path) == [(EARLIER, 404, "not found\n"), (NOW, 200, 1)]


def test_lookup_before_first_cycle_returns_404(spark, tmp_path):
    append_lookup_requests(tmp_path, (1, NOW, "/record/5"))
    assert replies(RecordStore(spark, f"{tmp_path}/store"), tmp_path) == [
        (None, 404, "not found\n")
    ]
