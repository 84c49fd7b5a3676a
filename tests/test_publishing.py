"""Tests for request routing, batching and delivery. Fake transports write to a file, so no network is used."""

import io
import socket
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, format_string

from shelfstats import files
from shelfstats.jobs import publishing
from shelfstats.jobs.delivery_reports import request_outcomes, title_deliveries
from shelfstats.jobs.publishing import (
    DeliveryLimits,
    deliver,
    queue_requests,
    requeue_backlog,
)
from shelfstats.jobs.refresh import run_cycle
from shelfstats.jobs.service import Subscribers
from shelfstats.operators.outbound import (
    PublishOptions,
    batch_statements,
    route_changes,
)
from shelfstats.plans.publishing import initial_import, publish_changes
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.transport import http_transport
from shelfstats.sources.versioned import VersionedTable
from tests.odd_tables import write_tables
from tests.small_library import (
    LATER,
    NOW,
    ROWS,
    STORED_RECORDS,
    UPDATE_OPTIONS,
    FakeEndpoint,
    circulation,
    make_seeded_store,
)
from tests.support import collect_sorted_rows

IMPORT_OPTIONS = replace(UPDATE_OPTIONS, initial_import=True, batch_size=2)
NOTIFICATIONS = [("notify", 1), ("notify", 2), ("notify", 5)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = make_seeded_store(spark, tmp_path_factory.mktemp("publishing"))
    run_cycle(store, circulation(spark), NOW)
    return store


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, f"{tmp_path}/outbox")


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (PublishOptions(), []),
        (replace(UPDATE_OPTIONS, send_updates=False), [("delete", 9)]),
        (replace(UPDATE_OPTIONS, services_url=None), [("delete", 9)]),
        (replace(UPDATE_OPTIONS, graph_url=None), NOTIFICATIONS),
        (UPDATE_OPTIONS, [("delete", 9), *NOTIFICATIONS]),
        (
            IMPORT_OPTIONS,
            [("clear", None), ("delete", 9), ("load", 1), ("load", 3), ("load", 5)],
        ),
    ],
)
def test_publish_options_control_request_routing(store, options, expected):
    assert (
        collect_sorted_rows(
            route_changes(store.feed(), store.records(), options),
            "request_kind",
            "first_id",
        )
        == expected
    )


def test_import_requires_graph_target():
    with pytest.raises(ValueError, match="graph target"):
        replace(IMPORT_OPTIONS, graph_url=None)


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (1_000, [1_000]), (2_500, [1_000, 1_000, 500])]
)
def test_batches_are_full_and_in_id_order(large_scale, count, sizes):
    records_df = large_scale.range(count).select(
        (col("id") * -(2**40)).alias("biblionumber")
    )
    batches = collect_sorted_rows(
        batch_statements(records_df, format_string("%s;", "biblionumber")),
        "batch_no",
        "n_titles",
        "body",
    )
    assert [size for _, size, _ in batches] == sizes
    assert "".join(body for *_, body in batches) == "".join(
        f"{n * -(2**40)};" for n in reversed(range(count))
    )


def test_import_is_queued_once_and_missed_cycles_are_queued_later(
    spark, outbox, tmp_path
):
    store = make_seeded_store(spark, tmp_path)
    run_cycle(store, circulation(spark), NOW)
    queue_requests(store, outbox, IMPORT_OPTIONS)
    run_cycle(store, circulation(spark), LATER)
    run_cycle(store, circulation(spark, issues=[]), LATER + timedelta(seconds=1))
    for _ in range(2):
        queue_requests(store, outbox, IMPORT_OPTIONS)
    first, second, third = outbox.open_mailings()
    expected_order = ["delete", "clear", "load", "load", "load"]
    assert collect_sorted_rows(first.requests, "request_no", "request_kind") == list(
        enumerate(expected_order, 1)
    )
    assert collect_sorted_rows(second.requests, "request_kind", "first_id") == [
        ("notify", 1)
    ]
    assert collect_sorted_rows(third.requests, "request_kind", "first_id") == [
        ("notify", 2)
    ]


def test_import_loads_latest_store_version(spark, outbox, tmp_path):
    store = make_seeded_store(spark, tmp_path)
    run_cycle(store, circulation(spark), NOW)
    run_cycle(store, circulation(spark, copies=ROWS["copies"][:-1]), LATER)
    queue_requests(store, outbox, IMPORT_OPTIONS)
    (outbox_batch,) = outbox.open_mailings()
    expected = [("clear", None, None), ("delete", 5, 5), ("load", 1, 2), ("load", 3, 4)]
    assert (
        collect_sorted_rows(
            outbox_batch.requests, "request_kind", "first_id", "last_id"
        )
        == expected
    )


def test_failures_are_logged_without_blocking_other_requests(store, outbox, tmp_path):
    endpoint = FakeEndpoint(tmp_path, {"recordId=1": None, "recordId=2": 200})
    queue_requests(store, outbox, UPDATE_OPTIONS)
    for _ in range(2):
        deliver(
            outbox,
            endpoint.transport(),
            DeliveryLimits(connections=2, requests_per_wave=2),
        )
    log_df = outbox.mailing().log.read()
    assert collect_sorted_rows(
        log_df, "first_id", "http_status", "delivered", "error"
    ) == [
        (1, None, False, "ConnectionError('no route')"),
        (2, 200, False, None),
        (5, 202, True, None),
        (9, 200, True, None),
    ]
    assert (
        5,
        "availableBranches=&homeBranches=east&numItems=1&recordId=5",
    ) in collect_sorted_rows(log_df, "first_id", "form_body")
    assert endpoint.received() == ["notify", "notify", "notify", "delete"]


def test_failed_requests_are_retried_until_delivered(store, outbox, tmp_path):
    def retry():
        return collect_sorted_rows(
            requeue_backlog(store.records(), outbox, UPDATE_OPTIONS),
            "request_kind",
            "biblionumber",
            "n_failures",
        )

    queue_requests(store, outbox, UPDATE_OPTIONS)
    deliver(
        outbox, FakeEndpoint(tmp_path, {"recordId=1": None, "update=": 503}).transport()
    )
    assert retry() == [("delete", 9, 1), ("notify", 1, 1)]
    deliver(outbox, FakeEndpoint(tmp_path, {"update=": 503}).transport())
    assert retry() == [("delete", 9, 2)]


def test_old_failure_is_retried_without_scanning_outbox_history(
    spark, store, outbox, tmp_path
):
    queue_requests(store, outbox, UPDATE_OPTIONS)
    deliver(outbox, FakeEndpoint(tmp_path, {"recordId=1": 503}).transport())
    for commit_number in range(2, 153):
        outbox._table.commit(outbox._table.latest().successor(None, row_folders=[]))
        if commit_number < 152:
            files.write_json_atomic(
                spark, f"{outbox.mailing().log.path}/closed.json", {}
            )
    assert all(
        "/backlog/" in file for file in outbox.take_up(outbox.mailing()).inputFiles()
    )
    deliver(outbox, FakeEndpoint(tmp_path).transport())
    assert collect_sorted_rows(
        outbox.mailing(152).log.read(), "first_id", "delivered"
    ) == [(1, True)]
    assert outbox.backlog().isEmpty()


def test_new_request_supersedes_pending_notify_or_delete(spark, outbox, tmp_path):
    store = make_seeded_store(spark, tmp_path)
    failing_transport = FakeEndpoint(tmp_path, {"=": None}).transport()
    updated_copies = [*ROWS["copies"][:-1], (501, 9, *ROWS["copies"][-1][2:])]
    for as_of, copies in [(NOW, ROWS["copies"]), (LATER, updated_copies)]:
        run_cycle(store, circulation(spark, copies=copies), as_of)
        Subscribers(outbox, UPDATE_OPTIONS, failing_transport).catch_up(store)
    pending_requests = collect_sorted_rows(
        outbox.backlog(), "first_id", "request_kind", "n_failures"
    )
    assert pending_requests == [
        (1, "notify", 2),
        (2, "notify", 2),
        (5, "delete", 2),
        (9, "notify", 2),
    ]
    report = collect_sorted_rows(
        title_deliveries(outbox), "biblionumber", "queued_at", "delivered_at", "n_tries"
    )
    # Title 1 also gets a new request because two of its loans aged out of their lookback windows between cycles.
    assert report == [
        (1, LATER, None, 2),
        (2, NOW, None, 2),
        (5, LATER, None, 2),
        (9, LATER, None, 2),
    ]


def test_import_reruns_on_restart_only_if_it_failed(store, outbox, tmp_path):
    failing_subscribers = Subscribers(
        outbox,
        IMPORT_OPTIONS,
        FakeEndpoint(tmp_path, {"%223%22": 500, "%229%22": 500}).transport(),
    )
    endpoint = FakeEndpoint(tmp_path, {"%229%22": 500})
    for subscribers in [
        failing_subscribers,
        failing_subscribers,
        *(Subscribers(outbox, IMPORT_OPTIONS, endpoint.transport()) for _ in range(2)),
    ]:
        subscribers.catch_up(store)
    assert endpoint.received() == [
        "delete",
        "clear",
        "load",
        "load",
        "delete",
        "clear",
        "load",
        "load",
        "load",
    ]
    assert not outbox.needs_import() and outbox.backlog().isEmpty()
    outcomes = [
        outcome
        for *_, outcome in collect_sorted_rows(
            request_outcomes(outbox), "mailing", "request_no", "outcome"
        )
    ]
    assert outcomes == [
        "refused",
        "delivered",
        "delivered",
        "refused",
        "withheld",
        *["delivered"] * 4,
    ]


def test_import_after_published_cycle_creates_separate_outbox_batch(spark, tmp_path):
    tables = write_tables(
        tmp_path / "tables", ROWS | {"stored_records": STORED_RECORDS}
    )
    settings = {
        "output": f"{tmp_path}/output",
        "targets": UPDATE_OPTIONS,
        "stored_at": NOW - timedelta(hours=1),
    }
    published_rows = collect_sorted_rows(publish_changes(spark, tables, **settings))
    assert collect_sorted_rows(
        initial_import(spark, tables, **settings), "request_no", "phase"
    ) == [(1, "clear"), (2, "load")]
    assert (
        collect_sorted_rows(publish_changes(spark, tables, **settings))
        == published_rows
    )
    assert (
        collect_sorted_rows(
            Outbox(spark, f"{tmp_path}/output/outbox").mailing().requests, "url"
        )
        == [(UPDATE_OPTIONS.graph_url,)] * 2
    )


@pytest.mark.parametrize("options", [UPDATE_OPTIONS, IMPORT_OPTIONS])
def test_each_delivery_wave_reads_only_its_own_requests(
    spark, store, outbox, tmp_path, monkeypatch, options
):
    row_counts, original_send = [], publishing.send

    def count_and_send(requests_df, *args, **kwargs):
        row_counts.append(
            (requests_df.count(), spark.read.parquet(*requests_df.inputFiles()).count())
        )
        return original_send(requests_df, *args, **kwargs)

    monkeypatch.setattr(publishing, "send", count_and_send)
    queue_requests(store, outbox, options)
    deliver(
        outbox,
        FakeEndpoint(tmp_path).transport(),
        DeliveryLimits(connections=1, requests_per_wave=1, loads_per_wave=2),
    )
    assert len(row_counts) > 2 and all(
        sent_count == stored_count for sent_count, stored_count in row_counts
    )


def test_single_connection_sends_pre_encoded_bodies_and_logs_responses_directly(
    spark, store, outbox, tmp_path, monkeypatch
):
    stored_columns = []
    response_dfs = []
    logged_dfs = []
    original_send = publishing.send
    original_append = VersionedTable.append

    def spy_send(requests_df, *args, **kwargs):
        stored_columns.append(spark.read.parquet(*requests_df.inputFiles()).columns)
        response_dfs.append(original_send(requests_df, *args, **kwargs))
        return response_dfs[-1]

    monkeypatch.setattr(publishing, "send", spy_send)
    monkeypatch.setattr(
        VersionedTable,
        "append",
        lambda log_table, df: logged_dfs.append(df) or original_append(log_table, df),
    )
    queue_requests(store, outbox, IMPORT_OPTIONS)
    deliver(
        outbox,
        FakeEndpoint(tmp_path).transport(),
        DeliveryLimits(connections=1, loads_per_wave=2),
    )
    assert len(response_dfs) == 4 and all(
        "form_body" in columns for columns in stored_columns
    )
    assert all(
        response_df is logged_df
        for response_df, logged_df in zip(response_dfs, logged_dfs, strict=True)
    )
    assert (
        collect_sorted_rows(request_outcomes(outbox), "outcome") == [("delivered",)] * 5
    )


@pytest.mark.parametrize(
    ("replies", "sent"),
    [
        ({"%229%22": 500}, ["delete", "clear", "load", "load", "load"]),
        ({"DELETE+WHERE": 503}, ["delete", "clear"]),
        ({"%221%22": None}, ["delete", "clear", "load"]),
    ],
)
def test_failed_clear_or_load_aborts_import(store, outbox, tmp_path, replies, sent):
    endpoint = FakeEndpoint(tmp_path, replies)
    queue_requests(store, outbox, IMPORT_OPTIONS)
    for _ in range(2):
        deliver(
            outbox,
            endpoint.transport(),
            DeliveryLimits(connections=1, loads_per_wave=2),
        )
    assert endpoint.received() == sent


@pytest.mark.parametrize(
    ("options", "waves_before_stop", "sent"),
    [
        (UPDATE_OPTIONS, 1, ["notify", "notify", "notify", "delete"]),
        (IMPORT_OPTIONS, 3, ["delete", "clear", "load", "load", "load"]),
    ],
)
def test_interrupted_delivery_resumes_without_resending_logged_requests(
    store, outbox, tmp_path, monkeypatch, options, waves_before_stop, sent
):
    endpoint = FakeEndpoint(tmp_path)
    limits = DeliveryLimits(connections=1, loads_per_wave=2)
    original_append = VersionedTable.append

    def append_then_interrupt(log_table, responses_df):
        result = original_append(log_table, responses_df)
        if log_table.latest().number == waves_before_stop:
            raise InterruptedError
        return result

    monkeypatch.setattr(VersionedTable, "append", append_then_interrupt)
    queue_requests(store, outbox, options)
    with pytest.raises(InterruptedError):
        deliver(outbox, endpoint.transport(), limits)
    deliver(outbox, endpoint.transport(), limits)
    assert endpoint.received() == sent
    assert not outbox.open_mailings()


class ScriptedSocket:
    """Fake socket that records sent bytes, returns canned responses in order, then simulates a disconnect."""

    def __init__(self, *statuses):
        self.sent = b""
        self.replies = [
            f"HTTP/1.1 {status} X\r\nContent-Length: 2\r\n\r\nok".encode()
            for status in statuses
        ]

    def sendall(self, data):
        self.sent += data

    def makefile(self, mode):
        return io.BytesIO(self.replies.pop(0) if self.replies else b"")

    def setsockopt(self, *args):
        pass

    def close(self):
        pass


def test_http_transport_reuses_connection_and_reconnects_once(monkeypatch):
    first_socket = ScriptedSocket(202, 503)
    second_socket = ScriptedSocket(200)
    sockets = iter([first_socket, second_socket, ScriptedSocket()])
    monkeypatch.setattr(socket, "create_connection", lambda *args: next(sockets))
    post = http_transport()
    assert [post("http://services.test/a?b=c", f"n={n}") for n in range(3)] == [
        202,
        503,
        200,
    ]
    assert first_socket.sent.startswith(
        b"POST /a?b=c HTTP/1.1\r\nHost: services.test\r\n"
    )
    assert second_socket.sent.endswith(
        b"Content-Type: application/x-www-form-urlencoded\r\n\r\nn=2"
    )
    with pytest.raises(ConnectionError):
        post("http://services.test/a?b=c", "n=3")
