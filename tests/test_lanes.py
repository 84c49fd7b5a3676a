"""Test the full graph load across parallel delivery lanes, using fake transports that write to a file."""

import random
import re
import time
from collections import Counter
from dataclasses import replace
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col

from shelfstats.cli import main
from shelfstats.jobs.publishing import DeliveryLimits, deliver, queue_requests
from shelfstats.jobs.service import Subscribers
from shelfstats.operators.graph import rebuild_graph
from shelfstats.operators.lanes import with_lane
from shelfstats.schemas import RECORDS, TRIPLES
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.store import RecordStore
from tests.small_library import NOW, UPDATE_OPTIONS, FakeEndpoint
from tests.support import make_df, collect_sorted_rows

MULTI_LANE_OPTIONS = replace(UPDATE_OPTIONS, initial_import=True, batch_size=4, lanes=3)
N_TITLES = 36


def links(spark, titles_by_subject):
    rows = [
        (subject, "recordId", str(title), "string")
        for subject, titles in titles_by_subject.items()
        for title in titles
    ]
    return make_df(spark, TRIPLES, rows)


def get_sent_title_ids(endpoint):
    return [
        int(title)
        for title in re.findall(
            r':recordId "(\d+)"', unquote_plus(endpoint.file.read_text())
        )
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a store of synthetic titles, each with a copy count equal to its ID."""
    store = RecordStore(spark, str(tmp_path_factory.mktemp("store")))
    store.write_snapshot(
        make_df(spark, RECORDS, [(n, NOW, n, 0, 0, [], []) for n in range(N_TITLES)]),
        NOW,
    )
    return store


@pytest.fixture(scope="module")
def requests(spark, store, tmp_path_factory):
    """Return import requests for unrelated titles: 0-11 in the first lane, 12-23 in the second, the rest in the third."""
    outbox = Outbox(spark, str(tmp_path_factory.mktemp("outbox")))
    queue_requests(store, outbox, MULTI_LANE_OPTIONS, links(spark, {}))
    return outbox.mailing().requests


@pytest.fixture
def outbox(spark, tmp_path, requests):
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    outbox.put(requests, is_import=True)
    return outbox


def test_groups_are_connected_components_of_stored_titles_and_lanes_are_balanced(
    large_scale,
):
    chains = {f"chain{n}": [n, n + 8] for n in range(312)}
    titles_by_subject = chains | {
        "wide": [*range(400, 450), 400],
        "gap1": [500, 9_999],
        "gap2": [9_999, 501],
        "text": ["0502", 503],
    }
    titles = large_scale.range(600).select(col("id").alias("biblionumber"))
    assignments = collect_sorted_rows(
        with_lane(links(large_scale, titles_by_subject), titles, 8),
        "biblionumber",
        "group_id",
        "lane",
    )
    assert [group for _, group, _ in assignments] == [
        n % 8 if n < 320 else 400 if 400 <= n < 450 else n for n in range(600)
    ]
    assert len({(group, lane) for _, group, lane in assignments}) == len(
        {group for _, group, _ in assignments}
    )
    lane_sizes = Counter(lane for *_, lane in assignments)
    assert (
        sorted(lane_sizes) == list(range(8)) and max(lane_sizes.values()) < 600 / 8 + 50
    )


def test_any_lane_interleaving_matches_rebuilt_graph(spark, store, tmp_path):
    rng = random.Random(0)
    graph = GraphStore(spark, f"{tmp_path}/graph")
    titles_by_subject = {
        f"p{n}": rng.sample(range(N_TITLES), rng.choice([1, 1, 2])) for n in range(40)
    }
    graph.replace(links(spark, titles_by_subject))
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    endpoint = FakeEndpoint(tmp_path)
    Subscribers(outbox, MULTI_LANE_OPTIONS, endpoint.transport(), graph=graph).catch_up(
        store
    )
    assert endpoint.received()[0] == "clear" and not outbox.needs_import()

    def replay_count_updates(titles):
        return {
            subject: str(title)
            for title in titles
            for subject, linked_titles in titles_by_subject.items()
            if title in linked_titles
        }

    rebuilt_df = rebuild_graph(graph.triples(), store.records()).filter(
        "predicate = 'hasNumItems'"
    )
    expected = dict(collect_sorted_rows(rebuilt_df, "subject", "object"))
    assert (
        sorted(get_sent_title_ids(endpoint)) == list(range(N_TITLES))
        and replay_count_updates(get_sent_title_ids(endpoint)) == expected
    )

    batches = collect_sorted_rows(
        outbox.mailing().requests.selectExpr("lane", "batch_no", "form.update").dropna()
    )
    assert len({lane for lane, *_ in batches}) == 3
    for _ in range(50):
        queues = {
            lane: iter([body for batch_lane, _, body in batches if batch_lane == lane])
            for lane in range(3)
        }
        bodies = "".join(
            next(queues[lane]) for lane, *_ in rng.sample(batches, len(batches))
        )
        assert (
            replay_count_updates(map(int, re.findall(r':recordId "(\d+)"', bodies)))
            == expected
        )


def test_stalled_lane_does_not_block_other_lanes(outbox, tmp_path):
    endpoint = FakeEndpoint(tmp_path)
    post = endpoint.transport()
    request_log = endpoint.file

    def stall_until_third_lane_completes(url, body):
        deadline = time.monotonic() + 120
        while (
            "%220%22" in body
            and "%2235%22" not in request_log.read_text()
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        return post(url, body)

    deliver(outbox, stall_until_third_lane_completes, DeliveryLimits(loads_per_wave=2))
    sent_ids = get_sent_title_ids(endpoint)
    assert sent_ids.index(35) < sent_ids.index(0) and sorted(
        sent_ids, key=lambda title: title // 12
    ) == list(range(N_TITLES))


@pytest.mark.parametrize(
    ("refused", "sent"),
    [("DELETE+WHERE", []), ("%2213%22", [*range(16), *range(24, N_TITLES)])],
    ids=["clear", "load"],
)
def test_failed_request_blocks_dependent_requests_even_after_restart(
    outbox, tmp_path, monkeypatch, refused, sent
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    endpoint = FakeEndpoint(tmp_path, {refused: 503})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Outbox, "close", interrupt)
        deliver(outbox, endpoint.transport(), DeliveryLimits(loads_per_wave=2))
    deliver(outbox, endpoint.transport())
    assert (
        sorted(get_sent_title_ids(endpoint)) == sent
        and outbox.needs_import()
        and not outbox.open_mailings()
    )
    assert collect_sorted_rows(
        outbox.mailing().log.read().filter("NOT delivered"), "http_status"
    ) == [(503,)]


def test_multiple_lanes_require_graph(spark, store, tmp_path, capsys):
    with pytest.raises(ValueError, match="needs the graph"):
        queue_requests(store, Outbox(spark, str(tmp_path)), MULTI_LANE_OPTIONS)
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--source",
                "tables",
                "--store",
                f"{tmp_path}/store",
                "--lanes",
                "2",
            ]
        )
    assert "needs --graph-table" in capsys.readouterr().err and not list(
        tmp_path.iterdir()
    )
