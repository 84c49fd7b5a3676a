"""Test delivery during short and long outages. Endpoints and responses are faked, so no ports are opened."""

from contextlib import suppress

import pytest

from shelfstats import cli
from shelfstats.jobs.publishing import (
    DeliveryLimits,
    deliver,
    queue_requests,
    requeue_backlog,
)
from shelfstats.jobs.refresh import run_cycle
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.store import RecordStore
from shelfstats.sources.transport import with_circuit_breaker, with_retries
from tests.odd_tables import write_tables
from tests.small_library import NOW, ROWS, UPDATE_OPTIONS, FakeEndpoint, circulation


def make_scripted_transport(responses):
    """Return a transport that consumes ``responses`` in order, raising ``TimeoutError`` for each ``None``."""

    def post(url, body):
        if (response := responses.pop(0)) is None:
            raise TimeoutError
        return response

    return post


class FakeClock:
    """A clock that advances only on ``sleep`` and records each duration in ``pauses``."""

    def __init__(self):
        self.pauses = []
        self.sleep = self.pauses.append

    def monotonic(self):
        return sum(self.pauses)


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr("shelfstats.sources.transport.time", clock := FakeClock())
    return clock


def test_retries_only_transient_failures_and_propagates_last_outcome(clock):
    responses = [503, None, 202, 400, 500, 429, 502, 504, None, None, None]
    post = with_retries(make_scripted_transport(responses), attempts=3)
    assert [post("url", "") for _ in range(4)] == [202, 400, 500, 504]
    with pytest.raises(TimeoutError):
        post("url", "")
    assert not responses


def test_exponential_backoff_is_capped_at_one_minute(clock):
    assert (
        with_retries(make_scripted_transport([503] * 8 + [200]), attempts=5_000)(
            "url", ""
        )
        == 200
    )
    max_delays = [1, 2, 4, 8, 16, 32, 60, 60]
    assert all(
        max_delay / 2 <= delay <= max_delay
        for delay, max_delay in zip(clock.pauses, max_delays, strict=True)
    )


def test_circuit_breaker_opens_after_consecutive_failures_until_probe_succeeds(clock):
    def send_requests(*urls):
        for url in urls:
            status = "unsent"
            with suppress(ConnectionError):
                status = post(url, "")
            yield status

    post = with_circuit_breaker(
        make_scripted_transport([503, 400, 503, 503, 200, 503, 202, 503, 202]),
        max_failures=2,
        rest_seconds=10,
    )
    assert list(send_requests(*"aaaaaba")) == [
        503,
        400,
        503,
        503,
        "unsent",
        200,
        "unsent",
    ]
    clock.sleep(10)
    assert list(send_requests(*"aa")) == [503, "unsent"]
    clock.sleep(10)
    assert list(send_requests(*"aaa")) == [202, 503, 202]


@pytest.mark.parametrize(
    ("attempts", "received"), [(1, ["clear"]), (2, ["clear", "clear", "load", "load"])]
)
def test_full_load_recovers_from_short_outage_only_with_retries(
    spark, tmp_path, monkeypatch, attempts, received
):
    endpoint = FakeEndpoint(tmp_path)
    seen_bodies = set()
    post = endpoint.transport()

    def fail_first_attempt(url, body):
        status = post(url, body)
        is_retry = body in seen_bodies
        seen_bodies.add(body)
        return status if is_retry else 503

    monkeypatch.setattr(cli, "http_transport", lambda: fail_first_attempt)
    path_args = [
        "--source",
        write_tables(tmp_path / "tables", ROWS),
        "--store",
        f"{tmp_path}/store",
    ]
    load_args = [
        "--initial-import",
        "--graph",
        "http://graph.test",
        "--attempts",
        str(attempts),
    ]
    assert cli.main(["run", *path_args, "--as-of", NOW.isoformat(), *load_args]) == 0
    assert endpoint.received() == received
    assert Outbox(spark, f"{tmp_path}/store/outbox").needs_import() == (attempts == 1)


def test_circuit_breaker_limits_requests_during_long_outage_without_data_loss(
    spark, tmp_path
):
    store = RecordStore(spark, f"{tmp_path}/store")
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    run_cycle(
        store,
        circulation(
            spark,
            copies=[(n, n, "east", "east", 0, 0, 0, None, None) for n in range(500)],
        ),
        NOW,
    )
    queue_requests(store, outbox, UPDATE_OPTIONS)
    timeout_endpoint = FakeEndpoint(tmp_path, {"": None})
    deliver(
        outbox,
        with_circuit_breaker(timeout_endpoint.transport(), max_failures=3),
        DeliveryLimits(connections=2),
    )
    assert (len(timeout_endpoint.received()), outbox.backlog().count()) == (6, 500)

    requeue_backlog(store.records(), outbox, UPDATE_OPTIONS)
    deliver(
        outbox, with_circuit_breaker(FakeEndpoint(tmp_path).transport(), max_failures=3)
    )
    assert (len(timeout_endpoint.received()), outbox.backlog().count()) == (506, 0)
