"""Send form-encoded HTTP POST requests from the executors.

A *transport* is any picklable function that takes a URL and a form body and returns the HTTP status, or
raises if there was no response.
"""

import random
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfstats.functions.text import form_body
from shelfstats.schemas import REPLIES

Transport = Callable[[str, str], int]

_HEADERS = {"Content-Type": "application/x-www-form-urlencoded"}
# Status codes indicating that an endpoint or its gateway is temporarily unavailable.
_RETRYABLE_STATUS_CODES = {408, 429, 502, 503, 504}
_MAX_BACKOFF_SECONDS = 60


def http_transport(timeout_seconds: float = 60) -> Transport:
    """Create an HTTP(S) transport. Each task reuses its connection across requests."""
    idle_connections: dict[str, HTTPConnection] = {}

    def execute_request(connection: HTTPConnection, url: str, body: str) -> int:
        url_parts = urlsplit(url)
        try:
            connection.request(
                "POST",
                urlunsplit(("", "", url_parts.path or "/", url_parts.query, "")),
                body,
                _HEADERS,
            )
            response = connection.getresponse()
            response.read()
        except Exception:
            connection.close()
            raise
        idle_connections[url] = connection
        return response.status

    def post(url: str, body: str) -> int:
        if url in idle_connections:
            # The endpoint may have closed the connection while it was idle.
            with suppress(ConnectionError):
                return execute_request(idle_connections.pop(url), url, body)
        url_parts = urlsplit(url)
        connection_cls = (
            HTTPSConnection if url_parts.scheme == "https" else HTTPConnection
        )
        return execute_request(
            connection_cls(url_parts.netloc, timeout=timeout_seconds), url, body
        )

    return post


def with_retries(
    transport: Transport, attempts: int, initial_backoff_seconds: float = 1
) -> Transport:
    """Wrap a transport to try each request up to ``attempts`` times on connection errors or retryable statuses.

    Each partition of a full load stops at its first failure, so large loads rarely finish without retries. A request is
    retried before the next is sent, preserving order. Backoff is exponential, with jitter to spread out retries across tasks.
    """

    def post(url: str, body: str) -> int:
        backoff_seconds = initial_backoff_seconds
        for _ in range(attempts - 1):
            with suppress(OSError, HTTPException):
                if (status := transport(url, body)) not in _RETRYABLE_STATUS_CODES:
                    return status
            time.sleep(random.uniform(backoff_seconds / 2, backoff_seconds))
            backoff_seconds = min(2 * backoff_seconds, _MAX_BACKOFF_SECONDS)
        return transport(url, body)

    return post


def with_circuit_breaker(
    transport: Transport, max_failures: int, rest_seconds: float = 300
) -> Transport:
    """Add a per-task circuit breaker that opens when an endpoint is unreachable or unavailable ``max_failures`` times in a row.

    Without it, an outage costs one timeout per request and delays later cycles. The circuit stays open for ``rest_seconds``,
    during which requests fail fast and go to the backlog like other failures. The next request then probes for recovery.
    """
    failures_by_url: dict[str, tuple[int, float]] = {}

    def post(url: str, body: str) -> int:
        n_failures, last_failure_time = failures_by_url.get(url, (0, 0.0))
        if (
            n_failures >= max_failures
            and time.monotonic() - last_failure_time < rest_seconds
        ):
            raise ConnectionError(
                f"Not sent, since the last {n_failures} requests to this endpoint have failed"
            )
        is_available = False
        try:
            is_available = (
                status := transport(url, body)
            ) not in _RETRYABLE_STATUS_CODES
            return status
        finally:
            failures_by_url[url] = (
                0 if is_available else n_failures + 1
            ), time.monotonic()

    return post


def encode_requests(requests: DataFrame) -> DataFrame:
    """Replace the ``form`` column with a URL-encoded ``form_body``. Already encoded requests are returned unchanged."""
    if "form" not in requests.columns:
        return requests
    return requests.withColumn("form_body", form_body("form")).drop("form")


def send(
    requests: DataFrame, transport: Transport, *, stop_on_failure: bool = False
) -> DataFrame:
    """Send the requests and return their responses. Each partition uses one connection and is sent in row order.

    Every action on the result resends the requests, so write it once and read it back. With
    ``stop_on_failure``, a partition stops at its first failure and its remaining requests get no response rows.
    """
    response_schema = to_arrow_schema(REPLIES)
    outcome_schema = pa.schema(
        map(response_schema.field, ("sent_at", "http_status", "delivered", "error"))
    )

    def send_request(request: dict) -> dict:
        response = {
            "sent_at": time.time_ns() // 1_000,
            "http_status": None,
            "error": None,
        }
        try:
            response["http_status"] = transport(request["url"], request["form_body"])
        except Exception as exc:
            response["error"] = repr(exc)
        return {
            **response,
            "delivered": response["http_status"] == request["ok_status"],
        }

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stopped = False
        for batch in batches:
            responses = []
            for request in batch.to_pylist():
                if not stopped:
                    responses.append(send_request(request))
                    stopped = stop_on_failure and not responses[-1]["delivered"]
            sent_requests = batch.slice(0, len(responses)).select(
                ["request_kind", "first_id", "form_body"]
            )
            outcomes = pa.RecordBatch.from_pylist(responses, outcome_schema)
            yield pa.record_batch(
                [*sent_requests.columns, *outcomes.columns], schema=response_schema
            )

    encoded_requests = encode_requests(requests).select(
        "request_kind", "first_id", "url", "ok_status", "form_body"
    )
    return encoded_requests.mapInArrow(send_partition, REPLIES)
