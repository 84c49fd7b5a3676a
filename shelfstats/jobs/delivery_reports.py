"""Delivery status reports built from saved outbox entries and their logs. Running a report sends no requests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfstats.frames import union_all
from shelfstats.operators.ordering import get_latest_per_group, with_row_number
from shelfstats.schemas import REQUEST_KINDS
from shelfstats.sources.outbox import OutboxEntry, Outbox, filter_single_title_requests
from shelfstats.workspace import materialize


def _union_mailings(
    outbox: Outbox, get_df: Callable[[OutboxEntry], DataFrame]
) -> DataFrame:
    def metadata_cols(entry: OutboxEntry) -> dict[str, Column]:
        return {
            "mailing": lit(entry.number),
            "cycle_time": lit(entry.cycle_time).cast("timestamp"),
        }

    return union_all(
        get_df(entry).withColumns(metadata_cols(entry))
        for entry in outbox.mailings() or [outbox.mailing()]
    )


def title_deliveries(outbox: Outbox) -> DataFrame:
    """Return each title's latest notification or delete, with ``queued_at`` and, if delivered, ``delivered_at``.

    Both are cycle times. ``n_tries`` counts the outbox entries in which any request for the title was sent.
    """
    requests = _union_mailings(
        outbox, lambda entry: filter_single_title_requests(entry.requests)
    )
    responses = _union_mailings(
        outbox, lambda entry: filter_single_title_requests(entry.log.read())
    )
    success = when(col("delivered"), struct("mailing", "cycle_time"))
    attempt_stats = responses.groupBy("first_id").agg(
        count("*").alias("n_tries"), F.max(success).alias("success")
    )
    delivered_at = when(
        col("success.mailing") >= col("mailing"), col("success.cycle_time")
    )
    return (
        get_latest_per_group(requests, ["first_id"], ["mailing"])
        .join(attempt_stats, "first_id", "left")
        .withColumns({"delivered_at": delivered_at, "n_tries": zeroifnull("n_tries")})
        .withColumnsRenamed({"first_id": "biblionumber", "cycle_time": "queued_at"})
        .drop("success")
    )


def request_outcomes(outbox: Outbox) -> DataFrame:
    """Return every queued request with its ``cycle_time``, ``request_no`` (by kind and title) and first ``outcome``.

    The outcome is ``delivered``, ``refused``, or ``withheld`` if the request was not sent.
    """
    join_key = struct("mailing", "request_kind", "first_id").alias("identity")
    # Without their bodies, the responses are often small enough to broadcast, which avoids shuffling the requests.
    responses = materialize(
        _union_mailings(outbox, lambda entry: entry.log.read()).select(
            join_key, "delivered"
        )
    )
    requests = _union_mailings(outbox, lambda entry: entry.requests).drop("request_no")
    sort_keys = [
        array_position(lit(list(REQUEST_KINDS)), col("request_kind")),
        "first_id",
    ]
    outcome = (
        when(col("delivered"), "delivered")
        .when(~col("delivered"), "refused")
        .otherwise("withheld")
    )
    numbered_requests = with_row_number(requests, ["mailing"], sort_keys, "request_no")
    joined = numbered_requests.select("*", join_key).join(responses, "identity", "left")
    return joined.withColumn("outcome", outcome).drop("identity", "delivered")
