"""Queue and send the requests derived from committed cycles, with at-least-once delivery.

Requests set absolute values, so retrying a lost task is idempotent. Keep ``spark.speculation`` disabled,
since a slow duplicate task attempt could resend a request after a newer one.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from shelfstats import files
from shelfstats.operators.deliveries import find_undelivered_titles
from shelfstats.operators.lanes import with_lane
from shelfstats.operators.outbound import (
    PublishOptions,
    build_delete_requests,
    build_notify_requests,
    route_changes,
)
from shelfstats.schemas import CLEAR, DELETE, LOAD, NOTIFY
from shelfstats.session import run_concurrently
from shelfstats.sources.outbox import OutboxEntry, Outbox
from shelfstats.sources.store import RecordStore
from shelfstats.sources.transport import Transport, encode_requests, send
from shelfstats.workspace import (
    materialize,
    temporary_folder,
    temporary_steps,
    temporary_table,
)

# Waves (groups of requests) keyed by request kind and lane, in send order. Non-load requests use lane 0.
Waves = dict[tuple[str, int], Iterator[DataFrame]]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryLimits:
    """Concurrency and wave size limits. Responses are logged after each wave, so a restart resends at most one.

    Each load lane uses one connection, because a publication with two ids must end up with the values of the
    later one. If ``audit_graph_links`` finds no such publication, ``load_connections`` can be raised.
    """

    connections: int = 8
    requests_per_wave: int = 1_000_000
    load_connections: int = 1
    loads_per_wave: int = 100


DEFAULT_DELIVERY_LIMITS = DeliveryLimits()


def queue_import(
    store: RecordStore, outbox: Outbox, options: PublishOptions, links: DataFrame | None
) -> DataFrame:
    """Queue the full graph load and return its records, with ``group_id`` and ``lane`` if it uses multiple lanes."""
    latest = store.latest()
    feed = store.feed(latest)
    records = store.records(latest)
    if options.lanes > 1:
        if links is None:
            raise ValueError(
                "An import in lanes needs the graph, to see which titles share a publication"
            )
        records = materialize(with_lane(links, records, options.lanes))
    unqueued_changes = (
        feed if latest.number > (outbox.queued_up_to() or 0) else feed.limit(0)
    )
    outbox.put(
        route_changes(unqueued_changes, records, replace(options, initial_import=True)),
        latest,
        is_import=True,
    )
    return records


def queue_requests(
    store: RecordStore,
    outbox: Outbox,
    options: PublishOptions,
    links: DataFrame | None = None,
) -> None:
    """Queue one outbox entry for each committed cycle that has not been queued yet.

    Requests are derived from the store's change feed, so none is sent before its cycle commits. An initial import is
    queued even without a new cycle, unless one is pending or fully delivered. It loads the latest records, so it
    supersedes all earlier cycles. A multi-lane import requires the graph's ``links``.
    """
    if options.initial_import and store.latest().number and outbox.needs_import():
        with temporary_steps():
            queue_import(store, outbox, options, links)
        return
    incremental_options = replace(options, initial_import=False)
    for commit in store.commits_after(outbox.queued_up_to() or 0):
        outbox.put(
            route_changes(
                store.feed(commit), store.records(commit), incremental_options
            ),
            commit,
        )


def _requeue_titles(
    due: DataFrame, outbox: Outbox, options: PublishOptions
) -> DataFrame:
    kind = col("request_kind")
    due = materialize(due.filter(kind.isin(*options.kinds)))
    notifications = build_notify_requests(due.filter(kind == NOTIFY), options)
    outbox.put(
        notifications.unionByName(
            build_delete_requests(due.filter(kind == DELETE), options)
        )
    )
    return due


def requeue_failures(
    attempts: DataFrame, records: DataFrame, outbox: Outbox, options: PublishOptions
) -> DataFrame:
    """Requeue and return the undelivered titles that have a configured target, using their current values."""
    return _requeue_titles(find_undelivered_titles(attempts, records), outbox, options)


def requeue_backlog(
    records: DataFrame, outbox: Outbox, options: PublishOptions
) -> DataFrame:
    """Requeue and return the titles in the backlog, using their current values and the current targets."""
    backlog = outbox.backlog().select(
        col("first_id").alias("biblionumber"), "n_failures", "failing_since"
    )
    backlog_records = backlog.join(
        records.withColumn("request_kind", lit(NOTIFY)), "biblionumber", "left"
    )
    return _requeue_titles(
        backlog_records.fillna(DELETE, "request_kind"), outbox, options
    )


def deliver(
    outbox: Outbox, transport: Transport, pace: DeliveryLimits = DEFAULT_DELIVERY_LIMITS
) -> None:
    """Process each open outbox entry, attempting its requests and the backlog once, one request kind at a time.

    A failed notification or delete does not block other requests. A failed clear blocks all loads, and a failed load
    blocks the rest of its lane; either leaves the import incomplete.
    """
    for mailing in outbox.open_mailings():
        with _split_into_waves(outbox.take_up(mailing), pace) as waves:
            for wave in chain(waves.get((NOTIFY, 0), ()), waves.get((DELETE, 0), ())):
                responses = mailing.log.append(
                    send(wave.repartition(pace.connections, "first_id"), transport)
                )
                if n_failures := responses.filter(~col("delivered")).count():
                    log.warning(
                        "%d requests have failed and will wait; see %s",
                        n_failures,
                        mailing.log.path,
                    )
            imported = mailing.is_import and _send_import(
                mailing, waves, transport, pace
            )
        if mailing.is_import and not imported:
            log.error(
                "The import has failed, and will run again at the next start; see %s",
                mailing.log.path,
            )
        outbox.close(mailing, imported=imported)


def _send_import(
    mailing: OutboxEntry, waves: Waves, transport: Transport, pace: DeliveryLimits
) -> bool:
    """Send the clear, then all lanes concurrently. Return whether every request succeeded, including before a restart.

    Each lane runs its waves as separate Spark jobs, so a slow lane blocks no others. Only log appends are serialized.
    """
    failed = mailing.log.read().filter(~col("delivered"))
    request_lanes = mailing.requests.select("request_kind", "first_id", "lane")
    failed_lanes = failed.join(
        request_lanes, ["request_kind", "first_id"], "left"
    ).select("request_kind", zeroifnull("lane"))
    blocked_lanes = set(
        failed_lanes.filter(col("request_kind").isin(CLEAR, LOAD)).distinct().collect()
    )
    log_lock = Lock()
    load_lanes = [(kind, lane) for kind, lane in waves if kind == LOAD]

    def log_responses(responses: DataFrame) -> DataFrame:
        # Writing the responses triggers the requests, so concurrent lanes must materialize them before taking the lock.
        if len(load_lanes) <= 1:
            return mailing.log.append(responses)
        with temporary_table(responses) as materialized, log_lock:
            return mailing.log.append(materialized)

    def send_lane(lane_key: tuple[str, int]) -> bool:
        if lane_key in blocked_lanes:
            return False
        for wave in waves.get(lane_key, ()):
            n_tasks = pace.load_connections
            partitioned = (
                wave.repartition(n_tasks, "request_no")
                if n_tasks > 1
                else wave.coalesce(n_tasks)
            )
            responses = log_responses(
                send(
                    partitioned.sortWithinPartitions("request_no"),
                    transport,
                    stop_on_failure=True,
                )
            )
            if not responses.filter(~col("delivered")).isEmpty():
                return False
        return True

    load_jobs = [partial(send_lane, lane_key) for lane_key in load_lanes]
    return (
        send_lane((CLEAR, 0))
        and all(run_concurrently(mailing.log.spark, *load_jobs))
        and not blocked_lanes
    )


@contextmanager
def _split_into_waves(unsent: DataFrame, pace: DeliveryLimits) -> Iterator[Waves]:
    """Yield the requests split into waves. Each wave is written to its own partition and scans only that folder.

    Notifications and deletes are bucketed by hash, and a lane's batches by consecutive range. All forms are encoded
    here in parallel, because a lane sends its waves sequentially from a single task.
    """
    spark = unsent.sparkSession
    counts = dict(unsent.groupBy("request_kind").count().collect())
    wave_no = floor((coalesce("batch_no", "request_no") - 1) / pace.loads_per_wave)
    for kind, count in counts.items():
        log.info("There are %d %s requests to send", count, kind)
        if kind in (NOTIFY, DELETE):
            hash_bucket = pmod(
                xxhash64("first_id"), lit(math.ceil(count / pace.requests_per_wave))
            )
            wave_no = when(col("request_kind") == kind, hash_bucket).otherwise(wave_no)
    wave_key = format_string("%s-%d-%012d", "request_kind", zeroifnull("lane"), wave_no)
    encoded = encode_requests(unsent)

    with temporary_folder(spark, "waves") as path:
        if counts:
            encoded.withColumn("wave", wave_key).hint(
                "rebalance", "wave"
            ).write.partitionBy("wave").parquet(path)
        folders_by_lane = defaultdict(list)
        for name in sorted(
            name for name in files.list_names(spark, path) if name.startswith("wave=")
        ):
            kind, lane, _ = name.removeprefix("wave=").split("-")
            folders_by_lane[kind, int(lane)].append(f"{path}/{name}")
        yield {
            lane_key: (
                spark.read.schema(encoded.schema).parquet(folder) for folder in folders
            )
            for lane_key, folders in folders_by_lane.items()
        }
