"""The service loop: extract, refresh, publish and sleep."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from shelfstats.jobs.followers import history_table, sync_graph, update_history
from shelfstats.jobs.publishing import (
    DEFAULT_DELIVERY_LIMITS,
    DeliveryLimits,
    deliver,
    queue_requests,
)
from shelfstats.jobs.refresh import DEFAULT_PAUSE, NO_LIMITS, ChangeLimits, run_cycle
from shelfstats.operators.outbound import PublishOptions
from shelfstats.schemas import Circulation
from shelfstats.sources.database import Database
from shelfstats.sources.extracts import land_extract
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.retention import Freed
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import SourceError, TableFolder
from shelfstats.sources.transport import Transport
from shelfstats.workspace import temporary_folder

Source = Callable[[datetime], AbstractContextManager[Circulation]]

log = logging.getLogger(__name__)


def folder_source(tables: TableFolder) -> Source:
    """Return a source that reads a folder of Parquet tables in place after validating their schemas."""
    return lambda _: nullcontext(tables.circulation())


def database_source(database: Database, *, verify: bool = False) -> Source:
    """Return a source that lands a database extract for each cycle and deletes it afterwards.

    A live database can change during the read; the next cycle picks up those changes. ``verify`` reads everything twice
    and fails on any mismatch, so it is only suitable for a snapshot or a paused replica.
    """

    @contextmanager
    def extract(as_of: datetime) -> Iterator[Circulation]:
        spark = database.spark
        with temporary_folder(spark, "extract") as path:
            yield land_extract(
                spark, database.read, path, as_of, verify=verify
            ).circulation(spark)

    return extract


@dataclass
class Subscribers:
    """A store's downstream consumers: the outbox endpoints, and optionally a graph and a history table."""

    outbox: Outbox
    options: PublishOptions
    transport: Transport
    pace: DeliveryLimits = DEFAULT_DELIVERY_LIMITS
    graph: GraphStore | None = None
    history_path: str | None = None

    def catch_up(self, store: RecordStore) -> None:
        """Publish all pending commits, including any left by an interrupted run.

        An import is attempted only once per startup, because it suppresses its cycle's notifications.
        """
        links = self.graph.links() if self.graph and self.options.lanes > 1 else None
        queue_requests(store, self.outbox, self.options, links)
        self.options = replace(self.options, initial_import=False)
        deliver(self.outbox, self.transport, self.pace)
        if self.graph:
            sync_graph(store, self.graph)
        if self.history_path:
            update_history(store, self.history_path)

    def expire(self, store: RecordStore, keep: int) -> Freed:
        """Expire all but the last ``keep`` commits of the store and each subscriber, retaining unpublished changes."""
        freed = self.outbox.expire(keep)
        consumer_offsets = [self.outbox.queued_up_to()]
        if self.graph:
            freed += self.graph.expire(keep)
            consumer_offsets.append(self.graph.applied())
        if self.history_path:
            history = history_table(store.spark, self.history_path)
            freed += history.expire(keep)
            consumer_offsets.append(history.latest().mark)
        freed += store.expire(
            keep, needed_from=min(offset or 0 for offset in consumer_offsets) + 1
        )
        log.info(
            "Freed %d files of %d bytes, and left %d paths",
            freed.n_files,
            freed.n_bytes,
            len(freed.left),
        )
        return freed


@dataclass(frozen=True)
class Service:
    """Keeps a store and its subscribers up to date, retaining only the last ``keep`` commits of each if set.

    ``source`` takes a cycle time and provides the circulation tables for the duration of that cycle.
    """

    source: Source
    store: RecordStore
    subscribers: Subscribers
    keep: int | None = None
    limits: ChangeLimits = NO_LIMITS

    def run_once(self, as_of: datetime) -> None:
        """Run and commit one cycle, then publish it."""
        with self.source(as_of) as tables:
            run_cycle(self.store, tables, as_of, self.limits)
        self.subscribers.catch_up(self.store)
        if self.keep:
            self.subscribers.expire(self.store, self.keep)

    def run_cycles(
        self,
        cycle_times: Iterable[datetime],
        recoverable_error: type[Exception] = SourceError,
    ) -> None:
        """Run a cycle for each time. On ``recoverable_error``, log the failure and continue with the next cycle."""
        for as_of in cycle_times:
            try:
                self.run_once(as_of)
            except recoverable_error as exc:
                is_unexpected = not isinstance(exc, SourceError)
                log.error(
                    "Giving up the cycle of %s: %s", as_of, exc, exc_info=is_unexpected
                )

    def run_forever(self, interval: timedelta = DEFAULT_PAUSE) -> None:
        """Run cycles indefinitely, sleeping for ``interval`` between them and continuing after failures."""

        def generate_cycle_times() -> Iterator[datetime]:
            while True:
                yield datetime.now(UTC)
                time.sleep(interval.total_seconds())

        self.run_cycles(generate_cycle_times(), Exception)
