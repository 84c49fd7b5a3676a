"""Bringing the record store up to date, in full, or from a log of copy changes and a schedule of expiring loans."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfstats.functions.times import as_utc, from_micros, to_micros
from shelfstats.operators.ageing import WINDOWS, CycleSchedule
from shelfstats.operators.changes import build_change_feed, diff_snapshots
from shelfstats.operators.copy_log import (
    CHANGE_ORDER,
    apply_copy_changes,
    get_latest_changes,
    filter_by_titles,
    get_affected_titles,
)
from shelfstats.operators.loans import union_loan_tables
from shelfstats.operators.ordering import get_latest_per_group
from shelfstats.operators.summary import title_summary
from shelfstats.schemas import UPDATED, Circulation
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import SourceError
from shelfstats.sources.versioned import Version
from shelfstats.workspace import temporary_table

DEFAULT_PAUSE = timedelta(minutes=15)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeLimits:
    """The percentages of the stored records that one cycle may delete and update.

    A table that was read while it was being reloaded is well formed, and shows only in its effect: without copies
    every title is deleted, and without loans every popular one is updated.
    """

    deleted: float = 100
    updated: float = 100

    def check(self, counts: Mapping[str, int]) -> None:
        """Refuse a cycle with these counts if it goes beyond a limit."""
        n_stored = counts["n_updated"] + counts["n_deleted"] + counts["n_unchanged"]
        for verb, limit in (("delete", self.deleted), ("update", self.updated)):
            if 100 * (n_changed := counts[f"n_{verb}d"]) > limit * n_stored:
                raise SourceError(
                    f"The cycle would {verb} {n_changed} of {n_stored} records, over {limit:g}%"
                )


NO_LIMITS = ChangeLimits()


def log_store_stats(store: RecordStore) -> None:
    """Log the size and age of the store, as is done at start-up."""
    log.info(
        "%s holds %d records; last cycle: %s",
        store.path,
        store.size(),
        store.cycle_time(),
    )


def stage_cycle(
    store: RecordStore,
    onto: Version,
    source: Circulation,
    as_of: datetime,
    **notes: object,
) -> Version:
    """Summarise the source, compare it with a version of the store and write the changes, uncommitted."""
    diff = diff_snapshots(store.records(onto), title_summary(source, as_of))
    return store.stage(onto, build_change_feed(diff, as_of), as_of, **notes)


def run_cycle(
    store: RecordStore,
    source: Circulation,
    as_of: datetime,
    limits: ChangeLimits = NO_LIMITS,
    **notes: object,
) -> dict[str, int] | None:
    """Run and commit one whole cycle, and return how many records are new, updated, deleted and unchanged.

    A cycle that is not newer than the stored one is skipped and gives None, so a replay is harmless. One that
    fails or goes beyond the ``limits`` leaves the store as it was. The write counts its own rows, so that check takes
    no further job. ``notes`` are saved with the commit.
    """
    before = store.latest()
    if before.covers(to_micros(as_of)):
        log.info(
            "Skipping the cycle of %s: the store is already at %s",
            as_of,
            store.cycle_time(),
        )
        return None
    staged = stage_cycle(store, before, source, as_of, **notes)
    limits.check(store.staged_counts(staged))
    counts = store.commit(staged)
    log.info("Stored the cycle of %s: %s", as_of, counts)
    return counts


def refresh_changed_records(
    store: RecordStore, source: Circulation, copy_log: DataFrame
) -> dict[str, int]:
    """Update only the records that a log of copy changes touches, and return the same counts as a cycle.

    ``source`` is what the last whole cycle read. The changes since then are kept beside the store, so logs can
    follow each other in any order, and a call that was stopped can be repeated. The cycle time stays as it is,
    since moving it would age the loans of every title. If the store has a schedule, that is revised too.
    """
    before, as_of = store.latest(), store.cycle_time()
    if as_of is None:
        raise ValueError(f"The store at {store.path} needs a full cycle first")
    applied = store.copy_changes()
    with temporary_table(
        get_latest_per_group(copy_log, ["itemnumber"], CHANGE_ORDER)
    ) as arrived:
        rivals = arrived.unionByName(applied.read(among=arrived.select("itemnumber")))
        winners = get_latest_per_group(rivals, ["itemnumber"], CHANGE_ORDER).withColumn(
            "change_type", lit(UPDATED)
        )
        staged = applied.stage_merge(applied.latest(), winners)
        present = apply_copy_changes(
            source.copies, get_latest_changes(applied.read(staged))
        )
        with (
            temporary_table(get_affected_titles(source.copies, rivals)) as titles,
            temporary_table(
                filter_by_titles(present, titles, keys_like=source.copies)
            ) as copies,
        ):
            if (schedule := store.schedule()).timetable():
                schedule.revise(
                    titles, union_loan_tables(source.issues, source.old_issues), copies
                )
            touched = replace(
                source,
                copies=copies,
                biblioitems=filter_by_titles(source.biblioitems, titles),
            )
            diff = diff_snapshots(
                store.records(before, among=titles), title_summary(touched, as_of)
            )
            counts = store.commit(store.stage(before, build_change_feed(diff, as_of)))
    applied.commit(staged)
    return counts


def age_checkouts(store: RecordStore, until: datetime) -> dict[str, int] | None:
    """Move the store on to the last cycle of its schedule by ``until``, and return the same counts as a cycle.

    No loan is read, and only the records that are due. A time that the store has reached gives None.
    """
    before = store.latest()
    schedule = store.schedule()
    if not (timetable := schedule.timetable()):
        raise ValueError(
            f"The store at {store.path} has no schedule for its last whole cycle"
        )
    as_of = timetable.start + timetable.last_by(until) * timetable.pause
    if before.covers(to_micros(as_of)):
        return None
    with temporary_table(
        get_latest_per_group(
            schedule.due(store.cycle_time(), as_of), ["biblionumber"], ["cycle_no"]
        )
    ) as due:
        stored = store.records(before, among=due.select("biblionumber"))
        diff = diff_snapshots(stored, stored.drop(*WINDOWS).join(due, "biblionumber"))
        return store.commit(
            store.stage(
                before,
                build_change_feed(diff, as_of),
                as_of,
                extracted_at=store.extracted_at(),
            )
        )


def run_incremental_cycle(
    store: RecordStore,
    source: Circulation,
    until: datetime,
    copy_log: DataFrame | None = None,
    pause: timedelta = DEFAULT_PAUSE,
) -> None:
    """An incremental cycle: apply the copy changes up to a time, and let the loans age until then.

    ``source`` is what the last whole cycle read. The first call after that cycle plans the schedule, with one cycle per
    ``pause``. The records end up with the values that a whole cycle would give them, as long as no new loan is issued.
    """
    if store.extracted_at() is None:
        raise ValueError(f"The store at {store.path} needs a full cycle first")
    if copy_log is not None:
        refresh_changed_records(
            store, source, copy_log.filter(col("changed_at") <= lit(as_utc(until)))
        )
    if not (schedule := store.schedule()).timetable():
        copies = apply_copy_changes(
            source.copies, get_latest_changes(store.copy_changes().read())
        )
        timetable = CycleSchedule(from_micros(store.extracted_at()), pause)
        schedule.plan(
            union_loan_tables(source.issues, source.old_issues), copies, timetable
        )
    log.info("Aged the loans until %s: %s", until, age_checkouts(store, until))
