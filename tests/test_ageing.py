"""Test the loan expiry schedule against a brute-force recount, and the incremental cycles that use it."""

import random
from datetime import timedelta

import pytest

from shelfstats.cli import main
from shelfstats.functions.times import months_before
from shelfstats.jobs.refresh import run_incremental_cycle, age_checkouts, run_cycle
from shelfstats.operators.ageing import CycleSchedule, build_expiry_schedule
from shelfstats.operators.summary import title_summary
from shelfstats.schemas import COPY_CHANGES, ISSUES
from shelfstats.sources.schedule import ExpirySchedule
from shelfstats.sources.store import RecordStore
from tests.odd_tables import write_tables
from tests.small_library import LATER, NOW, ROWS, circulation
from tests.support import make_df, collect_sorted_rows, count_scanned_rows, utc

QUARTER = timedelta(minutes=15)
DAY = timedelta(days=1)
COMPARED_COLUMNS = "biblionumber", "cycle_time", "checkouts_1m", "checkouts_6m"


def tables(spark, dates_by_title):
    """Build synthetic loans and copies DataFrames, with one copy per title."""
    loans = [(title, date) for title, dates in dates_by_title.items() for date in dates]
    copies_df = make_df(
        spark,
        "itemnumber bigint, biblionumber bigint",
        [(title, title) for title in dates_by_title],
    )
    return (
        make_df(
            spark, ISSUES, [(issue_id, *loan) for issue_id, loan in enumerate(loans)]
        ),
        copies_df,
    )


def brute_force_expiry_schedule(dates_by_title, cycle_schedule, end):
    cycles = [
        cycle_schedule.start + i * cycle_schedule.pause
        for i in range(cycle_schedule.last_by(end))
    ]
    cutoffs = [(months_before(cycle, 1), months_before(cycle, 6)) for cycle in cycles]
    for title, dates in dates_by_title.items():
        counts = [
            tuple(sum(date > cutoff for date in dates) for cutoff in cycle_cutoffs)
            for cycle_cutoffs in cutoffs
        ]
        yield from (
            (title, cycles[n], *counts[n])
            for n in range(1, len(cycles))
            if counts[n] != counts[n - 1]
        )


@pytest.mark.parametrize(
    ("start", "pause"),
    [
        ("2019-10-31 12:00", timedelta(hours=3)),
        ("2020-03-30 17:00", timedelta(minutes=317)),
        ("2019-12-01", 9 * DAY),
    ],
)
def test_expiry_schedule_matches_brute_force(large_scale, start, pause):
    rng = random.Random(0)
    cycle_schedule = CycleSchedule(utc(start), pause)
    month_starts = [months_before(utc("2020-10-01"), months) for months in range(20)]
    hour_offsets = [0, 3, 7.5, 24, 24.000001, 30, 48, 60, 72, 300]
    timestamps = [
        month_start - timedelta(hours=offset)
        for month_start in month_starts
        for offset in hour_offsets
    ]
    dates = {title: rng.choices(timestamps, k=9) for title in range(30)}
    actual = collect_sorted_rows(
        build_expiry_schedule(*tables(large_scale, dates), cycle_schedule),
        *COMPARED_COLUMNS,
    )
    assert actual == list(
        brute_force_expiry_schedule(dates, cycle_schedule, utc("2021-05-01"))
    )


def test_loan_reenters_window_when_cutoff_moves_backward(spark):
    loans_df, copies_df = tables(spark, {1: [utc("2016-11-30 10:00"), None]})
    assert collect_sorted_rows(
        build_expiry_schedule(
            loans_df.union(loans_df), copies_df, CycleSchedule(NOW, QUARTER)
        ),
        *COMPARED_COLUMNS,
    ) == [
        (1, utc("2017-05-30 10:00"), 0, 0),
        (1, utc("2017-05-31 00:00"), 0, 1),
        (1, utc("2017-05-31 10:00"), 0, 0),
    ]


def test_due_rows_are_read_without_full_scan(large_scale, tmp_path):
    schedule = ExpirySchedule(large_scale, str(tmp_path))
    assert schedule.due(NOW, LATER).isEmpty()
    dates = {n: [utc("2016-12-01") + n * QUARTER] for n in range(1_000)}
    schedule.plan(*tables(large_scale, dates), CycleSchedule(NOW, QUARTER))
    due_df = schedule.due(utc("2017-06-01 00:15"), utc("2017-06-01 00:59"))
    assert (
        collect_sorted_rows(due_df, "biblionumber") == [(2,), (3,)]
        and count_scanned_rows(due_df) < 300
    )


def test_incremental_cycles_match_full_refresh(spark, tmp_path):
    def make_copy(itemnumber, title):
        return itemnumber, title, "west", "west", 0, 0, 0, None, None

    store = RecordStore(spark, str(tmp_path))
    source = circulation(spark)
    copies = {row[0]: row for row in ROWS["copies"]}
    run_cycle(store, source, NOW)
    for days, itemnumber, title in [(1, 104, 2), (25, 402, 8), (120, None, None)]:
        until = NOW + days * DAY
        changes_df = itemnumber and make_df(
            spark,
            COPY_CHANGES,
            [(days, until, "update", *make_copy(itemnumber, title))],
        )
        run_incremental_cycle(store, source, until + QUARTER / 2, changes_df)
        copies |= {itemnumber: make_copy(itemnumber, title)} if itemnumber else {}
        expected_df = title_summary(
            circulation(spark, copies=list(copies.values())), until
        )
        assert store.cycle_time() == until and collect_sorted_rows(
            store.records().drop("updated")
        ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        store.feed(), "biblionumber", "updated", "checkouts_6m"
    ) == [(2, until, 2), (8, until, 0)]

    run_cycle(store, source, until + DAY)
    assert not store.expire(keep=1).left and not list(tmp_path.glob("schedules/*"))
    with pytest.raises(ValueError, match="no schedule"):
        age_checkouts(store, until + 2 * DAY)


def test_scheduled_ageing_is_idempotent_and_does_not_read_source(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", ROWS)
    store = RecordStore(spark, f"{tmp_path}/store")
    run_cycle(store, circulation(spark), NOW)
    assert (
        main(
            [
                "advance",
                "--store",
                store.path,
                "--tables",
                folder,
                "--until",
                NOW.isoformat(),
            ]
        )
        == 0
    )
    for file in tmp_path.glob("tables/*.parquet"):
        file.write_bytes(b"spoiled")
    assert age_checkouts(store, LATER) == {
        "n_new": 0,
        "n_updated": 1,
        "n_deleted": 0,
        "n_unchanged": 4,
        "n_total": 5,
    }
    assert age_checkouts(store, LATER) is None


def test_cycle_schedule_rejects_zero_interval():
    with pytest.raises(ValueError, match="pause"):
        CycleSchedule(NOW, timedelta(0))
