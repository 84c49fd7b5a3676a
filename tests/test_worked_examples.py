"""Report tests on small synthetic tables with hand-computed results. Comments flag ties and boundary cases."""

from datetime import date, timedelta

import pytest

from shelfstats.plans.registry import QUERIES
from tests.odd_tables import write_tables
from tests.small_library import EARLIER, NOW, ROWS, STORED_RECORDS
from tests.support import collect_sorted_rows, utc

DUE_DATE = date(2017, 4, 10)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, settings=None, **tables):
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(tmp_path, tables), **(settings or {}))
        )

    return run_query


def copy(copy_id, title_id, branch="east", *, at=None, lost=0, damaged=0, due=None):
    return copy_id, title_id, branch, at or branch, lost, damaged, 0, due, None


def day(day_of_month):
    return utc(f"2017-03-{day_of_month:02d}")


def at_minute(minutes):
    return NOW + timedelta(minutes=minutes)


def record(title_id, availability, branches=None, counts=(9, 0, 0)):
    return title_id, EARLIER, *counts, branches, availability


def make_loans(**counts_by_copy):
    """Build loan rows from per-copy counts.

    For example, ``c10=(1, 5)`` gives copy 10 one loan in the last month and five in the preceding five months.
    """
    loans = [
        (int(name[1:]), issued_at)
        for name, (recent_count, earlier_count) in counts_by_copy.items()
        for issued_at in [day(20)] * recent_count + [utc("2017-01-10")] * earlier_count
    ]
    return [(loan_id, *loan, None) for loan_id, loan in enumerate(loans)]


def test_compute_peak_concurrent_loans(run):
    past_loans = [
        (1, 10, day(1), day(3)),
        (2, 11, day(3), day(4)),  # starts exactly when loan 1 ends
        (2, 11, day(3), day(7)),  # duplicate ID: the latest return date is used
        (3, 10, day(5), day(6)),
        (4, 10, day(5), None),  # no return date, but not a current loan
        (5, 10, day(5), day(5)),  # zero duration
        (7, 10, day(20), day(21)),  # reaches the peak a second time
    ]
    copies = [copy(10, 1), copy(11, 1), copy(12, 1, lost=1), copy(20, 2)]
    assert run(
        "peak_loans", copies=copies, old_issues=past_loans, issues=[(6, 11, day(9))]
    ) == [(1, 3, 5, 2, day(5))]


def test_find_shelf_gaps(run):
    changes = [
        (
            1,
            at_minute(1),
            "update",
            *copy(10, 1, due=DUE_DATE),
        ),  # checked out just as copy 11 is returned
        (2, at_minute(1), "update", *copy(11, 1)),
        (
            3,
            at_minute(2),
            "update",
            *copy(11, 2),
        ),  # reassigned to a title that initially had no copies
        (
            5,
            at_minute(3),
            "update",
            *copy(10, 1),
        ),  # timestamp tie: the higher ID takes precedence
        (4, at_minute(3), "delete", *copy(10, 1)),
        (6, at_minute(4), "delete", *copy(11, 2)),
    ]
    gaps = run(
        "shelf_gaps",
        copies=[copy(10, 1), copy(11, 1, due=DUE_DATE)],
        copy_changes=changes + changes[:2],
    )
    assert gaps == [(1, at_minute(2), at_minute(3)), (2, at_minute(4), None)]


def test_rebalance_copies(run):
    on_loan = [
        copy(20, 1, "west", due=DUE_DATE),
        copy(21, 1, "North", due=DUE_DATE),
        copy(22, 1, "zoo", due=DUE_DATE),
    ]
    copies = [copy(10, 1), copy(11, 1), copy(12, 1), copy(13, 1, "quay"), *on_loan]
    loans = make_loans(
        c20=(1, 5), c21=(1, 0), c22=(2, 0), c13=(9, 0)
    )  # tie: "North" sorts before "west"
    moves = run(
        "rebalance_copies", biblioitems=[(1, None)], copies=copies, old_issues=loans
    )
    assert moves == [(11, 1, "east", "zoo", 2), (12, 1, "east", "North", 1)]


def test_find_delivery_outages(run):
    responses = [
        (1, 7, 500),
        (2, 7, None),
        (2, 8, 200),
        (2, 9, 202),
        (3, 7, 500),
        (4, 7, 500),
    ]  # last two: no outage
    log = [
        (n, day(sent), "notify", title_id, 1, "", "", status)
        for n, (sent, title_id, status) in enumerate(responses)
    ]
    log += [
        (10 + n, day(2 + 9 * n), "delete", 5, None, None, None, 202) for n in range(3)
    ]
    assert run("delivery_outages", delivery_log=log + log[4:6]) == [
        ("delete", 10, day(2), day(20), None, 3, 1),
        ("notify", 0, day(1), day(2), day(2), 3, 2),
    ]


def test_rank_by_popularity(run):
    copies = [copy(n, n) for n in range(1, 6)]
    loans = make_loans(c1=(0, 2), c2=(1, 1), c3=(1, 1), c4=(0, 4))
    assert run("popularity_ranks", copies=copies, old_issues=loans) == [
        (1, 0, 2, 2, 4, 1.0),
        (2, 1, 2, 2, 2, 0.6),
        (3, 1, 2, 2, 3, 0.8),
        (4, 0, 4, 1, 1, 0.4),
        (5, 0, 0, 5, 5, 1.0),
    ]


def test_backfill_popularity(run):
    past_loans = [
        (
            1,
            10,
            utc("2017-02-28 12:00"),
            None,
        ),  # exactly at February's period end, also March's one-month cutoff
        (
            2,
            20,
            utc("2015-10-30 12:00:01"),
            None,
        ),  # just inside the six-month window ending in April
        (3, 20, utc("2015-10-30 12:00"), None),
        (
            4,
            20,
            utc("2016-06-01"),
            None,
        ),  # duplicate ID: the later date is used, which is after the last period end
        (4, 20, utc("2017-04-01"), None),
    ]
    assert run(
        "popularity_backfill", copies=[copy(10, 1), copy(20, 2)], old_issues=past_loans
    ) == [
        (1, utc("2017-02-28 12:00"), 1, 1),
        (1, NOW, 0, 1),
        (2, utc("2016-04-30 12:00"), 0, 1),
    ]


def test_find_trending_titles(run):
    loans = make_loans(
        c1=(1, 0), c2=(3, 5), c3=(1, 0), c4=(0, 3), c5=(2, 0)
    )  # three titles tie with a lift of 2
    trending = run(
        "trending_titles",
        copies=[copy(n, n) for n in range(1, 6)],
        old_issues=loans + loans[:2],
    )
    assert trending == [
        (1, 5, 2, 0, 3.0),
        (2, 2, 3, 5, 2.0),
        (3, 1, 1, 0, 2.0),
        (4, 3, 1, 0, 2.0),
    ]


def test_branch_cover(run):
    availability = [
        ["a", "b"],
        ["a", "b"],
        ["b"],
        ["c", "c", "c", "c"],
        ["C"],
        None,
    ]  # "a" adds no titles after "b"
    cover = run(
        "branch_cover",
        stored_records=[
            record(title_id, codes) for title_id, codes in enumerate(availability)
        ],
    )
    assert cover == [(1, "b", 3, 3), (2, "C", 1, 4), (3, "c", 1, 5)]


def test_count_stale_lookups(run):
    paths = [
        "/record/1",
        "/record/+02",
        "/record/3",
        "/record/5",
        "/record/9",
        "/record/77",
        "/record/x",
        "/other",
    ]
    requests = [
        (n, utc("2017-03-30 23:59:59"), "GET", path) for n, path in enumerate(paths)
    ]
    requests += [requests[0], (20, day(31), "GET", "/record/9")]
    assert run(
        "stale_lookups", **ROWS, stored_records=STORED_RECORDS, lookup_requests=requests
    ) == [
        (date(2017, 3, 30), 6, 1, 1, 2, 1),
        (date(2017, 3, 31), 1, 0, 1, 0, 1),
    ]


def test_source_audit(run):
    transfers = [(102, day(1), day(2)), (102, day(2), day(2)), (999, None, None)]
    issues = [(1, 104, None), (1, 104, None), (1, None, day(1))]
    audit_results = run(
        "source_audit", **ROWS | {"branchtransfers": transfers, "issues": issues}
    )
    assert len(audit_results) == 17
    assert [row for row in audit_results if row[-1]] == [
        ("biblioitems", "no_copies", 6, 1),
        ("biblioitems", "repeated_key", 6, 1),
        ("branchtransfers", "arrived_before_sent", 3, 1),
        ("branchtransfers", "unknown_copy", 3, 1),
        ("copies", "null_branch", 16, 1),
        ("copies", "null_flag", 16, 1),
        ("copies", "unknown_title", 16, 1),
        ("issues", "null_copy", 3, 1),
        ("issues", "null_date", 3, 2),
        ("issues", "repeated_key", 3, 2),
        ("old_issues", "null_copy", 8, 1),
        ("old_issues", "unknown_copy", 8, 1),
    ]


def test_loan_conflicts(run):
    current_loans = [(1, None, None), (2, 10, day(1)), (4, 10, day(1))]
    past_loans = [
        (1, None, None, None),
        (2, 10, None, None),
        (3, 10, day(1), day(2)),
        (3, 10, day(1), day(3)),
    ]
    assert run("loan_conflicts", issues=current_loans, old_issues=past_loans) == [
        (1, 1, 1, 1, "in_both"),
        (2, 1, 1, 2, "conflict"),
        (3, 0, 2, 1, "repeated"),
    ]


def test_onloan_mismatches(run):
    copies = [
        copy(10, 1),
        copy(11, 1, lost=1),
        *(copy(copy_id, 1, due=DUE_DATE) for copy_id in (12, 13, 14)),
    ]
    current_loans = [
        (1, 10, None),
        (2, 11, day(1)),
        (3, 13, day(1)),
        (4, 13, day(1)),
        (5, 14, day(1)),
        (5, 14, day(2)),
    ]
    assert run(
        "onloan_mismatches",
        biblioitems=[(1, None)],
        copies=copies,
        issues=current_loans,
    ) == [
        (10, 1, None, 1, "unmarked", True),
        (11, 1, None, 1, "unmarked", False),
        (12, 1, DUE_DATE, 0, "stale_mark", True),
        (13, 1, DUE_DATE, 2, "lent_twice", False),
    ]


def test_stuck_transfers(run):
    copies = [
        copy(10, 1),
        copy(11, 1),
        copy(12, 1, "west"),
        copy(13, 1, "quay"),
        copy(14, 1, "park", lost=1),
    ]
    transfers = [
        (10, None, None),
        (10, None, None),
        (12, None, day(1)),
        (12, None, day(30)),
        (12, day(31), day(30)),
    ]
    transfers += [
        (13, None, utc("2017-03-17 12:00")),
        (14, None, day(1)),
        (99, None, day(1)),
    ]  # 13 is at the cutoff
    assert run(
        "stuck_transfers",
        biblioitems=[(1, None)],
        copies=copies,
        branchtransfers=transfers,
    ) == [
        (10, 1, "east", 1, None, False),
        (12, 1, "west", 2, day(1), True),
        (14, 1, "park", 1, day(1), False),
    ]


def test_store_audit(run):
    records = [
        record(
            1, ["z"], ["B", "a"], (2, 3, 3)
        ),  # valid, with every value at its boundary
        record(2, None, None, (0, 2, 1)),
        record(3, ["b", "a"], ["b", "a"]),
        record(4, ["a", "a"], None, (1, 0, 0)),
    ]
    assert run("store_audit", stored_records=records) == [
        (2, "month_above_half_year"),
        (2, "no_copies"),
        (3, "unsorted_list"),
        (4, "list_too_long"),
        (4, "repeated_code"),
    ]


def test_simulate_polling_intervals(run):
    changes = [
        (1, at_minute(1), "update", *copy(10, 1, due=DUE_DATE)),
        (
            2,
            at_minute(10),
            "update",
            *copy(10, 1),
        ),  # exactly on a poll; reverts change 1 within the 15-minute interval
        (3, at_minute(16), "update", *copy(20, 3)),  # removes title 2 and adds title 3
    ]
    tables = {
        "biblioitems": [(1, None)],
        "copies": [copy(10, 1), copy(20, 2)],
        "copy_changes": changes + changes[:1],
    }
    assert run("polling_tradeoff", {"pauses": [5, 15]}, **tables) == [
        (5, at_minute(5), 1, 240, 0, 1, 0),
        (5, at_minute(10), 1, 0, 0, 1, 0),
        (5, at_minute(20), 1, 240, 1, 0, 1),
        (15, at_minute(15), 2, 570, 0, 0, 0),
        (15, at_minute(30), 1, 840, 1, 0, 1),
    ]


def test_compute_notification_lag(run):
    attempts = [
        (0, 1, 500),
        (15, 1, 202),
        (15, 1, None),
        (40, 1, 202),
        (50, 1, 200),
        (60, 2, 202),
    ]
    log = [
        (n, at_minute(at), "notify", title_id, 1, "", "", status)
        for n, (at, title_id, status) in enumerate(attempts)
    ]
    # Expected lags: 15 min (after a failure), 0 (tied with a failure), 24 min, undelivered; two fall outside the log.
    current_loans = [
        (n, 10, at_minute(at)) for n, at in enumerate([0, 15, 16, 45, -1, 61])
    ]
    lags = run(
        "notification_lag",
        copies=[copy(10, 1)],
        issues=current_loans,
        delivery_log=log + log,
    )
    assert lags == [(date(2017, 3, 31), 4, 3, 2, 2, 900, 1_440)]


def test_compute_stock_utilisation(run):
    copies = [
        copy(10, 1),
        copy(11, 1),
        copy(12, 1, damaged=1),
        copy(20, 2),
        copy(30, 3),
    ]
    past_loans = [
        (1, 10, day(1), day(11)),
        (2, 11, day(12), day(14)),
        (3, 12, day(1), day(20)),
    ]
    transfers = [
        (10, day(13), day(9)),
        (11, None, None),
        (20, None, utc("2015-01-01")),
        (30, day(1), day(2)),
    ]
    # In the 182-day period, copy 10 is unavailable for 12 days and copy 11 for 2, with one day of overlap.
    assert run(
        "stock_utilisation",
        copies=copies,
        old_issues=past_loans,
        branchtransfers=transfers,
    ) == [
        (1, "east", 2, pytest.approx(7 / 182), pytest.approx(1 / 182)),
        (2, "east", 1, 1, 1),
        (3, "east", 1, 0, 0),
    ]


def test_build_hold_queues(run):
    copies = [
        copy(9, 1, due=DUE_DATE),
        copy(10, 1, due=date(2017, 1, 1)),
        copy(11, 1),
        copy(12, 1),
        copy(13, 1, at="west"),
    ]
    copies += [copy(20, 2, "west"), copy(21, 2), copy(22, 2)]
    holds = [
        (1, 12, 1),
        (2, None, 1),
        (3, None, 1),
        (4, None, 2),
        (5, None, 2),
        (6, None, 8),
        (7, None, None),
    ]
    assert run(
        "hold_queues", biblioitems=[(1, None), (2, None)], copies=copies, reserves=holds
    ) == [
        (2, 1, 1, 11, "east", None, "ready", True),
        (3, 1, 2, 10, "east", date(2017, 1, 1), "awaiting_return", False),
        (4, 2, 1, 20, "west", None, "ready", True),
        (5, 2, 2, 21, "east", None, "ready", False),
        (6, 8, 1, None, None, None, "no_copy", False),
    ]
