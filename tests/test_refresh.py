"""Tests for record store refresh cycles and the downstream tables that consume the change feed."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from shelfstats.jobs.followers import sync_graph, update_history
from shelfstats.jobs.refresh import refresh_changed_records, run_cycle, stage_cycle
from shelfstats.operators.summary import title_summary
from shelfstats.schemas import COPY_CHANGES, RECORDS, TRIPLES
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.store import RecordStore
from shelfstats.streaming.refresh import announcements
from tests.odd_tables import write_table
from tests.small_library import (
    EARLIER,
    GRAPH,
    LATER,
    NOW,
    ROWS,
    STORED_RECORDS,
    EXPECTED_SUMMARY,
    circulation,
    make_seeded_store,
)
from tests.support import make_df, collect_sorted_rows

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def store(spark, tmp_path):
    return make_seeded_store(spark, tmp_path)


def copies_without_title(title_id):
    return [copy for copy in ROWS["copies"] if copy[1] != title_id]


def test_cycle_commits_records_feed_and_timestamp_and_reports_counts(
    spark, store, caplog
):
    caplog.set_level("INFO", "shelfstats")
    expected_counts = {
        "n_new": 1,
        "n_updated": 2,
        "n_deleted": 1,
        "n_unchanged": 2,
        "n_total": 5,
    }
    assert run_cycle(store, circulation(spark), NOW) == expected_counts
    assert store.latest().notes == expected_counts
    assert "'n_updated': 2" in caplog.text
    assert collect_sorted_rows(store.records().drop("updated")) == EXPECTED_SUMMARY
    feed_rows = collect_sorted_rows(store.feed(), "biblionumber", "change_type")
    assert feed_rows == [(1, "updated"), (2, "updated"), (5, "new"), (9, "deleted")]
    assert collect_sorted_rows(store.stats()) == [(NOW, 5)]


def test_cycle_without_changes_only_advances_cycle_time(spark, store):
    run_cycle(store, circulation(spark), NOW)
    records_before = collect_sorted_rows(store.records())
    run_cycle(store, circulation(spark), NOW + ONE_MICROSECOND)
    assert collect_sorted_rows(store.records()) == records_before
    assert store.feed().isEmpty()
    assert store.cycle_time() == NOW + ONE_MICROSECOND


@pytest.mark.parametrize("as_of", [EARLIER, EARLIER - ONE_MICROSECOND])
def test_cycle_with_same_or_older_timestamp_is_skipped(spark, store, as_of):
    version_before = store.latest()
    assert run_cycle(store, circulation(spark), as_of) is None
    assert store.latest() == version_before


def test_empty_source_deletes_all_records(spark, store):
    counts = run_cycle(store, circulation(spark, copies=[]), NOW)
    assert counts == {
        "n_new": 0,
        "n_updated": 0,
        "n_deleted": 5,
        "n_unchanged": 0,
        "n_total": 0,
    }
    assert store.records().isEmpty()


def test_failed_and_uncommitted_cycles_leave_store_unchanged(spark, store):
    version_before = store.latest()
    records_before = collect_sorted_rows(store.records())
    with pytest.raises(Exception, match="null biblionumber"):
        run_cycle(
            store,
            circulation(spark, copies=[(9, None, "east", "east", 0, 0, 0, None, None)]),
            NOW,
        )
    stage_cycle(store, version_before, circulation(spark), NOW)
    reopened_store = RecordStore(spark, store.path)
    assert (reopened_store.latest(), collect_sorted_rows(reopened_store.records())) == (
        version_before,
        records_before,
    )


def test_write_snapshot_rejects_initialized_store(spark, store):
    with pytest.raises(FileExistsError):
        store.write_snapshot(make_df(spark, RECORDS, STORED_RECORDS), LATER)


def test_loans_of_reassigned_copy_count_toward_new_title(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    source = circulation(spark)
    changelog_df = make_df(
        spark,
        COPY_CHANGES,
        [(1, LATER, "update", 402, 8, "west", "west", 0, 0, 0, None, None)],
    )
    with pytest.raises(ValueError, match="full cycle first"):
        refresh_changed_records(store, source, changelog_df)
    run_cycle(store, source, NOW)
    refresh_changed_records(store, source, changelog_df)
    feed_df = store.feed().drop("updated")
    assert collect_sorted_rows(feed_df) == [
        (4, 2, 0, 0, [], [], "updated"),
        (8, 1, 0, 1, ["west"], [], "new"),
    ]
    assert collect_sorted_rows(store.records(), "biblionumber", "items_total") == [
        (1, 7),
        (2, 4),
        (3, 1),
        (4, 2),
        (5, 1),
        (8, 1),
    ]
    assert store.cycle_time() == NOW


def test_incremental_refreshes_match_full_recompute(spark, tmp_path):
    def make_copy(copy_id, title_id):
        return copy_id, title_id, "west", "west", 0, 0, 0, None, None

    changelogs = [
        [
            (2, LATER, "update", *make_copy(101, 2)),
            (3, LATER, "delete", *make_copy(301, 3)),
        ],
        [
            (4, LATER, "update", *make_copy(101, 8)),
            (5, LATER, "insert", *make_copy(601, 1)),
        ],
        [
            (1, NOW, "update", *make_copy(301, 3)),
            (6, LATER, "update", *make_copy(103, 8)),
        ],
    ]
    store = RecordStore(spark, str(tmp_path))
    source = circulation(spark)
    run_cycle(store, source, NOW)
    for changelog in changelogs:
        refresh_changed_records(
            RecordStore(spark, store.path),
            source,
            make_df(spark, COPY_CHANGES, changelog),
        )
    final_copies = [row for row in ROWS["copies"] if row[0] not in (101, 103, 301)]
    final_copies += [make_copy(101, 8), make_copy(103, 8), make_copy(601, 1)]
    assert collect_sorted_rows(store.records().drop("updated")) == collect_sorted_rows(
        title_summary(circulation(spark, copies=final_copies), NOW)
    )


def test_incremental_history_matches_backfilled_history(spark, store, tmp_path):
    cycle_times = [NOW, NOW + ONE_MICROSECOND, NOW + 2 * ONE_MICROSECOND]
    for as_of, copies in zip(
        cycle_times,
        [ROWS["copies"], copies_without_title(3), ROWS["copies"]],
        strict=True,
    ):
        run_cycle(store, circulation(spark, copies=copies), as_of)
        update_history(store, f"{tmp_path}/kept_up")
    history_df = update_history(store, f"{tmp_path}/kept_up")
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        update_history(store, f"{tmp_path}/caught_up")
    )
    assert collect_sorted_rows(
        history_df, "biblionumber", "version_no", "valid_from", "valid_to"
    ) == [
        (1, 1, EARLIER, NOW),
        (1, 2, NOW, None),
        (2, 1, EARLIER, NOW),
        (2, 2, NOW, None),
        (3, 1, EARLIER, cycle_times[1]),
        (3, 2, cycle_times[2], None),
        (4, 1, EARLIER, None),
        (5, 1, NOW, None),
        (9, 1, EARLIER, NOW),
    ]


def test_graph_sync_applies_missed_cycles(spark, store, tmp_path):
    graph = GraphStore(spark, f"{tmp_path}/graph")
    graph.replace(make_df(spark, TRIPLES, GRAPH))
    run_cycle(store, circulation(spark), NOW)
    run_cycle(
        store, circulation(spark, copies=copies_without_title(2)), NOW + ONE_MICROSECOND
    )
    for _ in range(2):
        sync_graph(store, graph)
        item_counts_df = graph.triples().filter("predicate = 'hasNumItems'")
        assert collect_sorted_rows(item_counts_df, "subject", "object") == [("p1", "7")]
