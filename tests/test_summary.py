"""Tests for the title summary and change detection, checked against hand-computed results."""

import pytest

from shelfstats.operators import changes
from shelfstats.operators.holdings import copy_status
from shelfstats.operators.summary import assemble_records, title_summary
from shelfstats.schemas import RECORDS
from tests.small_library import (
    EARLIER,
    NOW,
    ROWS,
    STORED_RECORDS,
    EXPECTED_SUMMARY,
    circulation,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def diff(spark):
    current_df = make_df(
        spark,
        RECORDS,
        [(title_id, None, *values) for title_id, *values in EXPECTED_SUMMARY],
    )
    return changes.diff_snapshots(make_df(spark, RECORDS, STORED_RECORDS), current_df)


def test_summary_applies_all_business_rules(spark):
    assert (
        collect_sorted_rows(title_summary(circulation(spark), NOW)) == EXPECTED_SUMMARY
    )


def test_summary_rejects_copy_with_null_biblionumber(spark):
    source = circulation(
        spark, copies=[*ROWS["copies"], (9, None, "east", "east", 0, 0, 0, None, None)]
    )
    with pytest.raises(Exception, match="null biblionumber"):
        title_summary(source, NOW).count()


def test_copy_status_lists_availability_blockers(spark):
    status_by_copy = {
        copy_id: status
        for copy_id, *status in collect_sorted_rows(
            copy_status(circulation(spark)), "itemnumber", "held", "blockers"
        )
    }
    assert {
        copy_id: blockers
        for copy_id, (_, blockers) in status_by_copy.items()
        if blockers
    } == {
        104: ["on_loan"],
        105: ["away"],
        106: ["reserved"],
        107: ["in_transit"],
        202: ["not_for_loan"],
        203: ["not_for_loan"],
        204: ["not_for_loan"],
        301: ["title_not_live"],
        401: ["lost"],
        402: ["deleted"],
        403: ["away"],
        501: ["title_not_live"],
    }
    assert [
        copy_id for copy_id, (is_held, _) in status_by_copy.items() if not is_held
    ] == [201, 203, 204, 401, 402, 403]


def test_assemble_records_preserves_join_key_found_in_only_one_input(spark):
    metric_dfs = [
        make_df(spark, "biblionumber bigint, items_total bigint", [(1, 2)]),
        make_df(
            spark,
            "biblionumber bigint, checkouts_1m bigint, checkouts_6m bigint",
            [(7, 3, None)],
        ),
        make_df(
            spark,
            "biblionumber bigint, branches array<string>, availability array<string>",
            [(1, ["a"], None)],
        ),
    ]
    assert collect_sorted_rows(assemble_records(*metric_dfs)) == [
        (1, 2, 0, 0, ["a"], []),
        (7, 0, 3, 0, [], []),
    ]


def test_diff_assigns_change_type_to_each_title(diff):
    expected = [
        (1, "updated"),
        (2, "updated"),
        (3, "unchanged"),
        (4, "unchanged"),
        (5, "new"),
        (9, "deleted"),
    ]
    assert collect_sorted_rows(diff, "biblionumber", "change_type") == expected
    assert collect_sorted_rows(changes.compute_change_stats(diff)) == [(1, 2, 1, 2, 5)]


def test_merge_updates_timestamp_only_for_changed_records(diff):
    timestamps = collect_sorted_rows(
        changes.merge_snapshot(diff, NOW), "biblionumber", "updated"
    )
    assert timestamps == [(1, NOW), (2, NOW), (3, EARLIER), (4, EARLIER), (5, NOW)]


def test_feed_has_changed_records_and_deleted_ids(diff):
    feed_df = changes.build_change_feed(diff, NOW)
    assert collect_sorted_rows(
        changes.get_changed_records(feed_df), "biblionumber"
    ) == [(1,), (2,), (5,)]
    assert collect_sorted_rows(changes.get_deleted_keys(feed_df)) == [(9,)]


def test_identical_snapshots_have_no_changes(spark, odd_rows):
    records_df = make_df(spark, RECORDS, odd_rows["stored_records"])
    assert set(
        collect_sorted_rows(
            changes.diff_snapshots(records_df, records_df), "change_type"
        )
    ) == {("unchanged",)}


def test_reordered_branches_count_as_update_but_emit_no_branch_changes(spark):
    stored_df, current_df = (
        make_df(spark, RECORDS, [(1, NOW, 2, 0, 0, branch_codes, [])])
        for branch_codes in (["b", "a"], ["a", "b"])
    )
    assert collect_sorted_rows(
        changes.diff_snapshots(stored_df, current_df), "change_type"
    ) == [("updated",)]
    assert changes.branch_change_feed(stored_df, current_df).isEmpty()
