"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from shelfstats.operators import skew
from shelfstats.plans.registry import QUERIES


@pytest.fixture
def plan(large_scale, odd_folder, capsys):
    def explain(name, session=large_scale):
        QUERIES[name](session, odd_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan_text, table):
    return [block for block in plan_text.split("\n\n") if f"/{table}.parquet" in block]


def test_summary_scans_loan_history_once_with_pushdown_and_column_pruning(plan):
    (scan,) = find_table_scans(plan("title_summary"), "old_issues")
    assert re.search(r"PushedFilters:.*GreaterThan\(issuedate", scan)
    assert "returndate" not in scan


@pytest.mark.parametrize(
    "name", ["available_branches", "branch_change_feed", "render_graph_deletes"]
)
def test_holdings_queries_do_not_scan_loans(plan, name):
    assert "issues.parquet" not in plan(name)


def test_record_id_filter_is_pushed_down(plan):
    (scan,) = find_table_scans(plan("record_triples"), "triples")
    assert "EqualTo(predicate,recordId)" in scan


def test_only_small_lookup_tables_are_broadcast(plan, spark):
    assert "BroadcastHashJoin" in plan("checkout_counts", spark)
    assert "Broadcast" not in plan("checkout_counts")


@pytest.mark.parametrize(
    "name",
    [
        "lookup_records",
        "match_publications",
        "onloan_mismatches",
        "stuck_transfers",
        "rebalance_copies",
    ],
)
def test_hot_key_detection_does_not_recompute_joins_or_aggregations(
    large_scale, odd_folder, monkeypatch, capsys, name
):
    original_salts_per_key = skew._salts_per_key
    monkeypatch.setattr(
        skew,
        "_salts_per_key",
        lambda df, *args: df.explain() or original_salts_per_key(df, *args),
    )
    QUERIES[name](large_scale, odd_folder)
    plan_text = capsys.readouterr().out
    assert "Scan" in plan_text and not re.search("Exchange|Join|Aggregate", plan_text)


def test_upsert_matches_publications_once(large_scale, odd_folder, monkeypatch, capsys):
    original_write = type(large_scale.range(0)).write
    monkeypatch.setattr(
        type(large_scale.range(0)),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    QUERIES["graph_upsert"](large_scale, odd_folder)
    assert (
        len(re.findall(r"Filter .*predicate#\d+ = recordId", capsys.readouterr().out))
        == 1
    )


def test_loan_events_are_shuffled_once_before_window(large_scale, odd_folder, capsys):
    QUERIES["peak_loans"](large_scale, odd_folder).explain()
    window_input_plan = (
        capsys.readouterr().out.rpartition("Window [")[2].partition("FileScan")[0]
    )
    assert (
        "Generate stack" in window_input_plan
        and window_input_plan.count("Exchange") == 1
    )


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*row_number\(\), 10, Partial",
        plan("top_available_by_branch"),
    )
    assert "TakeOrderedAndProject" in plan("trending_titles")


@pytest.mark.parametrize(
    "name",
    [
        "diff_snapshots",
        "copy_status",
        "lookup_records",
        "graph_drift",
        "peak_loans",
        "popularity_backfill",
    ],
)
def test_core_plans_stay_distributed_and_in_the_jvm(plan, name):
    assert not re.search(
        r"SinglePartition|Cartesian|NestedLoop|Broadcast|Python|MapInArrow", plan(name)
    )
