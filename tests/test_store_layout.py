"""Tests that the record store layout avoids shuffles in cycles, prunes lookup reads and needs no extra jobs for counts."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from shelfstats.functions.times import to_micros
from shelfstats.jobs.refresh import run_cycle, stage_cycle
from shelfstats.operators.changes import diff_snapshots
from shelfstats.operators.summary import title_summary
from shelfstats.schemas import RECORDS
from shelfstats.sources import versioned
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import TableFolder
from shelfstats.sources.versioned import VersionedTable
from tests.small_library import (
    EARLIER,
    LATER,
    NOW,
    STORED_RECORDS,
    EXPECTED_SUMMARY,
    circulation,
    make_seeded_store,
)
from tests.support import make_df, collect_sorted_rows, count_scanned_rows


def make_even_id_records(spark, start, end, num_copies=1):
    """Build synthetic records for the even IDs in a range."""
    defaults = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(RECORDS, STORED_RECORDS[0], strict=True)
    }
    overrides = {
        "biblionumber": col("id"),
        "items_total": lit(num_copies),
        "change_type": lit("updated"),
    }
    return spark.range(start, end, 2).withColumns(defaults | overrides).drop("id")


def get_ancestor_operators(plan_lines, line_index):
    """Return the ancestors of the operator at ``line_index`` in a printed physical plan."""
    depths = [re.search(r"[*\w]|$", line).start() for line in plan_lines]
    return [
        line
        for i, line in enumerate(plan_lines[:line_index])
        if depths[i] < min(depths[i + 1 : line_index + 1])
    ]


@pytest.mark.parametrize(
    ("has_snapshot", "n_cycles"), [(True, 0), (True, 2), (False, 2)]
)
def test_cycle_does_not_shuffle_stored_records(
    large_scale, odd_folder, tmp_path, capsys, has_snapshot, n_cycles
):
    store = (
        make_seeded_store(large_scale, tmp_path)
        if has_snapshot
        else RecordStore(large_scale, f"{tmp_path}/store")
    )
    for num_copies in range(n_cycles):
        store.commit(
            store.stage(
                store.latest(), make_even_id_records(large_scale, 0, 40, num_copies)
            )
        )
    summary_df = title_summary(TableFolder(large_scale, odd_folder).circulation(), NOW)
    diff_snapshots(RecordStore(large_scale, store.path).records(), summary_df).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_indices = [i for i, line in enumerate(plan_lines) if "Bucketed: true" in line]
    assert (
        len(scan_indices)
        == sum("shelfstats_" in line for line in plan_lines)
        >= has_snapshot + n_cycles
    )
    for ancestors in (
        "\n".join(get_ancestor_operators(plan_lines, i)) for i in scan_indices
    ):
        assert "FullOuter" in ancestors and "Exchange" not in ancestors
    assert not large_scale.catalog.listTables()


def test_lookup_prunes_buckets_and_row_groups(spark, tmp_path):
    store = RecordStore(spark, f"{tmp_path}/it's a store")
    store.write_snapshot(make_even_id_records(spark, 0, 16_000), EARLIER)
    boundary_updates_df = make_even_id_records(spark, 0, 400, 2).union(
        make_even_id_records(spark, 15_600, 16_000, 2)
    )
    store.commit(store.stage(store.latest(), boundary_updates_df))
    store = RecordStore(spark, store.path)
    assert collect_sorted_rows(
        store.find([2, 8_000, 8_001]), "biblionumber", "items_total"
    ) == [(2, 2), (8_000, 1)]
    assert collect_sorted_rows(store.find([2], store.version(1)), "items_total") == [
        (1,)
    ]
    assert (
        0
        < count_scanned_rows(store.find([8_000]))
        == count_scanned_rows(store.find([8_000], store.version(1)))
        < 1_200
    )
    # This ID is within every file's min/max range, so only the Bloom filters can rule it out.
    assert count_scanned_rows(store.find([8_001])) == 0


def test_counts_are_collected_on_write_without_extra_spark_jobs(spark, tmp_path):
    store = make_seeded_store(spark, tmp_path)
    sc = spark.sparkContext
    staged_cycle = stage_cycle(store, store.latest(), circulation(spark), NOW)
    reopened_store = RecordStore(spark, store.path)
    sc.setLocalProperty("spark.jobGroup.id", "counting")
    try:
        counts = (
            reopened_store.size(),
            reopened_store.commit(staged_cycle),
            reopened_store.size(),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert counts == (
        5,
        {"n_new": 1, "n_updated": 2, "n_deleted": 1, "n_unchanged": 2, "n_total": 5},
        5,
    )
    assert (
        reopened_store.records().count() == 5
        and not sc.statusTracker().getJobIdsForGroup("counting")
    )


def test_commit_stats_lists_retained_commits_without_reading_data_files(
    spark, tmp_path
):
    assert RecordStore(spark, f"{tmp_path}/none").commit_stats().isEmpty()
    store = make_seeded_store(spark, tmp_path)
    for cycle_time in (NOW, LATER):
        run_cycle(store, circulation(spark), cycle_time)
    for file in tmp_path.glob("store/data/*/*.parquet"):
        file.write_bytes(b"spoiled for the test")
    expected_stats = [
        (1, EARLIER, 5, 0, 0, 0, 5),
        (2, NOW, 1, 2, 1, 2, 5),
        (3, LATER, 0, 1, 0, 4, 5),
    ]
    assert (
        collect_sorted_rows(store.commit_stats()),
        collect_sorted_rows(store.commit_stats(1)),
    ) == (expected_stats, expected_stats[2:])
    store.expire(keep=2)
    assert collect_sorted_rows(store.commit_stats()) == expected_stats[1:]


def test_bucket_count_adopts_session_config_only_on_rewrite(
    spark, large_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 1)
    RecordStore(spark, str(tmp_path)).write_snapshot(
        make_even_id_records(spark, 0, 400), EARLIER
    )
    store = RecordStore(large_scale, str(tmp_path))
    file_counts = []
    for num_copies in (2, 3):
        store.commit(
            store.stage(
                store.latest(),
                make_even_id_records(
                    large_scale, 100 * num_copies - 200, 300, num_copies
                ),
            )
        )
        file_counts.append(len(store.feed().inputFiles()))
    assert file_counts == [8, 5]
    assert collect_sorted_rows(store.records().groupBy("items_total").count()) == [
        (1, 50),
        (2, 50),
        (3, 100),
    ]


def test_cycle_supports_existing_unbucketed_store(spark, tmp_path):
    unbucketed_table = VersionedTable(
        spark, str(tmp_path), RECORDS, key=["biblionumber"]
    )
    unbucketed_table.replace(
        make_df(spark, RECORDS, STORED_RECORDS[:3]), to_micros(EARLIER)
    )
    store = RecordStore(spark, str(tmp_path))
    assert run_cycle(store, circulation(spark), NOW)["n_unchanged"] == 1
    assert collect_sorted_rows(store.records().drop("updated")) == EXPECTED_SUMMARY


def test_version_at_returns_latest_commit_as_of_timestamp(spark, tmp_path):
    assert RecordStore(spark, f"{tmp_path}/none").version_at(0).number == 0
    store = make_seeded_store(spark, tmp_path)
    one_microsecond = timedelta(microseconds=1)
    for cycle_time in (NOW, None, LATER):
        store.commit(
            store.stage(store.latest(), make_even_id_records(spark, 0, 0), cycle_time)
        )
    timestamps = [
        EARLIER - one_microsecond,
        NOW - one_microsecond,
        NOW,
        LATER - one_microsecond,
        LATER + one_microsecond,
    ]
    assert [
        store.version_at(to_micros(timestamp)).number for timestamp in timestamps
    ] == [1, 1, 3, 3, 4]
    store.expire(keep=2)
    assert store.version_at(to_micros(EARLIER)).number == 3
