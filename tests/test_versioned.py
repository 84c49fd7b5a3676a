"""Tests for atomic, idempotent writes to versioned tables."""

import random

import pytest

from shelfstats.schemas import BIGINT, STRING, columns
from shelfstats.sources import versioned
from shelfstats.sources.versioned import VersionedTable
from tests.support import make_df, collect_sorted_rows, corrupt_other_buckets

SCHEMA = columns(id=BIGINT, value=STRING)
CHANGES_SCHEMA = columns(SCHEMA, change_type=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, key=["id"])


def test_reading_new_table_returns_no_rows_and_writes_no_files(table, tmp_path):
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert table.read().isEmpty()
    assert not list(tmp_path.iterdir())


def test_merges_match_dict_model_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    rng, model, expected_snapshots = random.Random(0), {}, []
    for step in range(8):
        keys = rng.sample(range(8), 4)
        changes = [
            (key, f"v{step}", rng.choice(["new", "updated", "deleted"])) for key in keys
        ]
        table.merge(make_df(spark, CHANGES_SCHEMA, changes))
        model |= {
            key: None if change_type == "deleted" else value
            for key, value, change_type in changes
        }
        expected_snapshots.append(
            sorted((key, value) for key, value in model.items() if value)
        )
    versions = list(table.versions_after(None))
    assert [
        collect_sorted_rows(table.read(version)) for version in versions
    ] == expected_snapshots
    assert [len(version.change_folders) for version in versions] == [
        1,
        2,
        3,
        1,
        2,
        3,
        1,
        2,
    ]


def test_filtered_read_matches_on_latest_values(large_scale, tmp_path):
    table = VersionedTable(large_scale, str(tmp_path), SCHEMA, key=["id"])
    table.replace(
        make_df(large_scale, SCHEMA, [(1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, "b")])
    )
    table.merge(
        make_df(
            large_scale,
            CHANGES_SCHEMA,
            [(2, "b", "updated"), (3, "a", "updated"), (4, "a", "deleted")],
        )
    )
    assert collect_sorted_rows(
        table.read(among=make_df(large_scale, "value string", [("a",)]))
    ) == [(1, "a"), (3, "a")]


def test_appends_keep_every_row_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    for step in range(10):
        assert collect_sorted_rows(
            table.append(make_df(spark, SCHEMA, [(step // 2, "a")]))
        ) == [(step // 2, "a")]
    assert collect_sorted_rows(table.read()) == [(step // 2, "a") for step in range(10)]
    assert [len(version.row_folders) for version in table.versions_after(None)] == [
        1,
        2,
        3,
        2,
        3,
        4,
        3,
        4,
        5,
        2,
    ]


@pytest.mark.parametrize(
    "write", [VersionedTable.replace, VersionedTable.append, VersionedTable.upsert]
)
def test_write_with_same_idempotency_key_returns_first_result(spark, table, write):
    write(table, make_df(spark, SCHEMA, [(1, "first")]), 0)
    assert collect_sorted_rows(
        write(table, make_df(spark, SCHEMA, [(2, "second")]), 0)
    ) == [(1, "first")]
    assert table.latest().number == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "kept")]))
    failing_df = spark.range(9).selectExpr(
        "id", "IF(id = 8, raise_error('lost disk'), 'x') AS value"
    )
    with pytest.raises(Exception, match="lost disk"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "kept")]


def test_staged_merge_is_invisible_and_cannot_overwrite_concurrent_commit(spark, table):
    staged = table.stage_merge(
        table.latest(), make_df(spark, CHANGES_SCHEMA, [(1, "slow", "new")])
    )
    assert table.read().isEmpty()
    table.upsert(make_df(spark, SCHEMA, [(1, "quick")]))
    with pytest.raises(FileExistsError):
        table.commit(staged)
    assert collect_sorted_rows(table.read()) == [(1, "quick")]


def test_rejects_append_after_merge(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="merged into"):
        table.append(make_df(spark, SCHEMA, [(1, "b")]))


def test_filtered_read_prunes_buckets(large_scale, tmp_path):
    initial_table = VersionedTable(
        large_scale, str(tmp_path), SCHEMA, key=["id"], buckets=4
    )
    initial_table.replace(
        make_df(large_scale, SCHEMA, [(key, "a") for key in range(40)])
    )
    table = VersionedTable(large_scale, str(tmp_path), SCHEMA, key=["id"], buckets=9)
    table.merge(
        make_df(
            large_scale, CHANGES_SCHEMA, [(key, "b", "updated") for key in range(20)]
        )
    )
    assert collect_sorted_rows(table.read()) == [
        (key, "a" if key >= 20 else "b") for key in range(40)
    ]
    corrupt_other_buckets(large_scale, tmp_path, 7, 4)
    assert collect_sorted_rows(
        table.read(among=make_df(large_scale, "id int", [(7,)]))
    ) == [(7, "b")]


def test_finds_latest_version_after_each_commit(table):
    for version_number in range(1, 21):
        table.commit(table.latest().successor(mark=None))
        assert table.latest().number == version_number
