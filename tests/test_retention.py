"""Tests that retention bounds storage while data that is retained or still needed remains readable."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelfstats.jobs.refresh import run_cycle
from shelfstats.jobs.service import Subscribers
from shelfstats.schemas import BIGINT, STRING, TRIPLES, columns
from shelfstats.sources import retention, versioned
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.retention import Freed
from shelfstats.sources.tables import TableFolder
from shelfstats.sources.versioned import ExpiredCommitError, VersionedTable
from shelfstats.streaming.replicas import RecordReplica
from tests.odd_tables import write_table
from tests.small_library import (
    GRAPH,
    NOW,
    UPDATE_OPTIONS,
    FakeEndpoint,
    circulation,
    make_seeded_store,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = columns(id=BIGINT, value=STRING)
CHANGES_SCHEMA = columns(SCHEMA, change_type=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table", SCHEMA, key=["id"])


def get_file_sizes(path):
    return {
        file: file.stat().st_size
        for file in Path(path).rglob("[!.]*")
        if file.is_file()
    }


def test_storage_stays_bounded_across_commits(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    path_counts = []
    for row_id in range(9):
        table.upsert(make_df(spark, SCHEMA, [(row_id, "a")]))
        sizes_before, freed = get_file_sizes(table.path), table.expire(keep=2)
        deleted_sizes = [
            size for file, size in sizes_before.items() if not file.exists()
        ]
        assert freed == Freed(len(deleted_sizes), sum(deleted_sizes))
        path_counts.append(len(list(Path(table.path).glob("*/[!.]*"))))
    assert path_counts[4:] == path_counts[4:6] * 2 + path_counts[4:5]
    assert [table.read(version).count() for version in table.versions_after(None)] == [
        8,
        9,
    ]
    assert table.expire(keep=2) == table.expire(keep=5) == Freed()
    with pytest.raises(ExpiredCommitError):
        table.version(7)
    with pytest.raises(ValueError, match="must be kept"):
        table.expire(keep=0)


def test_expire_deletes_orphaned_write_but_keeps_in_progress_write(spark, table):
    orphaned_write = table.stage_merge(
        table.latest(), make_df(spark, CHANGES_SCHEMA, [(1, "stopped", "new")])
    )
    table.upsert(make_df(spark, SCHEMA, [(1, "repeated")]))
    in_progress_write = table.stage_merge(
        table.latest(), make_df(spark, CHANGES_SCHEMA, [(2, "slow", "new")])
    )
    table.expire(keep=1)
    table.commit(in_progress_write)
    assert not Path(table.path, orphaned_write.change_folders[-1]).exists()
    assert collect_sorted_rows(table.read()) == [(1, "repeated"), (2, "slow")]


def test_expired_files_from_another_run_are_reported_but_not_deleted(
    spark, table, monkeypatch
):
    table.replace(make_df(spark, SCHEMA, [(1, "old")]))
    (old_folder,) = table.latest().row_folders
    monkeypatch.setattr(retention, "_made_in_this_run", set())
    table.replace(make_df(spark, SCHEMA, [(1, "new")]))
    freed = table.expire(keep=1)
    assert freed == Freed(
        left=(f"{table.path}/commits/000000000001.json", f"{table.path}/{old_folder}")
    )
    assert all(Path(path).exists() for path in freed.left)
    with pytest.raises(ExpiredCommitError):
        table.version(1)


def test_interrupted_expiry_leaves_retained_commits_readable(spark, table, monkeypatch):
    def delete_one_then_interrupt(session, paths):
        retention.release(session, sorted(paths)[:1])
        raise InterruptedError

    for value in "abc":
        table.replace(make_df(spark, SCHEMA, [(1, value)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "release", delete_one_then_interrupt)
        table.expire(keep=1)
    assert collect_sorted_rows(table.read()) == [(1, "c")]
    assert (
        table.expire(keep=1).n_files
        and len(list(Path(table.path, "data").iterdir())) == 1
    )


def test_expire_retains_unpublished_changes_and_pending_requests(spark, tmp_path):
    store = make_seeded_store(spark, tmp_path)
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    graph = GraphStore(spark, f"{tmp_path}/graph")
    graph.replace(make_df(spark, TRIPLES, GRAPH))
    transport = FakeEndpoint(tmp_path, {"recordId=5": 503}).transport()
    subscribers = Subscribers(
        outbox,
        UPDATE_OPTIONS,
        transport,
        graph=graph,
        history_path=f"{tmp_path}/history",
    )
    for microseconds in range(2):
        run_cycle(store, circulation(spark), NOW + timedelta(microseconds=microseconds))
    subscribers.expire(store, keep=1)
    assert [commit.number for commit in store.commits_after(None)] == [2, 3]

    subscribers.catch_up(store)
    triples = collect_sorted_rows(graph.replace(graph.triples()))
    assert not subscribers.expire(store, keep=1).left
    assert [commit.number for commit in store.commits_after(None)] == [3]
    assert collect_sorted_rows(outbox.backlog(), "first_id", "n_failures") == [(5, 2)]
    assert collect_sorted_rows(graph.triples()) == triples and not list(
        tmp_path.glob("graph/updates/*")
    )
    for folder in (
        "outbox/replies",
        "outbox/requests/data",
        "graph/triples/data",
        "history/commits",
    ):
        assert len(list(tmp_path.glob(f"{folder}/[!.]*"))) == 1


def test_stream_can_expire_old_commits_after_each_batch(spark, tmp_path):
    job = RecordReplica(spark, f"{tmp_path}/job")
    for title_id in range(2):
        row = title_id, f'{{"Biblionumber":{title_id}}}'
        write_table(
            tmp_path / f"record_lines.parquet/part-{title_id}.parquet",
            "record_lines",
            [row],
        )
        job.start(
            TableFolder(spark, str(tmp_path)).stream("record_lines"), keep=1
        ).awaitTermination()
    assert collect_sorted_rows(job.result(), "biblionumber") == [(0,), (1,)]
    assert len(list(tmp_path.glob("job/records/commits/*.json"))) == 1
