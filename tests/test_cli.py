"""Test the CLI and the service loop."""

import json
import time
from contextlib import nullcontext
from datetime import timedelta

import pytest

from shelfstats.cli import build_parser, main
from shelfstats.jobs.service import Service, Subscribers
from shelfstats.operators.outbound import PublishOptions
from shelfstats.schemas import RECORD_HISTORY, TRIPLES
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import SourceError
from shelfstats.sources.transport import http_transport
from shelfstats.sources.versioned import VersionedTable
from tests.odd_tables import write_tables
from tests.small_library import GRAPH, NOW, ROWS, EXPECTED_SUMMARY, circulation
from tests.support import make_df, collect_sorted_rows


def test_run_defaults_to_no_publishing_and_15_minute_interval():
    args = build_parser().parse_args(["run", "--source", "tables", "--store", "store"])
    assert (args.send_updates, args.initial_import, args.pause) == (
        False,
        False,
        timedelta(minutes=15),
    )
    assert (args.verify, args.connections, args.keep) == (False, 4, None)


def test_initial_import_without_graph_target_is_rejected_before_any_write(
    tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--source",
                "tables",
                "--store",
                f"{tmp_path}/store",
                "--initial-import",
            ]
        )
    assert "needs a graph target" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_store_can_be_built_inspected_exported_and_restored(spark, tmp_path, capsys):
    tables_path = write_tables(tmp_path / "tables", ROWS)
    store_path = f"{tmp_path}/store"
    assert (
        main(
            [
                "run",
                "--source",
                tables_path,
                "--store",
                store_path,
                "--as-of",
                "2017-03-31T14:00+02:00",
            ]
        )
        == 0
    )

    assert (
        main(["retry", "--store", store_path])
        == main(["expire", "--store", store_path, "--keep", "1"])
        == 0
    )
    assert "Retrying 0 titles" in capsys.readouterr().out

    assert main(["stats", "--store", store_path]) == 0
    assert "2017-03-31 12:00:00" in capsys.readouterr().out

    assert main(["stats", "--store", store_path, "--last", "5"]) == 0
    assert "n_unchanged" in capsys.readouterr().out

    assert main(["lookup", "--store", store_path, "2", "6"]) == 1
    captured = capsys.readouterr()
    assert json.loads(captured.out)["Availability"] == ["east"]
    assert "6: not found" in captured.err

    assert main(["export", "--store", store_path, f"{tmp_path}/backup"]) == 0
    assert main(["restore", "--store", f"{tmp_path}/copy", f"{tmp_path}/backup"]) == 0
    assert (
        collect_sorted_rows(
            RecordStore(spark, f"{tmp_path}/copy").records().drop("updated")
        )
        == EXPECTED_SUMMARY
    )


def test_follow_ingests_landed_extract_into_store_graph_and_history(spark, tmp_path):
    tables_path = write_tables(tmp_path / "tables", ROWS)
    graph = GraphStore(spark, f"{tmp_path}/graph")
    graph.replace(make_df(spark, TRIPLES, GRAPH))
    announcement_args = ["--announcements", f"{tmp_path}/announcements"]
    sink_args = [
        "--graph-table",
        f"{tmp_path}/graph",
        "--history",
        f"{tmp_path}/history",
    ]
    assert (
        main(
            [
                "land",
                "--source",
                tables_path,
                "--as-of",
                NOW.isoformat(),
                f"{tmp_path}/extract",
                *announcement_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "follow",
                "--store",
                f"{tmp_path}/store",
                "--once",
                *announcement_args,
                *sink_args,
            ]
        )
        == 0
    )
    assert (
        collect_sorted_rows(
            RecordStore(spark, f"{tmp_path}/store").records().drop("updated")
        )
        == EXPECTED_SUMMARY
    )
    assert ("p1", "hasNumItems", "7", "integer") in collect_sorted_rows(graph.triples())
    assert (
        VersionedTable(spark, f"{tmp_path}/history", RECORD_HISTORY).latest().number
        == 1
    )


def test_missing_source_or_store_reports_clear_error(spark, tmp_path, capsys):
    assert (
        main(
            ["run", "--source", str(tmp_path), "--store", f"{tmp_path}/store", "--once"]
        )
        == 1
    )
    assert "Table biblioitems is missing" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["export", "--store", f"{tmp_path}/store", f"{tmp_path}/backup"])
    assert "There is no store" in capsys.readouterr().err


def test_queries_can_be_listed_run_and_saved(spark, tmp_path, capsys):
    tables_path = write_tables(tmp_path / "tables", ROWS)
    assert main(["list"]) == 0
    assert "checkouts_1m" in capsys.readouterr().out
    query_args = ["--tables", tables_path, "--as-of", "2017-05-01"]
    assert (
        main(["query", "checkouts_1m", *query_args, "--save", f"{tmp_path}/out"]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(2, 1)]
    with pytest.raises(SystemExit):
        main(["query", "item_counts", *query_args])


def test_service_continues_after_failed_cycle(spark, tmp_path, monkeypatch):
    sleep_calls, real_sleep = [], time.sleep

    def open_flaky_source(as_of):
        if not sleep_calls:
            raise SourceError("the database is down")
        return nullcontext(circulation(spark))

    def fake_sleep(seconds):
        if seconds != 900:
            return real_sleep(seconds)
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise KeyboardInterrupt
        return None

    monkeypatch.setattr(time, "sleep", fake_sleep)
    store = RecordStore(spark, f"{tmp_path}/store")
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    with pytest.raises(KeyboardInterrupt):
        Service(
            open_flaky_source,
            store,
            Subscribers(outbox, PublishOptions(), http_transport()),
        ).run_forever()
    assert store.records().count() == len(EXPECTED_SUMMARY)
