"""Keep holdings, availability and popularity of library titles current, and query them."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from shelfstats.functions.rdf import DEFAULT_BASE, DEFAULT_NAMESPACE
from shelfstats.functions.times import as_utc
from shelfstats.jobs.backups import export_records, read_lines, restore_records
from shelfstats.jobs.graph_dumps import load_dump
from shelfstats.jobs.publishing import deliver, requeue_backlog
from shelfstats.jobs.refresh import (
    DEFAULT_PAUSE,
    ChangeLimits,
    run_incremental_cycle,
    log_store_stats,
)
from shelfstats.jobs.service import Service, Subscribers, database_source, folder_source
from shelfstats.operators.documents import record_to_json
from shelfstats.operators.outbound import PublishOptions
from shelfstats.plans.registry import QUERIES
from shelfstats.session import build_session
from shelfstats.sources.database import Database
from shelfstats.sources.extracts import land_extract
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import SourceError, TableFolder
from shelfstats.sources.transport import (
    Transport,
    http_transport,
    with_circuit_breaker,
    with_retries,
)
from shelfstats.streaming.refresh import RefreshStream, announcements
from shelfstats.streaming.serving import RecordService


class UsageError(Exception):
    """Raised when the arguments parse successfully but are incompatible."""


def _build_database(args: Namespace) -> Database | None:
    if not args.source.startswith("jdbc:"):
        return None
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(
        build_session(), args.source, options, connections_per_table=args.connections
    )


def _open_store(args: Namespace, *, must_exist: bool = False) -> RecordStore:
    store = RecordStore(build_session(), args.store)
    if must_exist and not store.latest().number:
        raise UsageError(f"There is no store at {args.store}")
    return store


def _open_outbox(args: Namespace) -> Outbox:
    return Outbox(build_session(), args.outbox or f"{args.store}/outbox")


def _build_publish_options(args: Namespace) -> PublishOptions:
    if args.lanes > 1 and not args.graph_table:
        raise UsageError(
            "--lanes needs --graph-table, to see which titles share a publication"
        )
    flags = args.send_updates, args.initial_import
    try:
        return PublishOptions(
            args.services, args.graph, *flags, args.namespace, lanes=args.lanes
        )
    except ValueError as exc:
        raise UsageError(exc) from exc


def _build_transport(args: Namespace) -> Transport:
    transport = with_retries(http_transport(), args.attempts)
    return (
        with_circuit_breaker(transport, args.rest_after)
        if args.rest_after
        else transport
    )


def _build_subscribers(
    args: Namespace, options: PublishOptions, transport: Transport
) -> Subscribers:
    graph = GraphStore(build_session(), args.graph_table) if args.graph_table else None
    return Subscribers(
        _open_outbox(args), options, transport, graph=graph, history_path=args.history
    )


def _run(args: Namespace) -> None:
    """Refresh the store from the source and publish the changes, again and again."""
    subscribers = _build_subscribers(
        args, _build_publish_options(args), _build_transport(args)
    )
    store = _open_store(args)
    if database := _build_database(args):
        source = database_source(database, verify=args.verify)
    else:
        source = folder_source(TableFolder(store.spark, args.source))
    service = Service(
        source,
        store,
        subscribers,
        args.keep,
        ChangeLimits(args.max_deleted, args.max_updated),
    )
    log_store_stats(store)
    if args.once or args.as_of:
        service.run_once(args.as_of or datetime.now(UTC))
    else:
        service.run_forever(args.pause)


def _land(args: Namespace) -> None:
    """Copy the source into a new folder as one complete extract."""
    spark = build_session()
    database = _build_database(args)
    read_table = database.read if database else TableFolder(spark, args.source).checked
    verify = args.verify and database is not None
    extract = land_extract(
        spark, read_table, args.folder, args.as_of or datetime.now(UTC), verify=verify
    )
    if args.announcements:
        extract.announce(spark, args.announcements)


def _follow(args: Namespace) -> None:
    """Run and publish a cycle for each extract that is announced."""
    subscribers = _build_subscribers(
        args, _build_publish_options(args), _build_transport(args)
    )
    store = _open_store(args)
    log_store_stats(store)
    job = RefreshStream(
        store,
        f"{args.store}/stream",
        subscribers,
        ChangeLimits(args.max_deleted, args.max_updated),
    )
    trigger_interval = None if args.once else "10 seconds"
    job.start(
        announcements(store.spark, args.announcements), trigger_interval, args.keep
    ).awaitTermination()


def _show_journal(args: Namespace) -> None:
    """Show what became of the last announcements, or why some were set aside."""
    journal = RefreshStream(_open_store(args), f"{args.store}/stream").journal
    entries = journal.dead_letters() if args.dead_letters else journal.cycles()
    entries.orderBy("announcement_no", ascending=False).show(args.last, truncate=False)


def _redrive(args: Namespace) -> None:
    """Announce again the extracts that were abandoned, once they have been repaired."""
    print(
        f"Announced {RefreshStream(_open_store(args), f'{args.store}/stream').redrive(args.announcements)} extracts again"
    )


def _advance(args: Namespace) -> None:
    """Move the store on without a new extract: apply a log of copy changes, and let loans age."""
    store = _open_store(args, must_exist=True)
    tables = TableFolder(store.spark, args.tables)
    copy_changes = tables["copy_changes"] if args.copy_changes else None
    run_incremental_cycle(
        store, tables.circulation(), args.until or datetime.now(UTC), copy_changes
    )


def _serve(args: Namespace) -> None:
    """Answer the record requests that arrive in a folder, and save the replies."""
    store = _open_store(args, must_exist=True)
    requests = TableFolder(store.spark, args.tables).stream("lookup_requests")
    RecordService(store, args.replies).start(
        requests, None if args.once else "10 seconds"
    ).awaitTermination()


def _retry(args: Namespace) -> None:
    """Send the titles that wait in the backlog now, with their present values and to the targets given."""
    records = _open_store(args, must_exist=True).records()
    outbox = _open_outbox(args)
    options = PublishOptions(
        args.services, args.graph, send_updates=True, namespace=args.namespace
    )
    print(f"Retrying {requeue_backlog(records, outbox, options).count()} titles")
    deliver(outbox, _build_transport(args))


def _show_stats(args: Namespace) -> None:
    """Show the store's last cycle time and record count, or what its last commits have changed."""
    if args.last:
        _open_store(args).commit_stats(args.last).show(args.last)
    else:
        _open_store(args).stats().show()


def _expire(args: Namespace) -> None:
    """Give up the old commits of the store and its followers, and list the paths that can now be removed."""
    subscribers = _build_subscribers(args, PublishOptions(), http_transport())
    for path in subscribers.expire(_open_store(args, must_exist=True), args.keep).left:
        print(path)


def _load_graph(args: Namespace) -> None:
    """Replace the stored graph by a folder of N-Triples files."""
    load_stats = load_dump(
        build_session(), args.folder, args.graph_table, args.base, args.namespace
    )
    print(f"Loaded {load_stats.n_good} lines and set {load_stats.n_bad} aside")


def _lookup(args: Namespace) -> int:
    """Print the records of some titles as JSON."""
    records = _open_store(args, must_exist=True).find(args.ids)
    documents = dict(records.select("biblionumber", record_to_json()).collect())
    for biblionumber in args.ids:
        if biblionumber in documents:
            print(documents[biblionumber])
        else:
            print(f"{biblionumber}: not found", file=sys.stderr)
    return 0 if documents.keys() == set(args.ids) else 1


def _export(args: Namespace) -> None:
    """Write all records to a new folder as gzipped JSON."""
    export_records(_open_store(args, must_exist=True).records(), args.folder)


def _restore(args: Namespace) -> None:
    """Merge a folder of JSON records into the store."""
    store = _open_store(args)
    print(
        f"Restored {restore_records(store, read_lines(store.spark, args.folder)).count()} records"
    )


def _list_queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: Namespace) -> None:
    """Run a ready-made query and show its first rows."""
    query = QUERIES[args.name]
    kwargs = {
        name: getattr(args, name)
        for name in ("as_of", "stored_at", "output")
        if getattr(args, name)
    }
    if args.services or args.graph:
        kwargs["targets"] = PublishOptions(
            args.services, args.graph, send_updates=True, namespace=args.namespace
        )
    elif args.namespace != DEFAULT_NAMESPACE:
        kwargs["namespace"] = args.namespace
    parameters = inspect.signature(query).parameters
    if unknown := kwargs.keys() - parameters.keys():
        raise UsageError(f"{args.name} has no setting {', '.join(sorted(unknown))}")
    if "as_of" in parameters:
        kwargs.setdefault("as_of", datetime.now(UTC))
    result = query(build_session(), args.tables, **kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def minutes(text: str) -> timedelta:
    """Parse a non-negative duration in minutes."""
    if float(text) < 0:
        raise ValueError(text)
    return timedelta(minutes=float(text))


def count(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def percentage(text: str) -> float:
    """Parse a percentage between 0 and 100, inclusive."""
    if not 0 <= float(text) <= 100:
        raise ValueError(text)
    return float(text)


def title_id(text: str) -> int:
    """Parse a title id, which must fit in a signed 64-bit integer."""
    if int(text).bit_length() > 63:
        raise ValueError(text)
    return int(text)


def _add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, metavar="FOLDER", help="the record store"
    )


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="folder of Parquet tables, or a JDBC URL"
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with user, password and the like",
    )
    parser.add_argument(
        "--connections",
        type=count,
        default=4,
        metavar="N",
        help="per database table (default: 4)",
    )
    parser.add_argument(
        "--verify",
        action="store_true",
        help="read a database twice, and refuse it if it has changed",
    )
    parser.add_argument(
        "--as-of",
        type=instant,
        metavar="TIME",
        help="take a single cycle, with this time",
    )


def _add_target_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--services", metavar="URL", help="endpoint that takes notifications"
    )
    parser.add_argument("--graph", metavar="URL", help="SPARQL update endpoint")
    parser.add_argument(
        "--namespace",
        default=DEFAULT_NAMESPACE,
        help="namespace of the graph's predicates",
    )


def _add_subscriber_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--graph-table", metavar="FOLDER", help="a stored graph that follows the store"
    )
    parser.add_argument(
        "--history", metavar="FOLDER", help="a table of every version of each record"
    )


def _add_outbox_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--outbox",
        metavar="FOLDER",
        help="requests and replies (default: under the store)",
    )


def _add_delivery_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--attempts",
        type=count,
        default=1,
        metavar="N",
        help="per request in an outage (default: 1)",
    )
    parser.add_argument(
        "--rest-after",
        type=count,
        metavar="N",
        help="rest an endpoint after N failures in a row",
    )


def _add_cycle_options(parser: ArgumentParser) -> None:
    for add_options in (
        _add_store_options,
        _add_target_options,
        _add_outbox_options,
        _add_delivery_options,
        _add_subscriber_options,
    ):
        add_options(parser)
    parser.add_argument(
        "--send-updates",
        action="store_true",
        help="notify the service of changed titles",
    )
    parser.add_argument(
        "--initial-import",
        action="store_true",
        help="load all records into the graph, unless done",
    )
    parser.add_argument(
        "--lanes",
        type=count,
        default=1,
        metavar="N",
        help="lanes of that load (default: 1)",
    )
    parser.add_argument(
        "--keep",
        type=count,
        metavar="N",
        help="commits to keep readable (default: all)",
    )
    for change_type in ("deleted", "updated"):
        help_text = f"give up a cycle in which more of the stored records would be {change_type} (default: 100)"
        parser.add_argument(
            f"--max-{change_type}",
            type=percentage,
            default=100,
            metavar="PERCENT",
            help=help_text,
        )
    parser.add_argument(
        "--once", action="store_true", help="do what is due now, then stop"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = ArgumentParser(prog="shelfstats", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run = add_command("run", _run, _add_source_options, _add_cycle_options)
    run.add_argument(
        "--pause",
        type=minutes,
        default=DEFAULT_PAUSE,
        help="minutes between cycles (default: 15)",
    )

    land = add_command("land", _land, _add_source_options)
    land.add_argument("folder")
    land.add_argument(
        "--announcements", metavar="FOLDER", help="announce the extract here"
    )
    follow = add_command("follow", _follow, _add_cycle_options)
    follow.add_argument(
        "--announcements",
        required=True,
        metavar="FOLDER",
        help="where extracts are announced",
    )
    journal = add_command("journal", _show_journal, _add_store_options)
    journal.add_argument(
        "--dead-letters",
        action="store_true",
        help="only those set aside, with reason and text",
    )
    journal.add_argument(
        "--last",
        type=count,
        default=20,
        metavar="N",
        help="how many to show (default: 20)",
    )
    redrive = add_command("redrive", _redrive, _add_store_options)
    redrive.add_argument(
        "--announcements",
        required=True,
        metavar="FOLDER",
        help="where extracts are announced",
    )

    advance = add_command("advance", _advance, _add_store_options)
    advance.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="what the last whole cycle read",
    )
    advance.add_argument(
        "--copy-changes",
        action="store_true",
        help="apply that folder's log of copy changes too",
    )
    advance.add_argument(
        "--until", type=instant, metavar="TIME", help="how far to go (default: now)"
    )

    serve = add_command("serve", _serve, _add_store_options)
    serve.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="where the table lookup_requests grows",
    )
    serve.add_argument(
        "--replies",
        required=True,
        metavar="FOLDER",
        help="for the replies and the checkpoint",
    )
    serve.add_argument(
        "--once", action="store_true", help="answer what has arrived, then stop"
    )

    add_command(
        "retry",
        _retry,
        _add_store_options,
        _add_target_options,
        _add_outbox_options,
        _add_delivery_options,
    )
    expire = add_command(
        "expire",
        _expire,
        _add_store_options,
        _add_outbox_options,
        _add_subscriber_options,
    )
    expire.add_argument(
        "--keep",
        type=count,
        required=True,
        metavar="N",
        help="commits to keep readable",
    )

    load = add_command("load-graph", _load_graph)
    load.add_argument("folder")
    load.add_argument(
        "--graph-table", required=True, metavar="FOLDER", help="the stored graph"
    )
    load.add_argument(
        "--base", default=DEFAULT_BASE, help="prefix of the graph's resources"
    )
    load.add_argument(
        "--namespace",
        default=DEFAULT_NAMESPACE,
        help="namespace of the graph's predicates",
    )

    stats = add_command("stats", _show_stats, _add_store_options)
    stats.add_argument(
        "--last", type=count, metavar="N", help="show the counts of so many commits"
    )
    add_command("lookup", _lookup, _add_store_options).add_argument(
        "ids", nargs="+", type=title_id, metavar="ID"
    )
    add_command("export", _export, _add_store_options).add_argument("folder")
    add_command("restore", _restore, _add_store_options).add_argument("folder")

    add_command("list", _list_queries)
    query = add_command("query", _run_query, _add_target_options)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--tables", required=True, metavar="FOLDER", help="folder of Parquet tables"
    )
    query.add_argument(
        "--as-of",
        type=instant,
        metavar="TIME",
        help="cycle time of the tables (default: now)",
    )
    query.add_argument(
        "--stored-at",
        type=instant,
        metavar="TIME",
        help="cycle time of their stored records",
    )
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="for the stores, files or models that the query writes",
    )
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfstats").setLevel(logging.INFO)
    try:
        return args.handler(args) or 0
    except UsageError as exc:
        parser.error(str(exc))
    except SourceError as exc:
        print(exc, file=sys.stderr)
        return 1
