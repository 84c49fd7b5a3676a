"""Default settings and shared setup helpers for the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstats.jobs.refresh import run_cycle
from shelfstats.operators.changes import diff_snapshots
from shelfstats.operators.loans import union_loan_tables
from shelfstats.operators.outbound import PublishOptions
from shelfstats.operators.summary import title_summary
from shelfstats.session import run_concurrently
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import TableFolder
from shelfstats.workspace import new_folder

# Defaults for ``as_of`` (extraction time of the circulation tables), ``stored_at`` (time of the cycle that produced
# ``stored_records``) and ``targets`` (endpoints for outbound requests).
CYCLE_TIME = datetime(2017, 3, 31, 12, tzinfo=UTC)
STORED_CYCLE_TIME = datetime(2017, 3, 24, 12, tzinfo=UTC)
DEFAULT_PUBLISH_OPTIONS = PublishOptions(
    services_url="http://services.example/publication",
    graph_url="http://graph.example/update",
    send_updates=True,
)


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if set, otherwise a new folder in the shared checkpoint directory."""
    return output or new_folder(spark, purpose)


def read_all_loans(tables: TableFolder) -> DataFrame:
    """Return the union of the current and historical loan tables."""
    return union_loan_tables(tables["issues"], tables["old_issues"])


def compute_pending_diff(tables: TableFolder, as_of: datetime) -> DataFrame:
    """Diff the stored records against a fresh summary of the circulation tables."""
    return diff_snapshots(
        tables["stored_records"], title_summary(tables.circulation(), as_of)
    )


def open_or_seed_store(
    tables: TableFolder, output: str, stored_at: datetime = STORED_CYCLE_TIME
) -> RecordStore:
    """Open the store under ``output``. If it is new, seed it with ``stored_records`` as of ``stored_at``."""
    store = RecordStore(tables.spark, f"{output}/store")
    if not store.latest().number:
        store.write_snapshot(tables["stored_records"], stored_at)
    return store


def open_and_refresh_store(
    tables: TableFolder,
    as_of: datetime,
    output: str,
    stored_at: datetime = STORED_CYCLE_TIME,
) -> RecordStore:
    """Open the store with ``open_or_seed_store`` and run a refresh cycle on the circulation tables."""
    store, source = run_concurrently(
        tables.spark,
        lambda: open_or_seed_store(tables, output, stored_at),
        tables.circulation,
    )
    run_cycle(store, source, as_of)
    return store
