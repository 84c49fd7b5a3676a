"""Queries that land extracts and run refresh cycles on a record store."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfstats.frames import labelled_union, literal_dataframe
from shelfstats.jobs.refresh import (
    DEFAULT_PAUSE,
    run_incremental_cycle,
    refresh_changed_records,
    log_store_stats,
    run_cycle,
    stage_cycle,
)
from shelfstats.operators.audits import column_profile
from shelfstats.operators.copy_log import get_latest_changes
from shelfstats.plans.common import (
    CYCLE_TIME,
    STORED_CYCLE_TIME,
    open_or_seed_store,
    resolve_output_folder,
    open_and_refresh_store,
)
from shelfstats.schemas import (
    BIGINT,
    CHANGE_COUNTS,
    CIRCULATION_TABLES,
    COPIES,
    RECORD_VALUES,
    TIMESTAMP,
    UNCHANGED,
    columns,
)
from shelfstats.sources.extracts import land_extract, open_extract
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import TableFolder
from shelfstats.sources.versioned import VersionedTable

_SNAPSHOT_TIME = datetime(2017, 3, 24, 12, 15, 0, 750_000, tzinfo=UTC)


def scan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the schemas of the six circulation tables and return their row counts."""
    tables = TableFolder(spark, folder)
    row_counts = {
        name: tables.checked(name).agg(count("*").alias("n_rows"))
        for name in CIRCULATION_TABLES
    }
    return labelled_union(row_counts, "table_name").select("table_name", "n_rows")


def land_sources(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Land the six circulation tables as one validated extract and profile each column."""
    path = resolve_output_folder(spark, output, "extract")
    land_extract(spark, TableFolder(spark, folder).checked, path, as_of)
    return column_profile(open_extract(spark, path).tables(spark))


def write_snapshot(
    spark: SparkSession,
    folder: str,
    *,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Load the folder's stored records into a new store."""
    return open_or_seed_store(
        TableFolder(spark, folder),
        resolve_output_folder(spark, output, "snapshot"),
        stored_at,
    ).records()


def read_snapshot(
    spark: SparkSession,
    folder: str,
    *,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Return all records in a store, with the store's latest cycle time as a column."""
    store = open_or_seed_store(
        TableFolder(spark, folder),
        resolve_output_folder(spark, output, "snapshot"),
        stored_at,
    )
    return store.records().withColumn("cycle_time", lit(store.cycle_time()))


def snapshot_stats(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = _SNAPSHOT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Return a new store's record count and cycle time before and after writing a snapshot."""
    path = f"{resolve_output_folder(spark, output, 'snapshot')}/store"
    store = RecordStore(spark, path)
    initial_stats = store.stats()
    store.write_snapshot(TableFolder(spark, folder)["stored_records"], as_of)
    stats_by_stage = labelled_union(
        {"created": initial_stats, "written": RecordStore(spark, path).stats()}, "stage"
    )
    return stats_by_stage.select("stage", "last_updated", "num_records")


def first_refresh(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run a new store's first two cycles, the default interval apart, and return the counts for each."""
    store = RecordStore(
        spark, f"{resolve_output_folder(spark, output, 'refresh')}/store"
    )
    if store.latest().number:
        raise FileExistsError(f"There is a store at {store.path} already")
    source = TableFolder(spark, folder).circulation()
    count_columns = (*CHANGE_COUNTS, "n_total")
    rows = []
    for cycle_time in (as_of, as_of + DEFAULT_PAUSE):
        run_cycle(store, source, cycle_time)
        rows.append((store.cycle_time(), *map(store.latest().notes.get, count_columns)))
    return literal_dataframe(
        spark,
        rows,
        columns(cycle_time=TIMESTAMP, **dict.fromkeys(count_columns, BIGINT)),
    )


def refresh_cycle(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run one full cycle (aggregate, diff and commit the changes) and return the store's records."""
    path = resolve_output_folder(spark, output, "refresh")
    return open_and_refresh_store(
        TableFolder(spark, folder), as_of, path, stored_at
    ).records()


def cycle_stats(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run a cycle and return the new, updated, deleted and unchanged record counts for each store commit."""
    path = resolve_output_folder(spark, output, "refresh")
    return open_and_refresh_store(
        TableFolder(spark, folder), as_of, path, stored_at
    ).commit_stats()


def refresh(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run one full cycle and return its change feed: new and updated records, and deleted IDs."""
    path = resolve_output_folder(spark, output, "refresh")
    return open_and_refresh_store(
        TableFolder(spark, folder), as_of, path, stored_at
    ).feed()


def resume_after_stop(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Simulate crash recovery: stage a cycle without committing, reopen the store and run the next cycle twice."""
    tables = TableFolder(spark, folder)
    source = tables.circulation()
    interrupted_store = open_or_seed_store(
        tables, resolve_output_folder(spark, output, "recovery"), stored_at
    )
    stage_cycle(interrupted_store, interrupted_store.latest(), source, as_of)

    store = RecordStore(spark, interrupted_store.path)
    log_store_stats(store)
    run_cycle(store, source, as_of + DEFAULT_PAUSE)
    run_cycle(store, source, as_of + DEFAULT_PAUSE)
    changes = store.feed().select("biblionumber", "change_type")
    return (
        store.records()
        .join(changes, "biblionumber", "left")
        .fillna(UNCHANGED, "change_type")
    )


def apply_copy_changes(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Merge the copy change log into the copies table and return the result."""
    tables = TableFolder(spark, folder)
    copies = VersionedTable(
        spark,
        resolve_output_folder(spark, output, "copies"),
        COPIES,
        key=["itemnumber"],
    )
    if not copies.latest().number:
        copies.replace(tables["copies"])
    copies.merge(get_latest_changes(tables["copy_changes"]))
    return copies.read()


def incremental_refresh(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Build a store, refresh it incrementally from the copy change log and return the changed records."""
    tables = TableFolder(spark, folder)
    source = tables.circulation()
    store = RecordStore(
        spark, f"{resolve_output_folder(spark, output, 'refresh')}/store"
    )
    run_cycle(store, source, as_of)
    refresh_changed_records(store, source, tables["copy_changes"])
    return store.feed().select("biblionumber", "change_type", *RECORD_VALUES)


def incremental_cycle(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    days: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Return the record values ``days`` days after a full cycle, using the copy change log and expiry schedule."""
    tables = TableFolder(spark, folder)
    source = tables.circulation()
    store = RecordStore(
        spark, f"{resolve_output_folder(spark, output, 'refresh')}/store"
    )
    run_cycle(store, source, as_of)
    run_incremental_cycle(
        store, source, as_of + timedelta(days=days), tables["copy_changes"]
    )
    return store.records().drop("updated")
