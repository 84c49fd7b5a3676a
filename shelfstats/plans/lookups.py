"""Queries on lookup requests to the record service."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfstats.jobs.refresh import run_cycle
from shelfstats.operators import lookups
from shelfstats.plans.common import (
    CYCLE_TIME,
    STORED_CYCLE_TIME,
    open_or_seed_store,
    resolve_output_folder,
    compute_pending_diff,
)
from shelfstats.sources.tables import TableFolder
from shelfstats.streaming.serving import RecordService


def lookup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each lookup request: the stored record, or the reason none was found."""
    tables = TableFolder(spark, folder)
    return lookups.lookup_records(tables["lookup_requests"], tables["stored_records"])


def serve_records(
    spark: SparkSession,
    folder: str,
    *,
    stored_at: datetime = STORED_CYCLE_TIME,
    cycle_days: Sequence[int] = (3, 6),
    output: str | None = None,
) -> DataFrame:
    """Run cycles ``cycle_days`` days after ``stored_at``, then serve the request stream with point-in-time lookups."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "serving")
    store = open_or_seed_store(tables, path, stored_at)
    source = tables.circulation()
    for days in cycle_days:
        run_cycle(store, source, stored_at + timedelta(days=days))
    return RecordService(store, path).drain(tables.stream("lookup_requests"))


def stale_lookups(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Count the requests per day for which the stored records and a fresh summary give different responses."""
    tables = TableFolder(spark, folder)
    return lookups.stale_lookups(
        tables["lookup_requests"], compute_pending_diff(tables, as_of)
    )
