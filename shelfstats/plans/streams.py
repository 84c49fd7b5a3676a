"""Streaming queries that process all available input and then stop.

When rerun with the same ``output``, each query resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators.loans import union_loan_tables
from shelfstats.plans.common import CYCLE_TIME, resolve_output_folder
from shelfstats.sources.tables import TableFolder
from shelfstats.streaming.availability import Availability
from shelfstats.streaming.counts import BranchDailyLoans, CheckoutCounts, LookupTraffic
from shelfstats.streaming.replicas import GraphReplica, RecordReplica


def stream_checkout_counts(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    output: str | None = None
) -> DataFrame:
    """Maintain checkout counts per title from streams of current and past loans."""
    tables = TableFolder(spark, folder)
    job = CheckoutCounts(
        tables["copies"], as_of, resolve_output_folder(spark, output, "checkouts")
    )
    return job.drain(
        union_loan_tables(tables.stream("issues"), tables.stream("old_issues"))
    )


def stream_branch_daily_loans(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Maintain daily loan counts per branch from a stream of returned loans."""
    tables = TableFolder(spark, folder)
    job = BranchDailyLoans(
        tables["copies"], resolve_output_folder(spark, output, "daily-loans")
    )
    return job.drain(tables.stream("old_issues"))


def stream_availability(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Maintain each title's copy count and branches from a stream of copy changes."""
    tables = TableFolder(spark, folder)
    job = Availability(
        tables.stock(), resolve_output_folder(spark, output, "availability")
    )
    return job.drain(tables.stream("copy_changes"))


def stream_lookup_traffic(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Count streamed record lookup requests by status over one-hour sliding windows."""
    tables = TableFolder(spark, folder)
    job = LookupTraffic(
        tables["stored_records"], resolve_output_folder(spark, output, "traffic")
    )
    return job.drain(tables.stream("lookup_requests"))


def stream_record_import(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a replica of the store from a stream of JSON record documents."""
    job = RecordReplica(spark, resolve_output_folder(spark, output, "replica"))
    return job.drain(TableFolder(spark, folder).stream("record_lines"))


def stream_graph_updates(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Update the catalogue graph from a stream of accepted notifications and deletes."""
    tables = TableFolder(spark, folder)
    job = GraphReplica(
        tables["triples"], resolve_output_folder(spark, output, "graph-replica")
    )
    return job.drain(tables.stream("delivery_log"))
