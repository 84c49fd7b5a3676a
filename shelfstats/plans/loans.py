"""Queries on loans and the popularity of titles."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfstats.jobs.exports import write_ledger
from shelfstats.jobs.refresh import DEFAULT_PAUSE
from shelfstats.operators import loans, popularity
from shelfstats.operators.ageing import CycleSchedule
from shelfstats.plans.common import CYCLE_TIME, read_all_loans, resolve_output_folder
from shelfstats.sources.schedule import ExpirySchedule
from shelfstats.sources.tables import TableFolder


def checkout_counts(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Count each title's distinct loans in the last month and the last six months."""
    tables = TableFolder(spark, folder)
    return loans.checkout_counts(read_all_loans(tables), tables["copies"], as_of)


def checkouts_1m(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Count each title's distinct loans in the last month, reading only that month."""
    tables = TableFolder(spark, folder)
    return loans.count_checkouts_in_window(
        read_all_loans(tables), tables["copies"], as_of, 1
    )


def checkouts_6m(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Count each title's distinct loans in the last six months."""
    tables = TableFolder(spark, folder)
    return loans.count_checkouts_in_window(
        read_all_loans(tables), tables["copies"], as_of, 6
    )


def recent_loans(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME, months: int = 6
) -> DataFrame:
    """Return the current and historical loan rows from the last ``months`` months."""
    return loans.filter_recent_loans(
        read_all_loans(TableFolder(spark, folder)), as_of, months
    )


def loans_with_title(spark: SparkSession, folder: str) -> DataFrame:
    """Join each loan row to its copy's title, dropping loans of unknown copies."""
    tables = TableFolder(spark, folder)
    return loans.loans_with_title(read_all_loans(tables), tables["copies"])


def union_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (loan id, title) pairs across current and historical loans."""
    tables = TableFolder(spark, folder)
    return loans.get_distinct_loans(read_all_loans(tables), tables["copies"])


def loan_ledger(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write a table of deduplicated loans by month, quarantining rows that reference unknown copies."""
    tables = TableFolder(spark, folder)
    ledger, _ = write_ledger(
        read_all_loans(tables),
        tables["copies"],
        resolve_output_folder(spark, output, "ledger"),
    )
    return ledger


def popularity_ranks(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Rank all titles by popularity, with the cumulative share of all loans."""
    counts = checkout_counts(spark, folder, as_of=as_of)
    return popularity.popularity_ranks(TableFolder(spark, folder)["copies"], counts)


def trending_titles(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Return the 100 titles with the largest increase in loans in the last month."""
    return popularity.trending_titles(checkout_counts(spark, folder, as_of=as_of))


def popularity_backfill(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Backfill each title's checkout counts as of the last twelve month ends."""
    tables = TableFolder(spark, folder)
    return popularity.popularity_backfill(
        read_all_loans(tables), tables["copies"], as_of
    )


def checkout_expiry_schedule(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    pause: timedelta = DEFAULT_PAUSE,
    output: str | None = None,
) -> DataFrame:
    """Return the future cycles at which loans expire from each title's checkout windows, with the new counts."""
    tables = TableFolder(spark, folder)
    schedule = ExpirySchedule(spark, resolve_output_folder(spark, output, "schedule"))
    schedule.plan(read_all_loans(tables), tables["copies"], CycleSchedule(as_of, pause))
    return schedule.rows().drop("cycle_no")


def peak_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent loans for each title."""
    tables = TableFolder(spark, folder)
    return popularity.peak_loans(read_all_loans(tables), tables["copies"])
