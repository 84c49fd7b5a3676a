"""Queries on copies, holdings and availability, including the full title summary."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import copy_log, holdings, summary
from shelfstats.operators.loans import count_checkouts_in_window
from shelfstats.plans.common import CYCLE_TIME, read_all_loans
from shelfstats.sources.tables import TableFolder


def title_summary(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Summarise each title's copy count, holding branches, availability, and one- and six-month loan counts."""
    return summary.title_summary(TableFolder(spark, folder).circulation(), as_of)


def assemble_records(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Build the title summary from five separately computed metrics, to cross-check the single-pass plan."""
    tables = TableFolder(spark, folder)
    stock = tables.stock()
    loans = read_all_loans(tables)
    return summary.assemble_records(
        holdings.item_counts(stock.copies),
        holdings.get_home_branches(stock.copies),
        holdings.available_branches(stock),
        count_checkouts_in_window(loans, stock.copies, as_of, 1),
        count_checkouts_in_window(loans, stock.copies, as_of, 6),
    )


def title_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each title's copies, held copies and holding branches."""
    return holdings.summarise_title_holdings(TableFolder(spark, folder)["copies"])


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the copies of each title, regardless of status."""
    return holdings.item_counts(TableFolder(spark, folder)["copies"])


def home_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branches that hold each title."""
    return holdings.get_home_branches(TableFolder(spark, folder)["copies"])


def available_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branches where each title is currently available."""
    return holdings.available_branches(TableFolder(spark, folder).stock())


def copy_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each copy's held and available flags, with any reasons it is unavailable."""
    status = holdings.copy_status(TableFolder(spark, folder).stock())
    return status.select(
        "itemnumber", "biblionumber", "homebranch", "held", "available", "blockers"
    )


def shelf_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a title had no copy on its home shelf. Polling can miss these gaps."""
    tables = TableFolder(spark, folder)
    return copy_log.shelf_gaps(tables["copies"], tables["copy_changes"])


def holding_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the copies that count as part of a branch's collection."""
    return holdings.filter_held_copies(TableFolder(spark, folder)["copies"])


def shelf_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loanable copies that are on the shelf at their home branch."""
    return holdings.filter_on_shelf_copies(TableFolder(spark, folder)["copies"])


def live_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that have not been withdrawn from the catalogue."""
    return holdings.get_active_titles(TableFolder(spark, folder)["biblioitems"])


def open_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfers that are still in progress."""
    return holdings.filter_open_transfers(TableFolder(spark, folder)["branchtransfers"])


def items_of_live_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the copies whose title is still in the catalogue."""
    tables = TableFolder(spark, folder)
    return holdings.filter_copies_of_active_titles(
        tables["copies"], tables["biblioitems"]
    )


def without_reserved(spark: SparkSession, folder: str) -> DataFrame:
    """Return the copies that are not reserved by a hold."""
    tables = TableFolder(spark, folder)
    return holdings.exclude_reserved(tables["copies"], tables["reserves"])


def without_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the copies that are not in transit between branches."""
    tables = TableFolder(spark, folder)
    return holdings.exclude_in_transit(tables["copies"], tables["branchtransfers"])
