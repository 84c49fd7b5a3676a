"""Queries for branch and collection management."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstats.functions.times import months_before
from shelfstats.operators import branches, collection, popularity, usage
from shelfstats.operators.summary import title_summary
from shelfstats.plans.common import CYCLE_TIME, read_all_loans
from shelfstats.sources.tables import TableFolder


def branch_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the copies and titles that each branch holds, has available, or holds exclusively."""
    return branches.summarise_branch_holdings(TableFolder(spark, folder).stock())


def branch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise overlap between branch collections."""
    return branches.compute_branch_overlap(TableFolder(spark, folder)["stored_records"])


def branch_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Rank branches by greedy set cover, each step picking the one that adds the most available titles."""
    return branches.branch_cover(TableFolder(spark, folder)["stored_records"])


def top_available_by_branch(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Return the ten most popular titles available at each branch."""
    return popularity.top_available_by_branch(
        title_summary(TableFolder(spark, folder).circulation(), as_of)
    )


def unmet_demand(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Find titles with more holds than held copies, as candidates for purchase."""
    tables = TableFolder(spark, folder)
    return collection.find_unmet_demand(tables.stock(), read_all_loans(tables), as_of)


def idle_copies(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Find held copies with no loans in the last six months, as candidates for withdrawal."""
    tables = TableFolder(spark, folder)
    return collection.find_idle_copies(tables["copies"], read_all_loans(tables), as_of)


def rebalance_copies(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Suggest transfers of surplus copies to branches that recently lent the title and have none available."""
    tables = TableFolder(spark, folder)
    return collection.rebalance_copies(tables.stock(), read_all_loans(tables), as_of)


def stock_utilisation(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME, months: int = 6
) -> DataFrame:
    """Compute copy utilisation and the share of time out of stock per title and branch over the last ``months``."""
    tables = TableFolder(spark, folder)
    start = months_before(as_of, months)
    return usage.stock_utilisation(
        tables["copies"],
        read_all_loans(tables),
        tables["branchtransfers"],
        start,
        as_of,
    )


def hold_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending hold with the available or on-loan copy it would be allocated."""
    return usage.hold_queues(TableFolder(spark, folder).stock())
