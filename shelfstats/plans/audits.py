"""Data quality checks on the source tables and the stored records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import audits
from shelfstats.plans.common import CYCLE_TIME, read_all_loans
from shelfstats.sources.tables import TableFolder


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that the title summary drops or handles in unexpected ways."""
    return audits.source_audit(TableFolder(spark, folder).circulation())


def loan_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate loan ids and classify them as harmless duplicates or reused ids."""
    return audits.loan_conflicts(read_all_loans(TableFolder(spark, folder)))


def onloan_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find copies whose ``onloan`` value is inconsistent with the current loans."""
    tables = TableFolder(spark, folder)
    return audits.onloan_mismatches(tables.stock(), tables["issues"])


def stuck_transfers(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Find copies that have been in transit for over two weeks."""
    return audits.stuck_transfers(TableFolder(spark, folder).stock(), as_of)


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored records with unsorted lists, duplicate codes or inconsistent counts."""
    return audits.store_audit(TableFolder(spark, folder)["stored_records"])
