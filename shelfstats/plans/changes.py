"""Dry-run queries that report what a refresh cycle would change without writing anything."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import changes
from shelfstats.operators.holdings import summarise_title_stock
from shelfstats.plans.common import CYCLE_TIME, compute_pending_diff
from shelfstats.sources.tables import TableFolder


def diff_snapshots(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Classify every title as new, updated, deleted or unchanged, with its before and after values."""
    return changes.flatten_diff(compute_pending_diff(TableFolder(spark, folder), as_of))


def merge_snapshot(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Return the snapshot of records that a cycle would produce."""
    return changes.merge_snapshot(
        compute_pending_diff(TableFolder(spark, folder), as_of), as_of
    )


def changed_records(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Return the records that a cycle would insert or update."""
    return changes.get_changed_records(
        changes.build_change_feed(
            compute_pending_diff(TableFolder(spark, folder), as_of), as_of
        )
    )


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids that a cycle would delete."""
    tables = TableFolder(spark, folder)
    return changes.find_titles_to_delete(tables["stored_records"], tables["copies"])


def change_stats(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Count the titles that a cycle would insert, update, delete and leave unchanged."""
    return changes.compute_change_stats(
        compute_pending_diff(TableFolder(spark, folder), as_of)
    )


def change_causes(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Count a cycle's updates, grouped by the fields that changed."""
    return changes.count_updates_by_changed_fields(
        compute_pending_diff(TableFolder(spark, folder), as_of)
    )


def branch_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that each branch has gained or lost since the stored cycle."""
    tables = TableFolder(spark, folder)
    return changes.branch_change_feed(
        tables["stored_records"], summarise_title_stock(tables.stock())
    )
