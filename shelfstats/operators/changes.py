"""Change detection between the stored records and a freshly computed snapshot.

A *diff* has one row for every title in either snapshot. A *change feed* has only the changed titles, as records
with a ``change_type``; the values of a deleted title are null.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
)

from shelfstats.functions.lists import coalesce_record_lists, coalesce_empty
from shelfstats.functions.times import as_utc
from shelfstats.schemas import (
    DELETED,
    NEW,
    RECORD_LISTS,
    RECORD_VALUES,
    RECORDS,
    UNCHANGED,
    UPDATED,
)

_CHANGE_FLAG_COLUMNS = {
    "items_changed": "items_total",
    "month_changed": "checkouts_1m",
    "half_year_changed": "checkouts_6m",
    "branches_changed": "branches",
    "availability_changed": "availability",
}


def is_change(*change_types: str) -> Column:
    """Return whether the row's ``change_type`` is one of ``change_types``."""
    return col("change_type").isin(*change_types)


def diff_snapshots(
    stored: DataFrame, fresh: DataFrame, value_cols: Sequence[str] = RECORD_VALUES
) -> DataFrame:
    """Classify each title as new, updated, deleted or unchanged.

    The ``old`` and ``new`` structs hold the compared ``value_cols``, and are null if that snapshot lacks the title.
    Arrays are compared by position, and null equals empty. Other stored columns, such as ``updated``, pass through.
    """

    def pack_values(records: DataFrame, name: str) -> DataFrame:
        return (
            records.withColumns(coalesce_record_lists())
            .withColumn(name, struct(*value_cols))
            .drop(*value_cols)
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), NEW)
        .when(new.isNull(), DELETED)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATED)
    )
    joined = pack_values(stored, "old").join(
        pack_values(fresh, "new").select("biblionumber", new), "biblionumber", "full"
    )
    return joined.withColumn("change_type", change_type)


def flatten_diff(diff: DataFrame) -> DataFrame:
    """Flatten the structs of a diff into top-level columns, ``old_items_total`` through ``new_availability``."""
    values = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in RECORD_VALUES
    )
    return diff.select("biblionumber", "change_type", *values)


def build_change_feed(diff: DataFrame, as_of: datetime) -> DataFrame:
    """Return the new, updated and deleted titles of a diff, with ``updated`` set to ``as_of``."""
    updated = lit(as_utc(as_of)).alias("updated")
    return diff.filter(~is_change(UNCHANGED)).select(
        "biblionumber", updated, "new.*", "change_type"
    )


def merge_snapshot(diff: DataFrame, as_of: datetime) -> DataFrame:
    """Return the full snapshot after applying the diff. Unchanged records keep their ``updated`` timestamp."""
    updated = when(is_change(UNCHANGED), col("updated")).otherwise(lit(as_utc(as_of)))
    return diff.filter(col("new").isNotNull()).select(
        "biblionumber", updated.alias("updated"), "new.*"
    )


def get_changed_records(feed: DataFrame) -> DataFrame:
    """Return the new and updated records in a change feed."""
    return feed.filter(is_change(NEW, UPDATED)).select(RECORDS.names)


def get_deleted_keys(feed: DataFrame) -> DataFrame:
    """Return the ids of the deleted titles in a change feed or diff."""
    return feed.filter(is_change(DELETED)).select("biblionumber")


def find_titles_to_delete(stored: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the ids a cycle would delete (stored titles with no copies left), without computing a snapshot."""
    return stored.select("biblionumber").join(
        copies.select("biblionumber").distinct(), "biblionumber", "left_anti"
    )


def compute_change_stats(diff: DataFrame) -> DataFrame:
    """Return a single row with the count of each change type. ``n_total`` excludes deleted titles."""
    counts = (
        count_if(is_change(kind)).alias(f"n_{kind}")
        for kind in (NEW, UPDATED, DELETED, UNCHANGED)
    )
    return diff.agg(*counts, count("new").alias("n_total"))


def count_updates_by_changed_fields(diff: DataFrame) -> DataFrame:
    """Count updated titles by the combination of fields that changed.

    ``popularity_only`` flags updates where only checkout counts changed, so the notification is redundant.
    """
    flags = (
        (col("old")[field] != col("new")[field]).alias(flag)
        for flag, field in _CHANGE_FLAG_COLUMNS.items()
    )
    groups = (
        diff.filter(is_change(UPDATED))
        .groupBy(*flags)
        .agg(count("*").alias("n_titles"))
    )
    # Five flags give at most 31 groups. Collecting them into one row with their total avoids computing the diff twice.
    collected = groups.agg(
        collect_list(struct("*")).alias("groups"), F.sum("n_titles").alias("n_updated")
    )
    payload_changed = (
        col("items_changed") | col("branches_changed") | col("availability_changed")
    )
    return collected.select(inline("groups"), "n_updated").select(
        *_CHANGE_FLAG_COLUMNS,
        "n_titles",
        (col("n_titles") / col("n_updated")).alias("share"),
        (~payload_changed).alias("popularity_only"),
    )


def branch_change_feed(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return one row per title, list and branch that was gained or lost. The lists are compared as sets."""

    def pack_lists(records: DataFrame, name: str) -> DataFrame:
        return records.select("biblionumber", struct(*RECORD_LISTS).alias(name))

    differences = (
        struct(
            lit(name).alias("list_name"),
            array_except(
                col(present_in)[name], coalesce_empty(col(missing_from)[name])
            ).alias("codes"),
            lit(direction).alias("direction"),
        )
        for name in RECORD_LISTS
        for direction, present_in, missing_from in (
            ("gained", "new", "old"),
            ("lost", "old", "new"),
        )
    )
    return (
        pack_lists(stored, "old")
        .join(pack_lists(fresh, "new"), "biblionumber", "full")
        .select("biblionumber", inline(array(*differences)))
        .select(
            "biblionumber", "list_name", explode("codes").alias("branch"), "direction"
        )
    )


def extend_history(latest_versions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the SCD Type 2 versions that the change feeds open or close, each with its validity period.

    ``feeds`` has an increasing ``commit_no``, and ``latest_versions`` holds the latest known version of its titles.
    A title has at most one row per commit, which bounds the size of each window partition.
    """
    existing = latest_versions.withColumns(
        {"commit_no": lit(0), "change_type": lit(UNCHANGED)}
    )
    events = existing.unionByName(
        feeds.withColumnRenamed("updated", "valid_from"), allowMissingColumns=True
    )
    title_window = Window.partitionBy("biblionumber").orderBy("commit_no")
    version_increment = coalesce("version_no", is_change(NEW, UPDATED).cast("int"))
    versions = events.withColumns(
        {
            "version_no": F.sum(version_increment).over(title_window).cast("int"),
            "valid_to": coalesce("valid_to", lead("valid_from").over(title_window)),
        }
    )
    return versions.filter(~is_change(DELETED)).select(latest_versions.columns)
