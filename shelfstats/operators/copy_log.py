"""Operators for the change log (CDC) of the copies table. Changes are ordered by timestamp, then log position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, stack, unix_micros, when

from shelfstats.functions.copies import is_on_shelf
from shelfstats.operators.holdings import filter_on_shelf_copies
from shelfstats.operators.ordering import (
    get_latest_per_group,
    with_running_totals,
    with_lag,
)
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import COPIES, DELETED, UPDATED

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether the change deletes its copy."""
    return col("change_kind") == "delete"


def get_latest_changes(log: DataFrame) -> DataFrame:
    """Return the latest change for each copy, as a row of the copies table with a ``change_type``."""
    latest = get_latest_per_group(log, ["itemnumber"], CHANGE_ORDER)
    return latest.select(
        *COPIES.names,
        when(is_delete(), DELETED).otherwise(UPDATED).alias("change_type")
    )


def apply_copy_changes(copies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_changes``. Deleting an unknown copy is a no-op."""
    upserts = changes.filter(col("change_type") != DELETED).select(COPIES.names)
    return copies.join(changes, "itemnumber", "left_anti").unionByName(upserts)


def get_affected_titles(copies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the titles that a changed copy belongs to, either in ``copies`` or after any of its changes."""
    previous_titles = copies.join(changes, "itemnumber", "left_semi").select(
        "biblionumber"
    )
    return previous_titles.unionByName(changes.select("biblionumber")).distinct()


def filter_by_titles(
    df: DataFrame, titles: DataFrame, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose ``biblionumber`` is in ``titles``, which must be distinct."""
    return lookup_join(df, titles, "biblionumber", "left_semi", keys_like=keys_like)


def _compute_shelf_deltas(copies: DataFrame, log: DataFrame) -> DataFrame:
    """Emit a ``delta`` of +1 or -1 for a title whenever a copy is added to or removed from its home shelf."""
    on_shelf_title = when(~is_delete() & is_on_shelf(), col("biblionumber"))
    states = log.groupBy("itemnumber", "changed_at").agg(
        max_by(on_shelf_title, "change_id").alias("shelf")
    )
    initial = filter_on_shelf_copies(copies).join(
        log.select("itemnumber").distinct(), "itemnumber", "left_semi"
    )
    # The initial state has a null timestamp, so it sorts first.
    states = states.unionByName(
        initial.select("itemnumber", col("biblionumber").alias("shelf")),
        allowMissingColumns=True,
    )
    transitions = with_lag(
        states, ["itemnumber"], ["changed_at"], "shelf", "former_shelf"
    )
    deltas = stack(lit(2), "shelf", lit(1), "former_shelf", lit(-1)).alias(
        "biblionumber", "delta"
    )
    return transitions.select("changed_at", deltas).dropna()


def shelf_gaps(copies: DataFrame, log: DataFrame) -> DataFrame:
    """Return the intervals from a title's last copy leaving its home shelf until one returns.

    ``gap_end`` is null if none returns. Changes with the same timestamp are applied together, so swapping two
    copies does not create a gap.
    """
    initial_deltas = filter_on_shelf_copies(copies).select(
        "biblionumber", lit(1).alias("delta")
    )
    net_deltas = (
        _compute_shelf_deltas(copies, log)
        .unionByName(initial_deltas, allowMissingColumns=True)
        .groupBy("biblionumber", "changed_at")
        .agg(F.sum("delta").alias("delta"))
        .filter(col("delta") != 0)
    )
    shelf_counts = with_running_totals(
        net_deltas, ["biblionumber"], ["changed_at"], {"on_shelf": col("delta")}
    )
    is_gap_start = col("on_shelf") == 0
    is_gap_end = col("on_shelf") == col("delta")
    boundaries = shelf_counts.filter(
        col("changed_at").isNotNull() & (is_gap_start | is_gap_end)
    )
    intervals = with_lag(
        boundaries,
        ["biblionumber"],
        [-unix_micros("changed_at")],
        "changed_at",
        "gap_end",
    )
    return intervals.filter(is_gap_start).select(
        "biblionumber", col("changed_at").alias("gap_start"), "gap_end"
    )
