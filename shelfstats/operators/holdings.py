"""Copy counts, holding branches and current availability per title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    raise_error,
    size,
    when,
)

from shelfstats.functions.copies import is_held, is_on_shelf, shelf_conditions
from shelfstats.functions.lists import names_where, coalesce_empty, collect_sorted_codes
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import Stock

NULL_TITLE_ERROR = "copies has a row with a null biblionumber"


def require_non_null_titles(copies: DataFrame) -> DataFrame:
    """Add a check that fails the job on a null ``biblionumber``. It is evaluated lazily as part of the scan."""
    null_error = raise_error(lit(NULL_TITLE_ERROR))
    return copies.withColumn("biblionumber", coalesce("biblionumber", null_error))


def filter_held_copies(copies: DataFrame) -> DataFrame:
    """Keep copies that count as part of a branch's collection."""
    return copies.filter(is_held())


def filter_on_shelf_copies(copies: DataFrame) -> DataFrame:
    """Keep copies that are on the shelf at their home branch and can be lent."""
    return copies.filter(is_on_shelf())


def get_active_titles(biblioitems: DataFrame) -> DataFrame:
    """Return the distinct titles with a catalogue entry that has not been soft-deleted."""
    return (
        biblioitems.filter(col("deleted_on").isNull()).select("biblionumber").distinct()
    )


def filter_open_transfers(transfers: DataFrame) -> DataFrame:
    """Keep transfers that have not arrived."""
    return transfers.filter(col("datearrived").isNull())


def _get_referenced_copy_ids(rows: DataFrame) -> DataFrame:
    return rows.filter(col("itemnumber").isNotNull()).select("itemnumber")


def filter_copies_of_active_titles(
    copies: DataFrame, biblioitems: DataFrame
) -> DataFrame:
    """Keep copies whose title is still in the catalogue."""
    return lookup_join(
        copies, get_active_titles(biblioitems), "biblionumber", "left_semi"
    ).select(copies.columns)


def exclude_reserved(copies: DataFrame, reserves: DataFrame) -> DataFrame:
    """Exclude copies assigned to a hold. Holds with no copy assigned yet are ignored."""
    return copies.join(
        _get_referenced_copy_ids(reserves).distinct(), "itemnumber", "left_anti"
    )


def exclude_in_transit(copies: DataFrame, transfers: DataFrame) -> DataFrame:
    """Exclude copies with any open transfer, even if later transfers have arrived."""
    return copies.join(
        _get_referenced_copy_ids(filter_open_transfers(transfers)).distinct(),
        "itemnumber",
        "left_anti",
    )


def get_available_copies(stock: Stock) -> DataFrame:
    """Return the item number, title id and home branch of each copy that can be borrowed now."""
    on_shelf = filter_on_shelf_copies(stock.copies).select(
        "itemnumber", "biblionumber", "homebranch"
    )
    unblocked = exclude_in_transit(
        exclude_reserved(on_shelf, stock.reserves), stock.branchtransfers
    )
    return filter_copies_of_active_titles(unblocked, stock.biblioitems)


def item_counts(copies: DataFrame) -> DataFrame:
    """Compute ``items_total`` per title, including lost, damaged and withdrawn copies."""
    return summarise_title_holdings(copies).select("biblionumber", "items_total")


def get_home_branches(copies: DataFrame) -> DataFrame:
    """Return the ``branches`` of each title that has a held copy."""
    return (
        filter_held_copies(copies)
        .groupBy("biblionumber")
        .agg(collect_sorted_codes("homebranch").alias("branches"))
    )


def _with_holding_flags(copies: DataFrame) -> DataFrame:
    """Collapse each copy's status columns into ``held`` and ``on_shelf`` to reduce shuffle size."""
    flags = is_held().alias("held"), is_on_shelf().alias("on_shelf")
    return require_non_null_titles(copies).select(
        "itemnumber", "biblionumber", "homebranch", *flags
    )


def _holding_aggregates() -> list[Column]:
    return [
        count("*").alias("items_total"),
        count_if("held").alias("held_copies"),
        collect_sorted_codes(when(col("held"), col("homebranch"))).alias("branches"),
    ]


def summarise_title_holdings(copies: DataFrame) -> DataFrame:
    """Compute ``items_total``, ``held_copies`` and ``branches`` for every title with a copy."""
    return (
        _with_holding_flags(copies).groupBy("biblionumber").agg(*_holding_aggregates())
    )


def available_branches(stock: Stock) -> DataFrame:
    """Return ``available_copies`` and ``availability`` for each title with at least one available copy.

    The catalogue is joined after aggregating to one row per title, so large titles cannot skew the join.
    """
    unreserved = exclude_reserved(filter_on_shelf_copies(stock.copies), stock.reserves)
    return (
        exclude_in_transit(unreserved, stock.branchtransfers)
        .groupBy("biblionumber")
        .agg(
            count("*").alias("available_copies"),
            collect_sorted_codes("homebranch").alias("availability"),
        )
        .join(get_active_titles(stock.biblioitems), "biblionumber")
    )


def get_blocked_copies(stock: Stock) -> DataFrame:
    """Return each copy with a hold or open transfer, with ``reserved`` and ``in_transit`` flags (true or null)."""
    reserved = _get_referenced_copy_ids(stock.reserves).withColumn(
        "reserved", lit(True)
    )
    in_transit = _get_referenced_copy_ids(
        filter_open_transfers(stock.branchtransfers)
    ).withColumn("in_transit", lit(True))
    return (
        reserved.unionByName(in_transit, allowMissingColumns=True)
        .groupBy("itemnumber")
        .agg(
            F.max("reserved").alias("reserved"), F.max("in_transit").alias("in_transit")
        )
    )


def _with_blocking_flags(copies: DataFrame, stock: Stock) -> DataFrame:
    return copies.join(get_blocked_copies(stock), "itemnumber", "left")


def _is_available() -> Column:
    return col("on_shelf") & col("reserved").isNull() & col("in_transit").isNull()


def _get_active_title_flags(stock: Stock) -> DataFrame:
    return get_active_titles(stock.biblioitems).withColumn("live", lit(True))


def summarise_title_stock(stock: Stock) -> DataFrame:
    """Combine ``summarise_title_holdings`` and ``available_branches`` for all titles in one scan of the copies."""
    is_available = _is_available()
    is_active = col("live")
    by_title = _with_blocking_flags(_with_holding_flags(stock.copies), stock).groupBy(
        "biblionumber"
    )
    return (
        by_title.agg(
            *_holding_aggregates(),
            count_if(is_available).alias("available_copies"),
            collect_sorted_codes(when(is_available, col("homebranch"))).alias(
                "availability"
            ),
        )
        .join(_get_active_title_flags(stock), "biblionumber", "left")
        .withColumns(
            {
                "available_copies": when(is_active, col("available_copies")).otherwise(
                    0
                ),
                "availability": coalesce_empty(when(is_active, col("availability"))),
            }
        )
        .drop("live")
    )


def summarise_branch_stock(stock: Stock) -> DataFrame:
    """Compute ``n_copies``, ``held_copies`` and ``available_copies`` per title and non-null home ``branch``."""
    return (
        _with_blocking_flags(_with_holding_flags(stock.copies), stock)
        .filter(col("homebranch").isNotNull())
        .groupBy("biblionumber", col("homebranch").alias("branch"))
        .agg(
            count("*").alias("n_copies"),
            count_if("held").alias("held_copies"),
            count_if(_is_available()).alias("available_copies"),
        )
        .join(_get_active_title_flags(stock), "biblionumber", "left")
        .withColumn(
            "available_copies", when(col("live"), col("available_copies")).otherwise(0)
        )
        .drop("live")
    )


def copy_status(stock: Stock) -> DataFrame:
    """Return every copy with ``held``, ``available`` and ``blockers``, the list of all reasons it is unavailable."""
    conditions = shelf_conditions() | {
        "title_not_live": col("live"),
        "reserved": col("reserved").isNull(),
        "in_transit": col("in_transit").isNull(),
    }
    blockers = names_where(
        {name: ~condition.eqNullSafe(True) for name, condition in conditions.items()}
    )
    flagged_copies = _with_blocking_flags(stock.copies, stock)
    return lookup_join(
        flagged_copies,
        _get_active_title_flags(stock),
        "biblionumber",
        "left",
        keys_like=stock.copies,
    ).select(
        *stock.copies.columns,
        is_held().eqNullSafe(True).alias("held"),
        (size(blockers) == 0).alias("available"),
        blockers.alias("blockers"),
    )
