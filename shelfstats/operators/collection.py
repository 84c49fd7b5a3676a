"""Collection management reports: candidates for purchase, weeding and transfer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    element_at,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfstats.frames import union_all
from shelfstats.functions.times import months_before
from shelfstats.operators.holdings import (
    get_available_copies,
    filter_held_copies,
    summarise_title_stock,
)
from shelfstats.operators.loans import (
    count_checkouts_in_window,
    loans_with_branch,
    filter_recent_loans,
)
from shelfstats.operators.ordering import with_row_number
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import Stock
from shelfstats.workspace import materialize


def find_unmet_demand(stock: Stock, loans: DataFrame, as_of: datetime) -> DataFrame:
    """Return the titles with more holds than held copies, including titles with no copies at all."""
    holds = (
        stock.reserves.dropna(subset="biblionumber")
        .groupBy("biblionumber")
        .agg(count("*").alias("n_holds"))
    )
    supply = summarise_title_stock(stock).select(
        "biblionumber", "held_copies", "available_copies"
    )
    return (
        holds.join(supply, "biblionumber", "left")
        .join(
            count_checkouts_in_window(loans, stock.copies, as_of, 1),
            "biblionumber",
            "left",
        )
        .fillna(0)
        .filter(col("n_holds") > col("held_copies"))
        .withColumn("holds_per_copy", try_divide("n_holds", "held_copies"))
    )


def find_idle_copies(copies: DataFrame, loans: DataFrame, as_of: datetime) -> DataFrame:
    """Return held copies that are not on loan and have not been lent for six months, flagging a title's only copy."""
    held = filter_held_copies(copies)
    last_issued = col("last_issued")
    idle = (
        held.filter(col("onloan").isNull())
        .join(
            loans.groupBy("itemnumber").agg(F.max("issuedate").alias("last_issued")),
            "itemnumber",
            "left",
        )
        .filter(last_issued.isNull() | (last_issued <= lit(months_before(as_of, 6))))
        .select("itemnumber", "biblionumber", "homebranch", last_issued)
    )
    title_stats = (
        held.groupBy("biblionumber")
        .agg((count("*") == 1).alias("is_last_copy"))
        .join(
            count_checkouts_in_window(loans, copies, as_of, 6), "biblionumber", "left"
        )
    )
    return lookup_join(idle, title_stats, "biblionumber", keys_like=copies).select(
        *idle.columns,
        zeroifnull("checkouts_6m").alias("title_checkouts_6m"),
        "is_last_copy"
    )


def _find_shortages(available: DataFrame, recent_loans: DataFrame) -> DataFrame:
    """Return the titles that have recent loans but no available copy at one or more branches.

    ``short`` lists those branches by descending demand, and ``kept`` lists the copy each other branch retains.
    Both arrays have at most one entry per branch.
    """
    supply = available.select(
        "biblionumber", col("homebranch").alias("branch"), "itemnumber"
    )
    demand = recent_loans.select("biblionumber", "branch", "issue_id").distinct()
    branch_stats = (
        union_all([supply, demand])
        .groupBy("biblionumber", "branch")
        .agg(F.min("itemnumber").alias("kept"), count("issue_id").alias("recent_loans"))
    )
    shortage = when(
        col("kept").isNull(), struct(-col("recent_loans"), "branch", "recent_loans")
    )
    return (
        branch_stats.groupBy("biblionumber")
        .agg(
            collect_list("kept").alias("kept"),
            sort_array(collect_list(shortage)).alias("short"),
        )
        .filter(size("short") > 0)
    )


def rebalance_copies(stock: Stock, loans: DataFrame, as_of: datetime) -> DataFrame:
    """Propose transfers of surplus copies to branches that lent the title in the last month and have none available.

    Each branch retains its available copy with the lowest ``itemnumber``. The remaining copies, ordered by
    ``itemnumber``, are matched to the branches with a shortage in descending order of recent loans.
    """
    available = materialize(get_available_copies(stock))
    shortages = _find_shortages(
        available, loans_with_branch(filter_recent_loans(loans, as_of, 1), stock.copies)
    )
    surplus = lookup_join(available, shortages, "biblionumber").filter(
        ~array_contains("kept", col("itemnumber"))
    )
    destination = element_at("short", col("turn").cast("int"))
    return (
        with_row_number(surplus.drop("kept"), ["biblionumber"], ["itemnumber"], "turn")
        .filter(col("turn") <= size("short"))
        .select(
            "itemnumber",
            "biblionumber",
            col("homebranch").alias("from_branch"),
            destination["branch"].alias("to_branch"),
            destination["recent_loans"].alias("recent_loans"),
        )
    )
