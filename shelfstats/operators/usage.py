"""Stock utilisation metrics and allocation of copies to hold queues."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    col,
    count,
    greatest,
    least,
    lit,
    size,
    stack,
    unix_micros,
    when,
)

from shelfstats.functions.times import as_utc, to_micros
from shelfstats.operators.holdings import copy_status, filter_held_copies
from shelfstats.operators.loans import get_loan_intervals
from shelfstats.operators.ordering import with_row_number, with_running_totals
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import Stock
from shelfstats.workspace import materialize

_TITLE_BRANCH_KEYS = ["biblionumber", "branch"]


def _compute_usage_deltas(
    loans: DataFrame, transfers: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the net ``delta`` in each copy's open loans and transfers per ``at`` (microseconds since ``start``)."""
    period_start = lit(as_utc(start))
    period_end = lit(as_utc(end))
    intervals = get_loan_intervals(loans).select(
        "itemnumber", "issuedate", "returndate"
    )
    intervals = intervals.union(
        transfers.select("itemnumber", "datesent", "datearrived").dropna(
            subset="datesent"
        )
    )
    starts_at = greatest("issuedate", period_start)
    ends_at = least("returndate", period_end)
    return (
        intervals.filter(starts_at < ends_at)
        .select(
            "itemnumber",
            stack(lit(2), starts_at, lit(1), ends_at, lit(-1)).alias(
                "instant", "delta"
            ),
        )
        .groupBy("itemnumber", (unix_micros("instant") - to_micros(start)).alias("at"))
        .agg(F.sum("delta").alias("delta"))
    )


def _threshold_crossing(threshold: Column | int) -> Column:
    """Return 1 where the running count ``out`` rises to or past ``threshold``, -1 where it drops below it, else 0."""
    return (col("out") >= threshold).cast("int") - (
        col("out") - col("delta") >= threshold
    ).cast("int")


def stock_utilisation(
    copies: DataFrame,
    loans: DataFrame,
    transfers: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compute, per title and holding ``branch``, mean copy utilisation and the share of time with all copies out.

    One sweep-line pass merges each copy's overlapping loans and transfers, and a second counts the copies that are out.
    The time spent in a state is the sum of its exit times minus the sum of its entry times.
    """
    held = filter_held_copies(copies).select(
        "itemnumber", "biblionumber", col("homebranch").alias("branch")
    )
    held_counts = held.groupBy(*_TITLE_BRANCH_KEYS).agg(count("*").alias("held_copies"))
    totals = {"out": col("delta")}
    per_copy = with_running_totals(
        _compute_usage_deltas(loans, transfers, start, end),
        ["itemnumber"],
        ["at"],
        totals,
    )
    transitions = per_copy.select(
        "itemnumber", "at", _threshold_crossing(1).alias("delta")
    ).filter(col("delta") != 0)
    branch_transitions = lookup_join(
        transitions, lookup_join(held, held_counts, _TITLE_BRANCH_KEYS), "itemnumber"
    )
    per_title_branch = with_running_totals(
        branch_transitions, _TITLE_BRANCH_KEYS, ["at", "itemnumber"], totals
    )

    def share_of_period(state_delta: Column) -> Column:
        micros = F.sum((-state_delta * col("at")).cast("decimal(28,0)"))
        return micros.cast("double") / (to_micros(end) - to_micros(start))

    shares = per_title_branch.groupBy(*_TITLE_BRANCH_KEYS).agg(
        (share_of_period(col("delta")) / F.max("held_copies")).alias("out_share"),
        share_of_period(_threshold_crossing(col("held_copies"))).alias("empty_share"),
    )
    return held_counts.join(shares, _TITLE_BRANCH_KEYS, "left").fillna(0.0)


def hold_queues(stock: Stock) -> DataFrame:
    """Return each unassigned hold with its position in its title's queue and the copy it would be allocated.

    Holds are ordered by id. Available copies are allocated by item number, then copies blocked only by a loan by due
    date. ``empties_branch`` is true when holds take all of the title's available copies at the copy's branch.
    """
    pending_holds = (
        stock.reserves.filter(col("itemnumber").isNull())
        .select("reserve_id", "biblionumber")
        .dropna()
    )
    hold_counts = pending_holds.groupBy("biblionumber").agg(count("*").alias("n_holds"))
    eligible = copy_status(stock).filter(size(array_remove("blockers", "on_loan")) == 0)
    eligible = eligible.selectExpr(
        "biblionumber", "itemnumber", "homebranch AS branch", "onloan AS due_on"
    )
    candidates = lookup_join(
        eligible, hold_counts, "biblionumber", keys_like=stock.copies
    )
    # Available copies have a null due date, so they sort first.
    ranked = materialize(
        with_row_number(
            candidates, ["biblionumber"], ["due_on", "itemnumber"], "queue_place"
        )
    )

    is_allocated = col("queue_place") <= col("n_holds")
    is_available = col("due_on").isNull()
    branch_flags = (
        ranked.filter(is_available)
        .groupBy(*_TITLE_BRANCH_KEYS)
        .agg(bool_and(is_allocated).alias("all_taken"))
    )
    allocations = lookup_join(
        ranked.filter(is_allocated), branch_flags, _TITLE_BRANCH_KEYS, "left"
    )
    status = (
        when(col("itemnumber").isNull(), "no_copy")
        .when(is_available, "ready")
        .otherwise("awaiting_return")
    )
    queue = with_row_number(
        pending_holds, ["biblionumber"], ["reserve_id"], "queue_place"
    )
    return queue.join(allocations, ["biblionumber", "queue_place"], "left").select(
        *queue.columns,
        "itemnumber",
        "branch",
        "due_on",
        status.alias("status"),
        (is_available & col("all_taken")).eqNullSafe(True).alias("empties_branch"),
    )
