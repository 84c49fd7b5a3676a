"""Popularity rankings and historical loan metrics for titles."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from shelfstats.functions.times import as_utc, month_end, months_before
from shelfstats.operators.holdings import item_counts
from shelfstats.operators.loans import (
    get_latest_loan_dates,
    issued_by,
    issued_within,
    get_loan_intervals,
    filter_recent_loans,
)
from shelfstats.operators.ordering import (
    SLICE_COLUMN,
    sum_preceding_slices,
    with_running_totals,
    slice_window,
    assign_slices,
    cumulative_frame,
)
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize


def popularity_ranks(copies: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank every title that has a copy by its counts from ``checkout_counts``.

    Titles with equal six-month counts share a ``popularity_rank``; ``place`` breaks ties by the one-month
    count, then by id. ``running_share`` is the cumulative share of all loans up to and including that place.
    """
    titles = (
        copies.select("biblionumber")
        .distinct()
        .join(counts, "biblionumber", "left")
        .fillna(0)
    )
    order = [-col("checkouts_6m"), -col("checkouts_1m"), "biblionumber"]
    totals = {"place": lit(1), "loans_so_far": col("checkouts_6m")}
    numbered = materialize(with_running_totals(titles, [], order, totals))
    tie_groups = numbered.groupBy("checkouts_6m")
    ranks = materialize(
        tie_groups.agg(
            F.min("place").alias("popularity_rank"),
            F.sum("checkouts_6m").alias("loans"),
        )
    )
    running_share = try_divide(
        "loans_so_far", ranks.agg(F.sum("loans")).scalar()
    ).alias("running_share")
    return lookup_join(numbered, ranks, "checkouts_6m").select(
        *titles.columns, "popularity_rank", "place", running_share
    )


def top_available_by_branch(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most borrowed titles currently available at each branch.

    Spark applies the row number limit within each task first, so a large branch is never fully sorted.
    """
    window = Window.partitionBy("branch").orderBy(
        desc("checkouts_1m"), desc("checkouts_6m"), "biblionumber"
    )
    title_cols = ["biblionumber", "checkouts_1m", "checkouts_6m"]
    available = records.select(explode("availability").alias("branch"), *title_cols)
    return available.select(
        "branch", row_number().over(window).alias("place"), *title_cols
    ).filter(col("place") <= top_n)


def trending_titles(counts: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` titles by ``lift``: last month's loans divided by the average of the previous five months.

    Add-one smoothing on both terms keeps a single loan of an inactive title from ranking first.
    """
    recent = col("checkouts_1m")
    earlier = col("checkouts_6m") - col("checkouts_1m")
    scored = counts.filter(recent > 0).select(
        "biblionumber",
        recent,
        earlier.alias("earlier_checkouts"),
        (5 * (recent + 1) / (earlier + 5)).alias("lift"),
    )
    order = [-col("lift"), -recent, col("biblionumber")]
    entry = struct(*order, struct(*scored.columns).alias("title"))
    top_titles = (
        scored.orderBy(*order)
        .limit(top_n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_titles.select(posexplode("entries")).select(
        (col("pos") + 1).alias("place"), "col.title.*"
    )


def popularity_backfill(
    loans: DataFrame, copies: DataFrame, as_of: datetime, months: int = 12
) -> DataFrame:
    """Compute each title's checkout counts at the last ``months`` month ends up to ``as_of``.

    All periods are counted in a single aggregation, so loans are not duplicated per period.
    """
    start_offset = 0 if month_end(as_utc(as_of)) == as_utc(as_of) else 1
    month_ends = [
        month_end(months_before(as_of, offset))
        for offset in range(start_offset, start_offset + months)
    ]
    periods = (
        struct(
            lit(end).alias("as_of"),
            count_if(issued_by(end) & issued_within(end, 1)).alias("checkouts_1m"),
            count_if(issued_by(end) & issued_within(end, 6)).alias("checkouts_6m"),
        )
        for end in month_ends
    )
    return (
        get_latest_loan_dates(filter_recent_loans(loans, min(month_ends), 6), copies)
        .groupBy("biblionumber")
        .agg(array(*periods).alias("periods"))
        .select("biblionumber", inline("periods"))
        .filter(col("checkouts_6m") > 0)
    )


def peak_loans(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Compute each title's peak number of concurrent loans and the earliest time it was reached.

    Returns sort before issues with the same timestamp. A sweep line over each slice of a title's events gives the
    slice's net change and local peak; adding the loans still open from preceding slices gives the absolute peak.
    """
    title_loans = lookup_join(
        get_loan_intervals(loans),
        copies.select("itemnumber", "biblionumber"),
        "itemnumber",
        keys_like=loans,
    )
    tiebreaker = F.hash("issue_id", "itemnumber", "issuedate").alias("tie")
    intervals = materialize(
        title_loans.select("biblionumber", "issuedate", "returndate", tiebreaker)
    )
    endpoints = stack(lit(2), "issuedate", lit(1), "returndate", lit(-1)).alias(
        "at", "delta"
    )
    events = intervals.select("biblionumber", endpoints, "tie").dropna()
    group_keys = ["biblionumber"]
    order = ["at", "delta", "tie"]
    sliced, window = slice_window(
        assign_slices(events, group_keys, order), group_keys, order
    )
    earliest_peak = F.max(struct("out", "earliness")).alias("top")
    slice_peaks = (
        sliced.withColumns(
            {
                "out": F.sum("delta").over(cumulative_frame(window)),
                "earliness": -unix_micros("at"),
            }
        )
        .groupBy("biblionumber", SLICE_COLUMN)
        .agg(
            F.sum("delta").alias("net"),
            count_if(col("delta") > 0).alias("n_loans"),
            earliest_peak,
        )
        .select("*", "top.*")
        .withColumn("out", col("out") + sum_preceding_slices("net", ["biblionumber"]))
    )
    peaks = slice_peaks.groupBy("biblionumber").agg(
        F.sum("n_loans").alias("n_loans"), earliest_peak
    )
    return peaks.join(item_counts(copies), "biblionumber").select(
        "biblionumber",
        "items_total",
        "n_loans",
        col("top.out").alias("peak"),
        timestamp_micros(-col("top.earliness")).alias("peak_at"),
    )
