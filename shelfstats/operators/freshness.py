"""Data freshness: the latency from source change to publication, and how the polling interval affects it."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shelfstats.frames import union_all
from shelfstats.functions.times import to_micros, utc_date
from shelfstats.operators.copy_log import CHANGE_ORDER, is_delete
from shelfstats.operators.deliveries import is_successful
from shelfstats.operators.holdings import copy_status
from shelfstats.operators.loans import get_latest_loan_dates
from shelfstats.operators.ordering import (
    get_latest_per_group,
    with_running_totals,
    with_lag,
)
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import NOTIFY, Stock
from shelfstats.workspace import materialize

_CYCLE_KEYS = ["pause_minutes", "cycle_time"]
# A title's state is represented by copy counts: total, held per branch and available per branch.
_COUNTER_KEYS = ["biblionumber", "counter"]
_ALL_COPIES = "all"
# Tie-break order for equal timestamps: a simultaneous notification publishes a loan before any failure can delay it.
_LOAN, _ACCEPTED, _FAILED = range(3)


def _counters() -> Column:
    """Return the names of the title counters that a row from ``copy_status`` increments."""
    per_branch = (
        when(col(state), concat(lit(f"{state} "), "homebranch"))
        for state in ("held", "available")
    )
    return array_compact(array(lit(_ALL_COPIES), *per_branch))


def _compute_counter_deltas(
    stock: Stock, changes: DataFrame, initial_status: DataFrame
) -> DataFrame:
    """Compute the ``delta`` of each counter between consecutive cycles."""
    latest = get_latest_per_group(changes, [*_CYCLE_KEYS, "itemnumber"], CHANGE_ORDER)
    state = struct("biblionumber", _counters().alias("counters"))
    states = copy_status(replace(stock, copies=latest)).withColumn(
        "state", when(~is_delete(), state)
    )
    changed_copies = changes.select("pause_minutes", "itemnumber").distinct()
    # The initial state has a null cycle time, so it sorts first.
    timeline = union_all(
        [
            states,
            initial_status.withColumn("state", state).join(
                changed_copies, "itemnumber"
            ),
        ]
    )
    keys = ["pause_minutes", "itemnumber"]
    transitions = with_lag(
        timeline.select(*keys, "cycle_time", "state"),
        keys,
        ["cycle_time"],
        "state",
        "former",
    )
    return (
        transitions.filter(col("cycle_time").isNotNull())
        .select(
            *_CYCLE_KEYS,
            stack(lit(2), "state", lit(1), "former", lit(-1)).alias("side", "delta"),
        )
        .select(
            *_CYCLE_KEYS,
            "side.biblionumber",
            explode("side.counters").alias("counter"),
            "delta",
        )
        .groupBy(*_CYCLE_KEYS, *_COUNTER_KEYS)
        .agg(F.sum("delta").alias("delta"))
        .filter(col("delta") != 0)
    )


def polling_tradeoff(
    stock: Stock, log: DataFrame, anchor: datetime, intervals: Sequence[int]
) -> DataFrame:
    """Compute the mean wait and the counts of titles to publish, per polling interval and cycle with changes.

    ``intervals`` are in minutes, and cycles run at whole multiples of the interval from ``anchor``. State is tracked
    incrementally: a title is new, updated or deleted when its total copy count changes, or when a branch's count
    changes to or from zero.
    """
    changed_at = unix_micros("changed_at")
    interval_micros = col("pause_minutes").cast("bigint") * 60_000_000
    wait_micros = pmod(to_micros(anchor) - changed_at, interval_micros)
    changes = materialize(log.distinct()).withColumn(
        "pause_minutes", explode(lit(sorted(set(intervals))))
    )
    changes = changes.withColumn(
        "cycle_time", timestamp_micros(changed_at + wait_micros)
    )
    mean_wait = (
        F.sum(wait_micros.cast("decimal(28,0)")).cast("double") / count("*") / 1e6
    )
    cycles = changes.groupBy(*_CYCLE_KEYS).agg(
        count("*").alias("n_changes"), mean_wait.alias("mean_wait_seconds")
    )

    initial = materialize(
        copy_status(stock).select(
            "itemnumber", "biblionumber", "homebranch", "held", "available"
        )
    )
    deltas = materialize(_compute_counter_deltas(stock, changes, initial))
    initial_counts = (
        initial.select("biblionumber", explode(_counters()).alias("counter"))
        .groupBy(*_COUNTER_KEYS)
        .agg(count("*").alias("delta"))
        .join(deltas.select("pause_minutes", *_COUNTER_KEYS).distinct(), _COUNTER_KEYS)
    )
    timelines = union_all([deltas, initial_counts])
    totals = with_running_totals(
        timelines,
        ["pause_minutes", *_COUNTER_KEYS],
        ["cycle_time"],
        {"level": col("delta")},
    )

    is_total = col("counter") == _ALL_COPIES
    was_zero = col("level") == col("delta")
    is_zero = col("level") == 0
    title_counts = (
        totals.filter(col("cycle_time").isNotNull() & (is_total | was_zero | is_zero))
        .groupBy(*_CYCLE_KEYS, "biblionumber")
        .agg(
            bool_or(is_total & was_zero).alias("is_new"),
            bool_or(is_total & is_zero).alias("is_gone"),
        )
        .groupBy(*_CYCLE_KEYS)
        .agg(
            count_if("is_new").alias("n_new"),
            count_if(~col("is_new") & ~col("is_gone")).alias("n_updated"),
            count_if("is_gone").alias("n_deleted"),
        )
    )
    return cycles.join(title_counts, _CYCLE_KEYS, "left").fillna(0)


def _compute_loan_lags(
    loans: DataFrame, copies: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute ``loan_date``, ``lag`` and ``held_up`` for each loan within the time range of a delivery log.

    A loan, the failures that delay it and the notification that publishes it share the same count of prior
    accepted notifications for their title. Using that count as a join key avoids a range join on time.
    """
    min_micros, max_micros = log.agg(
        F.min(unix_micros("sent_at")), F.max(unix_micros("sent_at"))
    ).first()
    start, end = (
        timestamp_micros(lit(micros).cast("bigint"))
        for micros in (min_micros, max_micros)
    )
    period_loans = get_latest_loan_dates(
        loans.filter(col("issuedate") >= start), copies
    ).filter(col("issuedate") <= end)
    outcome = when(is_successful(), _ACCEPTED).otherwise(_FAILED)
    notifications = log.filter(col("request_kind") == NOTIFY).select(
        "biblionumber", "sent_at", outcome, lit(0)
    )
    events = period_loans.select(
        "biblionumber", "issuedate", lit(_LOAN), "issue_id"
    ).union(notifications.distinct())

    event_time = col("at")
    event_type = col("event")
    run_keys = ["biblionumber", "run"]
    accepted = (event_type == _ACCEPTED).cast("int")
    order = ["at", "event", "tie"]
    totals = with_running_totals(
        events.toDF("biblionumber", *order),
        ["biblionumber"],
        order,
        {"accepted": accepted},
    )
    events = materialize(
        totals.select(
            "biblionumber",
            (col("accepted") - accepted).alias("run"),
            event_time,
            event_type,
        )
    )
    sent_at, failed_at = (
        F.max(when(event_type == outcome, event_time))
        for outcome in (_ACCEPTED, _FAILED)
    )
    runs = (
        events.filter(event_type != _LOAN)
        .groupBy(*run_keys)
        .agg(sent_at.alias("sent"), failed_at.alias("failed"))
    )
    return lookup_join(
        events.filter(event_type == _LOAN), runs, run_keys, "left"
    ).select(
        utc_date(event_time).alias("loan_date"),
        call_function(
            "div", unix_micros("sent") - unix_micros(event_time), lit(1_000_000)
        ).alias("lag"),
        (col("failed") >= event_time).alias("held_up"),
    )


def notification_lag(
    loans: DataFrame,
    copies: DataFrame,
    log: DataFrame,
    sla: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute, per issue date, how many loans were published, how many within ``sla``, and the lag percentiles.

    A loan is published by the first accepted notification for its title at or after its issue time, and counts as
    held up if an attempt failed in between. The median and 95th percentile lags are exact, in whole seconds.
    """
    lag, n_loans = col("lag"), col("n_loans")
    by_lag = _compute_loan_lags(loans, copies, log).groupBy("loan_date", "lag")
    by_lag = materialize(
        by_lag.agg(count("*").alias("n_loans"), count_if("held_up").alias("n_held_up"))
    )
    daily_counts = by_lag.groupBy("loan_date").agg(
        F.sum(n_loans).alias("n_loans"),
        F.sum(when(lag.isNotNull(), n_loans).otherwise(0)).alias("n_published"),
        F.sum(when(lag <= sla.total_seconds(), n_loans).otherwise(0)).alias(
            "n_on_time"
        ),
        F.sum("n_held_up").alias("n_held_up"),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("so_far") >= percent * col("n_published"), lag)
        ).alias(f"p{percent}_seconds")

    cumulative = with_running_totals(
        by_lag.dropna(), ["loan_date"], ["lag"], {"so_far": n_loans}
    )
    cumulative = lookup_join(
        cumulative,
        daily_counts.select("loan_date", "n_published"),
        "loan_date",
        keys_like=by_lag,
    )
    return daily_counts.join(
        cumulative.groupBy("loan_date").agg(percentile(50), percentile(95)),
        "loan_date",
        "left",
    )
