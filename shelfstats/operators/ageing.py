"""Compute when title checkout counts will change solely because loans age out of the rolling windows."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    datediff,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lit,
    pmod,
    sequence,
    stack,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from shelfstats.functions.times import (
    MICROS_PER_DAY,
    as_utc,
    months_before,
    to_micros,
    utc_date,
)
from shelfstats.operators.loans import get_latest_loan_dates
from shelfstats.operators.ordering import with_running_totals
from shelfstats.schemas import EXPIRY_SCHEDULE

# Lookback window in months for each count column.
WINDOWS = {"checkouts_1m": 1, "checkouts_6m": 6}


@dataclass(frozen=True)
class CycleSchedule:
    """An unbounded schedule of cycles at a fixed interval, with cycle 0 at ``start``."""

    start: datetime
    pause: timedelta

    def __post_init__(self) -> None:
        if self.pause <= timedelta(0):
            raise ValueError("Cycles need a pause between them")

    @property
    def pause_micros(self) -> int:
        """The interval between cycles in microseconds."""
        return self.pause // timedelta(microseconds=1)

    def last_by(self, timestamp: datetime) -> int:
        """Return the number of the last cycle at or before ``timestamp``."""
        return (as_utc(timestamp) - as_utc(self.start)) // self.pause

    def first_from(self, epoch_micros: Column) -> Column:
        """Return the number of the first cycle at or after ``epoch_micros``, or 0 if it is null."""
        ceil_numerator = epoch_micros - to_micros(self.start) + (self.pause_micros - 1)
        return greatest(
            call_function("div", ceil_numerator, lit(self.pause_micros)), lit(0)
        )


def _get_loan_window_intervals(loans: DataFrame) -> DataFrame:
    """Return the intervals when a loan is in each ``months`` window, from ``since`` (null if unbounded) to ``until``.

    A loan expires when the cutoff reaches it, on the same day of a later month. If that month is too short, it expires
    at month end. If the loan was issued on the last day of a shorter month, the cutoff is clamped back to that day at
    each remaining midnight of the expiry month, so the loan re-enters the window until its time of day.
    """
    day, months = col("day"), col("months")
    expiry_date = add_months(day, months)
    n_reentries = when(
        day == last_day(day), datediff(last_day(expiry_date), expiry_date)
    ).otherwise(0)
    midnight = (unix_date(expiry_date) + col("return_no")).cast(
        "bigint"
    ) * MICROS_PER_DAY
    is_expiry_clamped = dayofmonth(expiry_date) < dayofmonth(day)
    return (
        loans.select(
            "biblionumber",
            utc_date("issuedate").alias("day"),
            pmod(unix_micros("issuedate"), lit(MICROS_PER_DAY)).alias("time_of_day"),
            explode(lit(list(WINDOWS.values()))).alias("months"),
        )
        .withColumn("return_no", explode(sequence(lit(0), n_reentries)))
        .select(
            "biblionumber",
            "months",
            when(col("return_no") > 0, midnight).alias("since"),
            (
                midnight
                + when(is_expiry_clamped, MICROS_PER_DAY).otherwise(col("time_of_day"))
            ).alias("until"),
        )
    )


def build_expiry_schedule(
    loans: DataFrame, copies: DataFrame, schedule: CycleSchedule
) -> DataFrame:
    """Return one row per title and future cycle in which either checkout count changes, with both updated counts.

    Cost scales with the last six months of loans, not the number of cycles: each loan emits a +1 and a -1 delta
    per interval, and each title's running totals are computed in chunks to avoid skew from popular titles.
    """
    earliest_cutoff = months_before(schedule.start, max(WINDOWS.values())).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    intervals = _get_loan_window_intervals(
        get_latest_loan_dates(
            loans.filter(col("issuedate") > lit(earliest_cutoff)), copies
        )
    )
    entry_cycle = schedule.first_from(col("since"))
    exit_cycle = schedule.first_from(col("until"))
    deltas = intervals.select(
        "*",
        stack(lit(2), entry_cycle, lit(1), exit_cycle, lit(-1)).alias(
            "cycle_no", "step"
        ),
    )

    def sum_deltas(months: int) -> Column:
        return F.sum(when(col("months") == months, col("step")).otherwise(0)).alias(
            f"step_{months}"
        )

    delta_cols = {name: col(f"step_{months}") for name, months in WINDOWS.items()}
    changes = deltas.groupBy("biblionumber", "cycle_no").agg(
        *map(sum_deltas, WINDOWS.values())
    )
    changes = changes.filter(greatest(*map(F.abs, delta_cols.values())) > 0)
    cycle_time = timestamp_micros(
        to_micros(schedule.start) + col("cycle_no") * schedule.pause_micros
    )
    counts = with_running_totals(
        changes, ["biblionumber"], ["cycle_no"], delta_cols
    ).filter(col("cycle_no") > 0)
    return counts.withColumn("cycle_time", cycle_time).select(EXPIRY_SCHEDULE.names)
