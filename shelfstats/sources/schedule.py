"""Precomputed future changes to checkout counts, stored so a cycle can look up its changes without scanning loans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfstats.frames import labelled_union
from shelfstats.functions.times import from_micros, to_micros
from shelfstats.operators.ageing import CycleSchedule, build_expiry_schedule
from shelfstats.schemas import DELETED, EXPIRY_SCHEDULE, UPDATED
from shelfstats.sources.retention import Freed, register_new_path
from shelfstats.sources.versioned import VersionedTable
from shelfstats.workspace import materialize, temporary_steps

_KEY_COLUMNS = ["cycle_no", "biblionumber"]


class ExpirySchedule:
    """The expiry schedule at ``path``, range-partitioned by cycle so that reading a short period skips most rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, EXPIRY_SCHEDULE, key=_KEY_COLUMNS)

    def timetable(self) -> CycleSchedule | None:
        """Return the cycle schedule this table was built for, or ``None`` if it has not been built."""
        metadata = self._table.latest().notes
        return (
            CycleSchedule(
                from_micros(metadata["start"]),
                timedelta(microseconds=metadata["pause"]),
            )
            if metadata
            else None
        )

    def rows(self) -> DataFrame:
        """Return the full expiry schedule."""
        return self._table.read()

    def due(self, after: datetime, until: datetime) -> DataFrame:
        """Return the rows for cycles between ``after`` (exclusive) and ``until`` (inclusive)."""
        if not (cycle_schedule := self.timetable()):
            return self.rows()
        return self.rows().filter(
            col("cycle_no").between(
                cycle_schedule.last_by(after) + 1, cycle_schedule.last_by(until)
            )
        )

    def plan(
        self, loans: DataFrame, copies: DataFrame, cycle_schedule: CycleSchedule
    ) -> None:
        """Build the expiry schedule from ``loans``, overwriting any existing one."""
        register_new_path(self._table.spark, self._table.path)
        with temporary_steps():
            partitioned_df = materialize(
                build_expiry_schedule(loans, copies, cycle_schedule)
            ).repartitionByRange(*_KEY_COLUMNS)
            self._table.replace(
                partitioned_df,
                start=to_micros(cycle_schedule.start),
                pause=cycle_schedule.pause_micros,
            )

    def revise(self, titles: DataFrame, loans: DataFrame, copies: DataFrame) -> None:
        """Recompute the schedule for the given distinct ``titles`` and delete their stale rows.

        ``copies`` must include all current copies of those titles, since loans count toward a copy's current title.
        """
        with temporary_steps():
            recomputed_df = materialize(
                build_expiry_schedule(loans, copies, self.timetable())
            )
            stale_df = self._table.read(among=titles).join(
                recomputed_df, _KEY_COLUMNS, "left_anti"
            )
            self._table.merge(
                labelled_union(
                    {UPDATED: recomputed_df, DELETED: stale_df}, "change_type"
                )
            )

    def expire(self, keep: int) -> Freed:
        """Expire all but the last ``keep`` versions."""
        return self._table.expire(keep)
