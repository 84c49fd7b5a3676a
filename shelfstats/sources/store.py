"""Record store holding the latest record per title, the last cycle time and a change feed."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfstats.frames import literal_dataframe
from shelfstats.functions.lists import coalesce_record_lists
from shelfstats.functions.times import from_micros, to_micros
from shelfstats.schemas import (
    BIGINT,
    CHANGE_COUNTS,
    COPY_CHANGES,
    DELETED,
    NEW,
    RECORDS,
    TIMESTAMP,
    UPDATED,
    columns,
)
from shelfstats.sources.bucketed import BucketedTable
from shelfstats.sources.retention import (
    Freed,
    register_new_path,
    list_numbered_paths_below,
    release,
)
from shelfstats.sources.schedule import ExpirySchedule
from shelfstats.sources.versioned import Version, VersionedTable

_COUNT_COLUMNS = (*CHANGE_COUNTS, "n_total")
_COMMIT_STATS_SCHEMA = columns(
    commit_no=BIGINT, cycle_time=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)


class RecordStore:
    """Versioned record store at ``path``. A path that has never been written to is an empty store.

    A commit writes only the changed records. The same files serve as the change feed, so the records, the
    feed and the cycle time become visible atomically. All files are bucketed by title, so a cycle can diff
    them against a new summary without shuffling the stored records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._table = BucketedTable(spark, path, RECORDS, key=["biblionumber"])

    def latest(self) -> Version:
        """Return the latest committed version."""
        return self._table.latest()

    def version(self, number: int) -> Version:
        """Return the version with the given commit number, starting at 1. Raises if it has expired."""
        return self._table.version(number)

    def version_at(self, timestamp_micros: int) -> Version:
        """Return the latest version with a cycle time at or before the timestamp, or else the oldest retained one."""

        def is_after_timestamp(number: int) -> bool:
            mark = self.version(number).mark
            return mark is not None and mark > timestamp_micros

        latest_version = self.latest()
        oldest_number = self._table.oldest()
        offset = bisect_right(
            range(oldest_number + 1, latest_version.number + 1),
            False,
            key=is_after_timestamp,
        )
        return (
            self.version(oldest_number + offset)
            if latest_version.number
            else latest_version
        )

    def records(
        self, version: Version | None = None, *, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a version (default: latest), optionally filtered to the distinct ids in ``among``. Arrays are never null."""
        return self._table.read(version, among=among)

    def find(
        self, title_ids: Sequence[int], version: Version | None = None
    ) -> DataFrame:
        """Look up a few titles by id. Bucket pruning and row group skipping limit the data scanned."""
        return self.records(version).filter(col("biblionumber").isin(list(title_ids)))

    def size(self, version: Version | None = None) -> int:
        """Return the record count of a version (default: latest), using write metrics to avoid a Spark job."""
        version = version or self.latest()
        if "n_total" in version.notes or not version.number:
            return version.notes.get("n_total", 0)
        snapshot_counts = self._table.written_counts(version)
        return (
            snapshot_counts[NEW] if snapshot_counts else self.records(version).count()
        )

    def extracted_at(self) -> int | None:
        """Return the time of the last cycle that read the full source, in microseconds."""
        latest_version = self.latest()
        return latest_version.notes.get("extracted_at", latest_version.mark)

    def cycle_time(self) -> datetime | None:
        """Return the time of the last committed cycle, whether or not it changed any records."""
        mark = self.latest().mark
        return None if mark is None else from_micros(mark)

    def stats(self) -> DataFrame:
        """Return one row with ``last_updated`` (the cycle time truncated to seconds) and ``num_records``."""
        version = self.latest()
        row = (
            None
            if version.mark is None
            else from_micros(version.mark).replace(microsecond=0)
        ), self.size(version)
        return literal_dataframe(
            self.spark, [row], columns(last_updated=TIMESTAMP, num_records=BIGINT)
        )

    def commit_stats(self, limit: int = 100) -> DataFrame:
        """Return cycle times and write metrics for the last ``limit`` retained commits, without scanning records."""

        def build_stats_row(version: Version) -> tuple:
            counts = version.notes
            cycle_time = None if version.mark is None else from_micros(version.mark)
            if not version.change_folders:
                counts = dict.fromkeys(_COUNT_COLUMNS, 0) | dict.fromkeys(
                    ("n_new", "n_total"), self.size(version)
                )
            return version.number, cycle_time, *map(counts.get, _COUNT_COLUMNS)

        retained = range(self._table.oldest(), self.latest().number + 1)
        return literal_dataframe(
            self.spark,
            (build_stats_row(self.version(number)) for number in retained[-limit:]),
            _COMMIT_STATS_SCHEMA,
        )

    def write_snapshot(self, records: DataFrame, cycle_time: datetime) -> None:
        """Initialise an empty store from an external snapshot, preserving its ``updated`` timestamps."""
        if self.latest().number:
            raise FileExistsError(
                f"The store at {self.path} is in use; restore records into it instead"
            )
        self._table.replace(
            records.withColumns(coalesce_record_lists()), to_micros(cycle_time)
        )

    def stage(
        self,
        base_version: Version,
        changes: DataFrame,
        cycle_time: datetime | None = None,
        **notes: object,
    ) -> Version:
        """Write uncommitted changes on top of ``base_version``, with ``notes`` as the cycle's metadata.

        If ``cycle_time`` is omitted, the previous cycle's time and notes are preserved.
        """
        staged = self._table.stage_merge(
            base_version, changes, to_micros(cycle_time) if cycle_time else None
        )
        return replace(staged, notes=notes) if cycle_time else staged

    def staged_counts(self, staged: Version) -> dict[str, int]:
        """Return the new, updated, deleted, unchanged and total record counts of a staged version."""
        write_counts = self._table.written_counts(staged)
        previous_total = self.size(self.version(staged.number - 1))
        return {
            **{
                f"n_{change_type}": write_counts[change_type]
                for change_type in (NEW, UPDATED, DELETED)
            },
            "n_unchanged": previous_total
            - write_counts[UPDATED]
            - write_counts[DELETED],
            "n_total": previous_total + write_counts[NEW] - write_counts[DELETED],
        }

    def commit(self, staged: Version) -> dict[str, int]:
        """Commit staged changes and return their counts, which are also saved in the commit's notes.

        Raises if another commit was made after the changes were staged.
        """
        counts = self.staged_counts(staged)
        self._table.commit(replace(staged, notes={**staged.notes, **counts}))
        return counts

    def feed(self, version: Version | None = None) -> DataFrame:
        """Return the change feed of a version (default: latest). All records in a snapshot are marked as new."""
        version = version or self.latest()
        if version.change_folders:
            return self._table.changes(version)
        return self.records(version).withColumn("change_type", lit(NEW))

    def commits_after(
        self, number: int | None, *, with_snapshot: bool = False
    ) -> Iterator[Version]:
        """Return the commits after ``number`` for a change feed consumer, oldest first.

        The initial snapshot is skipped unless ``with_snapshot`` is set, as downstream systems already have its records.
        """
        return (
            v
            for v in self._table.versions_after(number)
            if with_snapshot or v.change_folders
        )

    def copy_changes(self) -> VersionedTable:
        """Return the table holding the latest change applied to each copy since the last full cycle."""
        path = f"{self.path}/copy_changes/{self.extracted_at()}"
        return VersionedTable(
            self.spark,
            register_new_path(self.spark, path),
            COPY_CHANGES,
            key=["itemnumber"],
        )

    def schedule(self) -> ExpirySchedule:
        """Return the expiry schedule for the loans read by the last full cycle. It may not have been built yet."""
        return ExpirySchedule(
            self.spark, f"{self.path}/schedules/{self.extracted_at()}"
        )

    def expire(self, keep: int, *, needed_from: int | None = None) -> Freed:
        """Expire old records and change feeds, retaining the last ``keep`` commits and all from ``needed_from`` onwards."""
        freed = self._table.expire(
            keep, needed_from=needed_from
        ) + self.schedule().expire(1)
        for folder in ("copy_changes", "schedules"):
            freed += release(
                self.spark,
                list_numbered_paths_below(
                    self.spark, f"{self.path}/{folder}", self.extracted_at() or 0
                ),
            )
        return freed
