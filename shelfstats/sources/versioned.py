"""Atomic, idempotent writes on plain Parquet.

Each write goes to a new folder under ``data/`` and becomes visible only once a numbered file under ``commits/``
references it. An interrupted job therefore exposes no partial data, and no job overwrites its own input.
Upserts are merge-on-read: only changed rows are written, and reads apply them with an anti join. Single writer only.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from shelfstats import files
from shelfstats.frames import labelled_union, empty_dataframe, union_all
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import BIGINT, DELETED, STRING, UPDATED, columns
from shelfstats.sources.retention import (
    Freed,
    register_new_path,
    list_numbered_paths_below,
    release,
)

# Compaction threshold: this many folders of one tier are compacted into one, before read performance degrades.
MAX_FOLDERS = 12
_BUCKET_COLUMN = "key_bucket"


class ExpiredCommitError(LookupError):
    """Raised when a commit has expired and can no longer be read."""


@dataclass(frozen=True)
class Version:
    """Metadata for one version of a table. Version 0 is the empty table before any write."""

    number: int = 0
    row_folders: Sequence[str] = ()
    change_folders: Sequence[str] = ()
    mark: int | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    buckets: int = 0

    def covers(self, mark: int | None) -> bool:
        """Return whether this version already includes the write identified by ``mark``."""
        return mark is not None and self.mark is not None and mark <= self.mark

    def successor(self, mark: int | None, **overrides: Any) -> Self:
        """Return the next version. The current mark is preserved if ``mark`` is None."""
        return replace(
            self,
            number=self.number + 1,
            mark=self.mark if mark is None else mark,
            **overrides,
        )


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table that supports append, merge by ``key`` and overwrite.

    Every write takes an optional ``mark``, a monotonically increasing number such as a streaming batch id. A write
    at or below the committed mark is skipped, so an interrupted job is safe to rerun. Each file is sorted by
    ``sort_by``, or else by the key, to enable data skipping on those columns. With ``buckets``, rows are
    hash-partitioned into that many folders by the first key column; the first write fixes the bucket count.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    buckets: int = 0

    def oldest(self) -> int:
        """Return the number of the oldest commit that has not expired."""
        names = files.list_names(self.spark, f"{self.path}/oldest")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=1,
        )

    def version(self, number: int) -> Version:
        """Return the version created by commit ``number``. Raises if it has expired."""
        if 0 < number < self.oldest():
            raise ExpiredCommitError(f"Commit {number} of {self.path} has expired")
        return self._state(number)

    def latest(self) -> Version:
        """Return the latest version. Commit numbers are contiguous, so an exponential search avoids listing them."""
        number, step = self.oldest() - 1, 1
        while step:
            if files.exists(self.spark, self._commit_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self._state(number)

    def versions_after(self, number: int | None) -> Iterator[Version]:
        """Return the versions after ``number``, or all retained versions if it is None, oldest first."""
        return map(
            self.version,
            range(number + 1 if number else self.oldest(), self.latest().number + 1),
        )

    def expire(self, keep: int, *, needed_from: int | None = None) -> Freed:
        """Expire old commits and release their files, retaining the last ``keep`` and all from ``needed_from`` onwards.

        Commits are marked as expired first, so an interruption leaves none partially readable. Orphaned writes are also
        cleaned up: a folder is named after its target commit, and can never be committed once that number is taken.
        """
        if keep < 1:
            raise ValueError("The newest commit must be kept")
        latest_number = self.latest().number
        oldest_number = min(
            latest_number - keep + 1,
            latest_number if needed_from is None else needed_from,
        )
        if oldest_number > self.oldest():
            files.write_json_atomic(
                self.spark,
                register_new_path(
                    self.spark, f"{self.path}/oldest/{oldest_number:012d}.json"
                ),
                {},
            )
        retained = map(self._state, range(self.oldest(), latest_number + 1))
        referenced_folders = {
            folder
            for version in retained
            for folder in (*version.row_folders, *version.change_folders)
        }
        obsolete_paths = [
            f"{self.path}/data/{name}"
            for name in files.list_names(self.spark, f"{self.path}/data")
            if f"data/{name}" not in referenced_folders
            and name.rpartition("-")[0] <= f"{latest_number:012d}"
        ]
        for folder in ("commits", "oldest"):
            obsolete_paths += list_numbered_paths_below(
                self.spark, f"{self.path}/{folder}", self.oldest()
            )
        return release(self.spark, obsolete_paths)

    def read(
        self, version: Version | None = None, *, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a version of the table (default: latest).

        ``among`` holds distinct values of some columns and filters the rows with a semi join. The filter runs
        before changes are merged, so a few rows can be fetched without shuffling the table. For a bucketed
        table, only the buckets containing those values are scanned.
        """
        version = version or self.latest()
        buckets = self._buckets_of(among, version)
        pending_folders = list(version.change_folders)

        def filter_by_keys(rows: DataFrame, keys_like: DataFrame) -> DataFrame:
            return (
                rows
                if among is None
                else lookup_join(
                    rows, among, among.columns, "left_semi", keys_like=keys_like
                )
            )

        base_rows = self._scan(version.row_folders, self.schema, buckets)
        if pending_folders and not version.row_folders:
            # The initial merge is as large as the table, so use it as the base instead of aggregating it again.
            base_rows = _exclude_deletes(
                self._scan([pending_folders.pop(0)], self._change_schema, buckets)
            )
        rows = filter_by_keys(base_rows, base_rows)
        if pending_folders:
            change_dfs = [
                self._scan([folder], self._change_schema, buckets)
                for folder in pending_folders
            ]
            changes = self._net_changes(change_dfs)
            rows = rows.join(changes, list(self.key), "left_anti")
            rows = rows.unionByName(
                filter_by_keys(_exclude_deletes(changes), union_all(change_dfs))
            )
        return rows.select(self.schema.names)

    def changes(self, version: Version) -> DataFrame:
        """Return the rows written by the merge that created ``version``, with their ``change_type``."""
        return self._scan(version.change_folders[-1:], self._change_schema)

    def replace(
        self, rows: DataFrame, mark: int | None = None, **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. ``notes`` carry over to later versions."""
        version = self.latest()
        if not version.covers(mark):
            folders = [self._write(rows, self.schema, version)]
            notes = {**version.notes, **notes}
            version = self.commit(
                version.successor(
                    mark, row_folders=folders, change_folders=[], notes=notes
                )
            )
        return self.read(version)

    def append(self, rows: DataFrame, mark: int | None = None) -> DataFrame:
        """Append ``rows`` and read them back. A retry returns the rows appended by the first attempt."""
        version = self.latest()
        if version.change_folders:
            raise ValueError(
                f"{self.path} is merged into, and earlier changes would hide appended rows"
            )
        if not version.covers(mark):
            folders = [*self._folded(version), self._write(rows, self.schema, version)]
            version = self.commit(version.successor(mark, row_folders=folders))
        return self._scan(version.row_folders[-1:], self.schema)

    def merge(self, changes: DataFrame, mark: int | None = None) -> DataFrame:
        """Apply one change per key: ``change_type`` "deleted" deletes the row and any other value upserts it.

        Returns the changes read back from storage. A retry returns those of the first attempt.
        """
        version = self.latest()
        if not version.covers(mark):
            version = self.commit(self.stage_merge(version, changes, mark))
        return self.changes(version)

    def upsert(self, rows: DataFrame, mark: int | None = None) -> DataFrame:
        """Insert or update ``rows`` by key, using ``merge``."""
        return self.merge(rows.withColumn("change_type", lit(UPDATED)), mark).drop(
            "change_type"
        )

    def stage_merge(
        self, base_version: Version, changes: DataFrame, mark: int | None = None
    ) -> Version:
        """Write the files for a merge. They are not visible to readers until the returned version is committed."""
        if len(base_version.change_folders) >= MAX_FOLDERS:
            base_version = replace(
                base_version,
                row_folders=[self._rewrite(self.read(base_version), base_version)],
                change_folders=[],
            )
        folders = [
            *base_version.change_folders,
            self._write(changes, self._change_schema, base_version),
        ]
        return base_version.successor(mark, change_folders=folders)

    def commit(self, staged: Version) -> Version:
        """Commit a staged version. Raises if another commit was made after it was staged."""
        files.write_json_atomic(
            self.spark,
            register_new_path(self.spark, self._commit_file(staged.number)),
            asdict(staged),
        )
        return staged

    @property
    def _change_schema(self) -> StructType:
        return columns(self.schema, change_type=STRING)

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/commits/{number:012d}.json"

    def _state(self, number: int) -> Version:
        if number:
            return Version(**files.read_json(self.spark, self._commit_file(number)))
        return Version(buckets=self.buckets)

    def _bucket(self, version: Version) -> Column:
        key_field = self.schema[self.key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(version.buckets)
        )

    def _buckets_of(
        self, among: DataFrame | None, version: Version
    ) -> list[int] | None:
        if among is None or not version.buckets or self.key[0] not in among.columns:
            return None
        return [
            bucket
            for (bucket,) in among.select(self._bucket(version)).distinct().collect()
        ]

    def _new_folder(self, base_version: Version) -> str:
        return f"data/{base_version.number + 1:012d}-{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, schema: StructType, base_version: Version) -> str:
        folder = self._new_folder(base_version)
        partition_columns = list(self.partition_by)
        rows = rows.select(schema.names).to(schema)
        if base_version.buckets:
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket(base_version)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            partition_columns.append(_BUCKET_COLUMN)
        if sort_columns := self.sort_by or self.key:
            rows = rows.sortWithinPartitions(*partition_columns, *sort_columns)
        rows.write.partitionBy(*partition_columns).parquet(
            register_new_path(self.spark, f"{self.path}/{folder}")
        )
        return folder

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        read_schema = (
            schema if buckets is None else columns(schema, **{_BUCKET_COLUMN: BIGINT})
        )
        rows = union_all(
            self.spark.read.schema(read_schema).parquet(f"{self.path}/{folder}")
            for folder in folders
        )
        return (
            rows if buckets is None else rows.filter(col(_BUCKET_COLUMN).isin(buckets))
        ).select(schema.names)

    def _net_changes(self, change_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest change for each key."""
        if len(change_dfs) == 1:
            return change_dfs[0]
        values = struct(
            *(name for name in self._change_schema.names if name not in self.key)
        )
        by_key = labelled_union(dict(enumerate(change_dfs)), "position").groupBy(
            *self.key
        )
        return by_key.agg(max_by(values, "position").alias("last")).select(
            *self.key, "last.*"
        )

    def _folded(self, version: Version) -> list[str]:
        """Return the appended folders after tiered compaction, which limits write amplification."""
        folders = list(version.row_folders)
        count = version.number
        while count and count % MAX_FOLDERS == 0:
            folders[-MAX_FOLDERS:] = [
                self._rewrite(self._scan(folders[-MAX_FOLDERS:], self.schema), version)
            ]
            count //= MAX_FOLDERS
        return folders

    def _rewrite(self, rows: DataFrame, base_version: Version) -> str:
        """Compact rows into well-sized files, each covering one bucket or key range."""
        if not base_version.buckets:
            rows = (
                rows.repartitionByRange(*self.key)
                if self.key
                else rows.hint("rebalance")
            )
        return self._write(rows, self.schema, base_version)


def _exclude_deletes(changes: DataFrame) -> DataFrame:
    return changes.filter(col("change_type") != DELETED).drop("change_type")
