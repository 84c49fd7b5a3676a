"""A versioned table that stores each folder as a Spark bucketed table, allowing shuffle-free joins on the key.

All folders in a version share the same bucketing and are sorted by key, so applying changes and comparing the result
with another table both run per bucket. A filter on the key prunes the scan to one file per folder, and Parquet Bloom
filters skip the files that do not contain the key.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from shelfstats import files
from shelfstats.frames import empty_dataframe, union_all
from shelfstats.operators.skew import is_broadcastable, shuffle_partitions
from shelfstats.schemas import DELETED, NEW, UPDATED
from shelfstats.sources.retention import register_new_path
from shelfstats.sources.versioned import Version, VersionedTable

_LAYOUT_FILE = "_layout.json"
# Folders are immutable, so up to this many of their DataFrame plans are cached for later reads.
_MAX_OPENED_FILES = 50
# Each row group uses the smallest candidate Bloom filter (2 KB to 4 MB) that fits its keys.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
    "parquet.bloom.filter.candidates.number": "12",
}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog, but the entry is needed only to build the plan.
    """
    table_name = f"shelfstats_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A keyed table with one bucket per shuffle partition. The bucket count is recomputed on each full rewrite."""

    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def written_counts(self, version: Version) -> dict[str, int] | None:
        """Return row counts by ``change_type`` for a version's last write. A full write counts all rows as new."""
        folders = [*version.row_folders, *version.change_folders]
        return self._layout(folders[-1]).get("counts") if folders else None

    def _layout(self, folder: str) -> dict[str, Any]:
        """Read a folder's ``buckets`` and ``counts`` metadata, or ``{}`` if a plain ``VersionedTable`` wrote it."""
        path = f"{self.path}/{folder}/{_LAYOUT_FILE}"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def _buckets_for(self, df: DataFrame) -> int:
        """Return the bucket count: one per shuffle partition.

        The count is capped at the default parallelism if ``df`` is broadcastable, otherwise at Spark's bucket limit.
        """
        configured_max = int(
            self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        max_buckets = (
            self.spark.sparkContext.defaultParallelism
            if is_broadcastable(df)
            else configured_max
        )
        return min(shuffle_partitions(self.spark), max_buckets)

    def _write(self, df: DataFrame, schema: StructType, base_version: Version) -> str:
        folder = self._new_folder(base_version)
        is_change_set = "change_type" in schema.names
        base_folders = (
            [*base_version.row_folders, *base_version.change_folders]
            if is_change_set
            else []
        )
        n_buckets = (
            base_folders and self._layout(base_folders[0]).get("buckets")
        ) or self._buckets_for(df)

        # Observed counts are exact only in a job's final stage, where tasks are never double-counted.
        observation = Observation()
        change_type = col("change_type") if is_change_set else lit(NEW)
        metrics = (
            count_if(change_type == kind).alias(kind)
            for kind in (NEW, UPDATED, DELETED)
        )
        output_df = (
            df.select(schema.names)
            .to(schema)
            .repartition(n_buckets, *self.key)
            .observe(observation, *metrics)
        )

        path = files.qualify_path(
            self.spark, register_new_path(self.spark, f"{self.path}/{folder}")
        )
        options = {
            **_BLOOM_FILTER_OPTIONS,
            f"parquet.bloom.filter.enabled#{self.key[0]}": "true",
            "path": path,
        }
        with _temp_table_name(self.spark) as table_name:
            output_df.write.bucketBy(n_buckets, *self.key).sortBy(
                *self.key
            ).saveAsTable(table_name, "parquet", **options)
            self._plan(folder, table_name)
        files.write_json_atomic(
            self.spark,
            f"{path}/{_LAYOUT_FILE}",
            {"buckets": n_buckets, "counts": observation.get},
        )
        return folder

    def _rewrite(self, df: DataFrame, base_version: Version) -> str:
        return self._write(df, self.schema, base_version)

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        return (
            union_all(self._open(folder, schema) for folder in folders)
            if folders
            else empty_dataframe(self.spark, schema)
        )

    def _open(self, folder: str, schema: StructType) -> DataFrame:
        if (cached_df := self._opened.get(folder)) is not None:
            return cached_df
        if not (n_buckets := self._layout(folder).get("buckets")):
            return super()._scan([folder], schema)
        key_columns = ", ".join(self.key)
        path = files.qualify_path(self.spark, f"{self.path}/{folder}")
        bucket_spec = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {n_buckets:d} BUCKETS"
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION ?",
                [path],
            )
            return self._plan(folder, table_name)

    def _plan(self, folder: str, table_name: str) -> DataFrame:
        """Read a table, strip the table qualifier from its key columns and cache the plan.

        A union of tables preserves bucketing only if the key columns are unqualified. The optimizer would remove
        a plain alias, but keeps one that adds metadata.
        """
        df = self.spark.table(table_name)
        for key_column in self.key:
            df = df.withMetadata(key_column, {"bucketed": True})
        if len(self._opened) >= _MAX_OPENED_FILES:
            self._opened.clear()
        self._opened[folder] = df
        return df
