"""Document DataFrame helpers shared by several operators. All of them run in the JVM."""

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    translate,
    xxhash64,
)

from shelfstats.frames import literal_dataframe
from shelfstats.operators.key_filter import split_by_bloom_filter
from shelfstats.schemas import BIGINT, columns
from shelfstats.workspace import materialize

MAX_CLASSES = 1_000
_HASH_RANGE = 1 << 53
# Rows are numbered in buckets. These set the approximate bucket limit across all cells and the minimum target size.
_MAX_BUCKETS = 65_536
_MIN_BUCKET_ROWS = 100


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return ``doc_id`` as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Build a ``key`` of id and text hash for joining results back to their rows, even with null or duplicate ids."""
    return struct(document_id(), xxhash64(sanitized_text()).alias("text_hash")).alias(
        "key"
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and the full ``row``, nested in a struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def row_hash() -> Column:
    """Hash all values of the ``row`` struct, regardless of type, into a column named ``lot``."""
    return xxhash64(col("row").cast("string")).alias("lot")


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in ``rejected``, preserving all columns."""
    rejected_keys = materialize(rejected.select("key").distinct())
    unmatched, candidates = split_by_bloom_filter(
        keyed_rows(docs), rejected_keys, "key"
    )
    return unmatched.union(candidates.join(rejected_keys, "key", "left_anti")).select(
        "row.*"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bounded_sample(df: DataFrame, class_cols: Sequence[str], limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows per class by a hash of all their values, numbering them as ``draw``.

    The classes (at most ``MAX_CLASSES``) are counted first, so that only slightly more rows than needed reach the
    shuffle. This holds regardless of duplicate ids, null ids or duplicate rows.
    """
    group = struct(*class_cols).alias("group")
    sample_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    class_counts = df.groupBy(group).count()
    count_rows = class_counts.limit(MAX_CLASSES + 1).collect()
    if len(count_rows) > MAX_CLASSES:
        raise ValueError(
            f"{', '.join(class_cols)} has more than {MAX_CLASSES} values, too many to be classes"
        )
    sizes = literal_dataframe(
        df.sparkSession,
        ((key.asDict(), count) for key, count in count_rows),
        class_counts.schema,
    )
    fraction = (1.1 * limit + 50) / col("count")
    sampled = (
        df.select("*", group)
        .join(broadcast(sizes), "group")
        .filter(sample_hash < fraction * _HASH_RANGE)
    )
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy(sample_hash, *df.columns)
    )
    return (
        sampled.distinct()
        .select(*df.columns, row_number.alias("draw"))
        .filter(col("draw") <= limit)
    )


def with_position(
    df: DataFrame, group_col: str, cell_col: str, cell_counts: Mapping[int, int]
) -> DataFrame:
    """Add each row's consecutive, zero-based ``position`` in its group, ordered by ``cell_col`` and then ``row_hash``.

    Each cell is split into buckets (hash ranges) in proportion to its row count in ``cell_counts``. A task numbers one
    bucket, never a whole group or a large cell. The starting offset of each bucket is broadcast, so the caller must
    bound the number of cells. ``df`` is read twice.
    """
    rows_per_bucket = max(sum(cell_counts.values()) / _MAX_BUCKETS, _MIN_BUCKET_ROWS)
    buckets_per_cell = (
        (cell, math.ceil(count / rows_per_bucket))
        for cell, count in cell_counts.items()
    )
    bucket_counts = literal_dataframe(
        df.sparkSession, buckets_per_cell, columns(**{cell_col: BIGINT}, lanes=BIGINT)
    )
    bucket = shiftright((shiftright("lot", 32) + 2**31) * col("lanes"), 32)
    bucketed = df.join(broadcast(bucket_counts), cell_col).withColumn(
        "lane", col(cell_col).cast("bigint") * 2**32 + bucket
    )

    rows_before = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("lane")
    ) - col("count")
    offsets = (
        bucketed.groupBy(group_col, "lane")
        .count()
        .select(group_col, "lane", rows_before.alias("position"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(group_col, "lane").orderBy("lot")) - 1
    )
    return bucketed.join(broadcast(offsets), [group_col, "lane"]).withColumn(
        "position", col("position") + local_index
    )
