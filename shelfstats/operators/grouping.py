"""High-cardinality aggregations with bounded task sizes.

Spark sizes tasks by compressed bytes, but a narrow row takes ten to twenty times as much space in a hash table.
With nearly one group per row, map-side aggregation does not help either, so rows are first repartitioned by row count.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, when, zeroifnull

from shelfstats.operators.skew import is_broadcastable
from shelfstats.workspace import materialize, temporary_steps

Transform = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 400_000
# This many bytes of string key data count as one extra row when sizing tasks.
_ROW_BYTES = 128
_SAMPLE_PER_TASK = 200


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is (identity transform)."""
    return rows


def aggregate_partitioned(
    source: DataFrame,
    keys: Sequence[str],
    aggregate: Transform,
    transform: Transform = unchanged,
) -> DataFrame:
    """Compute ``aggregate(transform(source))``. ``aggregate`` must never combine rows with different ``keys``.

    Each task gets about ``ROWS_PER_TASK`` rows. Hot keys, which would fill over half a task, skip the repartition
    so that map-side aggregation can reduce them. Key frequencies are estimated from a sample of ``source``, which goes
    through ``transform`` only if it lacks the key columns. Sampling affects partition balance, never the result.
    """
    rows = transform(source)
    if is_broadcastable(source):
        return aggregate(rows)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    fraction = min(_SAMPLE_PER_TASK / ROWS_PER_TASK, 1.0)
    with temporary_steps():
        sample = source.sample(fraction, seed=0)
        if not set(keys) <= set(source.columns):
            sample = transform(materialize(sample))
        string_key_bytes = (
            zeroifnull(octet_length(key))
            for key, dtype in rows.select(*keys).dtypes
            if dtype == "string"
        )
        task_share = (1 + sum(string_key_bytes, lit(0)) / _ROW_BYTES) / (
            fraction * ROWS_PER_TASK
        )
        tasks_by_key = sample.groupBy(expr(key_hash).alias("key")).agg(
            F.sum(task_share).alias("tasks")
        )
        hot_keys = dict(
            tasks_by_key.groupBy(when(col("tasks") > 0.5, col("key")))
            .agg(F.sum("tasks"))
            .collect()
        )

    n_tasks = math.ceil(hot_keys.pop(None, 0))
    if n_tasks <= 1:
        return aggregate(rows)
    n_tasks = max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    if not hot_keys:
        return aggregate(rows.repartition(n_tasks, *keys))
    is_hot_key = expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_keys)})")
    return aggregate(rows.filter(~is_hot_key).repartition(n_tasks, *keys)).unionByName(
        aggregate(rows.filter(is_hot_key))
    )


def deduplicate_partitioned(
    source: DataFrame, keys: Sequence[str], transform: Transform = unchanged
) -> DataFrame:
    """Compute ``transform(source).distinct()``, partitioning by ``keys`` as in ``aggregate_partitioned``."""
    return aggregate_partitioned(source, keys, lambda rows: rows.distinct(), transform)
