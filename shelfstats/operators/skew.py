"""Data skew handling, mainly for joins where a few hot keys account for much of the data.

A single placeholder copy represents all uncatalogued material and a periodical has one copy per issue, so any key
may be hot. Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is
not the case when one side has just been aggregated by the join key. ``lookup_join`` does not rely on it.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from shelfstats.workspace import materialize

_SALT_COLUMN = "_salt"
# A key is hot if it exceeds a quarter of an average partition, so there are at most four per partition. Hot keys are
# split into salt buckets of about 1/16 of a partition, small enough for hashing to distribute them evenly.
_HOT_KEYS_PER_PARTITION = 4
_PARTS_PER_PARTITION = 16
_SAMPLE_BYTES = 16 << 20
_SAMPLE_BYTES_PER_PARTITION = 64 << 10
_UNKNOWN_BYTES = 1 << 62
_SCAN_LIKE_NODES = {
    "Project",
    "Filter",
    "Generate",
    "Union",
    "SubqueryAlias",
    "LocalLimit",
    "GlobalLimit",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().analyzed()


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _is_scan(step: JavaObject) -> bool:
    children = _scala_seq_to_list(step.children())
    return not children or (
        step.nodeName() in _SCAN_LIKE_NODES and all(map(_is_scan, children))
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the inputs of ``rows``. The result is very large if a size is unknown.

    Spark's own estimate multiplies the sizes of both sides of each join, which is meaningless for joins on unique keys.
    """
    return sum(
        int(leaf.stats().sizeInBytes())
        for leaf in _scala_seq_to_list(_plan(rows).collectLeaves())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether all that ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_unless_scan(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation, unless its plan is a simple scan that is cheap to read twice."""
    return rows if _is_scan(_plan(rows)) else materialize(rows)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    task_bytes: int | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)``, where ``facts`` may be skewed and ``lookup`` has few rows per key.

    The lookup side is broadcast if its total input is within ``spark.sql.autoBroadcastJoinThreshold``. If the
    facts are that small, their keys are broadcast to prefilter the lookup side. Otherwise hot keys are salted to
    spread their rows across partitions, and only the lookup rows for those keys are replicated, once per salt.

    Detecting hot keys takes one scan of the join keys of ``keys_like``, a stored table with a similar key
    distribution. Without one, the facts are used, after ``materialize_unless_scan`` so that no join or aggregation
    runs twice.

    ``task_bytes`` sets the approximate stored size of the facts joined by each task. Use it when rows fan out
    after the join, since Spark would size the tasks by their input alone.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would keep the repeated lookup rows")
    spark = facts.sparkSession
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if is_broadcastable(facts):
        return facts.join(
            lookup.join(broadcast(facts.select(keys)), keys, "left_semi"), keys, how
        )

    if keys_like is None or not _is_scan(_plan(keys_like)):
        facts = keys_like = materialize_unless_scan(facts)
    n_salts = _salts_per_key(keys_like, keys, shuffle_partitions(spark))
    if n_salts is not None:
        # The salt must be deterministic across task retries. Hashing the partition id spreads out duplicate rows.
        facts = facts.withColumn(
            _SALT_COLUMN,
            pmod(F.hash(spark_partition_id(), *_hashable_columns(facts)), n_salts),
        )
        lookup = lookup.withColumn(
            _SALT_COLUMN, explode(F.sequence(lit(0), n_salts - 1))
        )
        keys.append(_SALT_COLUMN)
    if (
        task_bytes
        and task_bytes * spark.sparkContext.defaultParallelism
        < estimate_input_bytes(facts)
        < _UNKNOWN_BYTES
    ):
        n_tasks = math.ceil(estimate_input_bytes(facts) / task_bytes)
        facts = facts.repartition(n_tasks, *keys)
        lookup = lookup.repartition(n_tasks, *keys)
    return facts.join(lookup, keys, how).drop(_SALT_COLUMN)


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, casting those that contain maps or variants to strings because Spark cannot hash them."""
    return [
        col(n).cast("string") if "map<" in dtype or "variant" in dtype else col(n)
        for n, dtype in rows.dtypes
    ]


def _salts_per_key(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> Column | None:
    """Return the number of salts for a row's key, proportional to its share of ``rows``, or None if no key is hot.

    Key frequencies are estimated from a sample. They affect only the balance of a join, never its result.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    input_bytes = estimate_input_bytes(rows)
    sample_bytes = max(_SAMPLE_BYTES, _SAMPLE_BYTES_PER_PARTITION * partitions)
    fraction = (
        0.01
        if input_bytes >= _UNKNOWN_BYTES
        else sample_bytes / max(input_bytes, sample_bytes)
    )
    counts = (
        rows.selectExpr(f"{key_hash} AS value")
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    fill_ratio = col("count") * partitions / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.filter(
        (col("count") > 1) & (fill_ratio > 1 / _HOT_KEYS_PER_PARTITION)
    ).select("value", fill_ratio)

    # Round salt counts down to powers of sqrt(2), so there are only a few IN lists regardless of how many keys are hot.
    by_salt_count = defaultdict(list)
    for hash_value, ratio in hot_keys.collect():
        exponent = math.floor(2 * math.log2(ratio * _PARTS_PER_PARTITION))
        by_salt_count[math.floor(2 ** (exponent / 2))].append(f"{hash_value}L")
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n_salts}"
        for n_salts, hashes in by_salt_count.items()
    )
    return expr(f"CASE {cases} ELSE 1 END") if cases else None
