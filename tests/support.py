"""Test helpers for building small DataFrames and comparing results against DuckDB."""

from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfstats.schemas import TABLES


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by Spark, with timestamps in UTC."""
    selected_df = df.select(*columns or df.columns)
    sorted_df = selected_df.repartition(1).sortWithinPartitions(*selected_df.columns)
    return [tuple(row.values()) for row in sorted_df.toArrow().to_pylist()]


def _steps(plan) -> list:
    """Return all nodes of a physical plan, including those inside AQE query stages."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _steps(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _steps(plan.plan())
    children = plan.children()
    return [
        plan,
        *(node for i in range(children.size()) for node in _steps(children.apply(i))),
    ]


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    df.collect()
    nodes = _steps(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written."""
    return _sum_plan_metric(df, "Exchange", "shuffleBytesWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows decoded by its Parquet scans."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def corrupt_other_buckets(
    spark: SparkSession, table_path: Path, key: int, n_buckets: int
) -> None:
    """Corrupt all data files outside the bucket containing ``key`` so that reading them fails."""
    (key_bucket,) = spark.sql(f"SELECT pmod(xxhash64({key}L), {n_buckets})").first()
    other_files = [
        file
        for file in table_path.glob("data/*/key_bucket=*/*.parquet")
        if file.parent.name != f"key_bucket={key_bucket}"
    ]
    assert other_files
    for file in other_files:
        file.write_bytes(b"spoiled")


def query_duckdb(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 11) if isinstance(value, float) else value


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, r.values())) for r in t.to_pylist())
        for t in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"
