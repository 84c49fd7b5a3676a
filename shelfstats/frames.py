"""Small helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, inline, lit, split
from pyspark.sql.types import ArrayType, StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so that it can eliminate joins against it."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from a plan literal. Unlike ``createDataFrame``, reading it needs no Python workers."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def literal_long_array(values: Iterable[int | None]) -> Column:
    """Build a constant ``array<bigint>``, avoiding the JVM call per element that ``lit`` makes."""
    strings = [str(value) for value in values]
    return F.slice(split(lit(",".join(strings)), ","), 1, len(strings)).try_cast(
        "array<bigint>"
    )


def once(expr: Column) -> Column:
    """Wrap an expression in a generator, so that downstream filters and lambdas do not re-evaluate it."""
    return explode(array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(
    dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame], label_col: str
) -> DataFrame:
    """Combine DataFrames with ``union_all``, adding each one's key as the column ``label_col``."""
    return union_all(df.withColumn(label_col, lit(key)) for key, df in dfs.items())
