"""Helpers for merging a micro-batch into a keyed state table.

Without a watermark, Spark's stateful operators would keep every key on the executors indefinitely. These tables
grow on shared storage instead, and their joins are planned for the size of each batch.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, struct

from shelfstats.operators.grouping import Transform, deduplicate_partitioned, unchanged
from shelfstats.schemas import DATE
from shelfstats.sources.versioned import VersionedTable
from shelfstats.workspace import temporary_table


@contextmanager
def beside_stored(
    table: VersionedTable, rows: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``rows``, which must have unique keys, and the existing rows of ``table`` for those keys.

    Materializing ``rows`` gives Spark their size, so a small batch is broadcast and the table is not shuffled.
    The scan is pruned to the batch's buckets, or to its dates if the first key column is a date.
    """
    version = table.latest()
    key_cols = list(table.key)
    if not version.number:
        yield rows, table.read(version)
        return
    with temporary_table(rows) as incoming_df:
        existing_df = table.read(version, among=incoming_df.select(key_cols))
        if table.schema[key_cols[0]].dataType == DATE:
            existing_df = existing_df.filter(
                col(key_cols[0]).isin(
                    incoming_df.agg(collect_set(key_cols[0])).first()[0]
                )
            )
        yield incoming_df, existing_df


def insert_unseen_rows(
    table: VersionedTable,
    rows: DataFrame,
    batch_id: int,
    transform: Transform = unchanged,
) -> DataFrame:
    """Deduplicate ``transform(rows)``, append the rows whose key is not yet in ``table``, and return them."""
    with beside_stored(table, deduplicate_partitioned(rows, table.key, transform)) as (
        incoming_df,
        existing_df,
    ):
        return table.append(
            incoming_df.join(existing_df, list(table.key), "left_anti"), batch_id
        )


def merge_increments(
    totals: VersionedTable,
    increments: DataFrame,
    batch_id: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge one row of increments per key into ``totals``. ``aggregations`` maps columns to aggregate functions."""
    with beside_stored(totals, increments) as (incoming_df, existing_df):
        grouped = incoming_df.unionByName(existing_df).groupBy(*totals.key)
        totals.upsert(
            grouped.agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            ),
            batch_id,
        )


def upsert_if_newer(
    table: VersionedTable,
    candidates: DataFrame,
    batch_id: int,
    order_cols: Sequence[str],
) -> DataFrame:
    """Upsert and return the candidates (one per key) that are new or sort after the stored row by ``order_cols``.

    If the table has a struct column ``former``, it is set to the ``order_cols`` values of the replaced row.
    """
    key_cols = list(table.key)
    sort_key = struct(*order_cols)
    stored_sort_key = col("former")
    with beside_stored(table, candidates) as (incoming_df, existing_df):
        joined_df = incoming_df.join(
            existing_df.select(*key_cols, sort_key.alias("former")), key_cols, "left"
        )
        return table.upsert(
            joined_df.filter(stored_sort_key.isNull() | (sort_key > stored_sort_key)),
            batch_id,
        )
