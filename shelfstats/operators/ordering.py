"""Ordered calculations over groups of any size.

A window sends each group to one task, and a window without groups the whole table. Here rows are cut into
*slices*, contiguous ranges of the sort order that each fit a task. A window runs within each slice, and one
summary row per slice carries its result over to the next.

``order`` is ascending, with nulls first, and must tell all rows of a group apart.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_list,
    count,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    rand,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfstats.frames import once
from shelfstats.operators.skew import materialize_unless_scan, shuffle_partitions

SLICE_COLUMN = "_slice"
_SAMPLE_PER_SLICE = 100
_LARGEST_SAMPLE = 3_000_000
SortOrder = Sequence[Column | str]


def get_latest_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """The last row of each group, with null sorting first. Tasks reduce their own rows before the shuffle."""
    values = struct(*(name for name in rows.columns if name not in by))
    last = rows.groupBy(*by).agg(max_by(values, struct(*order)).alias("_last"))
    return last.select(*by, "_last.*").select(rows.columns)


def _sample_slice_bounds(keys: DataFrame, n_slices: int) -> Column:
    """A sorted array of the values of ``key`` at which slices 1 and up begin, from a sample of bounded size."""
    wanted = min(_SAMPLE_PER_SLICE * n_slices, _LARGEST_SAMPLE)
    chance = wanted / greatest(keys.agg(count("*")).scalar(), lit(1))
    sample = keys.filter(rand(0) < chance).agg(
        sort_array(collect_list("key")).alias("keys")
    )

    def first_key(number: Column) -> Column:
        return get("keys", (number / n_slices * size("keys")).cast("int"))

    bounds = sample.select(once(col("keys")).alias("keys"))
    bounds = bounds.select(
        array_compact(transform(sequence(lit(1), lit(n_slices)), first_key)).alias(
            "keys"
        )
    )
    return keys.sparkSession.createDataFrame(
        bounds.toArrow(), bounds.schema.toNullable()
    ).scalar()


def with_range_index(
    rows: DataFrame, name: str, key: Column, bounds: Column, n_bounds: int
) -> DataFrame:
    """Add, as column ``name``, how many of a sorted array of up to ``n_bounds`` values are at most the row's key.

    It is a binary search in generated code, which takes the place of a range join.
    """
    rows = rows.withColumn(name, lit(0))
    for power in reversed(range(n_bounds.bit_length())):
        lies_beyond = get(bounds, col(name) + (2**power - 1)) <= key
        rows = rows.withColumn(
            name, col(name) + when(lies_beyond, 2**power).otherwise(0)
        )
    return rows


def assign_slices(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """The rows with their ``SLICE`` number, found by a binary search. Nothing is shuffled yet."""
    rows, n_slices = materialize_unless_scan(rows), shuffle_partitions(
        rows.sparkSession
    )
    parts = (col(part) if isinstance(part, str) else part for part in (*by, *order))
    key = struct(*(part.alias(f"part{number}") for number, part in enumerate(parts)))
    return with_range_index(
        rows,
        SLICE_COLUMN,
        key,
        _sample_slice_bounds(rows.select(key.alias("key")), n_slices),
        n_slices - 1,
    )


def slice_window(
    parts: DataFrame, by: Sequence[str], order: SortOrder
) -> tuple[DataFrame, WindowSpec]:
    """``sliced`` rows after their one shuffle, a slice to a task, and the window over one group's part of a slice."""
    one_per_task = parts.repartitionById(
        shuffle_partitions(parts.sparkSession), SLICE_COLUMN
    )
    return one_per_task, Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """The frame from the first row up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sum_preceding_slices(total: str, by: Sequence[str]) -> Column:
    """On a table with one row per group and slice: the sum of ``total`` over the group's earlier slices."""
    return F.sum(total).over(
        cumulative_frame(Window.partitionBy(*by).orderBy(SLICE_COLUMN))
    ) - col(total)


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order: SortOrder, totals: Mapping[str, Column]
) -> DataFrame:
    """Add, under each name in ``totals``, the sum of its non-null value over the group up to this row."""
    if not by:
        return with_running_totals(
            rows.withColumn("_all", lit(0)), ["_all"], order, totals
        ).drop("_all")
    parts = assign_slices(rows, by, order)
    dealt, window = slice_window(parts, by, order)
    local = dealt.withColumns(
        {
            f"_local_{name}": F.sum(value).over(cumulative_frame(window))
            for name, value in totals.items()
        }
    )
    per_slice = parts.groupBy(SLICE_COLUMN, *by).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    # Only the first group of a slice can have begun earlier, so at most one row per slice is broadcast.
    carries = (
        per_slice.select(
            struct(SLICE_COLUMN, *by).alias("_part"),
            struct(
                *(sum_preceding_slices(name, by).alias(name) for name in totals)
            ).alias("_carry"),
            row_number()
            .over(Window.partitionBy(*by).orderBy(SLICE_COLUMN))
            .alias("_part_no"),
        )
        .filter(col("_part_no") > 1)
        .drop("_part_no")
    )
    joined = local.withColumn("_part", struct(SLICE_COLUMN, *by)).join(
        broadcast(carries), "_part", "left"
    )
    sums = [
        (col(f"_local_{name}") + zeroifnull(f"_carry.{name}")).alias(name)
        for name in totals
    ]
    return joined.select(*rows.columns, *sums)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add each row's position in its group, counting from 1, as column ``name``."""
    return with_running_totals(rows, by, order, {name: lit(1)})


def with_lag(
    rows: DataFrame, by: Sequence[str], order: SortOrder, value: str, name: str
) -> DataFrame:
    """Add the ``value`` of the group's previous row as column ``name``; null for its first row."""
    parts, window = slice_window(assign_slices(rows, by, order), by, order)
    inside = parts.withColumns(
        {
            name: lag(value).over(window),
            "_first": lag(SLICE_COLUMN).over(window).isNull(),
            "_last": lead(SLICE_COLUMN).over(window).isNull(),
        }
    )
    # The first and last rows of a group's slices meet in one window, while the others stay apart.
    meeting = when(~col("_first") & ~col("_last"), col(SLICE_COLUMN))
    across = lag(value).over(Window.partitionBy(*by, meeting).orderBy(*order))
    return inside.select(
        *rows.columns, when(col("_first"), across).otherwise(col(name)).alias(name)
    )
