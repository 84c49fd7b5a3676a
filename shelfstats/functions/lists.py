"""Helpers for arrays of codes. Codes are compared exactly and sorted in UTF-8 byte order."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    lit,
    sort_array,
    split,
    when,
)

from shelfstats.schemas import CODES, RECORD_LISTS


def coalesce_empty(codes: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(codes, array().cast(CODES))


def coalesce_record_lists() -> dict[str, Column]:
    """Return ``DataFrame.withColumns`` expressions that coalesce both of a record's array columns to empty."""
    return {name: coalesce_empty(name) for name in RECORD_LISTS}


def collect_sorted_codes(code: Column | str) -> Column:
    """Aggregate distinct non-null codes into a sorted array. Each branch is stored once, regardless of group size."""
    return sort_array(collect_set(code))


def split_codes(text: Column | str) -> Column:
    """Split comma-separated codes into a sorted array without trimming or filtering. Null yields an empty array."""
    return coalesce_empty(sort_array(split(text, ",")))


def join_codes(codes: Column | str) -> Column:
    """Join codes with commas, preserving their order. A null array yields an empty string."""
    return concat_ws(",", codes)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    empty = array().cast(CODES)
    return concat(
        *(
            when(cond, array(lit(name))).otherwise(empty)
            for name, cond in conditions.items()
        )
    )
