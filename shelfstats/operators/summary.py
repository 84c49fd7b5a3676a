"""Per-title summary records: copies, branches, availability and recent loans."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, zeroifnull

from shelfstats.frames import union_all
from shelfstats.functions.lists import coalesce_empty
from shelfstats.operators.holdings import summarise_title_stock
from shelfstats.operators.loans import checkout_counts, union_loan_tables
from shelfstats.schemas import RECORD_COUNTS, RECORD_LISTS, RECORD_VALUES, Circulation


def _with_defaults(titles: DataFrame) -> DataFrame:
    return titles.select(
        "biblionumber",
        *(zeroifnull(name).alias(name) for name in RECORD_COUNTS),
        *(coalesce_empty(name).alias(name) for name in RECORD_LISTS),
    )


def title_summary(source: Circulation, as_of: datetime) -> DataFrame:
    """Return one row per title that has a copy, with its five record values at ``as_of``.

    Both sides are already aggregated by title, so the join needs no additional shuffle.
    """
    popularity = checkout_counts(
        union_loan_tables(source.issues, source.old_issues), source.copies, as_of
    )
    return _with_defaults(
        summarise_title_stock(source).join(popularity, "biblionumber", "left")
    )


def assemble_records(*metrics: DataFrame) -> DataFrame:
    """Merge separately computed metrics, each with at most one row per title, into records.

    Every title present in any metric gets a row, with missing values defaulting to 0 or an empty list. The metrics
    are unioned and aggregated once, because chained outer joins would shuffle the widening record at every join.
    """
    values = (first(name, ignorenulls=True).alias(name) for name in RECORD_VALUES)
    return _with_defaults(union_all(metrics).groupBy("biblionumber").agg(*values))
