"""Loans and loan counts per title.

A loan is a distinct pair of ``issue_id`` and title. It is counted once even if it is duplicated or appears in
both the current and historical loan tables, and regardless of the current status of its copy.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shelfstats.functions.times import as_utc, months_before, utc_month
from shelfstats.operators.grouping import aggregate_partitioned, deduplicate_partitioned
from shelfstats.operators.skew import lookup_join


def union_loan_tables(issues: DataFrame, old_issues: DataFrame) -> DataFrame:
    """Union both loan tables with an ``is_current`` flag. The result is the input to the operators below."""
    current = issues.withColumn("is_current", lit(True))
    return current.unionByName(
        old_issues.withColumn("is_current", lit(False)), allowMissingColumns=True
    )


def issued_within(
    as_of: datetime, months: int, date_column: str = "issuedate"
) -> Column:
    """Match loans issued strictly after ``as_of`` minus ``months`` calendar months, including future-dated loans."""
    return col(date_column) > lit(months_before(as_of, months))


def issued_by(cutoff: datetime) -> Column:
    """Match loans issued at or before ``cutoff``."""
    return col("issuedate") <= lit(as_utc(cutoff))


def filter_recent_loans(loans: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Keep rows issued in the last ``months``. The cutoff is a literal, which allows predicate pushdown."""
    return loans.filter(issued_within(as_of, months))


def loans_with_title(
    loans: DataFrame,
    copies: DataFrame,
    also: Sequence[str] = (),
    *,
    task_bytes: int | None = None,
) -> DataFrame:
    """Join loans to copies to add the title id and the columns in ``also``. Rows without a known copy are dropped."""
    loans_with_copy_id = loans.filter(col("itemnumber").isNotNull())
    return lookup_join(
        loans_with_copy_id,
        copies.select("itemnumber", "biblionumber", *also),
        "itemnumber",
        task_bytes=task_bytes,
    )


def loans_with_branch(
    loans: DataFrame, copies: DataFrame, *, task_bytes: int | None = None
) -> DataFrame:
    """Add the title id and home ``branch`` of each row's copy, dropping rows with no issue date or home branch."""
    branch_copies = copies.filter(col("homebranch").isNotNull()).withColumnRenamed(
        "homebranch", "branch"
    )
    return loans_with_title(
        loans.filter(col("issuedate").isNotNull()),
        branch_copies,
        also=["branch"],
        task_bytes=task_bytes,
    )


def find_orphan_loans(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the rows that ``loans_with_title`` drops because their copy is null or unknown."""
    return lookup_join(
        loans, copies.select("itemnumber"), "itemnumber", "left_anti"
    ).select(loans.columns)


def get_latest_loan_dates(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Return one row per loan with ``issue_id``, ``biblionumber`` and the latest ``issuedate``."""
    title_loans = loans_with_title(
        loans.select("issue_id", "itemnumber", "issuedate"), copies
    )
    return title_loans.groupBy("issue_id", "biblionumber").agg(
        F.max("issuedate").alias("issuedate")
    )


def get_loan_intervals(loans: DataFrame) -> DataFrame:
    """Return loan intervals of positive duration, from ``issuedate`` to ``returndate`` (null if still checked out)."""
    return_date = col("returndate")
    return (
        loans.filter(col("itemnumber").isNotNull() & col("issuedate").isNotNull())
        .groupBy("issue_id", "itemnumber", "issuedate")
        .agg(
            F.max("returndate").alias("returndate"),
            F.max("is_current").alias("is_current"),
        )
        .filter(
            (return_date > col("issuedate"))
            | (return_date.isNull() & col("is_current"))
        )
        .drop("is_current")
    )


def get_distinct_loans(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``issue_id`` and ``biblionumber``."""

    def get_loan_keys(rows: DataFrame) -> DataFrame:
        return loans_with_title(rows, copies).select("issue_id", "biblionumber")

    return deduplicate_partitioned(
        loans.select("issue_id", "itemnumber"), ["issue_id"], get_loan_keys
    )


def count_checkouts_in_window(
    loans: DataFrame, copies: DataFrame, as_of: datetime, months: int
) -> DataFrame:
    """Compute ``checkouts_<months>m`` for each title lent in that window."""
    recent_loans = get_distinct_loans(filter_recent_loans(loans, as_of, months), copies)
    return recent_loans.groupBy("biblionumber").agg(
        count("*").alias(f"checkouts_{months}m")
    )


def checkout_counts(loans: DataFrame, copies: DataFrame, as_of: datetime) -> DataFrame:
    """Compute ``checkouts_1m`` and ``checkouts_6m`` in one scan for each title lent in the last six months."""
    return (
        get_latest_loan_dates(filter_recent_loans(loans, as_of, 6), copies)
        .groupBy("biblionumber")
        .agg(
            count_if(issued_within(as_of, 1)).alias("checkouts_1m"),
            count("*").alias("checkouts_6m"),
        )
    )


def build_loan_ledger(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Build one row per loan, regardless of date, with its issue month, ``is_current`` flag and source row count."""

    def aggregate_loans(title_loans: DataFrame) -> DataFrame:
        return title_loans.groupBy("issue_id", "biblionumber").agg(
            F.max("issuedate").alias("issuedate"),
            coalesce(utc_month(F.max("issuedate")), lit("unknown")).alias(
                "issue_month"
            ),
            F.max("is_current").alias("is_current"),
            count("*").alias("n_rows"),
        )

    loan_rows = loans.select("issue_id", "itemnumber", "issuedate", "is_current")
    return aggregate_partitioned(
        loan_rows,
        ["issue_id"],
        aggregate_loans,
        lambda rows: loans_with_title(rows, copies),
    )
