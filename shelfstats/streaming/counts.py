"""Exact counts over streams with duplicate and late rows. Each fact is counted once, when it is first seen."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack

from shelfstats.functions.times import utc_date
from shelfstats.operators.loans import (
    get_latest_loan_dates,
    issued_within,
    loans_with_branch,
    filter_recent_loans,
)
from shelfstats.operators.lookups import aggregate_lookup_traffic, route_requests
from shelfstats.schemas import BIGINT, BOOLEAN, DATE, STRING, TIMESTAMP, columns
from shelfstats.streaming.job import StreamJob
from shelfstats.streaming.state import (
    merge_increments,
    insert_unseen_rows,
    upsert_if_newer,
)

# Limits a task to under a million loans: besides joining them to copies, it buffers two facts per loan for the shuffle.
_LOAN_BYTES_PER_TASK = 12 << 20


class CheckoutCounts(StreamJob):
    """Count loans per title in the one and six months before ``as_of``, from a ``union_loan_tables`` stream."""

    def __init__(self, copies: DataFrame, as_of: datetime, path: str) -> None:
        super().__init__(copies.sparkSession, path)
        self._copies = copies
        self._as_of = as_of
        loans_schema = columns(
            issue_id=BIGINT,
            biblionumber=BIGINT,
            issuedate=TIMESTAMP,
            former=columns(issuedate=TIMESTAMP),
        )
        counts_schema = columns(
            biblionumber=BIGINT,
            checkouts_1m=BIGINT,
            checkouts_6m=BIGINT,
            last_issued=TIMESTAMP,
        )
        self._loans = self.table("loans", loans_schema, ["issue_id", "biblionumber"])
        self._counts = self.table("counts", counts_schema, ["biblionumber"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter out loans older than six months at the scan, which bounds the size of the loan state table."""
        return filter_recent_loans(stream, self._as_of, 6).select(
            "issue_id", "itemnumber", "issuedate"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Count new loans, and existing loans whose updated issue date moves them into the one-month window."""
        upserted_loans = upsert_if_newer(
            self._loans,
            get_latest_loan_dates(batch, self._copies),
            batch_id,
            ["issuedate"],
        )
        was_in_month = issued_within(self._as_of, 1, "former.issuedate").eqNullSafe(
            True
        )
        increments = upserted_loans.groupBy("biblionumber").agg(
            count_if(issued_within(self._as_of, 1) & ~was_in_month).alias(
                "checkouts_1m"
            ),
            count_if(col("former").isNull()).alias("checkouts_6m"),
            F.max("issuedate").alias("last_issued"),
        )
        aggregations = {
            "checkouts_1m": F.sum,
            "checkouts_6m": F.sum,
            "last_issued": F.max,
        }
        merge_increments(self._counts, increments, batch_id, aggregations)

    def result(self) -> DataFrame:
        """Return ``checkouts_1m``, ``checkouts_6m`` and ``last_issued`` per title."""
        return self._counts.read()


class BranchDailyLoans(StreamJob):
    """Count distinct loans and titles per home branch and issue date. Late rows update their date, however old."""

    def __init__(self, copies: DataFrame, path: str) -> None:
        super().__init__(copies.sparkSession, path)
        self._copies = copies
        facts_schema = columns(
            loan_date=DATE, branch=STRING, is_title=BOOLEAN, id=BIGINT
        )
        counts_schema = columns(
            branch=STRING, loan_date=DATE, n_loans=BIGINT, n_titles=BIGINT
        )
        self._seen = self.table("seen", facts_schema, facts_schema.names)
        self._days = self.table("days", counts_schema, ["loan_date", "branch"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select only the required columns."""
        return stream.select("issue_id", "itemnumber", "issuedate")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Count the loan ids and titles not yet seen for their branch and date."""
        increments = (
            insert_unseen_rows(self._seen, batch, batch_id, self._facts)
            .groupBy("branch", "loan_date")
            .agg(
                count_if(~col("is_title")).alias("n_loans"),
                count_if("is_title").alias("n_titles"),
            )
        )
        merge_increments(
            self._days, increments, batch_id, {"n_loans": F.sum, "n_titles": F.sum}
        )

    def result(self) -> DataFrame:
        """Return ``n_loans`` and ``n_titles`` per ``branch`` and ``loan_date``."""
        return self._days.read()

    def _facts(self, loans: DataFrame) -> DataFrame:
        stacked_ids = stack(
            lit(2), lit(False), "issue_id", lit(True), "biblionumber"
        ).alias("is_title", "id")
        branch_loans = loans_with_branch(
            loans, self._copies, task_bytes=_LOAN_BYTES_PER_TASK
        )
        return branch_loans.select(
            utc_date("issuedate").alias("loan_date"), "branch", stacked_ids
        )


class LookupTraffic(StreamJob):
    """Count requests to the record service by status, in one-hour sliding windows."""

    def __init__(self, records: DataFrame, path: str) -> None:
        super().__init__(records.sparkSession, path)
        self._records = records
        requests_schema = columns(
            day=DATE,
            request_id=BIGINT,
            requested_at=TIMESTAMP,
            routed=BOOLEAN,
            biblionumber=BIGINT,
        )
        counts_schema = columns(
            period_start=TIMESTAMP,
            period_end=TIMESTAMP,
            status=STRING,
            n_requests=BIGINT,
        )
        self._seen = self.table("seen", requests_schema, ["day", "request_id"])
        self._periods = self.table(
            "periods", counts_schema, ["period_start", "period_end", "status"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Route each request and drop its path."""
        return (
            route_requests(stream)
            .withColumn("day", utc_date("requested_at"))
            .select(self._seen.schema.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate requests against earlier batches and add the new ones to their window counts."""
        new_requests = insert_unseen_rows(self._seen, batch, batch_id)
        merge_increments(
            self._periods,
            aggregate_lookup_traffic(new_requests, self._records),
            batch_id,
            {"n_requests": F.sum},
        )

    def result(self) -> DataFrame:
        """Return ``n_requests`` per window and ``status``."""
        return self._periods.read()
