"""Detection of undelivered updates and outages from the log of delivery attempts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    lit,
    split,
    struct,
    when,
)

from shelfstats.functions.lists import split_codes
from shelfstats.operators.ordering import with_running_totals
from shelfstats.operators.outbound import OK_STATUS
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import DELETE, NOTIFY
from shelfstats.workspace import materialize

ATTEMPT_ORDER = ("sent_at", "attempt_id")


def is_successful() -> Column:
    """Return whether the attempt's HTTP status exactly matches its endpoint's success status. Never null."""
    kind = col("request_kind")
    expected_status = when(kind == NOTIFY, OK_STATUS[NOTIFY]).when(
        kind == DELETE, OK_STATUS[DELETE]
    )
    return (col("http_status") == expected_status).eqNullSafe(True)


def _get_attempt_outcomes(log: DataFrame) -> DataFrame:
    known_requests = log.filter(col("request_kind").isin(NOTIFY, DELETE))
    return known_requests.select(
        "request_kind",
        "biblionumber",
        *ATTEMPT_ORDER,
        is_successful().alias("succeeded")
    )


def normalize_branch_lists(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Convert columns of comma-separated codes to sorted arrays. ``renames`` maps each column to its new name."""
    return df.withColumns(
        {name: split_codes(name) for name in renames}
    ).withColumnsRenamed(dict(renames))


def get_successful_deliveries(log: DataFrame) -> DataFrame:
    """Return the successful attempts with the record values they delivered. The values are null for a delete."""

    def parse_codes(col_name: str) -> Column:
        return array_remove(split(col_name, ","), "")

    values = {
        "items_total": col("num_items"),
        "branches": parse_codes("home_branches"),
        "availability": parse_codes("available_branches"),
    }
    payload = (
        when(col("request_kind") == NOTIFY, value).alias(name)
        for name, value in values.items()
    )
    return log.filter(is_successful()).select("biblionumber", *ATTEMPT_ORDER, *payload)


def find_undelivered_titles(log: DataFrame, records: DataFrame) -> DataFrame:
    """Return the titles whose latest request failed and still needs a retry, each with its stored record, if any.

    A notification needs a retry if the title is stored, and a delete if it is not. ``n_failures`` and
    ``failing_since`` describe the attempts after the last success.
    """
    request_keys = ["request_kind", "biblionumber"]
    position = struct(*ATTEMPT_ORDER)
    attempts = _get_attempt_outcomes(log)
    last_success = (
        attempts.filter("succeeded")
        .groupBy(*request_keys)
        .agg(F.max(position).alias("last_success"))
    )
    failures = attempts.filter(~col("succeeded"))
    pending = (
        lookup_join(
            failures.distinct(), last_success, request_keys, "left", keys_like=failures
        )
        .filter(col("last_success").isNull() | (position > col("last_success")))
        .groupBy(*request_keys)
        .agg(count("*").alias("n_failures"), F.min("sent_at").alias("failing_since"))
    )
    return (
        pending.join(records.withColumn("is_stored", lit(True)), "biblionumber", "left")
        .filter(col("is_stored").isNotNull() == (col("request_kind") == NOTIFY))
        .drop("is_stored")
    )


def delivery_outages(log: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return the runs of at least ``min_failures`` consecutive failed attempts for each endpoint.

    Uses gaps and islands: the failures in a run and the success that ends it share the same count of prior successes.
    """
    success = col("succeeded").cast("int")
    failed = ~col("succeeded")
    totals = with_running_totals(
        _get_attempt_outcomes(log).distinct(),
        ["request_kind"],
        ATTEMPT_ORDER,
        {"successes": success},
    )
    attempts = materialize(totals.withColumn("run", col("successes") - success))
    outages = (
        attempts.filter(failed)
        .groupBy("request_kind", "run")
        .agg(
            F.min(struct(*ATTEMPT_ORDER)).alias("first"),
            F.max("sent_at").alias("last_failed_at"),
            count("*").alias("n_attempts"),
            count_distinct("biblionumber").alias("n_titles"),
        )
        .filter(col("n_attempts") >= min_failures)
    )
    recoveries = attempts.filter(~failed).select(
        "request_kind", "run", col("sent_at").alias("recovered_at")
    )
    return outages.join(recoveries, ["request_kind", "run"], "left").select(
        "request_kind",
        col("first.attempt_id").alias("first_attempt_id"),
        col("first.sent_at").alias("started_at"),
        "last_failed_at",
        "recovered_at",
        "n_attempts",
        "n_titles",
    )
