"""Queries on the outbound requests that publish a cycle's changes, and on their delivery history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfstats.functions.rdf import DEFAULT_NAMESPACE, upsert_statement
from shelfstats.jobs.publishing import queue_requests, requeue_failures
from shelfstats.operators import deliveries, freshness, outbound
from shelfstats.operators.outbound import PublishOptions, notification_payload
from shelfstats.plans import changes
from shelfstats.plans.common import (
    DEFAULT_PUBLISH_OPTIONS,
    CYCLE_TIME,
    STORED_CYCLE_TIME,
    read_all_loans,
    resolve_output_folder,
    open_and_refresh_store,
)
from shelfstats.sources.outbox import Outbox
from shelfstats.sources.tables import TableFolder


def _run_and_enqueue_cycle(
    tables: TableFolder,
    as_of: datetime,
    stored_at: datetime,
    options: PublishOptions,
    path: str,
) -> Outbox:
    outbox = Outbox(tables.spark, f"{path}/outbox")
    queue_requests(
        open_and_refresh_store(tables, as_of, path, stored_at), outbox, options
    )
    return outbox


def publish_changes(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    stored_at: datetime = STORED_CYCLE_TIME,
    targets: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Run a cycle and queue a notification per new or changed title and a graph delete per removed title."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "publish")
    queued = (
        _run_and_enqueue_cycle(tables, as_of, stored_at, targets, path)
        .mailing_of_last_commit()
        .requests
    )
    record_id = col("first_id").cast("string").alias("record_id")
    return queued.select(
        record_id, "request_kind", "target", "ok_status", *notification_payload()
    )


def initial_import(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    stored_at: datetime = STORED_CYCLE_TIME,
    targets: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Run a cycle and queue a full graph load: the cycle's deletes, one clear request, and all records in batches."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "publish")
    outbox = _run_and_enqueue_cycle(
        tables, as_of, stored_at, replace(targets, initial_import=True), path
    )
    queued = outbox.mailing(outbox.last_import()).requests
    phase = col("request_kind").alias("phase")
    body = col("form")["update"].alias("body")
    return queued.select("request_no", phase, "n_titles", "first_id", "last_id", body)


def route_changes(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Count the requests of each kind that a cycle would send for every combination of publishing options."""
    return outbound.count_requests_by_options(
        changes.change_stats(spark, folder, as_of=as_of)
    )


def change_notifications(
    spark: SparkSession, folder: str, *, as_of: datetime = CYCLE_TIME
) -> DataFrame:
    """Build the form fields of the notifications that a cycle would send."""
    return outbound.build_change_notifications(
        changes.changed_records(spark, folder, as_of=as_of)
    )


def render_graph_upserts(
    spark: SparkSession, folder: str, *, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Render a SPARQL update for each stored record."""
    return outbound.render_graph_upserts(
        TableFolder(spark, folder)["stored_records"], namespace
    )


def render_graph_deletes(
    spark: SparkSession, folder: str, *, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Render a SPARQL delete for each stored title that has no copies left."""
    return outbound.render_graph_deletes(changes.deleted_keys(spark, folder), namespace)


def batch_statements(
    spark: SparkSession, folder: str, *, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Group the SPARQL updates for all stored records into batches of 1,000, ordered by id."""
    return outbound.batch_statements(
        TableFolder(spark, folder)["stored_records"], upsert_statement(namespace)
    )


def redeliver_failed(
    spark: SparkSession,
    folder: str,
    *,
    targets: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Requeue the titles whose latest request was never delivered, using their stored values."""
    tables = TableFolder(spark, folder)
    outbox = Outbox(spark, f"{resolve_output_folder(spark, output, 'retry')}/outbox")
    failures = requeue_failures(
        tables["delivery_log"], tables["stored_records"], outbox, targets
    )
    queued = outbox.mailing().requests.select(
        col("first_id").alias("biblionumber"), *notification_payload()
    )
    return failures.select(
        "biblionumber", "request_kind", "n_failures", "failing_since"
    ).join(queued, "biblionumber")


def delivery_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which at least three consecutive requests to an endpoint failed."""
    return deliveries.delivery_outages(TableFolder(spark, folder)["delivery_log"])


def normalize_branch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the comma-separated branches of each delivery attempt into sorted arrays."""
    column_mapping = {"home_branches": "branches", "available_branches": "availability"}
    attempts = (
        TableFolder(spark, folder)["delivery_log"]
        .select("attempt_id", *column_mapping)
        .distinct()
    )
    return deliveries.normalize_branch_lists(attempts, column_mapping)


def polling_tradeoff(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    pauses: Sequence[int] = (5, 15, 60, 1_440),
) -> DataFrame:
    """Simulate each cycle's published changes and latency from the copy change log, per polling interval in minutes."""
    tables = TableFolder(spark, folder)
    return freshness.polling_tradeoff(
        tables.stock(), tables["copy_changes"], as_of, pauses
    )


def notification_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, per day, the lag between a checkout and the service accepting a notification for that title."""
    tables = TableFolder(spark, folder)
    return freshness.notification_lag(
        read_all_loans(tables), tables["copies"], tables["delivery_log"]
    )
