"""Batch processing of lookup requests to the record service."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    create_map,
    get,
    last,
    lit,
    size,
    split,
    struct,
    when,
)

from shelfstats.functions.lists import coalesce_record_lists, coalesce_empty
from shelfstats.functions.text import is_integer_text
from shelfstats.functions.times import utc_date
from shelfstats.operators.changes import is_change
from shelfstats.operators.documents import record_to_json
from shelfstats.operators.ordering import cumulative_frame
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import DELETED, NEW, RECORDS, UPDATED

# The HTTP response that the service returns for each lookup status.
HTTP_STATUS = {"found": 200, "invalid": 400, "not_found": 404, "no_route": 404}
ERROR_BODIES = {400: "record ID must be an integer\n", 404: "not found\n"}


def route_requests(requests: DataFrame) -> DataFrame:
    """Add ``routed`` (whether the path matches ``/record/ID``) and ``biblionumber`` (the id, or null if invalid).

    Path segments after the id are ignored. An id may have a sign and leading zeros, and must fit in 64 bits.
    """
    segments = split("url_path", "/", 4)
    id_text = when(get(segments, 1) == "record", get(segments, 2))
    return requests.withColumns(
        {
            "routed": id_text.isNotNull(),
            "biblionumber": when(is_integer_text(id_text), id_text).try_cast("bigint"),
        }
    )


def get_requested_ids(requests: DataFrame) -> DataFrame:
    """Return the ``biblionumber`` of every request row with a valid id."""
    return route_requests(requests).select("biblionumber").dropna()


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Route and deduplicate requests. Paths can be long, so they are dropped before the shuffle."""
    return (
        route_requests(requests)
        .select("request_id", "requested_at", "routed", "biblionumber")
        .distinct()
    )


def with_status(
    routed: DataFrame,
    records: DataFrame,
    on: Sequence[str] = ("biblionumber",),
    *,
    keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the lookup ``status`` and all columns of the matching record to each routed request."""
    status = (
        when(~col("routed"), "no_route")
        .when(col("biblionumber").isNull(), "invalid")
        .when(col("is_stored"), "found")
        .otherwise("not_found")
    )
    stored = records.withColumn("is_stored", lit(True))
    joined = lookup_join(routed, stored, on, "left", keys_like=keys_like)
    return joined.withColumn("status", status).drop("is_stored")


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[key]


def get_documents_as_of(lookup_keys: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the record as of each distinct title and ``commit_no``, as JSON in ``body``, if it existed at that commit.

    ``versions`` holds change feed rows with their ``commit_no``. Each version is serialized once, and a title has at
    most one row per commit in either input, which bounds the size of the window partition.
    """
    state = struct(when(~is_change(DELETED), record_to_json()).alias("body")).alias(
        "state"
    )
    events = versions.select("biblionumber", "commit_no", state).unionByName(
        lookup_keys, allowMissingColumns=True
    )
    is_lookup = col("state").isNull()
    window = cumulative_frame(
        Window.partitionBy("biblionumber").orderBy("commit_no", is_lookup)
    )
    forward_filled = events.withColumn(
        "body", last("state", ignorenulls=True).over(window)["body"]
    )
    return forward_filled.filter(is_lookup & col("body").isNotNull()).drop("state")


def with_http_response(routed: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``http_status`` and ``body`` to each routed request, using the documents as of its ``commit_no``."""
    http_status = _map_lookup(HTTP_STATUS, col("status"))
    response = {
        "http_status": http_status,
        "body": coalesce("body", _map_lookup(ERROR_BODIES, http_status)),
    }
    return with_status(routed, documents, ["biblionumber", "commit_no"]).withColumns(
        response
    )


def lookup_records(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per ``request_id`` with its status and any matching record. Bad requests never fail the job."""
    routed = route_requests(requests).select("request_id", "routed", "biblionumber")
    results = with_status(
        routed.distinct(),
        records.withColumns(coalesce_record_lists()),
        keys_like=routed,
    )
    http_status = _map_lookup(HTTP_STATUS, col("status")).alias("http_status")
    return results.select("request_id", "status", http_status, *RECORDS.names)


def aggregate_lookup_traffic(routed: DataFrame, records: DataFrame) -> DataFrame:
    """Count deduplicated routed requests by status, in one-hour windows that slide every 15 minutes.

    Requests are pre-aggregated into 15-minute buckets, so only the counts are replicated across the four windows.
    """
    bucket_start = F.window("requested_at", "15 minutes")["start"].alias("quarter")
    bucket_counts = (
        with_status(routed, records.select("biblionumber"))
        .groupBy(bucket_start, "status")
        .count()
    )
    return (
        bucket_counts.groupBy(F.window("quarter", "1 hour", "15 minutes"), "status")
        .agg(F.sum("count").alias("n_requests"))
        .select(
            col("window.start").alias("period_start"),
            col("window.end").alias("period_end"),
            "status",
            "n_requests",
        )
    )


def stale_lookups(requests: DataFrame, diff: DataFrame) -> DataFrame:
    """Count the valid requests per day whose result from the store differs from a fresh summary.

    Requests are pre-aggregated by title and day, so a hot title contributes only one row per day to the join.
    """
    daily_counts = (
        deduplicate_requests(requests)
        .filter(col("biblionumber").isNotNull())
        .groupBy(utc_date("requested_at").alias("request_date"), "biblionumber")
        .agg(count("*").alias("n"))
    )

    def count_requests_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    no_longer_available = array_except(
        "old.availability", coalesce_empty("new.availability")
    )
    return (
        daily_counts.join(diff, "biblionumber", "left")
        .groupBy("request_date")
        .agg(
            F.sum("n").alias("n_requests"),
            count_requests_if(is_change(NEW)).alias("n_missed"),
            count_requests_if(is_change(DELETED)).alias("n_gone"),
            count_requests_if(is_change(UPDATED)).alias("n_outdated"),
            count_requests_if(size(no_longer_available) > 0).alias("n_false_available"),
        )
    )
