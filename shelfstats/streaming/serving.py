"""Record service that answers a stream of requests from the store while refresh cycles update it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, timestamp_micros, unix_micros

from shelfstats.frames import labelled_union, literal_long_array
from shelfstats.operators.lookups import (
    get_documents_as_of,
    route_requests,
    with_http_response,
)
from shelfstats.operators.ordering import with_range_index
from shelfstats.operators.skew import lookup_join
from shelfstats.schemas import NEW, SERVED_REPLIES
from shelfstats.sources.store import RecordStore
from shelfstats.streaming.job import StreamJob
from shelfstats.streaming.state import beside_stored
from shelfstats.workspace import materialize, temporary_steps

_MIN_TIMESTAMP = -(2**63)


def answer_requests(store: RecordStore, routed_df: DataFrame) -> DataFrame:
    """Answer each routed request from the commit current at its ``requested_at``, adding that commit's ``cycle_time``.

    A request that predates every retained commit, or has no timestamp, is answered from the oldest. However many
    commits the requests span, only the first is read as a snapshot; for the rest, only the change feeds are read.
    """
    request_micros = coalesce(unix_micros("requested_at"), lit(_MIN_TIMESTAMP))
    requests = materialize(
        routed_df.select(
            "request_id", "routed", "biblionumber", request_micros.alias("moment")
        )
    )
    first_commit, last_commit = (
        store.version_at(micros or 0)
        for micros in requests.agg(F.min("moment"), F.max("moment")).first()
    )
    later_commits = [
        store.version(number)
        for number in range(first_commit.number + 1, last_commit.number + 1)
    ]

    cycle_micros = literal_long_array(
        commit.mark for commit in (first_commit, *later_commits)
    )
    range_starts = literal_long_array(
        _MIN_TIMESTAMP if commit.mark is None else commit.mark
        for commit in later_commits
    )
    indexed_requests = with_range_index(
        requests, "commit_no", col("moment"), range_starts, len(later_commits)
    )
    title_keys = materialize(requests.select("biblionumber").dropna().distinct())

    versions = store.records(first_commit, among=title_keys).withColumns(
        {"change_type": lit(NEW), "commit_no": lit(0)}
    )
    if later_commits:
        change_feeds = labelled_union(
            {
                number: store.feed(commit)
                for number, commit in enumerate(later_commits, 1)
            },
            "commit_no",
        )
        versions = versions.unionByName(
            lookup_join(change_feeds, title_keys, "biblionumber", "left_semi")
        )
    documents = get_documents_as_of(
        indexed_requests.select("biblionumber", "commit_no").dropna().distinct(),
        versions,
    )
    cycle_time = timestamp_micros(get(cycle_micros, "commit_no"))
    return (
        with_http_response(indexed_requests, documents)
        .withColumn("cycle_time", cycle_time)
        .select(SERVED_REPLIES.names)
    )


class RecordService(StreamJob):
    """Stores one reply per streamed request. Each comes from a consistent snapshot, even while cycles commit."""

    def __init__(self, store: RecordStore, path: str) -> None:
        super().__init__(store.spark, path)
        self.store = store
        self._replies = self.table("replies", SERVED_REPLIES, ["request_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Route the requests and drop their paths, which can be long, before any shuffle."""
        return route_requests(stream_df).select(
            "request_id", "requested_at", "routed", "biblionumber"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Answer the requests that have no reply yet."""
        with temporary_steps(), beside_stored(
            self._replies, batch_df.dropDuplicates(["request_id"])
        ) as (incoming_df, existing_df):
            unanswered_df = incoming_df.join(existing_df, "request_id", "left_anti")
            self._replies.append(answer_requests(self.store, unanswered_df), batch_id)

    def result(self) -> DataFrame:
        """Return the status and body of every reply."""
        return self._replies.read()
