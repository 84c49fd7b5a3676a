"""Outbox that persists requests before they are sent, logs their responses and queues failures for retry."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfstats import files
from shelfstats.functions.times import from_micros
from shelfstats.schemas import (
    BIGINT,
    DELETE,
    DELETED,
    NOTIFY,
    REPLIES,
    REQUESTS,
    TIMESTAMP,
    UPDATED,
    columns,
)
from shelfstats.sources.retention import (
    Freed,
    register_new_path,
    list_numbered_paths_below,
    release,
)
from shelfstats.sources.versioned import Version, VersionedTable

BACKLOG_SCHEMA = columns(REQUESTS, n_failures=BIGINT, failing_since=TIMESTAMP)


@dataclass(frozen=True)
class OutboxEntry:
    """Requests enqueued together, usually by one cycle, and the response log for them and any accompanying retries."""

    number: int
    cycle_time: datetime | None
    is_import: bool
    requests: DataFrame
    log: VersionedTable


def filter_single_title_requests(df: DataFrame) -> DataFrame:
    """Filter requests or responses to notifications and deletes, for which ``first_id`` is the title ID."""
    return df.filter(col("request_kind").isin(NOTIFY, DELETE))


class Outbox:
    """A queue of numbered entries at ``path``, processed in order.

    Failed notifications and deletes go to a backlog with no age or size limit. Each is retried with every entry
    until it is delivered or superseded by a newer request for the same title. Sending therefore reads only one
    entry and the backlog, never earlier entries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._table = VersionedTable(
            spark, f"{path}/requests", REQUESTS, sort_by=["request_kind", "first_id"]
        )
        self._backlog = VersionedTable(
            spark, f"{path}/backlog", BACKLOG_SCHEMA, key=["first_id"]
        )

    def queued_up_to(self) -> int | None:
        """Return the number of the last store commit whose requests have been enqueued."""
        return self._table.latest().mark

    def last_import(self) -> int | None:
        """Return the number of the last entry that contained a full graph load."""
        return self._table.latest().notes.get("last_import")

    def needs_import(self) -> bool:
        """Return whether a full graph load is needed, meaning none has been fully delivered and none is pending."""
        last_closed_no = self._last_closed()
        return (self.last_import() or 0) <= last_closed_no and not self._has_imported(
            last_closed_no
        )

    def put(
        self,
        requests: DataFrame,
        commit: Version | None = None,
        *,
        is_import: bool = False,
    ) -> DataFrame:
        """Enqueue requests as one entry and read them back. Idempotent per store ``commit``, except for imports."""
        previous_version = self._table.latest()
        commit_no = commit and commit.number
        return self._table.replace(
            requests,
            None if is_import and previous_version.covers(commit_no) else commit_no,
            cycle_time=commit and commit.mark,
            last_import=(
                previous_version.number + 1 if is_import else self.last_import()
            ),
        )

    def mailing(self, entry_no: int | None = None) -> OutboxEntry:
        """Return the entry with the given number, or the latest entry by default."""
        version = (
            self._table.latest() if entry_no is None else self._table.version(entry_no)
        )
        cycle_micros = version.notes.get("cycle_time")
        is_import = version.notes.get("last_import") == version.number
        cycle_time = None if cycle_micros is None else from_micros(cycle_micros)
        response_log = VersionedTable(
            self._spark, self._log_folder(version.number), REPLIES
        )
        return OutboxEntry(
            version.number,
            cycle_time,
            is_import,
            self._table.read(version),
            response_log,
        )

    def mailing_of_last_commit(self) -> OutboxEntry:
        """Return the entry created for the last enqueued commit, ignoring later retries and imports."""
        latest_version = self._table.latest()
        oldest_no = self._table.oldest()
        entry_no = latest_version.number
        while (
            entry_no > oldest_no
            and self._table.version(entry_no - 1).mark == latest_version.mark
        ):
            entry_no -= 1
        return self.mailing(entry_no)

    def mailings(self) -> list[OutboxEntry]:
        """Return all unexpired entries, oldest first."""
        return [
            self.mailing(version.number) for version in self._table.versions_after(None)
        ]

    def open_mailings(self) -> list[OutboxEntry]:
        """Return the entries that have not been closed, oldest first."""
        return [
            self.mailing(version.number)
            for version in self._table.versions_after(self._last_closed())
        ]

    def backlog(self) -> DataFrame:
        """Return the requests awaiting retry, one per title, with consecutive ``n_failures`` and ``failing_since``."""
        return self._backlog.read()

    def take_up(self, entry: OutboxEntry) -> DataFrame:
        """Start or resume the oldest open entry, returning its requests and backlog retries with no logged response."""
        register_new_path(self._spark, entry.log.path)
        retries = self.backlog().join(
            filter_single_title_requests(entry.requests), "first_id", "left_anti"
        )
        join_key = struct("request_kind", "first_id").alias("identity")
        all_requests = entry.requests.unionByName(
            retries.select(REQUESTS.names)
        ).select("*", join_key)
        return all_requests.join(
            entry.log.read().select(join_key), "identity", "left_anti"
        ).drop("identity")

    def close(self, entry: OutboxEntry, *, imported: bool = False) -> None:
        """Update the backlog from an entry's response log and mark the entry as closed to further sending."""
        self._backlog.merge(self._backlog_changes(entry, imported), entry.number)
        marker = {"imported": imported or self._has_imported(entry.number - 1)}
        files.write_json_atomic(self._spark, f"{entry.log.path}/closed.json", marker)

    def expire(self, keep: int) -> Freed:
        """Expire all but the last ``keep`` entries and their logs. Open entries and backlog requests are retained."""
        freed = self._table.expire(
            keep, needed_from=self._last_closed()
        ) + self._backlog.expire(1)
        return freed + release(
            self._spark,
            list_numbered_paths_below(
                self._spark, f"{self._path}/replies", self._table.oldest()
            ),
        )

    def _backlog_changes(self, entry: OutboxEntry, imported: bool) -> DataFrame:
        def nest_request_columns(df: DataFrame, struct_name: str) -> DataFrame:
            return df.withColumn(struct_name, struct(*REQUESTS.names)).drop(
                *set(REQUESTS.names) - {"first_id"}
            )

        # A completed import leaves the graph up to date, so retrying a stale delete could only corrupt it.
        is_resolved = col("delivered") | (
            lit(imported) & (col("request_kind") == DELETE)
        )
        return (
            filter_single_title_requests(entry.log.read())
            .join(nest_request_columns(self.backlog(), "waiting"), "first_id", "left")
            .filter(~is_resolved | col("waiting").isNotNull())
            .join(
                nest_request_columns(
                    filter_single_title_requests(entry.requests), "new"
                ),
                "first_id",
                "left",
            )
            .select(
                inline(array(coalesce("new", "waiting"))),
                (zeroifnull("n_failures") + 1).alias("n_failures"),
                coalesce("failing_since", "sent_at").alias("failing_since"),
                when(is_resolved, DELETED).otherwise(UPDATED).alias("change_type"),
            )
        )

    def _last_closed(self) -> int:
        entry_no = self._table.latest().number
        while entry_no and not files.exists(
            self._spark, f"{self._log_folder(entry_no)}/closed.json"
        ):
            entry_no -= 1
        return entry_no

    def _has_imported(self, closed_no: int) -> bool:
        return closed_no > 0 and files.read_json(
            self._spark, f"{self._log_folder(closed_no)}/closed.json"
        ).get("imported")

    def _log_folder(self, entry_no: int) -> str:
        return f"{self._path}/replies/{entry_no:012d}"
