"""Streaming refresh job that runs a cycle when a complete extract arrives."""

import logging
import math
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, from_json, make_valid_utf8

from shelfstats import files
from shelfstats.frames import union_all
from shelfstats.jobs.refresh import NO_LIMITS, ChangeLimits, run_cycle
from shelfstats.jobs.service import Subscribers
from shelfstats.schemas import BIGINT, BINARY, STRING, TIMESTAMP, columns
from shelfstats.sources.extracts import MANIFEST, Extract
from shelfstats.sources.journal import (
    ABANDONED,
    COMMITTED,
    MALFORMED,
    SKIPPED,
    Announcement,
    Journal,
)
from shelfstats.sources.retention import Freed
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import SourceError
from shelfstats.streaming.job import StreamJob

# A manifest lists only six tables, so a larger file cannot be one. Its dead letter is truncated to this length.
MAX_ANNOUNCEMENT_LENGTH = 100_000
# Allows for clock skew and time zones. Committing a later cycle time would skip every valid extract until then.
MAX_LEAD = timedelta(days=1)
# Spark treats files with these names as still being written.
_HIDDEN_NAME = re.compile(r"^[._]|\._COPYING_$")
_BINARY_FILE_SCHEMA = columns(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
)

log = logging.getLogger(__name__)


def announcements(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the files arriving in ``folder`` as a stream of ``name``, ``text`` and parsed ``manifest``.

    Unparseable text goes to the manifest's ``corrupt_record`` field. A file that is too large to be a manifest is not
    opened, and has only its ``name`` and ``path``. Spark emits no row for an empty file, so the folder is stored in
    the metadata of ``name`` to let the consumer find those files.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files_df = reader.load(folder).withColumn("name", col("_metadata.file_name"))
    text = make_valid_utf8(col("content").cast("string"))
    within_limit = col("length") <= MAX_ANNOUNCEMENT_LENGTH
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt_record"}
    manifest = from_json(text, columns(MANIFEST, corrupt_record=STRING), options)
    parsed_df = files_df.filter(within_limit).select(
        "name", "path", text.alias("text"), manifest.alias("manifest")
    )
    oversized_df = files_df.filter(~within_limit).select("name", "path")
    return union_all([parsed_df, oversized_df]).withMetadata("name", {"folder": folder})


def _parse_announcement(
    spark: SparkSession, row: Row
) -> tuple[Announcement, Extract | SourceError]:
    """Parse a row into an announcement and either its extract or the validation error."""
    if row.text is None:
        truncated_text = files.read_head(
            spark, row.path, MAX_ANNOUNCEMENT_LENGTH
        ).decode(errors="replace")
        return Announcement(row.name, truncated_text, None), SourceError(
            "The file is too long to be a manifest"
        )
    try:
        if row.manifest is None or row.manifest.corrupt_record is not None:
            raise SourceError("The text is not a manifest in JSON")
        extract = Extract.from_manifest(row.manifest.asDict())
    except SourceError as error:
        return Announcement(row.name, row.text, None), error
    return Announcement(row.name, row.text, extract.cycle_time), extract


def _parse_file_number(name: str) -> float:
    stem = name.partition(".")[0]
    return int(stem) if stem.isdecimal() else math.inf


def _announcement_sort_key(announcement: Announcement) -> tuple:
    name = announcement.name
    cycle_time = announcement.cycle_time
    return (
        _parse_file_number(name),
        cycle_time.timestamp() if cycle_time else -math.inf,
        name,
    )


class RefreshStream(StreamJob):
    """Runs one refresh cycle per announced extract and records each outcome in its ``journal``.

    The stream carries announcements rather than source rows, because a missing row means a deletion and loans age
    out without any new input. Only a complete extract determines what the store should contain.

    Announcements in a batch are processed in cycle time order, unless their files are numbered. Stale announcements
    are skipped. One that is malformed, or whose extract is invalid, is dead-lettered and the stream continues; use
    ``redrive`` to retry a repaired extract. Any other failure stops the stream, which resumes at the same cycle.

    An extract is also invalid if it is dated in the future, or if its cycle would exceed the change ``limits``.
    """

    def __init__(
        self,
        store: RecordStore,
        path: str,
        subscribers: Subscribers | None = None,
        limits: ChangeLimits = NO_LIMITS,
    ) -> None:
        super().__init__(store.spark, path)
        self.store = store
        self.subscribers = subscribers
        self.limits = limits
        self.journal = Journal(store.spark, f"{path}/journal")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process the announcements that are not yet in the journal. Each is one small row, so collecting is safe."""
        rows = batch_df.collect()
        handled_names = self.journal.handled([row.name for row in rows])
        pending = [
            _parse_announcement(self.spark, row)
            for row in rows
            if row.name not in handled_names
        ]
        for name in self._empty_files(
            batch_df.schema["name"].metadata["folder"], {row.name for row in rows}
        ):
            pending.append(
                (Announcement(name, "", None), SourceError("The file is empty"))
            )
        for announcement, extract in sorted(
            pending, key=lambda pair: _announcement_sort_key(pair[0])
        ):
            if isinstance(extract, SourceError):
                self._set_aside(announcement, MALFORMED, extract)
            else:
                self._handle(announcement, extract)

    def redrive(self, folder: str) -> int:
        """Re-announce in ``folder`` every abandoned extract that is not yet stale, and return the count.

        This is safe while the stream is running, because only the stream writes to the store and the journal. It is
        idempotent: each dead letter is re-announced once. An extract that is still invalid gets a new dead letter.
        """
        retries = {
            f"{folder}/again-{entry_no}.json": text
            for entry_no, text in self.journal.awaiting_repair(self.store).items()
        }
        unsent_paths = [path for path in retries if not files.exists(self.spark, path)]
        for path in unsent_paths:
            files.write_text_atomic(self.spark, path, retries[path])
        return len(unsent_paths)

    def result(self) -> DataFrame:
        """Return the stored records."""
        return self.store.records()

    def expire(self, keep: int) -> Freed:
        """Expire old commits of the journal, the store and its subscribers."""
        freed = (
            self.subscribers.expire(self.store, keep)
            if self.subscribers
            else self.store.expire(keep)
        )
        return freed + self.journal.expire(keep)

    def _empty_files(self, folder: str, batch_names: set[str]) -> list[str]:
        """List the empty files not yet in the journal, deferring any numbered after a file due in a later batch."""
        sizes = {
            name: size
            for name, size in files.list_file_sizes(self.spark, folder).items()
            if not _HIDDEN_NAME.search(name)
        }
        empty_names = {name for name, size in sizes.items() if not size}
        if not empty_names or not (
            unhandled_names := empty_names - self.journal.handled(list(empty_names))
        ):
            return []
        other_names = sizes.keys() - empty_names - batch_names
        next_number = min(
            map(
                _parse_file_number,
                other_names - self.journal.handled(list(other_names)),
            ),
            default=math.inf,
        )
        return [
            name for name in unhandled_names if _parse_file_number(name) <= next_number
        ]

    def _handle(self, announcement: Announcement, extract: Extract) -> None:
        last_cycle_time = self.store.cycle_time()
        if last_cycle_time is None or extract.cycle_time > last_cycle_time:
            try:
                if extract.cycle_time > datetime.now(UTC) + MAX_LEAD:
                    raise SourceError("The extract is dated in the future")
                with extract.reading(self.spark) as source:
                    run_cycle(
                        self.store,
                        source,
                        extract.cycle_time,
                        self.limits,
                        announced_by=announcement.name,
                    )
            except SourceError as error:
                self._set_aside(announcement, ABANDONED, error)
                return
        if self.subscribers:
            self.subscribers.catch_up(self.store)
        # The commit records its announcement, so a restart right after committing does not mark it as skipped.
        is_committed = (
            self.store.latest().notes.get("announced_by") == announcement.name
        )
        self.journal.record(
            announcement, COMMITTED if is_committed else SKIPPED, self.store
        )

    def _set_aside(
        self, announcement: Announcement, outcome: str, error: SourceError
    ) -> None:
        log.error("Setting %s aside as %s: %s", announcement.name, outcome, error)
        self.journal.record(announcement, outcome, self.store, str(error))
