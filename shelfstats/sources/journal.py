"""Journal that records the outcome of each announcement in a refresh stream, including dead letters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from shelfstats.frames import literal_dataframe
from shelfstats.schemas import BIGINT, CHANGE_COUNTS, INT, STRING, TIMESTAMP, columns
from shelfstats.sources.retention import Freed
from shelfstats.sources.store import RecordStore
from shelfstats.sources.versioned import VersionedTable

# Values of the ``outcome`` column.
MALFORMED = "malformed"
SKIPPED = "skipped"
ABANDONED = "abandoned"
COMMITTED = "committed"

CYCLES_SCHEMA = columns(
    columns(
        announcement_no=INT,
        cycle_time=TIMESTAMP,
        outcome=STRING,
        **dict.fromkeys(CHANGE_COUNTS, BIGINT)
    ),
    store_time=TIMESTAMP,
    n_total=BIGINT,
)
_ENTRIES_SCHEMA = columns(CYCLES_SCHEMA, name=STRING, reason=STRING, text=STRING)


@dataclass(frozen=True)
class Announcement:
    """A trigger file from the input folder: its ``name``, its ``text`` and, if parseable, its cycle time."""

    name: str
    text: str
    cycle_time: datetime | None


class Journal:
    """An append-only log at ``path`` with one entry per announcement, numbered from 1 in processing order.

    Entries are partitioned by outcome. A dead letter is stored in its entry, so both are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, _ENTRIES_SCHEMA, partition_by=["outcome"]
        )

    def handled(self, names: Sequence[str]) -> set[str]:
        """Return the subset of announcement ``names`` that already have a journal entry."""
        return {
            name
            for (name,) in self._table.read()
            .select("name")
            .filter(col("name").isin(names))
            .collect()
        }

    def record(
        self,
        announcement: Announcement,
        outcome: str,
        store: RecordStore,
        reason: str | None = None,
    ) -> None:
        """Append an entry with the outcome and the resulting store state. Pass ``reason`` for a dead letter."""
        entry = {
            **(store.latest().notes if outcome == COMMITTED else {}),
            "announcement_no": self._table.latest().number + 1,
            "cycle_time": announcement.cycle_time,
            "outcome": outcome,
            "store_time": store.cycle_time(),
            "n_total": store.size(),
            "name": announcement.name,
            "reason": reason,
            "text": announcement.text if reason else None,
        }
        self._table.append(
            literal_dataframe(
                store.spark,
                [[entry.get(name) for name in _ENTRIES_SCHEMA.names]],
                _ENTRIES_SCHEMA,
            )
        )

    def cycles(self) -> DataFrame:
        """Return each announcement's outcome, change counts if committed, and the resulting store time and size."""
        return self._table.read().select(CYCLES_SCHEMA.names)

    def dead_letters(self) -> DataFrame:
        """Return malformed and abandoned announcements with their ``name``, ``reason`` and ``text``."""
        failed_entries = self._table.read().filter(
            col("outcome").isin(MALFORMED, ABANDONED)
        )
        return failed_entries.select(
            "announcement_no", "outcome", "name", "reason", "text"
        )

    def awaiting_repair(self, store: RecordStore) -> dict[int, str]:
        """Return the text of each abandoned announcement newer than the store's high-water mark.

        Results are keyed by the announcement number of the latest attempt and ordered by cycle time.
        """
        abandoned = self._table.read().filter(col("outcome") == ABANDONED)
        high_water_mark = store.latest().mark
        if high_water_mark is not None:
            abandoned = abandoned.filter(unix_micros("cycle_time") > high_water_mark)
        latest_attempts = abandoned.groupBy(unix_micros("cycle_time"), "text").agg(
            F.max("announcement_no")
        )
        return {
            announcement_no: text
            for _, text, announcement_no in sorted(latest_attempts.collect())
        }

    def expire(self, keep: int) -> Freed:
        """Expire all but the last ``keep`` commits. All journal entries are retained."""
        return self._table.expire(keep)
