"""Base class for streaming jobs, covering storage layout and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfstats.operators.skew import shuffle_partitions
from shelfstats.schemas import DATE, TIMESTAMP
from shelfstats.sources.retention import Freed
from shelfstats.sources.versioned import VersionedTable

# Use one bucket per eight shuffle partitions (about 1 GB), with the bucket count clamped to these bounds.
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 4_096


class StreamJob(ABC):
    """A streaming job that applies micro-batches to the tables under ``path``."""

    BEFORE_FIRST_BATCH = -1

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._tables: list[VersionedTable] = []

    def set_up(self) -> None:
        """Initialise the tables before the first batch. Called on every start, including restarts."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last batch."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        keep: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"15 minutes"``. Without one, process available input and stop.

        If ``keep`` is set, only that many commits of each table are retained after each batch.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(batch, batch_id)
            if keep:
                self.expire(keep)

        self.set_up()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def expire(self, keep: int) -> Freed:
        """Expire all but the last ``keep`` commits of each of the job's tables."""
        return sum((table.expire(keep) for table in self._tables), Freed())

    def table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> VersionedTable:
        """Register and return a state table, laid out so that a batch can look up its keys without a full scan.

        Rows whose key starts with a date or timestamp arrive roughly in key order. Other tables are hash-bucketed.
        """
        has_time_key = schema[key[0]].dataType in (DATE, TIMESTAMP)
        n_buckets = (
            0
            if has_time_key
            else min(
                max(shuffle_partitions(self.spark) // 8, _FEWEST_BUCKETS), _MOST_BUCKETS
            )
        )
        self._tables.append(
            VersionedTable(
                self.spark, f"{self.path}/{name}", schema, key, buckets=n_buckets
            )
        )
        return self._tables[-1]
