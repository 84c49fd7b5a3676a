"""Downstream replicas of the record store and the graph, kept in sync with published updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfstats.jobs.backups import parse_import_lines
from shelfstats.operators.deliveries import ATTEMPT_ORDER, get_successful_deliveries
from shelfstats.operators.documents import VERSION_ORDER, get_latest_documents
from shelfstats.operators.graph import deduplicate_triples, join_records_to_subjects
from shelfstats.operators.ordering import get_latest_per_group
from shelfstats.schemas import (
    BIGINT,
    PUBLICATIONS,
    RECORD_LINES,
    RECORDS,
    TIMESTAMP,
    columns,
)
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.retention import Freed
from shelfstats.streaming.job import StreamJob
from shelfstats.streaming.state import upsert_if_newer
from shelfstats.workspace import temporary_table


class RecordReplica(StreamJob):
    """Maintains the latest version of each title from a stream of JSON record documents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._records = self.table(
            "records", columns(RECORDS, line_id=BIGINT), ["biblionumber"]
        )
        self._bad_lines = self.table("quarantine", RECORD_LINES, ["line_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine invalid lines and upsert the documents that are newer than the stored versions."""
        with temporary_table(parse_import_lines(batch_df)) as parsed_df:
            self._bad_lines.append(parsed_df.filter(~col("valid")), batch_id)
            upsert_if_newer(
                self._records, get_latest_documents(parsed_df), batch_id, VERSION_ORDER
            )

    def result(self) -> DataFrame:
        """Return the records, each with its source ``line_id``."""
        return self._records.read()

    def quarantine(self) -> DataFrame:
        """Return the id and text of every quarantined line."""
        return self._bad_lines.read()


class GraphReplica(StreamJob):
    """Maintains the catalogue graph, initialized from ``triples`` and updated from a stream of delivery attempts."""

    def __init__(self, triples: DataFrame, path: str) -> None:
        super().__init__(triples.sparkSession, path)
        self._opening = triples
        self._graph = GraphStore(self.spark, f"{path}/graph")
        updates_schema = columns(PUBLICATIONS, sent_at=TIMESTAMP, attempt_id=BIGINT)
        self._last_updates = self.table("last_updates", updates_schema, ["subject"])

    def set_up(self) -> None:
        """Write the initial graph unless it is already loaded."""
        if not self._graph.is_loaded():
            self._graph.replace(deduplicate_triples(self._opening))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to the delivery attempts that the endpoint accepted."""
        return get_successful_deliveries(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply each publication's latest update in the batch if it is newer than the last one applied."""
        latest_per_title = get_latest_per_group(
            batch_df, ["biblionumber"], ATTEMPT_ORDER
        )
        latest_per_subject = get_latest_per_group(
            join_records_to_subjects(self._graph.links(), latest_per_title),
            ["subject"],
            ATTEMPT_ORDER,
        )
        self._graph.update(
            upsert_if_newer(
                self._last_updates, latest_per_subject, batch_id, ATTEMPT_ORDER
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all triples in the graph."""
        return self._graph.triples()

    def expire(self, keep: int) -> Freed:
        """Expire old commits of the job's tables and of the graph."""
        return super().expire(keep) + self._graph.expire(keep)
