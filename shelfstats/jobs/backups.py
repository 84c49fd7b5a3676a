"""Export records as JSON documents, and import or restore them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from shelfstats.operators.documents import (
    get_validation_errors,
    filter_newer_than_stored,
    get_latest_documents,
    parse_documents,
    record_to_json,
)
from shelfstats.operators.ordering import with_row_number
from shelfstats.schemas import BOOLEAN, NEW, RECORD_LINES, RECORDS, UPDATED, columns
from shelfstats.sources.store import RecordStore
from shelfstats.sources.tables import SourceError
from shelfstats.sources.versioned import VersionedTable
from shelfstats.workspace import materialize


def export_records(records: DataFrame, path: str) -> None:
    """Write the records to the new folder ``path`` as gzipped JSON Lines."""
    records.select(record_to_json()).write.text(path, compression="gzip")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's lines as ``json_text``, with a sequential ``line_id`` ordered by file path and position."""
    order = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    lines = materialize(
        spark.read.text(path).select(
            col("value").alias("json_text"), order.alias("place")
        )
    )
    return with_row_number(lines, [], ["place"], "line_id").select(RECORD_LINES.names)


def import_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the import table, partitioned into records (``valid=true``) and quarantined lines (``valid=false``)."""
    return VersionedTable(
        spark,
        path,
        columns(RECORD_LINES, columns(valid=BOOLEAN), RECORDS),
        partition_by=["valid"],
    )


def parse_import_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``import_table`` rows, keeping the raw text only for invalid lines."""
    parsed = parse_documents(lines)
    return parsed.withColumn("json_text", when(~col("valid"), col("json_text")))


def import_records(lines: DataFrame, path: str, *, strict: bool = False) -> DataFrame:
    """Write valid records and invalid lines to an ``import_table`` in one pass, and return its contents.

    With ``strict``, any invalid line fails the import before anything is written.
    """
    parsed = parse_import_lines(lines)
    if strict and (
        invalid_row := parsed.filter(~col("valid")).select("line_id").first()
    ):
        raise SourceError(f"Line {invalid_row.line_id} is not a valid record document")
    return import_table(lines.sparkSession, path).replace(parsed)


def read_quarantine_errors(imported: DataFrame) -> DataFrame:
    """Return validation errors for each invalid ``import_table`` line, scanning only the quarantine partition."""
    return get_validation_errors(imported.filter(~col("valid")))


def restore_records(store: RecordStore, lines: DataFrame) -> DataFrame:
    """Upsert each title's latest valid document if it is newer than the stored record, and return the upserted rows.

    No records are deleted, and the cycle time is unchanged.
    """
    base_commit = store.latest()
    upserts = materialize(
        filter_newer_than_stored(
            get_latest_documents(parse_import_lines(lines)), store.records(base_commit)
        )
    )
    change_type = when(col("is_stored"), UPDATED).otherwise(NEW)
    store.commit(
        store.stage(base_commit, upserts.withColumn("change_type", change_type))
    )
    return upserts
