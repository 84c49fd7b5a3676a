"""Queries that export, import and restore records as JSON documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from shelfstats.jobs.backups import (
    export_records,
    import_records,
    read_quarantine_errors,
    restore_records,
)
from shelfstats.operators.documents import FIELD_NAMES
from shelfstats.plans.common import (
    STORED_CYCLE_TIME,
    open_or_seed_store,
    resolve_output_folder,
)
from shelfstats.sources.tables import TableFolder


def export_records_json(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Export the stored records as gzipped JSON Lines in the record service's format."""
    path = resolve_output_folder(spark, output, "export")
    export_records(TableFolder(spark, folder)["stored_records"], path)
    title_id = get_json_object("json_text", f"$.{FIELD_NAMES['biblionumber']}").cast(
        "bigint"
    )
    return (
        spark.read.text(path)
        .toDF("json_text")
        .select(title_id.alias("biblionumber"), "json_text")
    )


def import_records_json(
    spark: SparkSession, folder: str, *, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Validate and parse each JSON line, quarantining invalid lines."""
    lines = TableFolder(spark, folder)["record_lines"]
    return import_records(
        lines, resolve_output_folder(spark, output, "import"), strict=strict
    ).drop("json_text")


def import_faults(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Run an import and return each quarantined JSON line with the fields that failed validation."""
    lines = TableFolder(spark, folder)["record_lines"]
    return read_quarantine_errors(
        import_records(lines, resolve_output_folder(spark, output, "import"))
    )


def restore_store(
    spark: SparkSession,
    folder: str,
    *,
    stored_at: datetime = STORED_CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Merge backup lines into the store and return all records, with the source line id of each restored one."""
    tables = TableFolder(spark, folder)
    store = open_or_seed_store(
        tables, resolve_output_folder(spark, output, "restore"), stored_at
    )
    restored = restore_records(store, tables["record_lines"])
    return store.records().join(
        restored.select("biblionumber", "line_id"), "biblionumber", "left"
    )
