"""Export derived tables and files for downstream systems."""

import math

from pyspark.sql import DataFrame, SparkSession

from shelfstats.functions.rdf import turtle_line
from shelfstats.operators.loans import build_loan_ledger, find_orphan_loans
from shelfstats.operators.sketches import ID_FILTER_SCHEMA, build_id_bloom_filter
from shelfstats.sources.versioned import VersionedTable

_IDS_PER_FILTER_FILE = 20_000_000


def write_ledger(
    loans: DataFrame, copies: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the loan ledger partitioned by month, quarantine orphan loans, and return both persisted tables.

    Each run overwrites both tables, so the write is idempotent.
    """
    spark = loans.sparkSession
    orphan_loans = find_orphan_loans(loans, copies)
    ledger = build_loan_ledger(loans, copies)
    quarantine = VersionedTable(
        spark, f"{path}/quarantine", orphan_loans.schema
    ).replace(orphan_loans)
    ledger_table = VersionedTable(
        spark, f"{path}/loans", ledger.schema, partition_by=["issue_month"]
    )
    # Rebalance to avoid small files while still splitting skewed months across tasks.
    return ledger_table.replace(ledger.hint("rebalance", "issue_month")), quarantine


def write_turtle(triples: DataFrame, path: str, base: str, namespace: str) -> None:
    """Write triples to the new folder ``path`` as Turtle, one per line, so each file can be loaded independently."""
    triples.select(turtle_line(base, namespace)).write.text(path)


def write_id_filter(records: DataFrame, path: str) -> None:
    """Write a Bloom filter of the record ids to the new folder ``path``, using under 2 bytes per id."""
    n_ids = records.count()
    n_files = max(1, math.ceil(n_ids / _IDS_PER_FILTER_FILE))
    words = (
        build_id_bloom_filter(records, n_ids)
        .repartitionByRange(n_files, "word_no")
        .sortWithinPartitions("word_no")
    )
    # Sorted word numbers compress very well with Parquet v2 delta encoding.
    words.write.options(
        **{"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
    ).parquet(path)


def read_id_filter(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved Bloom filter for use with ``probe_id_bloom_filter``."""
    return spark.read.schema(ID_FILTER_SCHEMA).parquet(path)
