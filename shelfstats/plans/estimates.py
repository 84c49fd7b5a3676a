"""Queries that produce estimates from probabilistic sketches and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstats.functions.times import months_before
from shelfstats.jobs.exports import read_id_filter, write_id_filter
from shelfstats.models import forecast, idleness, placement, segments
from shelfstats.operators import sketches
from shelfstats.operators.lookups import get_requested_ids
from shelfstats.plans.common import CYCLE_TIME, read_all_loans, resolve_output_folder
from shelfstats.sources.tables import TableFolder
from shelfstats.sources.versioned import VersionedTable


def approx_titles_borrowed(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct titles each branch lends, per month and overall, from saved sketches."""
    tables = TableFolder(spark, folder)
    sketch_table = VersionedTable(
        spark,
        resolve_output_folder(spark, output, "sketches"),
        sketches.TITLE_SKETCH_SCHEMA,
    )
    return sketches.estimate_distinct_titles(
        sketch_table.replace(
            sketches.build_title_sketches(read_all_loans(tables), tables["copies"])
        )
    )


def approx_loan_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile loan duration for each branch."""
    tables = TableFolder(spark, folder)
    return sketches.estimate_loan_duration_quantiles(
        tables["old_issues"], tables["copies"]
    )


def approx_hot_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ids that account for at least 0.1% of all record requests, as candidates for caching."""
    return sketches.find_heavy_hitters(
        get_requested_ids(TableFolder(spark, folder)["lookup_requests"])
    )


def approx_record_filter(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored ids and probe it with every requested id."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "filter")
    write_id_filter(tables["stored_records"], path)
    return sketches.probe_id_bloom_filter(
        get_requested_ids(tables["lookup_requests"]), read_id_filter(spark, path)
    )


def forecast_checkouts(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Backtest each title's checkout forecast from one month before ``as_of`` against its actual checkouts."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "forecast")
    return forecast.forecast_checkouts(
        read_all_loans(tables), tables["copies"], months_before(as_of, 1), as_of, path
    )


def predict_idle_copies(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Backtest each copy's risk of going idle, predicted six months before ``as_of``, against the actual outcome."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "idleness")
    return idleness.predict_idle_copies(
        read_all_loans(tables), tables["copies"], months_before(as_of, 6), path
    )


def suggest_branches(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = CYCLE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Recommend five additional branches for each title, using loans up to one year before ``as_of``."""
    tables = TableFolder(spark, folder)
    path = resolve_output_folder(spark, output, "placement")
    return placement.suggest_branches(
        read_all_loans(tables), tables["copies"], months_before(as_of, 12), path
    )


def cluster_titles(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Cluster the stored titles into eight segments by stock, demand and distribution across branches."""
    path = f"{resolve_output_folder(spark, output, 'segments')}/centres"
    return segments.cluster_titles(TableFolder(spark, folder)["stored_records"], path)
