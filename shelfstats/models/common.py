"""Shared helpers for building feature vectors and reporting model metrics."""

import logging
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, log1p

from shelfstats import files

log = logging.getLogger(__name__)


def log1p_vector(cols: Iterable[Column | str]) -> Column:
    """Build a vector of ln(1 + value). Counts span orders of magnitude, so a few titles would otherwise dominate."""
    return array_to_vector(array(*(log1p(col) for col in cols)))


def add_smoothing_examples(examples: DataFrame, n_features: int) -> DataFrame:
    """Select ``features`` and ``label``, and append two all-zero examples labelled 0 and 1.

    This Laplace smoothing keeps the model parameters finite even if the training data is empty or has only one label.
    """
    zero_features = log1p_vector([lit(0)] * n_features).alias("features")
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        zero_features, F.col("id").cast("double").alias("label")
    )
    return examples.select("features", "label").unionByName(prior)


def report_metrics(
    spark: SparkSession, path: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's metrics, and save them beside it as ``metrics.json``."""
    log.info("Model at %s: %s", path, metrics)
    files.write_json_atomic(spark, f"{path}/metrics.json", metrics)
