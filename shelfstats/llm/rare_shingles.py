"""Prefix filtering for oversized MinHash buckets, such as those formed by documents that share only boilerplate.

Shingles are ordered globally by ascending frequency. If two texts meet the similarity threshold, their first shared
shingle must fall in a prefix of both (Xiao et al., 2008), so bucketing on prefix shingles alone loses no matches.
Boilerplate sorts last, so a text with enough unique content is not assigned to any bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, sort_array, struct

from shelfstats.frames import once
from shelfstats.llm.odd_sketch import SimilarityConfig
from shelfstats.llm.words import slice_batches
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize


def rare_shingle_buckets(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign ``buckets`` to each ``node`` so that any two texts meeting the similarity threshold share a bucket."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in config.shingle_sets(batch["text"])
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})

    shingles_df = materialize(
        texts_df.select("node", "text").mapInArrow(
            extract_shingles, "node bigint, shingles array<bigint>"
        )
    )
    exploded_df = shingles_df.withColumn("size", F.size("shingles")).select(
        "node", "size", explode("shingles").alias("shingle")
    )
    stats_df = exploded_df.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("size").alias("least_size")
    )
    rarest_first = sort_array(
        collect_list(struct("frequency", "shingle", "least_size"))
    )

    def is_in_prefix(entry: Column, index: Column) -> Column:
        """Check that enough shingles remain from this index to match the smallest text containing this shingle."""
        remaining = (F.size("shared") - index).cast("bigint")
        size = col("size").cast("bigint")
        percent = config.percent
        return (100 * remaining >= percent * size) & (
            (100 + percent) * remaining >= percent * (size + entry["least_size"])
        )

    return (
        lookup_join(
            exploded_df, materialize(stats_df.filter(col("frequency") > 1)), "shingle"
        )
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"))
        .withColumn("shared", once(col("shared")))
        .select("node", F.filter("shared", is_in_prefix)["shingle"].alias("buckets"))
    )
