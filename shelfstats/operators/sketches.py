"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every row."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shelfstats.functions.times import days_between, utc_month
from shelfstats.operators.loans import loans_with_branch
from shelfstats.schemas import BIGINT, BINARY, STRING, columns

TITLE_SKETCH_SCHEMA = columns(branch=STRING, period=STRING, sketch=BINARY)
ID_FILTER_SCHEMA = columns(n_words=BIGINT, word_no=BIGINT, bits=BIGINT)

# 2^13 registers take 4 KB and give a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13
# The rank error of a quantile is at most 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# Limits merge fan-in: even with a million input tasks, each task merges only a few thousand sketches.
_MERGE_GROUPS = 512
# 13 bits per id and 5 hash functions give a false positive rate of about 0.8%.
_BLOOM_BITS_PER_ID = 13
_BLOOM_NUM_HASHES = 5


def build_title_sketches(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the borrowed titles for each home branch and month."""
    branch_loans = loans_with_branch(loans.select("itemnumber", "issuedate"), copies)
    sketch = hll_sketch_agg("biblionumber", _HLL_LG_CONFIG_K).alias("sketch")
    return branch_loans.groupBy("branch", utc_month("issuedate").alias("period")).agg(
        sketch
    )


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct titles per branch, for each month and for period ``all``, using only the sketches."""
    overall = sketches.groupBy("branch").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate("sketch").alias("n_titles")
    return sketches.unionByName(overall).select("branch", "period", estimate)


def estimate_loan_duration_quantiles(
    old_issues: DataFrame, copies: DataFrame
) -> DataFrame:
    """Count the returned loans per home branch and estimate quantiles of their duration in days."""
    returned = old_issues.filter(col("returndate") >= col("issuedate"))
    loans = loans_with_branch(returned, copies).drop("biblionumber").distinct()
    days = percentile_approx(
        days_between("issuedate", "returndate"),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return loans.groupBy("branch").agg(
        count("*").alias("n_loans"),
        *(days[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitters(ids: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every ``biblionumber`` with at least ``min_share`` of the rows, and none with less than half of that.

    The error in ``n_requests`` is less than ``min_share / 4`` of the row count. Each task keeps a fixed-size
    frequent-items sketch, and the sketches are merged in two stages.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    partial = ids.withColumn("group", merge_group).groupBy("group")
    partial = partial.agg(
        count("*").alias("total"),
        expr(f"approx_top_k_accumulate(biblionumber, {max_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketches to merge.
    merged = partial.groupBy(lit("all")).agg(
        F.sum("total").alias("total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("leaders"),
    )
    candidates = merged.select(
        "total", inline("leaders").alias("biblionumber", "n_requests")
    )
    return candidates.filter(col("n_requests") >= 0.75 * min_share * col("total")).drop(
        "total"
    )


def _bloom_word_index(n_words: int) -> Column:
    return pmod(xxhash64("biblionumber"), lit(n_words)).alias("word_no")


def _bloom_bitmask() -> Column:
    """Return a 64-bit mask with the id's bits set. ``shiftleft`` uses only the low six bits of the shift amount."""
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, F.hash(lit(seed), "biblionumber"))
        for seed in range(_BLOOM_NUM_HASHES)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_id_bloom_filter(ids: DataFrame, n_ids: int) -> DataFrame:
    """Build a blocked Bloom filter sized for about ``n_ids`` values of ``biblionumber``, as a table of 64-bit words.

    All bits of an id are in the same word, so the filter is built with one aggregation, is probed with one join,
    and never has to fit on a single machine.
    """
    n_words = max(1, math.ceil(n_ids * _BLOOM_BITS_PER_ID / 64))
    words = ids.groupBy(_bloom_word_index(n_words)).agg(
        bit_or(_bloom_bitmask()).alias("bits")
    )
    return words.select(lit(n_words).cast("bigint").alias("n_words"), "word_no", "bits")


def probe_id_bloom_filter(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct id with ``maybe_stored``, which is false only if the id is definitely not in the filter."""
    metadata = bloom_filter.select("n_words").first()
    mask = _bloom_bitmask()
    probes = (
        ids.select("biblionumber")
        .distinct()
        .select("*", _bloom_word_index(metadata.n_words if metadata else 1))
    )
    maybe_stored = col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_stored")
    return probes.join(bloom_filter, "word_no", "left").select(
        "biblionumber", maybe_stored
    )
