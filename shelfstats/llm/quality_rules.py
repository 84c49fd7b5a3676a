"""Rule-based quality filters for documents and their source hosts.

If most of a host's pages fail the rules, even its passing pages are likely to be low quality. Failure rates of small
hosts are noisy, so each rate is shrunk towards the mean across hosts, using a beta prior fitted to all hosts.

A null or empty text has no words and fails. If ``source`` is null or the column is missing, only the document-level
rules apply. A value exactly on a threshold passes. Duplicate rows each count towards their host. See the package
docstring for the handling of long texts, empty tables and extra columns. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    var_pop,
    when,
    zeroifnull,
)

from shelfstats.frames import once
from shelfstats.llm.corpus import row_key, sanitized_text, exclude_rows
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize

# Minimum and maximum prior weight, as a pseudo-count of documents, regardless of the variance between hosts.
_PRIOR_WEIGHT_BOUNDS = 2.0, 1_000.0


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. A host is rejected if its smoothed pass rate is below ``min_host_standing`` times the mean."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.7
    mean_word_length: tuple[float, float] = (2, 15)
    min_host_standing: float = 0.5


DEFAULT_RULES = QualityRules()


def source_host() -> Column:
    """Extract the host name from ``source``, falling back to the raw value if it is not a URL."""
    source = col("source").cast("string")
    return coalesce(lower(try_parse_url(source, lit("HOST"))), source)


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram (``window``) with its ``start`` index, sorted so that duplicates are adjacent."""
    count = size(words) - 2
    trigrams = arrays_zip(*(F.slice(words, start, count) for start in (1, 2, 3))).alias(
        "window"
    )
    return when(
        count > 1,
        sort_array(arrays_zip(trigrams, sequence(lit(0), count - 1).alias("start"))),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by a repeated trigram, given the output of ``_sorted_trigrams``."""

    def is_repeated(entry: Column, index: Column) -> Column:
        prev_entry = get(trigrams, index - 1)
        next_entry = get(trigrams, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    covered = transform(
        F.filter(trigrams, is_repeated),
        lambda entry: sequence(entry["start"], entry["start"] + 2),
    )
    return zeroifnull(array_size(array_distinct(flatten(covered))))


def measure_documents(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, host: Column | None = None
) -> DataFrame:
    """Compute each document's ``key``, ``host``, counts, ``base_failed`` and ``failed``, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the occurrences of
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated trigrams. ``base_failed`` flags text that is too short or repetitive; ``failed`` flags any violation.
    """
    if host is None:
        host = source_host() if "source" in docs.columns else lit(None).cast("string")
    tokenized_df = docs.select(row_key(), host.alias("host"), sanitized_text()).select(
        "key",
        "host",
        regexp_count("text", lit("[#*$%&|<>]")).alias("n_symbols"),
        F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_extract_all("text", lit(r"\S+"), 0).alias("words"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_lines": size("lines"),
    }
    metrics_df = (
        tokenized_df.withColumns(
            {name: count.cast("bigint") for name, count in counts.items()}
        )
        .select(
            "key",
            "host",
            *counts,
            once(_sorted_trigrams(col("words"))).alias("windows"),
        )
        .select(
            "key",
            "host",
            *counts,
            _count_repeated_words(col("windows"))
            .cast("bigint")
            .alias("n_repeat_words"),
        )
    )
    n_words, (min_mean_length, max_mean_length) = col("n_words"), rules.mean_word_length
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > rules.max_duplicate_line_share * col("n_lines"))
        | ~col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        )
    )
    return metrics_df.withColumns({"base_failed": base_failed, "failed": failed})


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments, and return its mean and weight.

    Hosts are weighted equally so that a very large one cannot dominate. The sampling variance of small hosts is
    subtracted, and the lower the remaining variance, the higher the prior weight.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, mean_inv_size = hosts_df.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inv_size == 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
    return mean, max(1 / max(correlation, 1 / (max_weight + 1)) - 1, min_weight)


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``."""
    by_host = metrics_df.filter(col("host").isNotNull()).groupBy("host")
    hosts_df = materialize(
        by_host.agg(
            F.count("*").alias("n_documents"), count_if("failed").alias("n_failed")
        )
    )
    prior_mean, prior_weight = fit_beta_prior(hosts_df)
    smoothed_rate = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_documents") + prior_weight
    )
    is_rejected = 1 - smoothed_rate < rules.min_host_standing * (1 - prior_mean)
    return hosts_df.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def _evaluate_documents(
    docs: DataFrame, rules: QualityRules, host: Column | None
) -> DataFrame:
    metrics_df = materialize(measure_documents(docs, rules, host))
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined_df = lookup_join(metrics_df, hosts_df, "host", "left").fillna(
        False, "host_rejected"
    )
    return joined_df.withColumn("kept", ~col("failed") & ~col("host_rejected"))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, host: Column | None = None
) -> DataFrame:
    """Return metrics and host results per ``doc_id``, with ``kept`` set if both the document and its host pass.

    ``host`` is a column expression over ``docs`` and defaults to ``source_host``.
    """
    return _evaluate_documents(docs, rules, host).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, host: Column | None = None
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, preserving all their columns."""
    return exclude_rows(
        docs, _evaluate_documents(docs, rules, host).filter(~col("kept"))
    )
