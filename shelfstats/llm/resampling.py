"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Each text is a bag of *features*: word n-grams hashed into buckets. A bucket's *gain* is the log ratio of its frequency
in the target to its frequency in the corpus, and a document's *weight* is the sum of its features' gains. Adding Gumbel
noise and taking the top *scores* samples without replacement, in proportion to the likelihood ratio. Gains, weights
and scores are integer thousandths, so sums are order-independent and samples are exactly reproducible.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null or empty text has
no features and weight 0. A null ``doc_id`` gets the same noise as an empty one. Ties are broken by ascending id, nulls
first. Duplicate rows each count, in either table, and get consecutive ranks. An empty target is treated as uniform
over the buckets. See the package docstring for the handling of long texts, empty tables and extra columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    log1p,
    monotonically_increasing_id,
    sha2,
    signum,
    substring,
    when,
)

from shelfstats.llm.corpus import keyed_rows, row_key, sanitized_text
from shelfstats.llm.crc_matrix import crc32_of
from shelfstats.llm.words import slice_batches, split_on_ascii_delimiters
from shelfstats.operators.key_filter import split_by_bloom_filter
from shelfstats.operators.ordering import with_row_number
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize

UNITS_PER_NAT = 1_000
MAX_BUCKETS = 1 << 22
# The score histogram uses log-scale bins, which limits it to about 22,000 bins.
_BINS_PER_NAT = 256


@dataclass(frozen=True)
class Features:
    """Hashed n-gram features: sequences of 1 to ``max_words`` words, joined by spaces and bucketed by CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and from 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every n-gram in ``texts``. Each distinct n-gram is hashed once."""
        words = split_on_ascii_delimiters(texts)
        space = pa.scalar(" ", pa.large_string())
        text_ids = words.owners()
        vocab_size = len(words.vocabulary)
        starts = np.arange(len(text_ids))
        ngrams = words.vocabulary
        codes = words.codes
        hashed_ngrams = [(text_ids, crc32_of(ngrams)[codes])]
        for offset in range(1, self.max_words):
            in_bounds = starts + offset < words.offsets[text_ids[starts] + 1]
            starts = starts[in_bounds]
            pairs = pa.array(
                codes[in_bounds].astype(np.int64) * vocab_size
                + words.codes[starts + offset]
            )
            encoded_pairs = pairs.dictionary_encode()
            prefix_codes, suffix_codes = np.divmod(
                encoded_pairs.dictionary.to_numpy(), vocab_size
            )
            ngrams = pc.binary_join_element_wise(
                ngrams.take(prefix_codes), words.vocabulary.take(suffix_codes), space
            )
            codes = encoded_pairs.indices.to_numpy()
            hashed_ngrams.append((text_ids[starts], crc32_of(ngrams)[codes]))
        text_ids, checksums = map(np.concatenate, zip(*hashed_ngrams, strict=True))
        return text_ids, checksums % self.n_buckets


DEFAULT_FEATURES = Features()


@dataclass(frozen=True)
class Importance:
    """Per-bucket log frequency ratios (``gains``) for n-grams of up to ``max_words`` words."""

    max_words: int
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature count and log importance weight of each text."""
        text_ids, buckets = Features(self.max_words, len(self.gains)).of(texts)
        weights = np.zeros(len(texts), np.int64)
        np.add.at(weights, text_ids, self.gains[buckets])
        return np.bincount(text_ids, minlength=len(texts)), weights


def count_buckets(
    texts_df: DataFrame, features: Features = DEFAULT_FEATURES
) -> np.ndarray:
    """Count the features of the ``text`` column per bucket. Each task pre-aggregates its counts before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                features.of(batch["text"])[1], minlength=features.n_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts_df = texts_df.select(sanitized_text()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def fit_importance(
    docs: DataFrame, target: DataFrame, features: Features = DEFAULT_FEATURES
) -> Importance:
    """Fit per-bucket log frequency ratios of ``target`` to ``docs`` over all their text, with add-one smoothing."""
    corpus_counts, target_counts = (
        count_buckets(df, features) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return Importance(
        features.max_words, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def kl_reduction(
    docs: DataFrame,
    selection: DataFrame,
    target: DataFrame,
    features: Features = DEFAULT_FEATURES,
) -> float:
    """Return KL(target || docs) - KL(target || selection) over the feature distributions, in nats.

    Use it to compare sampling rates and feature settings without training a model on each selection. Counts are
    smoothed as in ``fit_importance``, so a table with no words is treated as uniform.
    """
    corpus_counts, sample_counts, target_counts = (
        count_buckets(df, features) + 1.0 for df in (docs, selection, target)
    )
    return float(
        target_counts
        @ np.log(
            sample_counts * corpus_counts.sum() / (corpus_counts * sample_counts.sum())
        )
        / target_counts.sum()
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive Gumbel noise from only the seed and document id, so that task retries are deterministic."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-UNITS_PER_NAT * ln(-ln(uniform)))


def _score_documents(docs: DataFrame, importance: Importance, seed: int) -> DataFrame:
    """Materialize each row's ``key``, ``n_features``, ``weight`` and ``score``, with a unique ``serial`` id."""
    max_words = importance.max_words
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(importance.gains)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_features, weights = Importance(max_words, broadcast_gains.value).weigh(
                batch["text"]
            )
            yield pa.record_batch(
                {"key": batch["key"], "n_features": n_features, "weight": weights}
            )

    schema = (
        "key struct<doc_id:bigint,text_hash:bigint>, n_features bigint, weight bigint"
    )
    weighted_df = docs.select(row_key(), sanitized_text()).mapInArrow(
        compute_weights, schema
    )
    score = col("weight") + _gumbel_noise(col("key.doc_id"), seed)
    return materialize(
        weighted_df.withColumns(
            {"score": score, "serial": monotonically_increasing_id()}
        )
    )


def _rank_documents(
    docs: DataFrame, importance: Importance, percent: float, min_words: int, seed: int
) -> DataFrame:
    """Add ``rank`` to the output of ``_score_documents``, using a score histogram to sort only the top candidates."""
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw is a percentage")
    scored_df = _score_documents(docs, importance, seed)
    min_features = sum(
        max(min_words - offset, 0) for offset in range(importance.max_words)
    )
    is_eligible = col("n_features") >= min_features
    score_bin = floor(signum("score") * log1p(F.abs("score")) * _BINS_PER_NAT)

    histogram = sorted(
        scored_df.filter(is_eligible).groupBy(score_bin).count().collect(), reverse=True
    )
    totals = list(accumulate(count for _, count in histogram))
    # Use exact arithmetic: in floating point, 0.57% of 10,000 is slightly less than 57.
    n_sampled = Fraction(str(percent)) * max(totals, default=0) // 100
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, totals, strict=True)
            if total >= n_sampled
        ),
        0,
    )

    is_candidate = is_eligible & (score_bin >= cutoff_bin)
    ranked_df = with_row_number(
        scored_df.filter(is_candidate), [], [-col("score"), "key", "serial"], "rank"
    )
    candidates_df = ranked_df.withColumn(
        "rank", when(col("rank") <= n_sampled, col("rank"))
    )
    return candidates_df.unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    )


def sample_documents(
    docs: DataFrame,
    importance: Importance,
    percent: float = 10,
    *,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, 1-based ``rank``.

    The sample is ``percent`` of the documents with at least ``min_words`` words, rounded down. Shorter documents are
    ineligible because their near-zero weights would outrank most others.
    """
    ranked_df = _rank_documents(docs, importance, percent, min_words, seed)
    return ranked_df.select("key.doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame,
    importance: Importance,
    percent: float = 10,
    *,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows that ``sample_documents`` selects, including any duplicates with the same id and text."""
    ranked_df = _rank_documents(docs, importance, percent, min_words, seed)
    sampled_keys_df = materialize(
        ranked_df.dropna(subset="rank").select("key").distinct()
    )
    _, candidates_df = split_by_bloom_filter(keyed_rows(docs), sampled_keys_df, "key")
    return lookup_join(
        candidates_df, sampled_keys_df, "key", "left_semi", keys_like=keyed_rows(docs)
    ).select("row.*")
