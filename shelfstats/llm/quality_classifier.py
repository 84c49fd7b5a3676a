"""Document quality classifier trained with positive-unlabelled (PU) learning.

Training needs only trusted (positive) documents and unlabelled text, which is a mixture of both classes. Given the
fraction of positives, their loss can be subtracted from the loss on the mixture to get an unbiased estimate of the
loss on negatives. Keeping that estimate non-negative prevents overfitting (Kiryo et al., 2017). The fraction, or class
prior, is estimated over the whole corpus by comparing the score distributions of trusted and unlabelled documents
under an initial classifier (Garg et al., 2021).

A text that is null or has no words scores 0. A score of exactly 0.5 is classified as positive. If there are no trusted
documents, a warning is logged and every other text scores 0.5. Null and duplicate trusted ids are ignored. See the
package docstring for the handling of long texts, duplicate rows, empty tables and extra columns.
"""

import logging
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, least, lit, when

from shelfstats.frames import labelled_union
from shelfstats.llm.corpus import bounded_sample, document_id, sanitized_text
from shelfstats.llm.learning import optimize_adam, sigmoid
from shelfstats.llm.words import (
    slice_batches,
    sorted_distinct,
    split_on_whitespace,
    get_utf8_buffers,
)
from shelfstats.workspace import materialize

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "#*$%&<>=_~^@\\{}[]",
    "|",
)
_MAX_WORD_LENGTH = 30
_SCORE_BINS = 200
# With 95% confidence, the empirical CDF of n rows is within this value / sqrt(n) of the true CDF at every threshold.
_CONFIDENCE = 1.36
_FEATURE_RANGE = 6.0

log = logging.getLogger(__name__)


def surface_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and a row of character, word length and repetition features."""
    (data, offsets), words, n_texts = (
        get_utf8_buffers(texts),
        split_on_whitespace(texts),
        len(texts),
    )
    class_offsets = np.zeros(256, np.int32)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_offsets[list(characters.encode())] = class_id * n_texts
    bin_ids = class_offsets[data] + np.repeat(
        np.arange(n_texts, dtype=np.int32), np.diff(offsets)
    )
    class_counts = np.bincount(
        bin_ids, minlength=n_texts * (len(_CHARACTER_CLASSES) + 1)
    ).reshape(-1, n_texts)[1:]

    text_ids = words.owners()
    codes = words.codes
    n_words = np.diff(words.offsets)
    lengths = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH)
    is_repeat = (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    word_stats = [
        np.bincount(text_ids, lengths / _MAX_WORD_LENGTH, n_texts),
        np.bincount(text_ids, lengths == 1, n_texts),
        np.bincount(text_ids, (lengths == 2) | (lengths == 3), n_texts),
        np.bincount(text_ids, lengths == _MAX_WORD_LENGTH, n_texts),
        np.bincount(text_ids[1:], is_repeat, n_texts),
        np.bincount(
            text_ids[2:],
            (codes[2:] == codes[:-2]) & (text_ids[2:] == text_ids[:-2]),
            n_texts,
        ),
        np.bincount(text_ids[2:], is_repeat[1:] & is_repeat[:-1], n_texts),
        np.bincount(sorted_distinct(text_ids << 32 | codes) >> 32, minlength=n_texts),
    ]
    ratios = np.vstack(
        [
            class_counts / np.maximum(np.diff(offsets), 1),
            word_stats / np.maximum(n_words, 1),
        ]
    )
    return n_words, np.vstack(
        [np.sqrt(ratios), np.log1p(n_words), (n_words + 1) ** -0.5]
    ).T.astype(np.float32)


def quality_features(docs: DataFrame) -> DataFrame:
    """Compute ``n_words`` and ``features`` per document, materialized for reuse by training and scoring."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_words, features = surface_statistics(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "features": list(features),
                }
            )

    texts_df = docs.select(document_id(), sanitized_text())
    return materialize(
        texts_df.mapInArrow(
            extract_features, "doc_id bigint, n_words bigint, features array<float>"
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model over each feature's deviation above and below its mean in trusted text, with the class prior."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: clipped positive deviations, clipped negative deviations and an intercept."""
        deviations = (features - self.centre) / self.spread
        clipped_deviations = np.hstack([deviations, -deviations]).clip(
            0, _FEATURE_RANGE
        )
        return np.hstack([clipped_deviations, np.ones((len(features), 1))])

    def score(self) -> Column:
        """Return a column expression that scores the output of ``quality_features`` from 0 to 1."""
        logit = lit(float(self.weights[-1]))
        weights_above, weights_below = (
            self.weights[:-1].reshape(2, len(self.centre)).tolist()
        )
        for i, (mean, scale) in enumerate(
            zip(self.centre.tolist(), self.spread.tolist(), strict=True)
        ):
            deviation = (col("features")[i] - mean) / scale
            weight = when(deviation > 0, weights_above[i]).otherwise(weights_below[i])
            logit += least(F.abs(deviation), lit(_FEATURE_RANGE)) * weight
        return when(col("n_words") > 0, 1 / (1 + exp(-logit))).otherwise(0.0)


def _fit_logistic_regression(
    trusted: np.ndarray, unlabelled: np.ndarray, steps: int
) -> np.ndarray:
    """Fit a logistic regression that separates trusted from unlabelled documents, and return its weights."""
    weights = np.zeros(trusted.shape[1])

    def compute_gradients() -> list[np.ndarray]:
        trusted_term = sigmoid(-trusted @ weights) @ trusted / len(trusted)
        return [
            sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - trusted_term
            + _weight_decay_gradient(weights, len(trusted))
        ]

    optimize_adam(
        [weights],
        compute_gradients,
        steps,
        rate=0.05,
        constrain=lambda: _clip_weights(weights),
    )
    return weights


def _clip_weights(weights: np.ndarray) -> None:
    """Clip feature weights to at most 0 in place, so that one deviation from trusted text cannot offset another."""
    np.minimum(weights[:-1], 0, out=weights[:-1])


def _weight_decay_gradient(weights: np.ndarray, n_trusted: int) -> np.ndarray:
    """Return the gradient of an L2 penalty that excludes the intercept and weakens as ``n_trusted`` grows."""
    return np.append(weights[:-1], 0) * (1e-3 + 2 / n_trusted)


def risk_gradient(
    weights: np.ndarray, trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    If the estimated negative-class risk is below zero, return its negated gradient so that descent raises it again.
    """
    p_trusted = sigmoid(trusted @ weights)
    p_unlabelled = sigmoid(unlabelled @ weights)
    trusted_grad = prior * (p_trusted * (1 - p_trusted)) @ trusted / len(trusted)
    negative_grad = (p_unlabelled * (1 - p_unlabelled)) @ unlabelled / len(
        unlabelled
    ) - trusted_grad
    return (
        negative_grad - trusted_grad
        if p_unlabelled.mean() >= prior * p_trusted.mean()
        else -negative_grad
    )


def estimate_prior(scores_df: DataFrame) -> float:
    """Estimate the positive class prior from each document's ``score`` and ``is_trusted`` flag.

    Negatives rarely score high, so the ratio of the unlabelled and trusted fractions above a high threshold
    approximates the prior. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    counts = np.zeros((2, _SCORE_BINS + 1))
    score_bin = floor(col("score") * _SCORE_BINS)
    for is_trusted, bin_index, count in (
        scores_df.groupBy("is_trusted", score_bin).count().collect()
    ):
        counts[int(is_trusted), _SCORE_BINS - bin_index] = count
    totals = counts.sum(axis=1, keepdims=True)
    unlabelled_tail, trusted_tail = np.maximum(counts.cumsum(axis=1) / totals, 1e-12)
    best_index = np.argmin(
        (unlabelled_tail + _CONFIDENCE * (totals**-0.5).sum()) / trusted_tail
    )
    return float(min(unlabelled_tail[best_index] / trusted_tail[best_index], 1))


def train_quality_model(
    features: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    sample_size: int = 20_000,
    steps: int = 300,
) -> QualityModel:
    """Train a model from the ``quality_features`` of a corpus and the ``doc_id`` of its ``trusted`` documents.

    The weights are fitted on at most ``sample_size`` trusted and ``sample_size`` unlabelled documents. If ``prior``
    is not given, it is estimated from the full corpus.
    """
    non_empty_df = features.filter(col("n_words") > 0)
    positive_df = materialize(
        non_empty_df.join(trusted.select(document_id()), "doc_id", "left_semi")
    )
    # The initial classifier overrates the trusted documents it was trained on, so hold out half to estimate the prior.
    in_train_split = col("is_trusted") & (F.hash("doc_id") % 2 == 0)
    union_df = labelled_union(
        {False: non_empty_df, True: positive_df}, "is_trusted"
    ).withColumn("is_seen", in_train_split)
    sample = (
        bounded_sample(union_df, ["is_trusted"], sample_size).toArrow().sort_by("draw")
    )
    is_trusted = sample["is_trusted"].to_numpy()
    is_train = sample["is_seen"].to_numpy()
    if not is_trusted.any():
        log.warning("No trusted document has any words, so every text will score 0.5")
        return QualityModel(np.zeros(0), np.zeros(0), np.zeros(1), 0.5)
    if not 0 < is_train.sum() < is_trusted.sum():
        log.warning(
            "Too few documents are trusted to keep any back, so an estimated prior may be too low"
        )
        union_df = union_df.withColumn("is_seen", lit(False))
        is_train = is_trusted

    feature_matrix = np.stack(sample["features"].to_numpy()).astype(float)
    scale = (
        feature_matrix[is_trusted].std(axis=0) + 0.1 * feature_matrix.std(axis=0) + 1e-3
    )
    model = QualityModel(
        feature_matrix[is_trusted].mean(axis=0), scale, np.zeros(1), 0.5
    )
    positives = model.design(feature_matrix[is_trusted])
    unlabelled = model.design(feature_matrix[~is_trusted])
    weights = _fit_logistic_regression(
        positives[is_train[is_trusted]], unlabelled, steps
    )
    if prior is None:
        initial_score = replace(model, weights=weights).score().alias("score")
        prior = estimate_prior(
            union_df.filter(~col("is_seen")).select("is_trusted", initial_score)
        )

    # The risk is non-convex. Warm-start from the initial classifier, shifted so its positive rate matches the prior.
    weights[-1] -= np.quantile(unlabelled @ weights, 1 - prior)

    def compute_gradients() -> list[np.ndarray]:
        return [
            risk_gradient(weights, positives, unlabelled, prior)
            + _weight_decay_gradient(weights, len(positives))
        ]

    optimize_adam(
        [weights],
        compute_gradients,
        steps,
        rate=0.02,
        constrain=lambda: _clip_weights(weights),
    )
    return replace(model, weights=weights, prior=prior)


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5, else 0)."""
    scored_df = features.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
