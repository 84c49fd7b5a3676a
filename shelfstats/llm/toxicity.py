"""Toxic span detection with a word-level conditional random field (CRF), and document-level toxicity scoring.

The tagger is trained on word labels derived from annotated spans. When only document labels are available, word
labels are inferred from cues: features that are significantly overrepresented in toxic documents.

A span is a run of words with marginal probability of at least 0.5, given as end-exclusive code point offsets. A
document's raw score aggregates the marginals of its spans, or is its highest marginal if it has no spans, so length
alone does not inflate it. A logistic calibration curve fitted to the labelled documents maps that to the final score.

A score of exactly 0.5 counts as toxic. A null text or one with no words scores 0, and if the training data has no
toxic words, every text scores close to 0. Null labels are ignored, and duplicate labels resolve to the maximum. If
several texts share a labelled id, the last in byte order is used for training. See the package docstring for how long
texts, duplicate rows, empty tables and other columns are handled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, size, xxhash64

from shelfstats.llm.corpus import bounded_sample, document_id, sanitized_text
from shelfstats.llm.crf import marginals
from shelfstats.llm.learning import optimize_adam, sigmoid
from shelfstats.llm.words import (
    Words,
    byte_to_char_offsets,
    slice_batches,
    split_unicode_words,
    sorted_distinct,
)
from shelfstats.operators.ordering import cumulative_frame

_STEM_LENGTHS = (4, 5, 6, 7)
_N_FEATURES = 1 + len(_STEM_LENGTHS)
# A cue must be at least this many times more frequent in toxic text than in clean text.
_MIN_CUE_LIFT = 30
# Drop a cue as spurious if it co-occurs with one stronger cue in this fraction of its documents, as happens in
# heavily duplicated text.
_COOCCURRENCE_THRESHOLD = 0.8
_WORDS_PER_STEP = 40_000
_MAX_CONFIDENCE = 0.999


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limits on the number of whole documents and bytes of text used for training."""

    documents: int = 3_000
    text_bytes: int = 8 << 20


DEFAULT_SAMPLE_LIMIT = SampleLimit()


def _extract_features(vocabulary: pa.Array) -> pa.Array:
    """Return whole-word features (prefixed with ``=``), then stems of each length, null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )
        for length in _STEM_LENGTHS
    )
    return pa.concat_arrays([pc.utf8_replace_slice(vocabulary, 0, 0, "="), *stems])


def _has_previous_word(words: Words) -> np.ndarray:
    """Return a mask that is true for every word except the first of each text."""
    has_previous = np.ones(len(words.codes) + 1, bool)
    has_previous[words.offsets] = False
    return has_previous[:-1]


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF span tagger.

    ``weights`` has one entry for each of the ``features`` seen on toxic words, plus a trailing 0 for all others.
    ``chain`` holds the bias and the transition weight. ``curve`` holds the intercept and slope that map a document's
    raw score to log-odds.
    """

    features: pa.Array
    weights: np.ndarray
    chain: np.ndarray
    curve: np.ndarray

    def feature_numbers(self, words: Words) -> np.ndarray:
        """Return a matrix of indices into ``weights``, with one column per vocabulary entry."""
        indices = pc.index_in(
            _extract_features(words.vocabulary), self.features
        ).fill_null(len(self.features))
        return indices.to_numpy().reshape(_N_FEATURES, len(words.vocabulary))

    def spans(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each text's raw score, and each span's first word index, last word index and highest marginal."""
        (bias, transition), has_previous, text_indices = (
            self.chain,
            _has_previous_word(words),
            words.owners(),
        )
        emissions = (bias + self.weights[self.feature_numbers(words)].sum(axis=0))[
            words.codes
        ]
        probs, _ = marginals(emissions, transition * has_previous)

        is_toxic = probs >= 0.5
        continues_span = is_toxic & has_previous & np.roll(is_toxic, 1)
        first_words = np.flatnonzero(is_toxic & ~continues_span)
        last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        span_probs = np.maximum.reduceat(probs, first_words)
        max_probs = np.zeros(len(words.offsets) - 1)
        np.maximum.at(max_probs, text_indices, probs)
        surprisal = np.bincount(
            text_indices[first_words],
            -np.log1p(-np.minimum(span_probs, _MAX_CONFIDENCE)),
            len(max_probs),
        )
        return np.maximum(surprisal, max_probs), first_words, last_words, span_probs

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and the list of toxic spans for each text."""
        words = split_unicode_words(texts)
        raw_scores, first_words, last_words, span_probs = self.spans(words)
        text_indices = np.searchsorted(words.offsets, first_words, "right") - 1
        starts, ends = byte_to_char_offsets(
            texts,
            text_indices,
            np.stack([words.starts[first_words], words.ends[last_words]]),
        )
        spans = pa.StructArray.from_arrays(
            [starts, ends, span_probs], ["start", "end", "probability"]
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.offsets).astype(np.int32), spans
        )
        return (
            sigmoid(self.curve[0] + self.curve[1] * raw_scores)
            * (np.diff(words.offsets) > 0),
            spans_per_text,
        )


def _fit_calibration_curve(
    raw_scores: np.ndarray, is_toxic: np.ndarray, steps: int
) -> np.ndarray:
    coefs = np.zeros(2)
    design = np.stack([np.ones(len(raw_scores)), raw_scores])
    optimize_adam(
        [coefs],
        lambda: [design @ (sigmoid(coefs @ design) - is_toxic) + 0.5 * coefs],
        steps,
        rate=0.2,
    )
    return coefs


def fit_tagger(
    words: Words, tags: np.ndarray, steps: int = 300, seed: int = 0
) -> SpanTagger:
    """Fit a tagger by maximising the conditional likelihood of the word ``tags`` (1 toxic, 0 clean, -1 unknown).

    A text counts as toxic unless all its words are tagged clean.
    """
    is_toxic = (
        np.bincount(words.owners()[tags != 0], minlength=len(words.offsets) - 1) > 0
    )
    features = pc.unique(
        _extract_features(
            words.vocabulary.take(np.unique(words.codes[tags == 1]))
        ).drop_null()
    )
    labelled = np.flatnonzero(tags >= 0)
    has_previous = _has_previous_word(words)[labelled] & (
        np.diff(labelled, prepend=-2) == 1
    )
    codes, tags = words.codes[labelled], tags[labelled]
    bias = np.log((tags.sum() + 1e-9) / (len(tags) + 1))
    tagger = SpanTagger(
        features,
        np.zeros(len(features) + 1),
        np.array([bias, 0.0]),
        np.array([-20.0, 0.0]),
    )
    feature_ids = tagger.feature_numbers(words)
    rng = np.random.default_rng(seed)

    def compute_gradients() -> list[np.ndarray]:
        batch = (
            rng.integers(len(tags)) + np.arange(min(len(tags), _WORDS_PER_STEP))
        ) % len(tags)
        batch_features = feature_ids[:, codes[batch]]
        targets = tags[batch]
        has_edge = has_previous[batch]
        probs, pair_probs = marginals(
            tagger.chain[0] + tagger.weights[batch_features].sum(axis=0),
            tagger.chain[1] * has_edge,
        )
        errors = probs - targets
        pair_errors = (pair_probs - targets[:-1] * targets[1:]) * has_edge[1:]
        weight_grads = np.bincount(
            batch_features.ravel(), np.tile(errors, _N_FEATURES), len(tagger.weights)
        )
        weight_grads[-1] = 0
        return [
            weight_grads + 1e-4 * tagger.weights,
            np.array([errors.sum(), pair_errors.sum() + 0.1 * tagger.chain[1]]),
        ]

    if len(features):
        optimize_adam(
            [tagger.weights, tagger.chain], compute_gradients, steps, rate=0.15
        )
        tagger.curve[:] = _fit_calibration_curve(
            np.concatenate([tagger.spans(chunk)[0] for chunk in words.parts()]),
            is_toxic,
            steps,
        )
    return tagger


def infer_word_tags(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word tags from document labels. Cues in toxic texts get 1; a toxic text with no cues is unknown (-1)."""
    features = _extract_features(words.vocabulary).dictionary_encode()
    n_features = len(features.dictionary) + 1
    text_indices = words.owners()
    feature_ids = (
        features.indices.fill_null(n_features - 1)
        .to_numpy()
        .reshape(_N_FEATURES, len(words.vocabulary))
    )
    in_toxic = is_toxic[text_indices]
    if in_toxic.all() or not in_toxic.any():
        return -in_toxic.astype(np.int8)

    def find_occurrences(
        row: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (feature, text) pairs among the words selected by ``mask``."""
        pairs = sorted_distinct(
            row[words.codes[mask]].astype(np.int64) << 32 | text_indices[mask]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def count_features(mask: np.ndarray) -> np.ndarray:
        """Count the distinct (word, text) pairs that have each feature."""
        word_ids, vocab_indices = np.unique(feature_ids[0], return_index=True)
        doc_freqs = np.bincount(
            find_occurrences(feature_ids[0], mask)[0], minlength=n_features
        )[word_ids]
        return np.bincount(
            feature_ids[:, vocab_indices].ravel(),
            np.tile(doc_freqs, _N_FEATURES),
            n_features,
        )

    n_toxic = count_features(in_toxic)
    n_clean = count_features(~in_toxic)
    # To correct for multiple comparisons, the log-likelihood ratio (LLR) must exceed the log of the number of
    # candidate features.
    toxic_rate = in_toxic.mean()
    n_total = np.maximum(n_toxic + n_clean, 1)
    llr = n_toxic * np.log(np.maximum(n_toxic, 1) / (n_total * toxic_rate))
    llr += n_clean * np.log(np.maximum(n_clean, 1) / (n_total * (1 - toxic_rate)))
    is_cue = (llr > np.log(1 + (n_total > 1).sum())) & (
        n_toxic / toxic_rate >= _MIN_CUE_LIFT * n_clean / (1 - toxic_rate)
    )
    is_cue[-1] = False

    cues, texts = np.hstack(
        [
            find_occurrences(row, in_toxic & is_cue[row][words.codes])
            for row in feature_ids
        ]
    )
    cue_coverage = np.zeros((0, len(is_toxic)), bool)
    for cue in sorted(np.flatnonzero(is_cue), key=lambda cue: -llr[cue]):
        cue_texts = texts[cues == cue]
        if (
            cue_coverage[:, cue_texts].mean(axis=1).max(initial=0)
            >= _COOCCURRENCE_THRESHOLD
        ):
            is_cue[cue] = False
        else:
            cue_coverage = np.vstack(
                [cue_coverage, np.isin(np.arange(len(is_toxic)), cue_texts)]
            )
    tags = (in_toxic & is_cue[feature_ids].any(axis=0)[words.codes]).astype(np.int8)
    tags[in_toxic & ~cue_coverage.any(axis=0)[text_indices]] = -1
    return tags


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Collect a bounded sample of distinct ``labels``, with one text each. Only the sampled labels are broadcast."""
    sampled_labels = broadcast(bounded_sample(labels, ["toxic"], limit.documents))
    texts = docs.select(document_id(), sanitized_text()).filter(
        octet_length("text") <= limit.text_bytes
    )
    labelled = (
        texts.join(sampled_labels, "doc_id")
        .groupBy(*sampled_labels.columns)
        .agg(F.max("text").alias("text"))
    )
    running_bytes = F.sum(octet_length("text")).over(
        cumulative_frame(Window.partitionBy("toxic").orderBy("draw"))
    )
    within_limit = labelled.withColumn("total", running_bytes).filter(
        col("total") <= limit.text_bytes
    )
    return (
        within_limit.withColumn("lot", xxhash64("text", "doc_id"))
        .toArrow()
        .sort_by("lot")
    )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> SpanTagger:
    """Train a tagger from document-level ``labels``: rows of ``doc_id`` and ``toxic`` (0 or 1)."""
    valid_labels = labels.select(document_id(), col("toxic").cast("int")).dropna()
    sample = _sample_training_texts(
        docs,
        valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")),
        limit,
    )
    words = split_unicode_words(sample["text"].combine_chunks())
    return fit_tagger(words, infer_word_tags(words, sample["toxic"].to_numpy()))


def train_from_spans(
    docs: DataFrame, annotations: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> SpanTagger:
    """Train a tagger from ``annotations``: rows of ``doc_id`` and all its toxic ``spans`` (``start``, ``end``)."""
    valid_annotations = annotations.select(document_id(), "spans").dropna().distinct()
    sample = _sample_training_texts(
        docs, valid_annotations.withColumn("toxic", size("spans") > 0), limit
    )
    texts = sample["text"].combine_chunks()
    words = split_unicode_words(texts)
    starts, ends = byte_to_char_offsets(
        texts, words.owners(), np.stack([words.starts, words.ends])
    )
    tags = np.zeros(len(starts), np.int8)
    for text_index, spans in enumerate(sample["spans"].to_pylist()):
        word_slice = slice(words.offsets[text_index], words.offsets[text_index + 1])
        for span in spans:
            tags[word_slice] |= (starts[word_slice] < span["end"]) & (
                ends[word_slice] > span["start"]
            )
    return fit_tagger(words, tags)


def score_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return each document's ``doc_id``, ``score``, ``predicted`` label (1 if score >= 0.5) and toxic ``spans``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores, spans = tagger.tag(batch["text"])
            predicted = (scores >= 0.5).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "predicted": predicted,
                    "spans": spans,
                }
            )

    schema = "doc_id bigint, score double, predicted int, spans array<struct<start:long,end:long,probability:double>>"
    return docs.select(document_id(), sanitized_text()).mapInArrow(
        score_batches, schema
    )
