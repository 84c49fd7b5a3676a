"""Language identification: a recurrent network classifies every byte, and probabilities are averaged per document.

Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if there was no training
data. Rows with a null ``lang`` are excluded from training. Ties between languages are broken alphabetically. See the
package docs for the handling of long texts, duplicate rows, empty tables and extra columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, when

from shelfstats.llm.corpus import bounded_sample, document_id, sanitized_text
from shelfstats.llm.gru import PADDING, ByteGru
from shelfstats.llm.learning import optimize_adam
from shelfstats.llm.words import byte_to_char_offsets, slice_batches, get_utf8_buffers
from shelfstats.operators.ordering import cumulative_frame

UNDETERMINED = "und"
# Texts are processed in windows of this many bytes, with the hidden state carried between windows.
WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
# Hidden states within this tolerance (a few float32 rounding errors) are considered equal.
_STATE_TOLERANCE = 2e-6
# Cache up to 160 MB of hidden states for the output layer. States beyond this limit are recomputed.
_KEPT_VALUES = 40 << 20
_SPANS_TYPE = "array<struct<start:bigint,end:bigint,lang:string,score:double>>"


@dataclass(frozen=True)
class _Windows:
    """Consecutive windows covering every byte of a batch of texts, with the text index of each window."""

    data: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Windows":
        data, offsets = get_utf8_buffers(texts)
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        index_in_text = (
            np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
        )
        return cls(
            data,
            text_indices,
            offsets[text_indices] + index_in_text * WINDOW_BYTES,
            offsets[text_indices + 1],
        )

    def matrix(self, indices: slice | np.ndarray) -> np.ndarray:
        positions = self.starts[indices] + np.arange(WINDOW_BYTES)[:, None]
        return np.where(
            positions < self.text_ends[indices],
            self.data.take(positions, mode="clip"),
            np.intp(PADDING),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, averaged over its bytes. Empty texts get zeros."""
        windows = _Windows.of(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, windows.owners, self._votes(windows))
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def spans(self, texts: pa.Array) -> pa.Array:
        """Segment each text into single-language spans, smoothing each window's scores with its neighbours'."""
        windows = _Windows.of(texts)
        text_indices = windows.owners
        window_scores = self._votes(windows)
        smoothed = window_scores.copy()
        in_same_text = (text_indices[1:] == text_indices[:-1])[:, None]
        smoothed[1:] += window_scores[:-1] * in_same_text
        smoothed[:-1] += window_scores[1:] * in_same_text
        labels = smoothed.argmax(axis=1)

        run_keys = text_indices * len(self.languages) + labels
        first_windows = np.flatnonzero(np.diff(run_keys, prepend=-1))
        last_windows = np.flatnonzero(np.diff(run_keys, append=-1))
        byte_offsets = (
            windows.starts[first_windows],
            np.minimum(windows.starts + WINDOW_BYTES, windows.text_ends)[last_windows],
        )
        starts, ends = byte_to_char_offsets(
            texts, text_indices[first_windows], np.stack(byte_offsets)
        )
        scores = np.add.reduceat(
            window_scores[np.arange(len(labels)), labels], first_windows
        ) / np.add.reduceat(window_scores.sum(axis=1), first_windows)
        languages = pa.array(self.languages).take(labels[first_windows])
        spans = pa.StructArray.from_arrays(
            [starts, ends, languages, scores], ["start", "end", "lang", "score"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices[first_windows], range(len(texts) + 1)).astype(
                np.int32
            ),
            spans,
        )

    def _run(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        """Scan each text in both directions, returning every window's initial state and the first windows' full states.

        Hundreds of cursors start at evenly spaced windows, so even a single long text is processed in parallel. A
        cursor that starts mid-text uses a speculative initial state. The preceding cursor therefore continues past that
        start and corrects the states until they converge, which happens once the effect of that initial state decays.
        """
        n_windows = len(windows.owners)
        units = self.network.inputs.shape[2]
        in_same_text = np.diff(windows.owners) == 0
        carry_mask = np.pad([in_same_text, in_same_text[::-1]], [(0, 0), (0, 1)])
        initial_states = np.zeros((2, n_windows + 1, units), np.float32)
        cached_states = np.empty(
            (
                2,
                min(n_windows, _KEPT_VALUES // (2 * WINDOW_BYTES * units)),
                WINDOW_BYTES,
                units,
            ),
            np.float32,
        )
        cursors = np.arange(0, n_windows, n_windows // _INFERENCE_BATCH_SIZE + 1)
        is_visited = np.zeros(n_windows + 1, bool)
        while len(cursors):
            window_indices = cursors, n_windows - 1 - cursors
            states = self.network.states(
                *map(windows.matrix, window_indices), initial_states[:, cursors]
            )
            for cache, indices, direction_states in zip(
                cached_states, window_indices, states.transpose(1, 2, 0, 3), strict=True
            ):
                cache[indices[indices < len(cache)]] = direction_states[
                    indices < len(cache)
                ]
            final_states, is_visited[cursors] = (
                states[-1] * carry_mask[:, cursors, None],
                True,
            )
            cursors = cursors + 1
            needs_update = ~is_visited[cursors] | (
                np.abs(final_states - initial_states[:, cursors]).max(axis=(0, 2))
                > _STATE_TOLERANCE
            )
            initial_states[:, cursors] = final_states
            cursors = cursors[needs_update & (cursors < n_windows)]
        return (
            np.stack(
                [initial_states[0, :n_windows], initial_states[1, :n_windows][::-1]]
            ),
            cached_states,
        )

    def _votes(self, windows: _Windows) -> np.ndarray:
        """Return one row of language probabilities per window, summed over its bytes."""
        scores, (initial_states, cached_states) = np.zeros(
            (len(windows.owners), len(self.languages))
        ), self._run(windows)
        for start in range(0, len(scores), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, min(start + _INFERENCE_BATCH_SIZE, len(scores)))
            input_ids = windows.matrix(batch_slice)
            if batch_slice.stop <= cached_states.shape[1]:
                probs = self.network.read_out(
                    cached_states[:, batch_slice].transpose(2, 0, 1, 3)
                )
            else:
                probs = self.network.probabilities(
                    input_ids, initial_states[:, batch_slice]
                )
            scores[batch_slice] = (
                (probs * (input_ids != PADDING)[:, None]).sum(axis=0).T
            )
        return scores


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def train_language_model(
    docs: DataFrame,
    *,
    documents_per_language: int = 1_000,
    bytes_per_language: int = 2 << 20,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from document text.

    Training windows come from a sample of whole documents. Sampling stops for a language once it reaches
    ``documents_per_language`` or ``bytes_per_language``. Increase ``units`` and ``steps`` for many languages.
    """
    labelled = docs.select(
        document_id(), sanitized_text(), col("lang").cast("string")
    ).dropna(subset="lang")
    sampled_docs = bounded_sample(labelled, ["lang"], documents_per_language).filter(
        _has_letter()
    )
    n_bytes = octet_length("text")
    bytes_before = (
        F.sum(n_bytes).over(
            cumulative_frame(Window.partitionBy("lang").orderBy("draw"))
        )
        - n_bytes
    )
    training_docs = sampled_docs.withColumn("bytes_before", bytes_before).filter(
        col("bytes_before") < bytes_per_language
    )
    sample = training_docs.toArrow().sort_by(
        [("lang", "ascending"), ("draw", "ascending")]
    )

    rng = np.random.default_rng(seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteGru.untrained(units, len(languages), rng)
    if sample.num_rows:
        windows = _Windows.of(sample["text"].combine_chunks())
        states = np.zeros((2, _TRAINING_BATCH_SIZE, units), np.float32)

        def compute_gradients() -> ByteGru:
            """Compute minibatch gradients. Most windows start from another's final state to learn language switches."""
            indices = rng.integers(len(windows.owners), size=_TRAINING_BATCH_SIZE)
            input_ids = windows.matrix(indices)
            initial_states = states * (rng.random((2, len(indices), 1)) < 0.75)
            states[:] = network.states(input_ids, input_ids, initial_states)[-1]
            return network.gradients(
                input_ids, labels[windows.owners[indices]], initial_states
            )

        optimize_adam(network, compute_gradients, steps, rate=0.04)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, most likely language (``lang_pred``) and its probability (``score``)."""
    texts = docs.select(document_id(), sanitized_text())
    if not model.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            probs = model.probabilities(batch["text"])
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            predictions = pa.array([UNDETERMINED, *model.languages]).take(
                (probs.argmax(axis=1) + 1) * has_letter
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": probs.max(axis=1) * has_letter,
                }
            )

    flagged_texts = texts.withColumn("has_letter", _has_letter())
    return flagged_texts.mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id`` and single-language ``spans``. An ``und`` document has no spans.

    Each span has a ``lang``, a ``score``, and ``start`` and exclusive ``end`` offsets in code points. Boundaries are
    accurate to about ``WINDOW_BYTES``, so a single foreign word does not start a new span.
    """
    texts = docs.select(document_id(), sanitized_text())
    if not model.languages:
        return texts.select("doc_id", array().cast(_SPANS_TYPE).alias("spans"))

    def predict_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": model.spans(batch["text"])}
            )

    masked_texts = texts.withColumn(
        "text", when(_has_letter(), col("text")).otherwise("")
    )
    return masked_texts.mapInArrow(predict_spans, f"doc_id bigint, spans {_SPANS_TYPE}")
