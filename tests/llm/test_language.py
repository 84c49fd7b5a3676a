"""Tests for the byte-level GRU and language identification, using three synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from shelfstats.llm.gru import PADDING, ByteGru
from shelfstats.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    identify_languages,
    language_spans,
    train_language_model,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_IDS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    round_trip_model,
)
from tests.support import make_df, collect_sorted_rows

ALPHABETS = {"aa": "aeioubcdf", "bb": "aeioustvz", "cc": "äöüßeiklm"}


def reference_probabilities(network, text):
    """Return mean class probabilities from one byte-by-byte pass over the full text in each direction."""
    input_weights, recurrent_weights, output_weights, bias = (
        weights.astype(float) for weights in network
    )
    data = text.encode()
    logits = np.tile(bias.T, (len(data), 1))
    for direction, positions in enumerate(
        [range(len(data)), reversed(range(len(data)))]
    ):
        state = np.zeros(input_weights.shape[2])
        for pos in positions:
            input_proj = input_weights[:, 257 * direction + data[pos]]
            hidden_proj = state @ recurrent_weights[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += output_weights[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 2, rng))
    )
    windows = np.array([[1, 2, 1], [2, 2, 3], [3, PADDING, 1], [1, PADDING, 2]])
    labels = np.array([0, 1, 1])
    initial_states = rng.normal(size=(2, 3, 3))

    def compute_loss(model):
        return -np.log(
            model.probabilities(windows, initial_states)[:, labels, range(3)]
        )[windows != PADDING].mean()

    for name, gradient in (
        network.gradients(windows, labels, initial_states)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4, abs=1e-14)


def test_prediction_uses_bidirectional_context():
    network = ByteGru.untrained(4, 2, np.random.default_rng(0))
    baseline, changed_start, changed_end = network.probabilities(
        np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )[1, 0]
    assert baseline != changed_start and baseline != changed_end


@pytest.fixture(scope="module")
def model(spark):
    languages = [*ALPHABETS] * 20
    rows = [
        (n, make_random_text(n, 5 + n, ALPHABETS[lang]), lang, None, None)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        (90, None, "dd", None, None),
        (91, "123", "ee", None, None),
        (None, "text", None, None, None),
    ]
    return train_language_model(
        make_edge_case_documents(spark, rows + invalid_rows), steps=60
    )


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        make_random_text(100 + n, 12, letters)
        for n, letters in enumerate([*ALPHABETS.values()] * 10)
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, texts), model)
    )
    assert model.languages == tuple(ALPHABETS)
    assert [language for _, language, _ in predictions] == [*ALPHABETS] * 10
    assert all(0.8 < score <= 1 for *_, score in predictions)


def test_scores_cover_full_text_and_ignore_other_texts_in_batch(model):
    mixed_text = f"{make_random_text(0, 3_000, ALPHABETS['aa'])} {make_random_text(1, 7_000, ALPHABETS['bb'])}"
    (unbatched_probs,) = model.probabilities(pa.array([mixed_text]))
    assert unbatched_probs == pytest.approx([0.3, 0.7, 0], abs=0.05)
    assert model.probabilities(pa.array(["äöü", mixed_text, ""]))[1] == pytest.approx(
        unbatched_probs, abs=1e-6
    )


@pytest.mark.parametrize(
    "shut", [0, 7], ids=["trained", "remembering thousands of bytes"]
)
def test_scores_match_full_text_reference(model, monkeypatch, shut):
    monkeypatch.setattr("shelfstats.llm.language._KEPT_VALUES", 600_000)
    network = model.network._replace(
        inputs=model.network.inputs - np.float32([shut, 0, 0])[:, None, None]
    )
    long_text = " ".join(
        make_random_text(n, 2_500, letters)
        for n, letters in enumerate(ALPHABETS.values())
    )
    texts = [
        "ä",
        "s" * WINDOW_BYTES,
        long_text,
        "b" * (WINDOW_BYTES + 1),
        make_random_text(9, 100),
    ]
    actual = LanguageModel(model.languages, network).probabilities(pa.array(texts))
    assert actual == pytest.approx(
        np.array([reference_probabilities(network, text) for text in texts]), abs=1e-4
    )


def test_training_covers_end_of_long_text(spark):
    rows = [
        (0, "1 " * 2_000 + make_random_text(0, 600, letters), lang, None, None)
        for lang, letters in ALPHABETS.items()
    ]
    trained_model = train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, rows), bytes_per_language=1, steps=60
    )
    texts = pa.array(
        [make_random_text(50, 40, letters) for letters in ALPHABETS.values()]
    )
    assert trained_model.probabilities(texts).argmax(axis=1).tolist() == [0, 1, 2]


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        make_random_text(n, 80, ALPHABETS[lang]) + " "
        for n, lang in enumerate(["cc", "aa", "bb"])
    ]
    loanword_text = f"{parts[1]}äöüß {parts[1]}"
    (_, mixed_spans), (_, loanword_spans) = collect_sorted_rows(
        language_spans(documents(spark, ["".join(parts), loanword_text]), model)
    )
    ends = [span["end"] for span in mixed_spans]
    assert [span["lang"] for span in mixed_spans] == ["cc", "aa", "bb"] and all(
        0.8 < span["score"] <= 1 for span in mixed_spans
    )
    assert [span["start"] for span in mixed_spans] == [0, *ends[:-1]] and ends[
        -1
    ] == sum(map(len, parts))
    assert ends == pytest.approx(
        np.cumsum([len(part) for part in parts]), abs=WINDOW_BYTES
    )
    assert [(span["lang"], span["start"], span["end"]) for span in loanword_spans] == [
        ("aa", 0, len(loanword_text))
    ]


def test_undetermined_language_returns_no_spans(spark, model):
    actual = collect_sorted_rows(language_spans(make_edge_case_documents(spark), model))
    assert [(doc_id, not spans) for doc_id, spans in actual] == [
        (doc_id, doc_id in (1, 2, 3)) for doc_id in EDGE_CASE_IDS
    ]
    assert collect_sorted_rows(language_spans(documents(spark, ["12"]), model)) == [
        (0, [])
    ]
    assert collect_sorted_rows(
        language_spans(documents(spark, ["text"]), type(model)((), model.network))
    ) == [(0, [])]
    assert language_spans(make_empty_documents(spark), model).isEmpty()


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions = collect_sorted_rows(
        identify_languages(make_edge_case_documents(spark), model)
    )
    assert [doc_id for doc_id, *_ in predictions] == EDGE_CASE_IDS
    assert [row for row in predictions if row[1] == "und"] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
    ]
    unicode_predictions = collect_sorted_rows(
        identify_languages(documents(spark, ["12 + 3 ½", "語"]), model)
    )
    assert [language == "und" for _, language, _ in unicode_predictions] == [
        True,
        False,
    ]
    assert identify_languages(make_empty_documents(spark), model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(make_df(spark, DOCUMENTS_SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["text"]), empty_model)
    ) == [(0, "und", 0)]


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = type(model)(
        model.languages, ByteGru(*(0 * weights for weights in model.network))
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["text"]), zero_weight_model), "lang_pred"
    ) == [("aa",)]


def test_model_round_trip_preserves_probabilities(spark, model, tmp_path):
    loaded_model = round_trip_model(spark, model, tmp_path)
    texts = pa.array([make_random_text(0, 40)])
    assert (
        loaded_model.languages == model.languages
        and (loaded_model.probabilities(texts) == model.probabilities(texts)).all()
    )
