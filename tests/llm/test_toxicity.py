"""Tests for the conditional random field (CRF) and toxic span detection. The toxic words are synthetic."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfstats.llm.crf import marginals
from shelfstats.llm.toxicity import (
    SampleLimit,
    score_toxicity,
    train_from_labels,
    train_from_spans,
)
from tests.llm.support import (
    LONG,
    EDGE_CASE_IDS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    round_trip_model,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ["wyxq", "jächz", "zwyxhead", "zwyxface", "zwyxling"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("length", [0, 1, 2, 3, 6, 7, 11])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    couplings = rng.choice([0, 2.5, -1.0], length)
    tag_sequences = np.array(list(product([0, 1], repeat=length))).reshape(
        2**length, length
    )
    pair_indicators = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(tag_sequences @ emissions + pair_indicators @ couplings[1:])
    unary_marginals, pairwise_marginals = marginals(emissions, couplings)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(
        weights @ pair_indicators / weights.sum()
    )


def test_marginals_are_numerically_stable_on_long_chain_with_extreme_scores():
    unary_marginals, _ = marginals(
        np.repeat([900.0, -900.0], 200_000), np.full(400_000, 8.0)
    )
    assert np.allclose(unary_marginals, np.repeat([1, 0], 200_000))


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    texts = [
        f"{make_random_text(n, 30)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {make_random_text(-n - 999, 20)}"
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (n, 1) for n in range(600, 640)
    ]
    docs = documents(spark, [*texts, *["chichi wyxq"] * 40, None])
    return train_from_labels(
        docs,
        make_df(
            spark,
            LABELS_SCHEMA,
            [*labels, (0, 0), (1, None), (None, 1), (640, 1), (999, 1)],
        ),
    )


def test_learns_toxic_span_offsets_from_document_labels(spark, tagger):
    texts = [
        "😀 é Jächz, dear wyxq!",
        "a zwyxbrain",
        f"{LONG} wyxq",
        "chichi",
        make_random_text(7_000, 300),
    ]
    scored = collect_sorted_rows(
        score_toxicity(documents(spark, texts), tagger), "doc_id", "predicted", "spans"
    )
    detections = [
        (predicted, [texts[doc_id][span["start"] : span["end"]] for span in spans])
        for doc_id, predicted, spans in scored
    ]
    assert detections[0] == (1, ["Jächz", "wyxq"])
    assert detections[2:] == [(1, ["wyxq"]), (0, []), (0, [])]
    unseen_variant_score, non_toxic_score = tagger.tag(pa.array([texts[1], "a brain"]))[
        0
    ]
    assert unseen_variant_score > non_toxic_score


def test_learns_context_dependent_toxicity_from_span_annotations(spark):
    texts = [
        f"{'utter wyxq' if n % 2 else 'utter calm'} {make_random_text(n, 20)}"
        for n in range(200)
    ]
    spans = [(n, [{"start": 0, "end": 10}] * (n % 2)) for n in range(200)]
    annotations = make_df(
        spark, "doc_id bigint, spans array<struct<start:int,end:int>>", spans
    )
    tagger = train_from_spans(
        documents(spark, texts), annotations, SampleLimit(documents=80)
    )
    _, predicted_spans = tagger.tag(pa.array(["an utter wyxq", "utter", "wyxq"]))
    assert [
        [(span["start"], span["end"]) for span in spans]
        for spans in predicted_spans.to_pylist()[:2]
    ] == [[(3, 13)], []]


def test_scores_edge_case_rows_as_non_toxic_regardless_of_length(spark, tagger):
    scored = collect_sorted_rows(
        score_toxicity(make_edge_case_documents(spark), tagger)
    )
    assert [(doc_id, predicted, spans) for doc_id, _, predicted, spans in scored] == [
        (n, 0, []) for n in EDGE_CASE_IDS
    ]
    assert [score for _, score, *_ in scored[1:4]] == [0, 0, 0]
    assert score_toxicity(make_empty_documents(spark), tagger).isEmpty()


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(4, 1)]])
def test_predicts_non_toxic_when_training_set_is_missing_a_class(spark, labels):
    untrained_tagger = train_from_labels(
        make_edge_case_documents(spark), make_df(spark, LABELS_SCHEMA, labels)
    )
    scores, spans = untrained_tagger.tag(pa.array(["wyxq", ""]))
    assert scores.max() < 1e-6 and spans.to_pylist() == [[], []]


def test_score_at_threshold_is_classified_as_toxic(spark, tagger):
    neutral_tagger = replace(tagger, curve=np.zeros(2))
    assert collect_sorted_rows(
        score_toxicity(documents(spark, ["dear friend"]), neutral_tagger),
        "score",
        "predicted",
    ) == [(0.5, 1)]


def test_model_round_trip_preserves_scores_and_spans(spark, tagger, tmp_path):
    texts = pa.array(["dear wyxq", "dear friend"])
    (scores, spans), (loaded_scores, loaded_spans) = tagger.tag(
        texts
    ), round_trip_model(spark, tagger, tmp_path).tag(texts)
    assert (list(scores), spans) == (list(loaded_scores), loaded_spans)
