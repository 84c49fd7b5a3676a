"""Tests for the positive-unlabelled (PU) quality classifier. Low-quality documents are synthetic."""

import numpy as np
import pytest

from shelfstats.llm.corpus import bounded_sample
from shelfstats.llm.learning import sigmoid
from shelfstats.llm.quality_classifier import (
    quality_features,
    risk_gradient,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
    round_trip_model,
)
from tests.support import collect_sorted_rows

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:7]} " * 90,
]


def is_high_quality(doc_id):
    return doc_id % 10 >= len(TEXT_CORRUPTIONS)


@pytest.fixture(scope="module")
def features(spark):
    texts = [make_random_text(n, 60 + n % 170) for n in range(1_500)]
    return quality_features(
        documents(
            spark,
            [
                t if is_high_quality(n) else TEXT_CORRUPTIONS[n % 10](t)
                for n, t in enumerate(texts)
            ],
        )
    )


@pytest.fixture(scope="module")
def model(features):
    positive_ids = features.filter("doc_id % 10 >= 3 AND doc_id < 500").select("doc_id")
    return train_quality_model(
        features, positive_ids.union(positive_ids), sample_size=1_000
    )


def test_detects_low_quality_documents_and_estimates_class_prior(features, model):
    predictions = collect_sorted_rows(
        score_quality(features, model).filter("doc_id >= 500"), "doc_id", "predicted"
    )
    assert (
        np.mean(
            [predicted == is_high_quality(doc_id) for doc_id, predicted in predictions]
        )
        > 0.98
    )
    assert model.prior == pytest.approx(0.7, abs=0.04)


def test_spark_scores_match_numpy_scores(features, model):
    feature_matrix = np.array(
        [row for _, row in collect_sorted_rows(features, "doc_id", "features")]
    )
    scores = [
        score for _, score, _ in collect_sorted_rows(score_quality(features, model))
    ]
    assert scores == pytest.approx(
        sigmoid(model.design(feature_matrix) @ model.weights), abs=1e-9
    )


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_non_negative_pu_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (40, 3))
    unlabelled = rng.normal(0, 1, (60, 3))
    weights = np.ones(3)

    def objective(w):
        negative_risk = (
            sigmoid(unlabelled @ w).mean() - prior * sigmoid(positives @ w).mean()
        )
        assert (negative_risk < 0) == (prior > 0.9)
        return (
            -negative_risk
            if negative_risk < 0
            else prior * sigmoid(-positives @ w).mean() + negative_risk
        )

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(weights, positives, unlabelled, prior) == pytest.approx(
        numerical_gradient, rel=1e-4
    )


def test_sample_is_bounded_per_group_and_independent_of_partitioning(large_scale):
    df = large_scale.range(5_000).selectExpr(
        "id AS doc_id", "IF(id < 7, NULL, id % 2) AS kind"
    )
    sample = collect_sorted_rows(
        bounded_sample(df, ["kind"], 100), "kind", "draw", "doc_id"
    )
    assert [draw for _, draw, _ in sample] == [
        *range(1, 8),
        *range(1, 101),
        *range(1, 101),
    ]
    assert (
        collect_sorted_rows(
            bounded_sample(df.repartition(3), ["kind"], 100), "kind", "draw", "doc_id"
        )
        == sample
    )
    with pytest.raises(ValueError, match="too many to be classes"):
        bounded_sample(df, ["doc_id"], 1)


def test_scores_all_edge_case_rows(spark, model):
    scored = collect_sorted_rows(
        score_quality(quality_features(make_edge_case_documents(spark)), model)
    )
    assert [doc_id for doc_id, *_ in scored] == EDGE_CASE_IDS
    assert scored[1:4] == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert scored[4] == scored[5] and all(0 <= score <= 1 for _, score, _ in scored)


def test_empty_training_set_produces_neutral_scores(spark, features):
    empty_features = quality_features(make_empty_documents(spark))
    untrained_model = train_quality_model(empty_features, make_empty_documents(spark))
    assert score_quality(empty_features, untrained_model).isEmpty()
    assert collect_sorted_rows(
        score_quality(features, untrained_model).drop("doc_id").distinct()
    ) == [(0.5, 1)]


def test_single_positive_example_scores_highest_and_logs_warning(
    spark, features, caplog
):
    positive_id = next(doc_id for doc_id in range(100) if is_high_quality(doc_id))
    scores = collect_sorted_rows(
        score_quality(
            features,
            train_quality_model(features, features.filter(f"doc_id = {positive_id}")),
        )
    )
    assert (
        max(scores, key=lambda row: row[1])[0] == positive_id
        and "Too few documents" in caplog.text
    )


def test_model_round_trip_preserves_scores(spark, features, model, tmp_path):
    assert collect_sorted_rows(
        score_quality(features, round_trip_model(spark, model, tmp_path))
    ) == collect_sorted_rows(score_quality(features, model))
