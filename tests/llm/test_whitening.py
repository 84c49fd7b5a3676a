"""Test the eigensolver and whitening against NumPy's dense solver, using synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfstats.llm import whitening
from shelfstats.llm.eigen import leading_eigenpairs, tridiagonalise
from shelfstats.llm.whitening import (
    prepare_training_vectors,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.llm.support import CONFLICTING_COLUMN_NAMES, round_trip_model
from tests.support import make_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "one": [3.0],
    "two": [2.0, -1.0],
    "spread": np.logspace(0, -12, 30),
    "equal": np.ones(20),
    "tied": [5, 5, 5, 2, 2, 1, 0, 0, 0, 0],
    "clustered": 1 + 1e-13 * np.arange(40),
    "close": 1 + 1e-7 * np.arange(40),
    "huge": 1e200 * np.arange(12),
    "tiny": 1e-200 * np.arange(12),
    "zero": np.zeros(4),
}


def make_embeddings_df(spark, vectors):
    return make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors)))


def assert_eigenpairs(matrix, count):
    (values, vectors), scale = (
        leading_eigenpairs(matrix, count),
        np.abs(matrix).max() or 1,
    )
    assert values / scale == pytest.approx(
        np.linalg.eigvalsh(matrix / scale)[::-1][:count], abs=1e-12
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(count), abs=1e-11)
    assert vectors @ matrix / scale == pytest.approx(
        vectors * values[:, None] / scale, abs=1e-11
    )


@pytest.mark.parametrize("is_turned", [False, True])
@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_are_accurate_and_orthogonal_across_spectra(spectrum, is_turned):
    for seed in range(5):
        size = len(spectrum)
        basis = (
            np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size))).Q
            if is_turned
            else np.eye(size)
        )
        for count in {1, min(4, size), size}:
            assert_eigenpairs(basis * spectrum @ basis.T, count)


def test_resolves_nearly_degenerate_eigenpairs_of_wilkinson_matrix():
    assert_eigenpairs(
        np.diag(np.abs(np.arange(-20.0, 21))) + np.eye(41, k=1) + np.eye(41, k=-1), 41
    )


def test_sturm_count_matches_number_of_eigenvalues_below_point():
    matrix = np.random.default_rng(0).normal(size=(9, 9))
    points = np.linspace(-9, 9, 50)
    eigenvalues = np.linalg.eigvalsh(matrix + matrix.T)
    assert (
        tridiagonalise(matrix + matrix.T)[0].count_below(points).tolist()
        == np.searchsorted(eigenvalues, points).tolist()
    )


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(1)
    return rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12))


def test_whitened_vectors_match_dense_solver(large_scale, cloud):
    df = make_embeddings_df(large_scale, cloud.tolist()).repartition(7)
    model = fit_whitening(prepare_training_vectors(df), 5)
    variances, axes = (
        part[..., :-6:-1] for part in np.linalg.eigh(np.cov(cloud.T, bias=True))
    )
    expected = (cloud - cloud.mean(axis=0)) @ axes / np.sqrt(variances)
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                whiten(df, model), "vec_id", "whitened"
            )
        ]
    )
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-9
    )
    assert model.explained() == pytest.approx(variances / cloud.var(axis=0).sum())
    assert identity_error(prepare_training_vectors(df), model) < 1e-12
    assert identity_error(
        prepare_training_vectors(make_embeddings_df(large_scale, (2 * cloud).tolist())),
        model,
    ) == pytest.approx(3)


def test_covariance_is_numerically_stable_with_large_mean(spark, cloud):
    moments = compute_moments(
        prepare_training_vectors(
            make_embeddings_df(spark, (cloud + 1e9).tolist()), distinct=False
        )
    )
    assert moments.count == 500 and moments.covariance == pytest.approx(
        np.cov(cloud.T, bias=True), abs=1e-5
    )


def test_training_vectors_are_deduplicated_unless_distinct_is_false(spark):
    df = make_embeddings_df(spark, [[0.0, 0.0], [-0.0, 0.0], [0.0], [4.0, 0.0]])
    deduped, raw = (
        compute_moments(prepare_training_vectors(df, distinct=distinct))
        for distinct in (True, False)
    )
    assert (
        deduped.count,
        deduped.covariance[0, 0],
        raw.count,
        raw.covariance[0, 0],
    ) == (2, 4, 4, 3)


def test_whiten_drops_invalid_vectors_and_preserves_columns(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (None, [2.0, 0.0]),
        (7, [-2.0]),
        (8, [0.0, 1.0]),
        (8, [0.0, 1.0]),
        (9, [0.0, -1.0]),
        (10, []),
    ]
    extra_columns = {
        name: lit(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "vector", "fingerprint", "whitened")
    }
    df = make_df(
        spark, EMBEDDINGS_SCHEMA, [*enumerate(invalid_vectors), *valid_rows]
    ).withColumns(extra_columns)
    whitened_df = whiten(df, fit_whitening(prepare_training_vectors(df)))
    assert whitened_df.columns == df.columns and collect_sorted_rows(
        whitened_df, "vec_id", "vector"
    ) == [(n, "vector") for n, _ in valid_rows]
    coordinates = np.array(
        [vector for _, vector in collect_sorted_rows(whitened_df, "vec_id", "whitened")]
    )
    assert coordinates / 2.5**0.5 == pytest.approx(
        np.array([[1, 0], [-1, 0], [0, 1], [0, 1], [0, -1], [0, 0]])
    )


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[0.1 * n, 0.3 * n, 1.0] for n in range(9)], 1),
        (np.eye(4).tolist(), 3),
    ],
    ids=["no rows", "no dimensions", "one vector", "a line", "equal variances"],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, vectors, n_components):
    df = make_embeddings_df(spark, vectors)
    model = round_trip_model(
        spark, fit_whitening(prepare_training_vectors(df), 4), tmp_path
    )
    assert [
        len(vector) for (vector,) in collect_sorted_rows(whiten(df, model), "whitened")
    ] == [n_components] * len(vectors)
    assert identity_error(prepare_training_vectors(df), model) < 1e-12


def test_entries_beyond_the_fitted_dimensions_are_ignored(spark):
    model = fit_whitening(
        prepare_training_vectors(make_embeddings_df(spark, [[1.0], [-1.0]]))
    )
    assert collect_sorted_rows(
        whiten(make_embeddings_df(spark, [[3.0, 9.0], [2.0]]), model),
        "vec_id",
        "whitened",
    ) == [(0, [3]), (1, [2])]


def test_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="3 dimensions"):
        prepare_training_vectors(make_embeddings_df(spark, [[1.0, 2.0, 3.0]]))
