"""Tests for whitening, using NumPy's dense decompositions as the reference."""

import numpy as np
import pytest

from sparedock.llm import fit_whitening, whiten
from sparedock.llm.bidiagonal import truncated_svd
from tests.llm.corpus import assert_extra_columns_preserved, documents

SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "flat": np.linspace(1, 0.9, 64),
    "decaying": 1 / np.arange(1, 301),
    "one constant dimension": np.append(np.linspace(1, 0.9, 63), 0),
    "rank three": np.append([5, 2, 1], np.zeros(40)),
    "all equal": np.ones(30),
    "repeated leaders": np.append([9, 9, 9, 5, 5, 4], 1 / np.arange(1, 200)),
    "nearly repeated": np.append([3, 3 - 1e-9, 3 - 1e-6], 1 / np.arange(1, 200)),
    "steep": 0.2 ** np.arange(12),
    "one dimension": np.array([2.0]),
    "nothing": np.zeros(5),
}


def make_matrix_with_singular_values(singular_values, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.standard_normal((size, len(singular_values))))[0]
        for size in (400, len(singular_values))
    )
    return left * singular_values @ right.T


def compute_leading_directions(matrix, num_components):
    passes = []

    def compute_products(vector):
        passes.append(left := matrix @ vector)
        return left @ matrix, left @ left

    return *truncated_svd(
        compute_products, matrix.shape[1], np.square(matrix).sum(), num_components
    ), len(passes)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("name", SPECTRA)
def test_truncated_svd_is_accurate_for_each_spectrum(name, seed):
    matrix = make_matrix_with_singular_values(SPECTRA[name], seed)
    eigenvalues = SPECTRA[name] ** 2
    values, vectors, _ = compute_leading_directions(matrix, 8)
    assert values == pytest.approx(
        eigenvalues[eigenvalues > 0][:8], abs=1e-13 * eigenvalues[0]
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert vectors @ matrix.T @ matrix == pytest.approx(
        values[:, None] * vectors, abs=1e-13 * eigenvalues[0]
    )


@pytest.mark.parametrize(
    ("name", "most"), [("decaying", 45), ("rank three", 6), ("flat", 64)]
)
def test_truncated_svd_stops_when_requested_components_converge(name, most):
    assert (
        compute_leading_directions(make_matrix_with_singular_values(SPECTRA[name]), 8)[
            2
        ]
        <= most
    )


def test_invalid_vectors_become_null_and_valid_vectors_have_unit_covariance(spark):
    matrix = make_matrix_with_singular_values(np.linspace(40, 10, 6)) + 1e6
    matrix[:130] = matrix[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 7,
        *([bad_value] + [1.0] * 5 for bad_value in (None, np.nan, np.inf)),
    ]
    rows = [
        *enumerate(matrix.tolist()),
        *((None, vector) for vector in invalid_vectors),
    ]
    embeddings_df = documents(spark, rows, SCHEMA, replaced=["whitened"])
    model = fit_whitening(embeddings_df, 4)
    assert_extra_columns_preserved(
        actual := whiten(embeddings_df, model).orderBy("vec_id").collect()
    )
    assert [row.whitened for row in actual[: len(invalid_vectors)]] == [None] * len(
        invalid_vectors
    )

    left, singular_values, right = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign([row[abs(row).argmax()] for row in right[:4]])
    assert np.array(
        [row.whitened for row in actual[len(invalid_vectors) :]]
    ) == pytest.approx(20 * left[:, :4] * signs, abs=1e-7)
    assert model.explained == pytest.approx(
        singular_values[:4] ** 2 / np.square(singular_values).sum()
    )
    assert (model.rows, model.identity_error) == (400, pytest.approx(0, abs=1e-12))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 5.0, 0.0], [3.0, 5.0, 0.0]], [pytest.approx([-1]), pytest.approx([1])]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    embeddings_df = documents(spark, list(enumerate(vectors)), SCHEMA)
    actual = (
        whiten(embeddings_df, fit_whitening(embeddings_df, 8))
        .orderBy("vec_id")
        .collect()
    )
    assert [row.whitened for row in actual] == expected
