"""Test the eigensolver and the whitening transform against NumPy's dense eigendecomposition."""

import math

import numpy as np
import pytest

from matchmart.llm.eigenpairs import leading_eigenpairs
from matchmart.llm.queries import read_corpus_table, whitened_embeddings
from matchmart.llm.whitening import (
    fit_whitening,
    compute_whitening_error,
    read_whitening,
    whiten,
    write_whitening,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def make_matrix_with_spectrum(*eigenvalues: float) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal((len(eigenvalues),) * 2)
    )[0]
    return basis * eigenvalues @ basis.T


MATRICES = {
    "spread": make_matrix_with_spectrum(*range(60)),
    "equal": make_matrix_with_spectrum(5, 5, 5, 5, 5, 1, 1, 0),
    "nearly equal": make_matrix_with_spectrum(
        1, 1 + 1e-14, 1 + 1e-10, 1 + 1e-6, 0.5, 0.1
    ),
    "graded": make_matrix_with_spectrum(*10.0 ** np.arange(-12, 1, 2)),
    "rank one": np.ones((7, 7)),
    "huge": make_matrix_with_spectrum(3e200, 2e200, -1e200),
    "tiny": make_matrix_with_spectrum(3e-200, 2e-200, 1e-200),
    "identity": np.eye(9),
    "diagonal": np.diag([1.0, 3, 0, 3, 2]),
    "blocks": np.kron(np.eye(3), make_matrix_with_spectrum(1, 2, 3)),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "zero": np.zeros((4, 4)),
    "one entry": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 6)
    tolerance = 1e-13 * np.abs(matrix).max()
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:6]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )


def reference_whitening(rows: list[tuple]) -> list[tuple]:
    finite_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(c is not None and math.isfinite(c) for c in row[1])
    ]
    quantized_rows = [
        (vec_id, tuple(math.floor(256 * c) for c in vector))
        for vec_id, vector in finite_rows
    ]
    distinct_vectors = np.array(list({vector for _, vector in quantized_rows}))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0).tolist()
    covariance = np.cov(distinct_vectors.T, bias=True)
    eigenvalues, axes = np.linalg.eigh(covariance)
    results = []
    for component, (eigenvalue, axis) in enumerate(
        zip(eigenvalues[::-1][:4].tolist(), axes.T[::-1]), 1
    ):
        for vec_id, vector in quantized_rows:
            deviation = sum((n * x - total) ** 2 for x, total in zip(vector, sums))
            projection = float(
                (vector - distinct_vectors.mean(axis=0))
                @ axis
                * np.sign(axis[np.abs(axis).argmax()])
            )
            explained_ratio = eigenvalue / covariance.trace()
            results.append(
                (
                    vec_id,
                    component,
                    n,
                    deviation,
                    projection / eigenvalue**0.5,
                    explained_ratio,
                    0.0,
                    deviation,
                )
            )
    return results


@pytest.fixture
def query(spark, tmp_path_factory):
    def run(rows: list[tuple]):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        with_conflicting_columns(table(spark, rows, SCHEMA)).write.parquet(
            f"{corpus_dir}/embeddings.parquet"
        )
        return whitened_embeddings(spark, str(corpus_dir))

    return run


def test_sample_matches_dense_eigendecomposition(spark, sample):
    rows = (
        read_corpus_table(spark, sample, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_rows_equal(whitened_embeddings(spark, sample), reference_whitening(rows))


def test_drops_invalid_vectors_and_deduplicates_before_fitting(query):
    rows = list(
        enumerate(
            (
                np.random.default_rng(1).standard_normal((40, 6)) * np.arange(1, 7)
            ).tolist()
        )
    )
    rows += [rows[0]] * 30 + [
        (None, rows[1][1]),
        (50, [0.0] * 6),
        (51, [-0.0, 0.001] * 3),
        (52, None),
    ]
    rows += [
        (53, [1.0] * 5 + [entry]) for entry in (None, math.nan, math.inf, -math.inf)
    ] + [(54, [None] * 6)]
    assert_rows_equal(query(rows), reference_whitening(rows))


def test_handles_zero_variance_short_vectors_and_empty_input(query):
    expected = [(1, 1, 2, 65536, 1.0, 1.0), (2, 1, 2, 65536, -1.0, 1.0)]
    expected += [(1, 2, 2, 65536, 0.0, 0.0), (2, 2, 2, 65536, 0.0, 0.0)]
    assert_rows_equal(
        query([(1, [0.0, 1.0]), (2, [])]), [(*row, 0.0, 65536) for row in expected]
    )
    assert_rows_equal(query([(1, [0.5])]), [(1, 1, 1, 0, 0.0, 0.0, 0.0, 0)])
    assert query([]).isEmpty() and query([(1, None)]).isEmpty()


def test_deviation_overflowing_int64_is_null_but_exact_in_wide_column(query):
    entry = 1e12 + 1
    exact_deviation = (2 * 256 * (10**12 + 1)) ** 2
    expected = [
        (1, 1, 2, None, 1.0, 1.0, 0.0, exact_deviation),
        (2, 1, 2, None, -1.0, 1.0, 0.0, exact_deviation),
    ]
    assert_rows_equal(query([(1, [entry]), (2, [-entry])]), expected)


@pytest.mark.parametrize("count", [20, 0])
def test_saved_model_round_trips_exactly(spark, tmp_path, count):
    vectors = np.random.default_rng(2).standard_normal((count, 5))
    model = fit_whitening(
        table(spark, enumerate(vectors.tolist()), SCHEMA), "embedding", 3
    )
    write_whitening(spark, model, f"{tmp_path}/model")
    assert all(map(np.array_equal, read_whitening(spark, f"{tmp_path}/model"), model))


def test_entries_overflowing_int64_are_clamped(query):
    assert_rows_equal(
        query([(1, [3e38]), (2, [1e300]), (3, [0.0])]).select("n", "whitened"),
        [(2, 1.0), (2, 1.0), (2, -1.0)],
    )


def test_whitens_vectors_with_equal_variances_and_large_mean(spark):
    vectors = 1e9 + np.vstack([np.eye(300), -np.eye(300)])
    embeddings_df = with_conflicting_columns(
        table(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    model = fit_whitening(embeddings_df, "embedding", 8)
    whitened_df = whiten(embeddings_df, "embedding", model)
    actual = np.array([row[0] for row in whitened_df.select("whitened").collect()])
    assert (
        np.allclose(np.cov(actual.T, bias=True), np.eye(8))
        and compute_whitening_error(embeddings_df, "embedding", model) < 1e-12
    )
    assert whitened_df.columns == [*embeddings_df.columns, "whitened"]
    assert compute_whitening_error(
        embeddings_df, "embedding", model._replace(variances=model.variances / 2)
    ) == pytest.approx(1)
