"""Tests for eigendecomposition and whitening, using in-memory NumPy results as the reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from dealsync.llm import queries
from dealsync.llm.eigen import leading_eigenpairs, tridiagonalise
from dealsync.llm.whitening import (
    MAX_DIMENSIONS,
    Whitening,
    fit_whitening,
    compute_moments,
)
from tests.llm.support import make_docs_df
from tests.support import make_arrow_table, table_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_wilkinson_matrix(size):
    return (
        np.diag(np.abs(np.arange(size) - size // 2))
        + np.eye(size, k=1)
        + np.eye(size, k=-1)
    )


MATRICES = {
    "one entry": np.array([[3.0]]),
    "two by two": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "zero": np.zeros((4, 4)),
    "identity": np.eye(40),
    "diagonal": np.diag([1.0, 5.0, 5.0, 0.0, -2.0]),
    "rank one": np.ones((30, 30)),
    "spread": make_matrix_with_spectrum(np.linspace(-1, 9, 200)),
    "repeated": make_matrix_with_spectrum([7.0] * 20 + [3.0] * 20 + [0.0] * 24),
    "clustered": make_matrix_with_spectrum(1 + 1e-15 * np.arange(64)),
    "graded": make_matrix_with_spectrum(0.5 ** np.arange(64)),
    "close pairs": make_wilkinson_matrix(41),
    "glued": np.kron(np.eye(4), make_wilkinson_matrix(11))
    + 1e-13 * (np.eye(44, k=1) + np.eye(44, k=-1)),
    "huge": make_matrix_with_spectrum(1e250 * np.arange(9)),
    "tiny": make_matrix_with_spectrum(1e-250 * np.arange(9)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-12 * np.abs(expected).max()
    for k in (1, len(matrix)):
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, k)
        assert np.abs(eigenvalues - expected[:k]).max() <= tolerance
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= tolerance
        )
        assert np.abs(eigenvectors.T @ eigenvectors - np.eye(k)).max() <= 1e-12


def test_sturm_sequence_counts_eigenvalues_below_threshold():
    tridiagonal, _ = tridiagonalise(
        make_matrix_with_spectrum([-0.5, 0.1, 0.1, 0.3, 0.9])
    )
    assert tridiagonal.count_below(np.array([-1, 0, 0.2, 0.5, 1])).tolist() == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_whitening_handles_invalid_vectors_and_large_mean(spark):
    rng = np.random.default_rng(1)
    offsets = rng.integers(-9, 9, (200, 3)) @ rng.integers(-9, 9, (3, 5))
    offsets = np.vstack([offsets, [offsets[0]] * 100]).astype(float)
    rows = [
        (None if i % 7 else i, vector)
        for i, vector in enumerate((offsets + 1e14).tolist())
    ]
    invalid = [None, [], [1.0] * 4, [1.0] * 50_000]
    invalid += [
        [value, 1.0, 1.0, 1.0, 1.0]
        for value in (None, math.nan, math.inf, -math.inf, 1e300)
    ]
    input_rows = [
        (*row, "old", "old") for row in rows + [(-1, vector) for vector in invalid]
    ]
    df = make_docs_df(spark, input_rows, f"{SCHEMA}, whitened string, vector string")

    model = fit_whitening(df, 4)
    covariance = np.cov(offsets.T, bias=True)
    assert model.moments.n == 300
    np.testing.assert_allclose(model.moments.covariance, covariance, rtol=1e-12)
    np.testing.assert_allclose(
        model.variances, np.linalg.eigvalsh(covariance)[:1:-1], rtol=1e-10
    )
    assert model.explained.sum() == pytest.approx(1)

    result = model.apply(df)
    assert result.columns == df.columns
    assert result.where("whitened IS NULL").count() == len(invalid)
    assert result.select("whitened").dropna().distinct().count() == len(
        np.unique(offsets, axis=0)
    )
    moments = compute_moments(result, column="whitened")
    assert (
        moments.identity_error() < 1e-10
        and np.abs(moments.origin + moments.offset).max() < 1e-10
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.1, 0.7]] * 9])
def test_zero_variance_input_has_no_components(spark, vectors):
    df = make_docs_df(spark, list(enumerate(vectors)), SCHEMA)
    model = fit_whitening(df, 2)
    assert len(model.variances) == len(model.explained) == 0
    assert [row.whitened for row in model.apply(df).collect()] == [
        v and [] for v in vectors
    ]


def test_whitening_handles_repeated_eigenvalues(spark):
    df = make_docs_df(
        spark, list(enumerate(np.vstack([np.eye(6), -np.eye(6)]).tolist())), SCHEMA
    )
    moments = compute_moments(fit_whitening(df, 4).apply(df), column="whitened")
    assert len(moments.origin) == 4 and moments.identity_error() < 1e-12


def test_merged_partial_moments_match_full_dataset(spark):
    offsets = (
        np.random.default_rng(2).integers(-9, 9, (90, 4)) + np.arange(90)[:, None] // 30
    )
    empty, first, second = (
        compute_moments(make_docs_df(spark, list(enumerate(chunk.tolist())), SCHEMA))
        for chunk in np.split(offsets + 1e14, [0, 25])
    )
    merged = empty + first + second + empty
    covariance = np.cov(offsets.T, bias=True)
    assert merged.n == 90
    np.testing.assert_allclose(
        merged.origin - 1e14 + merged.offset, offsets.mean(axis=0), atol=1e-12
    )
    np.testing.assert_allclose(merged.covariance, covariance, atol=1e-12)
    assert Whitening.of(merged, 4).variances[::-1] == pytest.approx(
        np.linalg.eigvalsh(covariance)
    )
    with pytest.raises(ValueError, match="4 and 1 dimensions"):
        merged + compute_moments(make_docs_df(spark, [(1, [0.0])], SCHEMA))


@pytest.mark.parametrize("n_rows", [0, 1, 40])
def test_save_load_round_trip_gives_identical_output(spark, tmp_path, n_rows):
    vectors = np.random.default_rng(3).standard_normal((n_rows, 19)).tolist()
    df = make_docs_df(spark, [*enumerate(vectors), (-1, None)], SCHEMA)
    model = fit_whitening(df, 5)
    model.save(spark, f"{tmp_path}/model")
    loaded = Whitening.load(spark, f"{tmp_path}/model")
    np.testing.assert_equal(vars(loaded.moments), vars(model.moments))
    assert sorted(loaded.apply(df).collect()) == sorted(model.apply(df).collect())


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        compute_moments(
            make_docs_df(spark, [(1, [0.0] * (MAX_DIMENSIONS + 1))], SCHEMA)
        )


@pytest.mark.parametrize("n_rows", [None, 12, 0])
def test_embedding_whitening_query_matches_numpy(spark, sample_dir, tmp_path, n_rows):
    rows = table_rows(sample_dir, "embeddings")[:n_rows]
    invalid = [None, *([value] * 64 for value in (None, math.nan, -math.inf))]
    input_rows = rows + [{"vec_id": -1, "embedding": vector} for vector in invalid]
    table = make_arrow_table(input_rows, "vec_id long, embedding array<float>")
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result = queries.embedding_whitening(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    dtypes = [dtype for _, dtype in result.dtypes]
    assert dtypes == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    if not rows:
        assert result.isEmpty()
        return

    rows = sorted(rows, key=lambda row: row["vec_id"])
    x = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(int)
        + 1_000_000
    )
    n, k = len(x), min(32, len(x) - 1)
    scaled = n * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled.T @ scaled / n**3)
    variances = eigenvalues[::-1][:k]
    components = eigenvectors[:, ::-1][:, :k]
    expected = scaled / n @ components / np.sqrt(variances)
    actual = {
        name: series.values.reshape(n, k) for name, series in result.toPandas().items()
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in rows]).all() and (
        actual["n"] == n
    ).all()
    assert (actual["component"] == np.arange(1, k + 1)).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"], [variances / eigenvalues.sum()] * n, rtol=1e-12
    )
    assert actual["identity_error"].min() == actual["identity_error"].max() < 1e-12
