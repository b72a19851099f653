"""Tests for the divide-and-conquer eigensolver and PCA whitening, using NumPy's solver as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from tallybook.llm import jobs, qdwh, whitening
from tests.llm.support import (
    get_executed_plan,
    get_sample_dir,
    read_sample_rows,
    with_clashing_columns,
)

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "decaying": 0.5 ** np.arange(40),
    "tied": [5, 5, 5, 2, 2, 1, 1, 1, 1],
    "nearly tied": 1 + 1e-13 * np.arange(12),
    "all equal": [3] * 6,
    "low rank": [7, 1, *[0] * 30],
    "both signs": [-2, -1, 0, 1, 2],
    "zero": [0, 0, 0],
    "single": [4],
}


def table(spark, vectors, element_type: str = "double"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    )


def test_polar_factor_of_ill_conditioned_matrix():
    left, right = (
        np.linalg.qr(np.random.default_rng(seed).normal(size=(20, 20))).Q
        for seed in (1, 2)
    )
    matrix = left * np.logspace(0, -6, 20) @ right
    factor = qdwh.polar_factor(matrix)
    assert np.abs(factor.T @ factor - np.eye(20)).max() < 1e-14
    assert np.abs(factor - left @ right).max() < 1e-9


@pytest.mark.parametrize("spectrum", SPECTRA)
@pytest.mark.parametrize("count", [3, 100])
def test_eigenpairs_are_accurate_within_rounding_error(spectrum, count):
    expected = np.sort(SPECTRA[spectrum])[::-1]
    for seed in range(5):
        basis = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(expected),) * 2)
        ).Q
        matrix = (
            basis * expected @ basis.T
            if seed
            else np.diag(expected[::-1]).astype(float)
        )
        eigenvalues, eigenvectors = qdwh.leading_eigenpairs(
            (matrix + matrix.T) / 2, count
        )
        assert eigenvalues == pytest.approx(expected[:count], abs=1e-12)
        assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-12
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            < 1e-13
        )


def test_whitened_sample_embeddings_match_numpy_reference(spark):
    quantized = {
        row["vec_id"]: tuple(
            math.floor(64 * entry) + 1_000_000 for entry in row["embedding"]
        )
        for row in read_sample_rows("embeddings")
    }
    distinct_vectors = np.array(sorted(set(quantized.values())))
    count = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    vectors = np.array([quantized[vec_id] for vec_id in sorted(quantized)])
    expected = ((vectors - sums / count) @ axes / np.sqrt(variances))[:, :-17:-1]

    result = jobs.whitened_embeddings(spark, get_sample_dir())
    actual = result.toPandas().sort_values(["vec_id", "component"])
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert actual.component.tolist() == list(range(1, 17)) * len(quantized) and set(
        actual.n
    ) == {count}
    assert (
        actual.deviation[::16].tolist()
        == ((count * vectors - sums) ** 2).sum(axis=1).tolist()
    )
    coordinates = actual.whitened.to_numpy().reshape(-1, 16)
    assert (
        np.abs(
            coordinates - expected * np.sign((coordinates * expected).sum(axis=0))
        ).max()
        < 1e-9
    )
    assert actual.explained[:16].to_numpy() == pytest.approx(
        variances[:-17:-1] / variances.sum(), rel=1e-10
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-10
    assert "Exchange" not in get_executed_plan(result)


def test_invalid_vectors_are_dropped_and_duplicates_are_fitted_once(spark):
    corners = [[2.0, 1.0, 5.0], [2.0, -1.0, 5.0], [-2.0, 1.0, 5.0], [-2.0, -1.0, 5.0]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([entry, 0.0, 0.0] for entry in (None, math.nan, math.inf, -1e300)),
    ]
    df = table(spark, [*corners, *[corners[0]] * 20, *invalid_vectors]).withColumn(
        "whitened", lit("old")
    )
    df = with_clashing_columns(df.withColumn("vec_id", nullif("vec_id", lit(3))))
    vectors = whitening.deduplicate_vectors(df)
    model = whitening.fit_whitening(vectors)

    assert (model.count, model.sums, model.variances.tolist()) == (
        4,
        (0, 0, 20),
        [4, 1],
    )
    assert (
        model.explained.tolist() == [0.8, 0.2]
        and whitening.identity_error(vectors, model) == 0
    )
    result = whitening.whiten(df, model)
    assert result.columns == df.columns
    expected = {1: [1, -1], 2: [-1, 1], None: [-1, -1]} | dict.fromkeys(
        [0, *range(4, 24)], [1, 1]
    )
    assert {row.vec_id: row.whitened for row in result.collect()} == expected


def test_identity_error_detects_covariance_mismatch(spark):
    model = whitening.fit_whitening(
        whitening.deduplicate_vectors(table(spark, [[1.0], [-1.0]]))
    )
    assert whitening.identity_error(table(spark, [[3.0], [-3.0]]), model) == 8


def test_identity_error_is_consistent_with_whitened_covariance(spark):
    train_vectors, eval_vectors = np.random.default_rng(8).normal(size=(2, 60, 5)) * [
        1,
        2,
        3,
        4,
        5,
    ]
    model = whitening.fit_whitening(table(spark, train_vectors.tolist()), 3)
    df = table(
        spark, [*(eval_vectors + 1e6).tolist(), None, [1.0], [1.0, 2.0, None, 4.0, 5.0]]
    )
    coordinates = np.array(
        [row.whitened for row in whitening.whiten(df, model).collect()]
    )
    expected = np.abs(np.cov(coordinates.T, bias=True) - np.eye(3)).max()
    assert whitening.identity_error(df, model) == pytest.approx(expected, rel=1e-8)


def test_integer_sums_are_exact_beyond_int64_range(spark):
    vectors = [
        [2**63 - 1 - step, step - 2**63, (-1) ** step * step] for step in range(9)
    ]
    model = whitening.fit_whitening(table(spark, vectors, "long").coalesce(2))
    assert model.sums == tuple(map(sum, zip(*vectors)))


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]] * 3])
def test_empty_or_zero_variance_input_produces_no_components(spark, tmp_path, vectors):
    table(spark, vectors, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_quantization_and_deviation_return_null_on_overflow(spark):
    quantized = table(spark, [[-0.01, 0.99, None, math.nan, 1e30]]).select(
        whitening.quantize_embedding(col("embedding"), 64, 10)
    )
    assert quantized.first()[0] == [9, 73, None, None, None]
    df = table(spark, [[2**40], [-(2**40)], [3]], "long")
    model = whitening.fit_whitening(whitening.deduplicate_vectors(df))
    deviations = df.select(
        whitening.scaled_deviation(col("embedding"), model)
    ).collect()
    assert [row[0] for row in deviations] == [None, None, 36]


@pytest.mark.parametrize("components", [6, 2])
def test_saved_model_round_trips_and_reconstruction_error_equals_residual_variance(
    spark, tmp_path, components
):
    vectors = (
        np.random.default_rng(6).normal(size=(200, 6))
        @ np.random.default_rng(7).normal(size=(6, 6))
        + 1000
    )
    df = table(spark, vectors.tolist()).coalesce(1)
    fitted_model = whitening.fit_whitening(df, components)
    whitening.save_whitening(spark, fitted_model, f"{tmp_path}/model")
    loaded_model = whitening.load_whitening(spark, f"{tmp_path}/model")
    np.testing.assert_equal(vars(loaded_model), vars(fitted_model))

    result = whitening.unwhiten(whitening.whiten(df, loaded_model), loaded_model)
    restored = np.array([row.restored for row in sorted(result.collect())])
    residual_variance = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[
        : 6 - components
    ].sum()
    assert ((restored - vectors) ** 2).sum(axis=1).mean() == pytest.approx(
        residual_variance, rel=1e-9, abs=1e-18
    )


def test_invalid_coordinates_unwhiten_to_null_and_empty_model_round_trips(
    spark, tmp_path
):
    model = whitening.WhiteningModel(
        2, (2**70, 4), np.array([[0.0], [1.0]]), np.array([9.0]), 9.0
    )
    coordinates = [None, [1.0], [], [None], [math.nan], [1.0, 2.0], [1.0]]
    df = table(spark, coordinates).coalesce(1).toDF("restored", "whitened")
    restored = [row.restored for row in whitening.unwhiten(df, model).collect()]
    assert restored == [None, [2.0**69, 5], None, None, None, None, [2.0**69, 5]]
    assert whitening.unwhiten(df.limit(0), model).isEmpty()

    empty_model = whitening.fit_whitening(table(spark, []))
    whitening.save_whitening(spark, empty_model, f"{tmp_path}/model")
    np.testing.assert_equal(
        vars(whitening.load_whitening(spark, f"{tmp_path}/model")), vars(empty_model)
    )


def test_fit_rejects_too_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="dimensions"):
        whitening.fit_whitening(table(spark, [[1.0, 2.0, 3.0]]))
