"""Test whitening against reference covariances computed with exact integer arithmetic on synthetic vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import physical_plan
from wardlens.llm.whitening import fit_whitening, identity_error, whitened_embeddings
from wardlens.sources.small import create_local_df


def _create_embeddings_df(spark, rows, num_partitions: int = 3):
    df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(num_partitions)
    return df.select(
        "*",
        *[
            lit("other").alias(name)
            for name in ("n", "whitened", "deviation", "cell", "a.b")
        ],
    )


def _scaled_deviations(vectors) -> np.ndarray:
    """Return ``n * x - sum(x)`` for each quantized vector and dimension, as arbitrary-precision integers."""
    quantized = np.array(
        [
            [math.floor(64 * value) + 1_000_000 for value in vector]
            for vector in vectors
        ],
        object,
    )
    return len(quantized) * quantized - quantized.sum(axis=0)


def _reference_covariance(vectors) -> np.ndarray:
    scaled = _scaled_deviations(vectors)
    return (scaled.T @ scaled / len(scaled) ** 3).astype(float)


@pytest.mark.parametrize("scale", [1.0, 1e13])
def test_covariance_is_exact_regardless_of_partitioning(spark, scale):
    rng = np.random.default_rng(1)
    vectors = (
        scale * (rng.normal(size=(301, 6)) @ rng.normal(size=(6, 6)) - 40)
    ).tolist()
    for num_partitions in (1, 7):
        model = fit_whitening(
            _create_embeddings_df(spark, enumerate(vectors), num_partitions)
        )
        np.testing.assert_array_equal(model.covariance, _reference_covariance(vectors))
    whitened_df = model.whiten(_create_embeddings_df(spark, enumerate(vectors)))
    expected = [
        total if total < 10**38 else None
        for total in (_scaled_deviations(vectors) ** 2).sum(axis=1)
    ]
    assert [row.deviation for row in sorted(whitened_df.collect())] == expected
    assert identity_error(whitened_df) < 1e-9


def test_drops_invalid_vectors_and_keeps_all_other_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0, 0.5]),
        (1, [1.0, 2.0, 0.5]),
        (None, [0.3, -1.0, 2.0]),
        (2, [4.0]),
        (3, []),
        (4, [0, 7, 1]),
    ]
    invalid_vectors = [
        None,
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, math.inf],
        [-math.inf] * 9,
        [1e300, 0.0, 0.0],
    ]
    df = _create_embeddings_df(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    model = fit_whitening(df, components=2)
    np.testing.assert_array_equal(
        model.covariance,
        _reference_covariance([(vector + [0] * 3)[:3] for _, vector in valid_rows]),
    )
    actual = model.whiten(df).collect()
    assert sorted(str(row.vec_id) for row in actual) == sorted(
        str(vec_id) for vec_id, _ in valid_rows
    )
    assert {len(row.whitened) for row in actual} == {2}


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[], []], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [4.0, 8.0, 5.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    _create_embeddings_df(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(actual) == components * len(vectors)
    assert all(
        row.identity_error < 1e-12 and row.explained == pytest.approx(1 / components)
        for row in actual
    )


def test_identity_error_is_computed_from_vectors(spark):
    non_whitened_df = create_local_df(
        spark, [([5.0, 1.0],), ([1.0, -1.0],)], "whitened array<double>"
    )
    assert identity_error(non_whitened_df.repartition(4)) == 3


def test_job_matches_numpy_svd_without_shuffling_vectors(spark, small_dir, tmp_path):
    source = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    scaled = _scaled_deviations(source["embedding"].to_pylist())
    covariance = _reference_covariance(source["embedding"].to_pylist())
    axes, variances, _ = np.linalg.svd(covariance)
    expected = (scaled.astype(float) / len(source) @ axes / np.sqrt(variances))[:, :32]

    actual = (
        whitened_embeddings(spark, small_dir, f"{tmp_path}/out")
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 32)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8
    )
    np.testing.assert_allclose(actual.explained[:32], variances[:32] / variances.sum())
    assert list(actual.deviation[::32]) == list((scaled**2).sum(axis=1)) and set(
        actual.n
    ) == {len(source)}
    assert (
        list(actual.component[:32]) == list(range(1, 33))
        and actual.identity_error.max() < 1e-10
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(source)
    assert "Exchange" not in physical_plan(whitened_embeddings(spark, small_dir))
