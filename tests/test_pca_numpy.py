"""PCA against an independent NumPy eigendecomposition, and its algebraic properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from visage.operators import pca
from visage.operators.validate import valid_samples
from visage.sources.tables import read_face_samples

VALID = (
    "pixels IS NOT NULL AND len(pixels) = 900 AND list_count(pixels) = 900 "
    "AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN pixels])"
)


@pytest.fixture(scope="module")
def fitted(spark, test_data_dir):
    tables = f"{test_data_dir}/sf0.01"
    samples = valid_samples(read_face_samples(spark, tables))
    rows = duck(tables).execute(f"SELECT sample_id, pixels FROM face_samples WHERE {VALID}").fetchall()
    x = np.array([r[1] for r in rows])
    return samples, x, pca.fit_basis(samples, 63)


def test_matches_numpy_eigh(fitted):
    _, x, basis = fitted
    values, vectors = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(values)[::-1][:63]
    assert np.allclose(basis.mean, x.mean(axis=0), rtol=1e-12)
    assert np.allclose(basis.eigenvalues, values[order], rtol=1e-9)
    expected = pca.fix_signs(vectors[:, order].T)
    gaps = np.abs(np.diff(values[order])) / values[order][:-1]
    separated = np.ones(63, dtype=bool)
    separated[:-1] &= gaps > 1e-6
    separated[1:] &= gaps > 1e-6
    assert np.allclose(basis.components[separated], expected[separated], atol=1e-8)


def test_components_orthonormal_and_scores_centred(fitted):
    samples, x, basis = fitted
    assert np.allclose(basis.components @ basis.components.T, np.eye(63), atol=1e-10)
    z = np.array([r["z"] for r in pca.pca_project(samples, basis, keep=["sample_id"]).collect()])
    assert np.allclose(z.mean(axis=0), 0.0, atol=1e-8)
    assert np.allclose(z.var(axis=0, ddof=1), basis.eigenvalues, rtol=1e-8)


def test_projection_survives_repartitioning(fitted):
    samples, _, basis = fitted
    a = {r["sample_id"]: r["z"] for r in pca.pca_project(samples, basis, keep=["sample_id"]).collect()}
    b = {r["sample_id"]: r["z"] for r in pca.pca_project(samples.repartition(13), basis, keep=["sample_id"]).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == b[k] for k in a)


def test_full_rank_round_trip_restores_input(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 6)) * [5, 4, 3, 2, 1, 0.5] + 7
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "sample_id bigint, pixels array<double>")
    basis = pca.fit_basis(df, 6, d=6)
    scores = pca.pca_project(df, basis, keep=["sample_id"])
    back = {r["sample_id"]: r["recovered"] for r in pca.pca_reconstruct(scores, basis, add_mean=True).collect()}
    assert np.allclose(np.array([back[i] for i in range(40)]), x, atol=1e-10)


def test_randomized_fit_within_stated_error(fitted):
    samples, x, exact = fitted
    approx = pca.fit_basis_randomized(samples, 63)
    assert np.allclose(approx.mean, exact.mean, rtol=1e-9)
    assert np.all(np.abs(approx.eigenvalues - exact.eigenvalues) <= 0.01 * exact.eigenvalues)
    cov = np.cov(x.T)
    for j in range(1, 64):
        captured = np.trace(approx.components[:j] @ cov @ approx.components[:j].T)
        assert captured >= 0.99 * exact.eigenvalues[:j].sum()


def test_invalid_vectors_fail_the_fit(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, float("nan")]), (2, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "sample_id bigint, pixels array<double>")
    with pytest.raises(Exception, match="invalid vector in row 1"):
        pca.fit_basis(df, 1, d=2)
    ragged = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "sample_id bigint, pixels array<double>")
    with pytest.raises(Exception, match="invalid vector"):
        pca.mean_vector(ragged, d=2).collect()
    nulls = spark.createDataFrame([(0, [1.0, None]), (1, None)], "sample_id bigint, pixels array<double>")
    with pytest.raises(Exception, match="invalid vector"):
        pca.mean_vector(nulls.where(F.col("sample_id") >= 0), d=2).collect()


@pytest.mark.parametrize(
    "vector, reason",
    [(None, "null"), ([1.0, 2.0], "length"), ([1.0, None, 3.0], "null_value"), ([1.0, float("inf"), None], "null_value"),
     ([1.0, float("nan"), 3.0], "non_finite"), ([float("-inf"), 1.0, 2.0], "non_finite")],
)
def test_batch_check_names_the_row_and_the_first_reason(vector, reason):
    import pyarrow as pa

    from visage.operators.arrow import list_to_matrix

    column = pa.array([[0.0, 1.0, 2.0], vector, [3.0, 4.0, 5.0]], pa.list_(pa.float64()))
    with pytest.raises(ValueError, match=f"row 12: {reason}$"):
        list_to_matrix(column, 3, pa.array([11, 12, 13]))
    assert list_to_matrix(column.take([0, 2]), 3).tolist() == [[0.0, 1.0, 2.0], [3.0, 4.0, 5.0]]


def test_fit_is_the_same_over_many_input_partitions(fitted):
    samples, x, basis = fitted
    spread = samples.repartition(37)
    assert pca.folding_tasks(spread).rdd.getNumPartitions() <= spread.sparkSession.sparkContext.defaultParallelism
    again = pca.fit_basis(spread, 63)
    assert np.allclose(again.mean, basis.mean, rtol=1e-12)
    assert np.allclose(again.eigenvalues, basis.eigenvalues, rtol=1e-9)


def test_fit_tasks_follow_the_input_beyond_the_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, 1, pca.FOLDED_PARTITIONS * (cores + 2))
    assert pca.folding_tasks(many).rdd.getNumPartitions() == cores + 2
    assert pca.folding_tasks(spark.range(0, 10, 1, cores + 1)).rdd.getNumPartitions() == cores
    assert pca.folding_tasks(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == 1
