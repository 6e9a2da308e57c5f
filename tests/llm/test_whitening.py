"""Whitening against NumPy's eigenvectors, and unusual vectors."""

import numpy as np

from visage.llm import whitening

COLUMNS = "vec_id long, embedding array<float>"


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((3000, 60)) @ np.diag(np.linspace(1, 2, 60)) + 5).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [None] * 60), (-3, [float("nan")] * 60), (-4, [float("inf")] + [0.0] * 59), (-5, [1.0]), (-6, []), (-7, [1e30] * 60)]
    frame = spark.createDataFrame(rows + odd + [rows[0]], COLUMNS).repartition(5)
    model = whitening.fit(frame)

    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(np.float64) * 1024).astype(np.int64) + 100000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1][:, :8]
    assert model.n == 3001 and (model.sums == x.sum(axis=0)).all() and model.identity_error < 1e-10
    np.testing.assert_allclose(model.eigenvalues, values[:8], rtol=1e-11)
    np.testing.assert_allclose(model.trace, values.sum(), rtol=1e-11)
    np.testing.assert_allclose(np.abs(model.components.T @ directions), np.eye(8), atol=1e-9)

    found = whitening.whiten(frame, model).collect()
    assert len(found) == 3001
    white = np.array([r["whitened"] for r in found])
    np.testing.assert_allclose(white.T @ white / len(white), np.eye(8), atol=1e-9)
    exact = {i: sum((3001 * int(a) - int(s)) ** 2 for a, s in zip(v, model.sums)) for i, v in enumerate(x[:200])}
    assert all(r["deviation"] == exact[r["vec_id"]] for r in found if r["vec_id"] < 200)


def test_little_variance(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, -float(i)]) for i in range(4)], COLUMNS)
    model = whitening.fit(flat)
    assert len(model.eigenvalues) == 1 and model.identity_error < 1e-10
    same = whitening.fit(flat.where("vec_id = 1"))
    assert same.n == 1 and len(same.eigenvalues) == 0
    assert whitening.fit(flat.limit(0)) is None
    assert whitening.fit(spark.createDataFrame([(1, None)], COLUMNS)) is None
