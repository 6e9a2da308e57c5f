"""The PCA-based jobs and the photo ingest against plain NumPy versions over the given tables."""

import itertools
import math
import os
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest

from visage.plans import faces

FOLDERS = ["odd", "sf0.01"]


def _faces(tables):
    """Valid rows of face_samples: ids, NFC labels, files and the vectors."""
    rows = pq.read_table(os.path.join(tables, "face_samples.parquet")).to_pylist()
    keep = [
        r for r in rows
        if r["pixels"] is not None and len(r["pixels"]) == 900
        and all(v is not None and math.isfinite(v) for v in r["pixels"])
    ]
    ids = np.array([r["sample_id"] for r in keep])
    labels = np.array([unicodedata.normalize("NFC", r["label"]) for r in keep], dtype=object)
    files = np.array([r["file"] for r in keep], dtype=object)
    return ids, labels, files, np.array([r["pixels"] for r in keep], dtype=float)


def _basis(x, k):
    values, vectors = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T
    top = np.argmax(np.abs(comps), axis=1)
    comps *= np.where(comps[np.arange(k), top] < 0, -1.0, 1.0)[:, None]
    return x.mean(axis=0), values[order], comps


def _scores(x):
    mean, _, comps = _basis(x, 63)
    return (x - mean) @ comps[3:].T


def _dist(a, b):
    return float(np.sqrt(np.sum((a - b) ** 2)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_compare_and_nearest_cross_class(spark, test_data_dir, folder):
    tables = os.path.join(test_data_dir, folder)
    ids, labels, files, x = _faces(tables)
    z = _scores(x)
    names = sorted(set(labels))
    cent = {n: z[labels == n].mean(axis=0) for n in names}
    la, lb = min(itertools.combinations(names, 2), key=lambda p: (_dist(cent[p[0]], cent[p[1]]), p))
    ia, ib = np.nonzero(labels == la)[0], np.nonzero(labels == lb)[0]
    i, j = min(itertools.product(ia, ib), key=lambda p: (_dist(z[p[0]], z[p[1]]), ids[p[0]], ids[p[1]]))
    got = faces.compare_closest_faces(spark, tables).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["label_a"], r["label_b"], r["sample_a"], r["sample_b"]) == (la, lb, ids[i], ids[j])
    assert (r["file_a"], r["file_b"]) == (files[i], files[j])
    assert r["class_distance"] == pytest.approx(_dist(cent[la], cent[lb]), rel=1e-6)
    assert r["sample_distance"] == pytest.approx(_dist(z[i], z[j]), rel=1e-6)

    # every cross-label pair, a on the smaller label
    diff = z[:, None, :] - z[None, :, :]
    d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    best = None
    for p, q in zip(*np.nonzero(labels[:, None] < labels[None, :])):
        key = (d[p, q], labels[p], labels[q], ids[p], ids[q])
        if best is None or key[0] < best[0] - 1e-9 * max(1.0, best[0]) or (abs(key[0] - best[0]) <= 1e-9 * max(1.0, best[0]) and key[1:] < best[1:]):
            best = key
    near = faces.nearest_cross_class_samples(spark, tables).collect()[0]
    assert (near["label_a"], near["label_b"], near["sample_a"], near["sample_b"]) == best[1:]
    assert near["distance"] == pytest.approx(best[0], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_summary_and_reconstruction(spark, test_data_dir, folder):
    tables = os.path.join(test_data_dir, folder)
    _, labels, _, x = _faces(tables)
    z = _scores(x)
    got = {r["label"]: r for r in faces.class_summary_job(spark, tables).collect()}
    assert set(got) == set(labels)
    for name, r in got.items():
        zs = z[labels == name]
        centre = zs.mean(axis=0)
        assert r["n"] == len(zs)
        assert np.linalg.norm(r["centroid"]) == pytest.approx(np.linalg.norm(centre), rel=1e-6, abs=1e-9)
        assert r["radius"] == pytest.approx(max(_dist(v, centre) for v in zs), rel=1e-6, abs=1e-9)

    mean, _, comps = _basis(x, 60)
    scores = (x - mean) @ comps.T
    rebuilt = scores @ comps
    expected = {False: np.sqrt(np.mean((rebuilt - x) ** 2)), True: np.sqrt(np.mean((rebuilt + mean - x) ** 2))}
    rows = faces.reconstruction_rmse_report(spark, tables).collect()
    assert {r["add_mean"] for r in rows} == {False, True}
    for r in rows:
        assert (r["k"], r["n_rows"]) == (60, len(x))
        assert r["rmse"] == pytest.approx(expected[r["add_mean"]], rel=1e-6)


def _bilinear(gray, out=30):
    """Plain-loop bilinear resample at (i + 0.5) * src / out - 0.5, clamped, rounded half up."""
    h, w = gray.shape
    result = np.zeros((out, out), dtype=np.int64)
    for i in range(out):
        fy = min(max((i + 0.5) * h / out - 0.5, 0.0), h - 1)
        y0 = int(math.floor(fy))
        y1 = min(y0 + 1, h - 1)
        for j in range(out):
            fx = min(max((j + 0.5) * w / out - 0.5, 0.0), w - 1)
            x0 = int(math.floor(fx))
            x1 = min(x0 + 1, w - 1)
            top = gray[y0, x0] * (1 - (fx - x0)) + gray[y0, x1] * (fx - x0)
            bottom = gray[y1, x0] * (1 - (fx - x0)) + gray[y1, x1] * (fx - x0)
            result[i, j] = int(math.floor(top * (1 - (fy - y0)) + bottom * (fy - y0) + 0.5))
    return result.reshape(-1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_written_by_the_fit_equals_validation(spark, test_data_dir, folder):
    from visage.operators.validate import validate_samples
    from visage.sources.tables import read_face_samples

    tables = os.path.join(test_data_dir, folder)
    result = faces.pca_gallery_job(spark, tables)
    out = os.path.dirname(result.inputFiles()[0]).rsplit("/", 1)[0]
    written = sorted(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect())
    expected = sorted(tuple(r) for r in validate_samples(read_face_samples(spark, tables)).collect())
    assert written == expected and len(written) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_gallery_matches_numpy_panels(spark, test_data_dir, folder):
    tables = os.path.join(test_data_dir, folder)
    _, _, _, x = _faces(tables)
    mean, values, comps = _basis(x, 60)
    rows = faces.pca_gallery_job(spark, tables).collect()
    assert len(rows) == 61 * 900
    got = {(r["panel"], r["row"], r["col"]): r for r in rows}
    gaps = np.abs(np.diff(values)) / values[:-1]
    panels = {0: ("Mean", mean)}
    for j in range(1, 6):
        # only components whose eigenvalue is well apart from both neighbours
        if gaps[j - 1] > 1e-6 and (j == 1 or gaps[j - 2] > 1e-6):
            panels[j] = (f"PC{j}", comps[j - 1])
    for panel, (title, vec) in panels.items():
        lo, hi = vec.min(), vec.max()
        gray = np.floor(255.0 * (vec - lo) / (hi - lo) + 0.5)
        for pos in range(900):
            r = got[(panel, pos // 30, pos % 30)]
            assert r["title"] == title
            assert r["value"] == pytest.approx(vec[pos], rel=1e-6, abs=1e-9)
            assert abs(r["gray"] - gray[pos]) <= (0 if panel == 0 else 1)
