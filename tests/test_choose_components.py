"""The choice of components against plain NumPy, and against the recognition job."""

import numpy as np
import pyarrow as pa

from tests.compare import data_dir
from visage.operators import selection
from visage.operators.arrow import matrix_to_list
from visage.plans.faces import choose_components, recognize_held_out_faces


def test_ranges_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(selection, "CLASS_BLOCK", 4)
    rng = np.random.default_rng(1)
    means, rows = rng.normal(0, 2, (9, 6)), rng.normal(0, 2, (80, 6))
    own = [f"p{i % 10}" for i in range(80)]  # p9 has no mean
    test = spark.createDataFrame([(i, own[i], z.tolist()) for i, z in enumerate(rows)], "sample_id long, label string, z array<double>")
    classes = spark.createDataFrame([(f"p{i}", m.tolist()) for i, m in enumerate(means)], "label string, centroid array<double>")
    found = {(r["first"], r["last"]): (r["faces"], r["named_right"]) for r in selection.named_right(test, classes, 6).collect()}
    assert len(found) == 6 + 5 + 4 + 3
    for (first, last), got in found.items():
        far = np.square(rows[:, None, first - 1 : last] - means[None, :, first - 1 : last]).sum(axis=2)
        assert got == (80, sum(f"p{j}" == label for j, label in zip(far.argmin(axis=1), own, strict=True)))


def test_agrees_with_recognition(spark, tmp_path):
    tables = data_dir("sf0.01")
    found = {(r["first"], r["last"]): r for r in choose_components(spark, tables, str(tmp_path / "out")).collect()}
    named = recognize_held_out_faces(spark, tables).selectExpr("count(*) n", "count_if(label = predicted_label) right").first()
    assert len(found) == 246
    assert (found[4, 63]["faces"], found[4, 63]["named_right"]) == tuple(named)
    assert 0 < found[1, 1]["variance_share"] < found[1, 63]["variance_share"] <= 1
    best = spark.read.parquet(str(tmp_path / "out" / "best")).first()
    assert best["named_right"] == max(r["named_right"] for r in found.values())


def test_equal_means_and_missing_labels(spark, monkeypatch):
    monkeypatch.setattr(selection, "CLASS_BLOCK", 2)
    classes = spark.createDataFrame([("b", [1.0, 2.0]), ("a", [1.0, 2.0]), (None, [9.0, 9.0])], "label string, centroid array<double>")
    test = spark.createDataFrame([(1, "a", [1.0, 2.5]), (1, "a", [1.0, 2.5]), (2, "b", [1.0, 2.0]), (3, None, [8.0, 8.0]), (4, "c", [1.0, 2.0])], "sample_id long, label string, z array<double>")
    found = selection.named_right(test, classes, 2, 1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 5, 3), (1, 2, 5, 3), (2, 2, 5, 3)]


def test_few_means_are_compared_exactly(monkeypatch):
    rng = np.random.default_rng(2)
    means = rng.normal(0, 3, (3000, 12))
    z, compared, exact = means[:200] + rng.normal(0, 0.5, (200, 12)), [], selection._sums
    monkeypatch.setattr(selection, "_sums", lambda a, b: compared.append(len(a)) or exact(a, b))
    spans = len(selection.ranges(12, 3))
    rows = pa.record_batch([matrix_to_list(z), matrix_to_list(means[:200]), pa.array(np.arange(200)), pa.array([bytes(spans)] * 200, pa.binary())], ["z", "own", "rank", "beaten"])
    next(selection._compare(12, 3, 0, means)([rows]))
    assert sum(compared) < 200 * len(means) / 4
