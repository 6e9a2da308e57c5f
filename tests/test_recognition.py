"""The face classifier against plain NumPy, and its quality on held-out faces."""

import numpy as np

from tests.compare import data_dir
from visage.operators import discriminant
from visage.plans.faces import recognize_held_out_faces
from visage.plans.recognition import name_faces, train_face_classifier


def _rows(spark, labels, vectors):
    rows = [(i, label, v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    return spark.createDataFrame(rows, "sample_id long, label string, z array<double>")


def test_comparison_with_classes_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(discriminant, "CLASS_BLOCK", 4)
    rng = np.random.default_rng(3)
    means, rows = rng.normal(0, 2, (9, 5)), rng.normal(0, 2, (150, 5))
    means[7] = means[2]  # two people with one mean: the smaller label is named
    own = [f"p{i % 10}" for i in range(150)]  # p9 has no mean
    classes = spark.createDataFrame([(f"p{i}", m.tolist()) for i, m in enumerate(means)], "label string, centroid array<double>")
    far = np.square(rows[:, None] - means[None]).sum(axis=2)
    for others_only in (False, True):
        if others_only:
            far[[i for i in range(150) if i % 10 < 9], [i % 10 for i in range(150) if i % 10 < 9]] = np.inf
        found = discriminant.compare_with_classes(_rows(spark, own, rows), classes, [0.5, 1.0], others_only).collect()
        for r in found:
            squares = far[r["sample_id"]]
            assert r["predicted_label"] == f"p{squares.argmin()}"
            np.testing.assert_allclose(r["nearest"], squares.min())
            np.testing.assert_allclose(r["mass"], [np.log(np.exp(-s / 2 * squares).sum()) for s in (0.5, 1.0)], atol=1e-9)


def test_no_classes_and_a_single_class(spark):
    rows = _rows(spark, ["a", "b"], np.eye(2))
    none = spark.createDataFrame([], "label string, n long, centroid array<double>")
    assert [r["predicted_label"] for r in discriminant.compare_with_classes(rows, none, [1.0]).collect()] == [None, None]
    one = spark.createDataFrame([("a", 2, [0.0, 0.0])], none.schema)
    assert [(r["predicted_label"], r["probability"]) for r in discriminant.named_with_probability(rows, one, 1.0).collect()] == [("a", 1.0)] * 2
    assert discriminant.fit_sharpness(rows.where("label = 'b'"), one) == 1.0


def test_classifier_halves_the_errors_of_the_nearest_mean(spark, tmp_path):
    tables, out = data_dir("sf0.1"), str(tmp_path / "out")
    named = train_face_classifier(spark, tables, out)
    n, wrong, chance = named.selectExpr("count(*)", "count_if(label <> predicted_label)", "avg(probability)").first()
    plain = recognize_held_out_faces(spark, tables).selectExpr("count(*)", "count_if(label <> predicted_label)").first()
    assert n == plain[0]
    assert wrong <= plain[1] / 2
    assert abs(chance - (1 - wrong / n)) <= 0.1
    overall = spark.read.parquet(f"{out}/accuracy").where("label is null").first()
    assert (overall["n"], round(overall["share_right"] * n)) == (n, n - wrong)
    # the stored model names other faces too, and equal vectors alike
    face = spark.read.parquet(f"{out}/model/directions").where("component = 0").first()["vector"]
    faces = spark.createDataFrame([(i, face) for i in range(70)], "sample_id long, pixels array<double>")
    assert len({(r["predicted_label"], r["probability"]) for r in name_faces(faces, f"{out}/model").collect()}) == 1
