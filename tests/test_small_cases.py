"""Hand-computed cases for class geometry, PCA, label runs, names and pixels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from visage.functions import names
from visage.operators import catalog, classes, images, pca
from visage.operators.ordering import with_run_ids


def _scores(spark, rows):
    return spark.createDataFrame(rows, "sample_id bigint, label string, file string, z array<double>")


GEOMETRY = [
    (0, "a", "f0", [0.0, 0.0]), (1, "a", "f1", [2.0, 0.0]),
    (2, "b", "f2", [4.0, 3.0]), (3, "b", "f3", [4.0, 5.0]),
    (4, "c", "f4", [2.0, 1.0]), (5, "c", "f5", [38.0, 1.0]),
    (6, "d", "f6", [0.0, 50.0]),
]


def test_centroids_and_radii(spark):
    s = _scores(spark, GEOMETRY)
    cent = {r["label"]: (r["n"], r["centroid"]) for r in classes.class_centroids(s, "z", 2).collect()}
    assert cent == {"a": (2, [1.0, 0.0]), "b": (2, [4.0, 4.0]), "c": (2, [20.0, 1.0]), "d": (1, [0.0, 50.0])}
    radius = {r["label"]: r["radius"] for r in classes.class_radius(s, "z", 2).collect()}
    assert radius == {"a": 1.0, "b": 1.0, "c": 18.0, "d": 0.0}


def test_closest_pairs_only_within_closest_classes(spark):
    s = _scores(spark, GEOMETRY)
    cent = classes.class_centroids(s, "z", 2)
    pair = classes.closest_class_pair(cent, 2).collect()
    assert [tuple(r) for r in pair] == [("a", "b", 5.0)]
    best = classes.closest_sample_pair(s, "a", "b", 2, vector="z").collect()
    assert (best[0]["sample_a"], best[0]["sample_b"]) == (1, 2)
    assert best[0]["distance"] == pytest.approx(math.sqrt(13), rel=1e-12)


def test_ties_go_to_smaller_labels_and_single_class_gives_nothing(spark):
    s = _scores(spark, [(0, "a", "f", [0.0, 0.0]), (1, "b", "f", [3.0, 0.0]), (2, "c", "f", [6.0, 0.0])])
    pair = classes.closest_class_pair(classes.class_centroids(s, "z", 2), 2).collect()
    assert [tuple(r) for r in pair] == [("a", "b", 3.0)]
    one = _scores(spark, [(0, "a", "f", [0.0, 0.0]), (1, "a", "f", [1.0, 0.0])])
    assert classes.closest_class_pair(classes.class_centroids(one, "z", 2), 2).collect() == []


PCA_ROWS = [(13, 20, 30), (7, 20, 30), (10, 22, 30), (10, 18, 30), (10, 20, 31), (10, 20, 29)]


def _pca_input(spark):
    rows = [(i, "x", [float(v) for v in r]) for i, r in enumerate(PCA_ROWS)]
    return spark.createDataFrame(rows, "sample_id bigint, label string, pixels array<double>")


def test_pca_small(spark):
    df = _pca_input(spark)
    basis = pca.fit_basis(df, 3, d=3)
    assert basis.mean.tolist() == pytest.approx([10, 20, 30])
    assert basis.eigenvalues.tolist() == pytest.approx([3.6, 1.6, 0.4])
    assert np.allclose(np.abs(basis.components), np.eye(3))
    assert (basis.components.max(axis=1) > 0).all()
    two = pca.fit_basis(df, 2, d=3)
    z = {r["sample_id"]: r["z"] for r in pca.pca_project(df, two).collect()}
    assert z[0] == pytest.approx([3.0, 0.0])
    scores = pca.pca_project(df, two, keep=["sample_id"])
    plain = {r["sample_id"]: r["recovered"] for r in pca.pca_reconstruct(scores, two).collect()}
    with_mean = {r["sample_id"]: r["recovered"] for r in pca.pca_reconstruct(scores, two, add_mean=True).collect()}
    assert plain[0] == pytest.approx([3.0, 0.0, 0.0], abs=1e-12)
    assert with_mean[0] == pytest.approx([13.0, 20.0, 30.0])
    trimmed = basis.drop_leading(1)
    z3 = {r["sample_id"]: r["z"] for r in pca.pca_project(df, trimmed).collect()}
    assert z3[2] == pytest.approx([2.0, 0.0], abs=1e-12)


def test_pca_rejects_bad_k_and_drop(spark):
    df = _pca_input(spark)
    with pytest.raises(ValueError):
        pca.fit_basis(df, 6, d=3)
    basis = pca.pca_fit(df, 2, d=3)
    with pytest.raises(ValueError):
        pca.drop_leading_components(basis, 2)


def test_label_runs_along_explicit_order_and_by_name(spark):
    files = ["ad_1", "ad_2", "be_1", "ad_3", "ca_1"]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(files)], "pos int, file string")
    labelled = df.select("pos", names.prefix_label("file").alias("label"))
    runs = {r["pos"]: r["run_id"] for r in with_run_ids(labelled, ["pos"], ["label"], partitions=3).collect()}
    assert [runs[i] for i in range(5)] == [0, 0, 1, 2, 3]
    by_name = {r["label"]: r["label_id"] for r in catalog.label_ids_by_name(df).collect()}
    assert [by_name[f[:3]] for f in sorted(files)] == [0, 0, 0, 1, 2]


@pytest.mark.parametrize(
    "file, converts, new_name, kept",
    [
        ("a.HEIC", True, "a.jpg", False),
        ("b.heic", False, "b.heic", True),
        ("c.HEIC.png", True, "c.jpg.png", True),
        ("dHEIC", False, "dHEIC", False),
        ("e+f (1).jpeg", False, "e+f (1).jpeg", True),
    ],
)
def test_file_name_rules(spark, file, converts, new_name, kept):
    df = spark.createDataFrame([(file,)], "file string")
    row = df.select(
        names.contains_marker("file").alias("c"),
        names.transcoded_name("file").alias("n"),
        (~names.ends_with_suffix("file")).alias("k"),
        names.thumbnail_name(F.lit("a.jpg"), F.lit(17)).alias("t"),
    ).first()
    assert (row["c"], row["n"], row["k"], row["t"]) == (converts, new_name, kept, "a.jpg-17.jpg")


def test_pixel_rules():
    bgr = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]], dtype=np.uint8)
    assert images.gray_array(bgr).tolist() == [[29, 150, 76, 255]]
    g = np.array([[40 * r + 10 * c for c in range(4)] for r in range(4)], dtype=np.int32)
    assert images.resize_array(g, 2, 2).tolist() == [[25, 45], [105, 125]]
    img = g.astype(np.uint8)[:, :, None]
    assert images.crop_array(img, 1, 2, 2, 2)[:, :, 0].tolist() == [[90, 100], [130, 140]]
    assert images.resize_array(g, 4, 4).tolist() == g.tolist()
    assert images.crop_array(img, 3, 0, 5, 2).shape == (2, 1, 1)


def test_hot_label_is_joined_by_many_tasks_when_classes_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(classes, "BROADCAST_BYTES", 0)
    rows = spark.range(3000).selectExpr("id AS sample_id", "IF(id % 3 = 0, concat('p', id % 7), 'hot') AS label", "array(double(id % 10), 0D) AS z")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        centroids = classes.class_centroids(rows, "z", 2)
        joined = classes.distance_to_centroid(rows, centroids, "z", 2)
        tasks = joined.where("label = 'hot'").select(F.spark_partition_id()).distinct().count()
        radius = {r["label"]: r["radius"] for r in classes.class_radius(rows, "z", 2).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks > 4
    values = {}
    for i in range(3000):
        values.setdefault(f"p{i % 7}" if i % 3 == 0 else "hot", []).append(i % 10)
    assert radius == {k: pytest.approx(max(abs(x - np.mean(v)) for x in v)) for k, v in values.items()}


def test_nearest_class_ties_go_to_the_smaller_label(spark):
    people = spark.createDataFrame([("b", [2.0, 0.0]), ("a", [0.0, 0.0]), ("c", [9.0, 0.0])], "label string, centroid array<double>")
    faces = _scores(spark, [(0, "x", "f", [1.0, 0.0]), (1, "a", "f", [8.0, 0.0]), (2, "b", "f", [2.0, 1.0])])
    got = {tuple(r) for r in classes.nearest_class(faces, people, 2).collect()}
    assert got == {(0, "a", 1.0), (1, "c", 1.0), (2, "b", 1.0)}
