"""Comparisons inside a task: few candidates, the exact answer, and bounded memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from visage.operators import classes as cls


def test_only_a_large_label_is_dealt_to_parts(spark, monkeypatch):
    monkeypatch.setattr(cls, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(cls, "LABEL_ROWS", 10)
    rows = [(i, "many" if i < 95 else f"few {i % 3}", [float(i), 1.0]) for i in range(101)]
    samples = spark.createDataFrame(rows, "sample_id long, label string, pixels array<double>")
    means = {label: np.mean([v[0] for _, other, v in rows if other == label]) for _, label, _ in rows}
    found = cls.distance_to_centroid(samples, cls.class_centroids(samples, d=2), d=2).collect()
    assert len(found) == 101
    for r in found:
        assert abs(r["distance"] - abs(r["sample_id"] - means[r["label"]])) < 1e-9


def test_only_a_large_class_has_its_centroid_formed_apart_from_its_radius(spark, monkeypatch):
    monkeypatch.setattr(cls, "CLASS_BYTES", 16 * 10, raising=False)  # ten vectors of two values
    met, to_centroid = [], cls.distance_to_centroid

    def recorded(samples, classes, *args):
        met.extend(r["label"] for r in classes.collect())
        return to_centroid(samples, classes, *args)

    monkeypatch.setattr(cls, "distance_to_centroid", recorded)
    rows = [(i, "many" if i < 95 else f"few {i % 3}", [i / 7, 0.1]) for i in range(101)] + [(200 + i, "same", [0.1, 0.7]) for i in range(3)]
    found = cls.class_radius(spark.createDataFrame(rows, "sample_id long, label string, pixels array<double>"), d=2).collect()
    assert met == ["many"]
    radius = {r["label"]: r["radius"] for r in found}
    assert len(found) == 5 and radius["same"] == 0
    for label in radius:
        values = np.array([v[0] for _, other, v in rows if other == label])
        assert abs(radius[label] - np.abs(values - values.mean()).max()) < 1e-9
