"""Streaming jobs: results equal the batch answer, also after a stop and restart."""

import os
import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import same_rows
from visage import schemas
from visage.functions.names import nfc
from visage.operators import classes, images
from visage.operators.arrow import matrix_to_list
from visage.operators.pca import PcaBasis
from visage.operators.validate import valid_samples, validate_samples
from visage.plans.faces import class_summary_job
from visage.sources.tables import read_face_samples, read_photo_boxes, read_photo_images
from visage.streaming import class_means as class_means_module
from visage.streaming.class_means import class_means, quarantined, start_class_means
from visage.streaming.ingest import ingested_samples, start_ingest
from visage.streaming.naming import named_faces, start_naming


def _stage(df, time_col, path, slices=6):
    df.repartitionByRange(slices, time_col).sortWithinPartitions(time_col).write.parquet(path)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    for i, name in enumerate(parts):
        os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return len(parts)


def test_class_means_survive_a_restart(spark, test_data_dir):
    tables = f"{test_data_dir}/odd"
    work = tempfile.mkdtemp(prefix="visage-stream-")
    samples = read_face_samples(spark, tables)
    _stage(samples, "ingested_at", f"{work}/in")
    stream = spark.readStream.schema(schemas.FACE_SAMPLES).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    first = start_class_means(stream, f"{work}/classes", f"{work}/ckpt", available_now=False)
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        first.awaitTermination(0.5)
    first.stop()
    again = spark.readStream.schema(schemas.FACE_SAMPLES).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    start_class_means(again, f"{work}/classes", f"{work}/ckpt").awaitTermination()
    got = [tuple(r) for r in class_means(spark, f"{work}/classes").collect()]
    expected = classes.class_centroids(valid_samples(samples.withColumn("label", nfc("label")))).collect()
    ok, message = same_rows(got, [tuple(r) for r in expected])
    assert ok, message


def test_stream_ingest_equals_batch_ingest(spark, test_data_dir):
    tables = f"{test_data_dir}/odd"
    work = tempfile.mkdtemp(prefix="visage-stream-")
    boxes = read_photo_boxes(spark, tables)
    _stage(boxes, "detected_at", f"{work}/in")
    photos = read_photo_images(spark, tables)
    stream = spark.readStream.schema(schemas.PHOTO_BOXES).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    start_ingest(stream, photos, f"{work}/samples", f"{work}/ckpt").awaitTermination()
    got = ingested_samples(spark, f"{work}/samples")
    expected = images.extract_samples(photos, boxes)
    cols = expected.columns
    ok, message = same_rows([tuple(r) for r in got.select(cols).collect()], [tuple(r) for r in expected.collect()])
    assert ok, message
    assert got.groupBy("photo_id", "x", "y", "w", "h").count().where(F.col("count") > 1).count() == 0


def test_sums_passed_on_early_equal_the_batch_answer(spark, test_data_dir, monkeypatch):
    monkeypatch.setattr(class_means_module, "PEOPLE_HELD", 2)
    tables = f"{test_data_dir}/odd"
    work = tempfile.mkdtemp(prefix="visage-stream-")
    samples = read_face_samples(spark, tables)
    _stage(samples, "ingested_at", f"{work}/in", slices=7)
    stream = spark.readStream.schema(schemas.FACE_SAMPLES).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    first = start_class_means(stream, f"{work}/classes", f"{work}/ckpt", available_now=False)
    while first.lastProgress is None or first.lastProgress["batchId"] < 2:
        first.awaitTermination(0.5)
    first.stop()
    again = spark.readStream.schema(schemas.FACE_SAMPLES).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    start_class_means(again, f"{work}/classes", f"{work}/ckpt").awaitTermination()
    got = [tuple(r) for r in class_means(spark, f"{work}/classes").collect()]
    expected = classes.class_centroids(valid_samples(samples.withColumn("label", nfc("label")))).collect()
    ok, message = same_rows(got, [tuple(r) for r in expected])
    assert ok, message
    invalid = {tuple(r) for r in quarantined(spark, f"{work}/classes").collect()}
    assert invalid == {tuple(r) for r in validate_samples(samples).collect()}


def test_ingest_and_names_survive_a_restart(spark, test_data_dir):
    tables = f"{test_data_dir}/sf0.01"
    work = tempfile.mkdtemp(prefix="visage-stream-")
    boxes, photos = read_photo_boxes(spark, tables), read_photo_images(spark, tables)
    _stage(boxes.unionByName(boxes), "detected_at", f"{work}/in")  # every box comes again
    people = class_summary_job(spark, tables, f"{work}/known")
    basis = PcaBasis.from_frame(spark.read.parquet(f"{work}/known/basis")).drop_leading(3)

    def run(available_now):
        arriving = spark.readStream.schema(schemas.PHOTO_BOXES).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        return start_naming(arriving, photos, basis, people, f"{work}/named", f"{work}/ckpt", available_now=available_now)

    first = run(False)
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        first.awaitTermination(0.5)
    first.stop()
    run(True).awaitTermination()
    got = {tuple(r[c] for c in ("photo_id", "x", "y", "w", "h")): r for r in named_faces(spark, f"{work}/named").collect()}
    samples = images.extract_samples(photos, boxes).collect()
    assert len(got) == named_faces(spark, f"{work}/named").count() == len(samples) > 0
    known = people.orderBy("label").collect()
    means = np.array([p["centroid"] for p in known])
    for s in samples:
        far = np.linalg.norm(means - basis.components @ (np.array(s["features"]) - basis.mean), axis=1)
        row, best = got[tuple(s[c] for c in ("photo_id", "x", "y", "w", "h"))], int(far.argmin())
        assert row["predicted_label"] == known[best]["label"]
        assert abs(row["distance"] - far[best]) <= 1e-6 * far[best]
        assert row["known"] == (far[best] <= known[best]["radius"] + 0.001)


def test_class_sums_are_folded_a_few_rows_at_a_time():
    vectors = np.arange(4000.0 * 900).reshape(4000, 900)
    batch = pa.record_batch([pa.array(range(4000)), pa.array(["Ana"] * 4000), matrix_to_list(vectors)], ["sample_id", "label", "pixels"])
    tracemalloc.start()
    folded = list(class_means_module._fold(900)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [b["n"].to_pylist() for b in folded] == [[4000]]
    assert folded[0]["total"].to_pylist()[0] == vectors.sum(axis=0).tolist()
    assert peak < vectors.nbytes / 2
