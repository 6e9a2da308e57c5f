"""Per-class summaries and the class-level comparisons built on them.

Class statistics are grouped aggregations with map-side partial aggregation: each task
folds its rows into one running sum per class before the shuffle, so a class that holds
a third of all rows costs one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visage.functions.vectors import l2_distance, require_valid_vector
from visage.operators.arrow import list_to_matrix
from visage.operators.ordering import with_row_index
from visage.operators.pairs import all_pair_distances, nearest_neighbours, nearest_pair
from visage.session import bound_arrow_batches, job_dir, keep_sums_in_memory
from visage.sources.store import write_table

# Class tables smaller than this are broadcast to the sample-side join.
BROADCAST_BYTES = 64 * 1024 * 1024
# Rows of one label that a task joins when the class table is larger than that.
LABEL_ROWS = 20_000
LABEL_SHARES = 32
# Vectors of one class that a task takes whole, and those of all classes that it sorts.
CLASS_BYTES = 16 * 1024 * 1024
TASK_BYTES = 64 * 1024 * 1024


def distinct_labels(samples: DataFrame, label: str = "label") -> DataFrame:
    """``(rank, label)``: the distinct labels in code-point order, ``rank`` 0-based."""
    labels = samples.select(label).distinct()
    return with_row_index(labels, [label], out="rank").select("rank", label)


def filter_label(samples: DataFrame, value: str, label: str = "label") -> DataFrame:
    """The rows of one class, compared as exact strings."""
    return samples.where(F.col(label) == F.lit(value))


def gather_rows(samples: DataFrame, ids: DataFrame, key: str = "sample_id") -> DataFrame:
    """The sample rows whose key is in ``ids``, each once however often it is listed."""
    return samples.join(ids.select(key), on=key, how="left_semi")


def class_centroids(samples: DataFrame, vector: str = "pixels", d: int = 900, label: str = "label", key: str = "sample_id") -> DataFrame:
    """``(label, n, centroid)``: row count and element-wise mean vector per class."""
    keep_sums_in_memory(samples.sparkSession)
    checked = samples.select(label, require_valid_vector(vector, d, key).alias("_v"))
    stats = Summarizer.metrics("mean", "count").summary(array_to_vector("_v")).alias("s")
    return checked.groupBy(label).agg(stats).select(
        label, F.col("s.count").alias("n"), vector_to_array(F.col("s.mean")).alias("centroid")
    )


def _with_centroids(rows: DataFrame, classes: DataFrame, d: int, label: str, key: str) -> DataFrame:
    """``rows`` with the ``centroid`` of their class. If the class table is too large to broadcast,
    both sides are shuffled by label. A label with more than ``LABEL_ROWS`` rows, or more than
    one of ``LABEL_SHARES`` equal shares of all rows, is then dealt to several parts, and only such a label's centroid is copied, once to each of its parts."""
    if classes.count() * (d * 8 + 64) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(classes), label)
    room = max(1, min(LABEL_ROWS, rows.count() // LABEL_SHARES))
    counts = rows.groupBy(label).agg(F.ceil(F.count(F.lit(1)) / room).cast("int").alias("_parts"))
    large = F.broadcast(write_table(counts.where("_parts > 1"), job_dir(rows.sparkSession, "large_classes")))
    parts = F.coalesce("_parts", F.lit(1))
    copies = classes.join(large, label, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = rows.join(large, label, "left").withColumn("_part", F.pmod(F.xxhash64(key), parts).cast("int"))
    return dealt.drop("_parts").join(copies.drop("_parts"), [label, "_part"]).drop("_part")


def distance_to_centroid(samples: DataFrame, classes: DataFrame, vector: str = "pixels", d: int = 900, label: str = "label", key: str = "sample_id") -> DataFrame:
    """``(sample_id, label, distance)``: Euclidean distance from each row to its class centroid."""
    classes = write_table(classes.select(label, "centroid"), job_dir(samples.sparkSession, "class_centroids"))
    rows = samples.select(key, label, require_valid_vector(vector, d, key).alias("_v"))
    joined = _with_centroids(rows, classes, d, label, key)
    return joined.select(key, label, l2_distance("_v", "centroid").alias("distance"))


def _radius_of_class(d: int, label: str):
    """Arrow task: all rows of one class give its label and radius."""

    def run(rows: pa.Table) -> pa.Table:
        vectors = list_to_matrix(rows["_v"], d)
        vectors = vectors - vectors[0]  # so that equal rows are exactly 0 apart
        vectors -= vectors.mean(axis=0)
        radius = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())
        return pa.table({label: rows[label].slice(0, 1), "radius": [float(radius)]})

    return run


def class_radius(samples: DataFrame, vector: str = "pixels", d: int = 900, label: str = "label", key: str = "sample_id", classes: DataFrame | None = None) -> DataFrame:
    """``(label, radius)``: the largest distance from a class's rows to its centroid.

    ``classes`` may give the centroids. Without them, a class of up to ``CLASS_BYTES`` of vectors
    goes to one task, which finds its centroid and radius, so its rows are shuffled once. The
    rows of larger classes, which are few, stay where they are and meet their centroids there.
    """
    if classes is not None:
        dist = distance_to_centroid(samples, classes, vector, d, label, key)
        return dist.groupBy(label).agg(F.max("distance").alias("radius"))
    spark, rows = samples.sparkSession, samples.where(F.col(label).isNotNull())
    sizes = write_table(rows.groupBy(label).agg((F.count(F.lit(1)) * (8 * d)).alias("bytes")), job_dir(spark, "class_sizes"))
    large = F.broadcast(sizes.where(F.col("bytes") > CLASS_BYTES).select(label))
    spread = rows.join(large, label, "left_semi")
    of_large = class_radius(spread, vector, d, label, key, class_centroids(spread, vector, d, label, key))
    # enough tasks that each one sorts its rows in memory
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / TASK_BYTES))
    whole = rows.join(large, label, "left_anti").select(label, require_valid_vector(vector, d, key).alias("_v")).repartition(tasks, label)
    bound_arrow_batches(spark)
    schema = T.StructType([samples.schema[label], T.StructField("radius", T.DoubleType())])
    return of_large.unionByName(whole.groupBy(label).applyInArrow(_radius_of_class(d, label), schema))


def nearest_class(samples: DataFrame, classes: DataFrame, d: int, vector: str = "z", label: str = "label", key: str = "sample_id") -> DataFrame:
    """``(sample_id, predicted_label, distance)``: the class whose centroid is closest to each
    row, ties to the smaller label."""
    ranked = with_row_index(classes.select(label, F.col("centroid").alias(vector)), [label], out=key)
    found = nearest_neighbours(samples, ranked, 1, d=d, id_col=key, label_col=label, vec_col=vector, same_ids=False)
    return found.select(F.col("id").alias(key), F.col("label").alias("predicted_label"), "distance")


def centroid_distances(classes: DataFrame, d: int, label: str = "label", centroid: str = "centroid") -> DataFrame:
    """``(label_a, label_b, distance)`` for every pair of classes with ``label_a < label_b``."""
    pairs = all_pair_distances(classes, d=d, id_col=None, label_col=label, vec_col=centroid)
    return pairs.select("label_a", "label_b", "distance")


def closest_class_pair(classes: DataFrame, d: int, label: str = "label", centroid: str = "centroid") -> DataFrame:
    """One row ``(label_a, label_b, distance)``: the closest centroids, ties to the smaller
    labels; no row with fewer than two classes."""
    best = nearest_pair(classes, d=d, id_col=None, label_col=label, vec_col=centroid)
    return best.select("label_a", "label_b", "distance")


def closest_sample_pair(samples: DataFrame, label_a: str, label_b: str, d: int, vector: str = "pixels", label: str = "label", key: str = "sample_id", file: str = "file") -> DataFrame:
    """One row ``(sample_a, sample_b, file_a, file_b, distance)``: the closest samples with
    ``sample_a`` in ``label_a`` and ``sample_b`` in ``label_b``, ties to the smaller ids.
    """
    rows = samples.select(key, label, file, require_valid_vector(vector, d, key).alias("_v"))
    side_a = rows.where(F.col(label) == F.lit(label_a))
    side_b = rows.where(F.col(label) == F.lit(label_b))
    best = nearest_pair(side_a, side_b, d=d, id_col=key, label_col=label, vec_col="_v")
    files_a = side_a.select(F.col(key).alias("id_a"), F.col(file).alias("file_a"))
    files_b = side_b.select(F.col(key).alias("id_b"), F.col(file).alias("file_b"))
    return (
        best.join(files_a, "id_a").join(files_b, "id_b")
        .select(F.col("id_a").alias("sample_a"), F.col("id_b").alias("sample_b"), "file_a", "file_b", "distance")
    )


def cross_class_distances(samples: DataFrame, label_a: str, label_b: str, d: int, vector: str = "pixels", label: str = "label", key: str = "sample_id") -> DataFrame:
    """``(sample_a, sample_b, distance)`` for every sample of ``label_a`` against every
    sample of ``label_b``."""
    rows = samples.select(key, label, require_valid_vector(vector, d, key).alias("_v"))
    side_a = rows.where(F.col(label) == F.lit(label_a))
    side_b = rows.where(F.col(label) == F.lit(label_b))
    pairs = all_pair_distances(side_a, side_b, d=d, id_col=key, label_col=label, vec_col="_v")
    return pairs.select(F.col("id_a").alias("sample_a"), F.col("id_b").alias("sample_b"), "distance")


def nearest_cross_class_samples(scores: DataFrame, d: int, vector: str = "z", label: str = "label", key: str = "sample_id", file: str = "file") -> DataFrame:
    """One row: the closest two rows filed under different labels, ``a`` holding the
    smaller label; ties to the smaller ``(label_a, label_b, sample_a, sample_b)``."""
    rows = scores.select(key, label, file, vector)
    best = nearest_pair(rows, d=d, id_col=key, label_col=label, vec_col=vector)
    files = rows.select(F.col(key).alias("_id"), F.col(file).alias("_file"))
    fa = files.withColumnRenamed("_id", "id_a").withColumnRenamed("_file", "file_a")
    fb = files.withColumnRenamed("_id", "id_b").withColumnRenamed("_file", "file_b")
    return best.join(fa, "id_a").join(fb, "id_b").select(
        "label_a", "label_b",
        F.col("id_a").alias("sample_a"), F.col("id_b").alias("sample_b"),
        "file_a", "file_b", "distance",
    )
