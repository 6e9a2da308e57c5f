"""Names for the faces on new photos as their boxes arrive, from people already known.

The known people are a finished table that stays the same while the stream runs. Each new face is
projected like theirs and takes the name of the nearest mean face; beyond that person's radius it
is a stranger. Named faces are appended by Spark's Parquet file sink, each box once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visage.operators import images
from visage.operators.discriminant import compare_with_classes
from visage.operators.pca import pca_project
from visage.streaming.ingest import append_stream

NAMED_SCHEMA = "photo_id bigint, x int, y int, w int, h int, predicted_label string, distance double, known boolean"


def start_naming(boxes: DataFrame, photos: DataFrame, basis, people: DataFrame, names_dir: str, checkpoint_dir: str, slack: float = 0.001, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start naming the faces of a stream of boxes, appended to ``names_dir``.

    ``people`` holds ``label, centroid, radius`` in the space of ``basis``. A face is ``known``
    within the radius of the person it is taken for, plus ``slack``.
    """
    keep = ["photo_id", "x", "y", "w", "h"]
    faces = images.extract_samples(photos, boxes)
    scores = pca_project(faces, basis, vector="features", keep=keep)
    named = compare_with_classes(scores, people, [1.0]).withColumn("distance", F.sqrt("nearest"))
    limits = people.select(F.col("label").alias("predicted_label"), "radius")
    known = F.col("distance") <= F.col("radius") + F.lit(slack)
    rows = named.join(limits, "predicted_label").select(*keep, "predicted_label", "distance", known.alias("known"))
    return append_stream(rows, names_dir, checkpoint_dir, available_now, query_name)


def named_faces(spark: SparkSession, names_dir: str) -> DataFrame:
    """Every face named so far."""
    return spark.read.schema(NAMED_SCHEMA).parquet(names_dir)
