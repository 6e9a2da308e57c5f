"""Jobs that learn people's faces and put names to other faces."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visage.operators import classes as cls
from visage.operators import discriminant, pca
from visage.operators.validate import DIM, valid_samples, validate_samples
from visage.plans.split import mark_samples
from visage.session import job_dir
from visage.sources.store import write_table
from visage.sources.tables import read_face_samples

COMPONENTS = 63


def fit_classifier(train: DataFrame, model_dir: str) -> None:
    """Learn people's faces from ``train`` (``sample_id, label, pixels``) and write the model.

    ``directions`` holds the mean face and what faces are projected on, ``people`` each person's
    mean there, and ``sharpness`` how fast probability falls with distance.
    """
    spark = train.sparkSession
    basis = pca.fit_basis(train, COMPONENTS)
    scores = write_table(pca.pca_project(train, basis, keep=["sample_id", "label"]), job_dir(spark, "training_scores"))
    means = write_table(cls.class_centroids(scores, vector="z", d=COMPONENTS), job_dir(spark, "training_means"))
    turn = discriminant.discriminant_directions(basis, means)
    directions = pca.PcaBasis(basis.mean, basis.numbers, np.ones(COMPONENTS), turn.T @ basis.components)
    write_table(directions.to_frame(spark), f"{model_dir}/directions")
    people = write_table(discriminant.turned(means, turn, "centroid", "n"), f"{model_dir}/people")
    sharpness = discriminant.fit_sharpness(discriminant.turned(scores, turn, "z", "sample_id"), people)
    write_table(spark.createDataFrame([(sharpness,)], "sharpness double"), f"{model_dir}/sharpness")


def name_faces(faces: DataFrame, model_dir: str) -> DataFrame:
    """``faces`` without their ``pixels``, with ``predicted_label`` and ``probability`` from a stored model."""
    read = faces.sparkSession.read
    scores = pca.pca_project(faces, read.parquet(f"{model_dir}/directions"))
    sharpness = read.parquet(f"{model_dir}/sharpness").first()["sharpness"]
    return discriminant.named_with_probability(scores, read.parquet(f"{model_dir}/people"), sharpness)


def train_face_classifier(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Learn people's faces from the training faces and name the held-out ones.

    The model is written to ``model`` under ``out`` and read back for naming. The share named
    correctly is written to ``accuracy`` per person and overall (label null), invalid vectors to
    ``quarantine``. Fewer than 64 training faces raise an error.
    """
    out = out or job_dir(spark, "train_face_classifier")
    marked = mark_samples(read_face_samples(spark, tables_dir), out)
    write_table(validate_samples(marked, DIM), f"{out}/quarantine")
    valid = valid_samples(marked, DIM)
    fit_classifier(valid.where("split = 'train'").select("sample_id", "label", "pixels"), f"{out}/model")
    named = name_faces(valid.where("split = 'test'").select("sample_id", "label", "pixels"), f"{out}/model")
    result = write_table(named.select("sample_id", "label", "predicted_label", "probability"), f"{out}/predictions")
    right = F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("share_right")
    write_table(result.rollup("label").agg(F.count(F.lit(1)).alias("n"), right), f"{out}/accuracy")
    return result
