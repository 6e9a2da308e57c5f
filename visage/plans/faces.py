"""Named queries and jobs over the ``face_samples`` table.

Each function takes a session and the folder that holds the tables, and returns a
DataFrame. Operators that need valid vectors receive only the valid rows; the jobs
quarantine the others into a table of their own.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visage.functions.names import nfc
from visage.functions.vectors import reshape_vector as reshape_expr
from visage.operators import classes as cls
from visage.operators import pca
from visage.operators.groups import connected_components
from visage.operators.pairs import links_within, nearest_neighbours
from visage.operators.selection import named_right
from visage.operators.validate import DIM, valid_samples, validate_samples
from visage.plans.split import mark_samples
from visage.session import job_dir
from visage.sources.store import write_table
from visage.sources.tables import read_face_samples

# Components kept for distances: 63 fitted, the 3 leading ones (mostly lighting) dropped.
DISTANCE_K = 63
DISTANCE_DROP = 3
# Components of the gallery and of the reconstruction report.
GALLERY_K = 60
# Slack when a face's distance is compared with a person's radius.
KNOWN_SLACK = 0.001
# Faces this close, about one gray level per value, are copies of one picture.
COPY_DISTANCE = 30.0
# Faces returned by the search for similar ones.
SIMILAR = 5
# The class whose rows the single-class queries select.
FOCUS_LABEL = "Maelis Okonkwo-Varga"


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_samples(read_face_samples(spark, tables_dir))


def _nfc_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = read_face_samples(spark, tables_dir)
    return samples.withColumn("label", nfc("label"))


# -- single operators -------------------------------------------------------------


def validate_samples_query(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine table: invalid sample rows with the first reason that applies."""
    out = out or job_dir(spark, "validate_samples")
    return write_table(validate_samples(read_face_samples(spark, tables_dir), DIM), f"{out}/quarantine")


def filter_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = read_face_samples(spark, tables_dir)
    return cls.filter_label(samples, FOCUS_LABEL).select("sample_id", "label", "file")


def distinct_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cls.distinct_labels(read_face_samples(spark, tables_dir))


def mean_vector_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca.mean_vector(_valid(spark, tables_dir))


def class_centroids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cls.class_centroids(_valid(spark, tables_dir))


def class_radius_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cls.class_radius(_valid(spark, tables_dir))


def distance_to_centroid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _valid(spark, tables_dir)
    return cls.distance_to_centroid(samples, cls.class_centroids(samples))


def centroid_distances_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cls.centroid_distances(cls.class_centroids(_valid(spark, tables_dir)), d=DIM)


def closest_class_pair_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cls.closest_class_pair(cls.class_centroids(_valid(spark, tables_dir)), d=DIM)


def closest_sample_pair_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _valid(spark, tables_dir)
    pair = cls.closest_class_pair(cls.class_centroids(samples), d=DIM).collect()
    if not pair:
        return spark.createDataFrame([], "sample_a bigint, sample_b bigint, file_a string, file_b string, distance double")
    return cls.closest_sample_pair(samples, pair[0]["label_a"], pair[0]["label_b"], d=DIM)


def cross_class_distances_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _valid(spark, tables_dir)
    other = (
        samples.where(F.col("label") != F.lit(FOCUS_LABEL)).agg(F.min("label").alias("label")).first()
    )
    if other is None or other["label"] is None:
        return spark.createDataFrame([], "sample_a bigint, sample_b bigint, distance double")
    return cls.cross_class_distances(samples, FOCUS_LABEL, other["label"], d=DIM)


def reshape_vector_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = read_face_samples(spark, tables_dir)
    return samples.select("sample_id", reshape_expr("pixels", 30, 30).alias("rows"))


def pca_fit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca.pca_fit(_valid(spark, tables_dir), k=DISTANCE_K)


def drop_leading_components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    basis = pca.pca_fit(_valid(spark, tables_dir), k=DISTANCE_K)
    return pca.drop_leading_components(basis, DISTANCE_DROP)


def pca_project_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _valid(spark, tables_dir)
    basis = pca.fit_basis(samples, DISTANCE_K).drop_leading(DISTANCE_DROP)
    return pca.pca_project(samples, basis, keep=["sample_id", "label"])


def pca_reconstruct_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _valid(spark, tables_dir)
    basis = pca.fit_basis(samples, GALLERY_K)
    scores = pca.pca_project(samples, basis, keep=["sample_id"])
    return pca.pca_reconstruct(scores, basis, add_mean=False)


# -- jobs -------------------------------------------------------------------------


def _fit_and_quarantine(spark: SparkSession, tables_dir: str, k: int, out: str):
    """Fit ``k`` components on the valid faces; the same pass writes the invalid rows to
    the job's quarantine table. Returns the basis and the valid rows (labels in NFC)."""
    samples = read_face_samples(spark, tables_dir)
    basis = pca.fit_basis(samples, k, quarantine=f"{out}/quarantine")
    return basis, valid_samples(samples.withColumn("label", nfc("label")), DIM)


def _trimmed_scores(spark: SparkSession, valid: DataFrame, out: str, basis: pca.PcaBasis | None = None) -> DataFrame:
    """Fit k = 63 (unless given), store the basis, drop the 3 leading components and
    store the scores."""
    if basis is None:
        basis = pca.fit_basis(valid, DISTANCE_K)
    write_table(basis.to_frame(spark), f"{out}/basis")
    trimmed = basis.drop_leading(DISTANCE_DROP)
    scores = pca.pca_project(valid, trimmed, keep=["sample_id", "label", "file"])
    return write_table(scores, f"{out}/scores")


def compare_closest_faces(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The two people whose mean faces are closest in trimmed PCA space, then their two
    closest faces (searched only between those two people)."""
    out = out or job_dir(spark, "compare_closest_faces")
    basis, valid = _fit_and_quarantine(spark, tables_dir, DISTANCE_K, out)
    scores = _trimmed_scores(spark, valid, out, basis)
    return write_table(closest_faces(scores, DISTANCE_K - DISTANCE_DROP), f"{out}/result")


def closest_faces(scores: DataFrame, d: int) -> DataFrame:
    """The closest class pair by centroid, then the closest sample pair between them."""
    spark = scores.sparkSession
    centroids = cls.class_centroids(scores, vector="z", d=d)
    pair = cls.closest_class_pair(centroids, d=d).collect()
    schema = (
        "label_a string, label_b string, class_distance double, sample_a bigint, sample_b bigint, "
        "file_a string, file_b string, sample_distance double"
    )
    if not pair:
        return spark.createDataFrame([], schema)
    la, lb, dist = pair[0]["label_a"], pair[0]["label_b"], pair[0]["distance"]
    best = cls.closest_sample_pair(scores, la, lb, d=d, vector="z")
    return best.select(
        F.lit(la).alias("label_a"), F.lit(lb).alias("label_b"), F.lit(dist).alias("class_distance"),
        "sample_a", "sample_b", "file_a", "file_b", F.col("distance").alias("sample_distance"),
    )


def class_summary_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per person: face count, centroid and radius in trimmed PCA space."""
    out = out or job_dir(spark, "class_summary_job")
    basis, valid = _fit_and_quarantine(spark, tables_dir, DISTANCE_K, out)
    scores = _trimmed_scores(spark, valid, out, basis)
    d = DISTANCE_K - DISTANCE_DROP
    centroids = write_table(cls.class_centroids(scores, vector="z", d=d), f"{out}/centroids")
    radius = cls.class_radius(scores, vector="z", d=d, classes=centroids)
    summary = centroids.join(radius, "label").select("label", "n", "centroid", "radius")
    return write_table(summary, f"{out}/classes")


def nearest_cross_class_samples(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The globally closest two faces filed under different people, in trimmed PCA space;
    a check for mislabelled or repeated faces."""
    out = out or job_dir(spark, "nearest_cross_class_samples")
    valid = valid_samples(_nfc_samples(spark, tables_dir), DIM)
    scores = _trimmed_scores(spark, valid, out)
    return cls.nearest_cross_class_samples(scores, d=DISTANCE_K - DISTANCE_DROP)


def recognize_held_out_faces(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Name the person on each held-out face by the nearest mean of the training faces.

    Components, means and radii come from training faces alone. ``known`` tells whether the
    face lies within the radius of the person it is taken for. The share named correctly is
    written per person and overall (label null), beside the predictions.
    """
    out = out or job_dir(spark, "recognize_held_out_faces")
    marked = mark_samples(read_face_samples(spark, tables_dir), out)
    write_table(validate_samples(marked, DIM), f"{out}/quarantine")
    valid = valid_samples(marked, DIM)
    basis = pca.fit_basis(valid.where("split = 'train'"), DISTANCE_K).drop_leading(DISTANCE_DROP)
    scores = write_table(pca.pca_project(valid, basis, keep=["sample_id", "label", "split"]), f"{out}/scores")
    train, test = scores.where("split = 'train'"), scores.where("split = 'test'")
    d = DISTANCE_K - DISTANCE_DROP
    people = write_table(cls.class_centroids(train, vector="z", d=d), f"{out}/people")
    radius = cls.class_radius(train, vector="z", d=d, classes=people).withColumnRenamed("label", "predicted_label")
    named = test.select("sample_id", "label").join(cls.nearest_class(test, people, d), "sample_id").join(radius, "predicted_label")
    known = F.col("distance") <= F.col("radius") + KNOWN_SLACK
    result = write_table(named.select("sample_id", "label", "predicted_label", "distance", known.alias("known")), f"{out}/predictions")
    right = F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("share_right")
    write_table(result.rollup("label").agg(F.count(F.lit(1)).alias("n"), right), f"{out}/accuracy")
    return result


def choose_components(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Which components recognize people best: for each choice of up to three leading ones to drop
    and of the last one to keep, how many held-out faces the nearest mean of the training faces
    names correctly. The best choice is written as ``best`` under ``out``."""
    out = out or job_dir(spark, "choose_components")
    marked = mark_samples(read_face_samples(spark, tables_dir), out)
    write_table(validate_samples(marked, DIM), f"{out}/quarantine")
    valid = valid_samples(marked, DIM)
    train = valid.where("split = 'train'")
    basis = pca.fit_basis(train, DISTANCE_K)
    scores = write_table(pca.pca_project(valid, basis, keep=["sample_id", "label", "split"]), f"{out}/scores")
    people = write_table(cls.class_centroids(scores.where("split = 'train'"), vector="z", d=DISTANCE_K), f"{out}/people")
    found = named_right(scores.where("split = 'test'"), people, DISTANCE_K, DISTANCE_DROP)
    spread = train.select(Summarizer.variance(array_to_vector("pixels")).alias("v")).first()["v"]
    sums = F.array(*[F.lit(float(v)) for v in [0.0, *basis.eigenvalues.cumsum()]])
    share = (F.get(sums, F.col("last")) - F.get(sums, F.col("first") - 1)) / F.lit(float(spread.toArray().sum()))
    result = write_table(found.withColumn("variance_share", share), f"{out}/choices")
    write_table(result.orderBy(F.desc("named_right"), "last", F.desc("first")).limit(1), f"{out}/best")
    return result


def similar_faces(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """For every valid face the five other faces closest to it in trimmed PCA space."""
    out = out or job_dir(spark, "similar_faces")
    samples = read_face_samples(spark, tables_dir)
    basis = pca.fit_basis(samples, DISTANCE_K, quarantine=f"{out}/quarantine")
    scores = _trimmed_scores(spark, valid_samples(samples, DIM), out, basis)
    found = nearest_neighbours(scores, scores, SIMILAR, d=DISTANCE_K - DISTANCE_DROP)
    return found.select(
        F.col("id").alias("sample_id"), "rank",
        F.col("neighbour").alias("neighbour_id"), F.col("label").alias("neighbour_label"), "distance",
    )


def repeated_faces(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Pictures that are stored more than once, also with slight changes.

    Faces at most ``COPY_DISTANCE`` apart are copies, and so are copies of copies. One row per face
    that has one, with its group's size, number of people and whether the split into training and
    test faces separates it. Groups filed under several people are listed in ``mixed_groups``.
    """
    out = out or job_dir(spark, "repeated_faces")
    samples = read_face_samples(spark, tables_dir)
    write_table(validate_samples(samples, DIM), f"{out}/quarantine")
    print_of = F.struct(F.xxhash64("pixels"), F.hash("pixels"))
    valid = valid_samples(samples, DIM).select("sample_id", "label", print_of.alias("print"), "pixels")
    # equal vectors are compared once
    distinct = write_table(valid.groupBy("print").agg(F.min("sample_id").alias("first"), F.any_value("pixels").alias("pixels")), f"{out}/distinct")
    links = links_within(distinct, COPY_DISTANCE, d=DIM, id_col="first")
    found = connected_components(links).withColumnRenamed("node", "first")
    groups = distinct.select("print", "first").join(found, "first", "left").select("print", F.coalesce("component", "first").alias("group_id"))
    marks = mark_samples(samples.select("sample_id", "label"), out).select("sample_id", "split")
    rows = valid.select("sample_id", nfc("label").alias("label"), "print").join(groups, "print").join(marks, "sample_id", "left")
    members = write_table(rows.drop("print"), f"{out}/members")
    leaks = F.coalesce(F.bool_or(F.col("split") == "test") & F.bool_or(F.col("split") == "train"), F.lit(False))
    summary = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("n_labels"), leaks.alias("leaks"))
    copies = write_table(summary.where("n > 1"), f"{out}/groups")
    write_table(copies.where("n_labels > 1"), f"{out}/mixed_groups")
    return write_table(members.select("sample_id", "group_id").join(copies, "group_id").select("sample_id", *copies.columns), f"{out}/copies")


def component_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean face (component 0) and the first 60 components, each as 30 rows of 30 values."""
    basis = pca.pca_fit(_valid(spark, tables_dir), k=GALLERY_K)
    return basis.select("component", "eigenvalue", reshape_expr("vector", 30, 30).alias("rows"))


def pca_gallery_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The mean face and the first 60 components as 30 x 30 gray panels."""
    out = out or job_dir(spark, "pca_gallery_job")
    basis, _ = _fit_and_quarantine(spark, tables_dir, GALLERY_K, out)
    return write_table(pca.component_gallery(basis.to_frame(spark), 30, 30), f"{out}/gallery")


def reconstruction_rmse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well 60 components rebuild the faces, without and with the mean added back."""
    valid = _valid(spark, tables_dir)
    basis = pca.fit_basis(valid, GALLERY_K)
    return pca.reconstruction_rmse(valid, basis)



def pca_fit_randomized_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca.pca_fit_randomized(_valid(spark, tables_dir), k=DISTANCE_K)
