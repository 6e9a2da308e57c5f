"""Named queries and the loading job over a flat training folder (``flat_files``), where
the first three characters of a file name are its label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visage.functions.names import prefix_label
from visage.operators import catalog, images
from visage.session import job_dir
from visage.sources.store import write_table
from visage.sources.tables import read_flat_files

PREFIX = 3
# Label dictionaries up to this many entries are broadcast to the image rows.
BROADCAST_LABELS = 1_000_000


def scan_flat_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.scan_flat_files(read_flat_files(spark, tables_dir), PREFIX)


def prefix_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flat_files(spark, tables_dir).select("file_id", prefix_label("file", PREFIX).alias("label"))


def dataset_shape_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.dataset_shape(read_flat_files(spark, tables_dir))


def flatten_pixels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.flatten_pixels(read_flat_files(spark, tables_dir))


def resize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.resize(read_flat_files(spark, tables_dir))


def label_dictionary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.label_dictionary(read_flat_files(spark, tables_dir), PREFIX)


def label_run_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.label_run_ids(read_flat_files(spark, tables_dir), ("modified", "file_id"), PREFIX)


def flat_folder_training_set(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Gray images with prefix labels and run-based label ids in file-name order, plus a
    report of files without an image, the label dictionary and the count per image size."""
    out = out or job_dir(spark, "flat_folder_training_set")
    files = read_flat_files(spark, tables_dir)
    write_table(files.where(F.col("image").isNull()).select("file_id", "file"), f"{out}/no_image")
    with_image = files.where(F.col("image").isNotNull())
    write_table(images.dataset_shape(with_image), f"{out}/shapes")
    dictionary = write_table(catalog.label_ids_by_name(with_image, PREFIX), f"{out}/dictionary")
    n_labels = dictionary.count()
    side = F.broadcast(dictionary) if n_labels <= BROADCAST_LABELS else dictionary
    labelled = with_image.select("file_id", "file", prefix_label("file", PREFIX).alias("label"), "image")
    gray = images.to_gray(labelled, key="file_id", keep=["file", "label"])
    rows = gray.join(side, "label").select("file_id", "file", "label", "label_id", "height", "width", "pixels")
    return write_table(rows, f"{out}/images")
