"""File listings: labels from folder or file names, name filters, and numbering of files.

A photo tree is ``<root>/<label>/<file>``; a flat training folder takes the label from the
first characters of each file name. Numberings along a global or per-label order use the
range-partitioned helpers in :mod:`visage.operators.ordering`, so neither a hot label nor
the whole listing is ever placed in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.functions.names import contains_marker, ends_with_suffix, prefix_label
from visage.operators.ordering import with_group_row_number, with_row_index, with_run_ids


def label_from_path(path: str = "path"):
    """The second-to-last ``/``-separated segment of a path: the folder a file sits in."""
    return F.element_at(F.split(F.col(path), "/"), -2)


def file_from_path(path: str = "path"):
    return F.element_at(F.split(F.col(path), "/"), -1)


def scan_labeled_files(listing: DataFrame, key: str = "photo_id") -> DataFrame:
    """``(key, path, label, file)``: label and file name taken from each path, as stored."""
    return listing.select(key, "path", label_from_path().alias("label"), file_from_path().alias("file"))


def scan_flat_files(listing: DataFrame, n: int = 3, key: str = "file_id") -> DataFrame:
    """``(key, file, label)``: every file of a flat folder with its name-prefix label."""
    return listing.select(key, "file", prefix_label("file", n).alias("label"))


def filter_needs_transcode(files: DataFrame, marker: str = ".HEIC", ignore_case: bool = False) -> DataFrame:
    """Files whose name contains ``marker`` anywhere (case-sensitive unless asked)."""
    return files.where(contains_marker("file", marker, ignore_case))


def filter_decodable(files: DataFrame, suffix: str = "HEIC", ignore_case: bool = False) -> DataFrame:
    """Files whose name does not end with ``suffix`` (case-sensitive unless asked)."""
    return files.where(~ends_with_suffix("file", suffix, ignore_case))


def file_ordinal(files: DataFrame, key: str = "photo_id", suffix: str = "HEIC") -> DataFrame:
    """``(key, label, file, ordinal)``: each label's decodable files numbered from 1 in name
    order, ties by ``key``."""
    kept = filter_decodable(files.select(key, "label", "file"), suffix)
    numbered = with_group_row_number(kept, ["label"], ["file", key], out="ordinal")
    return numbered.select(key, "label", "file", F.col("ordinal").cast("int").alias("ordinal"))


def label_run_ids(files: DataFrame, order=("modified", "file_id"), n: int = 3, key: str = "file_id") -> DataFrame:
    """``(key, label, label_id)``: along ``order``, ``label_id`` starts at 0 and rises by one
    at every row whose label differs from the previous row's."""
    labelled = files.select(key, *[c for c in order if c != key], prefix_label("file", n).alias("label"))
    runs = with_run_ids(labelled, list(order), ["label"], out="label_id")
    return runs.select(key, "label", "label_id")


def label_ids_by_name(files: DataFrame, n: int = 3) -> DataFrame:
    """``(label, label_id)`` for files ordered by name. Name order sorts the prefixes too,
    so every label forms one run and its id is its rank among the distinct labels."""
    labels = files.select(prefix_label("file", n).alias("label")).distinct()
    return with_row_index(labels, ["label"], out="label_id").select("label_id", "label")


def label_dictionary(files: DataFrame, n: int = 3) -> DataFrame:
    """``(label_id, label)``: one entry per run of equal labels in file-name order."""
    return label_ids_by_name(files, n)
