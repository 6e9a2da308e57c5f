"""Faces from raw photo files: conversion of HEIC files, decoding, turning upright and cutting out.

A file is decoded once, by the task that scans it; what leaves the task is its faces of 900
values and one short row on how the file fared. Which converted file takes the place of another
is settled on those rows, so no file's bytes are shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visage.functions.names import contains_marker, nfc, thumbnail_name, transcoded_name
from visage.functions.photo_bytes import decode_photo, jpeg_in_heif
from visage.operators.catalog import file_from_path, label_from_path
from visage.operators.images import FACE_SIDE, MIN_FACE, SAMPLE_FIELDS, double_lists, face_vector, sample_id
from visage.session import bound_arrow_batches, job_dir
from visage.sources.store import write_table

# Paths up to this many (about 100 bytes each) are broadcast to the rows they are compared with.
BROADCAST_PATHS = 500_000
HEIC = ".HEIC"


def converted_path(path: str = "path", marker: str = HEIC) -> Column:
    """The path of a file after conversion: its name changes, its folder does not."""
    name = file_from_path(path)
    folder = F.col(path).substr(F.lit(1), F.length(path) - F.length(name))
    return F.concat(folder, transcoded_name(name, marker))


def _by_path(rows: DataFrame, paths: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with stored ``paths``, which are broadcast if they are few."""
    few = paths.limit(BROADCAST_PATHS + 1).count() <= BROADCAST_PATHS
    return rows.join(F.broadcast(paths) if few else paths, "path", how).select(rows.columns)


# -- conversion -------------------------------------------------------------------------


def _converted(files: DataFrame, codec, marker: str) -> DataFrame:
    """``files`` with the new path and content of each file that ``codec`` converts."""
    names = files.columns
    content_at, path_at = names.index("content"), names.index("path")

    def run(batches):
        for batch in batches:
            columns = list(batch.columns)
            content, paths = columns[content_at].to_pylist(), columns[path_at].to_pylist()
            for i, path in enumerate(columns[-1].to_pylist()):
                new = None if path is None or content[i] is None else codec(content[i])
                if new is not None:
                    content[i], paths[i] = new, path
            columns[content_at], columns[path_at] = pa.array(content, pa.binary()), pa.array(paths, pa.string())
            yield pa.record_batch(columns[:-1], names)

    bound_arrow_batches(files.sparkSession)
    after = F.when(contains_marker(file_from_path(), marker), converted_path(marker=marker))
    return files.select(*names, after.alias("_after")).mapInArrow(run, files.schema)


def transcode_photos(files: DataFrame, codec=jpeg_in_heif, marker: str = HEIC) -> DataFrame:
    """Convert the files whose name contains ``marker`` with ``codec(bytes) -> bytes | None``.

    ``files`` holds ``path`` and ``content`` among its columns, and so does the result. A converted
    file gets its new name and takes the place of an unconverted one of that name; a file that the
    codec gives None for stays as it is. By default the codec takes the JPEG stream out of a HEIF
    file, without loss.

    Names are compared before any content is read. Only the few files that would replace another
    are then read ahead, to learn whether they convert. The input is never written to.
    """
    spark = files.sparkSession
    needs = contains_marker(file_from_path(), marker)
    names = files.select("path", needs.alias("needs"), F.when(needs, converted_path(marker=marker)).otherwise(F.col("path")).alias("name"))
    shared = names.groupBy("name").agg(F.bool_or("needs").alias("some"), F.bool_and("needs").alias("all")).where("some and not all")
    rivals = write_table(names.where("needs").join(shared, "name", "left_semi").select("path").distinct(), job_dir(spark, "rival_files"))
    read = _converted(_by_path(files.select("path", "content"), rivals, "left_semi"), codec, marker)
    taken = read.select("path").where(~contains_marker(file_from_path(), marker)).distinct()
    return _converted(_by_path(files, write_table(taken, job_dir(spark, "replaced_files")), "left_anti"), codec, marker)


# -- faces ------------------------------------------------------------------------------


CUT_SCHEMA = "photo_id bigint, path string, converted boolean, decoded boolean, x int, y int, w int, h int, features array<double>"


def _faces(data: bytes | None, convert: bool, boxes, min_side: int, side: int):
    """``(decoded, [(x, y, w, h, face), ...])`` of one photo file and the boxes on its upright picture."""
    picture = decode_photo(data if not (data and convert) else jpeg_in_heif(data) or data)
    if picture is None:
        return False, []
    places = {(b["x"], b["y"], b["w"], b["h"]) for b in boxes or () if b is not None}
    cut = [(*place, face_vector(picture, *place, side)) for place in places if None not in place and min(place[2:]) >= min_side]
    return True, [face for face in cut if face[-1] is not None]


def cut_faces(files: DataFrame, min_side: int = MIN_FACE, side: int = FACE_SIDE) -> DataFrame:
    """Every face of the photo ``files`` (``photo_id``, ``path``, ``content`` and ``boxes``), and one
    row without a box per file, which tells whether it was ``decoded``.

    ``.HEIC`` files are ``converted``: their path is the new one.
    """

    def run(batches):
        for batch in batches:
            ids, paths, convert = batch.column(0), batch.column(1), batch.column(2).to_pylist()
            rows, decoded, places, vectors = [], [], [], []
            for i, boxes in enumerate(batch.column(4).to_pylist()):
                ok, faces = _faces(batch.column(3)[i].as_py(), convert[i], boxes, min_side, side)
                rows += [i] * (1 + len(faces))
                decoded += [ok] * (1 + len(faces))
                places += [(None,) * 4, *(face[:4] for face in faces)]
                vectors += [None, *(face[4] for face in faces)]
            at = pa.array(rows, pa.int64())
            columns = [ids.take(at), paths.take(at), batch.column(2).take(at), pa.array(decoded, pa.bool_())]
            columns += [pa.array([place[i] for place in places], pa.int32()) for i in range(4)]
            yield pa.record_batch([*columns, double_lists(vectors)], ["photo_id", "path", "converted", "decoded", *"xywh", "features"])

    bound_arrow_batches(files.sparkSession)
    convert = F.col("path").endswith(HEIC)
    path = F.when(convert, converted_path()).otherwise(F.col("path"))
    return files.select("photo_id", path.alias("path"), convert.alias("convert"), "content", "boxes").mapInArrow(run, CUT_SCHEMA)


def drop_replaced(cut: DataFrame) -> DataFrame:
    """The rows of stored ``cut`` without files whose place a converted, readable one has taken."""
    taken = cut.where("converted and decoded and x is null").select("path").distinct()
    kept = _by_path(cut.where("not converted"), write_table(taken, job_dir(cut.sparkSession, "replaced_files")), "left_anti")
    return kept.unionByName(cut.where("converted"))


def face_samples(cut: DataFrame) -> DataFrame:
    """The faces among ``cut`` rows in the layout of ingested samples."""
    faces = cut.where("x is not null").select("*", nfc(label_from_path()).alias("label"), file_from_path().alias("file"))
    named = faces.select("*", sample_id("photo_id", "x", "y", "w", "h").alias("sample_id"), thumbnail_name("file", "x").alias("thumbnail_name"))
    return named.select(*[field.name for field in SAMPLE_FIELDS])
