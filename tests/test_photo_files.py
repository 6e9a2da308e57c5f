"""Raw photo files: HEIF and EXIF readers, decoding, conversion and the faces cut from them."""

import os
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from visage.operators import photo_files
from tests.compare import data_dir


def table(sf, name):
    return pq.read_table(os.path.join(data_dir(sf), f"{name}.parquet")).to_pylist()


def with_orientation(jpeg, value, order):
    tiff = struct.pack(order + "2sHI H HHIHH I", b"II" if order == "<" else b"MM", 42, 8, 1, 0x0112, 3, 1, value, 0, 0)
    return b"\xff\xd8\xff\xe1" + struct.pack(">H", len(tiff) + 8) + b"Exif\0\0" + tiff + jpeg[2:]


def test_conversion_replaces_files_of_the_same_name(spark):
    rows = [("p/a/x.HEIC", b"1"), ("p/a/x.jpg", b"old"), ("p/a/y.heic", b"2"), ("p/b.HEIC/x.jpg", b"3"), ("p/a/z.HEIC", b"bad"), ("p/a/z.jpg", b"4"), ("p/a/n.HEIC", None)]
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "photo_id long, path string, content binary")
    found = photo_files.transcode_photos(files, lambda data: None if data == b"bad" else b"J" + data)
    assert found.columns == files.columns
    assert {r["path"]: r["content"] and bytes(r["content"]) for r in found.collect()} == {
        "p/a/x.jpg": b"J1", "p/a/y.heic": b"2", "p/b.HEIC/x.jpg": b"3", "p/a/z.HEIC": b"bad", "p/a/z.jpg": b"4", "p/a/n.HEIC": None,
    }
