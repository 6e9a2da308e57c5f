"""Image operators on a generated photo tree read back through Spark's image source."""

import os
import struct
import tempfile

import numpy as np
import pytest

from visage.functions.vectors import reshape_vector
from visage.operators import images
from visage.session import ARROW_BATCH_BYTES


def _bmp(path, img):
    """Write a 24-bit BGR bitmap with the standard library."""
    h, w, _ = img.shape
    row = (w * 3 + 3) & ~3
    data = b"".join(img[r].astype(np.uint8).tobytes() + b"\0" * (row - w * 3) for r in range(h - 1, -1, -1))
    header = b"BM" + struct.pack("<IHHI", 54 + len(data), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(data), 2835, 2835, 0, 0)
    with open(path, "wb") as f:
        f.write(header + info + data)


@pytest.fixture(scope="module")
def tree(spark):
    root = tempfile.mkdtemp(prefix="visage-photos-")
    rng = np.random.default_rng(7)
    made = {}
    for label, name, shape in [
        ("Ana Pérez", "IMG 1 (2).bmp", (300, 320)),
        ("Ana Pérez", "e+f.bmp", (260, 260)),
        ("Bo", "IMG 1 (2).bmp", (280, 300)),
    ]:
        os.makedirs(os.path.join(root, label), exist_ok=True)
        img = rng.integers(0, 256, size=(*shape, 3)).astype(np.uint8)
        _bmp(os.path.join(root, label, name), img)
        made[(label, name)] = img
    # made-up corrupt file for the test
    with open(os.path.join(root, "Bo", "broken.jpg"), "wb") as f:
        f.write(b"not an image")
    return root, made


def test_thumbnails_raw_and_encoded(spark):
    import tempfile as _tempfile

    rng = np.random.default_rng(3)
    face = rng.integers(0, 256, 900).astype(float).tolist()
    samples = spark.createDataFrame(
        [(1, 2, 3, 250, 250, "Ana", "a.jpg-3.jpg", face)],
        "photo_id bigint, x int, y int, w int, h int, label string, thumbnail_name string, features array<double>",
    )
    raw = images.thumbnails(samples).collect()[0]
    assert list(raw["data"]) == [int(v) for v in face] and raw["name"] == "a.jpg-3.jpg"
    out = os.path.join(_tempfile.mkdtemp(prefix="visage-thumbs-"), "t")
    stored = images.write_thumbnails(samples, out, encoder=images.pgm_bytes).collect()[0]
    header = b"P5\n30 30\n255\n"
    assert bytes(stored["data"]) == header + bytes(int(v) for v in face)


def test_gray_photos_reach_the_detector(spark):
    from visage import schemas
    from visage.operators.images import detect_and_extract

    def row(photo_id, channels):
        data = bytearray(b"\x40" * (300 * 300 * channels))
        return (photo_id, "p/a/x.jpg", "a", "x.jpg", None, 1, ("", 300, 300, channels, {1: 0, 3: 16, 4: 24}[channels], data))

    photos = spark.createDataFrame([row(1, 1), row(2, 3), row(3, 4)], schemas.TABLES["photo_images"])

    def factory():
        def detect(image, *settings):
            assert image.shape[2] >= 3
            return [(0, 0, 260, 260)]

        return detect

    faces = detect_and_extract(photos, factory).collect()
    assert {r["photo_id"] for r in faces} == {1, 2, 3}


def test_image_operators_against_numpy(spark):
    rng = np.random.default_rng(5)
    pictures = [rng.integers(0, 256, shape, np.uint8) for shape in ((40, 25, 3), (30, 30, 1), (7, 90, 4))]
    rows = [(i, ("", *p.shape, 0, p.tobytes())) for i, p in enumerate(pictures)] + [(9, None)]
    schema = "file_id long, image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"
    frame = spark.createDataFrame(rows, schema)
    small = {r["file_id"]: r["pixels"] for r in images.resize(frame).collect()}
    flat = {r["file_id"]: r["vector"] for r in images.flatten_pixels(frame).collect()}
    assert set(small) == set(flat) == {0, 1, 2}
    for i, p in enumerate(pictures):
        whole = p.astype(int)
        gray = whole[:, :, 0] if p.shape[2] == 1 else (299 * whole[:, :, 2] + 587 * whole[:, :, 1] + 114 * whole[:, :, 0] + 500) // 1000
        height, width = gray.shape
        for at in range(0, 900, 37):
            y, x = (min(max((place + 0.5) * size / 30 - 0.5, 0), size - 1) for place, size in ((at // 30, height), (at % 30, width)))
            top, left = int(y), int(x)
            corners = [gray[min(top + dy, height - 1), min(left + dx, width - 1)] for dy in (0, 1) for dx in (0, 1)]
            weights = [(1 - y + top) * (1 - x + left), (1 - y + top) * (x - left), (y - top) * (1 - x + left), (y - top) * (x - left)]
            assert abs(small[i][at] - np.dot(corners, weights)) <= 0.5 + 1e-9
        assert flat[i] == p.reshape(-1).astype(float).tolist()
    short = spark.createDataFrame([(1, ("", 2, 2, 3, 0, b"short"))], schema)
    with pytest.raises(Exception, match="5 bytes"):
        images.to_gray(short, key="file_id").collect()


def test_reshape_vector_against_numpy(spark):
    vector = np.arange(12.0)
    frame = spark.createDataFrame([(1, vector.tolist()), (2, None)], "id long, v array<double>")
    found = dict(frame.select("id", reshape_vector("v", 3, 4)).collect())
    assert found == {1: vector.reshape(3, 4).tolist(), 2: None}
    with pytest.raises(Exception, match="12"):
        frame.select(reshape_vector("v", 3, 5)).collect()


PHOTOS = "photo_id long, image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"


def test_gray_photos_reach_a_python_worker_in_small_batches(spark, no_batch_limit):
    photos = spark.createDataFrame([(1, ("", 1, 2, 1, 0, bytes([7, 9])))], PHOTOS)
    assert [r["pixels"] for r in images.to_gray(photos).collect()] == [[7, 9]]
    assert int(spark.conf.get(ARROW_BATCH_BYTES)) <= 4 * 1024 * 1024


def test_cropped_photos_reach_a_python_worker_in_small_batches(spark, no_batch_limit):
    photos = spark.createDataFrame([(1, ("", 1, 2, 1, 0, bytes([7, 9])))], PHOTOS)
    boxes = spark.createDataFrame([(5, 1, 1, 0, 1, 1)], "box_id long, photo_id long, x int, y int, w int, h int")
    assert [r["pixels"] for r in images.crop(boxes, photos).collect()] == [[9]]
    assert int(spark.conf.get(ARROW_BATCH_BYTES)) <= 4 * 1024 * 1024
