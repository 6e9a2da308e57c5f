"""Pixel operators over decoded images, and the ingest of face boxes into samples.

Images are the struct Spark's image source produces: ``height``, ``width``, ``nChannels``
and row-major ``data`` bytes (one gray byte, BGR or BGRA). Decoded photos are large, so
the per-image work runs with NumPy inside Arrow-batched tasks, and each face is reduced to
900 values before anything is shuffled. Boxes meet their photos through a join on
``photo_id``: the (small) box side is broadcast when its size is checked to fit, and only
the needed photo columns are read.

Pixel rules:

* gray = ``(299 R + 587 G + 114 B + 500) div 1000``; alpha is ignored; one channel is kept as is;
* crop = rows ``[y, y + h)`` and columns ``[x, x + w)``, clipped at the image edge;
* resize samples the source at ``(i + 0.5) * src / dst - 0.5``, clamped, blending the four
  neighbours bilinearly without antialiasing and rounding half up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visage.functions.names import ends_with_suffix, nfc, thumbnail_name
from visage.operators.arrow import pieces
from visage.session import bound_arrow_batches

# Box tables up to this many rows (five ints and a long, about 40 bytes each, so 40 MB)
# are broadcast to the photos they are joined with.
BROADCAST_BOXES = 1_000_000
FACE_SIDE = 30
MIN_FACE = 250


# -- NumPy helpers, one image at a time ---------------------------------------------


def image_array(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """The image as an ``height x width x channels`` uint8 array."""
    return np.frombuffer(data, dtype=np.uint8, count=height * width * channels).reshape(height, width, channels)


def gray_array(img: np.ndarray) -> np.ndarray:
    """One gray channel: BGR(A) weighted in integer arithmetic, or the single channel."""
    if img.shape[2] == 1:
        return img[:, :, 0].astype(np.int32)
    b = img[:, :, 0].astype(np.int32)
    g = img[:, :, 1].astype(np.int32)
    r = img[:, :, 2].astype(np.int32)
    return (299 * r + 587 * g + 114 * b + 500) // 1000


def crop_array(img: np.ndarray, x: int, y: int, w: int, h: int) -> np.ndarray:
    """Rows ``[y, y + h)`` and columns ``[x, x + w)``, clipped at the image's edges."""
    height, width = img.shape[:2]
    y0, x0 = max(0, y), max(0, x)
    return img[y0 : max(0, min(y + h, height)), x0 : max(0, min(x + w, width))]


def _axis(src: int, dst: int):
    pos = (np.arange(dst) + 0.5) * (src / dst) - 0.5
    pos = np.clip(pos, 0.0, src - 1)
    lo = np.floor(pos).astype(np.int64)
    hi = np.minimum(lo + 1, src - 1)
    return lo, hi, pos - lo


def resize_array(gray: np.ndarray, out_h: int = FACE_SIDE, out_w: int = FACE_SIDE) -> np.ndarray:
    """Bilinear resample of a gray image to ``out_h x out_w``, ignoring the aspect ratio."""
    src = gray.astype(np.float64)
    r0, r1, fr = _axis(src.shape[0], out_h)
    c0, c1, fc = _axis(src.shape[1], out_w)
    top = src[r0][:, c0] * (1 - fc) + src[r0][:, c1] * fc
    bottom = src[r1][:, c0] * (1 - fc) + src[r1][:, c1] * fc
    blended = top * (1 - fr)[:, None] + bottom * fr[:, None]
    return np.floor(blended + 0.5).astype(np.int32)


def face_vector(img: np.ndarray, x: int, y: int, w: int, h: int, side: int = FACE_SIDE):
    """Crop, gray, resize and flatten one box; ``None`` for an empty crop."""
    region = crop_array(img, x, y, w, h)
    if region.shape[0] == 0 or region.shape[1] == 0:
        return None
    return resize_array(gray_array(region), side, side).reshape(-1)


# -- Arrow helpers ----------------------------------------------------------------------


def int_lists(arrays) -> pa.ListArray:
    """A ``list<int>`` column from NumPy arrays (``None`` gives a null row)."""
    lengths = [0 if a is None else len(a) for a in arrays]
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [a.astype(np.int32, copy=False) for a in arrays if a is not None]
    values = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    mask = pa.array([a is None for a in arrays], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=mask)


def double_lists(arrays) -> pa.ListArray:
    lengths = [0 if a is None else len(a) for a in arrays]
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [a.astype(np.float64, copy=False) for a in arrays if a is not None]
    values = np.concatenate(parts) if parts else np.zeros(0)
    mask = pa.array([a is None for a in arrays], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=mask)


def _images(batch: pa.RecordBatch, name: str = "image"):
    """Per row: the image as a NumPy array, or ``None`` when null or short of bytes."""
    col = batch.column(batch.schema.get_field_index(name))
    heights = col.field("height").to_pylist()
    widths = col.field("width").to_pylist()
    chans = col.field("nChannels").to_pylist()
    datas = col.field("data")
    valid = pc.and_(col.is_valid(), datas.is_valid()).to_pylist()
    out = []
    for i in range(len(col)):
        if not valid[i]:
            out.append(None)
            continue
        h, w, c = heights[i], widths[i], chans[i]
        data = datas[i].as_buffer()
        if h is None or w is None or c is None or data.size != h * w * c:
            out.append(None)
            continue
        out.append(image_array(h, w, c, data))
    return out


def decodable(image: str = "image"):
    """True when the image is present and its data holds ``height * width * nChannels`` bytes."""
    img = F.col(image)
    return (
        img.isNotNull()
        & img["data"].isNotNull()
        & (F.length(img["data"]) == img["height"] * img["width"] * img["nChannels"])
    )


def require_whole_image(image: str = "image"):
    """``image`` itself, or a run-time error where its data is missing or has the wrong length."""
    message = F.concat(F.lit("an image has "), F.coalesce(F.length(F.col(image)["data"]).cast("string"), F.lit("no")), F.lit(" bytes, not those of its size"))
    return F.when(F.coalesce(decodable(image), F.lit(False)), F.col(image)).otherwise(F.raise_error(message))


# -- DataFrame operators ----------------------------------------------------------------


def decode_images(photos: DataFrame, key: str = "photo_id") -> DataFrame:
    """``(key, decoded, height, width, channels)`` for every photo; undecodable ones are
    kept with ``decoded`` false and null sizes."""
    ok = decodable()
    return photos.select(
        key,
        ok.alias("decoded"),
        F.when(ok, F.col("image.height")).alias("height"),
        F.when(ok, F.col("image.width")).alias("width"),
        F.when(ok, F.col("image.nChannels")).alias("channels"),
    )


def _per_image(df: DataFrame, keep, fn, out_fields) -> DataFrame:
    """Apply ``fn(img) -> tuple of values`` to each image that is not null, keeping ``keep`` columns.
    An image whose bytes do not fit its size fails the job."""
    keep = list(keep)
    kinds = [f.dataType for f in out_fields]

    def run(batches):
        for batch in pieces(batches):
            imgs = _images(batch)
            results = [fn(img) for img in imgs]
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            for j, kind in enumerate(kinds):
                vals = [r[j] for r in results]
                if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.IntegerType):
                    cols.append(int_lists(vals))
                elif isinstance(kind, T.ArrayType):
                    cols.append(double_lists(vals))
                elif isinstance(kind, T.IntegerType):
                    cols.append(pa.array(vals, pa.int32()))
                else:
                    cols.append(pa.array(vals))
            yield pa.RecordBatch.from_arrays(cols, names=keep + [f.name for f in out_fields])

    schema = T.StructType([df.schema[c] for c in keep] + list(out_fields))
    bound_arrow_batches(df.sparkSession)
    source = df.where(F.col("image").isNotNull()).select(*keep, require_whole_image().alias("image"))
    return source.mapInArrow(run, schema)


def to_gray(photos: DataFrame, key: str = "photo_id", keep=()) -> DataFrame:
    """``(key, *keep, height, width, pixels)``: row-major gray values of every decodable image."""
    fields = [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]
    cols = [key] + [c for c in keep if c != key]
    return _per_image(photos, cols, lambda img: (img.shape[0], img.shape[1], gray_array(img).reshape(-1)), fields)


def resize(images: DataFrame, key: str = "file_id", side: int = FACE_SIDE) -> DataFrame:
    """``(key, pixels)``: the gray image resampled to ``side x side``."""
    fields = [T.StructField("pixels", T.ArrayType(T.IntegerType()))]
    return _per_image(images, [key], lambda img: (resize_array(gray_array(img), side, side).reshape(-1),), fields)


def flatten_pixels(images: DataFrame, key: str = "file_id") -> DataFrame:
    """``(key, vector)``: the stored bytes as doubles in (row, column, channel) order."""
    fields = [T.StructField("vector", T.ArrayType(T.DoubleType()))]
    return _per_image(images, [key], lambda img: (img.reshape(-1).astype(np.float64),), fields)


def dataset_shape(images: DataFrame) -> DataFrame:
    """``(height, width, n)`` over the images present; more than one row means mixed sizes."""
    present = images.where(F.col("image").isNotNull())
    return present.groupBy(F.col("image.height").alias("height"), F.col("image.width").alias("width")).agg(
        F.count(F.lit(1)).alias("n")
    )


def filter_min_size(boxes: DataFrame, w: int = MIN_FACE, h: int = MIN_FACE) -> DataFrame:
    """Boxes at least ``w`` wide and ``h`` high; a side of 249 is dropped and 250 kept."""
    return boxes.where((F.col("w") >= w) & (F.col("h") >= h))


def _with_boxes(boxes: DataFrame, photos: DataFrame) -> DataFrame:
    """Each photo that has boxes once, with all of them in the list ``boxes``; the box side
    is broadcast when it is small. A stream can't be grouped without waiting for late boxes, so
    there each box comes with its photo, and Spark broadcasts a micro-batch by its size."""
    columns = [c for c in boxes.columns if c != "photo_id"]
    if boxes.isStreaming:
        return boxes.select("photo_id", F.array(F.struct(*columns)).alias("boxes")).join(photos, "photo_id")
    listed = boxes.groupBy("photo_id").agg(F.collect_list(F.struct(*columns)).alias("boxes"))
    return photos.join(F.broadcast(listed) if boxes.count() <= BROADCAST_BOXES else listed, "photo_id")


def _each_box(batch: pa.RecordBatch):
    """``(row, image, box)`` for every box of a batch of photos."""
    boxes = batch.column(batch.schema.get_field_index("boxes")).to_pylist()
    for row, (img, listed) in enumerate(zip(_images(batch), boxes, strict=True)):
        for box in listed:
            yield row, img, box


def crop(boxes: DataFrame, photos: DataFrame) -> DataFrame:
    """``(box_id, height, width, channels, pixels)``: each distinct box's region of its photo,
    bytes as unsigned values with channels interleaved as stored."""
    distinct = boxes.select("box_id", "photo_id", "x", "y", "w", "h").dropDuplicates(["box_id"])
    joined = _with_boxes(distinct, photos.where(F.col("image").isNotNull()).select("photo_id", "image"))

    def run(batches):
        for batch in pieces(batches):
            ids, heights, widths, channels, regions = [], [], [], [], []
            for _, img, box in _each_box(batch):
                region = None if img is None else crop_array(img, box["x"], box["y"], box["w"], box["h"])
                ids.append(box["box_id"])
                heights.append(None if img is None else region.shape[0])
                widths.append(None if img is None else region.shape[1])
                channels.append(None if img is None else img.shape[2])
                regions.append(None if img is None else region.reshape(-1))
            cols = [pa.array(ids, pa.int64()), *(pa.array(v, pa.int32()) for v in (heights, widths, channels)), int_lists(regions)]
            yield pa.RecordBatch.from_arrays(cols, names=["box_id", "height", "width", "channels", "pixels"])

    bound_arrow_batches(joined.sparkSession)
    return joined.select("image", "boxes").mapInArrow(
        run, "box_id bigint, height int, width int, channels int, pixels array<int>"
    )


SAMPLE_FIELDS = [
    T.StructField("sample_id", T.LongType()),
    T.StructField("photo_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("thumbnail_name", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
]
SAMPLE_SCHEMA = T.StructType(SAMPLE_FIELDS)


def sample_id(*cols):
    """A stable id for a face: the hash of its photo and box."""
    return F.xxhash64(*cols)


def usable_photos(photos: DataFrame, suffix: str = "HEIC") -> DataFrame:
    """Photos that can be ingested: a decodable image and a name not ending in ``suffix``."""
    return photos.where(decodable() & ~ends_with_suffix("file", suffix))


def _faces_from_boxes(joined: DataFrame, side: int) -> DataFrame:
    def run(batches):
        for batch in pieces(batches):
            faces = [
                (row, box, vector)
                for row, img, box in _each_box(batch)
                if img is not None and (vector := face_vector(img, box["x"], box["y"], box["w"], box["h"], side)) is not None
            ]
            rows = pa.array([row for row, _, _ in faces], pa.int64())
            cols = [batch.column(batch.schema.get_field_index(c)).take(rows) for c in ("photo_id", "label", "file")]
            cols += [pa.array([box[c] for _, box, _ in faces], pa.int32()) for c in "xywh"]
            cols.append(double_lists([vector for _, _, vector in faces]))
            yield pa.RecordBatch.from_arrays(cols, names=["photo_id", "label", "file", "x", "y", "w", "h", "features"])

    schema = "photo_id bigint, label string, file string, x int, y int, w int, h int, features array<double>"
    bound_arrow_batches(joined.sparkSession)
    faces = joined.select("photo_id", "label", "file", "image", "boxes").mapInArrow(run, schema)
    return faces.select(
        sample_id("photo_id", "x", "y", "w", "h").alias("sample_id"),
        "photo_id", nfc("label").alias("label"), "file", "x", "y", "w", "h",
        thumbnail_name("file", "x").alias("thumbnail_name"),
        "features",
    )


def distinct_boxes(boxes: DataFrame, w: int = MIN_FACE, h: int = MIN_FACE) -> DataFrame:
    """Boxes that pass the size limit, each ``(photo_id, x, y, w, h)`` once."""
    return filter_min_size(boxes, w, h).select("photo_id", "x", "y", "w", "h").dropDuplicates()


def extract_samples(photos: DataFrame, boxes: DataFrame, side: int = FACE_SIDE, min_w: int = MIN_FACE, min_h: int = MIN_FACE) -> DataFrame:
    """One sample per distinct box of a usable photo: label (NFC), file, box, thumbnail
    name and the ``side x side`` gray face as a vector. Photos without boxes give nothing."""
    photos = usable_photos(photos).select("photo_id", "label", "file", "image")
    joined = _with_boxes(distinct_boxes(boxes, min_w, min_h), photos)
    return _faces_from_boxes(joined, side)


def pgm_bytes(data: bytes, height: int, width: int) -> bytes:
    """A gray image as a binary PGM file (``P5``), a format any image viewer reads."""
    return b"P5\n%d %d\n255\n" % (width, height) + bytes(data)


def thumbnails(samples: DataFrame, encoder=None, side: int = FACE_SIDE) -> DataFrame:
    """``(photo_id, x, y, w, h, label, name, data)``: each face's values as raw gray bytes,
    or as ``encoder(bytes, height, width)`` gives them (for example :func:`pgm_bytes`),
    applied in an Arrow-batched stage."""
    hexed = F.concat_ws("", F.transform("features", lambda v: F.lpad(F.hex(v.cast("int")), 2, "0")))
    raw = samples.select(
        "photo_id", "x", "y", "w", "h", "label", F.col("thumbnail_name").alias("name"), F.unhex(hexed).alias("data")
    )
    if encoder is None:
        return raw
    names = list(raw.columns)
    pos = names.index("data")

    def run(batches):
        for batch in batches:
            encoded = [None if v is None else encoder(v, side, side) for v in batch.column(pos).to_pylist()]
            cols = [batch.column(i) for i in range(batch.num_columns)]
            cols[pos] = pa.array(encoded, pa.binary())
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return raw.mapInArrow(run, raw.schema)


def write_thumbnails(samples: DataFrame, path: str, encoder=None) -> DataFrame:
    """Store every face as a named thumbnail table at ``path`` and return the stored rows."""
    thumbs = thumbnails(samples, encoder)
    thumbs.write.mode("errorifexists").parquet(path)
    return samples.sparkSession.read.parquet(path)


BOX_SCHEMA = "photo_id bigint, x int, y int, w int, h int"


def detect_regions(photos: DataFrame, detector_factory, scale_factor: float = 1.1, min_neighbors: int = 6, min_size=(MIN_FACE, MIN_FACE)) -> DataFrame:
    """``(photo_id, x, y, w, h)``: zero or more boxes per colour photo from a caller's detector.

    ``detector_factory()`` is called once per task and returns ``detect(image, scale_factor,
    min_neighbors, min_size)``, which takes a ``height x width x channels`` BGR(A) array
    and returns ``(x, y, w, h)`` tuples.
    """
    source = photos.where(decodable() & (F.col("image.nChannels") >= 3)).select("photo_id", "image")

    def run(batches):
        detect = detector_factory()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = {"photo_id": [], "x": [], "y": [], "w": [], "h": []}
            for pid, img in zip(ids, _images(batch)):
                if img is None:
                    continue
                for x, y, w, h in detect(img, scale_factor, min_neighbors, min_size):
                    for k, v in zip(("photo_id", "x", "y", "w", "h"), (pid, x, y, w, h)):
                        rows[k].append(int(v))
            yield pa.RecordBatch.from_pydict(
                rows,
                schema=pa.schema([("photo_id", pa.int64()), ("x", pa.int32()), ("y", pa.int32()), ("w", pa.int32()), ("h", pa.int32())]),
            )

    bound_arrow_batches(photos.sparkSession)
    return source.mapInArrow(run, BOX_SCHEMA)


def detect_and_extract(photos: DataFrame, detector_factory, side: int = FACE_SIDE, scale_factor: float = 1.1, min_neighbors: int = 6, min_size=(MIN_FACE, MIN_FACE)) -> DataFrame:
    """Detection and face extraction fused into one stage: photos are never shuffled, only
    their 900-value faces leave the task. The detector sees a gray photo as a colour photo
    with three equal channels."""
    photos = usable_photos(photos).select("photo_id", "label", "file", "image")

    def run(batches):
        detect = detector_factory()
        for batch in pieces(batches):
            get = lambda c: batch.column(batch.schema.get_field_index(c)).to_pylist()
            pids, labels, files = get("photo_id"), get("label"), get("file")
            rows = {k: [] for k in ("photo_id", "label", "file", "x", "y", "w", "h")}
            feats = []
            for pid, lab, fil, img in zip(pids, labels, files, _images(batch)):
                if img is None:
                    continue
                colour = np.repeat(img, 3, axis=2) if img.shape[2] == 1 else img
                for x, y, w, h in detect(colour, scale_factor, min_neighbors, min_size):
                    vec = face_vector(img, int(x), int(y), int(w), int(h), side)
                    if vec is None:
                        continue
                    for k, v in zip(rows, (pid, lab, fil, int(x), int(y), int(w), int(h))):
                        rows[k].append(v)
                    feats.append(vec)
            arrays = [
                pa.array(rows["photo_id"], pa.int64()), pa.array(rows["label"], pa.string()), pa.array(rows["file"], pa.string()),
                *[pa.array(rows[c], pa.int32()) for c in "xywh"], double_lists(feats),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["photo_id", "label", "file", "x", "y", "w", "h", "features"])

    schema = "photo_id bigint, label string, file string, x int, y int, w int, h int, features array<double>"
    bound_arrow_batches(photos.sparkSession)
    faces = photos.mapInArrow(run, schema).dropDuplicates(["photo_id", "x", "y", "w", "h"])
    return faces.select(
        sample_id("photo_id", "x", "y", "w", "h").alias("sample_id"),
        "photo_id", nfc("label").alias("label"), "file", "x", "y", "w", "h",
        thumbnail_name("file", "x").alias("thumbnail_name"), "features",
    )
