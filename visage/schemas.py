"""Explicit schemas of the stored tables; readers never infer them."""

from pyspark.sql import types as T

IMAGE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

FACE_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PHOTO_IMAGES = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("image", IMAGE),
    ]
)

PHOTO_BOXES = T.StructType(
    [
        T.StructField("box_id", T.LongType()),
        T.StructField("photo_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)

BOX = T.StructType([T.StructField(side, T.IntegerType()) for side in "xywh"])

PHOTO_FILES = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("boxes", T.ArrayType(BOX)),
    ]
)

FLAT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("image", IMAGE),
    ]
)

LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

TABLES = {
    "face_samples": FACE_SAMPLES,
    "photo_images": PHOTO_IMAGES,
    "photo_boxes": PHOTO_BOXES,
    "photo_files": PHOTO_FILES,
    "flat_files": FLAT_FILES,
    "matrix_lines": LINES,
    "label_lines": LINES,
    "file_lines": LINES,
}
