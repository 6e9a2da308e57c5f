"""The column-expression pixel rules give the same values as the NumPy ones."""

import os

import numpy as np
from pyspark.sql import functions as F

from visage.functions import pixels as P
from visage.operators import images


def test_gray_resize_flatten_agree_on_flat_images(spark, test_data_dir):
    flat = spark.read.parquet(os.path.join(test_data_dir, "odd", "flat_files.parquet")).where("image IS NOT NULL")
    px = P.unsigned_bytes("image.data")
    gray = P.gray_pixels(px, "image.nChannels")
    rows = flat.select(
        "image",
        P.flatten_pixels(px).alias("flat"),
        gray.alias("gray"),
        P.resize_gray(gray, "image.height", "image.width").alias("resized"),
    ).collect()
    assert len(rows) > 0
    for r in rows:
        img = images.image_array(r["image"]["height"], r["image"]["width"], r["image"]["nChannels"], r["image"]["data"])
        assert r["flat"] == img.reshape(-1).astype(float).tolist()
        assert r["gray"] == images.gray_array(img).reshape(-1).tolist()
        assert r["resized"] == images.resize_array(images.gray_array(img)).reshape(-1).tolist()
