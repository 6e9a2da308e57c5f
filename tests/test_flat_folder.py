"""The flat-folder training set against a brute-force pandas and NumPy version."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from visage.plans import flat


def _expected(path):
    files = [r for r in pq.read_table(path).to_pylist() if r["image"] is not None]
    ids, run, previous = {}, -1, None
    # label ids: runs of equal labels in file-name (code-point) order, from 0
    for r in sorted(files, key=lambda r: r["file"].encode("utf-8")):
        if r["file"][:3] != previous:
            run, previous = run + 1, r["file"][:3]
        ids[r["file_id"]] = run
    out = {}
    for r in files:
        img = r["image"]
        h, w, c = img["height"], img["width"], img["nChannels"]
        a = np.frombuffer(img["data"], np.uint8).reshape(h, w, c).astype(np.int64)
        gray = a[:, :, 0] if c == 1 else (299 * a[:, :, 2] + 587 * a[:, :, 1] + 114 * a[:, :, 0] + 500) // 1000
        out[r["file_id"]] = (r["file"], r["file"][:3], ids[r["file_id"]], h, w, gray.reshape(-1).tolist())
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_training_set_matches_brute_force(spark, test_data_dir, folder):
    tables = os.path.join(test_data_dir, folder)
    got = {
        r["file_id"]: (r["file"], r["label"], r["label_id"], r["height"], r["width"], list(r["pixels"]))
        for r in flat.flat_folder_training_set(spark, tables).collect()
    }
    assert got == _expected(os.path.join(tables, "flat_files.parquet"))
