"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "face_samples", "photo_images", "photo_boxes", "flat_files",
    "matrix_lines", "label_lines", "file_lines",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _key(row):
    # order rows by their non-float parts so float noise cannot reorder them
    return tuple("" if isinstance(v, float) else repr(v) for v in row)


def same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"rows differ: {str(x)[:300]} vs {str(y)[:300]}"
    return True, ""


def spark_vs_sql(df, con, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    cols = df.columns
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = [tuple(r[names.index(c)] for c in cols) for r in cur.fetchall()]
    return same_rows(spark_rows, duck_rows, rel)
