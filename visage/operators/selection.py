"""Which range of principal components tells classes apart best.

For every range of components each test row is named by the class whose mean is nearest on those
components alone. A row is named rightly unless some other mean is nearer than that of its own
class, so its distance to the own mean bounds the search: one single-precision product per group
of ranges leaves the few means that may be nearer, and only these are compared exactly. Ranges that
are decided drop out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.operators.arrow import list_to_matrix
from visage.operators.ordering import with_row_index
from visage.operators.pairs import PAIR_VALUES, _Filter, _longest
from visage.session import job_dir
from visage.sources.store import write_table

# Classes compared in one pass over the test rows (25 MB of means at 63 components).
CLASS_BLOCK = 50_000
# Means compared at once: few at first, as these decide most of the ranges that are named wrongly.
FIRST_MEANS, MOST_MEANS = 16, 4096
# Products of rows and means formed at once (4 MB).
CHUNK_CELLS = 1024 * 1024


def ranges(k: int, most_dropped: int) -> list[tuple[int, int]]:
    """All ``(first, last)`` with up to ``most_dropped`` leading components left out."""
    return [(first, last) for first in range(1, most_dropped + 2) for last in range(first, k + 1)]


def _groups(n: int) -> list[tuple[int, int]]:
    """``n`` ranges that begin at one component, by their last one, in groups ``[start, end)``."""
    ends = [0]
    while ends[-1] < n:
        ends.append(min(n, ends[-1] + ends[-1] // 2 + 1))
    return list(zip(ends, ends[1:], strict=False))


def _sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances on the first component, the first two, and so on."""
    return np.cumsum(np.square(a - b), axis=1)


def _mark_beaten(beaten, limits, z, rank, means, ranks, scale: float) -> None:
    """Set ``beaten`` where one of ``means`` is nearer than the own one, whose squared distances
    ``limits`` holds; of means that are as near, the one of lower rank wins."""
    for first, limit in enumerate(limits):
        part, x, y = beaten[first], z[:, first:], means[:, first:]
        for start, end in _groups(limit.shape[1]):
            reach = np.where(part[:, start:end], -1.0, limit[:, start:end]).max(axis=1)
            asking = np.flatnonzero(reach >= 0)
            if not len(asking):
                continue
            # what is too far on fewer components is too far on more
            near, step = _Filter(y[:, : start + 1], scale), max(1, CHUNK_CELLS // len(y))
            for rows in (asking[at : at + step] for at in range(0, len(asking), step)):
                i, j = near.near(x[rows, : start + 1], np.sqrt(reach[rows]))
                for at in range(0, len(i), max(1, PAIR_VALUES // end)):
                    some = slice(at, at + max(1, PAIR_VALUES // end))
                    row, mean = rows[i[some]], j[some]
                    far, own = _sums(x[row, :end], y[mean, :end])[:, start:], limit[row, start:end]
                    nearer = (far < own) | ((far == own) & (ranks[mean] < rank[row])[:, None])
                    each = np.flatnonzero(np.diff(row, prepend=-1))
                    part[row[each], start:end] |= np.logical_or.reduceat(nearer, each, axis=0)


def _compare(k: int, most_dropped: int, first_rank: int, means: np.ndarray):
    """Rows whose ``beaten`` (one byte per range) also covers the given means."""
    ranks = first_rank + np.arange(len(means))
    widths = np.cumsum([k - first for first in range(most_dropped)])

    def run(batches):
        for batch in batches:
            z, own = list_to_matrix(batch.column(0), k), list_to_matrix(batch.column(1), k)
            rank = batch.column(2).to_numpy()
            beaten = np.frombuffer(b"".join(batch.column(3).to_pylist()), bool).reshape(len(z), -1)
            parts = [part.copy() for part in np.split(beaten, widths, axis=1)]
            limits = [_sums(z[:, first:], own[:, first:]) for first in range(most_dropped + 1)]
            scale, at, size = _longest(z, means), 0, FIRST_MEANS
            while at < len(means) and len(z):
                some = slice(at, at + size)
                _mark_beaten(parts, limits, z, rank, means[some], ranks[some], scale)
                at, size = at + size, min(4 * size, MOST_MEANS)
            marks = [row.tobytes() for row in np.concatenate(parts, axis=1)]
            yield pa.record_batch([*batch.columns[:3], pa.array(marks, pa.binary())], batch.schema.names)

    return run


def _count_unbeaten(batches):
    for batch in batches:
        if batch.num_rows:
            beaten = np.frombuffer(b"".join(batch.column(0).to_pylist()), bool).reshape(batch.num_rows, -1)
            right = (~beaten).sum(axis=0)
            yield pa.record_batch([pa.array(np.arange(len(right), dtype=np.int32)), pa.array(right.astype(np.int64))], ["at", "right"])


def named_right(test: DataFrame, classes: DataFrame, k: int, most_dropped: int = 3) -> DataFrame:
    """``(first, last, faces, named_right)`` for each range of components.

    ``test`` holds ``sample_id``, ``label`` and ``k`` scores ``z``; ``classes`` holds each
    ``label`` with its ``centroid``. Means pass through the driver in blocks of bounded size.
    """
    spark, spans = test.sparkSession, ranges(k, most_dropped)
    ranked = with_row_index(classes.select("label", "centroid"), ["label"], out="rank")
    # a row whose class has no mean is never named rightly
    own = ranked.select(F.col("label").alias("own_label"), F.col("centroid").alias("own"), "rank")
    rows = test.select("label", "z").join(own, F.col("label").eqNullSafe(F.col("own_label")))
    rows = rows.select("z", "own", "rank", F.lit(bytes(len(spans))).alias("beaten"))
    for start in range(0, ranked.count(), CLASS_BLOCK):
        block = ranked.where(F.col("rank").between(start, start + CLASS_BLOCK - 1)).orderBy("rank").select("centroid").toArrow()
        means = list_to_matrix(block.column(0), k)
        found = rows.mapInArrow(_compare(k, most_dropped, start, means), rows.schema)
        rows = write_table(found, job_dir(spark, "named_by_range"))
    each = rows.select("beaten").mapInArrow(_count_unbeaten, "at int, right bigint").groupBy("at").agg(F.sum("right").alias("named_right"))
    table = spark.createDataFrame([(i, *span) for i, span in enumerate(spans)], "at int, first int, last int")
    faces = F.lit(test.count()).cast("long").alias("faces")
    return table.join(each, "at", "left").select("first", "last", faces, F.coalesce("named_right", F.lit(0)).alias("named_right"))
