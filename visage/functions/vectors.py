"""Column expressions over vector (``array<double>``) columns.

All of them are built-in Spark expressions, so they run in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a vector cannot take part in fits and distances, in the order they are tested.
REASON_NULL = "null"
REASON_LENGTH = "length"
REASON_NULL_VALUE = "null_value"
REASON_NON_FINITE = "non_finite"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_problem(vector, d: int) -> Column:
    """The first reason ``vector`` is unusable as a ``d``-value vector, or null if it is fine.

    NaN sorts above every number, so ``array_max`` finds NaN and positive infinity and
    ``array_min`` negative infinity without a per-element lambda.
    """
    v = _col(vector)
    inf = F.lit(float("inf"))
    return (
        F.when(v.isNull(), F.lit(REASON_NULL))
        .when(F.size(v) != F.lit(d), F.lit(REASON_LENGTH))
        .when(F.exists(v, lambda x: x.isNull()), F.lit(REASON_NULL_VALUE))
        .when(
            F.isnan(F.array_max(v)) | (F.array_max(v) == inf) | (F.array_min(v) == -inf),
            F.lit(REASON_NON_FINITE),
        )
    )


def is_valid_vector(vector, d: int) -> Column:
    return vector_problem(vector, d).isNull()


def require_valid_vector(vector, d: int, row_id) -> Column:
    """``vector`` itself, or a run-time error naming the row when it is not a valid vector.

    The check rides along with the scan that reads the vector, so no extra pass is spent on it.
    """
    v = _col(vector)
    problem = vector_problem(v, d)
    message = F.concat(
        F.lit("invalid vector in row "), _col(row_id).cast("string"), F.lit(": "), problem
    )
    return F.when(problem.isNull(), v).otherwise(F.raise_error(message))


def l2_distance(a, b) -> Column:
    """Euclidean (not squared) distance; null if either side or an element is null.

    Vectors of unequal length raise an error instead of being padded.
    """
    a, b = _col(a), _col(b)
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, t: acc + t)
    mismatch = F.size(a) != F.size(b)
    return F.when(mismatch, F.raise_error(F.lit("l2_distance: vectors differ in length"))).otherwise(
        F.sqrt(total)
    )


def reshape_vector(vector, h: int = 30, w: int = 30) -> Column:
    """Rows of a row-major ``h`` x ``w`` image; an error if the length is not ``h * w``."""
    v = _col(vector)
    rows = F.transform(F.sequence(F.lit(0), F.lit(h - 1)), lambda r: F.slice(v, r * w + 1, w))
    bad = F.raise_error(F.concat(F.lit(f"reshape_vector: length is not {h * w}: "), F.size(v).cast("string")))
    return F.when(v.isNull(), F.lit(None)).when(F.size(v) != F.lit(h * w), bad).otherwise(rows)


def element_mean(vector, count) -> Column:
    """Divide every element of a summed vector by ``count``."""
    n = _col(count)
    return F.transform(_col(vector), lambda x: x / n)
