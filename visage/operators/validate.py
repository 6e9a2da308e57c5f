"""Finding sample rows whose vectors would corrupt fits and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.functions.vectors import REASON_NULL, vector_problem

DIM = 900


def validate_samples(samples: DataFrame, d: int = DIM, vector: str = "pixels", key: str = "sample_id") -> DataFrame:
    """One row per invalid sample: ``(key, reason, n_values)``; valid rows give none.

    ``reason`` is the first of ``null``, ``length``, ``null_value``, ``non_finite`` that
    applies, and ``n_values`` the vector's length (null for a null vector).
    """
    reason = vector_problem(vector, d)
    return (
        samples.select(
            F.col(key),
            reason.alias("reason"),
            F.when(F.col(vector).isNull(), F.lit(None).cast("int"))
            .otherwise(F.size(vector))
            .alias("n_values"),
        )
        .where(F.col("reason").isNotNull())
    )


def valid_samples(samples: DataFrame, d: int = DIM, vector: str = "pixels") -> DataFrame:
    """The rows whose vector is non-null, has ``d`` values and none null, NaN or infinite."""
    return samples.where(vector_problem(vector, d).isNull())


def split_valid(samples: DataFrame, d: int = DIM, vector: str = "pixels", key: str = "sample_id"):
    """``(valid rows, quarantine rows)`` of a samples table, both lazy."""
    return valid_samples(samples, d, vector), validate_samples(samples, d, vector, key)


__all__ = ["DIM", "REASON_NULL", "split_valid", "valid_samples", "validate_samples"]
