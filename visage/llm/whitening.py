"""Whitening of embeddings by their leading principal components.

The components come from Chebyshev-filtered subspace iteration. A block of directions passes
through a polynomial of the covariance that stays small on the unwanted part of the spectrum
and grows fast above it; each term of the polynomial is one distributed pass that returns
``X'XQ`` of the centred vectors, so no task and not the driver holds more than a few columns
of the covariance. After each filter the block is made orthogonal and solved as a small
eigenproblem (Rayleigh-Ritz), until the residuals certify the leading directions.

Vectors are read as whole numbers, ``floor(1024 * value) + 100000`` per entry, so counts, sums
and deviations are exact. Left out are vectors that are null, hold a null, infinite or NaN
entry or one beyond 2**40, or differ in length from most others. Repeated rows and ids count
each time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visage.llm.common import read
from visage.operators.arrow import list_to_matrix, matrix_to_list, vector_problems

COMPONENTS = 8
BLOCK_FACTOR = 4  # directions in the block per wanted component
DEGREE = 6  # of the filter polynomial: passes over the vectors per round
CERTIFIED = 1e-13  # residual of every wanted direction, relative to the largest eigenvalue
MAX_ROUNDS = 60
LARGEST = 2.0**40


@dataclass
class Whitening:
    """A fit: ``n`` vectors with the exact ``sums`` of each dimension, and components by falling
    eigenvalue. ``identity_error`` is the largest entry of the whitened vectors' covariance minus
    the identity."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray  # one unit vector per column
    trace: float
    identity_error: float


def _whole_numbers(ids, column, d: int):
    """The usable rows of a batch: their ids and an ``n x d`` matrix of whole numbers."""
    reasons, _ = vector_problems(column, d)
    usable = pa.array(np.nonzero(np.equal(reasons, None))[0])
    values = list_to_matrix(column.take(usable), d)
    small = (np.abs(values) < LARGEST).all(axis=1)
    return ids.take(usable).filter(pa.array(small)), np.floor(values[small] * 1024).astype(np.int64) + 100000


def _summed(vectors: DataFrame, d: int, kind: str, partial) -> np.ndarray:
    """Sum over all tasks of ``partial(x)``, a flat array for each batch of whole numbers."""

    def run(batches):
        total = None
        for batch in batches:
            part = partial(_whole_numbers(batch.column(0), batch.column(1), d)[1])
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([row["value"] for row in sorted(cells)], dtype=np.int64 if kind == "long" else np.float64)


def _chebyshev(apply, block, image, low: float, cut: float):
    """``block`` after the polynomial that is small between ``low`` and ``cut``; ``image`` is its
    product with the covariance."""
    middle, half = (cut + low) / 2, max((cut - low) / 2, 1e-12 * cut)
    before, now = block, (image - middle * block) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (apply(now) - middle * now) / half - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return np.linalg.qr(now)[0]


def fit(vectors: DataFrame, k: int = COMPONENTS, seed: int = 0) -> Whitening | None:
    """Leading ``k`` components of ``vectors`` (an id, then a list of numbers), or as many as have
    any variance. None if no vector is usable."""
    length = F.size(vectors.columns[1])
    usual = vectors.where(length > 0).groupBy(length.alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return None
    d = usual["d"]
    first = _summed(vectors, d, "long", lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(first[-1]), first[:-1]
    if n == 0:
        return None
    mean = sums / n

    def product(q):
        def partial(x):
            centred = x - mean
            return np.append(centred.T @ (centred @ q), np.square(centred).sum())

        total = _summed(vectors, d, "double", partial) / n
        return total[:-1].reshape(q.shape), total[-1]

    width = min(d, BLOCK_FACTOR * k)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, width)))[0]
    low = np.inf
    for _ in range(MAX_ROUNDS):
        image, trace = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)
        wanted = int((values[:k] > 1e-12 * max(trace, 1e-300)).sum())
        if trace == 0 or residuals[:k].max() <= CERTIFIED * values[0]:
            break
        # no eigenvalue lies farther from a Ritz value than its residual
        low = max(0.0, min(low, (values - residuals).min()))
        block = _chebyshev(lambda q: product(q)[0], block, image, low, values[-1])
    else:
        raise RuntimeError(f"the components were not certified within {MAX_ROUNDS} rounds")
    scale = np.sqrt(values[:wanted])
    covariance = (block[:, :wanted].T @ image[:, :wanted]) / np.outer(scale, scale)
    error = float(np.abs(covariance - np.eye(wanted)).max()) if wanted else 0.0
    return Whitening(n, sums, values[:wanted], block[:, :wanted], float(trace), error)


def _exact_squares(x: np.ndarray, model: Whitening) -> pa.Array:
    """Per row, the sum of ``(n * x - sums) ** 2``; null where it exceeds a 64-bit number."""
    off = x * model.n - model.sums
    fits = np.square(off.astype(np.float64)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    return pa.array(np.square(np.where(fits[:, None], off, 0)).sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened array<double>)`` for each usable row of ``vectors``."""
    mean, d = model.sums / model.n, len(model.sums)
    directions = model.components / np.sqrt(model.eigenvalues)

    def run(batches):
        for batch in batches:
            ids, x = _whole_numbers(batch.column(0), batch.column(1), d)
            yield pa.record_batch(
                [ids, _exact_squares(x, model), matrix_to_list((x - mean) @ directions)], ["vec_id", "deviation", "whitened"]
            )

    kind = vectors.schema[0].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings whitened, one row per vector and component."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    if model is None:
        model = Whitening(1, np.zeros(1, np.int64), np.zeros(0), np.zeros((1, 0)), 1.0, 0.0)
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
