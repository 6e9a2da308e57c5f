"""Naming rows by the class they most likely belong to: a linear discriminant.

Rows of one class spread alike around their class mean. Along directions scaled so that this
spread is one everywhere, the nearest mean is the likeliest class, and the distances to all means
give its probability. The spread follows from the principal components' variances and the class
means, so the fit needs no further pass over the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.operators.arrow import list_to_matrix, matrix_to_list, project_rows
from visage.operators.pca import PcaBasis, pca_project, vector_moments

# Share of the spread taken as equal in all directions, which keeps it invertible with few rows.
SHRINKAGE = 0.1
# Training rows that the sharpness of the probabilities is fitted on, at most.
CALIBRATION_ROWS = 20_000
SHARPNESS = [2.0 ** (i / 2) for i in range(-12, 5)]
# Classes that one stage compares with (25 MB of means at 63 values).
CLASS_BLOCK = 50_000
CHUNK_VALUES = 4 * 1024 * 1024
FAR = 1e300


def discriminant_directions(basis: PcaBasis, classes: DataFrame) -> np.ndarray:
    """A ``k x k`` matrix that turns scores into values with unit spread within the classes.

    ``basis`` must be fitted on the rows whose scores gave ``classes`` (``label, n, centroid``).
    """
    k = len(basis.numbers)
    weighted = classes.select("n", F.transform("centroid", lambda c: c * F.sqrt("n")).alias("v"))
    count, mean, cov = vector_moments(weighted, "v", k, key="n")
    between = cov * (count - 1) + count * np.outer(mean, mean)
    within = (np.diag(basis.eigenvalues) * (basis.n_rows - 1) - between) / max(1, basis.n_rows - count)
    level = np.trace(within) / k
    if level <= 1e-9 * basis.eigenvalues.mean():  # no class has two different rows
        return np.eye(k) / np.sqrt(basis.eigenvalues.mean())
    values, vectors = np.linalg.eigh((1 - SHRINKAGE) * within + SHRINKAGE * level * np.eye(k))
    return vectors / np.sqrt(np.maximum(values, SHRINKAGE * level))


def turned(rows: DataFrame, directions: np.ndarray, vector: str, key: str) -> DataFrame:
    """``rows`` with ``vector`` multiplied by ``directions``."""
    k = len(directions)
    turn = PcaBasis(np.zeros(k), np.arange(1, k + 1), np.ones(k), directions.T)
    return pca_project(rows, turn, vector=vector, out=vector, key=key)


def _compare(labels: np.ndarray, means: np.ndarray, sharpness: np.ndarray, others_only: bool):
    """Update each row's nearest class and its classes' summed likelihood by a block of classes."""
    lengths, across = np.square(means).sum(axis=1), np.ascontiguousarray(means.T)
    step = max(1, CHUNK_VALUES // len(means) // 64) * 64

    def run(batches):
        for batch in batches:
            column = batch.schema.get_field_index
            z = list_to_matrix(batch.column(column("z")), means.shape[1])
            mass = list_to_matrix(batch.column(column("mass")), len(sharpness)).copy()
            named = np.array(batch.column(column("predicted_label")).to_pylist(), object)
            least = batch.column(column("nearest")).to_numpy(zero_copy_only=False).copy()
            own = np.array(batch.column(column("label")).to_pylist(), object) if others_only else None
            for at in range(0, len(z), step):
                part = z[at : at + step]
                rows = slice(at, at + len(part))
                far = np.maximum(np.square(part).sum(axis=1)[:, None] + lengths - 2 * project_rows(part, across), 0)
                if others_only:
                    far[labels == own[rows, None]] = np.inf
                best = far.argmin(axis=1)  # the smaller label, if two are as near
                exact = np.where(np.isinf(far.min(axis=1)), np.inf, np.square(part - means[best]).sum(axis=1))
                named[rows] = np.where(exact < least[rows], labels[best], named[rows])
                for i, sharp in enumerate(sharpness):
                    top = far.min(axis=1, keepdims=True)
                    top[np.isinf(top)] = 0
                    with np.errstate(divide="ignore"):
                        total = np.log(np.exp(-sharp / 2 * (far - top)).sum(axis=1)) - sharp / 2 * top[:, 0]
                    mass[rows, i] = np.logaddexp(mass[rows, i], total)
                least[rows] = np.minimum(exact, least[rows])
            new = {"predicted_label": pa.array(named, pa.string()), "nearest": pa.array(least), "mass": matrix_to_list(mass)}
            columns = [new.get(name, batch.column(i)) for i, name in enumerate(batch.schema.names)]
            yield pa.record_batch(columns, batch.schema.names)

    return run


def compare_with_classes(rows: DataFrame, classes: DataFrame, sharpness: list[float], others_only: bool = False) -> DataFrame:
    """``rows`` (with a vector ``z``) and, from ``classes`` (``label, centroid``), the nearest one.

    Adds ``predicted_label`` (ties to the smaller label), ``nearest`` (its squared distance) and
    ``mass``: for each sharpness ``s`` the logarithm of the sum of ``exp(-s/2 * squared distance)``
    over all classes. With ``others_only`` a row's own ``label`` is left out. Nothing is shuffled,
    and ``rows`` may be a stream; classes reach the tasks in blocks of ``CLASS_BLOCK``.
    """
    start = {
        "predicted_label": F.lit(None).cast("string"),
        "nearest": F.lit(FAR),
        "mass": F.array_repeat(F.lit(-FAR), len(sharpness)),
    }
    rows = rows.withColumns(start)
    schema, sharp = rows.schema, np.array(sharpness)

    def compared(rows, block):
        labels, means = np.array([r["label"] for r in block], object), np.array([r["centroid"] for r in block], float)
        return rows.mapInArrow(_compare(labels, means, sharp, others_only), schema)

    block = []
    for row in classes.select("label", "centroid").orderBy("label").toLocalIterator():
        block.append(row)
        if len(block) == CLASS_BLOCK:
            rows, block = compared(rows, block), []
    return compared(rows, block) if block else rows


def fit_sharpness(train: DataFrame, classes: DataFrame) -> float:
    """How sharply probability falls with distance, so that training rows find their own class.

    Each of up to ``CALIBRATION_ROWS`` rows is compared with its class's mean as it would be
    without that row. ``train`` holds ``sample_id, label, z``; classes of one row don't take part.
    """
    drawn = train.orderBy(F.xxhash64("sample_id"), "sample_id").limit(CALIBRATION_ROWS)
    sample = drawn.join(classes.where("n > 1").select("label", "n", "centroid"), "label")
    squares = F.aggregate(F.zip_with("z", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    own = squares * F.pow(F.col("n") / (F.col("n") - 1), F.lit(2))
    rows = compare_with_classes(sample.select("label", "z", own.alias("own")), classes, SHARPNESS, others_only=True)
    gains = []
    for i, sharp in enumerate(SHARPNESS):
        lead = F.get("mass", F.lit(i)) + F.lit(sharp / 2) * F.col("own")
        # log(1 + exp(lead)) without overflow
        gains.append(F.avg(-F.greatest(lead, F.lit(0.0)) - F.log1p(F.exp(-F.abs(lead)))).alias(f"g{i}"))
    found = rows.agg(*gains).first()
    return 1.0 if found[0] is None else SHARPNESS[int(np.argmax(found))]


def named_with_probability(rows: DataFrame, classes: DataFrame, sharpness: float) -> DataFrame:
    """``rows`` with ``predicted_label`` and its ``probability`` among all ``classes``."""
    found = compare_with_classes(rows, classes, [sharpness])
    chance = F.exp(F.lit(-sharpness / 2) * F.col("nearest") - F.get("mass", F.lit(0)))
    return found.withColumn("probability", F.least(chance, F.lit(1.0))).drop("nearest", "mass", "z")
