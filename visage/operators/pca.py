"""Principal component analysis of sample vectors.

The fit is centred and unscaled: the mean over all rows, the covariance with divisor
N - 1, eigenvalues in descending order, and each component a unit eigenvector whose
largest-magnitude entry is positive (lowest index on ties).

Scale: the data is read once. Every task folds its rows into a d x d moment matrix with
BLAS inside an Arrow-batched stage; each task reads many input partitions, so there are
few partial matrices for Spark to shuffle and sum; only the d x d
covariance reaches the driver (6.5 MB at d = 900), however many rows there are.
Projection ships the k x d basis to the tasks and never shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visage.functions.vectors import require_valid_vector, vector_problem
from visage.operators.arrow import list_to_matrix, matrix_to_list, pieces, project_rows, vector_problems

BASIS_SCHEMA = T.StructType(
    [
        T.StructField("component", T.IntegerType()),
        T.StructField("eigenvalue", T.DoubleType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
    ]
)

# Input partitions that one task of a fit reads at most, once every core has a task.
FOLDED_PARTITIONS = 32


@dataclass
class PcaBasis:
    """A fitted basis held on the driver: the mean and the kept components."""

    mean: np.ndarray  # (d,)
    numbers: np.ndarray  # (k,) component numbers, 1-based
    eigenvalues: np.ndarray  # (k,)
    components: np.ndarray  # (k, d), one unit vector per row
    n_rows: int = 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(0, None, self.mean.tolist())]
        rows += [
            (int(c), float(e), v.tolist())
            for c, e, v in zip(self.numbers, self.eigenvalues, self.components)
        ]
        return spark.createDataFrame(rows, BASIS_SCHEMA)

    @staticmethod
    def from_frame(basis: DataFrame) -> "PcaBasis":
        rows = sorted(basis.select("component", "eigenvalue", "vector").collect(), key=lambda r: r[0])
        if not rows or rows[0][0] != 0:
            raise ValueError("a basis needs its mean as component 0")
        mean = np.asarray(rows[0][2], dtype=np.float64)
        comps = rows[1:]
        d = mean.shape[0]
        return PcaBasis(
            mean=mean,
            numbers=np.array([r[0] for r in comps], dtype=np.int64),
            eigenvalues=np.array([r[1] for r in comps], dtype=np.float64),
            components=np.array([r[2] for r in comps], dtype=np.float64).reshape(len(comps), d),
        )

    def drop_leading(self, n: int) -> "PcaBasis":
        keep = self.numbers > n
        return PcaBasis(self.mean, self.numbers[keep], self.eigenvalues[keep], self.components[keep], self.n_rows)


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so that its largest-magnitude entry is positive (lowest index on ties)."""
    idx = np.argmax(np.abs(vectors), axis=1)
    signs = np.where(vectors[np.arange(vectors.shape[0]), idx] < 0, -1.0, 1.0)
    return vectors * signs[:, None]


PARTIALS_SCHEMA = "row int, values array<double>, k bigint, reason string, n_values int"


def _moment_partials(d: int, shift: np.ndarray, divert: bool = False):
    """Per partition: row count, sum and cross-product matrix of ``x - shift``.

    Output rows ``0..d-1`` hold the cross-product matrix, row ``d`` the sum and row
    ``d + 1`` the count (in every slot). Shifting by one data row keeps the later
    subtraction of the squared mean from cancelling digits. An invalid vector fails the
    task, unless ``divert``: then it is left out and comes back as a row ``-1`` with its
    key, reason and length.
    """

    def run(batches):
        n = 0
        total = np.zeros(d)
        cross = np.zeros((d, d))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys, column = batch.column(0), batch.column(1)
            if divert:
                reasons, lengths = vector_problems(column, d)
                ok = np.equal(reasons, None)
                bad = np.nonzero(~ok)[0]
                if len(bad):
                    yield _problem_rows(keys, reasons, lengths, bad)
                    good = pa.array(np.nonzero(ok)[0])
                    keys, column = keys.take(good), column.take(good)
                if len(column) == 0:
                    continue
            x = list_to_matrix(column, d, keys) - shift
            n += x.shape[0]
            total += x.sum(axis=0)
            cross += x.T @ x
        if n == 0:
            return
        values = np.vstack([cross, total[None, :], np.full((1, d), float(n))])
        rows = pa.array(np.arange(d + 2, dtype=np.int32))
        empty = pa.nulls(d + 2)
        yield pa.RecordBatch.from_arrays(
            [rows, matrix_to_list(values), empty.cast(pa.int64()), empty.cast(pa.string()), empty.cast(pa.int32())],
            names=["row", "values", "k", "reason", "n_values"],
        )

    return run


def _problem_rows(keys, reasons, lengths, bad) -> pa.RecordBatch:
    n_values = np.where(lengths[bad] < 0, 0, lengths[bad]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(bad), -1, dtype=np.int32)),
            pa.nulls(len(bad), pa.list_(pa.float64())),
            keys.take(pa.array(bad)),
            pa.array(list(reasons[bad]), pa.string()),
            pa.array(n_values, mask=lengths[bad] < 0),
        ],
        names=["row", "values", "k", "reason", "n_values"],
    )


def folding_tasks(df: DataFrame) -> DataFrame:
    """``df`` with up to ``FOLDED_PARTITIONS`` input partitions merged into one task.

    Each task of a folding stage returns one ``d``-row partial matrix (6.5 MB at d = 900),
    so fewer tasks mean fewer partials to shuffle and sum. The task count follows the input
    and is never below the core count at the start: a task's share of the data stays
    bounded when a job starts on few cores and gets more later. Merging is a narrow step
    (no shuffle).
    """
    parts = df.rdd.getNumPartitions()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(parts / FOLDED_PARTITIONS))
    return df.coalesce(tasks) if parts > tasks else df


def vector_moments(samples: DataFrame, vector: str, d: int, key: str = "sample_id", quarantine: str | None = None):
    """``(n, mean, covariance)`` of the vectors, from one pass over the data.

    An invalid vector (null, wrong length, null or non-finite element) fails the job,
    naming the row; the check runs on the batches the task already holds. With
    ``quarantine``, invalid rows are left out of the fit instead and written to that path
    as ``(key, reason, n_values)``, from the same pass.
    """
    checked = samples.select(F.col(key).alias("k"), F.col(vector).alias("v"))
    divert = quarantine is not None
    first_from = checked.where(vector_problem("v", d).isNull()) if divert else checked
    shift = _first_vector(first_from, d)
    partials = folding_tasks(checked).mapInArrow(_moment_partials(d, shift, divert), PARTIALS_SCHEMA)
    if divert:
        # the stage's output is small (partial matrices and quarantined keys); both the
        # quarantine table and the sums read it from the cache
        partials = partials.persist()
    try:
        if divert:
            partials.where(F.col("row") < 0).select(
                F.col("k").alias(key), "reason", "n_values"
            ).write.mode("errorifexists").parquet(quarantine)
        summed = (
            partials.where(F.col("row") >= 0).groupBy("row")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
            .collect()
        )
    finally:
        if divert:
            partials.unpersist()
    by_row = {r["row"]: np.asarray(r["values"], dtype=np.float64) for r in summed}
    n = int(round(by_row[d + 1][0]))
    total = by_row[d]
    cross = np.vstack([by_row[i] for i in range(d)])
    mean = shift + total / n
    cov = (cross - np.outer(total, total) / n) / (n - 1) if n > 1 else np.zeros((d, d))
    cov = (cov + cov.T) / 2.0
    return n, mean, cov


def _first_vector(checked: DataFrame, d: int) -> np.ndarray:
    """The vector of the first ``(k, v)`` row, which must be valid; an error without rows."""
    first = checked.first()
    if first is None:
        raise ValueError("no rows to fit")
    column = pa.array([first["v"]], pa.list_(pa.float64()))
    return list_to_matrix(column, d, pa.array([first["k"]]))[0]


def check_k(k: int, n: int, d: int) -> None:
    if k < 1 or k > min(n - 1, d):
        raise ValueError(f"k = {k} must be between 1 and min(N - 1, d) = {min(n - 1, d)}")


def eigen_basis(n: int, mean: np.ndarray, cov: np.ndarray, k: int) -> PcaBasis:
    """The top ``k`` eigenpairs of a covariance matrix, descending, signs fixed."""
    d = mean.shape[0]
    check_k(k, n, d)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values, kind="stable")[::-1][:k]
    comps = fix_signs(vectors[:, order].T.copy())
    return PcaBasis(mean, np.arange(1, k + 1), values[order].copy(), comps, n)


def fit_basis(samples: DataFrame, k: int, vector: str = "pixels", d: int = 900, key: str = "sample_id", quarantine: str | None = None) -> PcaBasis:
    """The top ``k`` components of the vectors; see :func:`vector_moments` for
    ``quarantine``."""
    n, mean, cov = vector_moments(samples, vector, d, key, quarantine)
    return eigen_basis(n, mean, cov, k)


def pca_fit(samples: DataFrame, k: int = 63, vector: str = "pixels", d: int = 900, key: str = "sample_id") -> DataFrame:
    """The fitted basis as a table: component 0 is the mean (null eigenvalue), then 1..k."""
    return fit_basis(samples, k, vector, d, key).to_frame(samples.sparkSession)


def drop_leading_components(basis: DataFrame, n: int = 3) -> DataFrame:
    """Remove components 1..n, keeping the mean and the later components' numbers."""
    k = basis.where(F.col("component") > 0).count()
    if n >= k:
        raise ValueError(f"cannot drop {n} of {k} components")
    return basis.where(~F.col("component").between(1, n))


def _as_basis(basis) -> PcaBasis:
    return basis if isinstance(basis, PcaBasis) else PcaBasis.from_frame(basis)


def _passthrough_schema(df: DataFrame, keep, extra: T.StructField) -> T.StructType:
    fields = [df.schema[c] for c in keep]
    return T.StructType(fields + [extra])


def pca_project(samples: DataFrame, basis, vector: str = "pixels", out: str = "z", keep=None, key: str = "sample_id") -> DataFrame:
    """Add ``out``: the dot product of every kept component with ``vector - mean``."""
    b = _as_basis(basis)
    d = b.mean.shape[0]
    keep = list(keep) if keep is not None else [c for c in samples.columns if c != vector]
    shared = samples.sparkSession.sparkContext.broadcast((b.mean, np.ascontiguousarray(b.components.T)))
    vec_pos = len(keep)

    def run(batches):
        mean, basis_t = shared.value
        for batch in pieces(batches):
            x = list_to_matrix(batch.column(vec_pos), d, batch.column(vec_pos + 1))
            z = project_rows(x - mean, basis_t)
            cols = [batch.column(i) for i in range(vec_pos)] + [matrix_to_list(z)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [out])

    checked = samples.select(*keep, F.col(vector), F.col(key).alias("_key"))
    schema = _passthrough_schema(samples, keep, T.StructField(out, T.ArrayType(T.DoubleType())))
    return checked.mapInArrow(run, schema)


def pca_reconstruct(scores: DataFrame, basis, z: str = "z", add_mean: bool = False, out: str = "recovered", keep=None) -> DataFrame:
    """Map scores back to vector space: ``z U``, plus the mean when ``add_mean``."""
    b = _as_basis(basis)
    k = b.components.shape[0]
    keep = list(keep) if keep is not None else [c for c in scores.columns if c != z]
    shared = scores.sparkSession.sparkContext.broadcast((b.components, b.mean))
    pos = len(keep)

    def run(batches):
        comps, mean = shared.value
        for batch in batches:
            zz = list_to_matrix(batch.column(pos), k)
            r = project_rows(zz, comps)
            if add_mean:
                r = r + mean
            cols = [batch.column(i) for i in range(pos)] + [matrix_to_list(r)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [out])

    schema = _passthrough_schema(scores, keep, T.StructField(out, T.ArrayType(T.DoubleType())))
    return scores.select(*keep, z).mapInArrow(run, schema)


def reconstruction_rmse(samples: DataFrame, basis, vector: str = "pixels", key: str = "sample_id") -> DataFrame:
    """Root mean squared error of rebuilding every value from the basis, without and with the mean.

    Returns ``(add_mean, k, n_rows, rmse)``; partial sums are formed per partition and
    added up by Spark, so no row leaves its task.
    """
    b = _as_basis(basis)
    d = b.mean.shape[0]
    k = int(b.components.shape[0])
    mean, basis_t, comps = b.mean, np.ascontiguousarray(b.components.T), b.components

    def run(batches):
        n = 0
        sq = np.zeros(2)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = list_to_matrix(batch.column(1), d, batch.column(0))
            z = project_rows(x - mean, basis_t)
            r = project_rows(z, comps)
            sq[0] += float(np.square(r - x).sum())
            sq[1] += float(np.square(r + mean - x).sum())
            n += x.shape[0]
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([False, True]), pa.array([n, n], pa.int64()), pa.array(sq)],
                names=["add_mean", "n_rows", "sq"],
            )

    checked = samples.select(F.col(key).alias("k"), F.col(vector).alias("v"))
    partial = checked.mapInArrow(run, "add_mean boolean, n_rows bigint, sq double")
    return (
        partial.groupBy("add_mean")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("sq").alias("sq"))
        .select(
            "add_mean",
            F.lit(k).alias("k"),
            "n_rows",
            F.sqrt(F.col("sq") / (F.col("n_rows") * F.lit(d))).alias("rmse"),
        )
    )


def component_gallery(basis: DataFrame, h: int = 30, w: int = 30) -> DataFrame:
    """The mean and every component as an ``h`` x ``w`` gray panel, one row per pixel.

    Each panel is min-max scaled on its own to 0..255, rounding half up; a constant
    panel is all 0.
    """
    lo, hi = F.array_min("vector"), F.array_max("vector")
    panels = basis.select(
        F.col("component").alias("panel"),
        F.when(F.col("component") == 0, F.lit("Mean"))
        .otherwise(F.concat(F.lit("PC"), F.col("component").cast("string")))
        .alias("title"),
        "vector",
        lo.alias("lo"),
        hi.alias("hi"),
    )
    cells = panels.select("panel", "title", "lo", "hi", F.posexplode("vector").alias("pos", "value"))
    span = F.col("hi") - F.col("lo")
    gray = F.when(span == 0, F.lit(0)).otherwise(
        F.floor(F.lit(255.0) * (F.col("value") - F.col("lo")) / span + F.lit(0.5)).cast("int")
    )
    return cells.select(
        "panel",
        "title",
        (F.col("pos") / F.lit(w)).cast("int").alias("row"),
        (F.col("pos") % F.lit(w)).cast("int").alias("col"),
        "value",
        gray.alias("gray"),
    )


def mean_vector(samples: DataFrame, vector: str = "pixels", d: int = 900, key: str = "sample_id") -> DataFrame:
    """One row ``(n, mean)``: the row count and the element-wise mean of all vectors."""
    checked = samples.select(require_valid_vector(vector, d, key).alias("v"))
    summary = Summarizer.metrics("mean", "count").summary(array_to_vector("v")).alias("s")
    return checked.select(summary).select(
        F.col("s.count").alias("n"), vector_to_array(F.col("s.mean")).alias("mean")
    )


def _covariance_times(d: int, shift: np.ndarray, q: np.ndarray):
    """Per partition: ``(x - shift)' ((x - shift) q)`` as rows ``0..d-1`` of ``l`` values,
    then row ``d`` with the ``d`` sums of ``x - shift`` and row ``d + 1`` with the count."""
    l = q.shape[1]

    def run(batches):
        acc = np.zeros((d, l))
        total = np.zeros(d)
        n = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            xc = list_to_matrix(batch.column(1), d, batch.column(0)) - shift
            acc += xc.T @ (xc @ q)
            total += xc.sum(axis=0)
            n += xc.shape[0]
        if n:
            rows = pa.array(np.arange(d + 2, dtype=np.int32))
            values = pa.concat_arrays(
                [matrix_to_list(acc), matrix_to_list(total[None, :]), matrix_to_list(np.array([[float(n)]]))]
            )
            yield pa.RecordBatch.from_arrays([rows, values], names=["row", "values"])

    return run


def _covariance_product(checked: DataFrame, d: int, shift: np.ndarray, q: np.ndarray):
    """``(n, mean, C q)`` for the covariance ``C`` (divisor ``n - 1``), in one pass."""
    parts = folding_tasks(checked).mapInArrow(_covariance_times(d, shift, q), "row int, values array<double>")
    summed = parts.groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values")
    ).collect()
    by_row = {r["row"]: np.asarray(r["values"], dtype=np.float64) for r in summed}
    n = int(round(by_row[d + 1][0]))
    total = by_row[d]
    raw = np.vstack([by_row[i] for i in range(d)])
    centre = total / n
    # (x - shift) = (x - mean) + centre, so the centred product loses n centre (centre' q)
    product = (raw - n * np.outer(centre, centre @ q)) / (n - 1)
    return n, shift + centre, product


def fit_basis_randomized(
    samples: DataFrame,
    k: int,
    vector: str = "pixels",
    d: int = 900,
    key: str = "sample_id",
    block: int | None = None,
    max_passes: int = 30,
    tolerance: float = 1e-5,
    seed: int = 0,
) -> PcaBasis:
    """Leading ``k`` components by a randomized block Krylov method on the covariance.

    Each pass over the data returns ``C Q`` for the newest ``d x block`` block ``Q`` of a
    Krylov space grown from a random start, so the driver holds ``d x (passes * block)``
    values and the ``d x d`` covariance is never formed: the method for vectors too wide
    for an exact fit. ``block`` defaults to ``3 k``: a wider block needs fewer passes, and
    each pass costs a full read of the data. The first pass also yields the row count and
    the mean. After every pass the Rayleigh-Ritz values of the whole space are formed; the
    fit stops when each of the top ``k`` changes by less than ``tolerance`` of itself, or
    when the space fills ``d``. A fit that does neither within ``max_passes`` raises an error.
    """
    # kept in memory where it fits; partitions that do not fit are read again from the
    # (compressed) source on every pass rather than spilled to local disks
    checked = samples.select(F.col(key).alias("k"), F.col(vector).alias("v")).persist(StorageLevel.MEMORY_ONLY)
    try:
        # shifting by one data row keeps the centring from cancelling digits
        shift = _first_vector(checked, d)
        b = min(d, block if block is not None else 3 * k)
        rng = np.random.default_rng(seed)
        q, _ = np.linalg.qr(rng.standard_normal((d, b)))
        n, mean, y = _covariance_product(checked, d, shift, q)
        check_k(k, n, d)
        blocks, images = [q], [y]
        previous = values = ritz = None
        space = None
        for _ in range(max_passes):
            space = np.hstack(blocks)
            small = space.T @ np.hstack(images)
            vals, w = np.linalg.eigh((small + small.T) / 2.0)
            order = np.argsort(vals)[::-1]
            values, ritz = vals[order], w[:, order]
            top = values[:k]
            if previous is not None and np.all(np.abs(top - previous) <= tolerance * np.abs(top)):
                break
            previous = top
            rest = d - space.shape[1]
            if rest <= 0:
                break
            nxt = images[-1] - space @ (space.T @ images[-1])
            nxt = nxt - space @ (space.T @ nxt)
            nq, rr = np.linalg.qr(nxt[:, : min(b, rest)])
            keep = np.abs(np.diag(rr)) > 1e-10 * max(1.0, float(np.abs(rr).max()))
            if not keep.any():
                break
            blocks.append(nq[:, keep])
            images.append(_covariance_product(checked, d, mean, blocks[-1])[2])
        else:
            raise RuntimeError(f"the components did not settle within {max_passes} passes; allow more passes or a wider block")
        comps = fix_signs((space @ ritz[:, :k]).T.copy())
        return PcaBasis(mean, np.arange(1, k + 1), values[:k].copy(), comps, n)
    finally:
        checked.unpersist()


def pca_fit_randomized(samples: DataFrame, k: int = 63, vector: str = "pixels", d: int = 900, key: str = "sample_id") -> DataFrame:
    """The leading components from :func:`fit_basis_randomized`, as a basis table."""
    return fit_basis_randomized(samples, k, vector, d, key).to_frame(samples.sparkSession)
