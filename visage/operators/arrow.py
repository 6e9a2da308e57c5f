"""Conversions between Arrow list columns and NumPy matrices, for Arrow-batched stages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Projections are computed in blocks of this many rows, padded with zeros. A BLAS call
# of fixed shape gives every row the same arithmetic wherever it sits in a batch, so
# equal inputs always give bit-equal outputs.
BLOCK_ROWS = 64
# Bytes of a batch that are turned into wider values (doubles, text) at once.
PIECE_BYTES = 4 * 1024 * 1024


def pieces(batches):
    """The rows of Arrow ``batches`` in pieces of about ``PIECE_BYTES``, one row at least, so that
    what a task makes of a piece stays small however many rows a batch holds."""
    for batch in batches:
        rows = max(1, PIECE_BYTES * batch.num_rows // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def list_to_matrix(column, d: int, keys=None) -> np.ndarray:
    """A list column whose rows all hold ``d`` finite values, as an ``n x d`` float64 matrix.

    Any other row raises an error; with ``keys`` (a column of row ids) the error names the
    first such row and the first reason that applies: ``null``, ``length``, ``null_value``
    or ``non_finite``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return np.zeros((0, d))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    nulls = column.is_null().to_numpy(zero_copy_only=False)
    bad_length = ~nulls & (lengths != d)
    if nulls.any() or bad_length.any():
        row = int(np.argmax(nulls | bad_length))
        _invalid(keys, row, "null" if nulls[row] else "length")
    flat = column.flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(n, d)
    finite = np.isfinite(values)
    if not finite.all():
        row = int(np.argmin(finite.all(axis=1)))
        null_values = flat.slice(row * d, d).null_count
        _invalid(keys, row, "null_value" if null_values else "non_finite")
    return values


def vector_problems(column, d: int):
    """Per row of a list column: ``(reasons, lengths)``. ``reasons[i]`` is the first of
    ``null``, ``length``, ``null_value``, ``non_finite`` that applies, or ``None`` for a
    valid ``d``-value vector; ``lengths[i]`` is the row's length (-1 when null)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    nulls = column.is_null().to_numpy(zero_copy_only=False)
    lengths = np.where(nulls, -1, column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    reasons = np.full(n, None, dtype=object)
    reasons[nulls] = "null"
    reasons[~nulls & (lengths != d)] = "length"
    sized = np.nonzero(~nulls & (lengths == d))[0]
    if len(sized):
        values = column.take(pa.array(sized)).flatten()
        null_rows = values.is_null().to_numpy(zero_copy_only=False).reshape(len(sized), d).any(axis=1)
        finite = np.isfinite(values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(sized), d)).all(axis=1)
        reasons[sized[null_rows]] = "null_value"
        reasons[sized[~null_rows & ~finite]] = "non_finite"
    return reasons, lengths


def _invalid(keys, row: int, reason: str) -> None:
    where = f"row {keys[row].as_py()}" if keys is not None else f"batch row {row}"
    raise ValueError(f"invalid vector in {where}: {reason}")


def matrix_to_list(matrix: np.ndarray) -> pa.ListArray:
    """An ``n x k`` matrix as an Arrow ``list<double>`` column."""
    matrix = np.ascontiguousarray(matrix, dtype=np.float64)
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1)))


def project_rows(centred: np.ndarray, basis_t: np.ndarray) -> np.ndarray:
    """``centred @ basis_t`` in fixed-shape blocks (see ``BLOCK_ROWS``)."""
    n = centred.shape[0]
    out = np.empty((n, basis_t.shape[1]))
    block = np.zeros((BLOCK_ROWS, centred.shape[1]))
    for start in range(0, n, BLOCK_ROWS):
        stop = min(start + BLOCK_ROWS, n)
        block[: stop - start] = centred[start:stop]
        block[stop - start :] = 0.0
        out[start:stop] = (block @ basis_t)[: stop - start]
    return out
