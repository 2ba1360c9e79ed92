"""Whitening of embedding vectors by their leading principal components.

Spark sums the covariance of all distinct vectors, centred before multiplying; only that matrix, whose size depends
on the width of the vectors alone, reaches the driver. There Householder reflections make it tridiagonal,
Sturm counts bisect its leading eigenvalues, and inverse iteration finds their eigenvectors. The projection
on these is broadcast to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.session import checkpoint

STEPS, OFFSET = 64, 1_000_000  # vectors count in steps of 1/STEPS, moved up by OFFSET
CLUSTER = 1e-3  # eigenvalues closer than this share of the largest get their vectors made orthogonal
FARTHEST = 1e12  # entries count as at most so many steps
LONGEST = 2.0**63

_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflection vectors of a symmetric matrix made tridiagonal."""
    a, reflections = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - v * (v @ p)
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling. The signs of the Sturm sequence
    at x tell how many eigenvalues lie below x; every interval is halved until no number lies between its ends."""
    radius = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    low, high = np.full(count, (diagonal - radius).min()), np.full(count, (diagonal + radius).max())
    least = np.finfo(float).eps * max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny) * 1e-3
    above = len(diagonal) - np.arange(count)  # so many eigenvalues are at most the wanted one
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        below, pivot = np.zeros(count, int), np.ones(count)
        for i, d in enumerate(diagonal):
            pivot = d - middle - (off[i - 1] ** 2 / pivot if i else 0.0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below >= above, low, middle), np.where(below >= above, middle, high)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves (T - shift) x = right for all shifts at once (a column each), with row exchanges."""
    n, x = len(diagonal), right.copy()
    upper = np.zeros((3, n, len(shifts)))  # each row's first three entries from its pivot on
    row = np.stack([diagonal[0] - shifts, np.full(len(shifts), off[0] if n > 1 else 0.0), np.zeros(len(shifts))])
    for i in range(n - 1):
        after = np.stack([np.full(len(shifts), off[i]), diagonal[i + 1] - shifts, np.full(len(shifts), off[i + 1] if i + 2 < n else 0.0)])
        swap = np.abs(after[0]) > np.abs(row[0])
        first, second = np.where(swap, after, row), np.where(swap, row, after)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        first[0] = np.where(np.abs(first[0]) < least, least, first[0])
        factor = second[0] / first[0]
        upper[:, i] = first
        x[i + 1] -= factor * x[i]
        row = np.stack([second[1] - factor * first[1], second[2] - factor * first[2], np.zeros(len(shifts))])
    upper[:, -1] = np.where(np.abs(row) < least, least, row)
    for i in range(n - 1, -1, -1):
        x[i] -= (upper[1, i] * x[i + 1] if i + 1 < n else 0.0) + (upper[2, i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] /= upper[0, i]
        x /= np.maximum(1.0, np.abs(x).max(axis=0) * 1e-100)
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, reflections: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvectors (columns) of the full matrix for the given eigenvalues, by inverse iteration. Vectors
    of eigenvalues that lie close together are made orthogonal to each other in every step."""
    scale = max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    least = np.finfo(float).eps * scale
    shifts = values - least * np.arange(len(values))  # equal eigenvalues get different shifts
    groups = np.cumsum(np.concatenate(([0], values[:-1] - values[1:] > CLUSTER * scale)))
    x = np.random.default_rng(1).uniform(0.5, 1.5, (len(diagonal), len(values)))
    for _ in range(5):
        x = _solve(diagonal, off, shifts, x, least)
        x /= np.linalg.norm(x, axis=0)
        for g in np.unique(groups[: len(values)]):
            same = np.flatnonzero(groups == g)
            for i, column in enumerate(same):
                for _ in range(2):
                    x[:, column] -= x[:, same[:i]] @ (x[:, same[:i]].T @ x[:, column])
                x[:, column] /= np.linalg.norm(x[:, column])
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        x[k + 1 :] -= 2 * np.outer(v, v @ x[k + 1 :])
    return x


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """steps - sums / n, from whole numbers as far as they go."""
    return (steps - sums // n).astype(float) - (sums % n) / n


def _sums(fit: DataFrame, width: int) -> np.ndarray:
    """Sum of all vectors of ``fit``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(batch.column(0)).sum(axis=0) for batch in batches), np.zeros(width, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total)], names=["place", "total"])

    found = fit.select("steps").mapInArrow(partial, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
    return found.toArrow().sort_by("place")["total"].to_numpy()


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of all rows of ``fit`` on the columns of ``projection``. Each task sums its
    rows; the sums are added up by matrix row."""
    width = projection.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _centred(_matrix(batch.column(0)), n, sums) @ projection
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "values"])

    def added(group: pa.Table) -> pa.Table:
        return pa.table({"row": group["row"][:1], "values": pa.array([_matrix(group["values"].combine_chunks()).sum(axis=0)], pa.list_(pa.float64()))})

    found = fit.select("steps").mapInArrow(partial, "row int, values array<double>").groupBy("row").applyInArrow(added, "row int, values array<double>")
    found = found.toArrow().sort_by("row")
    return _matrix(found["values"].combine_chunks()) / n


def _project(n: int, sums: np.ndarray, projection: np.ndarray, explained: np.ndarray, error: float):
    count = projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch["steps"])
            centred = _centred(steps, n, sums)
            far = (centred * n).__pow__(2).sum(axis=1) >= LONGEST * 0.999
            deviation = ((n * (steps - sums // n) - sums % n) ** 2).sum(axis=1)
            rows = len(steps)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), count)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)), pa.array(np.repeat(deviation, count), mask=np.repeat(far, count)),
                    pa.array((centred @ projection).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def _whiten(rows: DataFrame, fit: DataFrame, width: int, components: int) -> DataFrame:
    n, sums = fit.count(), _sums(fit, width)
    covariance = _covariance(fit, n, sums, np.eye(width))
    diagonal, off, reflections = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(components, width))
    values = values[values > max(values[0], 0) * width * 1e-13]
    projection = eigenvectors(diagonal, off, values, reflections) / np.sqrt(values)
    error = np.abs(_covariance(fit, n, sums, projection) - np.eye(len(values))).max() if len(values) else 0.0
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    return rows.mapInArrow(_project(n, sums, projection, explained, float(error)), _SCHEMA)


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 16) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding; other columns are ignored) and each leading component:
    vec_id, component (from 1), n (distinct vectors), deviation (squared distance of n times the vector
    from the sum of all, in steps; NULL beyond 64 bits), whitened, explained (share of the variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity).

    Rows whose vector is NULL, empty or holds NULL, NaN or infinite entries are left out. Repeated vectors
    count once in the covariance. Vectors of different widths are whitened apart. Components without any
    variance are left out, so equal vectors only, or an empty table, give no rows.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    within = lambda c: F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), c.cast("double") * STEPS))
    steps = F.transform("embedding", lambda c: F.floor(within(c)) + OFFSET)
    rows = vectors.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), steps.alias("steps"))
    distinct = checkpoint(spark, rows.select("steps").distinct(), "whitening")
    widths = [r[0] for r in distinct.select(F.size("steps")).distinct().collect()]
    parts = [_whiten(rows.where(F.size("steps") == w), distinct.where(F.size("steps") == w), w, components) for w in sorted(widths)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], _SCHEMA)
