"""Whitening of embeddings: uncorrelated components of equal variance.

A vector's entries are first put on a grid, ``floor(1024 * entry) + 100000``,
so that sums over any number of rows are exact and reruns agree to the last bit.
One pass over the vectors sums them; a second sums the products of the centred
vectors, the scatter matrix. Only that matrix, whose size depends on the number of
dimensions alone, comes to the driver.

There it is factored by Cholesky with pivoting, which stops at the rank of the
data, and the triangular factor's columns are rotated in pairs (one-sided Jacobi)
until all are at right angles. Their squared lengths are then the eigenvalues of the scatter
and their directions its eigenvectors. The matrix is never squared or inverted,
so small eigenvalues keep their digits.

Vectors that are null, empty, or hold a null, non-finite or astronomically large
entry (beyond 2^40) take no part. If lengths differ, those of the most frequent length
(of several, the largest) are whitened and the others take no part. Repeated rows
count as often as they occur. Directions in which the data do not vary can't be scaled
to variance one and give no component, so a table of equal vectors has no result rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
#: Groups into which the tasks' matrices are added first.
BRANCHES = 1000


class Whitening(NamedTuple):
    """``rows`` vectors with sums ``total``; a unit vector in each column of ``directions``, and their variances."""

    rows: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float


def pivoted_cholesky(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``a[order][:, order] = factor @ factor.T``; as many columns as ``a`` has rank."""
    n = len(a)
    order, factor, left = np.arange(n), np.zeros((n, n)), np.diag(a).astype(np.float64)
    least = left.max(initial=0) * n * np.finfo(float).eps
    for k in range(n):
        p = k + int(left[k:].argmax())
        if left[p] <= least:
            return factor[:, :k], order
        for x in (order, left, factor):
            x[[k, p]] = x[[p, k]]
        factor[k, k] = np.sqrt(left[k])
        factor[k + 1:, k] = (a[order[k + 1:], order[k]] - factor[k + 1:, :k] @ factor[k, :k]) / factor[k, k]
        left[k + 1:] -= factor[k + 1:, k] ** 2
    return factor, order


def rotated(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that puts all its columns at right angles.

    A sweep rotates every pair of columns once. As in a tournament, each step takes
    pairs without a common column, so that all of them are rotated together.
    """
    x = np.ascontiguousarray(factor.T, np.float64)
    seats = np.arange(len(x) + len(x) % 2)
    for _ in range(sweeps):
        widest = 0.0
        for _ in range(len(seats) - 1):
            pairs = np.stack([seats[:len(seats) // 2], seats[::-1][:len(seats) // 2]])
            p, q = pairs[:, (pairs < len(x)).all(axis=0)]
            a, b = np.einsum("ij,ij->i", x[p], x[p]), np.einsum("ij,ij->i", x[q], x[q])
            c = np.einsum("ij,ij->i", x[p], x[q])
            slant = np.abs(c) / np.sqrt(np.maximum(a * b, np.finfo(float).tiny))
            widest = max(widest, slant.max(initial=0))
            turn = slant > tolerance
            p, q, a, b, c = p[turn], q[turn], a[turn], b[turn], c[turn]
            zeta = (b - a) / (2 * c)
            tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            x[p], x[q] = cosine * x[p] - sine * x[q], sine * x[p] + cosine * x[q]
            seats[1:] = np.roll(seats[1:], 1)
        if widest <= tolerance * 10:
            break
    return x.T


def principal(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a scatter matrix, as many as it has rank."""
    factor, order = pivoted_cholesky(scatter)
    columns = np.zeros_like(factor)
    columns[order] = rotated(factor)
    lengths = np.sqrt((columns ** 2).sum(axis=0))
    falling = np.argsort(-lengths, kind="stable")
    return lengths[falling] ** 2, columns[:, falling] / lengths[falling]


def on_grid(column: pa.Array) -> np.ndarray:
    """The vectors of a list column of doubles as a matrix of whole numbers."""
    entries = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return np.floor(1024 * entries).astype(np.int64) + 100_000


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of the rows that take part."""
    v = F.col("v")
    clean = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
             .where(v.isNotNull() & (F.size(v) > 0)
                    & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= float(2 ** 40)))))
    length = clean.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return clean.where(F.size(v) == (length["size"] if length else 0))


def matrix_sum(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum over all vectors of the matrix that ``part`` makes of some of them; None without vectors.

    Each task adds up its own vectors. The tasks' matrices are then added row by
    row, first within ``BRANCHES`` groups of tasks and then those of all groups, so
    that only one matrix comes to the driver, however many tasks there were.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(on_grid(batch["v"]))
                total = found if total is None else total + found
        if total is not None:
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array([task] * len(total), pa.int64()),
                                              pa.array(list(total), pa.list_(pa.from_numpy_dtype(total.dtype)))], ["row", "task", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, task, sums in zip(batch["row"].to_pylist(), batch["task"].to_pylist(), batch["sums"]):
                sums = np.asarray(sums.values)
                held[row, task] = held[row, task] + sums if (row, task) in held else sums
        for (row, task), sums in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), pa.array([task], pa.int64()),
                                              pa.array([sums], pa.list_(pa.from_numpy_dtype(sums.dtype)))], ["row", "task", "sums"])

    schema = f"row long, task long, sums array<{kind}>"
    parts = vectors.select("v").mapInArrow(collect, schema)
    for branch in (F.pmod("task", F.lit(BRANCHES)), F.lit(0).cast("long")):
        parts = parts.withColumn("task", branch).repartition("row", "task").mapInArrow(add, schema)
    rows = parts.toArrow().sort_by("row")
    return np.array(rows["sums"].to_pylist()) if len(rows) else None


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the first ``components`` directions from all ``vectors`` (``v``, of one length); None if there are none."""
    sums = matrix_sum(vectors, lambda x: np.hstack([x.sum(axis=0), len(x)])[None], "bigint")
    if sums is None:
        return None
    rows, total = int(sums[0, -1]), sums[0, :-1]

    def products(x: np.ndarray) -> np.ndarray:
        gap = centred(x, rows, total)
        return gap.T @ gap

    scatter = matrix_sum(vectors, products, "double")
    values, directions = principal(scatter)
    return Whitening(rows, total, directions[:, :components], values[:components] / rows, float(np.trace(scatter)) / rows)


def centred(x: np.ndarray, rows: int, total: np.ndarray) -> np.ndarray:
    """``x`` less the mean of ``rows`` vectors with sums ``total``; whole numbers are taken off first, exactly."""
    return (x - total // rows) - total % rows / rows


def project(x: np.ndarray, model: Whitening) -> np.ndarray:
    return centred(x, model.rows, model.total) @ model.directions / np.sqrt(model.variances)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``vec_id, embedding`` and component.

    Columns: ``vec_id``; ``component``, from 1 by falling variance; ``n``, the vectors fitted;
    ``deviation``, the vector's squared distance from the mean on the grid, times ``n`` squared (null
    beyond a 64-bit integer); ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, how far the covariance of ``whitened`` is from the identity, as measured over all vectors.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    clean = usable(vectors)
    model = fit(clean, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    # Centred vectors project to centred values, so their products give the covariance.
    spread = matrix_sum(clean, lambda x: project(x, model).T @ project(x, model), "double") / model.rows
    error = float(np.abs(spread - np.eye(len(spread))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = on_grid(batch["v"]), len(model.variances)
            large = ((centred(x, model.rows, model.total) * model.rows) ** 2).sum(axis=1) > 9.2e18
            deviation = pa.array(((x * model.rows - model.total) ** 2).sum(axis=1), mask=large)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.rows)), deviation.take(each), pa.array(project(x, model).ravel()),
                 pa.array(np.tile(model.variances / model.trace, len(x))), pa.array(np.full(len(each), error))], names)

    return clean.select(F.col("vec_id").cast("long"), "v").mapInArrow(rows, schema)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every vector of a folder."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
