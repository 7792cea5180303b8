"""Whitening of embeddings: new coordinates without correlation and of equal spread.

Tasks add up the covariance in parts, already centred, and only a matrix of dimensions times
dimensions reaches the driver. There it is made tridiagonal by reflections; the leading
eigenvalues are found by bisection, counting those below a bound, and their vectors by inverse
iteration. The projection onto them goes back to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanwise.llm.common import named, stored

BATCH = 4096  # vectors that are multiplied together
SMALLEST = 1e-12  # share of the largest eigenvalue under which a component is only rounding


@dataclass(frozen=True)
class Whitening:
    """A fitted projection. components holds a unit vector in each row, by falling eigenvalue."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def _reflected(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the symmetric matrix made tridiagonal by Householder
    reflections, and their product Q: matrix = Q T Q'."""
    a, size = matrix.copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def _below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each bound: the negative terms of the Sturm sequence."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    term = diagonal[0] - bounds
    count = (term < 0).astype(int)
    for value, off in zip(diagonal[1:], beside):
        term = np.where(np.abs(term) < least, -least, term)
        term = value - bounds - off * off / term
        count += term < 0
    return count


def _leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues, falling, each halved in on until its bounds meet."""
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    wanted = len(diagonal) - np.arange(count)  # eigenvalues below a bound over the i-th largest
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        over = _below(diagonal, beside, middle) >= wanted
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray) -> np.ndarray:
    """x of T x = right for a tridiagonal T with entries around 1, eliminated with row exchanges."""
    size = len(diagonal)
    rows = np.zeros((size, 3))  # the diagonal and the two places right of it
    rows[:, 0], rows[:-1, 1] = diagonal, beside
    x, small = right.copy(), np.finfo(float).eps
    for i in range(size - 1):
        below = np.array([beside[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below[0] / rows[i, 0] if rows[i, 0] else 0.0
        rows[i + 1] = np.append(below[1:] - factor * rows[i, 1:], 0)
        x[i + 1] -= factor * x[i]
    for i in range(size - 1, -1, -1):
        known = rows[i, 1] * (x[i + 1] if i + 1 < size else 0) + rows[i, 2] * (x[i + 2] if i + 2 < size else 0)
        x[i] = (x[i] - known) / (rows[i, 0] if abs(rows[i, 0]) > small else small)
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and a unit vector for each, as
    rows. Vectors whose eigenvalues lie close together are kept at right angles."""
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, beside, q = _reflected(matrix / scale)
    values = _leading_values(diagonal, beside, count)
    draw, vectors = np.random.default_rng(0), np.zeros((count, len(matrix)))
    close = 1e-3 * np.abs(values).max()
    first = 0  # of the cluster
    for i, value in enumerate(values):
        first = i if i and values[i - 1] - value > close else first
        vector = draw.standard_normal(len(matrix))
        for _ in range(5):
            vector = _solved(diagonal - value, beside, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector -= vectors[first:i].T @ (vectors[first:i] @ vector)
        vectors[i] = vector / np.linalg.norm(vector)
    return values * scale, vectors @ q.T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(vectors: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Vectors less their mean. Whole parts are taken off first, so that large means cost no digits."""
    whole = sums // count
    return (vectors - whole).astype(float) - (sums - whole * count) / count


def covariance(vectors: DataFrame, sums: np.ndarray, count: int) -> np.ndarray:
    """The covariance (divisor: count) of the column `vector`, centred before multiplying. Each
    task sends one matrix, and its entries are added up in parallel."""
    size = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = centred(_matrix(batch.column(0).slice(start, BATCH)), sums, count)
                total += part.T @ part
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "entries"])

    parts = vectors.select("vector").mapInArrow(run, "i int, entries array<double>")
    cells = parts.select("i", F.posexplode("entries").alias("j", "entry")).groupBy("i", "j").agg(F.sum("entry").alias("entry"))
    found = np.zeros((size, size))
    for row in cells.collect():  # dimensions x dimensions rows
        found[row.i, row.j] = row.entry / count
    return found


def usable(vector: Column) -> Column:
    """Neither null nor empty nor holding anything that is no finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 16) -> tuple[Whitening | None, DataFrame]:
    """The projection onto the leading components, and the vectors that it was learned from:
    each distinct usable one once, so that copies don't weigh more. Without any it is None.
    Components without spread are left out. All vectors must have the same number of entries."""
    fit = stored(vectors.where(usable(named(vector_col))).select(named(vector_col).alias("vector")).distinct(), "distinct-vectors")
    kind = fit.schema["vector"].dataType.elementType.simpleString()
    total = "decimal(38,0)" if kind in ("tinyint", "smallint", "int", "bigint") else "double"
    entries = fit.select(F.posexplode("vector").alias("i", "entry")).groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("entry").cast(total)).alias("s"))
    rows = sorted(entries.collect())  # one for each dimension
    if not rows:
        return None, fit
    count = rows[0].n
    if any(row.n != count for row in rows):
        raise ValueError("vectors differ in their number of entries")
    sums = np.array([int(row.s) if total != "double" else row.s for row in rows])
    spread = covariance(fit, sums, count)
    values, directions = leading_eigenvectors(spread, min(components, len(rows)))
    real = values > SMALLEST * max(values[0], 0)
    return Whitening(count, sums, values[real], directions[real], values[real] / np.trace(spread)), fit


def whiten(vectors: DataFrame, vector_col: str, fitted: Whitening, keep: list[str] | None = None) -> DataFrame:
    """Two columns: `row`, a struct of the kept columns (by default all), and `vector`, the
    whitened coordinates. Rows whose vector isn't usable are left out."""
    projection = fitted.components.T / np.sqrt(fitted.eigenvalues)
    sent = vectors.sparkSession.sparkContext.broadcast((projection, fitted.sums, fitted.count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, sums, count = sent.value
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                found = centred(_matrix(part.column("vector")), sums, count) @ projection
                ends = np.arange(len(part) + 1, dtype=np.int32) * found.shape[1]
                yield pa.record_batch([part.column("row"), pa.ListArray.from_arrays(ends, found.ravel())], names=["row", "vector"])

    source = vectors.where(usable(named(vector_col))).select(F.struct(*[named(c) for c in keep or vectors.columns]).alias("row"), named(vector_col).alias("vector"))
    return source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, vector array<double>")


def identity_error(fit: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance departs from the identity."""
    white = whiten(fit, "vector", fitted).select("vector")
    size = len(fitted.eigenvalues)
    return float(np.abs(covariance(white, np.zeros(size), fitted.count) - np.eye(size)).max())
