"""Whitening of embedding vectors along their leading principal components.

Spark sums and multiplies the vectors; what reaches the driver is one square
matrix as wide as a vector. Its leading eigenvectors are found there and sent
back to project every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.llm.tables import written

SCALE, SHIFT = 1024, 100_000
# Scaled entries stay below 2^52, where doubles hold every whole number.
TOO_LARGE = float(1 << 42)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix: diagonal, off-diagonal and the orthogonal basis."""
    a, size = np.array(matrix, "f8"), len(matrix)
    basis = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if not length:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each value of ``at`` (a Sturm sequence)."""
    tiny = np.finfo("f8").tiny ** 0.5
    q = diagonal[0] - at
    count = (q < 0).astype("i8")
    for d, e in zip(diagonal[1:], off):
        q = d - at - e * e / np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Bisection on Sturm counts gives the eigenvalues, inverse iteration the
    vectors; those of eigenvalues that lie close together are made orthogonal in
    every step. The largest entry of each vector is positive.
    """
    size = len(matrix)
    diagonal, off, basis = tridiagonal(matrix)
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low, high = (diagonal - reach).min(), (diagonal + reach).max()
    norm = max(abs(low), abs(high)) or 1.0
    wanted = size - 1 - np.arange(min(count, size))
    lo, hi = np.full(len(wanted), low - 1e-9 * norm), np.full(len(wanted), high + 1e-9 * norm)
    while (hi - lo > 2e-16 * norm).any():
        middle = (lo + hi) / 2
        if ((middle <= lo) | (middle >= hi)).all():
            break
        above = eigenvalues_below(diagonal, off, middle) > wanted
        lo, hi = np.where(above, lo, middle), np.where(above, middle, hi)
    values, vectors = (lo + hi) / 2, np.zeros((size, len(wanted)))
    whole, random = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1), np.random.default_rng(1)
    for k, value in enumerate(values):
        near = vectors[:, :k][:, values[:k] - value < 1e-3 * norm]
        shifted = whole - (value + (k + 1) * 4e-16 * norm) * np.eye(size)
        x = random.standard_normal(size)
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            x -= near @ (near.T @ x)
            x -= near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    vectors = basis @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(wanted))])


def _whole_numbers(batch: pa.RecordBatch, width: int) -> np.ndarray:
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype("f8")
    return np.floor(entries * SCALE).astype("i8").reshape(-1, width) + SHIFT


def _table_sum(vectors: DataFrame, width: int, start: np.ndarray, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``add``, one array for each batch, added up in each task and then by place."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start.copy()
        for batch in batches:
            if batch.num_rows:
                total += add(_whole_numbers(batch, width))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "part"])

    kind = "long" if start.dtype == np.int64 else "double"
    sums = vectors.select("vector").mapInArrow(partial, f"place long, part {kind}").groupBy("place").agg(F.sum("part"))
    total = start.copy().ravel()
    for place, value in sums.collect():
        total[place] = value
    return total.reshape(start.shape)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Every vector in the coordinates of the leading components, scaled to variance one.

    Entries ``c`` become whole numbers ``x = floor(1024 c) + 100000``. Sums are
    exact, and so is the covariance up to 2^53: vectors are centred on the whole
    number next to the mean before they are multiplied, and the rest of the
    mean is taken off the result.

    Returns one row per vector: ``id_col``, ``n`` (vectors in the fit),
    ``deviation`` (sum over dimensions of ``(n x - sum)^2``; null where it
    exceeds a long), ``whitened`` and ``explained`` (arrays, one entry for each
    component: the coordinate, and the share of the variance), and
    ``identity_error``, by how much the covariance of all ``whitened`` differs
    from the identity at most.

    Left out are null vectors and those with null, non-finite or huge (2^42)
    entries, and vectors whose length is not the commonest (of ties the
    longest). Repeated rows and null ids count like any other. Components
    without variance are left out, so equal vectors, like an empty table, give
    no components: the arrays are empty. Other columns are not read.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("vector").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda c: F.coalesce(F.abs(c) < TOO_LARGE, F.lit(False))))
    common = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = common or (1, 0)
    vectors = vectors.where(F.size("vector") == width)

    total = _table_sum(vectors, width, np.zeros(width, "i8"), lambda x: x.sum(0)) if n else np.zeros(width, "i8")
    centre = np.array([int(s) // max(n, 1) for s in total], "i8")
    rest = np.array([(int(s) - n * int(c)) / max(n, 1) for s, c in zip(total, centre)])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype("f8")
        return centred.T @ centred

    covariance = np.zeros((width, width))
    if n:
        covariance = _table_sum(vectors, width, covariance, products) / n - np.outer(rest, rest)
    trace = np.trace(covariance)
    values, axes = leading_eigenvectors(covariance, components)
    kept = (values > 1e-12 * trace) & (trace > 0)
    values, axes = values[kept], axes[:, kept]
    projection = axes / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _whole_numbers(batch, width)
            coordinates = ((x - centre) - rest) @ projection
            far = n * (x - centre) - (total - n * centre)
            fits = (far.astype("f8") ** 2).sum(1) < 9.2e18
            far[~fits] = 0
            ends = np.arange(0, coordinates.size + 1, max(len(values), 1), dtype="i4") if len(values) else np.zeros(
                len(x) + 1, "i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((far * far).sum(1), mask=~fits),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(coordinates.ravel()))],
                ["id", "deviation", "whitened"])

    kind = rows.schema[id_col].dataType.simpleString()
    found = written(vectors.mapInArrow(project, f"id {kind}, deviation long, whitened array<double>"), "whitening")
    pairs = [F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) - float(a == b)
             for a in range(len(values)) for b in range(a, len(values))]
    error = max((abs(e) for e in found.agg(*pairs).first()), default=None) if pairs else None
    return found.select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
