"""Whitening of vectors: components without correlation and of equal variance.

Spark sums the fixed-point vectors and their centred products, so only one square matrix, as wide as
a vector is long, reaches the driver.  Its largest eigenvalues are then found slice by slice: a
contour integral around each slice of the spectrum projects onto the vectors that belong to it, and
the signs of a triangular factorisation say how many there must be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Steps of the fixed-point numbers per unit, and the number that stands for zero.
SCALE, ORIGIN = 64, 1_000_000
#: Most eigenvalues searched together, points of the contour integral, and its repetitions.
SLICE, POINTS, PASSES = 12, 8, 30
#: Vectors that a task works on at a time.
ROWS = 4_000


@dataclass(frozen=True)
class Whitening:
    """Number and sum of the fitted vectors, trace of their covariance, and its components by
    falling eigenvalue."""
    count: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    axes: np.ndarray


def usable(vector: str, size: int | None = None) -> Column:
    """The vector holds only finite numbers and, if given, has ``size`` of them."""
    length = F.size(vector) > 0 if size is None else F.size(vector) == size
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(length & finite, F.lit(False))


def _fixed(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of fixed-point numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * values) + ORIGIN).astype(np.int64).reshape(len(column), -1)


def _summed(rows: DataFrame, measure: Callable[[pa.ListArray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all vectors: every task adds up its own, Spark adds the tasks'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                total = total + measure(batch.column(0).slice(at, ROWS))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict(
                {"at": np.arange(total.size), "value": total.ravel()})

    whole = rows.schema[0].dataType.elementType == T.LongType()
    parts = rows.mapInArrow(run, f"at long, value {'long' if whole else 'double'}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    return found["value"].to_numpy()


def _below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are smaller than ``shift``: by Sylvester's law,
    as many as the negative pivots of the shifted matrix."""
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(abs(shift), np.abs(matrix).max())
    negative = 0
    for k in range(len(left)):
        pivot = left[k, k] if abs(left[k, k]) > tiny else -tiny
        negative += pivot < 0
        left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:]) / pivot
    return int(negative)


def _slices(matrix: np.ndarray, low: float, high: float, wanted: int) -> Iterator[tuple]:
    """Intervals, from the top, that together hold the ``wanted`` largest eigenvalues between
    ``low`` and ``high``, each with their number."""
    size = len(matrix)
    waiting = [(low, _below(matrix, low), high, _below(matrix, high))]
    while waiting:
        low, under, high, upto = waiting.pop()
        if upto == under or size - upto >= wanted:
            continue
        if upto - under <= SLICE or high - low < 1e-9 * high:
            yield low, high, upto - under
            continue
        for share in (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8):  # a border that no eigenvalue is near
            cut, gap = low + share * (high - low), 1e-4 * (high - low)
            inside = _below(matrix, cut - gap)
            if inside == _below(matrix, cut + gap):
                break
        waiting += [(low, under, cut, inside), (cut, inside, high, upto)]


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Vectors that span the eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``.

    The integral of the shifted inverse around the interval keeps the parts of a few random vectors
    that belong to it.  It is repeated until the eigenvalues found are exact and none is missing."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    at, weight = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (at + 1))
    start = np.random.default_rng(size).standard_normal((size, min(size, 2 * count + 4)))
    for _ in range(PASSES):
        kept = sum(w / 2 * (radius * t * np.linalg.solve(
            (centre + radius * t) * np.eye(size) - matrix, start)).real
            for t, w in zip(turn, weight))
        basis, strength, _ = np.linalg.svd(kept, full_matrices=False)
        basis = basis[:, strength > 1e-14 * strength[0]]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        start = basis @ mix
        own = (low <= values) & (values <= high)
        error = np.abs(matrix @ start[:, own] - start[:, own] * values[own]).max(initial=0)
        if own.sum() == count and error <= 1e-13 * np.abs(matrix).max() * size ** 0.5:
            return start[:, own]
    raise ArithmeticError(f"{own.sum()} of {count} eigenvalues found from {low} to {high}")


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as
    columns; fewer if it has fewer that are not zero."""
    size, high = len(matrix), np.abs(matrix).sum(axis=1).max(initial=0) * 1.001
    if not high:
        return np.empty(0), np.empty((size, 0))
    zero = 8 * size * np.finfo(float).eps * high
    found = [_inside(matrix, *s) for s in _slices(matrix, zero, high, wanted)]
    basis, _ = np.linalg.qr(np.hstack(found))
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ mix)[:, ::-1][:, :wanted]


def learn_whitening(vectors: DataFrame, components: int = 32, vector: str = "embedding"
                    ) -> Whitening | None:
    """Fit the ``components`` largest components to all usable vectors; None if there is none.

    Vectors are NULL, hold NULL or other than finite numbers, or differ in length from most: such
    rows take no part.  Equal vectors count as often as they occur."""
    lengths = (vectors.filter(usable(vector)).groupBy(F.size(vector).alias("n")).count()
               .orderBy(F.desc("count"), F.desc("n")).first())
    if lengths is None:
        return None
    rows = vectors.filter(usable(vector, lengths.n)).select(vector)
    fixed = rows.select(F.transform(vector, lambda x: (
        F.floor(x.cast("double") * SCALE) + ORIGIN).cast("long")).alias("x"))
    count = lengths["count"]
    sums = _summed(fixed, lambda x: x.flatten().to_numpy().reshape(len(x), -1).sum(axis=0))

    def products(column: pa.ListArray) -> np.ndarray:
        apart = (count * _fixed(column) - sums) / count
        return apart.T @ apart

    covariance = _summed(rows.select(F.col(vector).cast("array<double>")), products)
    covariance = covariance.reshape(len(sums), -1) / count
    values, axes = largest_components((covariance + covariance.T) / 2, components)
    return Whitening(count, sums, float(np.trace(covariance)), values, axes)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with two more columns, which replace others of their names.

    ``whitened`` holds the vector's distance from the mean along each component, divided by the
    component's deviation.  ``deviation`` is the exact sum of (count * x - sum) squared over the
    fixed-point numbers x; NULL where it exceeds a long."""
    rows = vectors.drop("whitened", "deviation").filter(usable(vector, len(model.sums)))
    place = rows.columns.index(vector)
    schema = T.StructType([*rows.schema, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])
    axes = model.axes / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                apart = model.count * _fixed(part.column(place)) - model.sums
                far = (apart.astype(np.float64) ** 2).sum(axis=1) >= 2.0 ** 63
                scores = apart / model.count @ axes
                ends = np.arange(len(part) + 1, dtype=np.int32) * axes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, scores.ravel()),
                     pa.array((apart ** 2).sum(axis=1), mask=far)], schema.names)

    return rows.mapInArrow(run, schema)


def identity_error(whitened: DataFrame) -> float:
    """Largest entry by which the covariance of the column ``whitened`` differs from the identity."""

    def products(column: pa.ListArray) -> np.ndarray:
        scores = column.flatten().to_numpy().reshape(len(column), -1)
        scores = np.hstack([scores, np.ones((len(scores), 1))])
        return scores.T @ scores

    total = _summed(whitened.select("whitened"), products)
    total = total.reshape(int(len(total) ** 0.5), -1)
    total = total / total[-1:, -1:] if len(total) else total
    covariance = total[:-1, :-1] - np.outer(total[:-1, -1], total[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
