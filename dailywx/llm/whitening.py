"""Whitening of embedding vectors: uncorrelated directions of equal variance.

The centred scatter matrix is summed up by Spark, one partial matrix a partition.  From there on everything works on
that one matrix of dimension x dimension, whatever the number of vectors: pivoted Cholesky gives a triangular factor,
and one-sided Jacobi rotations make the factor's columns orthogonal.  The squared lengths of the rotated columns are
then the eigenvalues of the scatter matrix, and the columns at length 1 its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailywx.llm.vectors import common_size, lists, matrix

#: Vectors multiplied at once; bounds the memory of a task.
ROWS = 4096


def pivoted_cholesky(scatter: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """A factor L of a positive semidefinite matrix: ``scatter`` is L times its transpose.

    Each step takes the row with the largest rest on the diagonal.  It ends when the rest is nothing but rounding, so L
    has as many columns as the matrix has rank.  Row order is that of ``scatter``; in pivot order L is triangular.
    """
    rest = np.diag(scatter).astype(float)
    least = tolerance * len(rest) * rest.max(initial=0)
    factor = np.zeros((len(rest), 0))
    while factor.shape[1] < len(rest) and rest.max() > least:
        pivot = int(rest.argmax())
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0  # rows that were pivots before
        factor = np.column_stack([factor, column])
        rest = np.maximum(rest - column**2, 0)
        rest[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal (one-sided Jacobi).

    A sweep meets every pair of columns once, in rounds of disjoint pairs as in a tournament, so that a round is one
    step for all its pairs.
    """
    columns = factor.T.copy()
    n = len(columns)
    order = np.arange(n + n % 2)  # with an odd number, one column rests in each round
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            a, b = order[:len(order) // 2], order[len(order) // 2:][::-1]
            real = (a < n) & (b < n)
            a, b = a[real], b[real]
            p, q = columns[a], columns[b]
            pp, qq, pq = (p * p).sum(1), (q * q).sum(1), (p * q).sum(1)
            turn = np.abs(pq) > tolerance * np.sqrt(pp * qq)
            if turn.any():
                turned = True
                a, b, p, q, pp, qq, pq = (x[turn] for x in (a, b, p, q, pp, qq, pq))
                ratio = (qq - pp) / (2 * pq)
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[a] = cosine[:, None] * p - sine[:, None] * q
                columns[b] = sine[:, None] * p + cosine[:, None] * q
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not turned:
            break
    return columns.T


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` found: ``axes`` has a unit eigenvector in each column, by falling ``variances``.

    ``sums`` are the vectors' totals per dimension, exact for whole numbers; ``total_variance`` is that of all dimensions.
    """

    n: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, vector: Column) -> Column:
        """The vector on each axis, from the mean and over the standard deviation, as an array of doubles.

        Null for a null vector and for one of another length than those of the fit.
        """
        size, centre, scaled = len(self.sums), _centre(self.sums, self.n), self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whitened(column: pa.Array) -> pa.Array:
            return lists(_centred(matrix(column, size), centre) @ scaled) if len(column) else pa.array([], pa.list_(pa.float64()))

        usable = F.coalesce(F.size(vector) == size, F.lit(False))
        filled = F.when(usable, vector).otherwise(F.array_repeat(F.lit(0), size))
        return F.when(usable, whitened(filled))


def _centre(sums: list, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a whole part and a rest, so that whole numbers of any size lose no digits when it is taken off."""
    whole = [s // n for s in sums]
    return np.array(whole), np.array([(s - n * w) / n for s, w in zip(sums, whole)])


def _centred(rows: np.ndarray, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return (rows - centre[0]) - centre[1]


def _products(vectors: DataFrame, column: str, centre: tuple[np.ndarray, np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and mean products of the centred vectors: each partition sends one matrix, which Spark adds up."""
    size = len(centre[0])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = matrix(batch.column(0), size)
            for at in range(0, len(rows), ROWS):
                part = _centred(rows[at:at + ROWS], centre)
                part = np.column_stack([part, np.ones(len(part))])  # the last row of the products has the sums
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1, dtype=np.int32)), lists(total)], ["i", "row"])

    parts = vectors.select(column).mapInArrow(partial, "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    total = np.zeros((size + 1, size + 1))
    for cell in cells.collect():
        total[cell["i"], cell["j"]] = cell["x"]
    n = int(total[-1, -1])
    return n, total[-1, :-1] / max(n, 1), total[:-1, :-1] / max(n, 1)


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Whitening along the (at most) ``components`` directions in which the vectors of ``column`` vary most.

    Reads every vector twice, for the means and for the products around them.  Null vectors and those of a rarer length
    than the others are left out; entries must be finite.  Directions without variance have no whitening, so there may
    be fewer than ``components``, and none for one vector or equal ones.  None without vectors.  The driver holds
    matrices of dimension x dimension only (8 MB at 1,000 dimensions).
    """
    vectors = vectors.select(column).where(F.col(column).isNotNull())
    size = common_size(vectors, column)
    if not size:
        return None
    vectors = vectors.where(F.size(column) == size)
    by_place = vectors.select(F.posexplode(column).alias("i", "x")).groupBy("i")
    sums = sorted(by_place.agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n")).collect())
    n, sums = sums[0]["n"], [row["s"] for row in sums]
    _, off, products = _products(vectors, column, _centre(sums, n))
    covariance = products - np.outer(off, off)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:components]
    axes = columns[:, order] / np.sqrt(variances[order])
    largest = np.abs(axes).argmax(0)
    axes = axes * np.sign(axes[largest, np.arange(len(order))])
    return Whitening(n, sums, axes, variances[order], float(np.trace(covariance)))


def identity_error(whitened: DataFrame, column: str, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest absolute difference of an entry."""
    if not components:
        return 0.0
    _, mean, products = _products(whitened, column, (np.zeros(components), np.zeros(components)))
    return float(np.abs(products - np.outer(mean, mean) - np.eye(components)).max())
