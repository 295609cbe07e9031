"""Whitening of embedding vectors along their principal components.

Vectors are whole numbers (``fixed_point``), so their sums are exact and do not depend on
how the rows are dealt.  Spark tasks sum up the covariance; the driver sees only this one
matrix, whose size depends on the dimension alone.  Its leading eigenvectors are found by
contour integration, one interval of the spectrum at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fixed-point entries stay within this, so that no sum of a batch overflows.
LARGEST = 2.0 ** 40
#: Components with a smaller share of the largest eigenvalue are taken for rounding errors.
RANK_TOLERANCE = 1e-11
#: Eigenvalues sought in one interval, at most, unless they cannot be told apart.
PER_INTERVAL = 8
#: Quadrature points on half the contour around an interval.
CONTOUR_POINTS = 8


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: row ``k`` of ``components`` belongs to ``eigenvalues[k]``."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` whose vector is whole: no NULL, no NaN, nothing infinite.

    Vectors of another length than most are left out too, and so are empty ones.
    """
    finite = F.forall(vector_col, lambda c: F.coalesce(
        F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = vectors.where(finite & (F.size(vector_col) > 0))
    length = (whole.groupBy(F.size(vector_col).alias("length")).count()
              .orderBy(F.desc("count"), "length").first())
    return whole.where(F.size(vector_col) == (length.length if length else 0))


def fixed_point(vector_col: str, scale: int) -> Column:
    """The vector's entries times ``scale``, rounded down."""
    return F.transform(vector_col, lambda c: F.floor(F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * scale))))


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 32) -> Whitening:
    """Learn the leading components of whole-number vectors, which all have one length.

    Fewer components come back if the vectors span fewer dimensions.
    """
    column = vectors.select(F.col(vector_col).alias("vector"))
    sums = column.mapInArrow(_sums, "place int, part long, n long").groupBy("place").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    rows = sorted(sums.collect())
    if not rows:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    n, totals = rows[0].n, [int(r.total) for r in rows]
    # Centre on the whole number next to the mean first: these products are exact.
    centre = [round(t / n) for t in totals]
    off = np.array([(t - c * n) / n for t, c in zip(totals, centre)])
    matrix = second_moments(column, np.array(centre), n) - np.outer(off, off)
    values, vectors_ = leading_eigenvectors(matrix, min(components, len(totals)))
    real = values > RANK_TOLERANCE * max(values.max(initial=0.0), np.finfo(float).tiny)
    return Whitening(n, totals, vectors_[:, real].T, values[real], float(np.trace(matrix)))


def whiten(vector: str, fitted: Whitening) -> Column:
    """The coordinates of a vector along all components, each with variance 1."""
    centre = np.array([t // fitted.n for t in fitted.sums], np.int64)
    off = np.array([(t % fitted.n) / fitted.n for t in fitted.sums])
    scaled = fitted.components / np.sqrt(fitted.eigenvalues)[:, None]

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        found = (np.stack(column.to_numpy()) - centre - off) @ scaled.T
        return pd.Series(list(found))

    return project(vector)


def second_moments(vectors: DataFrame, centre: np.ndarray, n: int) -> np.ndarray:
    """Mean product of every two entries of the only column, after taking ``centre`` off."""
    size = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = (_matrix(batch.column(0)) - centre).astype(float)
            total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                               pa.array(total[i, j])], names=["i", "j", "part"])

    parts = vectors.mapInArrow(products, "i int, j int, part double")
    matrix = np.zeros((size, size))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("part")).collect():
        matrix[i, j] = matrix[j, i] = total / n
    return matrix


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors, the only column, is from identity."""
    size = len(fitted.eigenvalues)
    if not size:
        return 0.0
    return float(np.abs(second_moments(whitened, np.zeros(size), fitted.n)
                        - np.eye(size)).max())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            total = _matrix(batch.column(0)).sum(axis=0)
            yield pa.record_batch(
                [pa.array(np.arange(len(total)), pa.int32()), pa.array(total),
                 pa.array(np.full(len(total), batch.num_rows))], names=["place", "part", "n"])


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit vectors.

    The spectrum is cut into intervals of few eigenvalues, by counting how many lie above
    a point.  Each interval is searched on its own, and must give as many as counted.  The
    largest entry of each vector is positive.
    """
    norm = np.abs(matrix).sum(axis=1).max()
    if not norm > 0:
        return np.zeros(count), np.eye(len(matrix), count)
    scaled = matrix / norm
    whole = (-1.1, 1.3)  # halving it does not meet zero, a frequent eigenvalue
    open_, found = [(*whole, len(matrix), 0)], []
    while open_:
        low, high, above_low, above_high = open_.pop()
        inside = above_low - above_high
        if not inside or above_high >= count:
            continue
        if inside > PER_INTERVAL and high - low > 1e-13:
            middle = (low + high) / 2
            above = eigenvalues_above(scaled, middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
        else:
            found.append(eigenvectors_between(scaled, low, high, inside))
    # One last projection onto all that was found makes the intervals' vectors orthogonal.
    values, vectors = _ritz(scaled, np.concatenate(found, axis=1))
    best = np.argsort(-values)[:count]
    vectors = vectors[:, best]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(best))]
    return values[best] * norm, vectors * np.sign(largest)


def eigenvalues_above(matrix: np.ndarray, point: float) -> int:
    """Eigenvalues beyond ``point``: positive pivots of the shifted matrix (its inertia)."""
    left = matrix - point * np.eye(len(matrix))
    positive = 0
    while len(left):
        # The largest pivot goes first; one too small to divide by counts as just below.
        at = np.abs(np.diag(left)).argmax()
        order = np.r_[at, 0:at, at + 1:len(left)]
        left = left[np.ix_(order, order)]
        pivot, row = left[0, 0], left[0, 1:]
        across = np.abs(row).max(initial=0.0)
        if abs(pivot) < 0.1 * across:
            # A block of two rows with a small diagonal has one eigenvalue of either sign.
            other = 1 + int(np.abs(row).argmax())
            order = np.r_[0, other, 1:other, other + 1:len(left)]
            left = left[np.ix_(order, order)]
            positive += int((np.linalg.eigvalsh(left[:2, :2]) > 0).sum())
            left = left[2:, 2:] - left[2:, :2] @ np.linalg.solve(left[:2, :2], left[:2, 2:])
            continue
        positive += pivot > 0
        left = left[1:, 1:] - (np.outer(row, row) / pivot if pivot else 0.0)
    return int(positive)


def eigenvectors_between(matrix: np.ndarray, low: float, high: float,
                         count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues from ``low`` to ``high``.

    A contour integral of the resolvent around the interval keeps just these directions
    of a random subspace; its quadrature weakens the others enough for a few repeats to
    remove them.  The subspace grows if that takes too long.
    """
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turn = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    shifted = (centre + radius * turn)[:, None, None] * np.eye(size) - matrix
    width = min(size, 2 * count + 4)
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(20):
            solved = np.linalg.solve(shifted, np.broadcast_to(
                basis.astype(complex), (CONTOUR_POINTS, *basis.shape)))
            kept = np.einsum("k,kij->ij", weights * turn * radius / 2, solved).real
            values, basis = _ritz(matrix, kept if width < size else np.eye(size))
            error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
            inside = (values >= low) & (values <= high) & (error < 1e-13)
            if inside.sum() == count:
                return basis[:, inside]
        if width == size:  # the count is off by a value at an end of the interval
            nearest = np.argsort(np.abs(values - centre))
            return basis[:, nearest[:count]]
        width = min(size, 2 * width)


def _ritz(matrix: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors of ``matrix`` as far as they lie in a subspace."""
    basis = np.linalg.qr(directions)[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ turned
