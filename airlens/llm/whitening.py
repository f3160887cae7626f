"""Whitening of embeddings: uncorrelated components of equal spread.

Entries become whole numbers first, so that sums and products over any
number of vectors and tasks are exact and don't depend on their order. Two passes
over the vectors give their sums and their centred scatter matrix, of which only
one number per pair of dimensions reaches the driver.

There the scatter is factored by Cholesky with pivoting, which also shows how many
dimensions carry variance. One-sided Jacobi rotations then make the columns of the
triangular factor orthogonal: their squared norms are the eigenvalues, and the
columns at unit length are the components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry c counts as floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Variance below this share of the largest is rounding, not a component.
LEAST_SHARE = 1e-13


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector can take part, all columns kept.

    Left out are vectors that are null or empty or hold a null or non-finite entry,
    and those of another length than most. Repeated rows stay.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where((F.size("embedding") > 0) & finite)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length.n if length else 0))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as a matrix of whole numbers, held as doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(column), -1) + SHIFT


def _totals(rows: DataFrame, figures: Callable[[np.ndarray], np.ndarray], size: int) -> list[int]:
    """Exact totals over all batches of the whole-number array that ``figures`` gives for each.

    ``size`` is how many figures there are. Each task adds up its own batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            if batch.num_rows:
                total += figures(whole_numbers(batch.column("embedding"))).astype(object)
        values = [str(int(x)) for x in total]
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(values)], ["i", "value"])
    found = (rows.select("embedding").mapInArrow(run, "i int, value string")
             .groupBy("i").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    out = [0] * size
    for row in found:
        out[row.i] = int(row.value)
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to ``matrix``; its rows are in the order of the matrix.

    The largest remaining variance is taken next. L has a column for each step until
    only rounding is left.
    """
    left, factor = matrix.copy(), np.zeros_like(matrix)
    diagonal = left.diagonal().copy()
    for step in range(len(matrix)):
        pivot = int(diagonal.argmax())
        if diagonal[pivot] <= LEAST_SHARE * matrix.diagonal().max():
            return factor[:, :step]
        column = matrix[:, pivot] - factor[:, :step] @ factor[pivot, :step]
        factor[:, step] = column / np.sqrt(diagonal[pivot])
        factor[diagonal == -np.inf, step] = 0
        diagonal -= factor[:, step] ** 2
        diagonal[pivot] = -np.inf
    return factor


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor after rotations of pairs of columns that make all of them orthogonal."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                turned = True
                slope = (bb - aa) / (2 * ab)
                tangent = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = (cosine * (a - tangent * b), cosine * (b + tangent * a))
        if not turned:
            break
    return columns.T


@dataclass
class Whitening:
    """What turns a vector into uncorrelated components of variance 1.

    ``components`` holds a unit vector per column, by falling eigenvalue; ``sums`` are
    those of the ``n`` whole-number vectors.
    """
    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    trace: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened components of whole-number vectors."""
        nearest = np.array([round(Fraction(s, self.n)) for s in self.sums], np.float64)
        rest = np.array([float(Fraction(s, self.n) - round(Fraction(s, self.n))) for s in self.sums])
        return ((vectors - nearest) - rest) @ (self.components / np.sqrt(self.values))

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n * entry - sum) squared, for each vector."""
        nearest = [round(Fraction(s, self.n)) for s in self.sums]
        shift = np.array([s - self.n * m for s, m in zip(self.sums, nearest, strict=True)], object)
        centred = vectors - np.array(nearest, np.float64)
        squares = (centred ** 2).sum(axis=1).astype(object)
        crossed = (centred @ shift.astype(np.float64)).astype(object)
        constant = int((shift ** 2).sum())
        return [self.n ** 2 * int(q) - 2 * self.n * int(r) + constant
                for q, r in zip(squares, crossed, strict=True)]


def fit(rows: DataFrame, most: int = 8) -> Whitening | None:
    """Learn the first ``most`` components from all vectors; None without any variance.

    ``rows`` should come from ``usable_vectors``. Components without variance are left out.
    """
    sample = rows.select(F.size("embedding").alias("n")).first()
    if sample is None:
        return None
    size = sample.n
    n, *sums = _totals(rows, lambda x: np.append(len(x), x.sum(axis=0)), size + 1)
    middle = np.array([round(Fraction(s, n)) for s in sums], np.float64)
    upper = np.triu_indices(size)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - middle
        return (centred.T @ centred)[upper]
    products = np.zeros((size, size), object)
    products[upper] = _totals(rows, scatter, len(upper[0]))
    left = np.array([s - n * int(m) for s, m in zip(sums, middle, strict=True)], object)
    products[upper] = products[upper] * n - np.outer(left, left)[upper]  # n * n * covariance
    covariance = np.zeros((size, size))
    covariance[upper] = [float(Fraction(int(x), n * n)) for x in products[upper]]
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    if not covariance.diagonal().max() > 0:
        return None
    columns = rotate_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")[:most]
    order = order[norms[order] ** 2 > LEAST_SHARE * norms.max() ** 2]
    return Whitening(n, sums, norms[order] ** 2, columns[:, order] / norms[order],
                     float(covariance.trace()))


def identity_error(rows: DataFrame, whitening: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at its worst entry."""
    size = len(whitening.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                found = whitening.apply(whole_numbers(batch.column("embedding")))
                total += found.T @ found  # whitened vectors have mean zero
        yield pa.record_batch([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())],
                              ["i", "value"])
    sums = rows.select("embedding").mapInArrow(run, "i int, value double").groupBy("i").sum("value")
    covariance = np.zeros(size * size)
    for i, value in sums.collect():
        covariance[i] = value / whitening.n
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max())


def whiten(embeddings: DataFrame, most: int = 8) -> DataFrame:
    """The first ``most`` whitened components of every usable vector, a row for each.

    Returns (vec_id, component, n, deviation, whitened, explained, identity_error).
    ``n`` vectors were used; ``deviation`` is a vector's exact squared distance from
    their mean, times n squared; ``explained`` is the component's share of all
    variance. See ``usable_vectors`` for rows left out. Without variance there are no
    components and no rows.
    """
    rows = usable_vectors(embeddings)
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    whitening = fit(rows, most)
    if whitening is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error, size = identity_error(rows, whitening), len(whitening.values)
    share = whitening.values / whitening.trace

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows * size
            if not count:
                continue
            vectors = whole_numbers(batch.column("embedding"))
            each = np.repeat(np.arange(batch.num_rows), size)
            deviations = pa.array([str(x) for x in whitening.deviations(vectors)])
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(count, whitening.n)),
                deviations.cast(pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(whitening.apply(vectors).ravel()),
                pa.array(np.tile(share, batch.num_rows)), pa.array(np.full(count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.select("vec_id", "embedding").mapInArrow(run, schema)
