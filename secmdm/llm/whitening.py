"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix X. Each pass over them adds up the Gram matrix of
the rows as orthogonalised so far, factorises it, and makes the rows more nearly orthonormal by a
triangular solve. The first pass adds a shift to the diagonal, so that nearly dependent dimensions do not
break the factorisation; two more passes remove what the shift left. The product of the factors is the R of
X = QR, and its singular value decomposition gives the principal components.

Only matrices of the vectors' length squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.llm.vectors import common_shape, dense_rows

#: Entries of this size and more are not held exactly on the grid; their vectors take no part.
LARGEST = 2.0 ** 40

#: Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Grid:
    """Entries are taken as whole numbers, ``floor(steps * entry) + offset``, so that their sums are exact."""

    steps: int = 64
    offset: int = 1_000_000

    def numbers(self, matrix: np.ndarray) -> np.ndarray:
        return np.floor(matrix * self.steps).astype(np.int64) + self.offset


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of ``length`` entries: the count and the sums of the vectors that it was
    fitted on, unit components by falling variance, each one's variance and share of the total, and the
    largest entry by which the whitened vectors' covariance differs from the identity."""

    grid: Grid
    length: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float = 0.0

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """``n`` times the difference from the mean, exact."""
        return numbers * self.n - self.sums

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return (self.deviations(numbers) / self.n) @ self.components.T / np.sqrt(self.variances)


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of a Gram matrix; ``shift``, a share of its trace, is added to the diagonal if it has none without."""
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift * np.trace(gram) * np.eye(len(gram))).T


def _added_up(vectors: DataFrame, grid: Grid, length: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all batches of the array that ``part`` makes of a batch's numbers."""
    dtype = {"long": np.int64, "double": np.float64}[kind]

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shape, dtype)
        for batch in batches:
            held += part(grid.numbers(dense_rows(batch.column(0), length, LARGEST)[1]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(held.size)), pa.array(held.ravel())], names=["cell", "value"])

    total = np.zeros(int(np.prod(shape)), dtype)
    for cell, value in vectors.mapInArrow(task_sums, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return total.reshape(shape)


def _gram(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def fit_whitening(table: DataFrame, vector: str = "embedding", most: int = 32, grid: Grid = Grid()) -> Whitening:
    """Fits up to ``most`` components on every usable vector of ``table``, which is read six times.

    Vectors that are null, hold null or non-finite entries or entries of 2 ** 40 and more, or do not have
    the most common length take no part. Dimensions without variance yield no component, so a table
    without vectors, or with equal ones only, has none.
    """
    vectors = table.select(vector)
    _, length = common_shape(vectors, vector)
    first = _added_up(vectors, grid, length, lambda x: np.append(x.sum(axis=0), len(x)), (length + 1,), "long")
    sums, n = first[:-1], int(first[-1])
    nothing = Whitening(grid, length, n, sums, np.empty((0, length)), np.empty(0), np.empty(0))
    if n == 0 or length == 0:
        return nothing

    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        rows = nothing.deviations(x) / n
        for factor in factors:
            rows = solve_upper(rows, factor)
        return rows

    rounding = 11 * length * np.finfo(float).eps / 2
    composed = np.eye(length)
    for step in range(3):
        gram = _added_up(vectors, grid, length, lambda x: _gram(orthogonalised(x)), (length, length), "double")
        if not gram.any():
            return nothing
        if step == 0:
            gram += min(1.0, rounding * (n + length + 1)) * np.trace(gram) * np.eye(length)
        factors.append(upper_factor(gram, rounding))
        composed = factors[-1] @ composed
    _, singular, components = np.linalg.svd(composed)
    variances = singular ** 2 / n
    shares = variances / variances.sum()
    k = min(most, int((shares > LEAST_SHARE).sum()))
    fitted = Whitening(grid, length, n, sums, components[:k], variances[:k], shares[:k])

    def moments(x: np.ndarray) -> np.ndarray:
        rows = fitted.whitened(x)
        return np.vstack([_gram(rows), rows.sum(axis=0)])

    seen = _added_up(vectors, grid, length, moments, (k + 1, k), "double") / n
    error = np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(k)).max()
    return Whitening(grid, length, n, sums, components[:k], variances[:k], shares[:k], float(error))


def whiten(table: DataFrame, fitted: Whitening, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each usable vector and component.

    Components count from 1. ``deviation`` is the squared length of ``n`` times the vector's difference
    from the mean, null beyond the range of a long. Repeated and null ids are returned as they are.
    """
    k = len(fitted.components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = dense_rows(batch.column(1), fitted.length, LARGEST)
            numbers = fitted.grid.numbers(matrix)
            apart = fitted.deviations(numbers)
            too_long = (apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            deviation = pa.array((apart * apart).sum(axis=1), mask=too_long)  # right modulo 2 ** 64
            row = pa.array(np.repeat(np.arange(len(places)), k))
            many = len(row)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(places)).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(places))),
                pa.array(np.full(many, fitted.n)), deviation.take(row), pa.array(fitted.whitened(numbers).ravel()),
                pa.array(np.tile(fitted.shares, len(places))), pa.array(np.full(many, fitted.identity_error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.select(F.col(vec_id).cast("long").alias("vec_id"), vector).mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
