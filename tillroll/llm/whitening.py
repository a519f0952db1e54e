"""Whitening of embeddings with eigenvectors found by contour integration (FEAST).

Spark adds up the covariance of all vectors; what remains is a matrix as wide as one vector. Its largest eigenvalues
are cut into intervals at gaps of the spectrum. For each interval, the resolvent of the matrix is integrated along a
circle around it: shifted complex systems are solved at the points of a quadrature, which projects a few
start vectors onto the eigenvectors inside. Rayleigh-Ritz extracts those. Sylvester's law of inertia gives the
number of eigenvalues in an interval beforehand, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
#: Eigenvalues that one contour encloses, where the spectrum has gaps.
PER_CONTOUR = 16
QUADRATURE_POINTS = 12
#: Variances below this part of the largest are taken for zero.
FLAT = 1e-12
#: Eigenvalues that differ by less than this part of the largest are kept in one interval.
SAME = 1e-7
_ROUNDS = 12


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are above 0: those of a block and of its Schur complement."""
    if len(matrix) == 1:
        return int(matrix[0, 0] > 0)
    half = len(matrix) // 2
    block, side = matrix[:half, :half], matrix[:half, half:]
    return positive_eigenvalues(block) + positive_eigenvalues(matrix[half:, half:] - side.T @ np.linalg.solve(block, side))


def eigenvalues_above(matrix: np.ndarray, level: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``level``."""
    step = 1e-15 * np.abs(matrix).max()
    while True:
        try:
            return positive_eigenvalues(matrix - level * np.eye(len(matrix)))
        except np.linalg.LinAlgError:
            # The level is an eigenvalue of a block.
            level, step = level + step, 2 * step


def gap_below(matrix: np.ndarray, number: int, low: float, high: float) -> float:
    """A level with ``number`` eigenvalues above it, amid the gap there; with more above it if there is no gap."""
    nearest = SAME * high

    def step_down(most: int) -> tuple[float, float]:
        """The stretch in which the number of eigenvalues above a level passes ``most``."""
        below, above = low, high
        while above - below > nearest:
            middle = (below + above) / 2
            below, above = (middle, above) if eigenvalues_above(matrix, middle) > most else (below, middle)
        return below, above

    under, gap_starts = step_down(number)
    gap_ends, _ = step_down(number - 1)
    return (gap_starts + gap_ends) / 2 if gap_ends > gap_starts else under


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between two levels, of which there are ``number``, and their unit eigenvectors as columns."""
    size = len(matrix)
    accuracy = 4 * size * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    points, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    # The matrix is real, so the upper half of the circle gives both halves.
    arms = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + points))
    # Solving for all unit vectors at once serves every start vector and round.
    project = sum(0.5 * weight * (arm * np.linalg.solve(((low + high) / 2 + arm) * np.eye(size) - matrix, np.eye(size))).real
                  for arm, weight in zip(arms, weights))
    width = min(size, number + number // 2 + 8)
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(_ROUNDS):
            frame, _ = np.linalg.qr(project @ basis if width < size else basis)
            values, turn = np.linalg.eigh(frame.T @ matrix @ frame)
            basis = frame @ turn
            inside = (values > low) & (values < high)
            missed = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
            if width == size or inside.sum() == number and missed.max(initial=0) <= accuracy:
                return values[inside], basis[:, inside]
        width = min(size, 2 * width)


def largest_eigenpairs(matrix: np.ndarray, number: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``number`` largest eigenvalues of a covariance matrix, falling, and unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.
    """
    top = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01
    if not top:
        return np.empty(0), np.empty((len(matrix), 0))
    floor = FLAT * top
    wanted = min(number, eigenvalues_above(matrix, floor))
    values, vectors, high, found = [], [], top, 0
    while found < wanted:
        low = gap_below(matrix, min(wanted, found + PER_CONTOUR), floor / 2, high)
        inside = eigenvalues_above(matrix, low) - found
        some, those = eigenpairs_between(matrix, low, high, inside)
        values.append(some)
        vectors.append(those)
        found, high = found + inside, low
    # Once more for all together, which makes vectors of neighbouring intervals orthogonal.
    frame, _ = np.linalg.qr(np.hstack(vectors))
    values, turn = np.linalg.eigh(frame.T @ matrix @ frame)
    return values[::-1][:wanted], (frame @ turn)[:, ::-1][:, :wanted]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def _summed(rows: DataFrame, vector_col: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrix that ``of`` makes of the vectors of a batch, over all batches.

    Each task sends its sum once, a row of the matrix at a time.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_vectors(batch.column(0))) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    parts = rows.select(F.col(vector_col).cast("array<double>")).mapInArrow(sums, "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "cell")).groupBy("i", "j").agg(F.sum("cell").alias("cell")).collect()
    total = np.zeros((1 + max((c.i for c in cells), default=-1), 1 + max((c.j for c in cells), default=-1)))
    for c in cells:
        total[c.i, c.j] = c.cell
    return total


@dataclass(frozen=True)
class Moments:
    """Number of vectors, sum of each dimension and covariance with divisor n.

    ``origin`` holds the means rounded to whole numbers and ``rest`` what is missing to them, so that subtracting
    one after the other loses nothing where vectors lie far from zero.
    """

    n: int
    sums: np.ndarray
    origin: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


def moments(rows: DataFrame, vector_col: str) -> Moments:
    """Moments of all vectors, which have one length and no missing entries; of no vectors, all empty."""
    counted = _summed(rows, vector_col, lambda v: np.vstack([v.sum(axis=0), np.full(v.shape[1], len(v))]))
    if not counted.size:
        return Moments(0, *[np.empty(0)] * 3, np.empty((0, 0)))
    sums, n = counted[0], int(counted[1, 0])
    origin = np.round(sums / n)
    rest = (sums - n * origin) / n

    def products(v: np.ndarray) -> np.ndarray:
        centred = v - origin - rest
        return centred.T @ centred

    return Moments(n, sums, origin, rest, _summed(rows, vector_col, products) / n)


@dataclass(frozen=True)
class Whitening:
    """Maps vectors to their principal components, each with variance 1."""

    fitted: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each component's part of the total variance."""
        return (self.variances / max(np.trace(self.fitted.covariance), np.finfo(float).tiny)).tolist()

    def __call__(self, vector: Column) -> Column:
        """The whitened components of a vector column, first the one of largest variance."""
        origin, rest, turn = self.fitted.origin, self.fitted.rest, self.axes / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            return pd.Series(list((np.stack(vectors) - origin - rest) @ turn) if len(vectors) else [], dtype=object)
        return whitened(vector.cast("array<double>"))


def fit_whitening(rows: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from all vectors. Dimensions without variance make no component."""
    found = moments(rows, vector_col)
    return Whitening(found, *largest_eigenpairs(found.covariance, components))


def identity_error(whitened: DataFrame, vector_col: str) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    covariance = moments(whitened, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` without those whose vector is NULL, empty, holds a NULL or non-finite entry, or has another length than most."""
    fine = rows.where(F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector_col) > 0))
    length = fine.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fine.where(F.size(vector_col) == (length.length if length else 0))


def embedding_whitening_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first components of every vector of the ``embeddings`` table, in steps of 1/64, whitened over all of them.

    ``deviation`` is NULL where the exact number does not fit a bigint.
    """
    vectors = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    whiten = fit_whitening(vectors, "x")
    error = identity_error(vectors.select(whiten(F.col("x")).alias("w")), "w")
    n = whiten.fitted.n
    sums = F.array(*[F.lit(int(s)) for s in whiten.fitted.sums]).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*map(F.lit, whiten.explained)).cast("array<double>")
    # Worked out once a vector, before it becomes a row for each component.
    rows = vectors.select("vec_id", deviation.alias("deviation"), whiten(F.col("x")).alias("w"))
    return rows.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
