"""Whiten embeddings along their leading principal components.

Components are the same however the table is split: vectors are rounded to a
fixed grid, so sums over rows are exact whole numbers, and only the covariance
matrix, whose size depends on the dimensions alone, reaches the driver. There
its leading eigenvalues are found by slicing the spectrum: the inertia of a
shifted matrix counts the eigenvalues above the shift, which isolates each one
and proves its number after Rayleigh quotient iteration has converged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.steps import stored
from edgelytics.session import fresh_state_path

#: Vectors are rounded down to multiples of one over this.
GRID = 256
COMPONENTS = 4
#: Rows whose products are summed at once in a task.
BLOCK_ROWS = 4096
#: Products of centred entries up to this many grid steps are exact as doubles.
LARGEST = 1 << 25


# --------------------------------------------------------------------------
# Leading eigenvalues of a symmetric matrix
# --------------------------------------------------------------------------


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``.

    By Sylvester's law of inertia these are the positive ones of D in a
    factorisation L D L' of the shifted matrix. D has blocks of one or two
    rows, chosen by the largest entry left, which keeps the factors bounded.
    """
    a = matrix - shift * np.eye(len(matrix))
    count = 0
    growth = (1 + np.sqrt(17)) / 8
    while len(a):
        n = len(a)
        diagonal = np.abs(np.diag(a))
        r = int(diagonal.argmax())
        i, j = divmod(int(np.abs(a).argmax()), n)
        if a[i, j] == 0:
            break  # only eigenvalues equal to the shift are left
        if diagonal[r] >= growth * abs(a[i, j]):
            pivots = [r]
            count += a[r, r] > 0
        else:
            pivots = [i, j]
            count += 1  # such a block has one eigenvalue of either sign
        rest = np.delete(np.arange(n), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
        a = (a + a.T) / 2
    return int(count)


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from a shift; it stays orthogonal to those found before."""

    def solve(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            return vector  # the shift is an eigenvalue to the last bit
        for other in found:
            vector = vector - other * (other @ vector)
        return vector / np.linalg.norm(vector)

    for _ in range(3):
        vector = solve(shift, vector)
    best, least = (shift, vector), np.inf
    for _ in range(30):
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= least / 2:
            break
        best, least = (value, vector), error
        vector = solve(value, vector)
    return best


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order, and their unit eigenvectors as columns.

    Eigenvalues that are zero to working precision are left out. Equal ones
    get any orthonormal vectors of their space.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    precision = 8 * size * np.finfo(float).eps * bound
    values: list[float] = []
    vectors: list[np.ndarray] = []
    start = np.random.default_rng(1).normal(size=size)
    positive = eigenvalues_above(matrix, precision) if bound else 0
    for number in range(1, min(wanted, positive) + 1):
        # At least `number` eigenvalues lie above low, and fewer above high.
        low, above_low = precision, positive
        high, above_high = bound * 1.01, 0
        while True:
            middle = (low + high) / 2
            narrow = high - low <= precision
            if narrow or (above_low == number and above_high == number - 1):
                value, vector = _rayleigh(matrix, middle, start, vectors)
                if narrow or eigenvalues_above(matrix, value - precision) >= number > eigenvalues_above(matrix, value + precision):
                    break
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors.append(vector)
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors).reshape(-1, size)[order].T


# --------------------------------------------------------------------------
# Sums over the table
# --------------------------------------------------------------------------


def on_grid(vector: Column, grid: int = GRID) -> Column:
    """Each entry as a whole number of steps of the grid, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * grid).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed_products(vectors: DataFrame, size: int, rows_of: Callable, block: int, kind: str) -> list[list]:
    """The sum over all rows of ``v v'``, where ``rows_of`` gives the ``v`` of a block of grid vectors.

    Tasks add up their own rows, so that only one matrix per task is shuffled.
    With whole numbers (``kind`` decimal), the sum of a block must be exact as
    a double; sums of blocks then are exact at any size.
    """
    upper = np.triu_indices(size)
    whole = kind.startswith("decimal")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(upper[0]), dtype=object if whole else np.float64)
        for batch in batches:
            for first in range(0, len(batch), block):
                rows = rows_of(_matrix_of(batch["x"].slice(first, block))).astype(np.float64)
                part = (rows.T @ rows)[upper]
                total = total + (part.astype(np.int64).astype(object) if whole else part)
        sums = pa.array(total.tolist(), pa.decimal128(38, 0) if whole else pa.float64())
        yield pa.RecordBatch.from_arrays([*map(pa.array, upper), sums], ["i", "j", "s"])

    matrix = [[0] * size for _ in range(size)]
    parts = vectors.select("x").mapInArrow(scan, f"i long, j long, s {kind}")
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("s")).collect():
        matrix[i][j] = matrix[j][i] = int(total) if whole else total
    return matrix


class Whitening(NamedTuple):
    """Fitted on ``n`` vectors with per-dimension ``sums``: eigenvalues, eigenvectors and how exact they are."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one column per component."""
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on a table of distinct grid vectors ``x``; none if it is empty.

    The covariance divides by the number of vectors. Rows are centred on the
    nearest grid point before they are multiplied, and the rest of the mean is
    taken off in exact whole numbers.
    """
    size, largest, n = vectors.agg(
        F.max(F.size("x")), F.max(F.greatest(F.array_max("x"), -F.array_min("x"))), F.count("*")
    ).first()
    if not n:
        return None
    if largest > LARGEST:
        raise ValueError(f"entries must lie within {LARGEST} grid steps of zero, not {largest}")
    sums = vectors.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c")).collect()
    totals = [total for _, total in sorted(sums)]
    centre = [(2 * total + n) // (2 * n) for total in totals]
    rest = [total - n * c for total, c in zip(totals, centre)]
    middle = np.array(centre, dtype=np.int64)
    block = min(BLOCK_ROWS, (1 << 53) // max(1, 2 * largest) ** 2)
    products = _summed_products(vectors, size, lambda x: x - middle, block, "decimal(38,0)")
    covariance = np.array([[(n * products[i][j] - rest[i] * rest[j]) / n**2 for j in range(size)] for i in range(size)])

    values, directions = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    fitted = Whitening(n, np.array(totals), values, directions, values / (trace or 1.0), 0.0)
    if not len(values):
        return fitted

    # A column of ones beside the coordinates gives their means from the same products.
    def with_ones(x: np.ndarray) -> np.ndarray:
        return np.column_stack([fitted.project(x), np.ones(len(x))])

    moments = np.array(_summed_products(vectors, len(values) + 1, with_ones, BLOCK_ROWS, "double")) / n
    whitened = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return fitted._replace(identity_error=float(np.abs(whitened - np.eye(len(values))).max()))


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector along the leading components.

    One row per vector and component (from 1, up to ``COMPONENTS``):
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    ``n`` is the number of distinct grid vectors that the components are
    fitted on, so copies carry no extra weight; ``deviation`` is the squared
    distance from their mean in units of one over ``n``, exact, as a decimal;
    ``explained`` is the component's share of the total variance, and
    ``identity_error`` how far the whitened covariance is from the identity.

    Vectors that are null or empty, or hold null or non-finite entries, give
    no row; neither do those of another length than the commonest one (the
    longer, if equally common). Repeated rows are each reported. Directions
    without variance are no components, so a table whose usable vectors are
    all equal, or an empty one, gives no rows.
    """
    spark = embeddings.sparkSession
    path = fresh_state_path(spark, "whitening")
    rows = embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("v")).where(usable(F.col("v")))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows = rows.where(F.size("v") == size).select("vec_id", on_grid(F.col("v")).alias("x"))
    fitted = fit_whitening(stored(rows.select("x").distinct(), f"{path}/distinct"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double"
    )
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], schema)
    k = len(fitted.values)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix_of(batch["x"])
            away = x * fitted.n - fitted.sums
            if int(np.abs(away).max(initial=0)) ** 2 * size >= 1 << 63:
                away = away.astype(object)  # squares that need more than 64 bits
            deviation = (away * away).sum(axis=1).tolist()
            times = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(times)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(times), fitted.n)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(times)),
                    pa.array(fitted.project(x).ravel()),
                    pa.array(np.tile(fitted.explained, len(batch))),
                    pa.array(np.full(len(times), fitted.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(scan, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their leading components; a deviation beyond 64 bits is null."""
    whitened = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
