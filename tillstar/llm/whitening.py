"""Whitening of embeddings along the leading eigenvectors of their covariance.

Entries are first put on a grid of whole numbers, so sums and products over all
vectors are exact in whatever order they are added. Tasks add up the products of their own
vectors, one row of the covariance is summed at a time, and only the finished
covariance, whose size is the squared length of a vector, reaches the driver.

There its spectrum is sliced. A factorization L D Lt of the covariance minus a
shift has as many positive pivots as there are eigenvalues above the shift. Such
counts halve an interval until it holds one eigenvalue or a tight cluster.
Rayleigh quotient iteration then finds the eigenvector, and two more counts
around its eigenvalue certify the number that it was looked up by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
# Grid points per unit, and what is added so that they are positive.
GRID = 64
OFFSET = 1_000_000
# Vectors with an entry beyond this take no part: their squares would leave the range of exact sums.
LARGEST = 1 << 30
# Rows multiplied at a time.
SLICE_ROWS = 4_096


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive, by the pivots of its L D Lt factorization.

    The largest diagonal entry left is the next pivot. Where it is small beside
    its column, a block of two is taken, which has one eigenvalue of each sign.
    """
    a, found, at = np.array(matrix, float), 0, 0
    while at < len(a):
        i = at + int(np.abs(np.diagonal(a)[at:]).argmax())
        a[[at, i]] = a[[i, at]]
        a[:, [at, i]] = a[:, [i, at]]
        column = np.abs(a[at + 1 :, at])
        largest = column.max(initial=0.0)
        if abs(a[at, at]) >= 0.64 * largest:
            if a[at, at] == 0:
                return found
            found += int(a[at, at] > 0)
            width = 1
        else:
            j = at + 1 + int(column.argmax())
            a[[at + 1, j]] = a[[j, at + 1]]
            a[:, [at + 1, j]] = a[:, [j, at + 1]]
            found += 1
            width = 2
        rest = at + width
        across = a[rest:, at:rest]
        a[rest:, rest:] -= across @ np.linalg.solve(a[at:rest, at:rest], across.T)
        at = rest
    return found


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out. Equal ones get
    orthogonal vectors of their common space.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    rounding = 4 * size * np.finfo(float).eps * bound
    eye, random = np.eye(size), np.random.default_rng(11)
    counts: dict[float, int] = {bound + rounding: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = positive_eigenvalues(matrix - shift * eye)
        return counts[shift]

    def solved(shift: float, vector: np.ndarray) -> np.ndarray:
        while True:
            try:
                return np.linalg.solve(matrix - shift * eye, vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                shift += rounding / 64

    def settle(vector: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
        """Inverse iteration from the shift, then Rayleigh quotient iteration, at right angles to ``found``."""
        for turn in range(12):
            vector = solved(shift, vector)
            for _ in range(2):
                vector = vector - found @ (found.T @ vector)
                vector = vector / np.linalg.norm(vector)
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= rounding / 4 and turn > 2:
                break
            shift = value if turn > 1 else shift
        return value, vector

    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(count, above(rounding) if size else 0) + 1):
        low = max(shift for shift, n in counts.items() if n >= number)
        high = min(shift for shift, n in counts.items() if n < number)
        while True:
            middle = (low + high) / 2
            narrow = high - low <= rounding
            if narrow or above(low) - above(high) == 1:
                value, vector = settle(random.standard_normal(size), middle, vectors)
                if above(value - 2 * rounding) >= number > above(value + 2 * rounding):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} is not certified near {middle}")
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``part(rows)`` over all slices of grid vectors; only a matrix of ``shape`` reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for rows in _slices(batches):
            total += part(rows[1])
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(shape[0]), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(add, "row int, sums array<double>").select("row", F.posexplode("sums").alias("col", "value"))
    found = parts.groupBy("row", "col").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape)
    out[found.column("row").to_numpy(), found.column("col").to_numpy()] = found.column("value").to_numpy()
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid points (without the offset) of a few thousand vectors at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            rows = batch.slice(start, SLICE_ROWS)
            yield rows.column(0), np.floor(GRID * rows.column(1).flatten().to_numpy()).reshape(len(rows), -1)


def whitened_vectors(table: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and leading component of the covariance of all vectors.

    (id, component, n, deviation, whitened, explained, identity_error): components
    are numbered from 1 by falling variance; ``whitened`` is the centred vector
    along the component in units of its standard deviation, ``explained`` the
    component's share of the whole variance. ``deviation`` is the exact squared
    distance of n times the vector from the sum of all n, null beyond 38 digits.
    ``identity_error`` says how far the covariance of all whitened values is from
    the identity.

    Vectors that are null, empty or hold a null, non-finite or huge entry take no
    part, nor do those shorter than the longest. Components without variance are
    left out, so an empty table, a single vector or equal vectors give no rows.
    Ids may be null or repeated. The driver's work grows with the cube of the
    vectors' length, not with their number.
    """
    entries = F.col(vector_col).cast("array<double>")
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    usable = table.select(F.col(id_col).alias("id"), entries.alias("v")).filter(whole)
    length = usable.agg(F.max(F.size("v"))).first()[0] or 0
    usable = usable.filter((F.size("v") == length) & (F.size("v") > 0))

    totals = summed(usable, lambda z: np.append(z.sum(axis=0), len(z))[None], (1, length + 1))[0]
    n = int(totals[-1])
    middle = np.round(totals[:-1] / max(n, 1))
    # What the sum of all vectors has over n times the rounded mean.
    over = totals[:-1] - n * middle
    mean = over / max(n, 1)
    products = summed(usable, lambda z: (z - middle).T @ (z - middle), (length, length))
    covariance = products / max(n, 1) - np.outer(mean, mean)
    values, vectors = leading_eigenpairs(covariance, components)
    scaled = vectors / np.sqrt(values)

    def moments(z: np.ndarray) -> np.ndarray:
        w = (z - middle - mean) @ scaled
        return np.vstack([w.T @ w, w.sum(axis=0)])

    second = summed(usable, moments, (len(values) + 1, len(values))) / max(n, 1)
    error = np.abs(second[:-1] - np.outer(second[-1], second[-1]) - np.eye(len(values))).max(initial=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        constant = sum(int(t) ** 2 for t in over)
        for ids, z in _slices(batches):
            y = z - middle
            exact = [n * n * int(a) - 2 * n * int(b) + constant for a, b in zip((y * y).sum(axis=1), y @ over)]
            deviation = pa.array([Decimal(d) if d < 10**38 else None for d in exact], pa.decimal128(38, 0))
            whitened = pa.array(list((y - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([ids, deviation, whitened], ["id", "deviation", "whitened"])

    id_type = usable.schema["id"].dataType.simpleString()
    rows = usable.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*[F.lit(float(v)) for v in values / max(np.trace(covariance), np.finfo(float).tiny)]).cast("array<double>")
    rows = rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the 32 leading components of their covariance."""
    rows = whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return rows.withColumn("deviation", F.expr("try_cast(deviation as bigint)")).withColumnRenamed("id", "vec_id")
