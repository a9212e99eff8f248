"""Whitening of embeddings by exact arithmetic.

Entries become whole numbers, so the scatter matrix of all vectors is an exact
integer matrix, whatever the order in which tasks add it up.  Its characteristic
polynomial is computed exactly: modulo many primes, by reduction to Hessenberg
form (each prime is a row that Spark hands to a task), then joined by the Chinese
remainder theorem.  All roots of this polynomial are real, so sign changes after a
shift count the roots above any point exactly; bisection isolates the largest ones
and narrows them far beyond double precision.  The components are the null-space
vectors of the matrix less each root, found by inverse iteration and corrected with
exact residuals.

Work on the driver depends on the vectors' length only, never on their number.
Defined results for odd input: vectors that are null, hold a null or non-finite entry,
or an entry beyond 2**40 are left out, and so are those not of the most frequent length
(of the longest one, if tied); repeated vectors count each; directions without any
variance have no component; an empty table, or one without variance, gives no components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import materialize, ship_package

#: Steps into which one unit of an entry is cut.
STEPS = 64
#: Bits behind the binary point of the isolated roots.
ROOT_BITS = 64


def whole_entries(vector: Column) -> Column:
    """A vector's entries as whole numbers of steps; null if the vector can't be used."""
    usable = F.forall(vector, lambda e: F.coalesce(F.abs(e.cast("double")) <= 2.0**40, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda e: F.floor(STEPS * e.cast("double"))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def products(vectors: DataFrame, width: int, centre: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums and the matrix of summed products of the only column's vectors, less ``centre``.

    Whole numbers are added up exactly and come back as Python numbers.
    """
    exact = centre is None
    kind = "decimal(38,0)" if exact else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width), object if exact else float)
        for batch in batches:
            part = _matrix(batch.column(0), width)
            if not exact:
                part = part - centre
            elif len(part) * int(np.abs(part).max(initial=0)) ** 2 >= 2**63:
                part = part.astype(object)
            total[:width] += part.T @ part
            total[width] += part.sum(axis=0)
        i, j = np.indices(total.shape).reshape(2, -1)
        values = pa.array([str(v) for v in total.ravel()]) if exact else pa.array(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["i", "j", "value"])

    parts = vectors.mapInArrow(add, f"i int, j int, value {'string' if exact else 'double'}")
    total = np.zeros((width + 1, width), object if exact else float)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum(F.col("value").cast(kind))).collect():  # width squared
        total[i, j] = int(value) if exact else value
    return total[width], total[:width]


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, highest power first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks, lowest power first
    minors[0, 0] = 1
    path = np.zeros(size, np.int64)  # products of the entries below the diagonal, from each row to this column
    for k in range(size):
        path[:k] = path[:k] * (h[k, k - 1] if k else 0) % p
        path[k] = 1
        lower = (path[: k + 1, None] * h[: k + 1, k, None] % p * minors[: k + 1] % p).sum(axis=0)
        minors[k + 1] = (np.roll(minors[k], 1) - lower) % p
    return minors[size][::-1].tolist()


def primes_below(limit: int, product: int) -> list[int]:
    """Primes downwards from ``limit`` until their product exceeds ``product``."""
    sieve = np.ones(1 << 16, bool)
    small = [n for n in range(2, 1 << 16) if sieve[n] and not sieve[n * n :: n].fill(False)]
    found = []
    while product:
        limit -= 1
        if all(limit % n for n in small):
            found.append(limit)
            product //= limit
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semidefinite integer matrix, highest power first."""
    size = len(matrix)
    bound = 2 * (2 + int(matrix.trace()) // size) ** size  # twice the largest possible coefficient
    primes = primes_below(1 << 31, bound)

    def reduce_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(residues=[polynomial_modulo(matrix, int(p)) for p in batch["prime"]])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 64), "prime")
    residues = table.mapInPandas(reduce_all, "prime long, residues array<long>").collect()
    modulus = math.prod(primes)
    coefficients = np.zeros(size + 1, object)
    for p, values in residues:
        rest = modulus // p
        coefficients += np.array(values, object) * (rest * pow(rest, -1, p))
    coefficients %= modulus
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``point``: the sign changes after a shift."""
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, top: int) -> list[tuple[int, int]]:
    """The largest positive roots, rounded up to whole numbers, with their multiplicities; none exceeds ``top``."""
    found, waiting = [], [(0, top, roots_above(coefficients, 0), 0)]
    while waiting and sum(m for _, m in found) < count:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:  # the sign alone now tells on which side of a point the root lies
            while high - low > 1:
                middle, value = (low + high) // 2, 0
                for c in coefficients:
                    value = value * middle + c
                if value and (value > 0) == (above_low % 2 == 0):
                    low = middle
                else:
                    high = middle
        if high - low == 1:
            found.append((high, above_low - above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(coefficients, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: int, multiplicity: int, earlier: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) for a root with ``ROOT_BITS`` fractional bits, at right angles to ``earlier`` ones."""
    size = len(matrix)
    shifted = matrix * 2**ROOT_BITS - root * np.eye(size, dtype=object)
    scale = int(np.abs(shifted).max()) or 1
    near = (shifted / scale).astype(float)
    vectors = np.random.default_rng(size).standard_normal((size, multiplicity))
    nudged = near + 1e-15 * np.eye(size)  # never exactly singular
    for _ in range(4):
        vectors = np.linalg.solve(nudged, vectors)
        vectors /= np.abs(vectors).max()
        vectors, _ = np.linalg.qr(vectors - earlier @ (earlier.T @ vectors))
    border = np.block([[near, vectors], [vectors.T, np.zeros((multiplicity, multiplicity))]])
    fine = 2**100
    exact = np.vectorize(lambda v: int(math.ldexp(v, 100)), otypes=[object])
    fixed = exact(vectors)
    for _ in range(4):
        residual = ((shifted @ fixed) / (scale * fine)).astype(float)
        step = np.linalg.lstsq(border, np.vstack([-residual, np.zeros((multiplicity, multiplicity))]), rcond=None)[0][:size]
        if not np.abs(step).max() < 1e-3:  # roots too close to tell their vectors apart
            return vectors
        fixed = fixed + exact(step)
    vectors, _ = np.linalg.qr((fixed / fine).astype(float))
    return vectors


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> tuple[DataFrame, np.ndarray, float]:
    """Project vectors on their main components and bring each to unit variance.

    Returns a table with ``row`` (the input columns), ``n`` (vectors fitted), ``deviation``
    (the squared distance from the mean, in steps, times ``n`` squared) and ``whitened``
    (by component); the share of the variance that each component explains; and the largest
    error of the whitened vectors' covariance, measured against the identity.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row")
    usable = vectors.select(row, whole_entries(F.col(vector)).alias("entries")).where("size(entries) > 0")
    sizes = usable.groupBy(F.size("entries").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    nothing = spark.createDataFrame([], usable.select("row").schema).selectExpr(
        "row", "0L as n", "cast(0 as decimal(38,0)) as deviation", "array(0D) as whitened"
    )
    if sizes is None:
        return nothing, np.zeros(0), 0.0
    width, n = sizes
    usable = usable.where(F.size("entries") == width)
    sums, squares = products(usable.select("entries"), width)
    scatter = n * squares - np.outer(sums, sums)
    if not scatter.trace():
        return nothing, np.zeros(0), 0.0
    polynomial = [c << (ROOT_BITS * k) for k, c in enumerate(characteristic_polynomial(spark, scatter))]
    axes, roots = np.zeros((width, 0)), []
    for root, multiplicity in largest_roots(polynomial, components, int(scatter.trace()) << ROOT_BITS):
        axes = np.hstack([axes, null_space(scatter, root, multiplicity, axes)])
        roots += [root / 2**ROOT_BITS] * multiplicity
    axes, roots = axes[:, :components], np.array(roots[:components])
    weights = axes * (n / np.sqrt(roots))
    mean = np.array([s / n for s in sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _matrix(batch.column(1), width)
            furthest = n * int(np.abs(entries).max(initial=0)) + int(np.abs(sums).max())
            kind = np.int64 if width * furthest**2 < 2**63 else object
            steps = n * entries.astype(kind) - sums.astype(kind)
            deviation = pa.array([str(d) for d in (steps * steps).sum(axis=1)])
            white = pa.array(list((entries - mean) @ weights), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, white], names=["row", "deviation", "whitened"])

    schema = usable.select("row").schema.add("deviation", "string").add("whitened", T.ArrayType(T.DoubleType()))
    projected = materialize(
        usable.mapInArrow(project, schema).select("row", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)"), "whitened"),
        "whitened",
    )
    white = projected.select("whitened")
    centre = products(white, len(roots), np.zeros(len(roots)))[0] / n
    covariance = products(white, len(roots), centre)[1] / n
    error = float(np.abs(covariance - np.eye(len(roots))).max())
    return projected, roots / float(scatter.trace()), error
