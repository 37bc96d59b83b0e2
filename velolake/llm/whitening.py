"""Whitening of embeddings with principal components from an exact characteristic polynomial.

Entries are rounded down to a grid, so the scatter matrix consists of whole numbers and is summed without error.  Its
characteristic polynomial is found modulo many primes side by side and put together by Chinese remaindering.  As all its roots are
real, sign changes of its coefficients count the roots above any point exactly, which isolates them to as many digits as
wanted.  With such a root, inverse iteration yields the component to full double precision.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary places of a root below the unit of the scatter matrix, and decimal digits of the arithmetic with it.
ROOT_BITS, DIGITS = 160, 90


def gridded(values: pa.ListArray, size: int, grid: int) -> np.ndarray:
    """Entries in whole steps of 1 / ``grid``, rounded down, one row for each vector."""
    return np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(float) * grid).reshape(-1, size).astype(np.int64)


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding, as Python integers."""
    largest = int(np.abs(x).max(initial=0))
    # Sums of whole numbers below 2 ** 53 are exact in floating point, whose matrix product is the fastest.
    rows = 2**53 // max(largest**2, 1)
    if rows < 1:
        return x.astype(object).T @ x.astype(object)
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), rows):
        part = x[at : at + rows].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(vectors: DataFrame, column: str, size: int, grid: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sum, and n squared times their covariance, all exact.

    One matrix per task is summed by its places, so only as many numbers as it has reach the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = gridded(batch[column], size, grid)
            total += products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        places, values = np.arange(total.size), [Decimal(int(v)) for v in total.flat]
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values, pa.decimal128(38, 0))], ["place", "value"])

    summed = vectors.select(column).mapInArrow(add_up, "place long, value decimal(38, 0)").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2, object)
    for row in summed.collect():
        total[row.place] = int(row.value)
    total = total.reshape(size + 1, size + 1)
    n, sums = total[0, 0], total[0, 1:]
    return int(n), sums.tolist(), n * total[1:, 1:] - np.outer(sums, sums)


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2 ** 31, the leading one first.

    Similarity steps bring the matrix to Hessenberg form, whose leading minors then follow one from another.
    """
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for j in range(size - 2):
        below = np.flatnonzero(h[j + 1 :, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factors = h[j + 2 :, j] * pow(int(h[j + 1, j]), -1, prime) % prime
        h[j + 2 :] = (h[j + 2 :] - factors[:, None] * h[j + 1] % prime) % prime
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2 :] * factors % prime).sum(axis=1)) % prime
    minors = np.zeros((size + 1, size + 1), np.int64)  # coefficients by rising power
    minors[0, 0] = 1
    for k in range(size):
        minors[k + 1, 1:] = minors[k, :-1]
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else chain
        minors[k + 1] = (minors[k + 1] - (weights[:, None] * minors[: k + 1] % prime).sum(axis=0)) % prime
    return minors[size, ::-1].tolist()


def primes_beyond(product: int) -> list[int]:
    """The largest primes below 2 ** 31, as many as multiply to more than ``product``."""
    sieve = np.ones(46_342, bool)
    for i in range(2, 216):
        sieve[i * i :: i] = False
    small, found, candidate, reached = np.flatnonzero(sieve)[2:], [], 2**31, 1
    while reached <= product:
        candidate -= 1
        if (candidate % small).all():
            found.append(candidate)
            reached *= candidate
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semi-definite matrix of whole numbers, the leading one first."""
    size = len(matrix)
    # No coefficient exceeds (1 + mean root) ** size; twice that leaves room for signs.
    primes = primes_beyond(2 * (2 + int(np.trace(matrix)) // size) ** size)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "remainders": [polynomial_modulo(matrix, p) for p in batch["prime"]]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    frame = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    whole, total = math.prod(primes), [0] * (size + 1)
    for row in frame.mapInPandas(reduce, "prime long, remainders array<long>").collect():
        others = whole // row.prime
        unit = others * pow(others, -1, row.prime)
        total = [t + unit * r for t, r in zip(total, row.remainders)]
    return [(t + whole // 2) % whole - whole // 2 for t in total]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots lie above ``point``, for a polynomial with real roots only: the sign changes once ``point`` is the origin."""
    shifted, rest = [], coefficients
    while rest:
        rest = list(accumulate(rest, lambda above, own: above * point + own))
        shifted.append(rest.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], wanted: int) -> list[tuple[Decimal, int]]:
    """The largest roots above zero, falling, each with how often it occurs, up to ``wanted`` in total."""
    size = len(coefficients) - 1
    scaled = [c << ROOT_BITS * k for k, c in enumerate(coefficients)]
    found, open_ranges = [], [(0, -scaled[1] + 1, roots_above(scaled, 0), 0)]
    while open_ranges:
        low, high, above_low, above_high = open_ranges.pop()
        if above_low == above_high or above_high >= wanted:
            continue
        if above_low - above_high == 1:
            while high - low > 1:
                middle = (low + high) // 2
                *_, value = accumulate(scaled, lambda above, own: above * middle + own)
                # The sign at a point tells whether an even or odd number of roots lies above it.
                if not value:
                    low, high = middle - 1, middle
                elif (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found.append((above_high, high, above_low - above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        open_ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    with decimal.localcontext(prec=DIGITS + size):
        return [(Decimal(root) / 2**ROOT_BITS, times) for _, root, times in sorted(found)]


def components_of(matrix: np.ndarray, root: Decimal, times: int) -> np.ndarray:
    """``times`` orthonormal vectors that the matrix stretches by ``root``, by inverse iteration with many digits."""
    size = len(matrix)
    with decimal.localcontext(prec=DIGITS):
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        tiny = (1 + abs(a).max()).scaleb(-DIGITS)
        a[np.diag_indices(size)] -= root
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        found: list[np.ndarray] = []
        for t in range(times):
            vector = np.array([Decimal((i * 7919 + t * 104_729) % 1009 + 1) for i in range(size)], object)
            for _ in range(3):
                vector = vector[order]
                for k in range(size):
                    vector[k] -= a[k, :k] @ vector[:k] if k else 0
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - (a[k, k + 1 :] @ vector[k + 1 :] if k < size - 1 else 0)) / a[k, k]
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array([[float(v) for v in vector] for vector in found])


def principal_components(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Roots and unit vectors of the largest components with a root above zero; one row for each."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), wanted)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place in batch["place"]:
                yield pd.DataFrame({"place": place, "vector": components_of(matrix, *roots[place]).tolist()})

    if not roots:
        return np.zeros(0), np.zeros((0, len(matrix)))
    tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(i,) for i in range(len(roots))], "place long").repartition(tasks).mapInPandas(solve, "place long, vector array<double>").collect()
    rows.sort(key=lambda row: row.place)
    return np.array([float(roots[r.place][0]) for r in rows])[:wanted], np.array([r.vector for r in rows])[:wanted]


def whitened(vectors: DataFrame, column: str = "embedding", wanted: int = 32, grid: int = 64) -> DataFrame:
    """Vectors in up to ``wanted`` uncorrelated coordinates of variance 1, from the strongest component on.

    Entries count in whole steps of 1 / ``grid`` and must stay below 10 ** 12.  Rows drop out if their vector is null, holds a null, NaN or
    infinite entry, or has another length than most vectors (of equally frequent lengths the longest counts).  Repeated rows all count.
    Components without variance are left out, so equal vectors, or a single one, have none.

    All other columns are kept.  ``whitened`` and ``explained`` (share of the variance) are arrays over the components.  ``n`` is the number of vectors,
    ``deviation`` n squared times the squared distance from the mean in grid steps, exact, and ``identity_error`` the
    largest difference of the coordinates' covariance from the identity matrix.  Suits vectors of up to some two hundred entries.
    """
    spark = vectors.sparkSession
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.coalesce(finite, F.lit(False)))
    lengths = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths.size if lengths else 0
    fit = usable.where(F.size(column) == size)
    n, sums, matrix = scatter(fit, column, size, grid) if size else (0, [], np.zeros((0, 0), object))
    roots, components = principal_components(spark, matrix, wanted) if size else (np.zeros(0), np.zeros((0, 0)))
    # A root is n squared times a variance.
    projection = (components / np.sqrt(roots)[:, None]).T if len(roots) else np.zeros((size, 0))
    total = float(np.trace(matrix)) if size else 0.0
    explained = (roots / total).tolist() if total else []

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        """n times the difference from the mean, exact."""
        x = gridded(batch[column], size, grid)
        wide = (int(np.abs(x).max(initial=0)) * n + max(map(abs, sums), default=0)) ** 2 * max(size, 1) >= 2**63
        return n * x.astype(object if wide else np.int64) - np.array(sums, object if wide else np.int64)

    def second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(roots) + 1,) * 2)
        for batch in batches:
            w = np.hstack([np.ones((len(batch), 1)), centred(batch).astype(float) @ projection])
            found += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["place", "value"])

    error = None
    if len(roots):
        moments = np.zeros((len(roots) + 1) ** 2)
        for row in fit.select(column).mapInArrow(second_moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            moments[row.place] = row.value / n
        moments = moments.reshape(len(roots) + 1, -1)
        # The coordinates are centred already; what rounding left of their means is taken out too.
        error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(roots))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t = centred(batch)
            squares = (t * t).sum(axis=1)
            squares = pa.array([Decimal(int(v)) for v in squares], pa.decimal128(38, 0)) if t.dtype == object else pa.array(squares).cast(pa.decimal128(38, 0))
            w = t.astype(float) @ projection
            lists = pa.ListArray.from_arrays(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1], w.ravel())
            columns = {name: c for name, c in zip(batch.schema.names, batch.columns) if name not in added}
            yield pa.RecordBatch.from_pydict(columns | {"deviation": squares, "whitened": lists})

    added = ("n", "deviation", "whitened", "explained", "identity_error")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in fit.schema if f.name not in added]
    return fit.drop(*added).mapInArrow(project, ", ".join([*kept, "deviation decimal(38, 0)", "whitened array<double>"])).select(
        *[f.name for f in fit.schema if f.name not in added], F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in 32 whitened coordinates, one row for each coordinate."""
    found = whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", "at").alias("explained"), "identity_error",
    )
