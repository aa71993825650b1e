"""Whitening of embeddings: the leading principal components, each scaled to unit variance.

Entries become integers, so the scatter matrix is exact.  Its characteristic polynomial
is found modulo many primes, each in a Spark task, by reduction to Hessenberg form, and
put together by Chinese remaindering.  All its roots are real: the sign changes of its
coefficients, after a shift, count the roots above a bound.  That isolates the largest
eigenvalues to ``FRACTION_BITS`` binary places.  Inverse iteration in long decimals then
gives the components, also where eigenvalues lie close together or repeat.

The driver holds matrices of the vectors' dimension, never vectors.

Results for odd rows: vectors that are null or hold null, NaN or infinite entries are left
out, as are those whose length is not that of most distinct vectors (of the longer, in a
tie); components without variance are left out, so fewer may return, and none for fewer
than two distinct vectors.  Repeated vectors count once in the fit and each get their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 256
COMPONENTS = 4
FRACTION_BITS = 128
#: Decimal digits beyond those of the matrix in which components are computed.
EXTRA_DIGITS = 60
#: Tasks that add up the partial sums of all others, and that share the primes.
SUMMING_TASKS = 16
LARGEST_PRIME = 2**31


@dataclass
class Moments:
    """Number, sums and scatter of distinct vectors; integers without a size limit."""

    n: int
    sums: np.ndarray
    squares: np.ndarray

    @property
    def scatter(self) -> np.ndarray:
        """``n`` squared times the covariance."""
        return self.n * self.squares - np.outer(self.sums, self.sums)


@dataclass
class Whitening:
    n: int
    sums: np.ndarray
    axes: np.ndarray  # a row per component: a unit eigenvector
    deviations: np.ndarray  # each component's standard deviation
    explained: np.ndarray
    identity_error: float


def integer_entries(vector: Column | str) -> Column:
    """The vector's entries times ``SCALE``, rounded down; null for a vector that can't be used."""
    vector = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c * SCALE)))


def exact_product(x: np.ndarray) -> np.ndarray:
    """The integers ``x.T @ x``, through doubles where they hold every sum exactly."""
    if len(x) * float(np.abs(x.astype(np.float64)).max(initial=0)) ** 2 < 2**53:
        own = x.astype(np.float64)
        return (own.T @ own).astype(np.int64).astype(object)
    own = x.astype(object)
    return own.T.dot(own)


def _sums(totals: dict[int, Moments]) -> pa.RecordBatch:
    rows = [(d, m.n, [str(v) for v in (*m.sums, *m.squares.ravel())]) for d, m in totals.items()]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["size", "n", "sums"])


def _add(totals: dict[int, Moments], size: int, more: Moments) -> None:
    own = totals.get(size)
    totals[size] = Moments(own.n + more.n, own.sums + more.sums, own.squares + more.squares) if own else more


def _parse(size: int, n: int, sums: list[str]) -> Moments:
    values = np.array([int(v) for v in sums], object)
    return Moments(n, values[:size], values[size:].reshape(size, size))


def moments(vectors: DataFrame) -> Moments | None:
    """The moments of the distinct vectors ``x`` of the most frequent length."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            own = batch.column("x")
            sizes, entries = own.value_lengths().to_numpy(), own.flatten().to_numpy()
            of_entry = np.repeat(sizes, sizes)
            for size in np.unique(sizes[sizes > 0]).tolist():
                x = entries[of_entry == size].reshape(-1, size)
                _add(totals, size, Moments(len(x), x.astype(object).sum(0), exact_product(x)))
        yield _sums(totals)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            for row in batch.to_pylist():
                _add(totals, row["size"], _parse(**row))
        yield _sums(totals)

    schema = "size long, n long, sums array<string>"
    parts = vectors.select("x").distinct().mapInArrow(measure, schema)
    totals: dict[int, Moments] = {}
    for row in parts.repartition(SUMMING_TASKS).mapInArrow(add_up, schema).toLocalIterator():
        _add(totals, row["size"], _parse(**row.asDict()))
    return totals[max(totals, key=lambda d: (totals[d].n, d))] if totals else None


def primes(above: int) -> list[int]:
    """The largest primes below ``LARGEST_PRIME`` whose product exceeds the bound."""
    small = np.ones(math.isqrt(LARGEST_PRIME) + 1, bool)
    small[:2] = False
    for i in range(2, math.isqrt(len(small)) + 1):
        small[i * i :: i] = False
    divisors, found, product, candidate = np.flatnonzero(small), [], 1, LARGEST_PRIME
    while product <= above:
        candidate -= 1
        if np.all(candidate % divisors):
            found.append(candidate)
            product *= candidate
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x I - matrix)`` modulo the prime, constant first, through Hessenberg form."""
    a = (matrix % prime).astype(np.int64)
    size = len(a)
    for k in range(size - 2):
        below = np.flatnonzero(a[k + 1 :, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + below[0]]
        a[swap] = a[swap[::-1]]
        a[:, swap] = a[:, swap[::-1]]
        factors = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, prime) % prime
        a[k + 2 :] = (a[k + 2 :] - factors[:, None] * a[k + 1] % prime) % prime
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2 :] * factors % prime).sum(1)) % prime
    # Row k is the polynomial of the leading k by k block.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, size + 1):
        factors, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factors[i] = below * int(a[i, k - 1]) % prime
            below = below * int(a[i, i - 1]) % prime if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (factors[:, None] * leading[:k] % prime).sum(0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x I - matrix)``, constant first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    # The roots' mean is trace / size, so no coefficient exceeds this.
    bound = (2 + int(np.trace(matrix)) // size) ** size

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(rest=[polynomial_modulo(matrix, p) for p in batch["prime"].tolist()])

    moduli = spark.createDataFrame(pd.DataFrame({"prime": primes(2 * bound)})).repartition(SUMMING_TASKS)
    found, product = [0] * (size + 1), 1
    for row in moduli.mapInPandas(reduce, "prime long, rest array<long>").toLocalIterator():
        inverse = pow(product, -1, row["prime"])
        found = [c + product * ((r - c) * inverse % row["prime"]) for c, r in zip(found, row["rest"], strict=True)]
        product *= row["prime"]
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed the bound, repeated ones each time, if all roots are real."""
    shifted = polynomial.copy()
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += bound * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], wanted: int) -> list[int]:
    """The largest roots, rounded up, of a monic polynomial whose roots are real and not negative."""

    def value(at: int) -> int:
        total = 0
        for c in reversed(polynomial):
            total = total * at + c
        return total

    found: list[int] = []
    top = max(0, -polynomial[-2]) + 1
    for place in range(1, min(wanted, len(polynomial) - 1) + 1):
        low, above_low, high, above_high = -1, len(polynomial) - 1, top, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(polynomial, middle)
            else:
                # One root is left between them: the sign tells on which side it lies.
                sign = value(middle)
                above = above_low if sign and (sign < 0) == (above_low % 2 == 1) else above_high
            if above >= place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(high)
    return found


def solve(matrix: np.ndarray, right: np.ndarray, least: Decimal) -> np.ndarray:
    """The solution of a system of decimals; a pivot of zero counts as ``least``."""
    a, size = np.concatenate((matrix, right), 1), len(matrix)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or least
        factors = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:]
    solution = a[:, size:]
    for k in range(size - 1, -1, -1):
        solution[k] = (solution[k] - a[k, k + 1 : size].dot(solution[k + 1 :])) / a[k, k]
    return solution


def eigenvectors(matrix: np.ndarray, value: int, count: int) -> np.ndarray:
    """Orthogonal unit eigenvectors, a row each, of an eigenvalue given in ``2 ** -FRACTION_BITS``."""
    with localcontext() as context:
        context.prec = 2 * len(str(max(int(np.trace(matrix)), 1))) + EXTRA_DIGITS
        size, draw = len(matrix), Random(0)
        shifted = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        shifted[np.diag_indices(size)] -= Decimal(value) / 2**FRACTION_BITS
        vectors = np.array([[Decimal(draw.randint(-999, 999)) for _ in range(count)] for _ in range(size)], object)
        for _ in range(3):
            vectors = solve(shifted, vectors, Decimal(10) ** -EXTRA_DIGITS)
            for i in range(count):
                for j in range(i):
                    vectors[:, i] -= vectors[:, j].dot(vectors[:, i]) * vectors[:, j]
                vectors[:, i] /= vectors[:, i].dot(vectors[:, i]).sqrt()
        return vectors.T.astype(np.float64)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct integer vectors ``x``; None without any variance."""
    found = moments(vectors)
    if found is None or not np.trace(found.scatter):
        return None
    scatter, trace = found.scatter, int(np.trace(found.scatter))
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    size = len(scatter)
    # Roots of this polynomial are the eigenvalues in units of 2 ** -FRACTION_BITS.
    scaled = [c << FRACTION_BITS * (size - i) for i, c in enumerate(polynomial)]
    values = [v for v in largest_roots(scaled, components + 1) if v > 0]
    axes: list[np.ndarray] = []
    for value in dict.fromkeys(values[:components]):
        repeated = roots_above(scaled, value - 1) - roots_above(scaled, value) if values.count(value) > 1 else 1
        axes += list(eigenvectors(scatter, value, repeated))
    kept = min(components, len(values))
    axes, values = np.array(axes[:kept]), values[:kept]
    unit = 2**FRACTION_BITS
    deviations = np.array([math.sqrt(v / (unit * found.n**2)) for v in values])
    covariance = np.array([[float(v / found.n**2) for v in row] for row in scatter])
    whitened = axes @ covariance @ axes.T / np.outer(deviations, deviations)
    return Whitening(
        found.n, found.sums, axes, deviations, np.array([v / (unit * trace) for v in values]),
        float(np.abs(whitened - np.eye(kept)).max()),
    )


def project(x: Column | str, model: Whitening) -> Column:
    """Struct of a vector's squared deviation from the mean, times ``n`` squared, and its whitened components."""

    @F.pandas_udf("deviation string, whitened array<double>")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scale = model.axes / model.deviations[:, None]
        for batch in batches:
            own = np.stack(batch.to_list()) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            largest = model.n * float(np.abs(own.astype(np.float64)).max(initial=0)) + float(max(map(abs, model.sums)))
            whole = np.int64 if largest**2 * own.shape[1] < 2**62 else object
            centred = own.astype(whole) * model.n - model.sums.astype(whole)
            yield pd.DataFrame({
                "deviation": [str(v) for v in (centred * centred).sum(1).tolist()],
                "whitened": list((centred / model.n).astype(np.float64) @ scale.T),
            })

    return apply(x)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row per usable vector and component: id, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is a decimal of 38 digits, null beyond them.
    """
    usable = vectors.select(F.col(id_col).alias("id"), integer_entries(vector_col).alias("x")).filter("x is not null")
    model = fit(usable, components)
    if model is None:
        nothing = F.lit(None)
        return usable.limit(0).select(
            "id", F.lit(0).alias("component"), nothing.cast("long").alias("n"), nothing.cast("decimal(38,0)").alias("deviation"),
            *(nothing.cast("double").alias(c) for c in ("whitened", "explained", "identity_error")),
        )
    found = usable.filter(F.size("x") == len(model.sums)).select("id", project("x", model).alias("found"))
    share = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("place") + 1)
    return found.select("id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
        "whitened",
        share.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
