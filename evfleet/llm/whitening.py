"""Whitening of vectors by exact principal components.

Each entry counts as an integer number of 64ths, so the sums behind the
covariance are exact. Their integer scatter matrix has an integer
characteristic polynomial, which is put together from its remainders modulo
many primes (Hessenberg reduction and the Chinese remainder theorem). All its
roots are real, so counting sign changes isolates them to any precision, and
inverse iteration with as many digits finds the vectors they belong to.

The work on the polynomial grows with the fourth power of the number of
dimensions and not with the number of vectors: 64 dimensions take seconds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.sources.tables import read_table

#: Entries are rounded down to whole multiples of 1 / STEPS.
STEPS = 64
#: Vectors with an entry of this many steps or more are left out, so that sums fit.
TOO_LARGE = 2.0**40
#: Binary digits to which a root is known, and to which two roots have to agree to count as equal.
DIGITS, EQUAL = 150, 100


def _usable(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` finite entries, and the steps of their entries."""
    fits = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size
    entries = vectors.filter(pa.array(fits)).flatten().cast(pa.float64())
    steps = np.floor(STEPS * entries.to_numpy(zero_copy_only=False).reshape(-1, size))
    good = (np.abs(steps) < TOO_LARGE).all(axis=1)  # false for missing and NaN entries, too
    fits[fits] = good
    return fits, steps[good]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact matrix product of integers, in the fastest type that holds it."""
    largest = [max((abs(int(x)) for x in (m.max(), m.min())), default=0) if m.size else 0 for m in (a, b)]
    bound = largest[0] * largest[1] * a.shape[-1]
    kind = float if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object
    if kind is object:
        a, b = (m.astype(np.int64).astype(object) if m.dtype != object else m for m in (a, b))
    found = a.astype(kind) @ b.astype(kind)
    return found.astype(np.int64).astype(object) if kind is float else found.astype(object)


def _sums(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of usable vectors, the sum of their steps, and of all products of two of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            _, steps = _usable(batch.column(0), size)
            rows = np.column_stack([np.ones(len(steps)), steps])
            total += _product(rows.T, rows)
        i, j = np.triu_indices(size + 1)
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "total"])

    parts = vectors.select(column).mapInArrow(add, "i long, j long, total decimal(38,0)")
    total = np.zeros((size + 1, size + 1), object)
    for row in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[row.i, row.j] = total[row.j, row.i] = int(row.total)
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these bases decide all numbers below 3 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(
        (x := pow(base, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))
        for base in (2, 3, 5, 7)
    )


def _primes(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo ``prime``, the highest power first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):  # make everything below the first subdiagonal zero
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % prime).sum(axis=1)) % prime
    # row k: the polynomial of the first k rows and columns, lowest power first
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        weights, chain = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - (weights[:, None] * found[:k] % prime).sum(axis=0)) % prime
    return found[size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(xI - matrix), the highest power first.

    ``matrix`` is symmetric, has integers and no negative eigenvalue. Spark's
    tasks each take some of the primes.
    """
    size = len(matrix)
    primes = _primes(2 * (int(np.trace(matrix)) // size + 2) ** size)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    modulus = math.prod(primes)
    found = np.zeros(size + 1, object)
    for row in table.mapInArrow(reduce, "prime long, rest array<long>").collect():
        others = modulus // row.prime
        found += np.array(row.rest, object) * (others * pow(others, -1, row.prime))
    found %= modulus
    return [int(c) - modulus if c > modulus // 2 else int(c) for c in found]


def _above(polynomial: list[int], x: int) -> int:
    """Number of roots above ``x``: the sign changes of the polynomial moved there, as all roots are real."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += x * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int, int]]:
    """The largest positive roots as (numerator, binary digits after the point, multiplicity).

    All roots have to be real and none negative. Falling order, ``wanted``
    roots or all there are, multiple ones counted as often as they occur.
    """
    while not polynomial[-1]:  # each factor x is a root at zero
        polynomial = polynomial[:-1]
    if len(polynomial) == 1:
        return []
    # no positive root is smaller than the quotient of the last two coefficients
    small = abs(polynomial[-2]).bit_length() - abs(polynomial[-1]).bit_length() + 1
    shift = DIGITS + max(0, small)
    scaled = [c << (shift * i) for i, c in enumerate(polynomial)]
    top = abs(polynomial[1]) + 1 << shift

    def sign(x: int) -> int:
        value = 0
        for c in scaled:
            value = value * x + c
        return (value > 0) - (value < 0)

    found, count = [], 0
    parts = [(0, len(polynomial) - 1, top, 0)]  # from, roots above, to, roots above
    while parts and count < wanted:
        low, above_low, high, above_high = parts.pop()
        roots = above_low - above_high
        if not roots:
            continue
        if roots == 1:  # the polynomial changes its sign once
            end = sign(high)
            while end and high - low > 1:
                middle = (low + high) // 2
                if sign(middle) in (end, 0):
                    high = middle
                else:
                    low = middle
        elif high - low > max(1, high >> EQUAL):
            # far apart, halve the number of digits; near each other, the distance
            middle = 1 << (max(low, 1).bit_length() + high.bit_length()) // 2 if high > 4 * max(low, 1) else (low + high) // 2
            above = _above(scaled, middle)
            parts += [(low, above_low, middle, above), (middle, above, high, above_high)]
            continue
        found.append((high, shift, roots))
        count += roots
    return found


def _solver(matrix: list[list[Decimal]], tiny: Decimal):
    """Solve matrix x = b for one b after another, by elimination with row exchanges."""
    a, size, order = np.array(matrix, object), len(matrix), []
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        order.append(pivot)
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for k, pivot in enumerate(order):  # row exchanges moved the factors along, so they come first
            x[[k, pivot]] = x[[pivot, k]]
        for k in range(size):
            x[k + 1 :] -= a[k + 1 :, k] * x[k]
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] - (a[k, k + 1 :] * x[k + 1 :]).sum()) / a[k, k]
        return x

    return solve


def root_vectors(matrix: np.ndarray, root: int, shift: int, multiplicity: int) -> list[list[float]]:
    """Orthogonal unit vectors that the symmetric ``matrix`` multiplies by root / 2^shift."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = 40 + int(0.31 * (shift + int(np.trace(matrix)).bit_length()))
        value = Decimal(root) / (1 << shift)
        shifted = [[Decimal(int(v)) - (value if i == j else 0) for j, v in enumerate(row)] for i, row in enumerate(matrix)]
        solve = _solver(shifted, Decimal(10) ** -context.prec)
        starts, found = np.random.default_rng(size), []
        for _ in range(multiplicity):
            x = np.array([Decimal(int(v)) for v in starts.integers(1, 1000, size)], object)
            for _ in range(4):
                x = solve(x)
                for other in found:
                    x = x - other * (x * other).sum()
                x = x / (x * x).sum().sqrt()
            found.append(x)
        return [[float(v) for v in x] for x in found]


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into uncorrelated entries of variance 1."""

    n: int  #: vectors it was fitted on
    sums: list[int]  #: sum of their steps, by dimension
    squares: int  #: sum of the squares of ``sums``
    components: np.ndarray  #: dimensions x components, each divided by its standard deviation
    explained: list[float]  #: share of the variance, by component
    identity_error: float  #: largest difference of the whitened covariance from the identity


def fit_whitening(vectors: DataFrame, column: str, wanted: int = 32) -> Whitening:
    """Find the ``wanted`` components with most variance over all usable vectors.

    Vectors that are null, hold null or non-finite entries, or have another
    size than most are left out. Components without any variance are not
    returned, so equal vectors have none. Spark sums up; the driver sees one
    matrix of dimensions x dimensions.
    """
    spark = vectors.sparkSession
    sizes = vectors.groupBy(F.size(column).alias("size")).count().filter("size > 0")
    size = sizes.orderBy(F.desc("count"), "size").limit(1).collect()
    size = size[0]["size"] if size else 1
    n, sums, products = _sums(vectors, column, size)
    scatter = n * products - np.outer(sums, sums)  # n^2 times the covariance
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(spark, scatter), wanted) if trace else []

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_pylist()
            found = [root_vectors(scatter, *roots[i]) for i in places]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(found, pa.list_(pa.list_(pa.float64())))], ["place", "found"])

    components, values = np.zeros((size, 0)), []
    if roots:
        table = spark.range(len(roots)).repartition(min(len(roots), spark.sparkContext.defaultParallelism))
        found = table.mapInArrow(find, "place long, found array<array<double>>").orderBy("place").collect()
        components = np.array([v for row in found for v in row.found]).T[:, :wanted]
        values = [root / (1 << shift) for root, shift, times in roots for _ in range(times)][:wanted]
    scaled = components * n / np.sqrt(np.array(values))
    covariance = scaled.T @ (scatter / (n * n or 1)).astype(float) @ scaled
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0))
    return Whitening(n, [int(s) for s in sums], int((sums * sums).sum()), scaled, [v / trace for v in values], error)


def whitened(model: Whitening, column: str) -> F.Column:
    """Column function: a struct of ``deviation`` and ``entries``; null for vectors that the fit leaves out.

    ``entries`` has one number per component. ``deviation`` is the sum over all
    dimensions of (n x - S)^2, with the steps x and their sums S over
    the n fitted vectors: the squared distance from the mean, as an exact integer.
    """
    size, sums = len(model.sums), np.array(model.sums, object)
    result = "deviation decimal(38,0), entries array<double>"

    @F.arrow_udf(result)
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mean = np.array([s / model.n for s in model.sums]) if model.n else np.zeros(size)
        for vectors in batches:
            usable, steps = _usable(vectors, size)
            small = np.abs(steps).max(initial=0) ** 2 * size < 1 << 53
            exact = steps if small else steps.astype(np.int64).astype(object)
            squares, along = (exact * exact).sum(axis=1), _product(steps, sums)
            far = [model.n**2 * int(a) - 2 * model.n * int(b) + model.squares for a, b in zip(squares, along)]
            entries = iter(((steps - mean) @ model.components).tolist())
            deviation = iter(far)
            rows = [{"deviation": Decimal(next(deviation)), "entries": next(entries)} if u else None for u in usable]
            yield pa.array(rows, pa.struct([("deviation", pa.decimal128(38, 0)), ("entries", pa.list_(pa.float64()))]))

    return project(column)


def whitened_components(vectors: DataFrame, column: str = "embedding", wanted: int = 32) -> DataFrame:
    """Whiten all vectors and return one row per vector and component.

    Columns: vec_id, component (from 1, by falling variance), n, deviation
    (null beyond 64 bits), whitened, explained and identity_error, as in
    :class:`Whitening` and :func:`whitened`. Other columns are not used.
    """
    model = fit_whitening(vectors, column, wanted)
    rows = vectors.select("vec_id", whitened(model, column).alias("_white")).filter("_white IS NOT NULL")
    shares = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return rows.select("vec_id", "_white.deviation", F.posexplode("_white.entries").alias("_place", "whitened")).select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("_place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_components_at(spark: SparkSession, root: str) -> DataFrame:
    """Whiten the embeddings table."""
    return whitened_components(read_table(spark, root, "embeddings"))
