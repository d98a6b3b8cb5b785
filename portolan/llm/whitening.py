"""Embedding whitening from variances alone.

Covariances come from the identity 2 cov(x, y) = var(x + y) - var(x) - var(y):
Spark adds up the squares of every dimension and of every sum of two
dimensions, centred first.  Entries are fixed-point numbers, so these sums are
exact and don't depend on how rows are spread over tasks.  Only as many
numbers as the covariance matrix has entries reach the driver, which finds
the eigenvectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fixed-point form of an entry c: floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000

_EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: x - (shift + rest / n), projected on the columns of ``components``, over their deviation."""

    n: int
    shift: np.ndarray  # the mean of each dimension, rounded down
    rest: np.ndarray  # what the rounding left out, times n
    components: np.ndarray  # unit eigenvectors, one per column
    variances: np.ndarray  # their eigenvalues, falling
    explained: np.ndarray  # the eigenvalues' shares of all variance

    @property
    def size(self) -> int:
        return len(self.shift)

    def apply(self, x: np.ndarray) -> np.ndarray:
        centred = (x - self.shift) - self.rest / self.n
        return centred @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sums over the dimensions of (n x - sum of x) squared."""
        centred = x - self.shift
        if self.n * (int(np.abs(centred).max(initial=0)) + 1) >= 2**31.5 / np.sqrt(self.size):
            centred = centred.astype(object)  # squares that 64 bits can't hold
            return pa.array([Decimal(int(d)) for d in ((self.n * centred - self.rest) ** 2).sum(1)], _EXACT)
        return pa.array(((self.n * centred - self.rest) ** 2).sum(1)).cast(_EXACT)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its entries are finite, none beyond 2^40."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= 2.0**40))


def _fixed(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list column as a matrix of fixed-point numbers."""
    return np.floor(column.flatten().to_numpy().reshape(-1, size) * SCALE).astype(np.int64) + OFFSET


def _of_size(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.where(F.size(vectors.columns[0]) == size)


def _totals(vectors: DataFrame, add, kind: pa.DataType) -> list:
    """Sums over all vectors of the list of numbers that ``add`` gives for the vectors of a batch."""
    def sums(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = add(batch.column(0))
                total = found if total is None else [a + b for a, b in zip(total, found, strict=True)]
        if total:
            values = [Decimal(t) for t in total] if kind == _EXACT else total
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(values, kind)], ["part", "total"])

    column = "total decimal(38,0)" if kind == _EXACT else "total double"
    found = vectors.mapInArrow(sums, f"part int, {column}").groupBy("part").agg(F.sum("total").alias("total")).collect()
    return [r.total for r in sorted(found, key=lambda r: r.part)]


def _squares(centred: np.ndarray) -> list[int]:
    """Sums of the squares of each dimension, then of each sum of two dimensions."""
    if int(np.abs(centred).max(initial=0)) >= 2**30 / np.sqrt(len(centred)):
        centred = centred.astype(object)  # squares that 64 bits can't hold
    out = [(centred * centred).sum(0)]
    for i in range(centred.shape[1] - 1):
        both = centred[:, i + 1:] + centred[:, [i]]
        both *= both
        out.append(both.sum(0))
    return [int(x) for x in np.concatenate(out)]


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of the only column of ``vectors``, an array<double> of usable vectors.

    Vectors of another length than the most frequent one don't count.
    Directions whose variance is nil, or lost beside the largest in double
    precision, are no components.  None if there is no vector.
    """
    lengths = vectors.groupBy(F.size(vectors.columns[0]).alias("size")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most
    vectors = _of_size(vectors, size)
    total = [int(t) for t in _totals(vectors, lambda c: [int(x) for x in _fixed(c, size).sum(0)], _EXACT)]
    shift = np.array([t // n for t in total], np.int64)
    rest = [t % n for t in total]
    found = [int(t) for t in _totals(vectors, lambda c: _squares(_fixed(c, size) - shift), _EXACT)]
    a, b = np.triu_indices(size, 1)
    # n^3 times each variance, exactly: the mean that was taken off was rounded.
    alone = [n * q - r * r for q, r in zip(found[:size], rest, strict=True)]
    cube = np.zeros((size, size))
    np.fill_diagonal(cube, [v / n**2 for v in alone])
    for i, j, q in zip(a, b, found[size:], strict=True):
        both = n * q - (rest[i] + rest[j]) ** 2
        cube[i, j] = cube[j, i] = (both - alone[i] - alone[j]) / (2 * n**2)
    values, directions = np.linalg.eigh(cube)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max() * 1e-11]
    return Whitening(n, shift, np.array(rest, np.int64), directions[:, order], values[order],
                     values[order] / max(np.trace(cube), 1e-300))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' measured covariance minus the identity."""
    def products(column: pa.Array) -> list[float]:
        white = fitted.apply(_fixed(column, fitted.size))
        return (white.T @ white).ravel().tolist()

    k = len(fitted.variances)
    found = np.array(_totals(_of_size(vectors, fitted.size), products, pa.float64())).reshape(k, k) if k else np.zeros((0, 0))
    return float(np.abs(found / fitted.n - np.eye(k)).max(initial=0))


def whiten(rows: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Usable ``rows`` of the fitted length, with ``deviation`` and ``whitened``.

    ``whitened`` has one number per component.  ``deviation`` is the exact
    square of the vector's distance to the mean, in fixed-point units times n.
    Both replace columns of the same name; other columns and repeated rows stay.
    """
    v = F.col(f"`{vector_col}`").cast("array<double>")
    good = rows.where(usable(v) & (F.size(v) == fitted.size))
    kept = good.select(v.alias("_vector"), *[F.col(f"`{c}`") for c in rows.columns if c not in ("deviation", "whitened")])
    schema = (T.StructType(kept.schema.fields[1:]).add("deviation", T.DecimalType(38, 0))
              .add("whitened", T.ArrayType(T.DoubleType())))
    names = schema.names

    def project(batches):
        for batch in batches:
            x = _fixed(batch.column(0), fitted.size)
            white = fitted.apply(x)
            ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], fitted.deviations(x),
                                              pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names)

    return kept.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """Every usable embedding on the first components, one row each, with the fit's shares and error.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those of another length than the most frequent one.
    """
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    v = F.col("embedding").cast("array<double>")
    vectors = rows.where(usable(v)).select(v.alias("v"))
    fitted = fit(vectors, components)
    if fitted is None:
        none = Whitening(1, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), np.zeros(0))
        fitted, error = none, 0.0
    else:
        error = identity_error(vectors, fitted)
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
