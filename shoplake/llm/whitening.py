"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Shifted CholeskyQR factors the centred rows A into Q R without moving them: each pass sums the Gram matrix of the
rows, solved by the triangular factors found so far, and takes its Cholesky factor.  A small shift keeps the first
factor defined when columns nearly depend on one another, and later passes remove the error it leaves.  The
singular values and right singular vectors of the product R are those of A, so only matrices as wide as a vector
ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import table_path

#: Passes over the rows that orthogonalise them: one with a large shift, two that correct it.
PASSES = 3
#: Matrices that one task adds up.
FAN_IN = 64
#: Components with a smaller share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted model: ``rows`` vectors with the column ``sums``, and per component, strongest first, its
    direction (a column of ``directions``) and variance."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of vectors, one row each."""
        return centred(x, self.rows, self.sums) @ self.directions / np.sqrt(self.variances)


def centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean, which for whole numbers is split so that no large values cancel."""
    if x.dtype == np.int64:
        whole, rest = np.divmod(sums, rows)
        return (x - whole) - rest / rows
    return x - sums / rows


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without vectors that are NULL or empty, or hold NULL or non-finite numbers.  Of vectors with
    different lengths, those of the most frequent length stay (the longest on ties)."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.filter(finite & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("vector") == (lengths["size"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, whole numbers as such."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64 if flat.dtype.kind == "i" else np.float64, copy=False).reshape(len(column), -1)


def _sum_over_rows(
    rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type = np.float64
) -> np.ndarray | None:
    """The sum of ``measure(matrix of some vectors)``, an array of ``kind``, over all vectors; added up in a tree of
    tasks."""

    def add(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in found:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(measure(_matrix(b.column(0))).astype(kind).ravel() for b in batches if b.num_rows)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(p, kind) for b in batches for p in b.column(0).to_pylist())

    vectors = rows.select("vector")
    parts, tasks = vectors.mapInArrow(measured, "part binary"), vectors.rdd.getNumPartitions()
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(added, "part binary")
    found = [np.frombuffer(r["part"], kind) for r in parts.collect()]  # FAN_IN matrices at most
    return sum(found[1:], found[0]) if found else None


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = gram + shift, where the shift, a share of the trace, grows until R exists."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.trace(gram) * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps)


def fit_whitening(rows: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all rows of ``(id, vector)`` as :func:`usable` returns them; None without rows.

    The rows are read ``PASSES + 1`` times and should come from a stored table.  Vectors of whole numbers have exact
    sums.  There are fewer components than asked for if the vectors vary in fewer directions.
    """
    whole = rows.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = np.int64 if whole else np.float64
    counted = _sum_over_rows(rows, lambda x: np.append(x.sum(axis=0), len(x)), kind)
    if counted is None:
        return None
    n, sums = int(counted[-1]), counted[:-1]
    size = len(sums)
    upper = np.eye(size)
    for number in range(PASSES):

        def gram(x: np.ndarray, upper: np.ndarray = upper) -> np.ndarray:
            # Rows of Q solve q R = a.
            q = np.linalg.solve(upper.T, centred(x, n, sums).T)
            return q @ q.T

        total = _sum_over_rows(rows, gram).reshape(upper.shape)
        if not total.any():
            break  # all vectors are equal
        # The rounding errors of the first Gram matrix can hide a small variance; later ones are close to identity.
        upper = _factor(total, 0 if number else 11 * size * (size + 1) * np.finfo(float).eps) @ upper
    else:
        _, singular, right = np.linalg.svd(upper)
        variances = singular**2 / n
        kept = min(components, int((variances > LEAST_SHARE * variances[0]).sum()))
        return Whitening(n, sums, right[:kept].T, variances[:kept], float(variances.sum()))
    return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, the components of each vector, to ``(id, vector)``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.project(_matrix(batch.column(1)))
                whitened = pa.array(list(found), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, whitened], ["id", "vector", "whitened"])

    types = [f"{f.name} {f.dataType.simpleString()}" for f in rows.select("id", "vector").schema]
    return rows.select("id", "vector").mapInArrow(build, ", ".join([*types, "whitened array<double>"]))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute difference."""
    size = len(model.variances)
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.project(x)
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    found = _sum_over_rows(rows, moments) / model.rows
    mean, product = found[:size], found[size:].reshape(size, size)
    return float(np.abs(product - np.outer(mean, mean) - np.eye(size)).max())


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """The squared distance of a vector of whole numbers from the mean, times the squared number of rows: exact."""
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    gaps = F.zip_with(vector, sums, lambda x, s: (x * model.rows - s).cast("decimal(19,0)"))
    zero = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(gaps, zero, lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))


def whitening_job(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """All embeddings, as whole numbers in steps of 1/1024, in whitened form: one row per vector and component, with
    the component's share of the variance and the fit's quality.

    ``deviation`` is the scaled distance from the mean, NULL where it exceeds 64 bits.
    """
    embeddings = usable(spark.read.parquet(table_path(root, "embeddings")), "vec_id", "embedding")
    steps = F.transform("vector", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = embeddings.select("id", steps.alias("vector"))
    model = fit_whitening(rows, components)
    empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], empty)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    deviation = F.expr("try_cast(_deviation AS long)")
    return (
        whiten(rows, model)
        .select("id", squared_deviation(F.col("vector"), model).alias("_deviation"), F.posexplode("whitened"))
        .select(
            F.col("id").alias("vec_id"),
            (F.col("pos") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            deviation.alias("deviation"),
            F.col("col").alias("whitened"),
            F.get(shares, F.col("pos")).alias("explained"),
            F.lit(identity_error(rows, model)).alias("identity_error"),
        )
    )
