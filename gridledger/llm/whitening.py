"""Whiten embeddings with principal components found by spectral divide and conquer.

Vectors are laid on a grid (``x = floor(SCALE * c) + SHIFT``), so sums are exact
and equal vectors can be told.  Mean and covariance are taken over the distinct
vectors, so copies have no weight.  Tasks add up their vectors' products; one
row for each pair of dimensions leaves them.

The covariance, a matrix of dimension by dimension, is split on the driver.  The
polar factor of the matrix less a shift has eigenvalue 1 where the matrix is
above the shift and -1 where it is below, which gives the projector on one side
of the spectrum.  Both sides are split again in bases of their own, until single
components are left.  The polar factor comes from dynamically weighted Halley
steps (QDWH), about six for any matrix.  The projection then goes out to all tasks.

Vectors that are null, or hold null, infinite or non-number entries or ones too
large for the grid, are left out, and so are vectors of another length than
the most frequent one (the greater of two).  Repeated rows get equal results.
Components without variance are left out, so a table of equal vectors has none.
Input columns named like the result's are replaced; others pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.llm.common import stored
from gridledger.session import table_path

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
RESULT = ("deviation", "whitened")
EPS = float(np.finfo(float).eps)


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix by dynamically weighted Halley steps."""
    x = a / np.linalg.norm(a)
    size, least = len(a), EPS / 8  # least: a lower bound of the singular values of x
    for _ in range(30):
        square = least * least
        g = (4 * (1 - square) / square ** 2) ** (1 / 3)
        s = np.sqrt(1 + g)
        wa = s + np.sqrt(8 - 4 * g + 8 * (2 - square) / (square * s)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        if wc > 100:
            q, _ = np.linalg.qr(np.concatenate([np.sqrt(wc) * x, np.eye(size)]))
            step = q[:size] @ q[size:].T / np.sqrt(wc)
        else:
            step = np.linalg.solve(np.eye(size) + wc * x.T @ x, x.T).T
        new = wb / wc * x + (wa - wb / wc) * step
        least = min(least * (wa + wb * square) / (1 + wc * square), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if 1 - least < 10 * EPS and moved < EPS ** (1 / 3):
            break
    return x


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below some shift; None if all eigenvalues are equal."""
    size = len(a)
    middle = np.trace(a) / size
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * EPS * abs(middle) or spread == 0:
        return None
    for shift in [np.median(np.diag(a)), middle, *(middle + spread * rng.uniform(-1, 1, 50))]:
        factor = polar(a - shift * np.eye(size)) if np.any(a != shift * np.eye(size)) else np.zeros_like(a)
        above = (factor + factor.T) / 4 + np.eye(size) / 2
        rank = round(np.trace(above))
        # An eigenvalue at the shift has no side; another shift is taken then.
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-12 * size:
            basis, _ = np.linalg.qr(above @ rng.normal(size=(size, rank)))
            basis, _ = np.linalg.qr(above @ basis, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and the unit eigenvectors as columns."""
    rng, done = np.random.default_rng(5), []
    todo = [np.eye(len(a))]
    while todo:
        basis = todo.pop()
        parts = _split(basis.T @ a @ basis, rng) if basis.shape[1] > 1 else None
        if parts is None:
            done.append(basis)
        else:
            todo += [basis @ part for part in parts]
    vectors = np.concatenate(done, 1) if done else a
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """Mean (``sums / n``), and the projection on the scaled components, as fitted to ``n`` distinct vectors."""

    n: int
    sums: np.ndarray
    explained: np.ndarray
    projection: np.ndarray
    #: Largest absolute entry of the whitened vectors' covariance less the identity.
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean; only the part below one unit is rounded."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _products(vectors: DataFrame, size: int, shape: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``y y'`` over all vectors, with ``y = of(x)`` of length ``shape``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((shape, shape))
        for batch in batches:
            y = of(_matrix(batch.column("x"), size))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape ** 2)), pa.array(total.ravel())], names=["at", "value"])

    out = np.zeros(shape ** 2)
    for r in vectors.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[r["at"]] = r.value
    return out.reshape(shape, shape)


def on_grid(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Add ``x``, the embedding on the grid, and drop the rows that have none."""
    x = F.transform("embedding", lambda c: F.when(
        F.abs(c.cast("double") * scale) < 2.0 ** 62, F.floor(c.cast("double") * scale) + F.lit(shift)))
    rows = vectors.withColumn("x", x).where(F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull()))
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (size["size"] if size else 0))


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from the distinct vectors ``x``; None if there are none."""
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum("value").alias("sum")).orderBy("at").collect()
    if not sums:
        return None
    size = len(sums)
    found = Whitening(sums[0].n, np.array([r["sum"] for r in sums]), np.zeros(0), np.zeros((size, 0)))
    covariance = _products(distinct, size, size, found.centred) / found.n
    values, vectors = principal_components(covariance)
    kept = int((values[:components] > size * EPS * max(values[0], 0)).sum())
    found.explained = values[:kept] / max(np.trace(covariance), EPS)
    found.projection = vectors[:, :kept] / np.sqrt(values[:kept])
    white = _products(distinct, size, kept, lambda x: found.centred(x) @ found.projection) / found.n
    found.identity_error = float(np.abs(white - np.eye(kept)).max(initial=0))
    return found


def whiten(rows: DataFrame, by: Whitening) -> DataFrame:
    """Add ``whitened`` (one number a component) and ``deviation`` to rows with ``x``.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared; null if it needs over 63 bits.
    """
    rows = rows.drop(*RESULT)
    size = len(by.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            centred = by.centred(x)
            exact = ((x - by.sums // by.n) * by.n - by.sums % by.n)
            white = centred @ by.projection
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((exact ** 2).sum(1), mask=((centred * by.n) ** 2).sum(1) > 2.0 ** 62.9),
                 pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names=[*batch.schema.names, *RESULT])

    return rows.mapInArrow(run, T.StructType([
        *rows.schema.fields, T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, with the figures of the fit."""
    rows = on_grid(vectors.select("vec_id", "embedding")).select("vec_id", "x")
    by = fit(rows, components) or Whitening(1, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)))
    explained = F.array(*[F.lit(float(e)) for e in by.explained]).cast("array<double>")
    return whiten(rows, by).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(by.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(by.identity_error).alias("identity_error"))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whitened_components(spark.read.parquet(table_path(tables_dir, "embeddings")))
