"""Whitened embeddings: uncorrelated components of unit variance.

Spark sums the covariance of all distinct vectors. Its eigenvectors are found in single
precision first, which is cheap, and then corrected by matrix products in double precision
(the iteration of Ogita and Aishima), which doubles the number of right digits each time.
Eigenvalues too close to be told apart share a subspace, which is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.rows import saved, table

#: Steps per unit of an entry, and the largest number of steps from 0: larger entries count as this.
STEPS, MOST_STEPS = 64, 2**31
OFFSET = 1_000_000


def _separated(matrix: np.ndarray, vectors: np.ndarray, error: float) -> np.ndarray:
    """Vectors in rising order of eigenvalue, with those of near eigenvalues turned within their own subspace."""
    inner = vectors.T @ matrix @ vectors
    order = np.argsort(np.diag(inner))
    inner, vectors = inner[np.ix_(order, order)], vectors[:, order]
    values = np.diag(inner)
    cuts = [0, *(np.flatnonzero(np.diff(values) > error) + 1), len(values)]
    for near in [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1]:
        block = inner[near, near] - values[near].mean() * np.eye(near.stop - near.start)
        vectors[:, near] = vectors[:, near] @ np.linalg.eigh((block + block.T) / 2)[1]
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, highest first, and their unit vectors as columns, in double precision.

    Each round corrects all vectors at once, until three in a row don't halve the error.
    Two whose eigenvalues can't be told apart yet are made orthogonal and solved in their
    own subspace.
    """
    scale = np.abs(matrix).max() or 1.0
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    best, least, idle = vectors, np.inf, 0
    while idle < 3:
        skew, inner = np.eye(len(matrix)) - vectors.T @ vectors, vectors.T @ matrix @ vectors
        values = np.diag(inner) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm(inner - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(skew))
        idle = 0 if error < least / 2 else idle + 1
        if error < least:
            best, least = vectors, error
        gaps = values[None] - values[:, None]
        apart = np.abs(gaps) > error
        vectors = vectors + vectors @ np.where(apart, (inner + values * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = _separated(matrix, vectors, error)
    best = best + best @ (np.eye(len(matrix)) - best.T @ best) / 2
    values = np.einsum("ij,ij->j", best, matrix @ best) / np.einsum("ij,ij->j", best, best)
    order = np.argsort(-values)
    return values[order] * scale, best[:, order] / np.linalg.norm(best[:, order], axis=0)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _summed(rows: DataFrame, size: int, width: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of (x) of `part`, which makes a matrix of `width` columns from a block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), pa.list_(pa.from_numpy_dtype(total.dtype)))], names=["i", "part"])

    parts = rows.select("x").mapInArrow(run, f"i long, part array<{kind}>")
    sums = parts.groupBy("i").agg(F.array(*[F.sum(F.col("part")[j]) for j in range(width)]).alias("part")).orderBy("i").collect()
    return np.array([r.part for r in sums])


def whole_steps(vectors: DataFrame) -> DataFrame:
    """The rows of a table that have a usable `embedding`, with `x`, its entries in whole steps.

    Vectors that are NULL or empty or hold NULL, NaN or infinite entries are left out, and
    so are those whose length isn't the most frequent one (the smaller of two).
    """
    v = F.col("embedding")
    sound = vectors.where(F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(v) > 0))
    usual = sound.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), "size").first()
    steps = F.transform(v, lambda c: F.floor(F.greatest(F.lit(-float(MOST_STEPS)), F.least(F.lit(float(MOST_STEPS)), c.cast("double") * STEPS))) + OFFSET)
    return sound.where(F.size(v) == (usual.size if usual else 0)).withColumn("x", steps)


def whiten(vectors: DataFrame, most: int = 16, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """Adds `n`, `deviation`, `whitened`, `explained` and `identity_error` to the columns `keep` of (vec_id, embedding).

    The covariance is that of all distinct vectors, `n` of them. `whitened` holds the
    components in falling order of variance, `explained` their shares of it. Components
    without variance are left out, so a table with one distinct vector has none.
    `deviation` is the squared distance from the mean in steps, times n squared (NULL
    where it exceeds a long). `identity_error` tells how far the components of the
    distinct vectors are from being uncorrelated with unit variance.
    """
    rows = saved(whole_steps(vectors).select(*keep, "x"), "whitening-rows")
    fitted = saved(rows.select("x").distinct(), "whitening-distinct")
    n, size = fitted.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    types = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "x")
    if not n:
        return vectors.sparkSession.createDataFrame([], f"{kept}, {types}")
    sums = _summed(fitted, size, size, "long", lambda x: (x - OFFSET).sum(axis=0, keepdims=True))[0]
    mean = sums / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - OFFSET) - mean

    covariance = _summed(fitted, size, size, "double", lambda x: centred(x).T @ centred(x)) / n
    values, axes = eigenvectors((covariance + covariance.T) / 2)
    count = int((values[:most] > 1e-12 * max(values[0], 0.0)).sum())
    scaled = axes[:, :count] / np.sqrt(values[:count])
    error = 0.0
    if count:
        error = float(np.abs(_summed(fitted, size, count, "double", lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled)) / n - np.eye(count)).max())
    explained = (values[:count] / np.trace(covariance)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(batch.num_columns - 1), size)
            off = n * (x - OFFSET) - sums
            squares, fits = (off * off).sum(axis=1), (off.astype(float) ** 2).sum(axis=1) < 2.0**63
            same = {"n": pa.array([n] * len(x)), "explained": pa.array([explained] * len(x), pa.list_(pa.float64())), "identity_error": pa.array([error] * len(x))}
            made = {"deviation": pa.array(squares, mask=~fits), "whitened": pa.array((centred(x) @ scaled).tolist(), pa.list_(pa.float64()))} | same
            names = ["n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[made[c] for c in names]], names=[*keep, *names])

    return rows.select(*keep, "x").mapInArrow(project, f"{kept}, {types}")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each."""
    found = whiten(table(spark, sf_dir, "embeddings"))
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", component).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
