"""Whitening of embeddings from exact integer statistics.

Entries are taken in steps of 1/256 as integers, and each distinct vector counts once.  The scatter matrix is
bit-sliced: for every dimension, each bit of its (shifted) values over a batch of rows is packed into machine
words.  The sum of the products of two dimensions is then a sum of AND-popcounts, each weighted by a power of
two.  Partial matrices are added up by Spark and centred as whole numbers, so no digit is lost before
the eigenvectors are computed from one matrix of the size of a vector squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.corpus import read_table, stored

STEPS = 256
#: Words that one AND-popcount step may hold at once.
STEP_WORDS = 1 << 22


def steps(vector: Column) -> Column:
    """A vector in whole steps of 1/256; NULL if it is null or empty or has a null or non-finite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when((F.size(vector) > 0) & finite,
                  F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equally long vectors."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Words by bit and dimension: bit k of word w of plane (b, d) is bit b of row 64 w + k in dimension d."""
    bits = int(values.max()).bit_length()
    rows = -(-len(values) // 64) * 64
    planes = np.zeros((bits, values.shape[1], rows // 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((values >> b & 1).astype(bool).T, axis=1)
        planes[b, :, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def scatter(x: np.ndarray) -> np.ndarray:
    """The exact matrix x' x of an integer matrix, as Python integers."""
    least = x.min(axis=0)
    shifted = x - least
    planes, dims = bit_planes(shifted), x.shape[1]
    out = np.zeros((dims, dims), object)
    step = max(1, STEP_WORDS // max(1, dims * planes.shape[2]))
    for a in range(len(planes)):
        for b in range(a, len(planes)):
            both = np.concatenate([np.bitwise_count(planes[a, i:i + step, None] & planes[b, None]).sum(axis=2, dtype=np.int64)
                                   for i in range(0, dims, step)]).astype(object)
            out += (both if a == b else both + both.T) << (a + b)
    least, sums = least.astype(object), shifted.sum(axis=0).astype(object)
    return out + np.outer(least, sums) + np.outer(sums, least) + len(x) * np.outer(least, least)


@dataclass
class Whitening:
    """``n`` distinct vectors with their ``sums`` by dimension, and unit eigenvectors (rows) by falling eigenvalue."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows; not a number where the vectors don't vary along a component."""
        centred = x - np.array([s / self.n for s in self.sums])
        return centred @ self.components.T / np.sqrt(np.where(self.values > 0, self.values, np.nan))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n x - sum)**2, exact."""
        squares = (x.astype(object) ** 2).sum(axis=1)
        across = x.astype(object) @ np.array(self.sums, object)
        return list(self.n ** 2 * squares - 2 * self.n * across + sum(s * s for s in self.sums))


def fit(vectors: DataFrame, k: int = 4) -> Whitening | None:
    """Statistics of the distinct vectors in the column ``x`` (whole steps), and their first ``k`` components.

    None for an empty table.  The driver receives one matrix of the size of a vector squared.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                n, sums, products = n + len(x), sums + x.sum(axis=0).astype(object), products + scatter(x)
        if n:
            dims = len(sums)
            i, j = np.triu_indices(dims)
            rows = [*zip(i.tolist(), j.tolist(), products[i, j]), *((-1, d, s) for d, s in enumerate(sums)), (-1, -1, n)]
            a, b, value = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([Decimal(int(v)) for v in value], pa.decimal128(38, 0))],
                ["i", "j", "value"])

    total = {(r["i"], r["j"]): int(r["value"]) for r in
             distinct.mapInArrow(partial, "i int, j int, value decimal(38, 0)").groupBy("i", "j")
             .agg(F.sum("value").cast("decimal(38, 0)").alias("value")).collect()}
    if not total:
        return None
    n = total[-1, -1]
    sums = [total[-1, d] for d in range(sum(i == -1 for i, _ in total) - 1)]
    covariance = np.zeros((len(sums), len(sums)))
    for i, s in enumerate(sums):
        for j in range(i, len(sums)):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - s * sums[j]) / n ** 2
    values, vectors_ = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    values = np.where(values > trace * len(sums) * np.finfo(float).eps, values, 0.0)
    found = Whitening(n, sums, values[::-1][:k], vectors_[:, ::-1].T[:k], trace)
    found.identity_error = distance_from_identity(distinct, found)
    return found


def distance_from_identity(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, over the components that vary."""
    varying = np.flatnonzero(fitted.values > 0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = fitted.apply(matrix(batch.column("x")))[:, varying]
                yield pa.RecordBatch.from_arrays([pa.array(np.indices((len(varying),) * 2)[0].ravel(), pa.int32()),
                                                  pa.array(np.indices((len(varying),) * 2)[1].ravel(), pa.int32()),
                                                  pa.array((z.T @ z).ravel())], ["i", "j", "value"])

    sums = vectors.mapInArrow(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return max((abs(r["value"] / fitted.n - (r["i"] == r["j"])) for r in sums.collect()), default=0.0)


def whiten(rows: DataFrame, column: str = "embedding", id_column: str = "vec_id", k: int = 4) -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Left out are vectors that are null or empty, have a null or non-finite entry, or are shorter than the
    longest.  Repeated rows and ids give their rows again, but a vector counts once in the statistics.
    ``deviation`` is exact (a decimal).  ``whitened`` is null along components without variance, and so is ``explained``
    when nothing varies.  An empty table gives none; other columns are not looked at.
    """
    kind = rows.schema[id_column].dataType.simpleString()
    vectors = rows.select(F.col(id_column).alias("id"), steps(F.col(column)).alias("x")).where(F.col("x").isNotNull())
    longest = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    vectors = vectors.where(F.size("x") == longest)
    fitted = fit(vectors, k)
    schema = (f"{id_column} {kind}, component int, n long, deviation decimal(38, 0), whitened double, explained double, "
              "identity_error double")
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    count = len(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, n = matrix(batch.column("x")), batch.num_rows * count
                again = pa.array(np.repeat(np.arange(batch.num_rows), count))
                deviations = pa.array([Decimal(int(d)) for d in fitted.deviations(x)], pa.decimal128(38, 0))
                explained = fitted.values / fitted.trace if fitted.trace else np.full(count, np.nan)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(again), pa.array(np.tile(np.arange(1, count + 1), batch.num_rows), pa.int32()),
                     pa.array(np.full(n, fitted.n)), deviations.take(again),
                     pa.array(fitted.apply(x).ravel(), from_pandas=True),
                     pa.array(np.tile(explained, batch.num_rows), from_pandas=True),
                     pa.array(np.full(n, fitted.identity_error))],
                    [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``embeddings`` along their first four components; a deviation beyond 64 bits is null."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
