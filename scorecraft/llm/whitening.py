"""Whitening of embeddings by exact integer covariances from bit planes.

Components become integers. Each dimension's bits, packed over rows into words, form its planes; the
number of ones that two planes share, weighted by the value of their bits, gives the sum of products of
two dimensions without rounding. Only sums for pairs of dimensions leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import prepare_workers
from scorecraft.llm.vectors import complete, integers, matrix

LIMIT = 1 << 53
BLOCK = 1 << 13


def bit_planes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes of the columns of non-negative integers, 64 rows to a word, with each plane's column and bit."""
    rows = np.pad(x, ((0, -len(x) % 64), (0, 0))).T
    width = [int(column.max()).bit_length() for column in rows]
    owner = np.repeat(np.arange(len(rows)), width)
    bit = np.concatenate([np.arange(w) for w in width])
    ones = (rows[owner] >> bit[:, None] & 1).astype(np.uint8)
    return np.packbits(ones, axis=1).view(np.uint64), owner, bit


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact x.T @ x as Python integers, by counting the ones that shifted bit planes share."""
    low = x.min(axis=0)
    low[-1] = 0
    planes, owner, bit = bit_planes(x - low)
    size = x.shape[1]
    shared = np.zeros((size, size), object)
    starts = np.searchsorted(owner, np.arange(size + 1))
    for i in range(size):
        later = slice(starts[i], None)
        present = np.unique(owner[later])
        for p in range(starts[i], starts[i + 1]):
            ones = np.bitwise_count(planes[later] & planes[p]).sum(axis=1, dtype=np.int64)
            weighted = ones.astype(object) << (bit[later] + bit[p]).astype(object)
            shared[i, present] += np.add.reduceat(weighted, starts[present] - starts[i])
    shared = np.triu(shared) + np.triu(shared, 1).T
    low = low.astype(object)
    sums = shared[-1]
    return shared + np.outer(low, sums) + np.outer(sums, low) + np.outer(low, low) * len(x)


def scatter(vectors: DataFrame, scale: int, offset: int) -> np.ndarray:
    """Sums of products of every two columns over all rows; the last column is one, so its row holds sums and count."""
    def partial(batches):
        total = 0
        for batch in batches:
            x = integers(matrix(batch.column(0)), scale, LIMIT) + offset
            x = np.column_stack((x, np.ones(len(x), np.int64)))
            for start in range(0, len(x), BLOCK):
                total = total + cross_products(x[start:start + BLOCK])
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), pa.decimal128(38, 0))],
                                             ["i", "j", "total"])
    sums = vectors.mapInArrow(partial, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((r["j"] + 1 for r in sums), default=0)
    out = np.zeros((size, size), object)
    for i, j, total in sums:
        out[i, j] = out[j, i] = int(total)
    return out


def principal_axes(products: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Projection of centred rows to unit variance, the share each component explains, and the largest error.

    Takes the result of `scatter`. The covariance is centred as integers, so its entries are rounded
    once. Components without variance are left out.
    """
    n, sums = products[-1, -1], products[-1, :-1]
    covariance = ((products[:-1, :-1] * n - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    keep = np.flatnonzero(values > values[0] * len(values) * np.finfo(float).eps)[:components]
    axes = vectors[:, keep] / np.sqrt(values[keep])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(keep))).max(initial=0.0)
    return axes, values[keep] / np.trace(covariance), float(error)


def whiten(df: DataFrame, scale: int = 64, offset: int = 1_000_000, components: int = 32,
           column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Each vector of `df` on the principal components of all, scaled to unit variance.

    One row per vector and component: the key, component (from 1, by falling variance), n (vectors
    used), deviation (exact squared distance of n times the vector from the sum of all), whitened,
    explained (share of the total variance) and identity_error (the largest entry by which the
    covariance of the result departs from the identity).

    Vectors that are null, hold null or non-finite components or are not as long as most take no part.
    Components beyond 2^53 / `scale` count as that. Repeated rows count each time. Components without
    variance have no rows, so a table of equal vectors gives none.
    """
    prepare_workers(df.sparkSession)
    vectors = complete(df, column)
    products = scatter(vectors.select(column), scale, offset)
    axes, explained, error, n, sums = np.zeros((0, 0)), [], 0.0, 0, 0
    if len(products):
        n, sums = products[-1, -1], products[-1, :-1]
        axes, explained, error = principal_axes(products, components)

    def project(rows: pa.Array) -> pa.Array:
        x = integers(matrix(rows), scale, LIMIT) + offset
        small = n * max(int(np.abs(x).max(initial=0)), 1) < 1 << 62
        gap = x * np.int64(n) - sums.astype(np.int64) if small else x.astype(object) * n - sums
        if int(np.abs(gap).max(initial=0)) ** 2 * x.shape[1] >= 1 << 63:
            gap = gap.astype(object)
        whitened = (gap / n).astype(float) @ axes
        return pa.StructArray.from_arrays(
            [pa.array((gap * gap).sum(axis=1).tolist(), pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))], ["deviation", "whitened"])

    result = F.arrow_udf(project, "struct<deviation: decimal(38,0), whitened: array<double>>")(column)
    placed = vectors.select(F.col(key).alias("key"), result.alias("of"))
    rows = placed.select("key", "of.deviation", F.posexplode("of.whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, explained)) if len(explained) else F.array().cast("array<double>")
    return rows.select(F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
