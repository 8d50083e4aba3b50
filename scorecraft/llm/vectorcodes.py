"""Compression of embeddings to one byte per part, by codebooks fitted in exact integer arithmetic.

Vectors are cut into parts, and every part is replaced by the nearest entry of its codebook. Distances
are exact: integers are split into limbs whose products float64 matrix multiplication holds without
rounding, and the limbs' products are put together as 64-bit integers. Results so do not depend on how
rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import prepare_workers
from scorecraft.llm.vectors import complete, integers, matrix


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 matrices of `bits` bits each, lowest first, that add up to the integers `x`; the last has the sign."""
    out = []
    while np.abs(x).max(initial=0) >> bits:
        out.append((x & (1 << bits) - 1).astype(float))
        x = x >> bits
    return [*out, x.astype(float)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of integer matrices whose products fit 64 bits, by float64 products below 2^53."""
    bits = (52 - math.ceil(math.log2(max(a.shape[1], 1)))) // 2
    left, right = limbs(a, bits), limbs(b, bits)
    return sum((x @ y.T).astype(np.int64) << bits * (i + j) for i, x in enumerate(left) for j, y in enumerate(right))


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first of equally near ones, and its squared distance."""
    distance = (x * x).sum(axis=1)[:, None] - 2 * exact_product(x, entries) + (entries * entries).sum(axis=1)
    code = distance.argmin(axis=1)
    return code, distance[np.arange(len(x)), code]


class Codebooks:
    """One codebook per part of the vectors; `entries[p]` holds a row for each entry."""

    def __init__(self, entries: list[np.ndarray], scale: int, limit: int):
        self.entries, self.scale, self.limit = entries, scale, limit

    def parts(self, rows: pa.Array) -> list[np.ndarray]:
        return np.array_split(integers(matrix(rows), self.scale, self.limit), len(self.entries), axis=1)

    def digest(self) -> str:
        """SHA-256 of all components as comma-separated decimals, by part and entry."""
        return hashlib.sha256(",".join(str(v) for book in self.entries for v in book.ravel().tolist()).encode()).hexdigest()


def fit_codebooks(df: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                  column: str = "embedding", key: str = "vec_id") -> Codebooks:
    """Codebooks by `rounds` of k-means over all usable vectors, started from those of the smallest keys.

    Vectors that are null, hold null or non-finite components or are not as long as most take no part.
    Null keys come last, and rows of equal keys by their vector. A table of fewer vectors than entries
    gives as many entries as it has. Lengths that `parts` does not divide give the first parts one
    component more. Components so large that a distance might exceed 64 bits count as the largest
    allowed: for 64 components 32,768 at the usual scale.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds one byte per part, so entries must be 1 to 256")
    prepare_workers(df.sparkSession)
    vectors = complete(df, column)
    first = vectors.orderBy(F.col(key).asc_nulls_last(), column).limit(entries).select(column).toArrow()[column]
    start = matrix(first)
    limit = math.isqrt((1 << 62) // max(start.shape[1], 1)) // 2
    books = Codebooks(np.array_split(integers(start, scale, limit), parts, axis=1), scale, limit)
    for _ in range(rounds if len(start) else 0):
        books = Codebooks(_next_entries(vectors.select(column), books), scale, limit)
    return books


def _next_entries(vectors: DataFrame, books: Codebooks) -> list[np.ndarray]:
    """Mean of the vectors nearest to each entry, rounded down; entries without any stay as they are."""
    def partial(batches):
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books.entries]
        for batch in batches:
            for x, book, total in zip(books.parts(batch.column(0)), books.entries, sums):
                np.add.at(total, nearest(x, book)[0], np.column_stack((x, np.ones(len(x), np.int64))))
        part, entry, place = (np.concatenate([np.indices(s.shape)[i].ravel() if i >= 0 else np.full(s.size, p) for p, s in enumerate(sums)]) for i in (-1, 0, 1))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in (part, entry, place)), pa.array(np.concatenate([s.ravel() for s in sums]))],
                                         ["part", "entry", "place", "total"])
    found = vectors.mapInArrow(partial, "part int, entry int, place int, total long").groupBy("part", "entry", "place").agg(F.sum("total"))
    sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books.entries]
    for part, entry, place, total in found.collect():
        sums[part][entry, place] = total
    return [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), b) for s, b in zip(sums, books.entries)]


def encode(df: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """The usable rows of `df`, with their code (one byte per part) and squared error in a struct column `coded`.

    A column of that name is replaced.
    """
    def of(rows: pa.Array) -> pa.Array:
        found = [nearest(x, book) for x, book in zip(books.parts(rows), books.entries)]
        codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(error for _, error in found))], ["code", "error"])
    return complete(df, column).withColumn("coded", F.arrow_udf(of, "struct<code: binary, error: long>")(column))
