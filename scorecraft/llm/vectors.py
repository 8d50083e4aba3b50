"""Embedding columns as matrices, and their cosine in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding"):
    """Whether a vector is not null, not zero and holds only finite components."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(column, ok) & F.exists(column, lambda x: x != 0), F.lit(False))


def complete(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, holds only finite components and has the table's commonest length.

    Of equally common lengths the greater counts.
    """
    finite = df.where(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(column) > 0))
    length = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(column) == (length["length"] if length else 0))


def integers(rows: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """Components times `scale`, rounded down; those beyond `limit` become the limit."""
    return np.clip(np.floor(rows * scale), -limit, limit).astype(np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of paired rows; equal pairs give equal values wherever they stand."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
