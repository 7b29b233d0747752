"""Embeddings as they come: which take part in comparisons, and their cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: str = "embedding") -> Column:
    """Vectors with a direction: not null or zero, with finite components only."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(embedding, lambda x: x != 0),
                      F.lit(False))


def dimension(vectors: DataFrame) -> int:
    """The commonest length of the vectors (the smaller of two equally common); 0 without any."""
    first = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return first.n if first else 0


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of an Arrow list column as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))
