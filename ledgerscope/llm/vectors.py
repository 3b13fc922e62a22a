"""Embedding vectors as whole numbers, which every machine adds up alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Larger components count as this much, so that sums of squares stay exact in 64 bits.
LARGEST = 1 << 27


def finite(vector: Column) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def dimensions(vectors: DataFrame, column: str = "embedding") -> int:
    """The length of the longest vector, 0 for an empty table."""
    return max(0, vectors.agg(F.max(F.size(column))).first()[0] or 0)


def whole(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, one row per vector.

    A vector shorter than ``width`` counts as ending in zeros.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.clip(numbers, -LARGEST, LARGEST)
    return out
