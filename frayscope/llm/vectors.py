"""Embeddings as whole-number vectors, in columns and in matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Embedding entries are counted in steps of 1/STEPS.
STEPS = 256


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite entries; false for null."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def grid_vector(vector: Column) -> Column:
    """The vector in whole steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column of whole numbers; shorter lists are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros((0, width), np.int64)
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows
