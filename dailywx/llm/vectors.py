"""Vector columns: which rows can be used, and their values as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """The vector has entries, and each of them is a finite number."""
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def common_size(vectors: DataFrame, column: str) -> int:
    """The length that most vectors of ``column`` have; of equally common ones the largest, and 0 without rows."""
    sizes = vectors.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return most["size"] if most else 0


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """A list column without nulls, all lists of length ``size``, as a matrix with one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
