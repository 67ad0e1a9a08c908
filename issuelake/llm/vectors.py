"""Tables of vectors: which rows take part in a search, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.session import written


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def placed(rows: DataFrame, vector_col: str, purpose: str) -> tuple[DataFrame, int, int]:
    """Write rows once with a number of their own in ``place``; returns them, how many they are, and the dimensions.

    Shorter vectors are filled up with zeros, which add nothing to inner products.
    """
    found = written(rows.withColumn("place", F.monotonically_increasing_id()), purpose)
    n_rows, shortest, dimensions = found.agg(F.count(F.lit(1)), F.min(F.size(vector_col)), F.max(F.size(vector_col))).first()
    if shortest != dimensions:
        missing = F.array_repeat(F.lit(0), dimensions - F.size(vector_col))
        found = found.withColumn(vector_col, F.concat(vector_col, missing.cast(rows.schema[vector_col].dataType)))
    return found, n_rows, dimensions or 0


def dealt(place: str, parts: int | Column) -> Column:
    """One of ``parts`` even parts, by a row's place."""
    return F.pmod(F.xxhash64(place), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The vectors of an Arrow list column as rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0), dtype=dtype)
