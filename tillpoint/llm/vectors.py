"""Embedding vectors as whole numbers, so that sums and comparisons are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """The given columns, with each component x as floor(scale * x) in the array<int> `values`.

    Rows go if their vector is null, holds null or non-finite components, or has another length
    than the vector of the smallest vec_id. Components are limited to plus or minus 2^24.
    """
    x = F.col(column)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = vectors.where(x.isNotNull() & F.forall(x, finite))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last()).select(F.size(x)).first()
    values = F.transform(x, lambda c: F.floor(F.least(F.greatest(
        c.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))
    return usable.where(F.size(x) == (first[0] if first else 0)).select("vec_id", "label", values.alias("values"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The rows of an array<int> column as exact 64-bit numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def list_column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as a column of lists."""
    cuts = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.ravel(), kind))
