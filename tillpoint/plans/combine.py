"""Combining one-row aggregates into one row without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_single_rows(frames: list[DataFrame]) -> DataFrame:
    """Merges frames of exactly one row each (disjoint columns) into one row.

    The rows are stacked with the missing columns null and folded by taking the
    non-null value of every column, so no join or cross product is planned.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
